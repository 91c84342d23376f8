"""The daily refresh: a day's raw snapshot to the curated long table of its dataset.

The plan from raw Parquet is scan -> filter (partition pruning on a landed store) ->
Expand (unpivot) -> project -> write: no shuffle and no Python.  It scales with the
number of file splits of the day's snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tidysales.config import DIESEL_DATASET, OIL_DATASET
from tidysales.operators.reshape import sheet_to_long
from tidysales.sinks.storage import overwrite_table, register_sql_table
from tidysales.sources.snapshots import latest_ingest_date, scan_daily_snapshot


def curated_long_for_day(
    raw: DataFrame,
    dataset: str,
    run_date: _dt.date | None = None,
    created_at: _dt.datetime | None = None,
) -> DataFrame:
    """Long rows of one dataset's snapshot of one run day (lazy; fails on a missing day)."""
    day = run_date or latest_ingest_date(raw, dataset)
    return sheet_to_long(scan_daily_snapshot(raw, dataset, day), created_at)


def refresh_curated(
    spark: SparkSession,
    raw: DataFrame,
    dataset: str,
    curated_path: str,
    run_date: _dt.date | None = None,
    created_at: _dt.datetime | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Replace a dataset's whole curated table with the long form of a run day's snapshot.

    A missing or empty day fails before anything is written, so the curated table keeps its
    old rows.  The table is re-read from storage (and from the catalog when a table name is
    given, refreshed after the write) so callers see exactly what was published.
    """
    long = curated_long_for_day(raw, dataset, run_date, created_at)
    overwrite_table(long, curated_path)
    if table_name:
        register_sql_table(spark, table_name, curated_path)
        spark.catalog.refreshTable(table_name)
        return spark.table(table_name)
    return spark.read.parquet(curated_path)


def oil_derivative_sales(spark, raw, curated_path, run_date=None, created_at=None, table_name=None):
    """Monthly oil-derivative fuel sales by state and product for one run day."""
    return refresh_curated(spark, raw, OIL_DATASET, curated_path, run_date, created_at, table_name)


def diesel_sales(spark, raw, curated_path, run_date=None, created_at=None, table_name=None):
    """Monthly diesel sales by state and product for one run day."""
    return refresh_curated(spark, raw, DIESEL_DATASET, curated_path, run_date, created_at, table_name)
