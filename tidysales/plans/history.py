"""Long rows for every landed day, and merges of one day into the published table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.functions.dates import load_timestamp
from tidysales.operators.aggregates import NATURAL_KEY
from tidysales.operators.reshape import raw_to_long
from tidysales.operators.quality import quarantine_split
from tidysales.operators import lineage
from tidysales.sinks.storage import (
    gather_partitions,
    land_partitions,
    overwrite_table,
    read_partitioned,
    refuse_empty,
    reland_day,
    run_folder,
)
from tidysales.sources.snapshots import day_rows, require_rows

LONG_WITH_DATASET = ("dataset", "year_month", "uf", "product", "unit", "volume", "created_at")


def backfill_long(raw: DataFrame, created_at: _dt.datetime | None = None) -> DataFrame:
    """Long rows of every raw row with its dataset and ingest_date.

    created_at is the instant of the backfill run (or the given time), so every
    (dataset, ingest_date) group has a single created_at.
    """
    return raw_to_long(raw, keep=("dataset", "ingest_date"), created_at=created_at)


def snapshot_backfill(
    spark: SparkSession, raw: DataFrame, root: str, created_at: _dt.datetime | None = None
) -> DataFrame:
    """Write long rows of all landed days, partitioned by dataset and ingest_date, and read them back.

    Partitions are overwritten dynamically, so rerunning for one day (raw filtered to that
    day) replaces only that day's partitions.  The wide rows are gathered by partition before
    the unpivot, so the shuffle and the sort handle one row per raw row rather than twelve.
    """
    refuse_empty(raw, root)
    land_partitions(backfill_long(gather_partitions(raw), created_at), root, require=False, rebalance=False)
    return spark.read.parquet(root).select(
        "dataset", "ingest_date", "year_month", "uf", "product", "unit", "volume", "created_at"
    )


def day_long_rows(raw: DataFrame, run_date: _dt.date, created_at=None) -> DataFrame:
    """Long rows of both datasets of one run day, with dataset (fails when the day is empty)."""
    rows = require_rows(day_rows(raw, None, run_date), f"raw rows of {run_date}")
    return raw_to_long(rows, keep=("dataset",), created_at=created_at).select(*LONG_WITH_DATASET)


def merge_curated(curated: DataFrame, new_rows: DataFrame) -> DataFrame:
    """All new rows, plus every published row whose key does not occur among the new rows.

    Keys (dataset, year_month, uf, product) compare exactly, NULL equal to NULL.  Matching keys
    are replaced as a set, so merging the same day again changes nothing.
    """
    keys = new_rows.select(*[F.col(k).alias(f"n_{k}") for k in NATURAL_KEY]).distinct()
    cond = F.lit(True)
    for k in NATURAL_KEY:
        cond = cond & F.col(k).eqNullSafe(F.col(f"n_{k}"))
    kept = curated.select(*LONG_WITH_DATASET).join(keys, on=cond, how="left_anti")
    return new_rows.select(*LONG_WITH_DATASET).unionByName(kept)


def curated_upsert(
    spark: SparkSession,
    curated: DataFrame,
    raw: DataFrame,
    run_date: _dt.date,
    target: str,
    created_at: _dt.datetime | None = None,
) -> DataFrame:
    """Merge one day's long rows into the published table and rewrite it at `target`.

    The merge is computed from the current table and written first to a fresh folder of the
    shared root, then copied over the target, so the target is never read and written by the
    same job and a failed merge leaves it untouched.  Rerunning from the same published table
    and day gives the same rows apart from created_at.
    """
    merged = merge_curated(curated, day_long_rows(raw, run_date, load_timestamp(created_at)))
    staged = f"{run_folder(spark, 'upsert-stage')}/merged"
    merged.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def quarantine_and_publish(
    spark: SparkSession,
    raw: DataFrame,
    quarantine_path: str,
    curated_path: str,
    created_at: _dt.datetime | None = None,
) -> DataFrame:
    """Split raw rows: bad rows with their reasons to a quarantine table, good rows on to the long table.

    Each raw row is judged on its own, repeated rows separately, and lands on exactly one
    side.  Returns the quarantine table as stored.
    """
    fit, bad = quarantine_split(raw)
    overwrite_table(bad, quarantine_path)
    overwrite_table(raw_to_long(fit, keep=("dataset",), created_at=created_at).select(*LONG_WITH_DATASET), curated_path)
    return spark.read.parquet(quarantine_path)


def keep_committed_rows(spark: SparkSession, store_root: str, runs: DataFrame, run_date: _dt.date) -> DataFrame:
    """Re-land one stored day with only the rows of its committed runs.

    After a restart re-extracts the listed workbooks, this drops the day's rows of failed,
    stopped and earlier attempts.  The day's committed rows are staged in a fresh folder of
    the shared root first, because the same partitions are read and then replaced; each
    dataset with committed rows replaces its partition of the day, and the other days stay
    as stored.  Returns the whole store read back.
    """
    stored = read_partitioned(spark, store_root)
    keep = lineage.committed_raw_rows(day_rows(stored, None, run_date), runs)
    staged = f"{run_folder(spark, 'committed-stage')}/rows"
    keep.write.mode("overwrite").parquet(staged)
    return reland_day(spark, store_root, spark.read.parquet(staged).select(*stored.columns))
