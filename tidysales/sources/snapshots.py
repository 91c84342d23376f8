"""Daily raw snapshots: one dataset's rows landed under one run day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysales.config import LANDING_COLUMNS


class MissingSnapshotError(RuntimeError):
    """The run day has no rows for the dataset."""


def latest_ingest_date(raw: DataFrame, dataset: str | None = None) -> _dt.date:
    """Latest day with landed rows, of one dataset or of all.  Reads only two columns."""
    rows = raw if dataset is None else raw.where(F.col("dataset") == dataset)
    day = rows.agg(F.max("ingest_date")).first()[0]
    if day is None:
        raise MissingSnapshotError(f"no landed rows for dataset {dataset!r}")
    return day


def day_rows(raw: DataFrame, dataset: str | None, run_date: _dt.date) -> DataFrame:
    """Rows of one run day (and dataset); on a partitioned store these are partition filters."""
    cond = F.col("ingest_date") == F.lit(run_date)
    if dataset is not None:
        cond = cond & (F.col("dataset") == dataset)
    return raw.where(cond)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when a DataFrame is empty; stops at the first row found."""
    if not df.take(1):
        raise MissingSnapshotError(f"{what}: no rows")
    return df


def scan_daily_snapshot(raw: DataFrame, dataset: str, run_date: _dt.date) -> DataFrame:
    """The sheet columns of one dataset's snapshot of one run day.

    A missing day is an error, never an empty result, so that nothing downstream replaces a
    good table with an empty one.  The landing columns are dropped, since a transform that
    finds its measures from the schema would otherwise take them for months.
    """
    rows = require_rows(day_rows(raw, dataset, run_date), f"snapshot {dataset} of {run_date}")
    return rows.drop(*[c for c in LANDING_COLUMNS if c in rows.columns])
