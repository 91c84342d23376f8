"""Reports on landed snapshots and on the files of the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidysales.config import DEFAULT_SOURCE
from tidysales.functions.dates import format_date_prefix
from tidysales.functions.text import file_basename, file_extension, folder_date, has_workbook_extension


def day_counts(raw: DataFrame) -> DataFrame:
    """Rows per (dataset, ingest_date), repeats counted."""
    return raw.groupBy("dataset", "ingest_date").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_paths(raw: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Dated storage prefix and object path of every landed snapshot, with its row count."""
    prefix = format_date_prefix(F.col("ingest_date"), source)
    return day_counts(raw).select(
        "dataset",
        "ingest_date",
        prefix.alias("prefix"),
        F.concat(prefix, F.col("dataset"), F.lit(".parquet")).alias("object_path"),
        "rows",
    )


def snapshot_row_count_drift(raw: DataFrame) -> DataFrame:
    """Day-over-day change in landed rows per dataset.

    The window runs over one row per dataset and day, already aggregated.
    """
    counts = day_counts(raw)
    w = Window.partitionBy("dataset").orderBy("ingest_date")
    return counts.select(
        "dataset",
        "ingest_date",
        "rows",
        F.lag("ingest_date").over(w).alias("prev_ingest_date"),
        F.lag("rows").over(w).alias("prev_rows"),
        (F.col("rows") - F.lag("rows").over(w)).alias("change"),
    )


def file_names(files: DataFrame) -> DataFrame:
    """Every file with its name, the text after the last '/' of its path."""
    return files.select("path", file_basename(F.col("path")).alias("file_name"))


def workbook_listing(files: DataFrame) -> DataFrame:
    """Workbooks (.xls or .xlsx, any case) of a folder scan with name, size, time and folder day.

    Works on the path only: the content column is never read, so the scan prunes it.
    """
    path = F.col("path")
    return files.where(has_workbook_extension(path)).select(
        "path",
        file_basename(path).alias("file_name"),
        file_extension(path).alias("extension"),
        "length",
        "modificationTime",
        folder_date(path).alias("folder_date"),
    )


def workbook_latest_versions(files: DataFrame) -> DataFrame:
    """Per workbook name delivered one or more times: the most recently modified delivery."""
    named = files.where(has_workbook_extension(F.col("path"))).select(
        file_basename(F.col("path")).alias("file_name"), "path", "modificationTime"
    )
    return named.groupBy("file_name").agg(
        F.max_by(F.struct("path", "modificationTime"), F.struct("modificationTime", "path")).alias("pick"),
        F.count(F.lit(1)).alias("versions"),
    ).select("file_name", "pick.path", "pick.modificationTime", "versions")
