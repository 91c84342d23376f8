"""Workbooks to dated raw snapshots, and the full refresh of one run day.

One run day drives every stage: the folder day of the workbooks, the landed partition and
the snapshot the curated tables are built from; nothing reads the clock for the day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.config import DATASETS, MONTH_COLUMNS
from tidysales.functions.text import file_basename, folder_date
from tidysales.operators.joins import stored_side
from tidysales.operators.lineage import TRIPLE
from tidysales.plans.refresh import refresh_curated
from tidysales.sinks.storage import EmptyLandingError, land_partitions, overwrite_table, read_partitioned, run_folder
from tidysales.sources import workbooks as wb
from tidysales.sources import xls, xlsx
from tidysales.sources.snapshots import MissingSnapshotError

RAW_COLUMNS = ("COMBUSTIVEL", "ANO", "REGIAO", "ESTADO", *MONTH_COLUMNS, "TOTAL")


def stage_decoded(spark: SparkSession, files: DataFrame, stage_path: str, files_per_task: int = 8, opened=xlsx.Workbook) -> DataFrame:
    """Decode workbooks once into a Parquet table in the shared folder and read it back.

    Later steps (landing, quarantine) read the staged table, so the costly decoding runs
    once and a lost executor re-reads files instead of re-decoding a whole lineage.
    """
    decoded = wb.decode_workbooks(wb.spread_files(files, files_per_task), opened=opened)
    decoded.write.mode("overwrite").parquet(stage_path)
    return spark.read.parquet(stage_path)


def landed_rows(decoded: DataFrame, run_date: _dt.date) -> DataFrame:
    """Raw wide rows of both datasets for a run day, in the landed column order."""
    rows = wb.dataset_rows(decoded)
    return rows.select("dataset", F.lit(run_date).alias("ingest_date"), "source_file", *RAW_COLUMNS)


def ingest_workbooks(
    spark: SparkSession,
    files: DataFrame,
    run_date: _dt.date,
    raw_root: str,
    quarantine_root: str,
    stage_path: str | None = None,
) -> DataFrame:
    """Land one folder day of workbooks as raw rows partitioned by dataset and ingest_date.

    Only .xlsx files of that folder day are decoded.  Each dataset's rows replace that
    dataset's partition of the day; other days stay as stored.  Files that cannot be landed
    are written, with their reason, as the day's quarantine, which a rerun replaces whole.  Returns
    the rows that this run landed.  Landing nothing at all is refused.  Decoded workbooks are staged in
    `stage_path`, by default a fresh folder of the shared root.
    """
    stage_path = stage_path or f"{run_folder(spark, 'ingest-stage')}/decoded"
    day_files = files.where(folder_date(F.col("path")) == F.lit(run_date))
    decoded = stage_decoded(spark, wb.xlsx_files(day_files), stage_path)
    overwrite_table(wb.workbook_quarantine(day_files, decoded), f"{quarantine_root}/ingest_date={run_date}")
    rows = landed_rows(decoded, run_date)
    land_partitions(rows, raw_root)
    landed = [r["dataset"] for r in rows.select("dataset").distinct().collect()]
    stored = spark.read.parquet(raw_root).where((F.col("ingest_date") == F.lit(run_date)) & F.col("dataset").isin(landed))
    return stored.select("dataset", "ingest_date", "source_file", *RAW_COLUMNS)


def xls_workbook_rows(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Wide rows of both datasets from legacy binary workbooks: path, dataset, record, then the sheet columns.

    Files that give no rows are recorded with their reason under `folder`/unreadable; they do not stop the others.
    """
    decoded = stage_decoded(spark, files, f"{folder}/decoded", opened=xls.XlsWorkbook)
    overwrite_table(wb.unreadable_files(decoded), f"{folder}/unreadable")
    return wb.dataset_rows(decoded).select("path", "dataset", "record", *RAW_COLUMNS)


def resume_landings(spark: SparkSession, work_list: DataFrame, files: DataFrame, raw_root: str) -> DataFrame:
    """Land the workbooks of a work list again, in the place of what their unfinished attempts left.

    work_list has the columns run_date, dataset and source_file, as `resume_interrupted_landings`
    lists them.  Only the listed workbooks of those folder days are decoded, and only the listed
    datasets of each are landed.  Rows of other workbooks stay as stored, and so do those of a
    listed workbook that still cannot be read.  The new partitions are completed in a fresh folder
    of the shared root before they replace the old ones.  Returns the rows that were landed.
    """
    listed = stored_side(work_list.select("dataset", "source_file", F.col("run_date").alias("ingest_date")).distinct())
    folder = run_folder(spark, "resume-stage")
    dated = wb.xlsx_files(files).withColumn("ingest_date", folder_date(F.col("path"))).withColumn(
        "source_file", file_basename(F.col("path"))
    )
    books = dated.join(listed, ["source_file", "ingest_date"], "left_semi").select(*files.columns)
    rows = wb.dataset_rows(stage_decoded(spark, books, f"{folder}/decoded"))
    rows = rows.withColumn("ingest_date", folder_date(F.col("path"))).select(*TRIPLE, *RAW_COLUMNS)
    landed = stored_side(rows.join(listed, list(TRIPLE), "left_semi").select(*TRIPLE, *RAW_COLUMNS))
    if landed.isEmpty():
        raise EmptyLandingError("none of the listed workbooks has rows to land")
    redone = stored_side(landed.select(*TRIPLE).distinct())
    kept = read_partitioned(spark, raw_root).join(redone.select("dataset", "ingest_date").distinct(), ["dataset", "ingest_date"], "left_semi")
    kept = kept.join(redone, list(TRIPLE), "left_anti")
    kept.unionByName(landed, allowMissingColumns=True).write.parquet(f"{folder}/rows")
    land_partitions(spark.read.parquet(f"{folder}/rows"), raw_root)
    return landed


def fuel_sales_etl(
    spark: SparkSession,
    files: DataFrame,
    run_date: _dt.date,
    root: str,
    created_at: _dt.datetime | None = None,
    table_prefix: str = "",
) -> DataFrame:
    """Full refresh of one day: land the day's workbooks, then rebuild and publish both curated tables.

    Each dataset's curated table is overwritten from the rows just landed and registered by
    name (refreshed after the write).  A dataset without landed rows leaves its curated table
    as it was, and the run then fails after the other dataset is published.  Returns both
    curated tables together, with their dataset.
    """
    raw_root = f"{root}/raw"
    rows = ingest_workbooks(spark, files, run_date, raw_root, f"{root}/quarantine")
    landed = {r["dataset"] for r in rows.select("dataset").distinct().collect()}
    raw = spark.read.parquet(raw_root)
    published, missing = [], []
    for dataset in DATASETS:
        if dataset not in landed:
            missing.append(dataset)
            continue
        table = refresh_curated(
            spark, raw, dataset, f"{root}/curated/{dataset}", run_date, created_at,
            table_name=f"{table_prefix}{dataset}",
        )
        published.append(table.select(F.lit(dataset).alias("dataset"), "*"))
    if missing:
        raise EmptyLandingError(f"no landed rows for {missing} on {run_date}; their curated tables were kept")
    result = published[0]
    for other in published[1:]:
        result = result.unionByName(other)
    return result


def latest_landable_day(spark, files, stage_path, all_datasets: bool = True) -> _dt.date:
    """The newest folder day whose workbooks land rows (of all datasets), decoding day by day from the newest."""
    books = wb.xlsx_files(files).withColumn("day", folder_date(F.col("path")))
    days = books.where(F.col("day").isNotNull()).select("day").distinct().orderBy(F.desc("day"))
    for (day,) in days.toLocalIterator():
        decoded = stage_decoded(spark, books.where(F.col("day") == F.lit(day)).drop("day"), f"{stage_path}/{day}")
        datasets = wb.dataset_rows(decoded).select("dataset").distinct().count()
        if datasets >= (len(DATASETS) if all_datasets else 1):
            return day
    raise MissingSnapshotError("no folder day has workbooks that land rows")
