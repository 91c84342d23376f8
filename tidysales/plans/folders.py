"""Whole folders of deliveries: the daily refresh over many days at once, a national release, and an old raw area taken over."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.config import DATASETS, MONTH_COLUMNS, SHEET_IDS, TOTAL_COLUMN
from tidysales.functions.text import file_basename, folder_date
from tidysales.operators.national import national_sales
from tidysales.plans.ingest import RAW_COLUMNS, stage_decoded
from tidysales.plans.refresh import refresh_curated
from tidysales.sinks.storage import land_partitions, overwrite_table, read_partitioned, register_sql_table, run_folder
from tidysales.sources import workbooks as wb
from tidysales.sources import xls
from tidysales.sources.tables import read_workbook_folder

TEXT_COLUMNS = ("COMBUSTIVEL", "REGIAO", "ESTADO")


def landing_folder_refresh(
    spark: SparkSession, landing: str, root: str, run_date: _dt.date | None = None, table_prefix: str = ""
) -> DataFrame:
    """Land the workbooks of every day folder, or of one run date, into a lasting store and publish both curated tables.

    Days are independent partitions of the store, so all of them are decoded and landed in one pass; each
    replaces only its own rows, and a run over the same folder changes nothing.  Afterwards the curated table of
    every dataset holds its latest landed day, also when that day was landed by an earlier run.  Files that cannot
    be read are recorded by day under `root`/unreadable.  Returns the whole raw store.
    """
    files = wb.xlsx_files(read_workbook_folder(spark, landing)).where(folder_date(F.col("path")).isNotNull())
    if run_date is not None:
        files = files.where(folder_date(F.col("path")) == F.lit(run_date))
    decoded = stage_decoded(spark, files, f"{run_folder(spark, 'folder-stage')}/decoded")
    day = folder_date(F.col("path")).alias("ingest_date")
    land_partitions(wb.unreadable_files(decoded).select(day, "*"), f"{root}/unreadable", ("ingest_date",), require=False)
    rows = wb.dataset_rows(decoded).select("dataset", day, "source_file", *RAW_COLUMNS)
    land_partitions(rows, f"{root}/raw")
    raw = read_partitioned(spark, f"{root}/raw")
    latest = {r["dataset"]: r["day"] for r in raw.groupBy("dataset").agg(F.max("ingest_date").alias("day")).collect()}
    for dataset in DATASETS:
        if dataset in latest:
            refresh_curated(spark, raw.drop("source_file"), dataset, f"{root}/curated/{dataset}", latest[dataset], table_name=f"{table_prefix}{dataset}")
    return raw.select("dataset", "ingest_date", "source_file", *RAW_COLUMNS)


def national_sales_release(
    spark: SparkSession, xlsx_files: DataFrame, xls_files: DataFrame, states: DataFrame, root: str, table_name: str = "national_sales"
) -> DataFrame:
    """Publish national sales from all deliveries in both formats, each agent counted once.

    An agent is a file name without its extension; its latest readable delivery counts (ties: the larger path).
    All readable deliveries are landed as raw snapshots under `root`/raw, files without rows are recorded under
    `root`/unreadable, and the published table is replaced whole.  When no file gives rows, it stays as it was
    and the run fails.
    """
    stage = run_folder(spark, "release-stage")
    new = stage_decoded(spark, wb.xlsx_files(xlsx_files), f"{stage}/xlsx")
    old = stage_decoded(spark, xls_files, f"{stage}/xls", opened=xls.XlsWorkbook)
    decoded = new.unionByName(old)
    overwrite_table(wb.unreadable_files(decoded), f"{root}/unreadable")
    rows = wb.dataset_rows(decoded).withColumn("ingest_date", folder_date(F.col("path")))
    land_partitions(rows.select("dataset", "ingest_date", "path", "source_file", *RAW_COLUMNS), f"{root}/raw")

    agent = F.regexp_replace(file_basename(F.col("path")), r"\.[^.]*$", "")
    times = xlsx_files.select("path", "modificationTime").unionByName(xls_files.select("path", "modificationTime"))
    counted = rows.select("path").distinct().join(times, "path").groupBy(agent.alias("agent")).agg(
        F.max(F.struct("modificationTime", "path")).alias("latest")
    )
    counted = counted.select("agent", F.col("latest.path").alias("path"))
    overwrite_table(national_sales(rows.join(counted, "path"), states), f"{root}/published")
    register_sql_table(spark, table_name, f"{root}/published")
    return spark.table(table_name)


def _one_schema(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of whole Parquet files in the declared types, whatever each file has."""
    kinds = {c: pa.string() if c in TEXT_COLUMNS else pa.int64() if c == "ANO" else pa.float64() for c in RAW_COLUMNS}
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            for part in pq.ParquetFile(BytesIO(content.as_py())).iter_batches(columns=list(RAW_COLUMNS)):
                columns = [part.column(part.schema.get_field_index(c)) for c in RAW_COLUMNS]
                cast = [pa.nulls(len(x), kind) if x.null_count == len(x) else x.cast(kind) for x, kind in zip(columns, kinds.values())]
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(part)), *cast], ["path", *RAW_COLUMNS])


def migrate_raw_area(spark: SparkSession, area: str, raw_root: str) -> DataFrame:
    """Take over an old raw area (`YYYY/MM/DD/<dataset>.parquet`) into a raw table partitioned by dataset and day.

    The old pipeline inferred types file by file: whole numbers as bigint, entirely blank columns as double, text
    columns included.  One scan with one schema cannot read such files, so each is read whole in a task and cast;
    a single process once wrote it from memory, so it fits there.  A file holds one dataset and day, so the
    task that reads it also writes that partition, and no rows are shuffled.  The old files are only read, and
    a rerun replaces the same partitions.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(area)
    kinds = {**dict.fromkeys(SHEET_IDS, "string"), "ANO": "bigint", **dict.fromkeys((*MONTH_COLUMNS, TOTAL_COLUMN), "double")}
    schema = ", ".join(["path string", *(f"`{c}` {kinds[c]}" for c in RAW_COLUMNS)])
    rows = files.select("path", "content").mapInArrow(_one_schema, schema)
    dataset = F.regexp_replace(file_basename(F.col("path")), r"\.parquet$", "").alias("dataset")
    dated = rows.select(dataset, folder_date(F.col("path")).alias("ingest_date"), *RAW_COLUMNS)
    land_partitions(dated, raw_root, rebalance=False)
    return read_partitioned(spark, raw_root).select("dataset", "ingest_date", *RAW_COLUMNS)
