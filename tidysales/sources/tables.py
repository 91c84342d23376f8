"""Parquet tables of the landing and curated areas, read with the schema from the file footer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidysales.config import MONTH_COLUMNS

RAW_SALES_WIDE = "raw_sales_wide"
EXTRACT_RUNS = "extract_runs"
CURATED_SALES = "curated_sales"
LEGACY_SALES_WIDE = "legacy_sales_wide"
WORKBOOK_FILES = "workbook_files"
XLS_WORKBOOKS = "xls_workbooks"
STATE_REGIONS = "state_regions"

# Declared schema of landed raw rows, for readers that must not infer (streams).
RAW_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("ingest_date", DateType()),
        StructField("run_id", LongType()),
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("COMBUSTIVEL", StringType()),
        StructField("ANO", LongType()),
        StructField("REGIAO", StringType()),
        StructField("ESTADO", StringType()),
        *[StructField(m, DoubleType()) for m in MONTH_COLUMNS],
        StructField("TOTAL", DoubleType()),
    ]
)

FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, one Parquet file or folder per table name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a landing folder, recursively, as (path, modificationTime, length, content).

    Spark's binaryFile source lists the folder on the cluster; each file is one row and the
    content is read only for columns that are used.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "length", "content")
    )
