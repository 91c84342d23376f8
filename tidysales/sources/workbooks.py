"""Workbooks of a landing folder as DataFrames: decoded sheets, pivot caches and their rows.

Files arrive as rows of (path, modificationTime, length, content), from a `binaryFile`
scan of the landing folder or from a stored table of such rows.  Filters on the path (the
extension, the folder day) run before decoding, so Spark never ships the bytes of files
that are not wanted.  Decoding runs in `mapInPandas`, one workbook at a time per task and
in bounded output batches; a workbook cannot be split, so parallelism comes from the
number of files.  All typing and selection afterwards are Spark expressions.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidysales.config import CACHE_NUMBER, DATASETS, MONTH_COLUMNS, SHEET_POSITION
from tidysales.functions.text import (
    file_basename,
    file_extension,
    folder_date,
    ship_by_value,
    strip_accents,
    unaccent_name,
)
from tidysales.operators.columns import unaccent_columns
from tidysales.sources import xls, xlsx

# Header of the wide sheets, as the workbooks write it (accented), in order.
SHEET_HEADER = ["COMBUSTÍVEL", "ANO", "REGIÃO", "ESTADO", *MONTH_COLUMNS, "TOTAL"]
TEXT_COLUMNS = {"COMBUSTÍVEL", "REGIÃO", "ESTADO", "COMBUSTIVEL", "REGIAO"}
INTEGER_COLUMNS = {"ANO"}

# Schema of the reader's rows; field order is that of xlsx.FIELDS.
DECODED_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("kind", StringType()),
        StructField("position", IntegerType()),
        StructField("name", StringType()),
        StructField("record", LongType()),
        StructField("rows", LongType()),
        StructField("fields", ArrayType(StringType())),
        StructField("texts", ArrayType(StringType())),
        StructField("numbers", ArrayType(DoubleType())),
        StructField("header_ok", BooleanType()),
        StructField("dataset", StringType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
    ]
)

BATCH_ROWS = 4096


def _dataset_spec() -> list[tuple[str, int, int]]:
    return [(d, SHEET_POSITION[d], CACHE_NUMBER[d]) for d in DATASETS]


def xlsx_files(files: DataFrame) -> DataFrame:
    """Files whose name ends in .xlsx, in any letter case."""
    return files.where(F.coalesce(file_extension(F.col("path")) == "xlsx", F.lit(False)))


def decode_workbooks(files: DataFrame, header=None, datasets=None, opened=xlsx.Workbook) -> DataFrame:
    """Decoded parts and rows of each workbook (see `xlsx.decode`), one workbook per call.

    `opened` is the reader of the files' format: xlsx.Workbook or xls.XlsWorkbook.
    """
    header = list(SHEET_HEADER if header is None else header)
    datasets = _dataset_spec() if datasets is None else list(datasets)
    columns = list(xlsx.FIELDS)
    ship_by_value(xlsx.__name__)
    ship_by_value(xls.__name__)
    decode = xlsx.decode

    def run(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                buffer = []
                for row in decode(path, bytes(content), header, datasets, opened):
                    buffer.append(row)
                    if len(buffer) >= BATCH_ROWS:
                        yield pd.DataFrame(buffer, columns=columns)
                        buffer = []
                if buffer:
                    yield pd.DataFrame(buffer, columns=columns)

    return files.select("path", "content").mapInPandas(run, DECODED_SCHEMA)


def _cell(name: str, as_type: str) -> Column:
    """A typed cell under a header name: text stays text, numbers become bigint or double."""
    idx = F.array_position(F.col("fields"), F.lit(name)).cast("int")
    text = F.when(idx > 0, F.element_at(F.col("texts"), idx))
    number = F.when(idx > 0, F.element_at(F.col("numbers"), idx))
    if as_type == "string":
        return F.coalesce(text, number.cast("string"))
    if as_type == "bigint":
        return F.coalesce(number.cast("bigint"), text.try_cast("bigint"))
    return F.coalesce(number, text.try_cast("double"))


def typed_sheet_columns(names=SHEET_HEADER, unaccent: bool = True) -> list[Column]:
    """Typed columns for the sheet header names, renamed without accents when asked."""
    cols = []
    for name in names:
        kind = "string" if name in TEXT_COLUMNS else ("bigint" if name in INTEGER_COLUMNS else "double")
        out = unaccent_name(name) if unaccent else name
        cols.append(_cell(name, kind).alias(out))
    return cols


def data_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("record").isNotNull() & F.col("kind").isin("sheet", "cache"))


def sheet_rows_with_header(decoded: DataFrame, position: int, header=SHEET_HEADER) -> DataFrame:
    """Rows below the header of the sheet at a position, for sheets whose first row is `header`.

    Columns: path, row_number, then the header names as written (accents kept).
    """
    rows = data_rows(decoded).where(
        (F.col("kind") == "sheet") & (F.col("position") == position) & F.col("header_ok")
    )
    return rows.select("path", F.col("record").cast("int").alias("row_number"), *typed_sheet_columns(header, False))


def unaccented_sheet(decoded: DataFrame, position: int = 1) -> DataFrame:
    """The sheet at a position with accents removed from every header name (values untouched)."""
    return unaccent_columns(sheet_rows_with_header(decoded, position))


def pivot_cache_records(decoded: DataFrame) -> DataFrame:
    """One row per pivot-cache record: path, cache_id, record, then the typed, unaccented fields.

    Field names are compared after accent removal, so COMBUSTÍVEL and COMBUSTIVEL both fill
    COMBUSTIVEL.
    """
    rows = data_rows(decoded).where(F.col("kind") == "cache").withColumn(
        "fields", F.transform(F.col("fields"), lambda f: strip_accents(f))
    )
    return rows.select(
        "path",
        F.col("position").alias("cache_id"),
        F.col("record"),
        *typed_sheet_columns([unaccent_name(n) for n in SHEET_HEADER], False),
    )


def dataset_rows(decoded: DataFrame) -> DataFrame:
    """Rows each workbook gives to each dataset (sheet rows, or cache records instead).

    Columns: dataset, path, source_file, record (the row's place below the header, or the record's in its
    cache, from 1 on), then the sheet columns without accents.
    """
    rows = data_rows(decoded).where(F.col("dataset").isNotNull()).withColumn(
        "fields", F.transform(F.col("fields"), lambda f: strip_accents(f))
    )
    return rows.select(
        "dataset",
        "path",
        file_basename(F.col("path")).alias("source_file"),
        F.when(F.col("kind") == "sheet", F.col("record") - 1).otherwise(F.col("record")).alias("record"),
        *typed_sheet_columns([unaccent_name(n) for n in SHEET_HEADER], False),
    )


def sheet_catalog(decoded: DataFrame) -> DataFrame:
    """The sheets and pivot caches of every readable workbook, with names and data row counts."""
    parts = decoded.where(F.col("record").isNull() & F.col("kind").isin("sheet", "cache"))
    return parts.select("path", "kind", "position", "name", "rows", "fields")


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """(path, reason, error) of each file that gives no rows, with what the reader says of it."""
    bad = decoded.where((F.col("kind") == "error") | ((F.col("kind") == "file") & (F.col("status") == "no_data")))
    return bad.select("path", F.col("status").alias("reason"), "error")


def workbook_quarantine(files: DataFrame, decoded_xlsx: DataFrame) -> DataFrame:
    """Files that cannot be landed, with the first reason that applies.

    'not_a_workbook' and 'unsupported_format' (legacy .xls) come from the name alone; the
    decoded .xlsx files add 'unreadable' and 'no_data'.
    """
    ext = file_extension(F.col("path"))
    by_name = files.select(
        "path",
        file_basename(F.col("path")).alias("file_name"),
        F.when(~F.coalesce(ext.isin("xls", "xlsx"), F.lit(False)), F.lit("not_a_workbook"))
        .when(ext == "xls", F.lit("unsupported_format"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    by_content = decoded_xlsx.where(
        (F.col("kind") == "error") | ((F.col("kind") == "file") & (F.col("status") == "no_data"))
    ).select("path", file_basename(F.col("path")).alias("file_name"), F.col("status").alias("reason"))
    return by_name.unionByName(by_content)


def files_of_day(files: DataFrame, run_date: _dt.date) -> DataFrame:
    """.xlsx files of the folder day incoming/YYYY/MM/DD/ equal to run_date."""
    return xlsx_files(files).where(folder_date(F.col("path")) == F.lit(run_date))


def spread_files(files: DataFrame, files_per_task: int = 8) -> DataFrame:
    """Spread workbooks over tasks so that decoding runs in parallel.

    Decoding costs CPU per file, not per byte, so a partition packed with many small
    workbooks would decode them one after another.  A repartition with an explicit count
    (which adaptive execution keeps as given) puts about `files_per_task` files in a task.
    Only the path column is counted.
    """
    n = files.select("path").count()
    return files.repartition(max(1, -(-n // files_per_task)), "path")
