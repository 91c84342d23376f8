"""Writes: raw landings by day, curated overwrites, SQL tables, and a shared work folder.

Jobs that must store intermediate tables write them under the cluster's shared checkpoint
folder (`spark.checkpoint.dir`), never on a machine-local disk, so that a lost executor
or a restarted driver finds them.  A fresh sub-folder is taken per run.
"""

from __future__ import annotations

import contextlib
import posixpath
import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EmptyLandingError(RuntimeError):
    """A landing or overwrite with no rows was refused."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only a local-mode session without that setting gets a fresh temporary folder, which is
    then also set as its checkpoint folder; a cluster session without it is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidysales-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace everything stored at path with the rows of df, in one write."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


OPEN_FILES = 32
_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextlib.contextmanager
def open_partition_files(spark: SparkSession, most: int = OPEN_FILES):
    """Let each write task keep up to `most` partition files open during the block, instead of sorting its rows.

    Rows of further partitions are still sorted by Spark, so every partition gets one file
    per task.  Parquet needs at least 1 MB of heap per open file, which bounds `most`.  A
    session that names its own number keeps it.
    """
    if spark.conf.get(_OPEN_FILES_CONF, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_CONF, str(most))
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_CONF)


def gather_partitions(df: DataFrame, partition_by: Sequence[str] = ("dataset", "ingest_date")) -> DataFrame:
    """Rows gathered in few tasks per partition and ordered by partition within each task.

    For rows that are multiplied before they are landed: the shuffle and the sort then see
    each row once, and `land_partitions(rebalance=False)` writes the result as it comes.
    """
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)


def refuse_empty(df: DataFrame, root: str) -> None:
    """Fail when df has no rows to land at root."""
    if not df.take(1):
        raise EmptyLandingError(f"refusing to land an empty dataset at {root}")


def land_partitions(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = ("dataset", "ingest_date"),
    require: bool = True,
    rebalance: bool = True,
) -> None:
    """Write rows under their partitions, replacing only the partitions that receive rows.

    Dynamic partition overwrite keeps every other day and dataset as stored.  With no rows it
    would silently keep the old partition, so an empty landing is refused first.  The
    rebalance hint gathers each partition's rows in few tasks (few files per folder, instead
    of one file per task and folder) and lets adaptive execution split a hot day over
    several tasks.  A caller whose rows already come partition by partition (gathered before
    a row expansion, say) passes rebalance=False; they are then written without another sort.
    """
    if require:
        refuse_empty(df, root)
    with contextlib.nullcontext() if rebalance else open_partition_files(df.sparkSession):
        (
            (df.hint("rebalance", *partition_by) if rebalance else df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(root)
        )


def _table_details(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {r["col_name"]: r["data_type"] for r in rows if r["col_name"] in ("Location", "Type")}


def _same_location(stored: str, path: str) -> bool:
    """Whether two folder names, with or without scheme and authority, mean the same folder."""
    a, b = urlsplit(stored), urlsplit(path)
    same_store = all(not x or not y or x == y for x, y in ((a.scheme, b.scheme), (a.netloc, b.netloc)))
    return same_store and posixpath.normpath(a.path) == posixpath.normpath(b.path)


def register_sql_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the Parquet files at path queryable by name, as an external table.

    An existing entry over the same files is refreshed, so SQL sees their latest write.  An
    external entry over other files is re-pointed (dropping an external table removes its
    catalog entry only, never files); a managed table of that name is left alone and is an
    error.
    """
    if spark.catalog.tableExists(name):
        details = _table_details(spark, name)
        if _same_location(details.get("Location", ""), path):
            spark.catalog.refreshTable(name)
            return
        if details.get("Type", "").upper() != "EXTERNAL":
            raise RuntimeError(f"table {name} exists and is not an external table over {path}")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


_REBASE_CONFS = (
    "spark.sql.parquet.datetimeRebaseModeInWrite",
    "spark.sql.parquet.int96RebaseModeInWrite",
)


@contextlib.contextmanager
def proleptic_parquet_writes(spark: SparkSession):
    """Write Parquet dates and timestamps in the proleptic Gregorian calendar, unrebased.

    CORRECTED is Spark's default; a session that was set to LEGACY is switched for the
    duration of the block and restored afterwards.
    """
    saved = {k: spark.conf.get(k, None) for k in _REBASE_CONFS}
    try:
        for k in _REBASE_CONFS:
            spark.conf.set(k, "CORRECTED")
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def read_proleptic(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet without calendar rebasing of old dates and timestamps."""
    return (
        spark.read.option("datetimeRebaseMode", "CORRECTED")
        .option("int96RebaseMode", "CORRECTED")
        .parquet(path)
    )


def utc_text(ts_col, spark: SparkSession):
    """A timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    as_utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), ts_col.cast("timestamp_ntz"))
    return F.date_format(as_utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def read_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """A store partitioned by dataset and ingest_date, with typed partition columns."""
    return (
        spark.read.parquet(root)
        .withColumn("dataset", F.col("dataset").cast("string"))
        .withColumn("ingest_date", F.col("ingest_date").cast("date"))
    )


def split_datasets(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Store raw rows split by dataset and day, then count what each partition holds.

    Reading a partition returns exactly the rows written to it, so the counts per
    (dataset, ingest_date) equal those of the input, and no partition exists for a pair
    without rows.  Partition columns come back from the folder names, so the count reads
    no data columns.
    """
    land_partitions(raw, root)
    stored = read_partitioned(spark, root)
    return stored.groupBy("dataset", "ingest_date").agg(F.count(F.lit(1)).alias("rows"))


def reland_day(spark: SparkSession, store_root: str, new_rows: DataFrame) -> DataFrame:
    """Land one day's rows into a store; each dataset present replaces its partition of that day.

    A dataset of the day without new rows keeps its stored rows (its partition is not
    touched), other days stay exactly as stored, and no new rows at all is an error that
    changes nothing.  Returns the whole store read back, in the raw column order.
    """
    columns = new_rows.columns
    land_partitions(new_rows, store_root)
    return read_partitioned(spark, store_root).select(*columns)


def calendar_roundtrip(spark: SparkSession, values: DataFrame, path: str) -> DataFrame:
    """Write dates and timestamps to Parquet and read them back, both as ISO text.

    values: kind ('date' or 'timestamp'), day (date) and ts (timestamp); one of day and ts
    is set.  The written text is computed before the write and stored beside the values,
    so each row pairs what was written with what the file gives back.  Dates and
    timestamps are written and read in the proleptic Gregorian calendar without rebasing;
    timestamps are rendered in UTC whatever the session time zone.
    """
    def text(day, ts):
        return F.when(F.col("kind") == "date", F.date_format(day, "yyyy-MM-dd")).otherwise(utc_text(ts, spark))

    stamped = values.select("kind", "day", "ts", text(F.col("day"), F.col("ts")).alias("written"))
    with proleptic_parquet_writes(spark):
        stamped.write.mode("overwrite").parquet(path)
    back = read_proleptic(spark, path)
    return back.select("kind", "written", text(F.col("day"), F.col("ts")).alias("read_back"))
