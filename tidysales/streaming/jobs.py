"""Structured Streaming over raw rows as they land.

Every job reads the landing folder as a file stream with a declared schema (no inference),
keeps its progress and state in a checkpoint folder, and writes idempotently: a micro-batch
that is replayed after a restart replaces its own output instead of adding to it.  Rows that
are only added go to an output partition named after the batch id; tables of latest values
are upserted by key (`upsert_batch`).  Results do not depend on
how the input is cut into batches: counts add up, and the latest value of a cell is chosen
by an ordering of the rows, not by arrival.

The `run_*` functions process everything present and stop (an available-now trigger), as a
scheduled catch-up does; for continuous operation, compose the stream builders
(`raw_stream`, `sales_unpivot_stream`, `landing_counts_stream`, `latest_volume_stream`)
with a writer and trigger of your own.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidysales.config import MONTH_COLUMNS, RAW_IDS_AND_LANDING
from tidysales.functions.dates import utc_date
from tidysales.operators.quality import quarantine_split
from tidysales.operators.reshape import raw_to_long
from tidysales.sinks.storage import gather_partitions, land_partitions
from tidysales.sources.tables import RAW_SCHEMA, table_path

#: Files that one micro-batch takes at most, so that a first run over a full folder goes in steps.
FILES_PER_BATCH = 1000
#: Parts of an upserted table; a batch rewrites those that hold its keys.
BUCKETS = 256

CELL_KEY = ("dataset", "source_file", "COMBUSTIVEL", "ANO", "REGIAO", "ESTADO", "month")


def raw_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH):
    """Raw rows of a landing folder as a stream, oldest files first, with the declared schema.

    `folder` may also be what `stored_table` gives for a table that is one file or a folder of files.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", pattern).option("maxFilesPerTrigger", files_per_batch)
    if "{" in posixpath.basename(folder):
        reader = reader.option("basePath", posixpath.dirname(folder))  # where partition folders begin below a pattern
    return reader.parquet(folder)


def stored_table(tables_dir: str, name: str) -> str:
    """A stored table as the source of a stream, be it one Parquet file or a folder of files.

    A file stream takes a folder or a path pattern, but no single file, so this is a pattern that
    only the table's own path matches.
    """
    folder, _, file = table_path(tables_dir, name).rpartition("/")
    return f"{folder}/{{{file}}}"


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, checkpoint: str, available_now: bool = True, spark: SparkSession | None = None):
    """Start a stream; with available_now, process everything present and stop.

    Stateful jobs pass their session: their state then lives in RocksDB on local disk,
    checkpointed to the shared folder, instead of in executor memory, unless the session
    already names a state store.  The choice is kept in the checkpoint, so a restart uses
    the same store.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if spark is not None and spark.conf.get(STATE_STORE_CONF, None) in (None, ""):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
        try:
            query = writer.start()
        finally:
            spark.conf.unset(STATE_STORE_CONF)
    else:
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ upserts


def upsert_batch(changed: DataFrame, batch_id: int, keys: Sequence[str], spread: Sequence[str], table: str, work: str) -> None:
    """Put a batch's rows in the place of the table's rows with the same keys (NULL equal to NULL).

    The table is split into BUCKETS parts by the `spread` columns, some of the keys, and only
    the parts with changed keys are rewritten.  Their new content is first completed under
    `work` and marked with the batch id.  A batch that stops while it replaces the parts is
    replayed from there, so no stored row is lost.
    """
    spark = changed.sparkSession
    done = _read_or_empty(spark, f"{work}/ready", "batch_id long")
    if done.where(F.col("batch_id") == batch_id).isEmpty():
        bucket = F.pmod(F.xxhash64(*spread), F.lit(BUCKETS)).cast("int")
        stamped = changed.withColumn("bucket", bucket).withColumn("batch_id", F.lit(batch_id).cast("long"))
        stamped.write.mode("overwrite").parquet(f"{work}/changed")
        new = spark.read.parquet(f"{work}/changed")
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        old = _read_or_empty(spark, table, new.schema).where(F.col("bucket").isin(touched))
        values = [c for c in new.columns if c not in (*keys, "bucket")]
        merged = old.unionByName(new).groupBy("bucket", *keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
        merged.select("bucket", *keys, "v.*").write.mode("overwrite").parquet(f"{work}/merged")
        spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(f"{work}/ready")
    land_partitions(spark.read.parquet(f"{work}/merged"), table, ("bucket",), require=False)


# ------------------------------------------------------------------ continuous unpivot


def sales_unpivot_stream(stream: DataFrame) -> DataFrame:
    """Long rows of streamed raw rows; created_at is the time of the row's micro-batch."""
    return raw_to_long(stream, keep=("dataset", "ingest_date", "source_file"), created_at=None)


def run_sales_unpivot(spark, source: str, sink: str, checkpoint: str, pattern="*.parquet", files_per_batch=FILES_PER_BATCH):
    """Append the long form of every landed raw row to a table partitioned by dataset and day.

    Each micro-batch is written as a batch job, under dataset=/ingest_date=/batch_id=
    folders with dynamic overwrite: a batch replayed after a restart replaces exactly its
    own files, and the batch write gets adaptive execution (the rebalance hint gathers a
    folder's rows in few tasks and splits a hot day), which a file sink does not.  The wide
    rows are gathered before the unpivot, so the shuffle and the sort handle one row per raw row.
    """
    raw = raw_stream(spark, source, pattern, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        long = sales_unpivot_stream(gather_partitions(batch)).withColumn("batch_id", F.lit(batch_id))
        land_partitions(long, sink, UNPIVOT_PARTITIONS, require=False, rebalance=False)

    _run(raw.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return read_unpivot_sink(spark, sink)


UNPIVOT_PARTITIONS = ("dataset", "ingest_date", "batch_id")


def read_unpivot_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of the long table written by completed batches."""
    return spark.read.parquet(sink).select(
        "dataset", F.col("ingest_date").cast("date").alias("ingest_date"), "source_file", "year_month", "uf",
        "product", "unit", "volume", "created_at",
    )


# ------------------------------------------------------------------ landing counts


RUN_KEY = ("dataset", "ingest_date", "run_id")


def landing_counts_stream(stream: DataFrame) -> DataFrame:
    """Running counts per dataset, day and run: all rows, on time and late.

    A row is late when the UTC day of landed_at is more than one day after ingest_date.
    Late rows are counted, never dropped, so there is no watermark; the state holds three
    numbers per run, spread over all partitions.
    """
    late = F.datediff(utc_date(F.col("landed_at")), F.col("ingest_date")) > 1
    return stream.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~late, 1)).alias("on_time_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )


def run_landing_counts(spark, source: str, table: str, checkpoint: str, pattern="*.parquet", files_per_batch=FILES_PER_BATCH):
    """Keep the table of running counts up to date: one row per run."""
    counts = landing_counts_stream(raw_stream(spark, source, pattern, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, RUN_KEY, RUN_KEY[:2], table, f"{checkpoint}/upsert")

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, spark=spark)
    return read_landing_counts(spark, table)


def read_landing_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts per dataset and day, with the number of runs."""
    return spark.read.parquet(table).groupBy("dataset", "ingest_date").agg(
        *[F.sum(c).alias(c) for c in ("rows", "on_time_rows", "late_rows")], F.count("run_id").alias("runs")
    )


# ------------------------------------------------------------------ latest cell values


def cells(stream: DataFrame) -> DataFrame:
    """One row per raw row and month cell, with its landing columns."""
    numbered = [F.col(m).alias(str(i)) for i, m in enumerate(MONTH_COLUMNS, start=1)]
    keep = ["dataset", "source_file", "COMBUSTIVEL", "ANO", "REGIAO", "ESTADO", "landed_at", "ingest_date", "run_id"]
    return (
        stream.select(*keep, *numbered)
        .unpivot(keep, [str(i) for i in range(1, 13)], "month", "volume")
        .withColumn("month", F.col("month").cast("int"))
    )


ROW_KEY = CELL_KEY[:-1]


def latest_volume_stream(stream: DataFrame) -> DataFrame:
    """Per sheet row identity, the latest landed value of each of its twelve month cells.

    For every month the maximum of the struct (landed_at, run_id, volume, ingest_date) picks
    the row with the latest landed_at, ties going to the larger run_id and then the larger
    volume (NULL lowest), whatever order rows arrive in, so a late row never replaces a newer
    one.  Keeping the twelve maxima in one state entry per row identity (instead of one per
    cell) shuffles and stores one row per raw row; `read_latest_volume` unpivots them.
    """
    picks = [
        F.max(F.struct("landed_at", "run_id", F.col(m).alias("volume"), "ingest_date")).alias(f"m{i}")
        for i, m in enumerate(MONTH_COLUMNS, start=1)
    ]
    return stream.groupBy(*ROW_KEY).agg(*picks)


def run_latest_volume(spark, source: str, table: str, checkpoint: str, pattern="*.parquet", files_per_batch=FILES_PER_BATCH):
    """Keep the cell table up to date: one row per sheet row identity, replaced when a value changes."""
    latest = latest_volume_stream(raw_stream(spark, source, pattern, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, ROW_KEY, ROW_KEY[:2], table, f"{checkpoint}/upsert")

    _run(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint, spark=spark)
    return read_latest_volume(spark, table)


def read_latest_volume(spark: SparkSession, table: str) -> DataFrame:
    """The cell table as of its last batch, one row per month."""
    months = [f"m{i}" for i in range(1, 13)]
    cells_long = spark.read.parquet(table).unpivot(list(ROW_KEY), months, "m", "c")
    return cells_long.select(
        *ROW_KEY,
        F.substring("m", 2, 2).cast("int").alias("month"),
        F.col("c.volume").alias("volume"),
        F.col("c.landed_at").alias("landed_at"),
        F.col("c.ingest_date").alias("ingest_date"),
        F.col("c.run_id").alias("run_id"),
    )


# ------------------------------------------------------------------ quarantine


def run_quarantine(
    spark, source: str, long_table: str, quarantine_table: str, checkpoint: str, pattern="*.parquet",
    files_per_batch=FILES_PER_BATCH,
):
    """Validate rows as they land: good rows go on, unpivoted, to the long table; bad ones to quarantine.

    Each batch overwrites its own batch-id partition of both tables, so a replayed batch
    neither loses nor repeats rows.  Each of the two writes reads the batch's files.
    """
    raw = raw_stream(spark, source, pattern, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = quarantine_split(batch.withColumn("batch_id", F.lit(batch_id)))
        long = raw_to_long(good, keep=("dataset", "ingest_date", "source_file", "batch_id"))
        for df, path in ((long, long_table), (bad, quarantine_table)):
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    _run(raw.writeStream.foreachBatch(write), checkpoint)
    return read_quarantine(spark, quarantine_table)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Quarantined rows with their reasons (empty when no batch quarantined anything)."""
    schema = StructType(
        [*RAW_SCHEMA.fields, StructField("reasons", ArrayType(StringType())), StructField("batch_id", LongType())]
    )
    return _read_or_empty(spark, table, schema).select(*RAW_IDS_AND_LANDING, "reasons")


def read_long_table(spark: SparkSession, table: str) -> DataFrame:
    """Long rows passed on by the validating stream."""
    return spark.read.parquet(table).drop("batch_id")


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
