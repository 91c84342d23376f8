"""Intermediate tables of the corpus jobs, kept in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.sinks.storage import run_folder


#: Column that tells the rows of a stored table apart.
ROW_KEY = "_row_key"


def with_row_key(table: DataFrame) -> DataFrame:
    """The table with a whole number for each row, never null and the same on every read.

    Ids of documents may be null or repeated; this key is made from the row's file and its place there.
    The table must be read from Parquet files as it is, not joined or exploded.  Files are told apart
    by a hash: in 10,000 files of a million rows each, two rows would share a key with a
    probability of about 1 in 100,000.
    """
    # half of the hash leaves room to count on
    return table.withColumn(ROW_KEY, F.shiftright(F.xxhash64("_metadata.file_path"), 1) + F.col("_metadata.row_index"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under a fresh folder of the shared root and read it back.

    This cuts the lineage (a lost executor costs a read, not a recomputation), and the planner
    then knows the table's size in bytes, so it broadcasts the table only where it is small.
    """
    path = run_folder(df.sparkSession, name)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that the session deals shuffled rows to, and so the buckets of a table joined often."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
