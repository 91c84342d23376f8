"""Exact de-duplication against a lasting index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest.  A delivery of new rows is
reduced to one entry per text, a sort-merge anti-join drops the texts that the index holds already
(the index itself is never shuffled), and the rest is appended.  The first delivery of a text decides
which row of it stays, so published rows are never withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes with A-Z as a-z; a null text counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.unhex(F.sha2(F.encode(folded, "UTF-8"), 256))


def digested(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(digest, id, copies): one row per id and text, with how often the pair occurs."""
    pairs = rows.select(text_digest(F.col(text_col)).alias("digest"), F.col(id_col).cast("long").alias("id"))
    return pairs.groupBy("digest", "id").agg(F.count("*").alias("copies"))


class DigestIndex:
    """Digests of all texts that were ever delivered, each with the id of the row that stays.

    The files lie under `path`; a later session opens the same index by naming the same path and
    number of buckets.  `name` is the index's table in the session's catalog.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def add(self, delivery: DataFrame) -> None:
        """Append the texts of a delivery (digest, id) that the index lacks; of equal ones the largest id stays.

        Delivering rows again, after a failed run for instance, changes nothing.
        """
        texts = delivery.groupBy("digest").agg(F.max("id").alias("keep_id"))
        new = texts.join(self.spark.table(self.name).hint("merge"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def entries(self) -> DataFrame:
        """(digest, keep_id) of all texts, without the bucket layout, so that a join may split a hot digest."""
        return self.spark.read.schema("digest binary, keep_id long").parquet(self.path)


def decide(delivered: DataFrame, index: DigestIndex) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of delivered rows (digest, id, copies), all of them indexed.

    group_size counts every delivered row of the text.  A row stays when the index names its id; rows
    without an id stay only where no row of their text has one.
    """
    groups = delivered.groupBy("digest").agg(F.sum("copies").alias("group_size")).join(index.entries(), "digest")
    found = delivered.select("digest", "id").join(groups, "digest")
    return found.select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
