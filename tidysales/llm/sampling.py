"""Bounded samples of labelled texts, for operators that learn from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidysales.llm.stored import stored

#: Shares into which the hashes of a label are dealt before the smallest of all are chosen.
SHARES = 64


def sample_texts(rows: DataFrame, label: str, most: int) -> DataFrame:
    """(label, nth, text): of each label the `most` distinct texts with the smallest hashes, in their order.

    Copies count once, however many there are, so they take no places from other texts.  The sample does
    not depend on the order or partitions of the rows.
    """
    hashed = rows.select(label, "text", F.xxhash64("text").alias("hash"))
    first = hashed.select(label, "hash").distinct()
    for keys in ([label, F.pmod("hash", F.lit(SHARES))], [label]):
        first = first.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))).where(F.col("nth") <= most)
    found = hashed.join(stored(first, "sampled-hashes"), [label, "hash"])
    return found.select(label, "nth", "text").distinct().orderBy(label, "nth", "text")
