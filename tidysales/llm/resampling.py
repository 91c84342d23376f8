"""Importance resampling: draw texts that look like a target corpus.

Two generative models, bags of hashed word n-grams, are counted over all target texts and over
all raw texts.  A text's log-weight is the log ratio of its chances under both.  Adding Gumbel
noise and keeping the largest sums draws without replacement, in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysales.llm.stored import stored
from tidysales.llm.words import NOT_SPACE, Words, mix, read_words

#: Hashed n-grams (one and two words), and pseudo-counts given to each.
BUCKETS = 10_000
PRIOR = 1.0
#: Parts that one range of sums is cut into in the search for the last one drawn.
_CUTS = 1024


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word and pair of words."""
    counts = np.diff(words.first)
    of = np.repeat(np.arange(len(counts)), counts)
    pairs = words.shingles(2)
    inside = of[: len(pairs)] == of[1 : len(pairs) + 1]
    hashes = np.concatenate([words.hash, pairs[inside]])
    return np.concatenate([of, of[: len(pairs)][inside]]), (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for words in read_words(batch.column(0), NOT_SPACE):
            total += np.bincount(_ngrams(words)[1], minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], ["bucket", "count"])


def ngram_model(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of each bucket, from all texts."""
    counted = texts.select(text_col).mapInArrow(_count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count"))
    counts = np.full(BUCKETS, PRIOR)
    for row in counted.collect():  # at most BUCKETS rows
        counts[row["bucket"]] += row["count"]
    return np.log(counts / counts.sum())


def _weigh(ratio: np.ndarray, seed: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [np.empty(0)]
            for words in read_words(batch.column(1), NOT_SPACE):
                of, bucket = _ngrams(words)
                weights.append(np.bincount(of, ratio[bucket], len(words.first) - 1))
            weight = np.concatenate(weights)
            keys = np.asarray(batch.column(2)).astype(np.int64).view(np.uint64)
            chance = ((mix(mix(keys) + np.uint64(seed)) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53
            columns = [batch.column(0), pa.array(weight), pa.array(weight - np.log(-np.log(chance)))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "log_weight", "key"])

    return weigh


def _last_drawn(keys: DataFrame, count: int) -> tuple[float, int]:
    """The count-th largest (key, tie) of a stored table, by counting ever smaller ranges of keys.

    Each pass brings _CUTS numbers at most to the driver; a range that cannot be cut further holds
    equal keys, which their distinct ties tell apart.
    """
    rows, column = keys, "key"
    found = []
    while len(found) < 2:
        low, high = rows.agg(F.min(column), F.max(column)).first()
        while low < high:
            width = (high - low) / _CUTS
            cut = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(width)), F.lit(_CUTS - 1)).alias("cut")
            ranges = rows.groupBy(cut).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("cut")).collect()
            for part in ranges:
                if part["n"] >= count:
                    break
                count -= part["n"]
            rows, low, high = rows.where(F.col(column).between(part["low"], part["high"])), part["low"], part["high"]
        found.append(low)
        rows, column = rows.where(F.col(column) == low), "tie"
    return found[0], found[1]


def resample(documents: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """One row per document: its log-weight, its perturbed key, and whether it is drawn.

    The `share` of all documents with the largest keys is drawn, rounded down; equal keys go to
    the larger hash of the id.  Null and blank texts have a log-weight of 0.  The noise depends on
    the id and the seed only.  Other columns are not read; an empty target makes all weights alike.
    """
    ratio = ngram_model(target, text_col) - ngram_model(documents, text_col) if not target.isEmpty() else np.zeros(BUCKETS)
    tie = F.xxhash64(F.col(id_col).cast("string"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), tie.alias("tie"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, log_weight double, key double"
    weighed = stored(texts.mapInArrow(_weigh(ratio, seed), schema), "resampling-keys").withColumn("tie", F.xxhash64(F.col("id").cast("string")))
    count = int(weighed.count() * share)
    if count:
        key, last = _last_drawn(weighed, count)
        drawn = (F.col("key") > key) | ((F.col("key") == key) & (F.col("tie") >= last))
    else:
        drawn = F.lit(False)
    return weighed.select(F.col("id").alias(id_col), "log_weight", "key", drawn.alias("selected"))
