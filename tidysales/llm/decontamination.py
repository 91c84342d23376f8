"""Benchmark decontamination: documents that contain passages of benchmark items.

An item's windows are its runs of 13 consecutive words (a shorter item is one window).  A
document is searched for whole windows by a prefix-filtered join:

1. A bitmap of fixed size marks the benchmark's four-word shingles.  Documents are read once
   and only passages around marked shingles go on, so false marks cost work, never results.
2. A window can only occur where its rarest shingle occurs, so each window is joined on that
   one shingle, by the shingles' frequency over all documents' passages.
3. The shingle's offset fixes where the window would begin; it must fit the passage, and the
   words there must equal the window's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidysales.llm.stored import stored
from tidysales.llm.words import LETTERS_AND_DIGITS, read_words

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
#: Bits of the shingle bitmap (1 MB), whatever the size of the benchmark.
BITMAP_BITS = 1 << 23
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PASSAGES = "id long, n_words long, passages array<struct<start:int,text:string>>"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bitmap positions of every shingle of the items, with the number of its words."""
    for batch in batches:
        lengths, bits = [], []
        for words in read_words(batch.column(0), LETTERS_AND_DIGITS):
            sizes = np.diff(words.first)
            for k in range(1, SHINGLE_WORDS + 1):
                hashes = words.shingles(k)
                of = np.searchsorted(words.first, np.arange(len(hashes)), "right") - 1
                good = (np.arange(len(hashes)) + k <= words.first[of + 1]) & ((sizes[of] == k) | (k == SHINGLE_WORDS))
                found = np.unique(hashes[good] % np.uint64(BITMAP_BITS)).astype(np.int64)
                bits.append(found)
                lengths.append(np.full(len(found), k, np.int32))
        if bits:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lengths)), pa.array(np.concatenate(bits))], ["k", "bit"])


def _suspicious(bitmaps):
    """For each text the passages around marked shingles, wide enough for any window there."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = bitmaps.value
        for batch in batches:
            counts, found = [], []
            for words in read_words(batch.column(1), LETTERS_AND_DIGITS):
                counts.append(np.diff(words.first))
                near = np.zeros(len(words.hash) + 1, np.int32)
                for k, bitmap in maps.items():
                    bits = words.shingles(k) % np.uint64(BITMAP_BITS)
                    at = np.flatnonzero((bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1)
                    of = np.searchsorted(words.first, at, "right") - 1
                    low, high = words.first[of], words.first[of + 1]
                    inside = at + k <= high
                    at, low, high = at[inside], low[inside], high[inside]
                    reach = WINDOW_WORDS - k
                    np.add.at(near, np.maximum(at - reach, low), 1)
                    np.add.at(near, np.minimum(at + k + reach, high), -1)
                covered = np.cumsum(near[:-1]) > 0
                for i in range(len(words.first) - 1):
                    a, b = words.first[i], words.first[i + 1]
                    if not covered[a:b].any():
                        found.append(None)
                        continue
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered[a:b], [False]]).astype(np.int8)))
                    found.append(
                        [
                            {"start": int(x), "text": words.data[words.begin[a + x] : words.end[a + y - 1]].tobytes().decode()}
                            for x, y in zip(edges[::2], edges[1::2])
                        ]
                    )
            kind = pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string())]))
            n_words = np.concatenate(counts) if counts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(found, kind)], ["id", "n_words", "passages"])

    return passages


def _bitmaps(benchmark: DataFrame, text_col: str) -> dict[int, np.ndarray]:
    marks = benchmark.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(_marks, "k int, bit long")
    rows = marks.groupBy("k", F.bitmap_bucket_number(F.col("bit") + 1).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)).alias("bits"))
    maps: dict[int, np.ndarray] = {}
    for row in rows.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        whole = maps.setdefault(row["k"], np.zeros(BITMAP_BITS // 8, np.uint8))
        whole[(row["bucket"] - 1) * len(part) : row["bucket"] * len(part)] = part
    return maps


def _windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, window): the distinct windows of every item, each an array of words."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), _words(text_col).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    return items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW_WORDS))).alias("window")).distinct()


def _shingles(words: str, k: int = SHINGLE_WORDS) -> Column:
    """The (at, shingle) structs of all runs of k words, or of fewer if there are no more; at counts from 1."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - k + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.concat_ws(" ", F.slice(words, i, k)).alias("shingle")))


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: words, words inside occurring windows, the items they belong to.

    `contaminated` is true when at least a twentieth of the words is hit.  Null and wordless
    texts have no words and no hits; null and wordless items have no window; an item with a
    null id can hit words but is not listed.  Other columns are not read.  Document ids are
    taken to be unique.
    """
    spark = documents.sparkSession
    maps = _bitmaps(benchmark, item_text_col)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = _PASSAGES.replace("id long", f"id {texts.schema['id'].dataType.simpleString()}")
    scanned = stored(texts.mapInArrow(_suspicious(spark.sparkContext.broadcast(maps)), schema), "benchmark-passages")

    passages = scanned.select("id", F.explode("passages").alias("p")).select("id", "p.start", _words("p.text").alias("words"))
    short = [k for k in maps if k < SHINGLE_WORDS]
    found = passages.select("id", "start", "words", F.explode(_shingles("words")).alias("s"))
    context = F.slice("words", F.greatest(F.col("s.at") - WINDOW_WORDS, F.lit(0)) + 1, 2 * WINDOW_WORDS)
    found = found.select("id", "start", F.col("s.at").alias("at"), F.col("s.shingle").alias("shingle"), context.alias("context"))
    for k in short:  # items of fewer words than a shingle are looked up by all their words
        tiny = passages.where(F.size("words") >= k).select("id", "start", F.explode(_shingles("words", k)).alias("s"))
        found = found.unionByName(tiny.select("id", "start", "s.at", "s.shingle", F.split("s.shingle", " ").alias("context")))
    windows = stored(_windows(benchmark, item_col, item_text_col), "benchmark-windows")
    parts = windows.select("window").distinct().select("window", F.explode(_shingles("window")).alias("s")).select("window", "s.at", "s.shingle")
    frequency = found.join(parts.select("shingle").distinct(), "shingle", "left_semi").groupBy("shingle").count()
    parts = parts.join(frequency, "shingle", "left").groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "at", "shingle")).alias("rarest"))
    rarest = stored(parts.where("rarest.count > 0").select("window", F.col("rarest.at").alias("offset"), F.col("rarest.shingle").alias("shingle")), "benchmark-rarest")

    # where the shingle lies in its context, which a passage's head cuts on the left
    inner = F.when(F.size(F.split("shingle", " ")) < SHINGLE_WORDS, F.lit(1)).otherwise(F.least("at", F.lit(WINDOW_WORDS)))
    begin = inner - F.col("offset") + 1
    hits = found.join(rarest, "shingle").withColumn("begin", begin).where("begin >= 1 and begin + size(window) - 1 <= size(context)")
    hits = hits.where("slice(context, begin, size(window)) = window")
    hits = stored(hits.select("id", (F.col("start") + F.col("at") - F.col("offset")).alias("first"), "window").distinct(), "benchmark-hits")

    earlier = Window.partitionBy("id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    ends = hits.select("id", "first", (F.col("first") + F.size("window")).alias("end")).groupBy("id", "first").agg(F.max("end").alias("end"))
    fresh = F.greatest(F.col("end") - F.greatest("first", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    n_hit = ends.select("id", fresh.alias("fresh")).groupBy("id").agg(F.sum("fresh").alias("n_hit"))
    items = hits.select("id", "window").distinct().join(windows, "window").groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    whole = scanned.select("id", "n_words").join(n_hit, "id", "left").join(items, "id", "left")
    whole = whole.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "items": F.coalesce("items", F.array().cast("array<string>"))})
    return whole.select(
        F.col("id").alias(id_col), "n_words", "n_hit", "items", F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated")
    )
