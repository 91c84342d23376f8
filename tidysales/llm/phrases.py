"""Phrase mining: runs of two to four words that belong together, by language.

1. Texts become chunks of word numbers (`encoded`), and words that occur often enough get ids; a
   phrase cannot be frequent unless each of its words is.
2. Word pairs are counted exactly with counting quotient filters (`quotient_filters`): each chunk packs
   its pairs, the filters of all chunks are merged, and every chunk learns which of its pairs are frequent.
3. Only runs of frequent pairs are then counted as phrases of three and four words, the same way.
4. Each phrase is scored by its weakest cut, and parts of nearly as frequent longer phrases are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidysales.llm.encoded import encode_texts, token_type
from tidysales.llm.quotient_filters import FILTER_SCHEMA, among, block_bits, count_keys, filters_of, merge_filters, permute, read_answer, rows_of
from tidysales.llm.stored import stored

_BYTES = np.arange(256)
#: A text falls into pieces at these; words are runs of everything else but space and tab.
BREAKS = np.isin(_BYTES, [*b".,;:!?", *range(0x0A, 0x0E)])
WORD_BYTES = ~BREAKS & ~np.isin(_BYTES, [0x20, 0x09])
#: Scores are whole numbers: twice this share of the parts' occurrences in which they stand together.
SCALE = 2_000_000


def _word_ids(row: dict) -> np.ndarray:
    """Global ids of a chunk's words in order, 0 for rare words and breaks."""
    n_words = len(row["words"])
    ids = np.zeros(n_words + 1, np.uint64)
    if row["numbers"].is_valid:
        numbers = row["numbers"].values
        ids[numbers.field(0).to_numpy() + 1] = numbers.field(1).to_numpy()
    return ids[np.frombuffer(row["tokens"].as_buffer(), token_type(n_words))]


def _pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed word pairs (0 where there is none) and their permuted form."""
    pairs = np.where((ids[:-1] > 0) & (ids[1:] > 0), (ids[:-1] << np.uint64(32)) | ids[1:], np.uint64(0))
    return pairs, permute(pairs, np.zeros_like(pairs))


def _filter_rows(row: dict, scattered: np.ndarray, lo: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    if len(scattered):
        keys, rests, counts, _ = count_keys(scattered, lo, np.ones(len(lo), np.int64))
        yield filters_of(row["chunk"].as_py(), keys, rests, counts, bits)


def _pair_filters(bits: int):
    def pair_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            pairs, scattered = _pairs(_word_ids(row))
            scattered = scattered[pairs > 0]
            yield from _filter_rows(row, scattered, np.zeros_like(scattered), bits)

    return pair_filters


def _longer_filters(bits: int):
    def longer_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids = _word_ids(row)
            pairs, scattered = _pairs(ids)
            good = (pairs > 0) & among(scattered, read_answer(row["answers"].as_py()))
            three = np.flatnonzero(good[:-1] & good[1:])
            four = np.flatnonzero(good[:-2] & good[1:-1] & good[2:])
            first = pairs[np.concatenate([three, four])]
            rest = np.concatenate([ids[three + 2], ids[four + 2] | (ids[four + 3] << np.uint64(32))])
            yield from _filter_rows(row, permute(first, rest), rest, bits)

    return longer_filters


def _numbered(words: DataFrame) -> DataFrame:
    """A stored table with ids from 1 on, without gaps: each file's rows follow those of the files before."""
    placed = words.withColumns({"file": F.col("_metadata.file_path"), "row": F.col("_metadata.row_index")})
    files = placed.groupBy("file").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(files.select("file", before.alias("start")), "word-files")
    return placed.join(starts, "file").withColumn("id", F.col("start") + F.col("row") + 1).drop("file", "row", "start")


def _frequent_phrases(merged: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, words, f) of the frequent keys of two to four packed word ids."""
    parts = F.array(
        F.shiftrightunsigned("hi", 32), F.col("hi").bitwiseAND(0xFFFFFFFF), F.col("lo").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("lo", 32)
    )
    keys = merged.where("chunk is null").select("hi", "lo", F.col("total").alias("f"), F.posexplode(parts).alias("place", "id")).where("id > 0")
    spelled = keys.join(words.select("id", "lang", "word"), "id").groupBy("hi", "lo").agg(
        F.first("lang").alias("lang"), F.first("f").alias("f"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("parts")
    )
    return spelled.select("lang", F.col("parts.word").alias("words"), "f")


def count_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, words, f) of all runs of one to four words with f >= least occurrences, and (lang, n) of all words."""
    chunks = encode_texts(texts.withColumn("label", F.lit("")), WORD_BYTES, BREAKS).drop("labels")
    held = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    held = held.select("chunk", "at", "lang", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    totals = chunks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    totals = stored(totals, "word-totals")
    bits = block_bits(totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])

    words = held.groupBy("lang", "word").agg(F.sum("count").alias("f")).where(F.col("f") >= least)
    words = stored(_numbered(stored(words, "frequent-words")), "numbered-words")
    ids = held.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("chunk").agg(F.collect_list(F.struct("at", "id")).alias("numbers"))
    chunks = chunks.join(stored(ids, "chunk-words"), "chunk", "left")

    pairs = stored(merge_filters(chunks.mapInArrow(_pair_filters(bits), FILTER_SCHEMA), bits, least), "frequent-pairs")
    answers = pairs.where("chunk is not null").groupBy("chunk").agg(F.collect_list("frequent").alias("answers"))
    longer = chunks.join(answers, "chunk").mapInArrow(_longer_filters(bits), FILTER_SCHEMA)
    longer = stored(merge_filters(longer, bits, least, answer=False), "frequent-phrases")
    single = words.select("lang", F.array("word").alias("words"), "f")
    return single.unionByName(_frequent_phrases(pairs.unionByName(longer), words)), totals


def mine_phrases(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, most: int = 2000, covered_percent: int = 80
) -> DataFrame:
    """The `most` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of two to four words with a >= `least` occurrences is cut in two in every way; the parts occur
    l and r times, and the lowest floor(2000000 * a / (l + r)) is its score (ties: the shorter first part).
    Phrases inside a longer one that has at least covered_percent of their occurrences are left out.  n counts
    all words of the language.  A-Z count as a-z, a null text is empty, a null language is `und`.
    Other columns are not read.  Without frequent phrases the result is empty.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted, totals = count_phrases(texts, least)
    counted = stored(counted.withColumn("phrase", F.array_join("words", " ")), "phrases")
    parts = counted.select("lang", "phrase", "f")

    phrases = counted.where("size(words) > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("left"), F.expr("array_join(slice(words, k + 1, 4), ' ')").alias("right"),
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    score = F.expr(f"(cast({SCALE} as decimal(38,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(20,0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))"
    covers = phrases.where("size(words) > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), F.col("a").alias("longer"))
    covers = covers.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.coalesce(F.col("longer").cast("decimal(38,0)") * 100 >= F.col("a").cast("decimal(19,0)") * covered_percent, F.lit(False))
    left = weakest.join(covers, ["lang", "phrase"], "left").where(~covered).join(totals, "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
