"""Audit of sources: how far the words of each source stray from those of its language's other sources.

The vocabulary of a language, its terms that stand in enough documents, is found by refining prefixes.
First the beginnings of all terms are counted by the documents that hold them; those in too few documents
are dropped with every term behind them, and only what is left is extended to longer beginnings, until all that
remains are whole terms.  The counts of a level come from all chunks of the corpus (`quotient_filters`),
and every chunk learns which of its own beginnings go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidysales.llm.encoded import encode_texts, token_type
from tidysales.llm.quotient_filters import FILTER_SCHEMA, among, block_bits, count_keys, filters_of, merge_filters, permute, read_answer, rows_of
from tidysales.llm.stored import stored
from tidysales.llm.words import LETTERS, mix, prefix_hashes

#: Bytes of the beginnings that are counted first; each level doubles them.
FIRST_BYTES = 4
#: More bytes than any term has.
WHOLE = 1 << 40
#: Shares are whole numbers of this part of a group's terms, smoothed as if each term stood there so much more often.
SCALE = 1_000_000_000
SMOOTHING = 5
#: Numbers that a task holds or works on at once when it compares sources.
AT_ONCE = 1 << 21


def _keys(row: dict, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Permuted key of each distinct term's first `length` bytes in the chunk's language; whether it is the whole term."""
    hashes, whole = prefix_hashes(row["words"].values, length)
    language, _ = prefix_hashes(pa.array([row["lang"].as_py()]), WHOLE)
    keys = mix(hashes + mix(language))  # another mix, so that the two cannot change places
    return permute(keys, np.zeros_like(keys)), whole


def _texts_and_terms(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """For every term of the chunk in order: the number of its text, and its place among the distinct terms."""
    tokens = np.frombuffer(row["tokens"].as_buffer(), token_type(len(row["words"])))
    text = np.cumsum(tokens == 0)
    return text[tokens > 0], tokens[tokens > 0].astype(np.int64) - 1


def _prefix_filters(length: int, bits: int):
    """Per chunk, how many documents hold each beginning of `length` bytes that extends one that goes on."""

    def prefix_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            if not len(row["words"]):
                continue
            keys, _ = _keys(row, length)
            if length > FIRST_BYTES:
                before, whole = _keys(row, length // 2)
                open_terms = ~whole & among(before, read_answer(row["answers"].as_py()))
            else:
                open_terms = np.ones(len(keys), bool)
            text, term = _texts_and_terms(row)
            text, term = text[open_terms[term]], term[open_terms[term]]
            distinct, prefix = np.unique(keys, return_inverse=True)
            held = np.unique(text * len(distinct) + prefix[term]) % len(distinct)
            documents = np.bincount(held, minlength=len(distinct))
            found = documents > 0
            if found.any():
                yield filters_of(row["chunk"].as_py(), distinct[found], np.zeros(int(found.sum()), np.uint64), documents[found], bits)

    return prefix_filters


def _kept_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each kept term in each source of a chunk."""
    for row in rows_of(batches):
        words, sources = row["words"].values, row["labels"].values.dictionary_encode()
        keys, _ = _keys(row, WHOLE)
        kept = among(keys, read_answer(row["answers"].as_py()))
        text, term = _texts_and_terms(row)
        text, term = text[kept[term]], term[kept[term]]
        pairs, counts = np.unique(sources.indices.to_numpy()[text].astype(np.int64) * max(1, len(words)) + term, return_counts=True)
        source, term = np.divmod(pairs, max(1, len(words)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["lang"].as_py()] * len(pairs), pa.string()), sources.dictionary.take(pa.array(source)), words.take(pa.array(term)), pa.array(counts, pa.int64())],
            ["lang", "source", "term", "count"],
        )


def count_kept_terms(texts: DataFrame, least: int) -> DataFrame:
    """(lang, source, term, count) of every term that stands in at least `least` documents of its language.

    texts: lang, text and label (the source), none of them null.
    """
    chunks = encode_texts(texts, LETTERS, np.zeros(256, bool))
    n_terms = chunks.select(F.coalesce(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()[0]
    chunks, bits = chunks.drop("counts"), block_bits(n_terms)
    length, answers = FIRST_BYTES, None
    while True:
        asked = chunks.drop("labels") if answers is None else chunks.drop("labels").join(_gathered(answers), "chunk")
        found = stored(merge_filters(asked.mapInArrow(_prefix_filters(length, bits), FILTER_SCHEMA), bits, least), "term-prefixes")
        if found.isEmpty():
            break
        found = found.where("chunk is not null").select("chunk", "frequent")
        answers = found if answers is None else answers.unionByName(found)
        length *= 2
    if answers is None:
        return texts.select("lang", F.col("label").alias("source"), F.col("text").alias("term"), F.lit(0).cast("long").alias("count")).limit(0)
    counts = chunks.join(_gathered(answers), "chunk").mapInArrow(_kept_counts, "lang string, source string, term string, count long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))


def _gathered(answers: DataFrame) -> DataFrame:
    return answers.groupBy("chunk").agg(F.collect_list("frequent").alias("answers"))


def _share(count: Column) -> Column:
    """1 + floor(SCALE * (count + SMOOTHING) / (n + SMOOTHING * v)), exactly."""
    above = F.lit(SCALE).cast("decimal(18,0)") * (count.cast("decimal(19,0)") + SMOOTHING)
    return F.call_function("div", above, F.col("n").cast("decimal(19,0)") + F.col("v") * SMOOTHING) + 1


def _differences(absent: dict[str, np.ndarray]):
    """For rows (lang, sources, shares), one per term: the summed differences of each source to all of its language."""

    def emit(held: dict) -> pa.RecordBatch:
        langs, sources = zip(*held) if held else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(sources, pa.int32()), pa.array(list(held.values()), pa.list_(pa.int64()))], ["lang", "a", "sums"]
        )

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column(0), lang))
                none = absent[lang]
                step = max(1, AT_ONCE // len(none))
                for at in range(0, len(own), step):
                    sources, shares = own.column(1).slice(at, step), own.column(2).slice(at, step)
                    table = np.tile(none, (len(sources), 1))
                    table[np.repeat(np.arange(len(sources)), sources.value_lengths().to_numpy()), sources.flatten().to_numpy()] = shares.flatten().to_numpy()
                    for a in range(len(none)):
                        sums = np.abs(table - table[:, a : a + 1]).sum(axis=0)
                        if (lang, a) in held:
                            held[lang, a] += sums
                        else:
                            held[lang, a], size = sums, size + len(sums)
                        if size > AT_ONCE:
                            yield emit(held)
                            held, size = {}, 0
        yield emit(held)

    return differences


def audit_sources(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least: int = 30, most_terms: int = 50
) -> DataFrame:
    """How each source differs from the others of its language: (lang, source, part, item, value, rank).

    Terms are runs of letters, A-Z as a-z; a language keeps those in at least `least` of its documents.  A
    source's share of a term is a whole number of thousand millionths, smoothed.  Part `pair` has every other
    source of the language with the summed differences of all kept terms' shares; part `term` has the
    `most_terms` terms that stand out most against the whole language.  Ranks go by value, then item.  Null
    texts, languages and sources count as empty text.  A source without terms is compared all the same; where
    a language keeps no term, all its values are 0.

    The list of sources and languages is sent to every executor: the result has a row for each pair of
    sources, so the list is no longer than the root of the result.
    """
    empty = F.lit("")
    texts = documents.select(
        F.coalesce(F.col(lang_col), empty).alias("lang"), F.coalesce(F.col(text_col), empty).alias("text"), F.coalesce(F.col(source_col), empty).alias("label")
    )
    counts = stored(count_kept_terms(texts, least), "kept-terms")
    whole = stored(counts.groupBy("lang", "term").agg(F.sum("count").alias("count")), "language-terms")
    languages = whole.groupBy("lang").agg(F.count("*").alias("v"), F.sum("count").alias("n"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = texts.select("lang", F.col("label").alias("source")).distinct().join(sizes, ["lang", "source"], "left").join(languages.select("lang", "v"), "lang", "left")
    groups = groups.select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("v", F.lit(0)).alias("v"))
    groups = groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    groups = stored(groups.withColumn("absent", F.when(F.col("v") > 0, _share(F.lit(0)))), "sources")

    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "number", "term", _share(F.col("count")).alias("p"))
    usual = whole.join(languages, "lang").select("lang", "term", _share(F.col("count")).alias("q"))
    terms = shares.join(usual, ["lang", "term"]).where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    absent: dict[str, list[int]] = {}
    for row in groups.where("v > 0").orderBy("lang", "number").collect():
        absent.setdefault(row["lang"], []).append(row["absent"])
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p")).alias("in"))
    by_term = by_term.select("lang", F.col("in.number").alias("sources"), F.col("in.p").alias("shares"))
    sums = by_term.mapInArrow(_differences({k: np.array(v, np.int64) for k, v in absent.items()}), "lang string, a int, sums array<long>")
    sums = sums.select("lang", "a", F.posexplode("sums").alias("b", "sum")).groupBy("lang", "a", "b").agg(F.sum("sum").alias("sum"))

    one = groups.select("lang", "source", F.col("number").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", "item", F.coalesce("sum", F.lit(0)).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
