"""The corpus jobs over a folder of tables: documents, labels, benchmark, pages and the others.

Every job takes (spark, tables_dir), where the folder holds one Parquet table per name, and
runs its operator over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm import neighbours
from tidysales.llm.credentials import report_secrets
from tidysales.llm.decontamination import find_benchmark_passages
from tidysales.llm.digest_index import DigestIndex, decide, digested
from tidysales.llm.divergence import audit_sources
from tidysales.llm.languages import identify_languages, learn_dictionaries
from tidysales.llm.ngram_join import group_near_duplicates
from tidysales.llm.phrases import mine_phrases
from tidysales.llm.pieces import default_model, load_vocabulary, sample_segmentations
from tidysales.llm.resampling import resample
from tidysales.llm.stored import ROW_KEY, shuffle_partitions, stored, with_row_key
from tidysales.llm.toxicity import TOXIC_FROM, learn_toxicity, score_toxicity
from tidysales.llm.warc import read_archives, write_archives
from tidysales.sinks.storage import run_folder
from tidysales.sources.tables import read_table


#: Documents whose crc32(id) leaves this remainder by 4 are held out of all training.
HELD_OUT = 2


def _held_out() -> Column:
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == HELD_OUT


def _with_ids(rows: DataFrame, found: DataFrame) -> DataFrame:
    """What was found for each row key, under the ids of the documents."""
    return rows.select(ROW_KEY, "doc_id").join(found, ROW_KEY).drop(ROW_KEY)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score, learned from the labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(documents, read_table(spark, tables_dir, "labels").where(~_held_out()))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its predicted language, learned from the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    found = identify_languages(documents, learn_dictionaries(documents.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "reliable")


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words that stand in benchmark passages, and whether they are too many."""
    rows = with_row_key(read_table(spark, tables_dir, "documents"))
    found = _with_ids(rows, find_benchmark_passages(rows, read_table(spark, tables_dir, "benchmark"), ROW_KEY))
    listed = F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), listed.alias("items_sha256"), "contaminated")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one (those whose id 20 divides)."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the credentials found in it."""
    rows = with_row_key(read_table(spark, tables_dir, "documents"))
    return _with_ids(rows, report_secrets(rows, ROW_KEY))


def warc_revisits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into WARC archives, repeated payloads as revisits, and list what they hold."""
    folder = run_folder(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder)


def ngram_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near duplicates (5 words, 80 %)."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))


def sentencepiece_sampling(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every whole document, with their inclusion scores and the digest of what they decode to."""
    vocabulary, spellings = load_vocabulary(model_file or default_model())
    return sample_segmentations(read_table(spark, tables_dir, "documents"), vocabulary, spellings=spellings)


def importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the texts labelled as good, and whether it was drawn.

    Half of the corpus is drawn; the model of good texts is learned from all documents labelled so.
    """
    documents = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").hint("merge")  # grows with the corpus
    return resample(documents, documents.join(good, "doc_id", "left_semi"), share=0.5)


def exact_dedup(spark: SparkSession, tables_dir: str, index: DigestIndex | None = None) -> DataFrame:
    """Every document with the one of its text that stays: the largest id, or the one that `index` holds already.

    The documents are delivered to the index newest ids first, in two deliveries; without an index, a new
    one is started under the shared folder.
    """
    if index is None:
        folder = run_folder(spark, "digest-index")
        index = DigestIndex(spark, folder.rpartition("/")[2].replace("-", "_"), folder, shuffle_partitions(spark))
    texts = stored(digested(read_table(spark, tables_dir, "documents")), "digests")
    middle = texts.agg(F.percentile_approx("id", 0.5)).first()[0]
    newer = F.coalesce(F.col("id") > F.lit(middle).cast("long"), F.lit(False))
    index.add(texts.where(newer))
    index.add(texts.where(~newer))
    return decide(texts, index).withColumnRenamed("id", "doc_id")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's words stray from those of the other sources of its language."""
    return audit_sources(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
