"""Preparation of a training corpus: what to drop, what to redact, and the tokens of the rest.

Each stage takes (spark, documents, tables_dir) and returns the documents that it keeps, with all
their columns; the last one returns their tokens.  `run` stores every stage's result and reads it
back for the next.  Documents are told apart by their place in the stored table, as ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysales.llm.credentials import redact_secrets
from tidysales.llm.decontamination import find_benchmark_passages
from tidysales.llm.ngram_join import group_near_duplicates
from tidysales.llm.pieces import default_model, load_vocabulary, sample_segmentations
from tidysales.llm.stored import ROW_KEY, stored, with_row_key
from tidysales.llm.toxicity import TOXIC_FROM, learn_toxicity, score_toxicity
from tidysales.sources.tables import read_table


def _keep(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose row keys are in `kept`, without the key."""
    kept = stored(kept.select(ROW_KEY), "kept").hint("merge")  # grows with the documents
    return rows.join(kept, ROW_KEY, "left_semi").drop(ROW_KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the network, trained on the labelled ones, scores as toxic."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    rows = with_row_key(docs)
    return _keep(rows, score_toxicity(rows, model, ROW_KEY).where(F.col("score") < TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, a null one only if there is no other."""
    rows = with_row_key(docs)
    groups = group_near_duplicates(rows, ROW_KEY).join(rows.select(ROW_KEY, "doc_id"), ROW_KEY)
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", ROW_KEY)).alias("first")
    return _keep(rows, groups.groupBy("component_id").agg(first).select("first.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    rows = with_row_key(docs)
    found = find_benchmark_passages(rows, read_table(spark, sf_dir, "benchmark"), ROW_KEY)
    return _keep(rows, found.where("not contaminated"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a placeholder; n_chars follows the new text."""
    clean = redact_secrets(with_row_key(docs), ROW_KEY)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document that is left."""
    return sample_segmentations(docs, load_vocabulary(default_model())[0])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
