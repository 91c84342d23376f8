"""Texts as numbers: chunks of some megabytes, each with the distinct words it holds.

Jobs that go over the words of a corpus several times read these chunks instead of the texts.
They are stored in buckets by their key, so whatever is learned about a chunk's words joins
it again without moving the chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysales.llm.stored import shuffle_partitions
from tidysales.llm.words import CAPITALS, Words, read_words
from tidysales.sinks.storage import run_folder

#: Bytes of text to a chunk; one that is longer is a chunk of its own.
CHUNK_BYTES = 1 << 21
#: Columns: the chunk's key and language, its distinct words with their occurrences, the place of each
#: text's word among them from 1 on, and the label of each text.
CHUNK_SCHEMA = "lang string, words array<string>, counts array<int>, tokens binary, labels array<string>"


def _spelled(words: Words, at: np.ndarray) -> pa.Array:
    """The words at these places as text, A-Z as a-z."""
    begin, length = words.begin[at], words.end[at] - words.begin[at]
    offsets = np.concatenate([[0], np.cumsum(length)])
    letters = words.data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)]
    letters = np.where(CAPITALS[letters], letters + 32, letters).astype(np.uint8)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))


def _tokens(words: Words, place: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Places of the words from 1 on; a 0 for each text's end and for each gap that holds a break."""
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    gaps = np.diff(text_of, prepend=0)
    if breaks.any():
        seen = np.concatenate([[0], np.cumsum(breaks[words.data])])
        gaps[1:] += seen[words.begin[1:]] > seen[words.end[:-1]]
    tokens = np.zeros(len(place) + int(gaps.sum()), np.uint32)
    tokens[np.arange(len(place)) + np.cumsum(gaps)] = place + 1
    return tokens


def _encode(word_bytes: np.ndarray, breaks: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for i, lang in enumerate(langs.dictionary):
                own = batch.take(pa.array(np.flatnonzero(langs.indices.to_numpy(zero_copy_only=False) == i)))
                for words in read_words(own.column(1), word_bytes, CHUNK_BYTES):
                    _, at, place, counts = np.unique(words.hash, return_index=True, return_inverse=True, return_counts=True)
                    tokens = _tokens(words, place, breaks).astype(token_type(len(at)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang.as_py()]),
                            pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), _spelled(words, at)),
                            pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), pa.array(counts, pa.int32())),
                            pa.array([tokens.tobytes()]),
                            pa.array([own.column(2)[words.rows.start : words.rows.stop].to_pylist()], pa.list_(pa.string())),
                        ],
                        ["lang", "words", "counts", "tokens", "labels"],
                    )

    return encode


def token_type(n_words: int) -> type:
    """Number type of the tokens of a chunk with so many distinct words."""
    return np.uint16 if n_words < 1 << 16 else np.uint32


def encode_texts(texts: DataFrame, word_bytes: np.ndarray, breaks: np.ndarray) -> DataFrame:
    """Chunks of texts (lang, text, label), neither lang nor label null: `chunk` and the columns of CHUNK_SCHEMA.

    Words are runs of bytes that word_bytes marks; `breaks` marks bytes that part a text into pieces.
    """
    chunks = texts.select("lang", "text", "label").mapInArrow(_encode(word_bytes, breaks), CHUNK_SCHEMA)
    return bucketed(chunks.withColumn("chunk", F.monotonically_increasing_id()), "chunk", "chunks")


def bucketed(rows: DataFrame, key: str, name: str, prepare: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> DataFrame:
    """Rows stored in buckets by a key and read back: joins on that key do not shuffle them again.

    `prepare` is applied before they are stored, when the rows of a key are already together.
    """
    spark = rows.sparkSession
    path, buckets = run_folder(spark, name), shuffle_partitions(spark)
    table = path.rpartition("/")[2].replace("-", "_")
    prepare(rows.repartition(buckets, key)).write.format("parquet").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return spark.table(table)
