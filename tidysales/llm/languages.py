"""Language identification by compression.

A text is compressed with one zstandard dictionary per language, each a stretch of raw text
in that language, and the language whose dictionary makes it smallest is chosen.  The dictionaries
come from a bounded sample of labelled texts; every text is then read whole, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysales.llm.sampling import sample_texts

#: Labelled texts per language that a dictionary may be cut from, characters taken of each, bytes of a dictionary.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 2000
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 1 << 14
#: Texts below this many bytes are compressed more thoroughly: a few bytes decide there.
SHORT_BYTES = 2048
LEVEL, SHORT_LEVEL = 3, 9
#: Least share by which the second best must be larger for a prediction to count as reliable.
MARGIN = 0.01
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """One dictionary per language, the most frequent language first.

    The distinct texts with the smallest hashes are taken, so the sample does not depend on copies, nor on
    the order or partitions of the rows.  Rows with null text or language teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    frequent = [r["lang"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    sample = sample_texts(rows.select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text")), "lang", SAMPLE_TEXTS)
    found: dict[str, bytes] = {lang: b"" for lang in frequent}
    for row in sample.collect():
        found[row["lang"]] = (found[row["lang"]] + row["text"].encode() + b"\n")[:DICTIONARY_BYTES]
    return found


def _compressors(dictionaries: dict[str, bytes], level: int, size: int) -> list[zstandard.ZstdCompressor]:
    made = []
    for raw in dictionaries.values():
        bare = {"write_content_size": 0, "write_checksum": 0, "write_dict_id": 0, "min_match": 3}
        setting = zstandard.ZstdCompressionParameters.from_level(level, source_size=size, dict_size=len(raw), **bare)
        known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=setting)
        made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=setting))
    return made


def _identify(dictionaries: dict[str, bytes]):
    languages = list(dictionaries)

    def sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
        blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors], float)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = _compressors(dictionaries, LEVEL, BLOCK_BYTES)
        short = _compressors(dictionaries, SHORT_LEVEL, SHORT_BYTES)
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_pylist()
            found = []
            for cell, known in zip(batch.column(1), letters):
                if not known or not languages:
                    found.append((UNKNOWN, 0.0, False))
                    continue
                text = bytes(cell.as_buffer())
                size = sizes(text, short if len(text) < SHORT_BYTES else whole)
                best = int(size.argmin())
                others = np.delete(size, best)
                reliable = not len(others) or others.min() >= size[best] * (1 + MARGIN)
                found.append((languages[best], float(1 / np.exp2(np.maximum(size[best] - size, -1000)).sum()), bool(reliable)))
            lang, score, reliable = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(reliable, pa.bool_())],
                ["id", "lang_pred", "score", "reliable"],
            )

    return identify


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the predicted language, its score and whether the margin is wide enough.

    A prediction with a narrow margin is rejected by `reliable` = false and still names the best
    language; equal sizes go to the language with more labelled texts.  A null text or one
    without any letter is `und`.  Other columns are not read.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double, reliable boolean"
    return texts.mapInArrow(_identify(dictionaries), schema).withColumnRenamed("id", id_col)
