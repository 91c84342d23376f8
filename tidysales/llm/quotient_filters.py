"""Counting quotient filters: exact counts of number keys, packed by sorting out what the order tells.

A key is a pair of 64-bit numbers (hi, lo).  An invertible permutation scatters keys evenly.  The
leading bits of a permuted key name its block, the next ones (the quotient) its slot there, which is
stored as the number of entries of each slot; the remainder is stored in full, so nothing is lost and
the key can be restored.  Counters take a byte; larger ones stand in a list of their own.

Each chunk of a corpus makes one small filter per block.  The filters of a block, all sorted the same
way, are merged in one task, whose size the number of blocks bounds.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidysales.llm.words import mix, unmix

#: Entries that the filters of one block hold together, about; the number of blocks follows from it.
BLOCK_ENTRIES = 1 << 20
#: Least number of leading bits that name a block.
LEAST_BITS = 4
_HEADER = struct.Struct("<IBBBB")
_MANY = 255

FILTER_SCHEMA = "chunk long, block long, filter binary"
MERGED_SCHEMA = "chunk long, frequent binary, hi long, lo long, total long"


def block_bits(entries: int) -> int:
    """Leading bits that name a block, when all filters together hold at most so many entries."""
    return max(LEAST_BITS, (entries // BLOCK_ENTRIES).bit_length())


def permute(hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
    """The scattered form of hi; with lo it restores the key."""
    return mix(hi + mix(lo))


def _restore(scattered: np.ndarray, lo: np.ndarray) -> np.ndarray:
    return unmix(scattered) - mix(lo)


def count_keys(scattered: np.ndarray, lo: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts; also the group number of each given entry."""
    order = np.lexsort((lo, scattered)) if lo.any() else np.argsort(scattered, kind="stable")
    s, r = scattered[order], lo[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (r[1:] != r[:-1])
    first = np.flatnonzero(new)
    group = np.empty(len(s), np.int64)
    group[order] = np.cumsum(new) - 1
    return s[first], r[first], np.add.reduceat(counts[order], first) if len(s) else counts, group


def _narrow(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _widen(data: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width if width else 0, 8), np.uint8)
    out[:, :width] = data.reshape(-1, width) if width else 0
    return out.reshape(-1).view("<u8")


def _bytes_for(most: int) -> int:
    return -(-int(most).bit_length() // 8)


def pack(scattered: np.ndarray, lo: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """One block's filter from its distinct keys in order, at least one, and their counts."""
    slots = max(1, (len(scattered) - 1).bit_length())
    rest = 64 - bits - slots
    slot = (scattered >> np.uint64(rest)) & np.uint64((1 << slots) - 1)
    runs = np.bincount(slot.astype(np.int64), minlength=1 << slots)
    runs = runs.astype(np.min_scalar_type(int(runs.max())))
    widths = runs.itemsize, _bytes_for((1 << rest) - 1), _bytes_for(lo.max())
    many = counts >= _MANY
    return b"".join([
        _HEADER.pack(len(scattered), slots, *widths),
        runs.tobytes(),
        _narrow(scattered & np.uint64((1 << rest) - 1), widths[1]),
        _narrow(lo, widths[2]),
        np.where(many, _MANY, counts).astype(np.uint8).tobytes(),
        counts[many].astype("<u8").tobytes(),
    ])


def unpack(packed: bytes, block: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys and counts that pack was given."""
    n, slots, run_width, rest_width, lo_width = _HEADER.unpack_from(packed)
    ends = np.cumsum([_HEADER.size, run_width << slots, n * rest_width, n * lo_width, n]).tolist()
    data = np.frombuffer(packed, np.uint8)
    runs, rest, lo, few = (data[a:b] for a, b in zip(ends, ends[1:]))
    shift = 64 - bits - slots
    slot = np.repeat(np.arange(1 << slots, dtype=np.uint64), runs.view(f"<u{run_width}"))
    scattered = (np.uint64(block) << np.uint64(64 - bits)) | (slot << np.uint64(shift)) | _widen(rest, rest_width)
    counts = few.astype(np.int64)
    counts[counts == _MANY] = data[ends[-1] :].copy().view("<i8")
    return scattered, _widen(lo, lo_width) if lo_width else np.zeros(n, np.uint64), counts


def filters_of(chunk: int, scattered: np.ndarray, lo: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """The filters of one chunk (FILTER_SCHEMA) from its distinct keys in order."""
    block = (scattered >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(block, prepend=-1))
    ends = [*first[1:].tolist(), len(block)]
    packed = [pack(scattered[a:b], lo[a:b], counts[a:b], bits) for a, b in zip(first.tolist(), ends)]
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk] * len(first), pa.int64()), pa.array(block[first], pa.int64()), pa.array(packed, pa.binary())], ["chunk", "block", "filter"]
    )


def _merge(bits: int, least: int, answer: bool):
    def merge(filters: pa.Table) -> pa.Table:
        block = filters.column("block")[0].as_py()
        parts = [unpack(f.as_buffer().to_pybytes(), block, bits) for chunk in filters.column("filter").chunks for f in chunk]
        scattered, lo, counts = (np.concatenate(x) for x in zip(*parts))
        keys, rests, totals, group = count_keys(scattered, lo, counts)
        frequent = totals >= least
        chunks, lists = [], []
        if answer:
            known, at = frequent[group], np.cumsum([0, *(len(p[0]) for p in parts)]).tolist()
            lists = [scattered[a:b][known[a:b]].tobytes() for a, b in zip(at, at[1:])]
            chunks = filters.column("chunk").to_pylist()
        n, found = len(lists), int(frequent.sum())
        none = pa.nulls(n, pa.int64())
        number = lambda x: pa.concat_arrays([none, pa.array(x[frequent].view(np.int64))])
        return pa.table({
            "chunk": pa.array(chunks + [None] * found, pa.int64()),
            "frequent": pa.array(lists + [None] * found, pa.binary()),
            "hi": number(_restore(keys, rests)), "lo": number(rests), "total": number(totals),
        })

    return merge


def merge_filters(filters: DataFrame, bits: int, least: int, answer: bool = True) -> DataFrame:
    """Keys that all filters together count at least `least` times (MERGED_SCHEMA).

    Rows without a chunk hold a frequent key and its total.  With `answer`, each chunk also gets the
    permuted keys of its own that are frequent, block by block; their lo must be 0.
    """
    return filters.groupBy("block").applyInArrow(_merge(bits, least, answer), MERGED_SCHEMA)


def read_answer(lists: list[bytes] | None) -> np.ndarray:
    """The frequent permuted keys of one chunk, in order, from its gathered answers."""
    return np.sort(np.frombuffer(b"".join(lists or []), np.uint64))


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are among the known ones, which are in order."""
    if not len(known):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[at] == keys


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches one at a time, as Arrow values: a chunk's row is large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
