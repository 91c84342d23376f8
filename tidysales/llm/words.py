"""Words and shingles of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a maximal run of word bytes; every byte of a non-ASCII character is a word byte, so
working on bytes gives the same words as working on characters.  A-Z count as a-z.  Words
and shingles are represented by 64-bit hashes that depend only on their (lower-cased) text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_BYTES = np.arange(256)
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Digits, letters and every non-ASCII character.
LETTERS_AND_DIGITS = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

LETTERS = LETTERS_AND_DIGITS & (_BYTES > 0x39)
CAPITALS = (_BYTES >= 0x41) & (_BYTES <= 0x5A)

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_folded = np.where(CAPITALS, _BYTES + 32, _BYTES).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _undo_shift(x: np.ndarray, by: int) -> np.ndarray:
    """x before x ^ (x >> by)."""
    return x ^ (x >> np.uint64(by)) ^ (x >> np.uint64(2 * by))


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that mix was given."""
    x = _undo_shift(x, 31) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = _undo_shift(x, 27) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return _undo_shift(x, 30)


_BYTE_VALUE = mix((_folded + np.uint64(1)) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES * 2)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """Words of consecutive texts; those of text i are first[i]:first[i + 1]."""

    rows: slice
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    def shingles(self, k: int) -> np.ndarray:
        """Hash of the k words from each word on; those that cross into the next text are void."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        total = self.hash[:n].copy()
        for i in range(1, k):
            total *= _STEP
            total += self.hash[i : i + n]
        return mix(total + np.uint64(k))

    def whole(self, i: int) -> np.uint64:
        """Hash of all words of text i as one shingle."""
        total = 0
        for h in self.hash[self.first[i] : self.first[i + 1]].tolist():
            total = (total * int(_STEP) + h) % (1 << 64)
        return mix(np.array([(total + int(self.first[i + 1] - self.first[i])) % (1 << 64)], np.uint64))[0]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of an Arrow string array; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return where, np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time, for tasks whose results are larger than the texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def read_words(texts: pa.Array, word_bytes: np.ndarray, at_once: int = CHUNK_BYTES) -> Iterator[Words]:
    """Words of all texts, some texts at a time so that the arrays stay in the processor's cache."""
    if not len(texts):
        return
    where, data = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(where, where[row] + at_once, "right")) - 1)
        yield _words(where[row : last + 1] - where[row], data[where[row] : where[last]], slice(row, last), word_bytes)
        row = last


def _words(where: np.ndarray, data: np.ndarray, rows: slice, word_bytes: np.ndarray) -> Words:
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = where[:-1] < where[1:]
    heads, tails = where[:-1][full], where[1:][full] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * inverse[begin])
    return Words(rows, np.searchsorted(begin, where), begin, end, hashes, data)


def prefix_hashes(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of the first `length` bytes of each word, and whether these are the whole word.

    A whole word and an equal beginning of a longer word have different hashes.
    """
    where, data = text_bytes(words)
    data, where = data[where[0] : where[-1]], where - where[0]
    end = np.minimum(where[:-1] + length, where[1:])
    whole = end == where[1:]
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[: len(data)], out=sums[1:])
    return mix(mix((sums[end] - sums[where[:-1]]) * inverse[where[:-1]]) + whole.astype(np.uint64)), whole
