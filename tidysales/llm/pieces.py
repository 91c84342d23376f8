"""Sampled SentencePiece segmentations: distinct ones, without replacement, by a Gumbel top-k search.

All ways to spell a text with the pieces of a vocabulary form a lattice.  No piece spans a
space that follows another character, so the lattice falls apart into words, and each distinct
word's part is built once per task: its transition probabilities, summed from the word's end.

The best perturbed segmentation of a lattice is a random walk through it.  What remains splits
into regions, one for each step of the walk: all segmentations that agree before the step
and leave it there.  A region's best perturbed value follows from its probability and the value
it was split from, so a best-first (A*) search opens the region with the highest value, walks on
from there, and yields the next segmentation, never one twice.  Random numbers depend on the
row's key only.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import re
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysales.llm.words import mix

SPACE_MARK = "▁"
#: Words whose lattices a task keeps before it starts anew, words that it remembers to have met, and
#: characters that are walked together.
KEPT_WORDS = 120_000
MET_WORDS = 400_000
CHUNK_CHARS = 300_000
#: Steps in which the search first looks for regions.
HEAD_STEPS = 128
_WORD = re.compile(r" *[^ ]+| +")
_GOLD = 0x9E3779B97F4A7C15
_ALL = (1 << 64) - 1
Vocabulary = dict[str, tuple[float, int]]


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(model_file: str, sharpness: float = 1.0) -> tuple[Vocabulary, list[bytes]]:
    """(pieces, spellings) of a SentencePiece model with byte fallback.

    Pieces map their text to (weight, id), and every beginning of a piece is a key too, with
    weight 0 if it is none itself.  A unigram model's scores are log-probabilities; a BPE
    model has merge ranks instead, of which a weight 1 / (rank + 10) is made.  A higher sharpness
    favours frequent pieces more.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores = [model.get_score(i) for i in range(model.get_piece_size())]
    ranked = min(scores) < -1000
    pieces: Vocabulary = {}
    spellings = [b""] * len(scores)
    for i, score in enumerate(scores):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            spellings[i] = bytes([int(piece[3:5], 16)])
            pieces[f"\0{spellings[i][0]}"] = (0.0, i)
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = piece.replace(SPACE_MARK, " ")
            spellings[i] = text.encode()
            pieces[text] = ((1 / (10 - score) if ranked else float(np.exp(score))) ** sharpness, i)
            for end in range(1, len(text)):
                pieces.setdefault(text[:end], (0.0, -1))
    return pieces, spellings


class Trie:
    """The pieces as a tree of characters, in a hash table that numpy reads for many texts at once."""

    def __init__(self, pieces: Vocabulary):
        nodes = {"": 0} | {text: i for i, text in enumerate((t for t in pieces if t[0] != "\0"), 1)}
        self.weight = np.full(len(nodes), -np.inf)
        self.piece = np.full(len(nodes), -1, np.int32)
        self.longest = max(map(len, nodes))
        self.mask = (1 << max(12, (len(nodes) * 16).bit_length())) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.child = np.zeros(self.mask + 1, np.int32)
        self.bytes = [pieces[f"\0{b}"][1] for b in range(256)]
        for text, node in nodes.items():
            if node:
                weight, which = pieces[text]
                if weight:
                    self.weight[node], self.piece[node] = np.log(weight), which
                key = nodes[text[:-1]] << 21 | ord(text[-1])
                place = int(self._place(np.array([key]))[0])
                while self.keys[place] != -1:
                    place = (place + 1) & self.mask
                self.keys[place], self.child[place] = key, node

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(_GOLD)) >> np.uint64(40)).astype(np.int64) & self.mask

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The child of each node by a character; 0 where there is none."""
        keys = nodes.astype(np.int64) << 21 | chars
        place = self._place(keys)
        held = self.keys[place]
        child = np.where(held == keys, self.child[place], 0)
        again = np.flatnonzero((held != keys) & (held != -1))
        while len(again):
            place[again] = (place[again] + 1) & self.mask
            held = self.keys[place[again]]
            child[again] = np.where(held == keys[again], self.child[place[again]], 0)
            again = again[(held != keys[again]) & (held != -1)]
        return child


class Lattices:
    """The lattices of words: for each node (a place in a word) the steps that lead on from it.

    A step has a piece, the next node (-1 at the word's end), its log-probability and the summed
    probability of its node's steps so far.  A character that no piece spells is a step of its
    own, whose piece is -1 less its code.
    """

    def __init__(self, trie: Trie):
        self.trie, self.first, self.nodes, self.met = trie, {}, 0, set()
        self.start = np.zeros(1 << 16, np.int32)
        self.piece, self.after = np.zeros(1 << 18, np.int32), np.zeros(1 << 18, np.int32)
        self.log, self.sum = np.zeros(1 << 18, np.float32), np.zeros(1 << 18, np.float32)

    def add(self, words: list[str]) -> None:
        """Build the lattices of new words, all at once; each follows a space that it does not name."""
        trie, width = self.trie, self.trie.longest
        size = np.array([len(w) + 1 for w in words])
        chars = np.frombuffer((" " + " ".join(words)).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.cumsum(size) - size
        left = np.repeat(first + size, size) - np.arange(len(chars))
        at, node, places, lengths, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), [], [], []
        steps_of, nth = np.zeros(len(chars), np.int64), []
        for length in range(1, width + 1):
            inside = left[at] >= length
            at, node = at[inside], node[inside]
            node = trie.step(node, chars[at + length - 1])
            at, node = at[node > 0], node[node > 0]
            good = trie.piece[node] >= 0
            places.append(at[good])
            lengths.append(np.full(len(places[-1]), length, np.int32))
            found.append(node[good])
            nth.append(steps_of[places[-1]])
            steps_of[places[-1]] += 1
        spelled = np.zeros(len(chars), bool)
        spelled[places[0]] = True
        odd = np.flatnonzero(~spelled)
        nth.append(steps_of[odd])
        steps_of[odd] += 1
        start = np.concatenate([[0], np.cumsum(steps_of)])
        where = np.concatenate([*places, odd])
        order = np.empty(len(where), np.int64)
        order[start[where] + np.concatenate(nth)] = np.arange(len(where))
        where = where[order]
        length = np.concatenate([*lengths, np.ones(len(odd), np.int32)])[order]
        node = np.concatenate(found)
        piece = np.concatenate([trie.piece[node], -1 - chars[odd]])[order].astype(np.int32)
        weight = np.concatenate([trie.weight[node], np.full(len(odd), -20.0)])[order]
        chance = np.zeros(len(chars) + 1)
        by_left = np.argsort(left.astype(np.uint16) if size.max() < 1 << 16 else left, kind="stable")  # short numbers sort faster
        turns = np.searchsorted(left[by_left], np.arange(1, int(size.max()) + 2))
        ends = left[where] == length
        for low, high in zip(turns, turns[1:]):
            here = by_left[low:high]
            count = start[here + 1] - start[here]
            offset = np.cumsum(count) - count
            steps = np.arange(int(count.sum())) + np.repeat(start[here] - offset, count)
            total = weight[steps] + np.where(ends[steps], 0, chance[where[steps] + length[steps]])
            top = np.maximum.reduceat(total, offset)
            share = np.exp(total - np.repeat(top, count))
            whole = np.add.reduceat(share, offset)
            chance[here] = top + np.log(whole)
            weight[steps] = total - np.repeat(chance[here], count)
        sums = np.cumsum(np.exp(weight))
        sums -= np.repeat(np.concatenate([[0], sums])[start[:-1]], np.diff(start))
        sums[start[1:] - 1] = 2
        base, used = self.nodes, int(self.start[self.nodes])
        self._put("start", base, start + used)
        self._put("piece", used, piece)
        self._put("after", used, np.where(ends, -1, where + length + base))
        self._put("log", used, np.minimum(weight, 0))
        self._put("sum", used, sums)
        self.first.update(zip(words, (first + base).tolist()))
        self.nodes += len(chars)

    def add_for_now(self, words: set[str]) -> tuple[int, list[str]]:
        """Build the lattices of new words; what is returned tells `forget` which were met for the first time.

        Most distinct words of a corpus occur once, so a word's lattice is kept from its second meeting on.
        """
        again = words & self.met
        if again:
            self.add(sorted(again))
        kept, once = self.nodes, sorted(words - again)
        if once:
            self.add(once)
        return kept, once

    def forget(self, kept: int, once: list[str]) -> None:
        """Drop the lattices of words met once; only the words are remembered."""
        self.nodes = kept
        for word in once:
            del self.first[word]
        if len(self.met) > MET_WORDS:
            self.met.clear()
        self.met.update(once)

    def _put(self, name: str, at: int, values: np.ndarray) -> None:
        held = getattr(self, name)
        if at + len(values) > len(held):
            held = np.concatenate([held, np.zeros(max(len(held), len(values)), held.dtype)])
            setattr(self, name, held)
        held[at : at + len(values)] = values


def _mix_one(x: int) -> int:
    """What `mix` makes of a single value; for one number plain integers are faster than an array."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & _ALL
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & _ALL
    return x ^ (x >> 31)


def _uniform(key: int, *parts: int) -> float:
    """A random number from 0 to 1 that depends on the key and the parts."""
    for part in parts:
        key = _mix_one(key + part * _GOLD & _ALL)
    return (key >> 11) * 2.0**-53


def _uniforms(key: int, use: int, nth: int, count: int) -> np.ndarray:
    """Numbers such as `_uniform` gives for (use, nth, 0), (use, nth, 1) and so on."""
    start = _mix_one(_mix_one(key + use * _GOLD & _ALL) + nth * _GOLD & _ALL)
    return (mix(np.arange(count, dtype=np.uint64) * np.uint64(_GOLD) + np.uint64(start)) >> np.uint64(11)) * 2.0**-53


def _walk(lattices: Lattices, node: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of random walks from each node to its word's end: (steps one walk after the other, their number)."""
    start, sums, after = lattices.start, lattices.sum, lattices.after
    length, turns = np.zeros(len(node), np.int64), []
    active = np.flatnonzero(node >= 0)
    node, seed = node[active], seed[active]
    while len(active):
        seed = seed * np.uint64(0xD1342543DE82EF95) + np.uint64(1)
        chance = (seed >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
        step = start.take(node).astype(np.int64)
        over = np.flatnonzero(sums.take(step) <= chance)
        at, bar = step.take(over), chance.take(over)
        while len(over):
            at += 1
            step[over] = at
            more = np.flatnonzero(sums.take(at) <= bar)
            over, at, bar = over.take(more), at.take(more), bar.take(more)
        turns.append((active, step))
        length[active] += 1
        node = after.take(step)
        more = np.flatnonzero(node >= 0)
        active, node, seed = active.take(more), node.take(more), seed.take(more)
    first = np.cumsum(length) - length
    steps = np.empty(int(length.sum()), np.int64)
    for turn, (which, step) in enumerate(turns):
        steps[first[which] + turn] = step
    return steps, length


def _search(lattices: Lattices, words: np.ndarray, key: int, count: int) -> Generator[tuple, tuple, list[tuple[np.ndarray, float, float]]]:
    """`count` distinct segmentations (steps, log-probability, inclusion probability) of one text, best first.

    words: first node of each word.  The search yields the nodes and seeds of the walks that it
    needs and is sent their steps, so that the walks of many texts are made together.
    """
    value = -math.log(-math.log(_uniform(key, 1) + 1e-300))
    found, regions = [], []
    walk, lengths = yield words, _seeds(key, 0, 0, len(words))
    from_step, excluded, prefix = 0, (), 0.0
    for nth in range(1, count + 1):
        logs = lattices.log[walk]
        found.append((walk, float(logs.sum(dtype=np.float64)), value))
        # Regions left: other steps than those taken, from the first step that was free on.  Once the
        # way there is less likely than 1e-30, a region cannot hold the next best value any more.
        reach = HEAD_STEPS
        while (free := logs[from_step : from_step + reach].astype(np.float64)).sum() > -70 and from_step + reach < len(logs):
            reach *= 4
        before = np.cumsum(free) - free
        left = -np.expm1(free)
        if excluded:
            left[0] -= np.exp(lattices.log[list(excluded)].astype(np.float64)).sum()
        with np.errstate(divide="ignore"):
            mass = np.log(np.where(left > 1e-6, left, 0)) + prefix + before
            noise = np.log(-np.log(_uniforms(key, 2, nth, len(free)) + 1e-300))
            values = -np.logaddexp(-value, noise - mass)
        for i in np.argsort(-values)[: count - nth + 1].tolist() if nth < count else [int(values.argmax())]:
            if values[i] > -np.inf:
                gone = (*(excluded if i == 0 else ()), int(walk[from_step + i]))
                heapq.heappush(regions, (-float(values[i]), nth, i, walk, lengths, from_step + i, gone))
        if not regions or nth == count:
            break
        value, _, _, walk, lengths, from_step, excluded = heapq.heappop(regions)
        value = -value
        prefix = float(lattices.log[walk[:from_step]].sum(dtype=np.float64))
        # another step from the same node, then freely to the end of the word and of the text
        node = int(np.searchsorted(lattices.start[: lattices.nodes + 1], np.int32(excluded[0]), "right")) - 1
        ways = np.array([way for way in range(lattices.start[node], lattices.start[node + 1]) if way not in excluded])
        sums = np.cumsum(np.exp(lattices.log[ways].astype(np.float64)))
        step = ways[min(int(np.searchsorted(sums, _uniform(key, 3, nth) * sums[-1], "right")), len(ways) - 1)]
        ends = np.cumsum(lengths)
        word = int(np.searchsorted(ends, from_step, "right"))
        nodes = np.concatenate([[lattices.after[step]], words[word + 1 :]])
        rest, more = yield nodes, _seeds(key, nth, word, len(nodes))
        more[0] += from_step - (ends[word] - lengths[word]) + 1
        walk, lengths = np.concatenate([walk[:from_step], [step], rest]), np.concatenate([lengths[:word], more])
    bar = -regions[0][0] if regions else -np.inf
    return [(w, log, float(-np.expm1(-np.exp(min(log - bar, 50.0))))) for w, log, _ in found]


def _seeds(key: int, nth: int, first: int, n: int) -> np.ndarray:
    start = (key * 0xD1342543DE82EF95 + nth * 0xA0761D6478BD642F) % (1 << 64)
    return mix(np.arange(first, first + n, dtype=np.uint64) * np.uint64(_GOLD) + np.uint64(start))


def _decoded(pieces: pa.ListArray, spellings: pa.Array) -> list[bytes | None]:
    """The UTF-8 text of each list of pieces, all looked up at once."""
    spelled = spellings.take(pieces.flatten())
    ends = np.frombuffer(spelled.buffers()[1], np.int32, len(spelled) + 1) if len(spelled) else np.zeros(1, np.int32)
    data, size = spelled.buffers()[2] or b"", np.asarray(pieces.value_lengths().fill_null(0), np.int64)
    bounds = ends[np.concatenate([[0], np.cumsum(size)])].tolist()
    held, data = pieces.is_valid().to_pylist(), memoryview(data)
    return [bytes(data[low + 1 : high]) if valid else None for valid, low, high in zip(held, bounds, bounds[1:])]


def _encode(shared, count: int, spellings: list[bytes] | None = None):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        lattices = Lattices(trie)
        spelled = None if spellings is None else pa.array(spellings, pa.binary())
        for batch in batches:
            texts, keys = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            row = 0
            while row < len(texts):
                last, size = row, 0
                while last < len(texts) and (size == 0 or size < CHUNK_CHARS):
                    size += len(texts[last] or "") + 1
                    last += 1
                if len(lattices.first) > KEPT_WORDS:
                    lattices = Lattices(trie)
                found = _encode_rows(lattices, batch.column(0).slice(row, last - row), texts[row:last], keys[row:last], count)
                if spelled is not None:
                    digests = [hashlib.sha256(text).hexdigest() for text in _decoded(found.column(2), spelled)]
                    found = found.append_column("text_sha256", pa.array(digests, pa.string()))
                yield found
                row = last

    return encode


def _words(text: str | None) -> list[str]:
    """The words of a text with all spaces before them but the first; spaces at the end are a word."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [word[1:] for word in _WORD.findall(f" {text}")]
    return text.split(" ")


def _encode_rows(lattices: Lattices, ids: pa.Array, texts: list[str | None], keys: list[int], count: int) -> pa.RecordBatch:
    known = lattices.first
    split = [_words(text) for text in texts]
    met = lattices.add_for_now(set().union(*split).difference(known))
    nodes = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in split]
    owner, rank, pieces, logs, inclusion = [], [], [], [], []
    for i, samples in enumerate(_search_all(lattices, nodes, [k % (1 << 64) for k in keys], count)):
        for nth, (found, log, chance) in enumerate(samples, 1):
            owner.append(i)
            rank.append(nth)
            pieces.append(found)
            logs.append(log)
            inclusion.append(chance)
    ends = np.cumsum([0, *map(len, pieces)])
    flat = lattices.piece[np.concatenate(pieces).astype(np.int64)]
    lattices.forget(*met)
    if (flat < 0).any():
        flat, ends = _spell_out(lattices.trie, flat, ends)
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
    columns = [ids.take(pa.array(owner)), pa.array(rank, pa.int32()), lists, pa.array(logs, pa.float64()), pa.array(inclusion, pa.float64())]
    return pa.RecordBatch.from_arrays(columns, ["id", "rank", "pieces", "log_prob", "inclusion"])


def _search_all(lattices: Lattices, nodes: list[np.ndarray], keys: list[int], count: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """The samples of each text; one without words has a single empty segmentation."""
    done = [[(np.empty(0, np.int64), 0.0, 1.0)] for _ in nodes]
    searches = {i: _search(lattices, words, key, count) for i, (words, key) in enumerate(zip(nodes, keys)) if len(words)}
    asked = {i: next(search) for i, search in searches.items()}
    while asked:
        steps, length = _walk(lattices, *(np.concatenate(part) for part in zip(*asked.values())))
        sums, word, later = np.concatenate([[0], np.cumsum(length)]), 0, {}
        for i, (starts, _) in asked.items():
            end = word + len(starts)
            try:
                later[i] = searches[i].send((steps[sums[word] : sums[end]], length[word:end]))
            except StopIteration as stop:
                done[i] = stop.value
            word = end
        asked = later
    return done


def _spell_out(trie: Trie, flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the pieces of its bytes in the place of each character that is no piece."""
    odd = np.flatnonzero(flat < 0)
    raw = [[trie.bytes[b] for b in chr(-1 - c).encode()] for c in flat[odd].tolist()]
    count = np.ones(len(flat), np.int64)
    count[odd] = [len(r) for r in raw]
    place = np.concatenate([[0], np.cumsum(count)])
    out = np.repeat(flat, count)
    out[np.repeat(flat < 0, count)] = np.concatenate(raw)
    return out, place[ends]


def sample_segmentations(
    documents: DataFrame, vocabulary: Vocabulary, count: int = 2, id_col: str = "doc_id", text_col: str = "text", spellings: list[bytes] | None = None
) -> DataFrame:
    """(id, rank, pieces, log_prob, inclusion): up to `count` distinct segmentations of each whole text.

    `inclusion` is the chance that a draw with the same threshold holds the segmentation; its inverse
    weighs the sample.  A text with fewer segmentations yields all of them; a null or empty one yields
    one without pieces.  Rows with equal ids get equal samples of equal texts.  Other columns are not read.

    Given the vocabulary's spellings, every sample is decoded again, and `text_sha256` is the digest of the
    text that its pieces spell: that of the document's own text, or of an empty one if it is null.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col).cast("string")).alias("key"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, rank int, pieces array<int>, log_prob double, inclusion double"
    if spellings is not None:
        schema += ", text_sha256 string"
    shared = documents.sparkSession.sparkContext.broadcast(Trie(vocabulary))  # its size is the vocabulary's
    return texts.mapInArrow(_encode(shared, count, spellings), schema).withColumnRenamed("id", id_col)


def decode_pieces(samples: DataFrame, spellings: list[bytes], pieces_col: str = "pieces") -> DataFrame:
    """The rows with a column `text`: exactly the text that was encoded (a null text comes back empty)."""

    @F.arrow_udf("string")
    def spell(column: pa.Array) -> pa.Array:
        return pa.array(_decoded(column, pa.array(spellings, pa.binary())), pa.binary()).cast(pa.string())

    return samples.withColumn("text", spell(F.col(pieces_col)))
