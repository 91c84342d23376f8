"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling.

Each word enters the network twice: as itself and by its characters (all its runs of three, with
marks for its begin and end), each with learned vectors.  A text is
scored over its whole length in overlapping windows, and its score is
that of its worst window.  Training and scoring are numpy; Spark deals the texts to tasks, and
one task trains on the bounded sample.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidysales.llm.sampling import sample_texts
from tidysales.llm.words import LETTERS_AND_DIGITS, Words, mix, read_words

WINDOW, STRIDE = 32, 24
#: Words with a vector of their own (row 0 is every other word), places to look them up, rows for characters.
WORD_ROWS, WORD_PLACES, CHAR_ROWS = 1 << 13, 1 << 22, 1 << 16
INPUT, HIDDEN = 6, 8
#: Labelled texts of each class that training may use, and steps and windows per step.
SAMPLE_TEXTS = 1500
SAMPLE_WORDS = 400
STEPS, BATCH, TRIES = 400, 256, 5
#: Share of words that keep their own vector in a training step; the others are known by characters only.
WORD_KEPT = 0.5
#: Scores from here on count as toxic.
TOXIC_FROM = 0.3
#: Evidence of a text without words.
LEAST_LOGIT = -20.0
Model = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _char_ids(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the character runs of all words, and where each word's runs begin.

    The runs are those of three bytes that end inside the word or one after it, so that each word
    has as many runs as bytes; bytes outside the word count as its edge.
    """
    length = words.end - words.begin
    first = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.begin, length)
    data = words.data.astype(np.uint32)
    data += ((data >= 0x41) & (data <= 0x5A)).astype(np.uint32) * 32
    here = data[at]
    before = np.concatenate([[0], here[:-1]]).astype(np.uint32)
    after = np.concatenate([here[1:], [0]]).astype(np.uint32)
    before[first[:-1]] = 1
    after[first[1:] - 1] = 2
    runs = (before << np.uint32(16)) + (here << np.uint32(8)) + after
    return ((runs * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int32), first


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(42)).astype(np.int32)


def _known_words(hashes: np.ndarray) -> np.ndarray:
    """Row of each place: the most frequent words that occur three times or more get one."""
    place, count = np.unique(_place(hashes), return_counts=True)
    order = np.lexsort((place, -count))[: WORD_ROWS - 1]
    rows = np.zeros(WORD_PLACES, np.uint16)
    known = place[order[count[order] >= 3]]
    rows[known] = np.arange(1, len(known) + 1)
    return rows


def _inputs(model: Model, words: Words) -> np.ndarray:
    """Input features of each word: its own and the mean of its character runs', one column per word."""
    own = model["word"][model["places"][_place(words.hash)]]
    ids, first = _char_ids(words)
    return np.concatenate([own.T, _means(model, ids, first[:-1], np.diff(first))])


def _means(model: Model, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.stack([np.add.reduceat(column[ids], starts) / lengths for column in model["char"]]).astype(np.float32)


def _run(model: Model, side: str, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states (feature, time, window) of a gated recurrent layer over x of the same order."""
    times = range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1)
    w, u, b = model["w" + side], model["u" + side], model["b" + side][:, None]
    h = np.zeros((HIDDEN, x.shape[2]), np.float32)
    out, steps = np.empty((HIDDEN, *x.shape[1:]), np.float32), []
    for t in times:
        a = w @ x[:, t]
        a += b
        r = u @ h
        gates = a[: 2 * HIDDEN] + r[: 2 * HIDDEN]
        gates *= 0.5
        gates = np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        z, g = gates[:HIDDEN], gates[HIDDEN:]
        new = np.tanh(a[2 * HIDDEN :] + g * r[2 * HIDDEN :])
        before, h = h, new + z * (h - new)
        out[:, t] = h
        if keep:
            steps.append((t, before, z, g, new, r[2 * HIDDEN :]))
    return out, steps


def _attend(model: Model, h: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(logit, attention, pooled) of windows from their hidden states."""
    e = np.where(mask, np.tensordot(model["a"], h, 1), np.float32(-1e9))
    e = np.exp(e - e.max(axis=0))
    e /= e.sum(axis=0)
    pooled = np.stack([(e * one).sum(axis=0) for one in h])
    return model["o"] @ pooled + model["c"][0], e, pooled


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words) of all windows of the texts; the last one of a text may be short."""
    counts = np.diff(words.first)
    per_text = np.where(counts > 0, np.maximum(-(-(counts - WINDOW + STRIDE) // STRIDE), 1), 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = words.first[text] + nth * STRIDE
    return text, first, np.minimum(words.first[text + 1] - first, WINDOW)


def _places(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each window, in time order, and which of them exist."""
    mask = np.arange(WINDOW)[:, None] < size[None, :]
    return np.where(mask, first[None, :] + np.arange(WINDOW)[:, None], 0), mask


def _evidence(model: Model, words: Words) -> np.ndarray:
    """Highest logit of each text's windows; a text without words has that of no evidence."""
    worst = np.full(len(words.first) - 1, -np.inf)
    if len(words.hash):
        x = _inputs(model, words)
        text, first, size = _windows(words)
        for i in range(0, len(text), 2048):
            at, mask = _places(first[i : i + 2048], size[i : i + 2048])
            inputs = x[:, at] * mask
            h = np.concatenate([_run(model, "f", inputs)[0], _run(model, "b", inputs)[0]])
            np.maximum.at(worst, text[i : i + 2048], _attend(model, h, mask)[0])
    return np.where(np.isfinite(worst), worst, LEAST_LOGIT)


def _scores(model: Model, words: Words) -> np.ndarray:
    """Scores of the texts: their evidence on the scale that the labelled texts gave."""
    scale, shift = model["scale"]
    return _sigmoid(scale * _evidence(model, words) + shift)


def _new_model(rng: np.random.Generator) -> Model:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    model = {"word": normal(WORD_ROWS, INPUT, scale=0.1), "char": normal(INPUT, CHAR_ROWS, scale=0.3)}
    for side in "fb":
        model["w" + side] = normal(3 * HIDDEN, 2 * INPUT, scale=0.4)
        model["u" + side] = normal(3 * HIDDEN, HIDDEN, scale=0.4)
        model["b" + side] = np.zeros(3 * HIDDEN, np.float32)
    return model | {"a": normal(2 * HIDDEN, scale=0.3), "o": normal(2 * HIDDEN, scale=0.5), "c": np.full(1, -1, np.float32)}


def _back(model: Model, side: str, x: np.ndarray, steps: list, dh_out: np.ndarray, grads: Model) -> np.ndarray:
    """Gradients of one recurrent layer; returns those of its inputs."""
    w, u = model["w" + side], model["u" + side]
    dx, dh = np.zeros_like(x), np.zeros((HIDDEN, x.shape[2]), np.float32)
    gw, gu, gb = np.zeros_like(w), np.zeros_like(u), np.zeros(3 * HIDDEN, np.float32)
    for t, before, z, g, new, r in reversed(steps):
        dh = dh + dh_out[:, t]
        dnew = dh * (1 - z) * (1 - new * new)
        da = np.concatenate([dh * (before - new) * z * (1 - z), dnew * r * g * (1 - g), dnew])
        dr = np.concatenate([da[: 2 * HIDDEN], dnew * g])
        gw += da @ x[:, t].T
        gb += da.sum(axis=1)
        gu += dr @ before.T
        dx[:, t] = w.T @ da
        dh = dh * z + u.T @ dr
    grads["w" + side], grads["u" + side], grads["b" + side] = gw, gu, gb
    return dx


def train(texts: list[str], toxic: list[int], seed: int = 7) -> Model:
    """Learn from texts and their labels.

    A toxic text need not be toxic everywhere, so each step learns from the worst of a few windows of
    each of its texts.  Every fourth text is kept back to set the scale of the scores.
    """
    rng = np.random.default_rng(seed)
    model = _new_model(rng)
    label = np.array(toxic, np.float32)
    held = np.arange(len(texts)) % 4 == 3
    parts = list(read_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS))
    found = [_windows(p) for p in parts]
    text = np.concatenate([np.empty(0, int), *(f[0] + p.rows.start for f, p in zip(found, parts))])
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    groups = [np.flatnonzero((np.diff(bounds) > 0) & ~held & (label == y)) for y in (0, 1)]
    if not len(groups[0]) or not len(groups[1]):
        return model | {"places": _known_words(np.empty(0, np.uint64)), "scale": np.array([0, 6 if len(groups[1]) else -6], float)}
    base = np.cumsum([0, *(len(p.hash) for p in parts)])
    hashes = np.concatenate([p.hash for p in parts])
    places = _known_words(hashes)
    row = places[_place(hashes)]
    chars = [_char_ids(p) for p in parts]
    char_ids = np.concatenate([c[0] for c in chars])
    char_base = np.cumsum([0, *(len(c[0]) for c in chars)])
    char_first = np.concatenate([*(c[1][:-1] + b for c, b in zip(chars, char_base)), [char_base[-1]]])
    first = np.concatenate([f[1] + b for f, b in zip(found, base)])
    size = np.concatenate([f[2] for f in found])
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}

    def forward(w: np.ndarray, keep: bool) -> tuple:
        at, mask = _places(first[w], size[w])
        flat = at.ravel()
        length = char_first[flat + 1] - char_first[flat]
        starts = np.concatenate([[0], np.cumsum(length)])
        ids = char_ids[np.arange(starts[-1]) - np.repeat(starts[:-1] - char_first[flat], length)]
        own = np.where(rng.random(len(flat)) < WORD_KEPT, row[flat], 0)
        x = np.concatenate([model["word"][own].T, _means(model, ids, starts[:-1], length)]).reshape(-1, *at.shape) * mask
        (f, fs), (b, bs) = _run(model, "f", x, keep), _run(model, "b", x, keep)
        h = np.concatenate([f, b])
        return own, mask, length, ids, x, h, fs, bs, *_attend(model, h, mask)

    for step in range(1, STEPS + 1):
        chosen = np.concatenate([rng.choice(g, BATCH // 2) for g in groups])
        tries = np.stack([rng.integers(bounds[chosen], bounds[chosen + 1]) for _ in range(TRIES)])
        logits = forward(tries.ravel(), False)[8].reshape(tries.shape)
        windows = tries[logits.argmax(axis=0), np.arange(len(chosen))]
        own, mask, length, ids, x, h, fs, bs, logit, e, pooled = forward(windows, True)
        d = (_sigmoid(logit) - label[chosen]) / len(chosen)
        grads: Model = {"o": pooled @ d, "c": d.sum(keepdims=True)}
        dpooled = model["o"][:, None] * d
        de = (h * dpooled[:, None]).sum(axis=0)
        de = e * (de - (e * de).sum(axis=0))
        grads["a"] = (h * de).sum(axis=(1, 2))
        dh = e * dpooled[:, None] + de * model["a"][:, None, None]
        dx = _back(model, "f", x, fs, dh[:HIDDEN], grads) + _back(model, "b", x, bs, dh[HIDDEN:], grads)
        dx = (dx * mask).reshape(2 * INPUT, -1)
        grads["word"] = np.stack([np.bincount(own, one, WORD_ROWS) for one in dx[:INPUT]], axis=1)
        grads["char"] = np.stack([np.bincount(ids, np.repeat(one / length, length), CHAR_ROWS) for one in dx[INPUT:]])
        for k, g in grads.items():
            m, v = moment[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            rate = 0.02 * min(1, 2 * (1 - step / STEPS) + 0.02)
            model[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    model["places"] = places
    evidence = np.concatenate([_evidence(model, p) for p in parts])
    return model | {"scale": _scale(evidence[held], label[held])}


def _scale(evidence: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Slope and shift of a logistic curve that turns evidence into the chance of label 1."""
    if len(set(label.tolist())) < 2:
        return np.array([1.0, 0.0])
    middle, spread = evidence.mean(), evidence.std() + 1e-6
    x = np.stack([(evidence - middle) / spread, np.ones(len(evidence))])
    weight, theta = np.where(label == 1, 1 / (label == 1).sum(), 1 / (label == 0).sum()), np.zeros(2)
    for _ in range(50):
        p = _sigmoid(theta @ x)
        slope = x @ (weight * (p - label)) + 0.001 * theta * [1, 0]
        bend = (x * (weight * p * (1 - p))) @ x.T + np.diag([0.001, 1e-9])
        theta -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return np.array([theta[0] / spread, theta[1] - theta[0] * middle / spread])


def _train_on_rows(learn: Callable[[list[str], list[int]], Model]):
    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What all rows (text, toxic) of the task teach, packed into one value."""
        rows = list(batches)
        if rows:
            texts, toxic = ([x for b in rows for x in b.column(i).to_pylist()] for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(pickle.dumps(learn(texts, toxic)), 1)], pa.binary())], ["model"])

    return learned


def learn_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on at most SAMPLE_TEXTS distinct labelled texts of each class, those with the smallest hashes.

    Of a long text a stretch of SAMPLE_WORDS * 8 characters is learned from.  Rows with a null text or
    label teach nothing.  With labels of one kind only, every text gets that kind's score.  A task
    trains, so that the driver holds the finished model and none of the texts.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("id is not null and toxic in (0, 1)")
    texts = documents.select(F.col(id_col).alias("id"), F.substring(text_col, 1, SAMPLE_WORDS * 8).alias("text")).where("text is not null")
    rows = texts.join(marked.hint("merge"), "id").select("text", "toxic")  # labels grow with the corpus
    counts = dict(rows.groupBy("toxic").count().collect())
    sample = sample_texts(rows, "toxic", SAMPLE_TEXTS).repartition(1).sortWithinPartitions("toxic", "nth", "text")
    trained = sample.select("text", "toxic").mapInArrow(_train_on_rows(train), "model binary").collect()
    model = pickle.loads(zlib.decompress(trained[0]["model"])) if trained else train([], [])
    if len(counts) == 2:  # the sample holds both classes alike, the labelled texts do not
        model["scale"] = model["scale"] + [0, np.log(counts[1] / counts[0])]
    return model


def _score_batches(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            parts = [_scores(model, words) for words in read_words(batch.column(1), LETTERS_AND_DIGITS)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*parts, np.empty(0)]))], ["id", "score"])

    return score


def score_toxicity(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its toxicity score from 0 to 1; null and wordless texts get the lowest score."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, score double"
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_score_batches(shared), schema).withColumnRenamed("id", id_col)
