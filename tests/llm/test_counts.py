"""Exact de-duplication, phrases and source audits, each against a plain reading of small, made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidysales.llm.digest_index import DigestIndex, decide, digested
from tidysales.llm.divergence import audit_sources
from tidysales.llm.phrases import mine_phrases
from tidysales.llm.quotient_filters import count_keys, filters_of, permute, unpack

#: The last columns are named like an operator's own and must not matter.
SCHEMA = "doc_id long, text string, lang string, source string, chunk string, digest string, words string, label string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts of few words, so that phrases repeat, with odd ones among them."""
    rng = random.Random(4)
    words = ["red", "Green", "blue", "é", "ñandú", "x1", "antidisestablishmentarianism", "antidisestablishmentarianist", " ", "a\u000bb", "-"]
    made = []
    for i in range(160):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", ";"]) for _ in range(rng.randint(0, 40)))
        made.append((i, text, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "sé", None]), "c", "d", "w", "l"))
    odd = [None, "", " ,. ", "123 !", "RED green", "red GREEN", "red green " * 3000, "z" * 70_000, "z" * 70_000]
    made += [(1000 + i, t, lang, "s1", "c", "d", "w", "l") for i, t in enumerate(odd) for lang in ("en", "none")]
    return made


def test_phrases_match_a_plain_count(spark, rows):
    counts, n, least = defaultdict(Counter), Counter(), 3
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    expected = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        best = []
        for p, a in phrases.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], p))
        best = sorted(b for b in best if b[-1] not in inner)[:40]
        expected |= {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r, _) in enumerate(best)}
    table = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in mine_phrases(table, least=least, most=40).collect()} == expected
    assert mine_phrases(table.limit(0), least=least).count() == 0
    assert mine_phrases(table, least=10**6).count() == 0


def test_source_audit_matches_a_plain_count(spark, rows):
    documents, counts, least = defaultdict(Counter), defaultdict(Counter), 4
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    expected = set()
    for lang, held in documents.items():
        kept = [t for t, d in held.items() if d >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        own = {s: c for (l, s), c in counts.items() if l == lang}
        usual, shares = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        for a in own:
            pairs = sorted((-sum(abs(shares[a][t] - shares[b][t]) for t in kept), b.encode()) for b in own if b != a)
            terms = sorted((usual[t] - shares[a][t], t.encode()) for t in kept if own[a][t] and shares[a][t] > usual[t])[:3]
            expected |= {(lang, a, part, x.decode(), -v, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (v, x) in enumerate(found)}
    table = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in audit_sources(table, least=least, most_terms=3).collect()} == expected
    assert audit_sources(table.limit(0)).count() == 0
    assert {r.value for r in audit_sources(table, least=10**6).collect()} == {0}


def test_deliveries_meet_what_the_index_holds(spark, scratch):
    index = DigestIndex(spark, "digests_of_a_test", f"{scratch}/index", 4)
    first = digested(spark.createDataFrame([(5, "One"), (7, "oNE"), (2, None), (3, ""), (9, "É"), (9, "É"), (None, "é")], "doc_id long, text string"))
    index.add(first)
    index.add(first)  # delivered again after a failure, say
    assert index.entries().count() == 4
    later = digested(spark.createDataFrame([(8, "one"), (11, "new"), (None, "none"), (12, "New")], "doc_id long, text string"))
    index.add(later)
    assert index.entries().count() == 6
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {tuple(r) for r in decide(first, index).collect()} == {
        (5, 7, 2, False, sha("one")), (7, 7, 2, True, sha("one")), (2, 3, 2, False, sha("")), (3, 3, 2, True, sha("")), (9, 9, 2, True, sha("É")), (None, None, 1, True, sha("é")),
    }
    assert {tuple(r) for r in decide(later, index).collect()} == {
        (8, 7, 1, False, sha("one")), (11, 12, 2, False, sha("new")), (12, 12, 2, True, sha("new")), (None, None, 1, True, sha("none")),
    }
    index.add(later.limit(0))
    reopened = DigestIndex(spark, "digests_reopened", f"{scratch}/index", 4)
    reopened.add(later)
    assert reopened.entries().count() == 6


def test_filters_restore_keys_and_counts():
    numbers = np.random.default_rng(1)
    hi, lo = numbers.integers(0, 300, 5000, np.uint64), numbers.integers(0, 3, 5000, np.uint64)
    keys, rests, counts, _ = count_keys(permute(hi, lo), lo, numbers.integers(1, 400, 5000))
    rows = filters_of(1, keys, rests, counts, 4).to_pylist()
    found = [np.concatenate(x) for x in zip(*(unpack(r["filter"], r["block"], 4) for r in rows))]
    assert all((a == b).all() for a, b in zip(found, (keys, rests, counts)))
