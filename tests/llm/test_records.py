"""Operators over chats, pages and vectors, on small, made-up rows."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from tidysales.llm.chat import fold_events, format_conversations, read_back, render
from tidysales.llm.components import connected_components
from tidysales.llm.neighbours import nearest_neighbours
from tidysales.llm.warc import read_archives, write_archives


def test_events_fold_into_final_messages(spark):
    rows = [
        (1, "a", 1, "start", "user", "Hel"), (1, "a", 2, "delta", None, "lo"), (1, "b", 3, "start", "assistant", "bad"),
        (1, "b", 4, "regenerate", None, None), (1, "b", 5, "delta", None, "go"), (1, "b", 6, "delta", None, "od"),
        (1, "a", 7, "edit", None, "Hi"), (1, "a", 8, "delta", None, "!"), (2, "c", 1, "note", None, "ignored"), (2, "c", 2, "delta", None, None),
    ]
    events = spark.createDataFrame(rows, "conversation long, message string, seq long, kind string, role string, text string")
    folded = fold_events(events)
    assert {(r.message, r.role, r.text) for r in folded.collect()} == {("a", "user", "Hi!"), ("b", "assistant", "good"), ("c", "", "")}
    back = {r.conversation: r for r in read_back(render(folded)).collect()}
    assert back[1].formatted == "### user: Hi!</turn>### assistant: good</turn>" and back[1].learned == "good"


def test_any_text_comes_back_from_the_transcript(spark):
    marks = ["</turn>", "\\", "\\\\</turn>", "### assistant: x", "####", "#\\##", "<\\/turn>", ": a", "", "é😀\n", "\\### Assistant: </turn> ok"]
    rows = [(1, i, role, text) for i, text in enumerate(marks) for role in ("assistant", "us:er\\")] + [(2, None, None, None), (2, None, None, None)]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    listed = "".join(f"{r}\n{t}\n" for _, _, r, t in rows[: 2 * len(marks)])
    learned = "".join(marks)
    assert found[1].turns_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[2].n_turns == 2 and found[2].loss_chars == 0


def test_archives_hold_each_payload_once(spark, scratch):
    long = "WARC/1.1\r\n\r\né" * 200
    html = {1: long, 2: long, 7: long, 3: "short", 4: "short", 5: None, 6: "\r\n\r\n", 8: long + " "}
    pages = spark.createDataFrame([(i, "http://x/\r\n y" if i % 2 else None, h, "z") for i, h in html.items()], "page_id long, url string, html string, _digest2 string")
    write_archives(pages, f"{scratch}/warc")
    rows = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert rows.keys() == html.keys()
    for i, text in html.items():
        raw = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 7) if i in (1, 2) else ("response", None))


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(600, 32)).tolist())}
    vectors |= {600 + i: vectors[20] for i in range(30)}
    odd = {700: None, 720: [0.0] * 32, 740: [math.nan] * 32, 760: [None, *[1.0] * 31], 780: [math.inf] * 32, 800: [1.0]}
    table = spark.createDataFrame([(i, v) for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).collect()
    assert {r.query_id for r in found} == {i for i in vectors if i % 20 == 0}
    assert sorted((r["rank"], r.vec_id) for r in found if r.query_id == 20) == [(i + 1, 600 + i) for i in range(10)]
    x, hits, total = np.array([vectors[i] for i in sorted(vectors)]), 0, 0
    got = {(r.query_id, r.vec_id): r.score for r in found}
    for q in range(0, 600, 20):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.argsort(-score, kind="stable")[:10]
        hits += sum((q, int(b)) in got for b in best)
        total += 10
    assert hits >= 0.9 * total
    assert all(math.isclose(s, float(np.dot(vectors[a], vectors[b]))) for (a, b), s in got.items())
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_every_query_gets_as_many_neighbours_as_there_are(spark):
    rng = np.random.default_rng(5)
    cluster = rng.normal(size=32) + 0.01 * rng.normal(size=(400, 32))
    apart = {"few": rng.normal(size=(12, 32)), "dense": np.concatenate([cluster, rng.normal(size=(5, 32)), -cluster[:1]])}
    for name, vectors in apart.items():
        table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
        found = nearest_neighbours(table, F.lit(True), 20).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(len(vectors)), min(20, len(vectors) - 1)), name


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (139, 50), (50, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 50 for i in [50, *range(100, 140)]}
