"""Operators over texts, each against a plain reading of the same small, made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tidysales.llm import jobs
from tidysales.llm.credentials import redact_secrets, report_secrets
from tidysales.llm.decontamination import find_benchmark_passages
from tidysales.llm.languages import identify_languages, learn_dictionaries
from tidysales.llm.ngram_join import group_near_duplicates
from tidysales.llm.pieces import Lattices, Trie, decode_pieces, load_vocabulary, sample_segmentations
from tidysales.llm.resampling import resample
from tidysales.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, token string, component_id string"


def documents(spark, texts):
    """Rows with two more columns, named as an operator's own, that must not matter."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n, letters="abcdefg"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "ONE", "one two three four", "é " * 30, "a b c d e", "A  b\tc d E"]
    for _ in range(12):
        base = prose(rng, rng.choice([20, 60, 200])).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert group_near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_benchmark_passages_match_all_windows(spark):
    rng = random.Random(5)
    items = [prose(rng, 30), prose(rng, 13), "Tiny item", "lone", None, "...", prose(rng, 20)]
    items.append(items[1])
    texts = [None, "", "...", "a tiny ITEM here", "lone", prose(rng, 400), items[1] + " lone", "x " * 200 + items[0]]
    texts += [prose(rng, 40) + " " + " ".join(items[0].split()[i : i + 15]).upper() + "! " + prose(rng, 500) for i in (0, 9, 15)]
    texts.append(" ".join(items[0].split()[:12]))
    word, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    for i, item in enumerate(items):
        words = re.findall(word, lower(item))
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(str(i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in find_benchmark_passages(documents(spark, texts), benchmark).collect():
        words, hit, names = re.findall(word, lower(texts[row.doc_id])), set(), set()
        for window, of in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names |= of
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names)), row
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert find_benchmark_passages(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_secrets_are_found_confirmed_and_redacted(spark):
    # made-up credentials
    key, access, run = "Ab3/" * 10, "AKIA" + "X1" * 9, "0a1b" * 8
    texts = [
        None, "", f"Password = 'hunter22x' é😀 token: ab {access}.", f"{key} alone", f"{access} then {key}",
        f"see https://db.example/x {'z ' * 300}", f"https://db.example/x secret={run}", f"api_key:token=abcdef {run}{run}",
    ]
    patterns = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    rows = {r.doc_id: r for r in report_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, (k, (p, g, least)) in enumerate(patterns.items())
                       for m in re.finditer(p, text or "") if len(m[g]) >= least)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest()
    assert "key:" not in rows[3].spans and "key:" in rows[4].spans
    assert "endpoint:" not in rows[5].spans and "endpoint:" in rows[6].spans
    clean = [r.text for r in redact_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert clean[:2] == [None, ""] and clean[2] == "[REDACTED]' é😀 token: ab [REDACTED]." and clean[5] == texts[5]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    spoken = [("aa", prose(rng, 150, "abcdefgh").split()), ("bb", prose(rng, 150, "abcdefghé").split())]
    rows = [(i, " ".join(rng.choices(spoken[i % 2][1], k=rng.randint(5, 60))), spoken[i % 2][0]) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = learn_dictionaries(table.where("doc_id < 120"))
    found = identify_languages(table.where("doc_id >= 120"), known).collect()
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in found) >= 0.95 * len(found)
    odd = identify_languages(documents(spark, [None, "", "123 !", " ".join(spoken[1][1] * 150)]), known).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "bb"]
    assert identify_languages(documents(spark, ["a"]), learn_dictionaries(table.limit(0))).first().lang_pred == "und"


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = prose(rng, rng.randint(10, 80)).split()
        for _ in range(len(words) // 10 * (i % 2)):  # made up: words with one beginning stand for insults
            words[rng.randrange(len(words))] = "zq" + prose(rng, 1)
        words[0] = "zqabc" if i % 2 else words[0]
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    found = score_toxicity(table.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in found) >= 0.9 * len(found)
    assert all(0 <= r.score < 0.3 for r in score_toxicity(documents(spark, [None, "", "?!"]), model).collect())
    same = learn_toxicity(table.drop("toxic"), table.where("toxic = 0").select("doc_id", "toxic"))
    assert score_toxicity(table.limit(5), same).where("score > 0.3").count() == 0


def test_the_driver_does_not_train(spark, monkeypatch):
    monkeypatch.setattr("tidysales.llm.toxicity.train", lambda texts, toxic: {"scale": np.zeros(2), "process": os.getpid()})
    table = spark.createDataFrame([(i, f"text {i}", i % 2) for i in range(4)], "doc_id long, text string, toxic int")
    assert learn_toxicity(table, table)["process"] != os.getpid()


def test_copies_take_no_places_in_what_is_learned(spark, monkeypatch):
    monkeypatch.setattr("tidysales.llm.toxicity.train", lambda texts, toxic: {"scale": np.zeros(2), "learned": sorted(zip(toxic, texts))})
    texts = [f"text {i}" for i in range(40)]
    rows = [(i, t, i % 2) for i, t in enumerate(texts + 1600 * texts[:2])]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert learn_toxicity(table, table)["learned"] == sorted((i % 2, t) for i, t in enumerate(texts))
    known = learn_dictionaries(table.withColumn("lang", table.toxic.cast("string")))
    assert {k: sorted(v.decode().splitlines()) for k, v in known.items()} == {str(k): sorted(texts[k::2]) for k in (0, 1)}


def test_documents_with_null_and_repeated_ids_pass_every_stage(spark, scratch):
    rng = random.Random(8)
    secret = "AKIA" + "Q7RZ" * 4  # made up for the test
    a, b, c, hidden = (prose(rng, 60) for _ in range(4))
    rows = [(None, a), (None, b + " " + secret), (1, c), (1, c), (1, hidden), (None, c), (2, None)]
    table = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    table.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("x", hidden)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(2, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    def seen(docs):
        return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    assert seen(corpus_pipeline.drop_toxic(spark, docs, scratch)) == sorted(rows, key=repr)
    single = [(None, a), (None, b + " " + secret), (1, c), (1, hidden), (2, None)]
    assert seen(corpus_pipeline.drop_near_duplicates(spark, docs, scratch)) == sorted(single, key=repr)
    clean = [r for r in rows if r[1] != hidden]
    assert seen(corpus_pipeline.drop_contaminated(spark, docs, scratch)) == sorted(clean, key=repr)
    redacted = [(i, t and t.replace(secret, "[REDACTED]")) for i, t in rows]
    assert seen(corpus_pipeline.redact(spark, docs, scratch)) == sorted(redacted, key=repr)
    assert sorted((r.doc_id or 0, r.spans != "") for r in jobs.secret_scan(spark, scratch).collect()) == [(0, False), (0, False), (0, True), *[(1, False)] * 3, (2, False)]
    assert sorted((r.doc_id or 0, r.contaminated) for r in jobs.benchmark_decontamination(spark, scratch).collect()) == [*[(0, False)] * 3, (1, False), (1, False), (1, True), (2, False)]


def test_segmentations_are_distinct_and_spell_the_text(spark):
    pieces, spellings = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " two  spaces ", "▁mark é 漢字😀\n\t\0", "x" * 3000, "the same words", "the same words"]
    samples = sample_segmentations(documents(spark, texts), pieces, count=4, spellings=spellings)
    rows = decode_pieces(samples, spellings).collect()
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert {r.text for r in own} == {text or ""}
        assert {r.text_sha256 for r in own} == {hashlib.sha256((text or "").encode()).hexdigest()}
        assert len({tuple(r.pieces) for r in own}) == len(own) == (4 if text else 1)
    again = {(r.doc_id, r["rank"]): r.pieces for r in samples.repartition(5).collect()}
    assert again == {(r.doc_id, r["rank"]): r.pieces for r in rows}


def test_only_words_met_again_keep_their_lattices():
    lattices = Lattices(Trie(load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))[0]))
    for words in ({"one", "two"}, {"two", "three"}, {"four"}):
        met = lattices.add_for_now(words - set(lattices.first))
        assert words <= set(lattices.first)
        lattices.forget(*met)
    assert set(lattices.first) == {"two"}


def test_resampling_prefers_the_target(spark):
    rng = random.Random(4)
    texts = [prose(rng, 40, "abcd" if i % 4 == 0 else "wxyz") for i in range(200)] + [None, "", "same", "same"]
    table = documents(spark, texts)
    rows = resample(table, table.where("doc_id % 4 = 0 and doc_id < 100"), share=0.25).collect()
    drawn = [r.doc_id for r in rows if r.selected]
    assert len(rows) == len(texts) and len(drawn) == len(texts) // 4
    assert sum(i % 4 == 0 for i in drawn) >= 0.9 * len(drawn)
    assert min(r.key for r in rows if r.selected) >= max(r.key for r in rows if not r.selected)
    assert resample(table.limit(0), table.limit(0), share=0.5).count() == 0


@pytest.mark.parametrize("text", ["7", "123"])
def test_crc_of_the_held_out_rule(spark, text):
    assert spark.sql(f"SELECT crc32('{text}')").first()[0] == zlib.crc32(text.encode())
