"""Models learn made-up rules and judge held-out texts; every row gets a defined answer."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logweave.llm import language_id, quality, toxicity

DOCS, LABELS = "doc_id bigint, text string, lang string, score string", "doc_id bigint, toxic int, quality int"
LETTERS = {"xx": ["ka", "to", "ri", "mu"], "yy": ["sch", "ent", "ung", "er"], "zz": ["oué", "aux", "ille", "è"]}


def filler(rng, n):
    return [f"w{rng.randrange(200)}" for _ in range(n)]


def test_pairs_of_terms_that_are_harmless_alone():
    """Made up: a text is toxic only if it holds both a rude word and a group's name."""
    rng, rows, labels = random.Random(0), [], []
    for _ in range(4000):
        rude, group = rng.random() < 0.4, rng.random() < 0.4
        words = filler(rng, 20) + ["rude"] * rude + ["groupname"] * group
        rows.append(toxicity.term_hashes(" ".join(words)))
        labels.append(float(rude and group))
    model = toxicity.fit(rows[:3000], np.array(labels[:3000]))
    right = [(model.score(r) >= 0.5) == bool(y) for r, y in zip(rows[3000:], labels[3000:])]
    assert np.mean(right) > 0.99
    assert model.score(toxicity.term_hashes("rude")) < 0.5 < model.score(toxicity.term_hashes("rude groupname"))


def test_toxic_documents_go_and_others_stay(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(filler(rng, 30) + ["Scoundrels,"] * (i % 4 == 0)), None, "x") for i in range(800)]
    rows += [(900, None, None, None), (901, "", None, None)]
    labels = [(i, int(i % 4 == 0), None) for i in range(400)] + [(5, None, None), (4, 0, None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = toxicity.drop_toxic(docs, spark.createDataFrame(labels, LABELS))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, *_ in rows if i % 4 or i == 900}


def test_models_without_labels_answer_all_the_same(spark):
    docs = spark.createDataFrame([(1, "a", None, None), (2, None, None, None)], DOCS)
    none = spark.createDataFrame([], LABELS)
    scores = docs.select(toxicity.toxicity_score(docs, toxicity.train_toxicity(docs, none)).alias("t"),
                         quality.quality_score(docs, quality.train_quality(docs, none)).alias("q"),
                         language_id.predict_language(docs, language_id.train_language_field(docs)).alias("l")).collect()
    assert [(r["t"], r["q"], tuple(r["l"])) for r in scores] == [(0.5, 0.5, ("und", 0.0))] * 2


def test_quality_tables_learn_single_and_paired_statistics():
    rng = np.random.default_rng(0)
    values = rng.random((6000, 4))
    labels = ((values[:, 0] > 0.2) & ((values[:, 1] > 0.5) == (values[:, 2] > 0.5))).astype("f8")
    model = quality.fit(values[:4000], labels[:4000])
    assert (1, 2) in model.pairs
    assert np.mean((model.score(values[4000:]) >= 0.5) == labels[4000:]) > 0.95


def test_quality_of_held_out_texts(spark):
    rng, rows = random.Random(2), []
    for i in range(1200):
        words = filler(rng, rng.randrange(5, 80))
        rows.append((i, " ".join(w + rng.choice(["###", "$$"]) if i % 3 == 0 else w for w in words), None, None))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, None, int(i % 3 > 0)) for i in range(800)], LABELS)
    scored = docs.select("doc_id", quality.quality_score(docs, quality.train_quality(docs, labels)).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored if r["doc_id"] >= 800]) > 0.98
    assert len(quality.text_statistics(None)) == len(quality.text_statistics("a b.")) == len(quality.STATISTICS)


def made_up_text(rng, lang, n):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_a_rare_language_of_long_texts_is_learned(spark):
    """Texts made up of invented words, one language with a single long text among thousands."""
    common = [(i, f"the thing was on the table number {i % 9}", "aa") for i in range(4000)]
    docs = spark.createDataFrame([*common, (9000, "zork blimt frond vask glorp " * 2_000, "bb")], "doc_id bigint, text string, lang string")
    model = language_id.train_language_field(docs, sample_passages=200)
    asked = spark.createDataFrame([("glorp frond blimt zork",), ("the table was on",)], "text string")
    assert [r["l"]["lang"] for r in asked.select(language_id.predict_language(asked, model).alias("l")).collect()] == ["bb", "aa"]


def test_languages_of_held_out_and_mixed_texts(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        lang = ["xx", "yy", "zz"][i % 3]
        rows.append((i, made_up_text(rng, lang, rng.randrange(3, 60)).upper(), lang if i < 400 else None, None))
    odd = [(1000, None, "xx", None), (1001, "12 ²³ !?", None, None), (1002, "", None, None),
           (1003, made_up_text(rng, "yy", 30) + " " + made_up_text(rng, "xx", 9), None, None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    model = language_id.train_language_field(docs)
    got = {r["doc_id"]: r["l"] for r in docs.select("doc_id", language_id.predict_language(docs, model).alias("l")).collect()}
    assert np.mean([got[i]["lang"] == ["xx", "yy", "zz"][i % 3] for i in range(400, 600)]) > 0.99
    assert [got[i]["lang"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "yy"]
    assert got[1003]["share"] == pytest.approx(30 / 39, abs=0.05)


def test_forward_backward_matches_all_paths():
    rng, k = np.random.default_rng(4), 3
    lengths, moves = np.array([4, 1, 3]), rng.random((k, k)) + 0.1
    scores = rng.random((lengths.sum(), k)) + 0.1
    ahead, back = language_id.forward_backward(scores, lengths, moves)
    likely = ahead * back
    likely /= likely.sum(1, keepdims=True)
    start = 0
    for n in lengths:
        want = np.zeros((n, k))
        for path in np.ndindex(*[k] * n):
            weight = np.prod([scores[start + t, s] for t, s in enumerate(path)])
            weight *= np.prod([moves[a, b] for a, b in zip(path, path[1:])])
            want[np.arange(n), path] += weight
        assert np.allclose(likely[start:start + n], want / want.sum(1, keepdims=True))
        start += n
