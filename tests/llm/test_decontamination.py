"""Benchmark windows are found as a word-by-word comparison finds them."""

from __future__ import annotations

import random
import re

import pytest

from logweave.llm.decontamination import benchmark_hits, cut_benchmark_passages, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id bigint, text string, hits string, row string", "item_id bigint, text string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        n = min(window, len(parts))
        for i in range(len(parts) - n + 1 if parts else 0):
            for at in range(len(own) - n + 1):
                if own[at:at + n] == parts[i:i + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def made_up():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["ab", "Cd", "é", "x1", "y-z"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 5, 13, 14, 30]) + (6 if i else 0))) for i in range(12)] + [(50, None), (51, "..."), (10, "Zz")]
    rows = []
    for i in range(60):
        planted = rng.choice(items)[1] or ""
        rows.append((i, f"{text(rng.randrange(40))} {planted.upper() if i % 2 else ''}! {text(rng.randrange(90))}", None, None))
    return rows + [(100, None, None, None), (101, "", None, None), (102, "?!", None, None), (103, "zZ", None, None)], items


@pytest.mark.parametrize("block_chars", [4_000_000, 300])
def test_hits_match_a_word_by_word_search(spark, block_chars):
    rows, items = made_up()
    docs = spark.createDataFrame(rows, DOCS)
    hits = benchmark_hits(docs, spark.createDataFrame(items, ITEMS), block_chars=block_chars)
    got = {r["doc_id"]: (r["h"]["n_words"], r["h"]["n_hit"], r["h"]["items"])
           for r in docs.select("doc_id", hits.alias("h")).collect()}
    assert got == {doc_id: brute_force(text, items) for doc_id, text, *_ in rows}


def test_documents_are_dropped_or_passages_cut(spark):
    passage = " ".join(f"b{i}" for i in range(20))
    filler = " ".join(f"f{i}" for i in range(500))
    rows = [(1, f"Start {passage.upper()}, end.", "a", "b"), (2, f"{filler} {passage}", "a", "b"), (3, None, None, None)]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(7, passage)], ITEMS)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]  # 20 of 520 words are below a twentieth
    cut = {r["doc_id"]: r["text"] for r in cut_benchmark_passages(docs, benchmark).collect()}
    assert cut == {1: "Start , end.", 2: f"{filler} ", 3: None}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
