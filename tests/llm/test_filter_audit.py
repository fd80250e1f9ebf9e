"""The filter audit equals one that applies the filters one after another."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from logweave.llm import filter_audit as module
from logweave.llm.filter_audit import DocumentTermMatrix, audit_filters

DOCS, LABELS = "doc_id bigint, text string, lang string, docs string, words string", "doc_id bigint, quality int, toxic int"


def brute_force(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    first = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)
    fails = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                         "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                         "E": first[text] != doc_id}
    rows, shapley = {}, {}
    for part in {d[2] or "" for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [d[0] for d in docs if (d[2] or "") == part]
            members = list(left)
            for step, name in enumerate(order, 1):
                removed = [d for d in left if fails[d][name]]
                failing = [d for d in members if fails[d][name]]
                left = [d for d in left if not fails[d][name]]
                rows[part, order, step] = (
                    len(left), len(removed), len(failing) - len(removed), sum(sum(fails[d].values()) == 1 for d in failing),
                    *(sum(labels.get(d, (0, 0))[i] == 1 for d in removed) for i in (0, 1)))
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def made_up() -> tuple[list[tuple], dict[int, tuple]]:
    rng = random.Random(2)
    pool = ["a", "B", "ab", "CD", "é x", "#", "word", " ", "$1"] + [f"w{i}" for i in range(300)]
    texts = [" \t\n".join(rng.choices(pool[rng.choice([0, 9]):], k=rng.choice([1, 60, 100, 150]))) for _ in range(60)]
    texts += [None, "", "   ", "AB " * 40_000, " ".join(f"long{i}" for i in range(40_000))]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in rng.sample(range(-50, 900), 300)]
    return docs, {d[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for d in docs[::2]}


def test_every_order_of_the_filters(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_WORDS", 500)
    monkeypatch.setattr(module, "BUCKET_WORDS", 5_000)
    docs, labels = made_up()
    found = audit_filters(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS),
                          spark.createDataFrame([(i, *row) for i, row in labels.items()], LABELS))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()}
    assert got == brute_force(docs, labels)


def test_the_matrix_gives_back_every_word(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_WORDS", 500)
    monkeypatch.setattr(module, "BUCKET_WORDS", 5_000)
    docs = [(i, text) for i, text, _ in made_up()[0] if len(text or "") < 5_000]
    matrix = DocumentTermMatrix(spark.createDataFrame(docs, "doc_id bigint, text string"), keep=["doc_id"])
    words = {r["id"]: bytes(r["word"]).decode() for r in matrix.dictionary().collect()}
    assert len(set(words.values())) == len(words)
    found = {}
    for shard in matrix.compressed_rows().collect():
        for doc, first, end in zip(shard["docs"], shard["indptr"], shard["indptr"][1:]):
            found[doc["doc_id"]] = Counter(dict(zip([words[i] for i in shard["columns"][first:end]], shard["counts"][first:end])))
    assert found == {i: Counter(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in docs}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = [(5, "a", "en"), (5, "a", "en"), (None, "a", None), (None, "b", None)]
    table = spark.createDataFrame([(*d, None, None) for d in docs], DOCS)
    labels = spark.createDataFrame([(5, 0, 0), (5, 1, None), (None, 1, 1)], LABELS)
    rows = audit_filters(table, labels).filter("filter_order = 'EABCD' and step = 1").orderBy("part").collect()
    assert [tuple(r)[3:9] for r in rows] == [(1, 1, 0, 0, 0, 0), (1, 1, 0, 0, 1, 0)]
    assert audit_filters(table.limit(0), labels).collect() == []
