"""Similar documents link exactly as a comparison of all pairs finds; every input row is returned."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from logweave.llm import ngram_join
from logweave.llm.ngram_join import (keep_one_per_component, shingle_components, shingle_hashes, similar_pairs,
                                     tile_signatures)

SCHEMA = "doc_id bigint, text string, component_id string"


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    width = min(width, len(words))
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1))


def brute_force(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low[root(i)] = min(low.get(root(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), low[root(i)]) for i, (doc_id, _) in enumerate(rows))


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def corpus(seed: int) -> list[tuple]:
    """Made-up texts of 1 to 400 words, each with copies that differ in a few words."""
    rng, texts = random.Random(seed), []
    for size in [1, 2, 3, 4, 6, 8, 9, 11, 14, 18, 25, 40, 70, 120, 200, 400]:
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        texts.append(base)
        for _ in range(9):
            texts.append(edited(rng, rng.choice(texts[-3:]) if rng.random() < 0.5 else base,
                                rng.randrange(max(2, size // 20))))
    rng.shuffle(texts)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    odd = [None, "", " \t\n", "Same Words here", "same words\there", "É é", "é É", "x", "X", "a b a b a b a b", "a b a b a b"]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_components_match_all_pairs(spark, width, percent):
    rows = corpus(width)
    df = spark.createDataFrame([(i, t, "other") for i, t in rows], SCHEMA)
    got = sorted(tuple(r) for r in shingle_components(df, width, percent).collect())
    assert got == brute_force(rows, width, percent)


@pytest.mark.parametrize("percent", [60, 80, 90, 95])
def test_similar_sets_always_share_a_tile(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 100, 333, 1000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**64, size, dtype="u8"))
            drop = rng.integers(0, size * (100 - percent) // 100 + 1)
            add = rng.integers(0, 2**64, rng.integers(0, size * (100 - percent) // 100 + 1), dtype="u8")
            b = np.union1d(rng.permutation(a)[drop:], add)
            both = len(np.intersect1d(a, b))
            if 100 * both >= percent * (len(a) + len(b) - both) and not np.array_equal(a, b):
                assert set(tile_signatures(a, percent)) & set(tile_signatures(b, percent))


def test_large_blocks_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr("logweave.llm.ngram_join.BLOCK_CLASSES", 7)
    rows = corpus(11)
    df = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    got = sorted(tuple(r) for r in shingle_components(df, 3, 90).collect())
    assert got == brute_force(rows, 3, 90)


def test_texts_compared_grow_with_a_cluster_not_its_square(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", 20)
    sent, members, compare = [], [], ngram_join._compared

    def counted(blocks, *settings):
        sent.append(blocks.count())
        members.append(blocks.select("leader", "key").distinct().count())
        return compare(blocks, *settings)

    monkeypatch.setattr(ngram_join, "_compared", counted)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[:i % 290], f"new{i}", *words[i % 290:]])) for i in range(600)]
    # Made-up texts that share a long passage with the cluster but are not similar to it.
    rows += [(1000 + i, " ".join([*words[:150], *(f"x{i // 2}-{j}" for j in range(200)), f"end{i}"])) for i in range(6)]
    found = shingle_components(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), 3, 90).collect()
    assert sorted(tuple(r) for r in found) == brute_force(rows, 3, 90)
    assert sum(sent) < 4 * members[0]  # comparing all parts with each other would send every text 30 times


def test_links_within_a_block_span_its_classes():
    sets = [shingle_hashes(" ".join(f"w{i}" for i in range(start, start + 200)), 3) for start in (0, 8, 16, 24, 500)]
    links = similar_pairs(sets, 90)
    assert sorted(map(sorted, links)) == [[0, 1], [1, 2], [2, 3]]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text, "a"), (3, text + " more", "b"), (9, "other text", "c"), (7, None, "d"), (8, None, "e")]
    kept = keep_one_per_component(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8, 9]


def test_one_row_stays_of_repeated_rows_and_ids(spark):
    text, clean = (" ".join(f"{w}{i}" for i in range(100)) for w in "wc")
    rows = [(3, text, "a"), (3, text, "a"), (5, text + " more", "b"), (5, clean, "c"), (6, None, "d"), (6, None, "d"),
            (None, clean, "e"), (None, "no id", "f"), (8, "other text", "g"), (8, "third text", "h")]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = keep_one_per_component(df)
    assert kept.columns == df.columns
    assert sorted(r.component_id for r in kept.collect()) == ["a", "c", "d", "d", "f", "g", "h"]
    found = sorted((r.component_id, r.n_shingles) for r in shingle_components(df.filter("doc_id in (3, 5)")).collect())
    assert found == [(3, 96), (3, 96), (3, 97), (5, 96)]


def test_empty_table_and_repeated_rows(spark):
    assert shingle_components(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = spark.createDataFrame([(1, "a b c", None), (1, "a b c", None), (2, "A b  C", None)], SCHEMA)
    assert sorted(tuple(r) for r in shingle_components(twice).collect()) == [(1, 1, 1), (1, 1, 1), (2, 1, 1)]
