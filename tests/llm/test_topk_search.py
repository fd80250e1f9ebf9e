"""The search returns what scoring every vector returns."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from logweave.llm.topk_search import best_of_shard, is_finite_vector, top_k_by_inner_product

SCHEMA = "vec_id bigint, vector array<bigint>, score string"


def brute_force(vectors, queries, k):
    out = []
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)
        out += [(q, rank, v, -s) for rank, (s, v) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_matches_scoring_every_vector(spark, monkeypatch):
    monkeypatch.setattr("logweave.llm.topk_search.SHARD_ROWS", 70)
    monkeypatch.setattr("logweave.llm.topk_search.BLOCK_QUERIES", 9)
    rng = random.Random(2)
    vectors = [(i, [rng.randrange(-4, 5) for _ in range(rng.choice([6, 6, 3]))]) for i in range(300)]
    df = spark.createDataFrame([(i, v, None) for i, v in vectors], SCHEMA)
    got = top_k_by_inner_product(df, df.filter("vec_id % 10 = 0"), k=5)
    assert sorted(map(tuple, got.collect())) == brute_force(vectors, vectors[::10], 5)


def test_few_candidates_repeated_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1, 2], None), (2, [3, 4], None), (2, [5, 6], None), (3, [], None)], SCHEMA)
    got = sorted(map(tuple, top_k_by_inner_product(df, df.filter("vec_id = 1"), k=5).collect()))
    assert got == [(1, 1, 2, 17), (1, 2, 2, 11), (1, 3, 3, 0)]
    assert top_k_by_inner_product(df.limit(0), df, k=5).count() == 0
    assert top_k_by_inner_product(df, df.limit(0), k=5).count() == 0


def test_repeated_queries_keep_all_their_matches(spark):
    vectors = [(i, [i, 1]) for i in range(10)]
    df = spark.createDataFrame([(i, v, None) for i, v in vectors], SCHEMA)
    queries = [(1, [1, 1]), (2, [1, 0]), (2, [-1, 0])]
    twice = spark.createDataFrame([(i, v, None) for i, v in queries + queries[:1]], SCHEMA)
    got = top_k_by_inner_product(df, twice, k=5)
    assert sorted(map(tuple, got.collect())) == brute_force(vectors, queries, 5)


def test_pruned_shard_scores_are_exact():
    rng = np.random.default_rng(1)
    postings, ids = np.floor(rng.normal(0, 40, (64, 3000))), rng.permutation(3000)
    for query in np.floor(rng.normal(0, 40, (20, 64))):
        near, scores = best_of_shard(postings, ids, query, 7)
        full = query @ postings
        order = np.lexsort((ids, -full))[:7]
        assert near.tolist() == ids[order].tolist() and scores.tolist() == full[order].tolist()


def test_vectors_that_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan")]), (5, [float("-inf")]), (6, [])]
    df = spark.createDataFrame(rows, "id bigint, v array<float>")
    assert [r["id"] for r in df.filter(is_finite_vector(F.col("v"))).orderBy("id").collect()] == [1, 6]


def test_rows_without_an_id_take_no_part(spark):
    rows = spark.createDataFrame([(None, [9]), (1, [1]), (2, [2])], "vec_id bigint, vector array<bigint>")
    assert sorted(map(tuple, top_k_by_inner_product(rows, rows).collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
