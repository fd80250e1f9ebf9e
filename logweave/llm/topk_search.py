"""Exact top-k search by inner product, with MaxScore pruning over dimension postings.

Vectors are split into shards and queries into blocks, and every block meets
every shard. In a shard, each dimension is a posting list of all its values with
a known highest contribution to a query. Dimensions whose highest contributions
together cannot lift a vector into the top k are non-essential: the essential
lists are summed first, and the others are probed, strongest first, only for
vectors whose bound still reaches the k-th best score. The shards' lists are
merged in the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_QUERIES = 20_000, 4_000
PROBED_TOGETHER = 8


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as columns; shorter ones are filled up with zeros."""
    out = np.zeros((width, len(vectors)))
    for i, v in enumerate(vectors):
        out[:len(v), i] = v
    return out


def best_of_shard(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best columns of `postings`, ties to the smaller id."""
    most = np.maximum(query * postings.max(axis=1), query * postings.min(axis=1))
    order = np.argsort(-most, kind="stable")
    left = np.concatenate((np.cumsum(most[order][::-1])[::-1], [0.0]))  # what the dimensions from here on can add

    seen = min(len(ids), 8 * k)
    kth = lambda scores: np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf
    reach = kth(query @ postings[:, :seen])
    done = max(1, int(np.argmax(left < reach))) if (left < reach).any() else len(order)
    near = np.arange(len(ids))
    sums = query[order[:done]] @ postings[order[:done]]
    first = np.argpartition(-sums, min(k, len(sums)) - 1)[:k]
    reach = max(reach, kth(query @ postings[:, first]))
    while True:
        open_ = sums + left[done] >= reach
        near, sums = near[open_], sums[open_]
        if done == len(order):
            break
        more = order[done:done + PROBED_TOGETHER]
        sums = sums + query[more] @ postings[np.ix_(more, near)]
        done += len(more)
    best = np.lexsort((ids[near], -sums))[:k]
    return ids[near[best]], sums[best]


def top_k_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                           vector_col: str = "vector") -> DataFrame:
    """Each query's `k` best vectors: query_id, rank from 1, the vector's id and its long score.

    Both tables hold an id and an array of whole numbers, without nulls (see
    `is_finite_vector`); rows without an id take no part. A vector with the query's own id is no candidate; ties go
    to the smaller id, and a query with fewer candidates gets fewer rows. Rows
    that repeat an id are candidates of their own. A repeated query row is one
    query; different query vectors under one id each get their own `k` rows.
    Missing components of shorter vectors are zero. Sums stay exact up to 2**53.
    """
    vectors, queries = (table.filter(F.col(id_col).isNotNull()) for table in (vectors, queries))
    values = F.col(vector_col).cast("array<double>").alias("vector")
    queries = queries.select(id_col, values).distinct()
    shards, blocks = 1 + vectors.count() // SHARD_ROWS, 1 + queries.count() // BLOCK_QUERIES
    part = lambda n: F.pmod(F.xxhash64(id_col), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select(F.col(id_col).alias("id"), values, part(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select(F.col(id_col).alias("id"), "vector", F.xxhash64("vector").alias("query"),
                           part(blocks).alias("block"), every(shards).alias("shard"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            width = max(shard["vector"].map(len).max(), block["vector"].map(len).max())
            ids, postings = shard["id"].to_numpy(), _matrix(shard["vector"], width)
            for query_id, name, query in zip(block["id"], block["query"], _matrix(block["vector"], width).T):
                # One more for each row of the query's own id, which is dropped afterwards.
                spare = int((ids == query_id).sum())
                near, scores = best_of_shard(postings, ids, query, k + spare)
                other = near != query_id
                found.append(pd.DataFrame({"query_id": query_id, "query": name, "id": near[other][:k],
                                           "score": scores[other][:k]}))
        return pd.concat(found).astype("int64") if found else pd.DataFrame(columns=["query_id", "query", "id", "score"])

    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
            .applyInPandas(search, "query_id bigint, query bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
