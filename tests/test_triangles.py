"""Triangles around every page equal those of a search over all pairs of neighbours."""

from __future__ import annotations

import random
from itertools import combinations

from logweave.operators.graph import triangle_counts
from logweave.plans import links
from logweave.sources import read_table


def by_hand(ids, edges) -> dict[int, tuple]:
    near: dict[int, set] = {i: set() for i in ids}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    found = {}
    for i, others in near.items():
        n, closed = len(others), sum(b in near[a] for a, b in combinations(sorted(others), 2))
        found[i] = (n, closed, closed / (n * (n - 1) / 2) if n > 1 else None)
    return found


def test_a_hub_and_random_edges(spark):
    rng = random.Random(3)
    ids = list(range(1, 201))
    edges = {(rng.choice(ids[:190]), rng.choice(ids[:190])) for _ in range(900)} | {(i, 7) for i in ids[:190]} | {(7, 3), (4, 4)}
    vertices = spark.createDataFrame([(i,) for i in ids], "id bigint")
    table = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
    found = {r["id"]: tuple(r)[1:] for r in triangle_counts(vertices, table.union(table)).collect()}
    assert found == by_hand(ids, edges)
    assert sum(row[1] for row in found.values()) % 3 == 0


def test_stored_pages(spark, sf_small):
    titles, lines = read_table(spark, sf_small, "title_lines"), read_table(spark, sf_small, "link_lines")
    vertices, edges = links.titled_graph(titles, lines)
    expected = by_hand([r["id"] for r in vertices.collect()], {(r["src"], r["dst"]) for r in edges.collect()})
    assert {r["id"]: tuple(r)[1:] for r in triangle_counts(vertices, edges).collect()} == expected
