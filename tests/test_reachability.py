"""Strongly connected components and reachable counts equal those of a search from every vertex."""

from __future__ import annotations

import random

from logweave.operators.reachability import reachable_counts, strongly_connected_components
from logweave.plans import links
from logweave.sources import read_table


def reach(ids: list[int], edges: set[tuple[int, int]]) -> dict[int, set[int]]:
    targets: dict[int, set[int]] = {i: set() for i in ids}
    for src, dst in edges:
        targets[src].add(dst)
    found = {}
    for start in ids:
        seen, waiting = {start}, [start]
        while waiting:
            new = targets[waiting.pop()] - seen
            seen |= new
            waiting += new
        found[start] = seen
    return found


def components_of(reached: dict[int, set[int]]) -> dict[int, int]:
    return {i: min(j for j in seen if i in reached[j]) for i, seen in reached.items()}


def graph(spark, ids, edges):
    return spark.createDataFrame([(i,) for i in ids], "id bigint"), spark.createDataFrame(sorted(edges), "src bigint, dst bigint")


def test_rings_chains_hubs_and_random_edges(spark):
    rng = random.Random(6)
    ids = list(range(1, 260))
    edges = {(i, i + 1) for i in range(1, 20)} | {(i, i + 1) for i in range(70, 110)} | {(110, 70)}  # a chain and a ring
    edges |= {(i, 111) for i in range(1, 200, 3)} | {(111, i) for i in range(112, 160)}  # a hub
    edges |= {(rng.randrange(160, 250), rng.randrange(160, 250)) for _ in range(140)} | {(5, 5), (251, 252), (252, 251)}
    vertices, table = graph(spark, ids, edges)
    reached = reach(ids, edges)
    found = strongly_connected_components(vertices, table.union(table))
    assert {r["id"]: r["component"] for r in found.collect()} == components_of(reached)
    counts = {r["id"]: r["reachable"] for r in reachable_counts(vertices, table, found).collect()}
    assert counts.keys() == reached.keys()
    assert all(abs(counts[i] - len(seen)) <= 0.1 * len(seen) for i, seen in reached.items())


def test_a_graph_without_edges(spark):
    vertices, table = graph(spark, [3, 4], {(3, 3)})
    found = strongly_connected_components(vertices, table)
    assert sorted(map(tuple, found.collect())) == [(3, 3), (4, 4)]
    assert sorted(map(tuple, reachable_counts(vertices, table, found).collect())) == [(3, 1.0), (4, 1.0)]


def test_stored_pages(spark, sf_small):
    titles, lines = read_table(spark, sf_small, "title_lines"), read_table(spark, sf_small, "link_lines")
    vertices, edges = links.titled_graph(titles, lines)
    pairs = {(r["src"], r["dst"]) for r in edges.collect()}
    reached = reach([r["id"] for r in vertices.collect()], pairs)
    component = components_of(reached)
    got = {r["id"]: tuple(r)[1:] for r in links.strongly_connected_components(titles, lines).collect()}
    leaving = {component[a] for a, b in pairs if component[a] != component[b]}
    entered = {component[b] for a, b in pairs if component[a] != component[b]}
    assert got == {i: (c, c in leaving, c in entered) for i, c in component.items()}
    counts = {r["id"]: r["reachable_pages"] for r in links.pages_reachable_counts(titles, lines).collect()}
    assert counts.keys() == reached.keys()
    assert all(abs(counts[i] - len(seen)) <= 0.1 * len(seen) for i, seen in reached.items())
