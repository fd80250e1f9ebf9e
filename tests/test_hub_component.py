"""A graph whose edges mostly lie around one hub takes no more work than a search from it."""

from __future__ import annotations

from pyspark.sql import functions as F

from logweave.operators import graph, reachability


def tables(spark, ids, edges):
    return spark.createDataFrame([(i,) for i in ids], "id bigint"), spark.createDataFrame(sorted(edges), "src bigint, dst bigint")


def test_sketches_leave_out_what_lies_behind_the_largest_component(spark, monkeypatch):
    ids, ring = range(1, 3021), range(1, 3001)
    edges = {(i, 1) for i in range(3001, 3010)} | {(3001, 3002), (5, 3015), (3015, 3016), (3017, 3016), (3018, 3017), (3001, 3018)}
    vertices, table = tables(spark, ids, edges)
    components = vertices.select("id", F.when(F.col("id") <= 3000, 1).otherwise(F.col("id")).cast("bigint").alias("component"))
    large, cut = [], reachability._cut

    def measured(df):
        df = cut(df)
        if "sketch" in df.columns:
            large.append(df.filter(F.length("sketch") > 500).count())
        return df

    monkeypatch.setattr(reachability, "_cut", measured)
    found = {r["id"]: round(r["reachable"]) for r in reachability.reachable_counts(vertices, table, components).collect()}
    own = {3001: 3006, 3015: 2, 3016: 1, 3017: 2, 3018: 3} | {i: 1 for i in (*range(3010, 3015), 3019, 3020)}
    assert found == {i: 3002 for i in ring} | {i: 3003 for i in range(3002, 3010)} | own
    assert sum(large) == 1  # that of the largest component itself


def test_search_finds_the_strong_component_of_a_hub(spark, monkeypatch):
    edges = {(1, i) for i in range(2, 60)} | {(i, 1) for i in range(2, 40)} | {(70, 3), (70, 71), (3, 5)}
    vertices, table = tables(spark, range(1, 80), edges)
    monkeypatch.delattr(reachability, "_first_components")
    found = dict(map(tuple, reachability.strongly_connected_components(vertices, table).collect()))
    assert found == {i: 1 if i < 40 else i for i in range(1, 80)}


def test_the_component_of_a_hub_takes_no_part_in_rewrites(spark, monkeypatch):
    vertices, table = tables(spark, range(1, 70), {(i, 9) for i in range(2, 50)} | {(60, 61), (62, 61)})
    joined, with_lowest = [], graph.with_lowest
    monkeypatch.setattr(graph, "with_lowest", lambda pairs, low: joined.append(pairs.count()) or with_lowest(pairs, low))
    found = dict(map(tuple, graph.connected_components(vertices, table).collect()))
    assert found == {i: 2 if 2 <= i < 50 else 60 if 60 <= i < 63 else i for i in range(1, 70)}
    assert max(joined) <= 2


def test_targets_are_kept_as_lists(spark):
    _, table = tables(spark, [], {(1, i) for i in range(100)} | {(2, 1), (2, 3)})
    lists = graph.target_lists(table, spark.createDataFrame([(1, 4)], "src bigint, salts int")).collect()
    assert len(lists) == 5
    assert sorted((r["src"], dst) for r in lists for dst in r["dsts"]) == sorted(map(tuple, table.collect()))
