"""Link-graph queries: hand-built titles and lines, reference SQL, and brute-force graph checks."""

from __future__ import annotations

import os
import tempfile
from random import Random

import pytest

from logweave import jobs
from logweave.operators import graph
from logweave.plans import links, reference_sql
from logweave.sources.text import read_numbered_lines
from tests.conftest import rows_of, same_rows

# Titles in two files whose names sort opposite to their contents, so ids follow file names.
TITLES = [("t_b.txt", 1, "Delta"), ("t_b.txt", 2, "Epsilon"), ("t_b.txt", 3, "Zeta"),
          ("t_a.txt", 2, "Beta"), ("t_a.txt", 1, "Alpha"), ("t_a.txt", 3, "Gamma")]
# Made-up adjacency lines: repeated edge, self-loop, dangling target (99), leading zeros,
# extra spaces, a source without targets, a malformed line and an out-of-range id.
LINES = ["1: 3 3", "2: 2", "4: 1 99", "5:  003 ", "7:", "page8: 1", "9: 99999999999999999999", "5: 4"]


@pytest.fixture(scope="module")
def title_lines(spark):
    return spark.createDataFrame(TITLES, "file_name string, line_no long, title string")


@pytest.fixture(scope="module")
def link_lines(spark):
    rows = [("l.txt", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_pages_numbered_in_file_name_order(title_lines):
    assert rows_of(links.number_pages(title_lines)) == [
        (1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta"), (5, "Epsilon"), (6, "Zeta")]


def test_link_parsing(link_lines):
    got = rows_of(links.links(link_lines))
    assert got == sorted([(1, 3), (1, 3), (2, 2), (4, 1), (4, 99), (5, 3), (5, 4), (7, None)], key=repr)
    bad = rows_of(links.malformed_link_lines(link_lines))
    assert [r[2] for r in bad] == ["page8: 1", "9: 99999999999999999999"]


def test_anti_joins(title_lines, link_lines):
    assert rows_of(links.pages_without_outlinks(title_lines, link_lines)) == [(3, "Gamma"), (6, "Zeta")]
    assert rows_of(links.pages_without_inlinks(title_lines, link_lines)) == [(5, "Epsilon"), (6, "Zeta")]
    assert rows_of(links.isolated_pages(title_lines, link_lines)) == [(6, "Zeta")]


def test_related_pages(spark, title_lines):
    lines = [("l.txt", i, line) for i, line in enumerate(["1: 2 3 4", "2: 3 2", "5: 3 4 4", "6: 99 3"])]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = [r[:4] + (round(r[4], 3),) for r in rows_of(links.related_pages(title_lines, table, k=2))]
    assert got == [(2, 3, 1, 2, 0.5), (2, 4, 2, 1, 0.333), (3, 2, 1, 2, 0.5), (3, 4, 2, 2, 0.5),
                   (4, 2, 2, 1, 0.333), (4, 3, 1, 2, 0.5)]


@pytest.mark.parametrize("first_id", [1, 2 ** 62])
def test_related_pages_with_many_ties(spark, first_id):
    """Against a count of all pairs: few sources in common, a hub, and ids whose product with a count fits no BIGINT."""
    random = Random(7)
    pages = range(first_id, first_id + 40)
    targets = {src: {first_id + 3, *random.sample(pages, random.choice([1, 3, 6, 12]))} for src in pages}
    titles = spark.createDataFrame([("t.txt", i, f"page {i}") for i in pages],
                                   "file_name string, line_no long, title string")
    lines = spark.createDataFrame([("l.txt", i, f"{src}: {' '.join(map(str, dsts))}")
                                   for i, (src, dsts) in enumerate(targets.items())],
                                  "file_name string, line_no long, line string")
    linking = {page: {src for src, dsts in targets.items() if page in dsts} for page in pages}
    expected = []
    for page in pages:
        alike = [(-len(both) / len(linking[page] | linking[other]), other, len(both)) for other in pages
                 if other != page and (both := linking[page] & linking[other])]
        expected += [(page, other, rank, common, -similarity)
                     for rank, (similarity, other, common) in enumerate(sorted(alike)[:3], 1)]
    assert same_rows(rows_of(links.related_pages(titles, lines, k=3)), expected)


def test_related_pages_joins_links_not_pairs(title_lines, link_lines, capsys):
    """Pairs far outnumber links, so they are scored where they are counted."""
    capsys.readouterr()
    links.related_pages(title_lines, link_lines).explain()
    assert capsys.readouterr().out.count("Join ") == 1


def test_degrees_and_pairs(title_lines, link_lines):
    assert rows_of(links.page_out_degrees(link_lines)) == sorted(
        [(1, 2, 1), (2, 1, 1), (4, 2, 2), (5, 2, 2), (7, 0, 0)], key=repr)
    assert rows_of(links.dangling_link_targets(title_lines, link_lines)) == [(99, 1, 1)]
    assert rows_of(links.self_linked_pages(link_lines)) == [(2, 1)]
    top = [tuple(r) for r in links.top_linked_pages(title_lines, link_lines, k=3).collect()]
    assert top == [(3, "Gamma", 2), (1, "Alpha", 1), (2, "Beta", 1)]


def test_reciprocal_pairs(spark):
    rows = [("l", 1, "1: 2 3"), ("l", 2, "2: 1 1"), ("l", 3, "3: 3"), ("l", 4, "4: 5"), ("l", 5, "5: 4")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert rows_of(links.reciprocal_links(df)) == [(1, 2), (4, 5)]


def test_numbered_text_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="numbered-")
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("\n".join(str(i) for i in range(1, 3001)) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("\n".join(str(i) for i in range(3001, 200001)) + "\n")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = read_numbered_lines(spark, folder)
        pages = links.number_pages(lines.withColumnRenamed("line", "title"))
        assert lines.rdd.getNumPartitions() > 10
        bad = pages.filter("cast(title as bigint) != id").count()
        assert bad == 0 and pages.count() == 200000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_carriage_return_stays_in_line(spark):
    folder = tempfile.mkdtemp(prefix="crlf-")
    with open(os.path.join(folder, "v.csv"), "wb") as f:
        f.write(b"a,b\r\nc,d\r\n")
    assert rows_of(read_numbered_lines(spark, folder)) == [("v.csv", 1, "a,b\r"), ("v.csv", 2, "c,d\r")]


SQL_QUERIES = ["ingest_titles", "ingest_links", "malformed_link_lines", "pages_without_outlinks",
               "pages_without_inlinks", "count_pages_without_outlinks", "count_pages_without_inlinks",
               "isolated_pages", "distinct_link_targets", "titled_links", "page_out_degrees",
               "page_in_degrees", "top_linked_pages", "top_linking_pages", "dangling_link_targets",
               "self_linked_pages", "reciprocal_links", "duplicate_titles", "link_graph_summary",
               "related_pages"]


def _brute_graph(spark, folder):
    v, e = links.titled_graph(spark.read.parquet(f"{folder}/title_lines.parquet"),
                              spark.read.parquet(f"{folder}/link_lines.parquet"))
    return sorted(r[0] for r in v.collect()), [(r[0], r[1]) for r in e.collect()]


def test_components_match_union_find(spark, sf_small):
    ids, edges = _brute_graph(spark, sf_small)
    parent = {x: x for x in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert dict(jobs.weakly_connected_components(spark, sf_small).collect()) == {x: find(x) for x in ids}


def test_components_on_chain_and_isolated(spark):
    vertices = spark.createDataFrame([(i,) for i in range(1, 12)], "id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 8)] + [(10, 9)], "src long, dst long")
    got = dict(graph.connected_components(vertices, edges).collect())
    assert got == {**{i: 1 for i in range(1, 9)}, 9: 9, 10: 9, 11: 11}


def test_hops_match_breadth_first_search(spark, sf_small):
    ids, edges = _brute_graph(spark, sf_small)
    adj: dict[int, list[int]] = {}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
    dist = {1: 0}
    frontier = [1]
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj.get(x, []):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    assert dict(jobs.hop_distance_from_first_page(spark, sf_small).collect()) == dist


def test_pagerank_solves_the_equation(spark, sf_small):
    ids, edges = _brute_graph(spark, sf_small)
    edges = [(a, b) for a, b in edges if a != b]
    ranks = dict(jobs.pagerank(spark, sf_small).collect())
    n, d = len(ids), 0.85
    out: dict[int, int] = {}
    for a, _ in edges:
        out[a] = out.get(a, 0) + 1
    sink = sum(ranks[x] for x in ids if x not in out)
    incoming: dict[int, float] = {}
    for a, b in edges:
        incoming[b] = incoming.get(b, 0.0) + ranks[a] / out[a]
    for x in ids:
        assert ranks[x] > 0
        assert abs(ranks[x] - ((1 - d) / n + d * (incoming.get(x, 0.0) + sink / n))) < 1e-10
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_source_line_without_targets_counts_as_outlinks(spark, title_lines, link_lines):
    extra = spark.createDataFrame([("l.txt", 99, "6:")], "file_name string, line_no long, line string")
    more = link_lines.unionByName(extra)
    assert rows_of(links.pages_without_outlinks(title_lines, more)) == [(3, "Gamma")]
    assert rows_of(links.pages_without_inlinks(title_lines, more)) == [(5, "Epsilon"), (6, "Zeta")]


def test_pagerank_splits_a_hot_source(spark):
    # Made-up star: page 1 links to every other page, so it holds most edges.
    n = 400
    vertices = spark.createDataFrame([(i,) for i in range(1, n + 1)], "id long")
    pairs = [(1, j) for j in range(2, n + 1)] + [(j, 1) for j in range(2, 40)] + [(5, 6), (6, 7)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    ranks = dict(graph.pagerank(vertices, edges).collect())
    out: dict[int, int] = {}
    for a, _ in pairs:
        out[a] = out.get(a, 0) + 1
    d = 0.85
    sink = sum(ranks[x] for x in ranks if x not in out)
    incoming: dict[int, float] = {}
    for a, b in pairs:
        incoming[b] = incoming.get(b, 0.0) + ranks[a] / out[a]
    for x in ranks:
        assert abs(ranks[x] - ((1 - d) / n + d * (incoming.get(x, 0.0) + sink / n))) < 1e-10
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_components_on_a_long_permuted_chain(spark):
    import random
    n = 300
    order = list(range(1, n + 1))
    random.Random(7).shuffle(order)
    vertices = spark.range(1, n + 1)
    edges = spark.createDataFrame([(order[i], order[i + 1]) for i in range(n - 1)], "src long, dst long")
    got = graph.connected_components(vertices, edges).select("component").distinct().collect()
    assert [r[0] for r in got] == [1]


def test_hops_on_a_deep_chain(spark):
    n = 40
    vertices = spark.range(1, n + 1)
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)] + [(5, 3)], "src long, dst long")
    assert dict(graph.hop_distances(vertices, edges, start=1).collect()) == {i: i - 1 for i in range(1, n + 1)}


def test_id_range_and_spacing_rules(spark):
    # Made-up lines at the edges of the usable-line rules.
    lines = ["9223372036854775807: 1", "9223372036854775808: 1", "2: 9223372036854775808",
             "3:0000000000000000000000000000007", " 4 :  5   6 ", "5:\t6", "", "6: 7 x"]
    df = spark.createDataFrame([("l", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no long, line string")
    assert rows_of(links.links(df)) == sorted(
        [(9223372036854775807, 1), (3, 7), (4, 5), (4, 6)], key=repr)
    assert [r[1] for r in rows_of(links.malformed_link_lines(df))] == [2, 3, 6, 7, 8]
