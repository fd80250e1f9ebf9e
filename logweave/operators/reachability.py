"""Which vertices reach each other along directed edges, and how many each one reaches.

Strongly connected components shrink a graph to one without cycles. There every
component's reachable set is that of its targets and itself, so it is computed once,
from sketches that merge without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.graph import HUB_STEPS, MAX_LEVEL_TABLES, hub, reached_from, reverse
from logweave.operators.relational import union_rows
from logweave.session import stored

#: Sketches have 2 ** 12 registers: a standard error of 1.04 / 64, or 1.6 %.
SKETCH_BITS = 12


def _cut(df: DataFrame) -> DataFrame:
    """Write a round's table, so that plans stay short and the next joins are planned by its true size."""
    return stored(df, "reachability")


def _within_cycles(edges: DataFrame) -> DataFrame:
    """Without the edges of vertices that nothing enters or nothing leaves: they are on no cycle."""
    return (edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            .join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))


def _lone_links(edges: DataFrame, seed: int) -> DataFrame:
    """(id, before, after) of vertices with one edge in and one out, no two of them neighbours.

    Of every such vertex and its two neighbours, the one with the lowest hash is taken,
    so a chain loses about a third of its vertices.
    """
    into = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("before"))
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("after"))
    draw = lambda name: F.xxhash64(F.lit(seed), F.col(name))
    return (into.filter("n = 1").drop("n").join(out.filter("n = 1").drop("n"), "id")
            .filter((draw("id") < draw("before")) & (draw("id") < draw("after"))))


def _without(edges: DataFrame, gone: DataFrame) -> DataFrame:
    """Edges with neither end in gone(id)."""
    return (edges.join(gone.select(F.col("id").alias("src")), "src", "left_anti")
            .join(gone.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst"))


def _first_components(edges: DataFrame) -> DataFrame:
    """(id, component) of at least one whole component: those of vertices that no smaller id reaches.

    Every vertex learns the smallest id that reaches it. The vertices that share this
    id and also reach it, found by a search against the edges, are its component.
    """
    reached = _cut(edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("root", F.col("id")))
    news = reached
    while not news.isEmpty():
        sent = news.join(edges, news["id"] == edges["src"]).groupBy("dst").agg(F.min("root").alias("lower"))
        news = _cut(reached.join(sent, reached["id"] == sent["dst"]).filter("lower < root")
                    .select("id", F.col("lower").alias("root")))
        lower = news.withColumnRenamed("root", "lower")
        reached = _cut(reached.join(lower, "id", "left").select("id", F.coalesce("lower", "root").alias("root")))

    root_of = lambda end: reached.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root"))
    inner = _cut(edges.join(root_of("src"), "src").join(root_of("dst"), "dst").filter("src_root = dst_root")
                 .select("src", "dst"))
    news = _cut(reached.filter("id = root"))
    found = [news]
    while not news.isEmpty():
        known = union_rows(*found).select("id")
        news = _cut(inner.join(news.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "root").distinct()
                    .join(known, "id", "left_anti"))
        found = [*found, news] if len(found) < MAX_LEVEL_TABLES else [_cut(union_rows(*found, news))]
    return union_rows(*found).select("id", F.col("root").alias("component"))


def _hub_component(edges: DataFrame) -> DataFrame | None:
    """(id, component) of the hub's component: what it reaches and is reached from; None if that is far away."""
    centre = hub(edges)
    after = None if centre is None else reached_from(edges, centre, HUB_STEPS)
    before = None if after is None else reached_from(reverse(edges), centre, HUB_STEPS)
    if before is None:
        return None
    members = _cut(after.join(before, "id"))
    return members.select("id", F.lit(members.agg(F.min("id")).first()[0]).alias("component"))


def strongly_connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): vertices that all reach each other, named by the smallest id among them.

    Repeated edges and self-links do not matter. The component of the hub, which often
    holds most edges, is searched first. In the rest, vertices on no cycle are taken off
    from both ends, and chains are shortened by a third at a time, so long paths and
    rings take few rounds. When that no longer gets far, whole components are found by
    search and removed. All tables between are written.
    """
    left = _cut(edges.filter("src <> dst").select("src", "dst").distinct())
    main = _hub_component(left)
    found, skipped = [], []
    if main is not None:
        found.append(main)
        left = _cut(_without(left, main))
    before = left.count()
    while before:
        left = _cut(_within_cycles(left))
        links = _cut(_lone_links(left, seed=len(skipped)))
        if not links.isEmpty():
            skipped.append(links)
            shorter = links.filter("before <> after").select(F.col("before").alias("src"), F.col("after").alias("dst"))
            left = _cut(union_rows(_without(left, links), shorter).distinct())
        size = left.count()
        if size > 0.8 * before:
            found.append(_cut(_first_components(left)))
            left = _cut(_without(left, found[-1]))
            size = left.count()
        before = size

    named = union_rows(*found) if found else vertices.select("id", F.col("id").alias("component")).limit(0)
    for links in reversed(skipped):
        # A skipped vertex is on a cycle if both its neighbours are in one component.
        name = lambda end: named.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"))
        joined = (links.join(name("before"), "before", "left").join(name("after"), "after", "left")
                  .select("id", F.coalesce("before_component", "before").alias("component"),
                          F.coalesce("after_component", "after").alias("other"))
                  .filter("component = other").select("id", "component"))
        named = _cut(union_rows(named, joined))
    every = _cut(vertices.join(named, "id", "left").select("id", F.coalesce("component", "id").alias("name")))
    lowest = every.groupBy("name").agg(F.min("id").alias("component"))
    return every.join(lowest, "name").select("id", "component")


def _sketched_counts(own: DataFrame, between: DataFrame) -> DataFrame:
    """(component, reachable) in the graph without cycles that `between` makes of own(component, sketch).

    A component is counted when all its targets are, so every edge carries one sketch, once.
    Sketches much alike take little room in files but much in memory, so they are never broadcast.
    """
    done = [_cut(own.join(between.select(F.col("src").alias("component")), "component", "left_anti"))]
    left, last = between, done[0]
    while not left.isEmpty():
        rest = _cut(left.join(last.select(F.col("component").alias("dst")), "dst", "left_anti").select("src", "dst"))
        ready = _cut(left.select(F.col("src").alias("component")).distinct()
                     .join(rest.select(F.col("src").alias("component")), "component", "left_anti"))
        counted = union_rows(*done).withColumnRenamed("component", "dst")
        sketches = union_rows(
            own.join(ready, "component", "left_semi"),
            between.join(ready.withColumnRenamed("component", "src"), "src", "left_semi").join(counted.hint("merge"), "dst")
            .select(F.col("src").alias("component"), "sketch"))
        last = _cut(sketches.groupBy("component").agg(F.hll_union_agg("sketch").alias("sketch")))
        done = [*done, last] if len(done) < MAX_LEVEL_TABLES else [_cut(union_rows(*done, last))]
        left = rest
    return union_rows(*done).select("component", F.hll_sketch_estimate("sketch").cast("double").alias("reachable"))


def reachable_counts(vertices: DataFrame, edges: DataFrame, components: DataFrame) -> DataFrame:
    """(id, reachable): about how many vertices each one reaches along any number of edges, itself included.

    `components` are the strongly connected ones. Whoever reaches the largest of them also
    reaches all that lies behind it. That part is counted once, exactly, and only what
    else is reached goes into sketches, which stay small where few other vertices are.
    """
    components = _cut(components)
    name = lambda end: components.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"))
    between = _cut(edges.join(name("src"), "src").join(name("dst"), "dst").filter("src_component <> dst_component")
                   .select(F.col("src_component").alias("src"), F.col("dst_component").alias("dst")).distinct())
    own = _cut(components.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch")))
    largest = own.agg(F.max_by("component", F.struct("n", "component"))).first()[0]
    if largest is None:
        return components.select("id", F.lit(None).cast("double").alias("reachable"))

    behind = _cut(reached_from(between, largest).withColumnRenamed("id", "component"))
    before = _cut(reached_from(reverse(between), largest).withColumnRenamed("id", "component"))
    common = own.join(behind, "component", "left_semi").agg(F.sum("n")).first()[0]
    rest = lambda gone: (own.join(gone, "component", "left_anti").select("component", "sketch"),
                         _cut(_without(between, gone.withColumnRenamed("component", "id"))))
    # Those that do not reach the largest one reach none that does.
    elsewhere = _sketched_counts(*rest(before))
    besides = (_sketched_counts(*rest(behind)).join(before, "component", "left_semi")
               .select("component", (F.col("reachable") + F.lit(common)).alias("reachable")))
    itself = own.filter(F.col("component") == F.lit(largest)).select("component", F.lit(float(common)).alias("reachable"))
    return components.join(union_rows(elsewhere, besides, itself), "component").select("id", "reachable")
