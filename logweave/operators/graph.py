"""Iterative graph algorithms as Spark joins and aggregations.

Each round is a join of the edge table with the current per-vertex table
plus a grouped aggregation. The round's result is checkpointed into the
session's shared checkpoint folder, so the plan and the recovery lineage stay
one round long and a lost executor costs at most the current round.
Convergence is judged from one small action per round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.relational import except_rows, union_rows
from logweave.session import checkpoint_root, stored


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a per-round table in the shared checkpoint folder and start a fresh plan from it.

    Round tables are referenced more than once by the next round, so without
    a cut the plan would double every round.
    """
    return df.checkpoint(eager=True)


def target_lists(edges: DataFrame, split: DataFrame) -> DataFrame:
    """(src, salt, dsts): each source's targets in one list, or in as many as split(src, salts) says for it."""
    return (edges.join(F.broadcast(split), "src", "left")
            .select("src", "dst", F.when(F.col("salts").isNull(), F.lit(0))
                    .otherwise(F.pmod(F.xxhash64("dst"), F.col("salts"))).cast("int").alias("salt"))
            .groupBy("src", "salt").agg(F.collect_list("dst").alias("dsts")))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 500, chunks_per_partition: int = 4) -> DataFrame:
    """PageRank (id, rank) with uniform teleport and dangling mass spread over all vertices.

    Solves rank(v) = (1-d)/N + d * (sum over edges u->v of rank(u)/out(u)
    + sum over vertices u without out-edges of rank(u)/N) by power iteration
    until the L1 change of one round is below `tol` (the remaining error is
    at most d/(1-d) times that). `edges` must be distinct and free of
    self-links, with both ends in `vertices`.

    The targets of a source are kept as one list, partitioned and sorted once by
    source and reused every round, so only ranks move and a round joins vertices
    with vertices, not with edges. A source with more than E / (partitions x
    `chunks_per_partition`) edges is split into chunks of at most that many
    edges, each with its own salt, and only such sources' ranks are repeated
    per chunk; no task ever holds more than one chunk's worth of a single
    source. The list of split sources has at most partitions x
    `chunks_per_partition` rows, so it is broadcast.
    """
    checkpoint_root(vertices.sparkSession)
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("rank"))
    edges = stored(edges.select("src", "dst"), "links")  # read twice below; deriving them is the caller's costly part
    out_deg = stored(edges.groupBy("src").agg(F.count(F.lit(1)).alias("out")), "degrees")
    partitions = int(vertices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_edges = out_deg.agg(F.coalesce(F.sum("out"), F.lit(0))).first()[0]
    chunk = max(1, -(-total_edges // (partitions * chunks_per_partition)))
    split = (out_deg.filter(F.col("out") > chunk)
             .select("src", F.ceil(F.col("out") / F.lit(chunk)).cast("int").alias("salts")))
    weighted = (target_lists(edges, split).join(out_deg, "src").select("src", "salt", "dsts", (F.lit(1.0) / F.col("out")).alias("w"))
                .repartition(partitions, "src", "salt").sortWithinPartitions("src", "salt").persist(StorageLevel.MEMORY_AND_DISK))
    salted_ids = split.select(F.col("src").alias("id"), "salts")
    sinks = vertices.join(out_deg.select(F.col("src").alias("id")), "id", "left_anti").select(
        "id", F.lit(True).alias("sink"))
    ranks = stored(vertices.join(sinks, "id", "left").select(
        "id", F.coalesce("sink", F.lit(False)).alias("sink"), F.lit(1.0 / n).alias("rank")), "ranks")
    sink_mass = ranks.agg(F.sum(F.when(F.col("sink"), F.col("rank")))).first()[0] or 0.0
    for _ in range(max_iter):
        # Each source's rank once per salt of its edges (once for unsplit sources).
        sent = (ranks.join(F.broadcast(salted_ids), "id", "left")
                .select(F.col("id").alias("src"), "rank",
                        F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)).alias("salt")))
        contrib = (weighted.join(sent, ["src", "salt"])
                   .select(F.explode("dsts").alias("id"), (F.col("rank") * F.col("w")).alias("share"))
                   .groupBy("id").agg(F.sum("share").alias("c")))
        start = (1.0 - damping) / n + damping * sink_mass / n
        # The previous rank rides along, so the round's change needs no second join.
        nxt = stored(ranks.join(contrib, "id", "left").select(
            "id", "sink", (F.lit(start) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("prev")), "ranks")
        # One small action per round: the L1 change, and the dangling mass for the next round.
        delta, sink_mass = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("prev"))),
                                   F.sum(F.when(F.col("sink"), F.col("rank")))).first()
        sink_mass = sink_mass or 0.0
        ranks = nxt.drop("prev")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge to {tol} in {max_iter} rounds")
    weighted.unpersist()
    return ranks.select("id", "rank")


#: A component around a hub is searched for so many steps; in a graph that needs more, other rounds find it.
HUB_STEPS = 20


def reached_from(edges: DataFrame, start: int, max_steps: int | None = None) -> DataFrame | None:
    """Ids (id) that edges(src, dst) lead to from `start`, itself included; None if that takes more than `max_steps`.

    Every step joins the vertices found last with the stored edges. Few vertices are
    sent to the edges, so only steps that find a large part of the graph shuffle them.
    """
    news = stored(edges.sparkSession.range(1).select(F.lit(start).cast("bigint").alias("id")), "reached")
    found, steps = [news], 0
    while not news.isEmpty():
        if steps == max_steps:
            return None
        steps += 1
        news = stored(edges.join(news.withColumnRenamed("id", "src"), "src", "left_semi").select(F.col("dst").alias("id")).distinct()
                      .join(union_rows(*found), "id", "left_anti"), "reached")
        found = [*found, news] if len(found) < MAX_LEVEL_TABLES else [stored(union_rows(*found, news), "reached")]
    return union_rows(*found)


def reverse(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def hub(edges: DataFrame) -> int | None:
    """The vertex with the most edges on the side where it has fewer, in or out; null without edges."""
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    into = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("into"))
    return out.join(into, "id").agg(F.max_by("id", F.struct(F.least("out", "into"), "id"))).first()[0]


def with_lowest(pairs: DataFrame, low: DataFrame) -> DataFrame:
    """Add to every pair (u, v) the vertex `m` that the stored table `low` names for u."""
    return pairs.join(low, "u")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Weakly connected components: (id, component) with component = smallest id in it.

    Alternates the large-star and small-star rewrites of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014), which turn
    every component into a star around its smallest vertex in O(log^2 n)
    rounds. Each rewrite is one grouping (each vertex's smallest neighbour)
    and one join. The groupings are stored before they are joined: both sides of
    the join are then plain shuffles, and Spark splits the partition of a vertex
    with very many neighbours over several tasks. Vertices without edges are
    their own component.

    The component around the hub often holds most of the graph. It is found first,
    by a search that reads the edges as they are, and takes no part in the rewrites.
    """
    pairs = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    pairs = stored(pairs, "pairs")
    both_ways = pairs.select(F.inline(F.array(F.struct(F.col("u").alias("src"), F.col("v").alias("dst")),
                                              F.struct(F.col("v").alias("src"), F.col("u").alias("dst")))))
    centre = both_ways.groupBy("src").agg(F.count(F.lit(1)).alias("n")).agg(F.max_by("src", F.struct("n", "src"))).first()[0]
    around = None if centre is None else reached_from(both_ways, centre, HUB_STEPS)
    if around is not None:
        # No edge leaves a whole component, so one end tells.
        pairs = stored(pairs.join(around.withColumnRenamed("id", "u"), "u", "left_anti"), "pairs")
    for round_no in range(1, max_rounds + 1):
        # Large star: every neighbour above u re-attaches to u's smallest closed neighbour.
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = _cut(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = _cut(with_lowest(both.filter(F.col("v") > F.col("u")), low)
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Small star: u and its lower neighbours all attach to the smallest of them.
        low2 = _cut(large.groupBy("u").agg(F.min("v").alias("m")))
        small = (with_lowest(large, low2).select(F.col("v").alias("u"), "m")
                 .unionByName(low2.select("u", "m"))
                 .filter(F.col("u") != F.col("m"))
                 .select(F.greatest("u", "m").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = _cut(small)
        changed = small.count() != pairs.count() or not except_rows(small, pairs).isEmpty()
        pairs = small
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    parent = pairs.groupBy("u").agg(F.min("v").alias("component"))
    if around is not None:
        lowest = around.agg(F.min("id")).first()[0]
        parent = parent.unionByName(around.select(F.col("id").alias("u"), F.lit(lowest).alias("component")))
    return (vertices.join(parent.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("component", F.col("id")).alias("component")))


MAX_LEVEL_TABLES = 16


def hop_distances(vertices: DataFrame, edges: DataFrame, start: int) -> DataFrame:
    """Breadth-first hop counts (id, hops) from `start` along directed edges; unreachable ids absent.

    Each round joins the last level (the frontier) with the edges and keeps
    the targets not yet visited as the next level; the rounds stop when a
    level is empty, so their number is the start's eccentricity.
    """
    checkpoint_root(vertices.sparkSession)
    edges = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    # Each level is checkpointed once and the visited set is the union of the
    # levels; only every MAX_LEVEL_TABLES levels are the earlier ones folded
    # into one table, so a page is rewritten once per fold, not once per level.
    levels = [_cut(vertices.filter(F.col("id") == F.lit(start)).select("id", F.lit(0).alias("hops")))]
    frontier = levels[0]
    hops = 0
    while True:
        hops += 1
        visited = union_rows(*[level.select("id") for level in levels])
        reached = _cut(edges.join(frontier.select(F.col("id").alias("src")), "src")
                       .select(F.col("dst").alias("id")).distinct()
                       .join(visited, "id", "left_anti")
                       .select("id", F.lit(hops).alias("hops")))
        if reached.isEmpty():
            break
        if len(levels) >= MAX_LEVEL_TABLES:
            # Fold the earlier levels into one table, so the union stays narrow on deep graphs.
            levels = [_cut(union_rows(*levels))]
        levels.append(reached)
        frontier = reached
    edges.unpersist()
    return union_rows(*levels).select("id", F.col("hops").cast("int").alias("hops"))


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: id, neighbours, triangles of it and two neighbours that are neighbours too, and clustering.

    clustering is the share of the pairs of its neighbours that are neighbours, null
    below two. Directions, repeated edges and self-links do not matter. Every edge is
    read from its end with fewer neighbours, so a hub pairs only those of its
    neighbours that are hubs themselves: of E edges, no vertex starts more than
    sqrt(2 E) of them.
    """
    pairs = stored(edges.filter("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(),
                   "neighbours")
    degrees = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n")), "degrees")
    of = lambda end: degrees.select(F.col("id").alias(end), F.struct("n", "id").alias(f"{end}_rank"))
    ends = pairs.join(of("a"), "a").join(of("b"), "b")
    lower = F.col("a_rank") < F.col("b_rank")
    read = stored(ends.select(F.when(lower, F.col("a")).otherwise(F.col("b")).alias("start"),
                              F.when(lower, F.col("b")).otherwise(F.col("a")).alias("end")), "directed")
    corners = (read.withColumnRenamed("end", "a").join(read.withColumnRenamed("end", "b"), "start").filter("a < b")
               .join(pairs, ["a", "b"]))
    triangles = corners.select(F.explode(F.array("start", "a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("closed"))
    n, closed = F.coalesce("n", F.lit(0)), F.coalesce("closed", F.lit(0))
    return vertices.join(degrees, "id", "left").join(triangles, "id", "left").select(
        "id", n.alias("neighbours"), closed.alias("triangles"), F.when(n > 1, closed / (n * (n - 1) / 2)).alias("clustering"))
