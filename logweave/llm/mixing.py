"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, as often as a document may
be repeated. A document finishes at the virtual time when its source has handed out
the words up to it, divided by the source's target. All copies are sorted into ranges
of finish time across sources, and the stream ends where it has given its total
budget, which is near virtual time 1 for every source: so each one meets its target,
and the stream keeps the sources in proportion throughout.

Only finish times and sizes are sorted to find that end; the documents themselves
are sorted only for a reader who wants them in mixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import stored

#: A source's queue is cut into stretches of about this many documents, so that no task sums a whole source.
STRETCH_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Add `target` to (source, source_size): the words each source should give.

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes. A target stops at `most_repeats` times its source's
    size and the others share the excess by weight: ordered by how soon they
    stop, sources stop as long as their share would exceed their limit, and the
    rest share what remains.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size").cast("double") * most_repeats
    by_stop = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) - before) / left
    ranked = sources.withColumns({"weight": weight, "limit": limit}).withColumn("level", level)
    share = F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(everyone)
    return ranked.select("source", "source_size", F.least("limit", share * F.col("weight")).alias("target"))


def stream_end(copies: DataFrame, budget: int) -> float:
    """The finish time at which the stream of `copies` (finish, size) is cut: those that finish before it give `budget` words.

    The copy that crosses the budget is in if at least half of it lies before.
    Copies are sorted into ranges of finish time, the ranges are added up, and only
    the range where the budget runs out is looked at copy by copy.
    """
    ranged = stored(copies.repartitionByRange("finish").withColumn("range", F.spark_partition_id()), "finish-times")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    ranges = (ranged.groupBy("range").agg(F.sum("size").alias("words"), F.min("finish").alias("first"))
              .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))))
    reached = F.col("start") < budget
    last, start, after = ranges.agg(F.max(F.when(reached, F.col("range"))), F.max(F.when(reached, F.col("start"))),
                                    F.min(F.when(~reached, F.col("first")))).first()
    after = float("inf") if after is None else after
    if last is None:
        return after
    given = start + F.sum("size").over(Window.orderBy("finish"))
    beyond = ranged.filter(F.col("range") == last).withColumn("given", given).filter(F.col("given") - F.col("size") / 2 > budget)
    return beyond.agg(F.coalesce(F.min("finish"), F.lit(after))).first()[0]


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             keep: list[str] | None = None) -> DataFrame:
    """Every row of `docs` as struct `row`, with size, source_size, target and the finish times of its copies.

    `row` has the columns named in `keep`, or all; only these are shuffled.
    `finishes` holds a virtual time for each copy that the mix takes: none if the
    stream ends earlier, up to `most_repeats` otherwise. It counts half of the copy's
    own words, so that a source misses its target by about half a document, not a whole
    one. Null sources form a source of their own; texts without words are taken once.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 33)  # 31 bits
    rows = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), draw.alias("draw"), F.col(id_col).alias("id"))
    sizes = stored(rows.drop("row"), "document-sizes")
    stretches = 1 + sizes.count() // STRETCH_ROWS
    stretch = F.shiftright(F.col("draw") * stretches, 31)

    sums = sizes.groupBy("source", stretch.alias("stretch")).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    starts = stored(sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
                    .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                    .select("of", F.col("stretch").alias("part"), "start", "source_size", "target"), "source-queues")

    queue = Window.partitionBy("source", "stretch").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.sum("size").over(queue) - F.col("size") / 2
    finish = lambda lap: F.coalesce(F.try_divide(lap * F.col("source_size") + F.col("middle"), F.col("target")), F.lit(0.0))
    laps = F.array(*[F.lit(lap) for lap in range(most_repeats)])

    def queued(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("stretch", stretch)
                .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part")))
                .withColumn("middle", middle).withColumn("finishes", F.transform(laps, finish)))

    copies = queued(sizes).filter("size > 0").select(F.explode("finishes").alias("finish"), "size")
    end = stream_end(copies, sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    taken = F.when(F.col("size") > 0, F.filter("finishes", lambda time: time < end)).otherwise(F.slice("finishes", 1, 1))
    return queued(rows).select("row", "size", "source_size", "target", taken.alias("finishes"))


def mix_sources(docs: DataFrame, in_order: bool = True, **settings) -> DataFrame:
    """The mixed stream: rows of `docs`, repeated as often as the mix takes them, in order of finish time.

    Without `in_order` the same rows come unsorted, for a reader who shuffles them
    anyway. Other settings are those of `plan_mix`. An empty table gives an empty stream.
    """
    mixed = plan_mix(docs, **settings).select("row", F.explode("finishes").alias("finish"))
    return (mixed.orderBy("finish") if in_order else mixed).select("row.*")
