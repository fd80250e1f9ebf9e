"""Live top visitees while visitor-record exports keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.relational import top_k
from logweave.plans.visits import VISITEE, VISITEE_FIELDS, VISIT_MIN_FIELDS, pick_fields
from logweave.streaming.runner import start_snapshots
from logweave.streaming.snapshots import StreamRun


def stream_top_visitees(lines: DataFrame, folder: str, k: int = 10, trigger: dict | None = None,
                        state_partitions: int | None = None, keep: int | None = None) -> StreamRun:
    """Running counts per exact visitee in streaming state; each snapshot is the current top k.

    The count is a streaming aggregation with a partial step per task, so the
    hot visitee costs one state update per task and batch.
    """
    spark = lines.sparkSession
    counts = pick_fields(lines, VISITEE_FIELDS, VISIT_MIN_FIELDS).groupBy(*VISITEE).agg(
        F.count(F.lit(1)).alias("cnt"))

    def snapshot(batch: DataFrame, _: int) -> DataFrame:
        return top_k(batch, "cnt", k, VISITEE).select(
            F.col("visitee_last_name").alias("last_name"), F.col("visitee_first_name").alias("first_name"), "cnt")

    return start_snapshots(counts, folder, snapshot,
                           initial=spark.createDataFrame([], "last_name string, first_name string, cnt long"),
                           trigger=trigger, state_partitions=state_partitions, keep=keep)
