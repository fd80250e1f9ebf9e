"""Live listener-event queries over a stream of messages (Kafka or arriving files).

Every runner takes a streaming DataFrame with the message columns (see
logweave.sources.messages), a folder for its checkpoint, snapshots and
history, and a trigger. Running totals are streaming aggregations in complete
mode, so Spark keeps them in its checkpointed state store and the sink only
shapes the small result. There is no watermark: late messages always count.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions.events import APPLICATION_START, STANDARD_EVENT_TYPES, TASK_END, TASK_START
from logweave.operators.relational import fill_missing_counts, truncated_mean
from logweave.plans.listener import (
    charge_users, listener_events, malformed_listener_messages, overdue_of, parse_messages, task_ends, task_facts,
    task_time_by_application)
from logweave.session import checkpoint_root
from logweave.streaming.runner import running_counts, start_snapshots, start_with_partitions
from logweave.streaming.snapshots import SnapshotFolder, StreamRun
from logweave.streaming.state import fold_state_by_key, partial_counts


def _one_row(spark, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


def stream_application_count(messages: DataFrame, folder: str, trigger: dict | None = None,
                             state_partitions: int | None = None, keep: int | None = None) -> StreamRun:
    """Running num_apps: messages whose event is exactly the application start."""
    spark = messages.sparkSession
    counts = (parse_messages(messages, ["event"], only=(APPLICATION_START,))
              .agg(F.count(F.lit(1)).alias("num_apps")))
    return start_snapshots(counts, folder, lambda batch, _: batch.select(F.col("num_apps").cast("bigint")),
                           initial=_one_row(spark, "num_apps long", (0,)),
                           trigger=trigger, state_partitions=state_partitions, keep=keep)


def stream_event_type_counts(messages: DataFrame, folder: str, trigger: dict | None = None,
                             state_partitions: int | None = None, keep: int | None = None) -> StreamRun:
    """Running counts per event type; the eleven standard types are shown at zero until seen."""
    spark = messages.sparkSession
    counts = running_counts(parse_messages(messages, ["event"]), ["event"])
    empty = spark.createDataFrame([], "event string, cnt long")
    return start_snapshots(counts, folder, lambda batch, _: fill_missing_counts(batch, "event", STANDARD_EVENT_TYPES),
                           initial=fill_missing_counts(empty, "event", STANDARD_EVENT_TYPES),
                           trigger=trigger, state_partitions=state_partitions, keep=keep)


def stream_running_task_count(messages: DataFrame, folder: str, trigger: dict | None = None,
                              state_partitions: int | None = None, keep: int | None = None) -> StreamRun:
    """Running task starts minus task ends; both totals are kept in state."""
    spark = messages.sparkSession
    totals = (parse_messages(messages, ["event"], only=(TASK_START, TASK_END))
              .agg(F.count_if(F.col("event") == TASK_START).alias("starts"),
                   F.count_if(F.col("event") == TASK_END).alias("ends")))
    return start_snapshots(totals, folder,
                           lambda batch, _: batch.select((F.col("starts") - F.col("ends")).alias("running_tasks")),
                           initial=_one_row(spark, "running_tasks long", (0,)),
                           trigger=trigger, state_partitions=state_partitions, keep=keep)


def stream_average_task_duration(messages: DataFrame, folder: str, trigger: dict | None = None,
                                 state_partitions: int | None = None, keep: int | None = None) -> StreamRun:
    """Running truncated mean task duration; sum and count are kept in state."""
    spark = messages.sparkSession
    totals = task_ends(messages).agg(F.sum("duration_ms").alias("total"), F.count("duration_ms").alias("n"))
    mean = truncated_mean(F.col("total"), F.col("n"), F.lit(0).cast("bigint")).alias("avg_duration_ms")
    return start_snapshots(totals, folder, lambda batch, _: batch.select(mean),
                           initial=_one_row(spark, "avg_duration_ms long", (0,)),
                           trigger=trigger, state_partitions=state_partitions, keep=keep)


def stream_task_end_counts_per_minute(messages: DataFrame, folder: str, trigger: dict | None = None,
                                      state_partitions: int | None = None, keep: int | None = None) -> StreamRun:
    """Task ends per UTC minute of finish time; without a watermark, late ends always count."""
    spark = messages.sparkSession
    ends = task_ends(messages).filter(F.col("finish_time").isNotNull())
    counts = (ends.groupBy(F.window(F.timestamp_millis("finish_time"), "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("task_ends")))
    return start_snapshots(counts, folder,
                           lambda batch, _: batch.select(F.col("w.start").alias("window_start"), "task_ends"),
                           initial=spark.createDataFrame([], "window_start timestamp, task_ends long"),
                           trigger=trigger, state_partitions=state_partitions, keep=keep)


def stream_task_time_per_user(messages: DataFrame, folder: str, trigger: dict | None = None,
                              state_partitions: int | None = None, keep: int | None = 2) -> StreamRun:
    """Task ends and task time charged to the users whose applications caused them.

    State holds one row per application, with its earliest start and its totals,
    so a start that arrives late moves all earlier task time to its user.
    Superseded snapshots are removed unless `keep` is None.
    """
    return start_snapshots(task_time_by_application(messages), folder, lambda batch, _: charge_users(batch),
                           initial=messages.sparkSession.createDataFrame(
                               [], "app_user string, task_ends long, total_duration_ms long"),
                           trigger=trigger, state_partitions=state_partitions, keep=keep)


def stream_overdue_tasks(messages: DataFrame, folder: str, trigger: dict | None = None,
                         state_partitions: int | None = None, keep: int | None = 2) -> StreamRun:
    """Tasks that still run beyond their stage's mean duration, as of the latest message.

    State holds one row per task, so a busy application is spread over all state
    partitions, and a start that comes late or again after the task's end changes
    nothing. Every snapshot weighs all running tasks anew, so a task is listed without
    a further message about it. State grows with the tasks seen: use the RocksDB state
    store, and a new folder when old applications no longer matter.
    """
    def snapshot(batch: DataFrame, _: int) -> DataFrame:
        facts = batch.persist()  # several reads of the state would update it as often
        try:
            return overdue_of(facts).checkpoint()
        finally:
            facts.unpersist()

    checkpoint_root(messages.sparkSession)
    schema = "app_id string, stage_id long, task_id long, launch_time long, running_ms long, stage_mean_ms long"
    return start_snapshots(task_facts(messages), folder, snapshot, initial=messages.sparkSession.createDataFrame([], schema),
                           trigger=trigger, state_partitions=state_partitions, keep=keep)


def stream_message_counts_per_application(messages: DataFrame, folder: str, trigger: dict | None = None,
                                          state_partitions: int | None = None, keep: int | None = None) -> StreamRun:
    """Running message totals per msg_key, kept as custom per-key state.

    Messages are counted per key inside each task first, so the state
    operator receives at most one row per key per task. Each micro-batch
    emits the keys it touched; the sink merges them into the previous
    snapshot, so every snapshot holds the latest total of every key seen.
    """
    spark = messages.sparkSession
    pre = partial_counts(messages, ["msg_key"])

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: tuple | None) -> tuple:
        total = state[0] if state else 0
        for pdf in batches:
            total += int(pdf["n"].sum())
        return (total,)

    out_schema = T.StructType([T.StructField("msg_key", T.StringType()), T.StructField("messages", T.LongType())])
    folded = fold_state_by_key(pre, ["msg_key"], update, T.StructType([T.StructField("total", T.LongType())]),
                               lambda key, state: {"msg_key": key[0], "messages": state[0]}, out_schema)
    snapshots = SnapshotFolder(spark, folder)

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        # Version batch_id is the snapshot after the previous micro-batch (0: the empty start).
        previous = snapshots.read(batch_id)
        kept = previous.join(batch.withColumnRenamed("msg_key", "k").select("k"),
                             previous["msg_key"].eqNullSafe(F.col("k")), "left_anti")
        return kept.unionByName(batch)

    return start_snapshots(folded, folder, merge, output_mode="update",
                           initial=spark.createDataFrame([], "msg_key string, messages long"),
                           trigger=trigger, state_partitions=state_partitions, keep=keep)


# ---- history-backed queries -----------------------------------------------------

HISTORY_COLUMNS = ["stage_id", "task_id", "launch_time", "finish_time"]


def accumulate_history(rows: DataFrame, batch_id: int, history: str) -> None:
    """Write one micro-batch's rows as its own history partition <history>/batch_id=<n>.

    The partition is overwritten, never appended to, so a replayed micro-batch
    leaves exactly one copy of its rows.
    """
    rows.write.mode("overwrite").parquet(f"{history.rstrip('/')}/batch_id={batch_id}")


def _write_history(batch: DataFrame, batch_id: int, history: str) -> None:
    accumulate_history(task_ends(batch).select(*HISTORY_COLUMNS), batch_id, history)


def read_history(spark, folder: str, up_to: int | None = None) -> DataFrame:
    """All archived task ends (optionally from micro-batches up to `up_to`)."""
    history = spark.read.schema("stage_id long, task_id long, launch_time long, finish_time long, batch_id long") \
        .parquet(f"{folder.rstrip('/')}/history")
    if up_to is not None:
        history = history.filter(F.col("batch_id") <= up_to)
    return history


def stream_task_end_history(messages: DataFrame, folder: str, trigger: dict | None = None,
                            state_partitions: int | None = None):
    """Archive every task end into <folder>/history, one partition per micro-batch."""
    history = f"{folder.rstrip('/')}/history"
    writer = (messages.writeStream.option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
              .foreachBatch(lambda batch, batch_id: _write_history(batch, batch_id, history))
              .trigger(**(trigger or {"processingTime": "10 seconds"})))
    return start_with_partitions(writer, messages.sparkSession, state_partitions)


def stream_tasks_longer_than_average(messages: DataFrame, folder: str, trigger: dict | None = None,
                                     state_partitions: int | None = None, keep: int | None = None) -> StreamRun:
    """After each micro-batch, publish every archived task end slower than the current mean.

    Task ends are archived first (one history partition per micro-batch,
    overwritten on replay). The running sum and count of durations are
    published with the mean in <folder>/mean: each micro-batch adds the totals
    of its own partition to the previous version, so only the history filter
    reads all history. The snapshot keeps the tasks above the new mean, so
    rows leave and return as the mean moves. A replayed micro-batch starts
    again from the same previous version and rewrites the same results.
    """
    spark = messages.sparkSession
    root = folder.rstrip("/")
    means = SnapshotFolder(spark, f"{root}/mean", keep)
    schema = "avg_duration_ms long, total_ms long, ended_tasks long"
    empty = spark.createDataFrame([], "stage_id long, task_id long, launch_time long, duration_ms long")
    if means.latest_version() is None:
        means.publish(_one_row(spark, schema, (0, 0, 0)), 0)

    def snapshot(batch: DataFrame, batch_id: int) -> DataFrame:
        _write_history(batch, batch_id, f"{root}/history")
        mine = read_history(spark, root, batch_id).filter(F.col("batch_id") == batch_id)
        added_total, added_n = mine.agg(F.sum(F.col("finish_time") - F.col("launch_time")),
                                        F.count(F.col("finish_time") - F.col("launch_time"))).first()
        before = means.read(batch_id).first()
        total, n = before["total_ms"] + (added_total or 0), before["ended_tasks"] + added_n
        mean = 0 if n == 0 else (abs(total) // n) * (1 if total >= 0 else -1)
        means.publish(_one_row(spark, schema, (mean, total, n)), batch_id + 1)
        return (read_history(spark, root, batch_id)
                .withColumn("duration_ms", F.col("finish_time") - F.col("launch_time"))
                .filter(F.col("duration_ms") > F.lit(mean))
                .select("stage_id", "task_id", "launch_time", "duration_ms"))

    return start_snapshots(messages, root, snapshot, output_mode="append", initial=empty,
                           trigger=trigger, state_partitions=state_partitions, keep=keep)


def stream_ingest_listener_events(messages: DataFrame, folder: str, trigger: dict | None = None,
                                  state_partitions: int | None = None):
    """Write the flat events table and the quarantine, one partition per micro-batch (replay-safe)."""
    root = folder.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        listener_events(batch).write.mode("overwrite").parquet(f"{root}/events/batch_id={batch_id}")
        malformed_listener_messages(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")

    writer = (messages.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write)
              .trigger(**(trigger or {"processingTime": "10 seconds"})))
    return start_with_partitions(writer, messages.sparkSession, state_partitions)
