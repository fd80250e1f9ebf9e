"""Start a streaming query whose sink publishes a complete snapshot after every micro-batch."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.streaming.snapshots import SnapshotFolder, StreamRun

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def start_snapshots(stream: DataFrame, folder: str, to_snapshot: Callable[[DataFrame, int], DataFrame],
                    output_mode: str = "complete", initial: DataFrame | None = None,
                    trigger: dict | None = None, name: str | None = None,
                    state_partitions: int | None = None, keep: int | None = None) -> StreamRun:
    """Run `stream` with its checkpoint in <folder>/checkpoint and snapshots in <folder>.

    `to_snapshot(batch, batch_id)` turns the sink's micro-batch (the whole
    result in complete mode) into the snapshot published as version
    batch_id + 1. `initial`, when given, is published as version 0 the first
    time, so a reader finds the empty-input answer before any data arrives.
    `trigger` is passed to DataStreamWriter.trigger (default every 10 seconds;
    {"availableNow": True} processes what is there and stops).
    `state_partitions` sets the number of state-store partitions, which a
    query fixes at its first start (default: spark.sql.shuffle.partitions);
    size it to the cluster's cores and the number of keys. `keep` limits how
    many snapshots of this run stay on disk (default: all; see SnapshotFolder).
    """
    snapshots = SnapshotFolder(stream.sparkSession, folder, keep)
    if initial is not None and snapshots.latest_version() is None:
        snapshots.publish(initial, 0)

    def sink(batch: DataFrame, batch_id: int) -> None:
        snapshots.publish(to_snapshot(batch, batch_id), batch_id + 1)

    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
              .foreachBatch(sink)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    return StreamRun(start_with_partitions(writer, stream.sparkSession, state_partitions), snapshots)


def start_with_partitions(writer, spark, state_partitions: int | None):
    """Start `writer`, with `state_partitions` shuffle partitions for the query if given.

    A streaming query copies the session's settings when it starts, so the
    setting is changed only around the start and then restored.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def running_counts(stream: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Per-key totals of a stream, kept in the query's state store (run it in complete or update mode)."""
    return stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
