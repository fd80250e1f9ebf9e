"""Streaming readers for message topics and line exports landing as files.

Kafka topics are read with logweave.sources.messages.read_kafka_messages; the
readers here take the same rows from a folder where files keep arriving (an
archived topic or exported logs), in file modification order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("append_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream listener messages from Parquet files arriving under `path`."""
    return _read(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def read_line_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream (file_name, line_no, line) export rows from Parquet files arriving under `path`."""
    return _read(spark, path, LINE_SCHEMA, max_files_per_trigger)


def read_log_text_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream event-log text files (one JSON event per line) arriving under `path`, as message rows.

    Each file stands for its application's messages: topic and msg_key are
    the file name, append_time the file's modification time; a streamed text
    line has no position, so kafka_partition is 0 and msg_offset is null.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(path)
    return lines.select(F.col("_metadata.file_name").alias("topic"), F.lit(0).cast("int").alias("kafka_partition"),
                        F.lit(None).cast("bigint").alias("msg_offset"), F.col("_metadata.file_name").alias("msg_key"),
                        F.col("_metadata.file_modification_time").alias("append_time"), F.col("value"))


def read_event_stream(spark: SparkSession, source: str, path: str | None = None, **options) -> DataFrame:
    """A stream of listener messages from `source`: "kafka", "parquet" (message files) or "text" (event logs).

    Kafka takes bootstrap_servers, topic and starting_offsets (plus any other
    Kafka options); the file sources take the folder `path` and an optional
    max_files_per_trigger.
    """
    if source == "kafka":
        from logweave.sources.messages import read_kafka_messages

        return read_kafka_messages(spark, options.pop("bootstrap_servers"), options.pop("topic"),
                                   options.pop("starting_offsets", "latest"), stream=True, **options)
    if source == "parquet":
        return read_message_files(spark, path, options.get("max_files_per_trigger"))
    if source == "text":
        return read_log_text_files(spark, path, options.get("max_files_per_trigger"))
    raise ValueError(f"unknown source {source!r}; use kafka, parquet or text")
