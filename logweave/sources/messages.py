"""Message topics: Kafka records mapped to the listener_messages columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.relational import project_fields

MESSAGE_COLUMNS = ("topic", "kafka_partition", "msg_offset", "msg_key", "append_time", "value")


def kafka_to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka source columns (topic, partition, offset, key, value, timestamp) to message columns.

    Works on a batch or a streaming DataFrame; key and value bytes decode as UTF-8.
    """
    return project_fields(records, {
        "topic": "topic",
        "kafka_partition": F.col("partition").cast("int"),
        "msg_offset": F.col("offset").cast("bigint"),
        "msg_key": F.col("key").cast("string"),
        "append_time": "timestamp",
        "value": F.col("value").cast("string"),
    })


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                        starting_offsets: str = "latest", stream: bool = True, **options: str) -> DataFrame:
    """Subscribe to `topic` (as a stream by default) and return message columns.

    Needs the spark-sql-kafka connector on the classpath. A streaming query
    resumes from its checkpoint; `starting_offsets` only applies to a new one.
    """
    reader = spark.readStream if stream else spark.read
    records = (reader.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .options(**options)
               .load())
    return kafka_to_messages(records)


#: The folder of a log that is rolled over several files is named by its application after this.
ROLLED_LOG = "eventlog_v2_"

#: File endings that say how a log is stored, not whose it is.
LOG_ENDINGS = r"(\.(gz|bz2|deflate|zst|zstd|lz4|snappy|inprogress))+$"


def log_application(path: Column) -> Column:
    """The application whose event log the file at `path` (a URI) belongs to.

    A rolled log is a folder `eventlog_v2_<application>` of files, which may also
    be a partition `<column>=eventlog_v2_<application>` of a table; any other
    file is a log of its own, named by its application.
    """
    decoded = lambda name: F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    folder, file = decoded(F.split_part(path, F.lit("/"), F.lit(-2))), decoded(F.split_part(path, F.lit("/"), F.lit(-1)))
    partition = f"^[^=]+={ROLLED_LOG}"
    return (F.when(folder.startswith(ROLLED_LOG), F.substring(folder, len(ROLLED_LOG) + 1, 1 << 30))
            .when(folder.rlike(partition), F.regexp_replace(decoded(folder), partition, ""))
            .otherwise(F.regexp_replace(file, LOG_ENDINGS, "")))


def read_event_logs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stored event logs as (app_id, value), one row per line.

    Logs may be rolled over several files, and files may be compressed in the
    ways that Spark's text reader knows by their endings (such as .gz and .bz2).
    Folders are read with everything below them.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
            .select(log_application(F.col("_metadata.file_path")).alias("app_id"), "value"))


def read_event_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Spark event-log files (one JSON event per line) as message rows.

    Each file is one application's log, so it stands in for the producer key:
    topic and msg_key are the file name, kafka_partition is 0, msg_offset is
    the line number and append_time the file's modification time. Every
    listener query then runs unchanged on stored event logs.
    """
    from logweave.sources.text import read_numbered_lines

    lines = read_numbered_lines(spark, paths)
    times = (spark.read.option("lineSep", "\n").text(paths)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("append_time"))
             .groupBy("file_name").agg(F.max("append_time").alias("append_time")))
    return (lines.join(times, "file_name")
            .select(F.col("file_name").alias("topic"), F.lit(0).cast("int").alias("kafka_partition"),
                    F.col("line_no").alias("msg_offset"), F.col("file_name").alias("msg_key"),
                    "append_time", F.col("line").alias("value")))
