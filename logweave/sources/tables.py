"""The four raw inputs, stored as Parquet tables in one folder.

visit_log(file_name, line_no, line)          visitor-record export lines
title_lines(file_name, line_no, title)       page titles, one per line
link_lines(file_name, line_no, line)         adjacency lines `src: dst dst ...`
listener_messages(topic, kafka_partition, msg_offset, msg_key, append_time, value)
                                             a topic of Spark listener events
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("visit_log", "title_lines", "link_lines", "listener_messages")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
