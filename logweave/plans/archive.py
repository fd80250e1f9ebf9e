"""One archive of all released visit records, built from release files as they come.

Exports overlap: a release repeats records of earlier ones. The archive holds, in one
partition for each release, every distinct record of that release with its number of
lines. Taking in a file replaces that file's partition and no other, so files may come
one by one, in any order, and more than once. Reading the archive merges the
partitions into one row for each record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.fields import field, has_fields
from logweave.plans.visits import VISIT_MIN_FIELDS, VISITEE_FIELDS, VISITOR_FIELDS

RELEASES = "release string, record string, copies bigint"
QUARANTINE = "file_name string, line_no bigint, record string"


def take_in_releases(visit_log: DataFrame, path: str) -> None:
    """Add the release files of `visit_log` to the archive at `path`, or replace those that it has.

    A record is a line without its one trailing carriage return. Lines with fewer than
    21 fields go to the quarantine, which is kept by release in the same way. A file
    without any good line has no partition in the archive. A write that fails leaves
    its releases as they were or replaced, and can be repeated.
    """
    record = F.regexp_replace("line", r"\r\z", "")
    lines = visit_log.select("file_name", "line_no", record.alias("record"))
    good = has_fields("record", VISIT_MIN_FIELDS)
    releases = lines.filter(good).groupBy(F.col("file_name").alias("release"), "record").agg(F.count(F.lit(1)).alias("copies"))
    for table, part, name in ((releases, "release", "releases"), (lines.filter(~good), "file_name", "quarantine")):
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(f"{path}/{name}")


def read_visit_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record once: its names, first_release and last_release that hold it, and copies, its lines in all files."""
    releases = spark.read.schema(RELEASES).parquet(f"{path}/releases")
    merged = releases.groupBy("record").agg(F.min("release").alias("first_release"), F.max("release").alias("last_release"),
                                            F.sum("copies").alias("copies"))
    names = [field("record", i).alias(name) for name, i in {**VISITOR_FIELDS, **VISITEE_FIELDS}.items()]
    return merged.select("record", *names, "first_release", "last_release", "copies")


def read_archive_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Lines that are too short for a record: file_name, line_no and the line."""
    return (spark.read.schema(QUARANTINE).parquet(f"{path}/quarantine")
            .select("file_name", "line_no", F.col("record").alias("line")))
