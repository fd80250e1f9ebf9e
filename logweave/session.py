"""Session helpers: a tuned SparkSession and per-run folders under the shared checkpoint dir."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution to coalesce small shuffles,
# split skewed join partitions and turn joins with a measured small side into
# broadcasts; UTC so that epoch milliseconds and minute windows mean the same
# everywhere.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "logweave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the defaults above; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set with setCheckpointDir).

    Iterative jobs cut their lineage there and stream runners keep state and
    snapshots there, so it must be visible to every executor (HDFS, S3, a
    shared mount). Raises when a cluster names none; a session whose executors
    are threads of this process gets a new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="logweave-checkpoints-")
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the checkpoint root and return the written table."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
