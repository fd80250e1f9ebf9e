"""Versioned complete snapshots that readers can always find whole.

A snapshot is written to <root>/snapshots/v=<n>; only after that write has
committed is <n> appended to the tiny <root>/published table. Readers take the
largest published version, so they never see a half-written snapshot, and the
last one stays readable while a stream is idle. Re-publishing a version (a
replayed micro-batch) overwrites that version's folder with the same content.

With `keep`, a run removes the versions that it published itself once `keep`
newer ones exist, so the latest and the one before it always stay readable.
Versions of earlier runs are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException


class SnapshotFolder:
    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        if keep is not None and keep < 2:
            raise ValueError("keep at least two snapshots: a reader or the next micro-batch may still use the older one")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._own: list[int] = []  # versions that this run made and has not removed

    def _version_path(self, version: int) -> str:
        return f"{self.root}/snapshots/v={version}"

    def publish(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(version))
        (self.spark.createDataFrame([(version,)], "v long")
         .write.mode("append").parquet(f"{self.root}/published"))
        if self.keep:
            self._own = [v for v in self._own if v != version] + [version]
            while len(self._own) > self.keep:
                self._remove(self._own.pop(0))

    def _remove(self, version: int) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._version_path(version))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def latest_version(self) -> int | None:
        try:
            return self.spark.read.parquet(f"{self.root}/published").agg(F.max("v")).first()[0]
        except AnalysisException:
            return None

    def read(self, version: int | None = None) -> DataFrame:
        """The snapshot at `version`, or the latest published one."""
        version = self.latest_version() if version is None else version
        if version is None:
            raise ValueError(f"no snapshot published under {self.root}")
        return self.spark.read.parquet(self._version_path(version))


@dataclass
class StreamRun:
    """A started streaming query and the snapshots it publishes."""

    query: StreamingQuery
    snapshots: SnapshotFolder

    def wait(self) -> "StreamRun":
        """Block until the query ends (e.g. an available-now run) and re-raise its failure."""
        self.query.awaitTermination()
        if self.query.exception() is not None:
            raise RuntimeError(str(self.query.exception()))
        return self

    def latest(self) -> DataFrame:
        return self.snapshots.read()
