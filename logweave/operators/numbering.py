"""Global ids from per-file line numbers: a line's id counts the lines of all earlier files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import stored


def number_across_files(lines: DataFrame, file_col: str = "file_name", line_col: str = "line_no",
                        id_col: str = "id") -> DataFrame:
    """Add `id_col` = line number plus the row count of files whose name sorts earlier (byte order).

    The running sum runs over one row per file, so its single-partition window
    is as small as the file list. These offsets are written to a new table for
    this call, so Spark knows their size when it plans the join: it sends a short
    file list to the lines, which then stay where they are. Ids run from 1 to the
    row count when line numbers are 1..n within each file.
    """
    per_file = lines.groupBy(file_col).agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(per_file.select(file_col, F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_offset")),
                     "line-offsets")
    return (lines.join(offsets, file_col)
            .withColumn(id_col, (F.col(line_col) + F.col("_offset")).cast("bigint"))
            .drop("_offset"))
