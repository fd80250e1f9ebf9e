"""Raw text exports read as (file_name, line_no, line), numbered in file order at any split layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, paths: str | list[str], line_sep: str = "\n",
                        text_column: str = "line", full_path: bool = False) -> DataFrame:
    """Read text files into (file_name, line_no, <text_column>) with 1-based line numbers per file.

    With `full_path`, file_name is the whole path, which tells files of the same
    name in several folders apart.

    Spark reads a large file as several splits, and packs small files together,
    in no particular order, so line positions are rebuilt from the splits:
    within one split (file, block start) rows keep their file order and their
    monotonically increasing ids are consecutive, so a line's number is the
    count of lines in the file's earlier splits plus its offset in its own
    split. The per-split table has one row per split and is joined back.

    `line_sep` defaults to "\\n" so that a carriage return before it stays in
    the line, as in the stored tables.
    """
    raw = (spark.read.option("lineSep", line_sep).text(paths)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value").alias(text_column)))
    splits = (raw.groupBy("file_path", "block_start")
              .agg(F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row_id")))
    in_file = Window.partitionBy("file_path").orderBy("block_start")
    splits = splits.withColumn(
        "lines_before", F.coalesce(F.sum("rows").over(in_file.rowsBetween(Window.unboundedPreceding, -1)),
                                   F.lit(0)))
    return (raw.join(splits.select("file_path", "block_start", "first_row_id", "lines_before"),
                     ["file_path", "block_start"])
            .select(F.col("file_path" if full_path else "file_name").alias("file_name"),
                    (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
                    text_column))


def read_delimited(spark: SparkSession, paths: str | list[str], fields: dict[str, int], sep: str = ",",
                   on_malformed: str = "fail") -> DataFrame:
    """Read delimited text lines into named string columns picked by position.

    Every separator splits (quotes are not honoured) and empty fields are empty
    strings. A line without one of the requested positions fails the job
    (`on_malformed="fail"`) or is left out (`"drop"`). Output columns:
    file_name, line_no and the names of `fields`.
    """
    from logweave.functions.fields import field, has_fields

    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    lines = read_numbered_lines(spark, paths)
    enough = has_fields(F.col("line"), max(fields.values()) + 1, sep)
    if on_malformed == "drop":
        lines = lines.filter(enough)
    else:  # in a filter, where counting lines without reading their fields keeps the check
        lines = lines.filter(F.when(enough, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line "), F.col("line_no").cast("string"),
                                   F.lit(" in "), F.col("file_name"))).cast("boolean")))
    return lines.select("file_name", "line_no", *[field(F.col("line"), i, sep).alias(n) for n, i in fields.items()])


def read_title_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Title text files as title_lines(file_name, line_no, title)."""
    return read_numbered_lines(spark, paths, text_column="title")


def read_link_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Adjacency text files as link_lines(file_name, line_no, line)."""
    return read_numbered_lines(spark, paths)


def read_visit_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Visitor-record exports as visit_log(file_name, line_no, line); carriage returns stay in the line."""
    return read_numbered_lines(spark, paths)


def read_titles(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Title text files as pages(id, title): ids number lines across files in order of their paths."""
    from logweave.operators.numbering import number_across_files

    lines = read_numbered_lines(spark, paths, text_column="title", full_path=True)
    return number_across_files(lines).select("id", "title")


def read_adjacency(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Usable adjacency lines as adjacency(src, dsts ARRAY<BIGINT>); unusable lines are left out."""
    from logweave.functions.adjacency import is_usable_link_line, link_source, link_targets

    lines = read_link_lines(spark, paths).select(F.col("line"), link_targets(F.col("line")).alias("dsts"))
    return (lines.filter(is_usable_link_line(F.col("line"), F.col("dsts")))
            .select(link_source(F.col("line")).alias("src"), "dsts"))
