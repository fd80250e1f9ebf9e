"""Relational building blocks: counting, ranking, anti joins, set operations, means.

Each is a thin, declarative DataFrame expression, so Catalyst sees the whole
query: aggregations get a partial (map-side) step that absorbs hot keys before
the shuffle, a top-k becomes TakeOrderedAndProject, and filters and column
pruning reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per key (single or composite), as BIGINT column `name`."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, by: str, k: int, tie_breakers: Sequence[str] = (),
          descending: bool = True) -> DataFrame:
    """The k first rows ordered by `by` (descending by default), ties broken by `tie_breakers` ascending.

    With a limit right after the sort, Spark keeps a bounded heap per partition
    (TakeOrderedAndProject) instead of sorting the table. Strings compare in
    UTF-8 byte order, which is code-point order.
    """
    order = F.col(by).desc() if descending else F.col(by).asc()
    return df.orderBy(order, *[F.col(c).asc() for c in tie_breakers]).limit(k)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def row_count(df: DataFrame, name: str = "cnt") -> DataFrame:
    """One row holding the number of rows of `df`."""
    return df.agg(F.count(F.lit(1)).alias(name))


def integral_div(total: Column, count: Column) -> Column:
    """BIGINT division truncating toward zero (SQL `div`)."""
    return F.call_function("div", total.cast("bigint"), count.cast("bigint"))


def truncated_mean(total: Column, count: Column, empty: Column | None = None) -> Column:
    """sum div count, truncated toward zero; `empty` (default null) when count is 0."""
    mean = F.when(count > 0, integral_div(total, count))
    return mean if empty is None else F.coalesce(mean, empty)


def fill_missing_counts(counts: DataFrame, key: str, domain: Sequence[str], value: str = "cnt") -> DataFrame:
    """Report every key of `domain`, at zero when unseen, and keep keys outside it.

    Runs on an aggregate (one row per key), so the union and the second
    grouping only touch as many rows as there are keys.
    """
    key_type = counts.schema[key].dataType
    zeros = counts.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(d).cast(key_type) for d in domain])).alias(key),
        F.lit(0).cast("bigint").alias(value))
    return (counts.select(key, F.col(value).cast("bigint").alias(value)).unionByName(zeros)
            .groupBy(key).agg(F.sum(value).alias(value)))


def count_difference(df: DataFrame, plus: Column, minus: Column, name: str) -> DataFrame:
    """One row: rows matching `plus` minus rows matching `minus`."""
    return df.agg((F.count_if(plus) - F.count_if(minus)).alias(name))


def missing_keys(left: DataFrame, right: DataFrame, on: Sequence[str] | str | Column) -> DataFrame:
    """Rows of `left` with no match in `right` (left anti join; duplicates in left are kept)."""
    return left.join(right, on, "left_anti")


def except_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of `left` that are not in `right` (SQL EXCEPT, null-safe)."""
    return left.subtract(right)


def union_rows(*tables: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def above_average(df: DataFrame, column: str, mean: Column | None = None) -> DataFrame:
    """Rows whose `column` is strictly above the table's truncated mean (0 when empty).

    The mean is a scalar subquery: Spark computes it once, in parallel, and
    folds the value into the filter; no row is paired with another.
    """
    if mean is None:
        mean = df.agg(truncated_mean(F.sum(column), F.count(column), F.lit(0))).scalar()
    return df.filter(F.col(column) > mean)


def project_fields(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: output name -> column name, dotted nested path, or Column."""
    cols = []
    for out, src in mapping.items():
        c = src if isinstance(src, Column) else F.col("`" + "`.`".join(src.split(".")) + "`")
        cols.append(c.alias(out))
    return df.select(*cols)


def filter_contains(df: DataFrame, column: str, needles: Sequence[str]) -> DataFrame:
    """Rows whose `column` contains any of `needles`, case-sensitively."""
    cond = reduce(lambda a, b: a | b, [F.col(column).contains(n) for n in needles])
    return df.filter(cond)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword name and run `sql`."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql)
