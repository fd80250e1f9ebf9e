"""Shuffle a table into shards of equal row counts, in two passes that never hold more than a bucket.

Pass one scatters records by a seeded hash of their id into as many buckets as
keep each one small enough for a task's memory. Pass two draws a Fisher-Yates
shuffle of each bucket. Buckets laid end to end are then one random order of all
rows, which is dealt to the shards in turn: their row counts differ by at most one,
and copies of a row, which share a bucket, are scattered over the shards like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20

#: Buckets beyond this many share tasks, one after another.
MOST_TASKS = 20_000


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of `docs` with `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard).

    Nulls in any column are kept, repeated rows are shuffled like any others
    (rows that share an id share a bucket), and an empty table gives an empty
    result. Columns of `docs` named shard or slot are replaced. The same rows,
    seed and settings give the same shards.
    """
    size = docs.agg(F.sum(record_size(F.col(text_col)))).first()[0]
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    name = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    bucket = F.pmod(F.xxhash64(F.lit(seed), name), F.lit(buckets)).cast("int")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row for each bucket
    starts = (docs.select(bucket.alias("bucket")).groupBy("bucket").count()
              .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))

    order = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col))
    shuffled = (docs.select(bucket.alias("bucket"), order.alias("order"), F.struct(*docs.columns).alias("row"))
                .repartitionById(min(buckets, MOST_TASKS), F.col("bucket")).sortWithinPartitions("bucket", "order")
                .groupBy("bucket").agg(F.collect_list("row").alias("rows"))
                .select("bucket", F.shuffle("rows", seed).alias("rows"))
                .join(starts, "bucket")
                .select("start", F.posexplode("rows").alias("pos", "row")))

    place = F.col("start") + F.col("pos")
    return shuffled.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")],
                           (place % shards).cast("int").alias("shard"), F.floor(place / shards).cast("bigint").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows under `path`, one folder for each shard; `slot` holds their order."""
    sharded.write.partitionBy("shard").parquet(path)
