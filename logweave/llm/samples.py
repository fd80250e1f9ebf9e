"""Bounded samples of labelled rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sample is drawn by hash, so its size varies around the bound; this leaves room for that.
RANGE = 1 << 31


def bounded_sample(rows: DataFrame, bound: int, seed: int = 0) -> DataFrame:
    """About `bound` of the rows, or all if there are fewer: those whose hash is small enough."""
    share = min(1.0, bound / max(1, rows.count()))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *rows.columns), 33)
    return rows.filter(draw < int(share * RANGE)) if share < 1 else rows


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, bound: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(text, label) of about `bound` labelled rows of `docs`; a repeated id counts with its highest label.

    The sampled ids and labels are at most a few hundred kilobytes, so they are
    broadcast and the texts stay where they are.
    """
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    sample = bounded_sample(known, bound).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(sample), "id").select("text", "label")
