"""Prepare a training corpus: drop toxic, repeated and contaminated documents, mix the sources, write shards.

Run `run(spark, folder)` over a folder that holds the tables documents, labels
and benchmark. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import decontamination, mixing, ngram_join, sharding, toxicity
from logweave.llm.jobs import corpus_table
from logweave.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that a model of the toxicity labels scores 0.5 or more."""
    return toxicity.drop_toxic(docs, corpus_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 on five-word shingles."""
    return ngram_join.keep_one_per_component(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents of which benchmark passages make up a twentieth or more."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh 1, 2, 3 in turn; sharding puts them in random order."""
    return mixing.mix_sources(docs, in_order=False)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in random order, with the shard and slot to write each to."""
    return sharding.shuffle_into_shards(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; their tables go to a new folder under spark.checkpoint.dir."""
    docs, out = corpus_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
