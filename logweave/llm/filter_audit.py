"""Audit a chain of document filters: what each one removes, alone and in every order, and what that costs.

1. Words are encoded by one dictionary over all documents, and the documents become
   a sparse document-term matrix in shards of compressed rows (CSR).
2. The sum of a matrix row is the document's number of words and the number of its
   entries that of its distinct words; they decide the filters on length and on
   repetition.
3. The flags of the other filters are attached, and documents that fail the same
   filters are counted together before any order of the filters is looked at.

A task first encodes a shard by the shard's own words, so that only those are
shuffled to be numbered, not the words of every document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count, permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import checkpoint_root, stored

#: A shard ends with the document that brings it to so many words.
SHARD_WORDS = 4_000_000

#: The shards' words are numbered in buckets of about this many.
BUCKET_WORDS = 1_000_000

FILTERS = "ABCDE"


def _packed(values: np.ndarray, kind: str) -> pa.Array:
    return pa.array([values.astype(kind).tobytes()], pa.binary())


class _Shard:
    """Documents by the numbers of the shard's own words."""

    def __init__(self):
        self.numbers, self.codes, self.docs, self.n_words = defaultdict(count().__next__), [], [], 0

    def add(self, text: bytes | None) -> None:
        words = (text or b"").split()  # bytes split at ASCII white space only
        self.codes.append(np.fromiter(map(self.numbers.__getitem__, words), "i4", len(words)))
        self.n_words += len(words)

    def rows(self, number: int) -> pa.RecordBatch:
        width = max(1, len(self.numbers))
        place = np.repeat(np.arange(len(self.codes)) * width, [len(c) for c in self.codes]) + np.concatenate(self.codes)
        entries, counts = np.unique(place, return_counts=True)
        indptr = np.searchsorted(entries, np.arange(len(self.codes) + 1) * width)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.ListArray.from_arrays([0, len(self.codes)], pa.concat_arrays(self.docs)),
             _packed(indptr, "<i8"), _packed(entries % width, "<i4"), _packed(counts, "<i4"),
             pa.array([b" ".join(self.numbers)], pa.binary()), pa.array([len(self.numbers)], pa.int64())],
            ["shard", "docs", "indptr", "codes", "counts", "words", "n_words"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, shard = TaskContext.get().partitionId() << 32, _Shard()
    for batch in batches:
        start = 0
        for at, text in enumerate(batch["text"]):
            shard.add(text.as_py())
            if shard.n_words >= SHARD_WORDS:
                shard.docs.append(batch["doc"].slice(start, at + 1 - start))
                yield shard.rows(number)
                number, shard, start = number + 1, _Shard(), at + 1
        shard.docs.append(batch["doc"].slice(start))
    if shard.codes:
        yield shard.rows(number)


def _buckets_of(words: bytes, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of a shard's words in order of their buckets, that order, and where each bucket ends in it."""
    hashes = pd.util.hash_array(np.array(words.split() + [b""], dtype=object)[:-1], categorize=False)
    bucket = hashes % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return hashes[order], order, np.searchsorted(bucket[order], np.arange(1, buckets + 1, dtype="u8"))


def _vocabularies(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch["shard"], batch["words"]):
                hashes, _, ends = _buckets_of(words.as_py(), buckets)
                parts = [(b, part.tobytes()) for b, part in enumerate(np.split(hashes, ends[:-1])) if len(part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in parts], pa.int64()), pa.array([shard.as_py()] * len(parts), pa.int64()),
                     pa.array([part for _, part in parts], pa.binary())], ["bucket", "shard", "hashes"])
    return run


def _number_words(buckets: int):
    """Ids for one bucket of words: the rank of a word's hash in it, taken in turn over all buckets."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(part, "u8") for part in rows["hashes"]]
        _, ranks = np.unique(np.concatenate(parts), return_inverse=True)
        ids = (ranks * buckets + rows["bucket"].iat[0]).astype("<i8")
        cuts = np.cumsum([len(part) for part in parts])[:-1]
        return pd.DataFrame({"shard": rows["shard"], "bucket": rows["bucket"], "ids": [part.tobytes() for part in np.split(ids, cuts)]})
    return run


def _rows(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per shard: docs, indptr, the dictionary's ids of its entries, their counts, and its words with their ids."""
    for batch in batches:
        for docs, indptr, codes, counts, words, parts in zip(*(batch[c] for c in ("docs", "indptr", "codes", "counts", "words", "ids"))):
            _, order, _ = _buckets_of(words.as_py(), buckets)
            ids = np.empty(len(order), "<i8")
            ids[order] = np.frombuffer(b"".join(part["ids"] for part in parts.as_py() or ()), "<i8")
            yield (docs.values, np.frombuffer(indptr.as_py(), "<i8"), ids[np.frombuffer(codes.as_py(), "<i4")],
                   np.frombuffer(counts.as_py(), "<i4"), words.as_py().split(), ids)


class DocumentTermMatrix:
    """The texts of `docs` as a sparse matrix of word counts, with the columns `keep` of every document.

    Words lie between ASCII white space and are compared exactly, as bytes. A null text
    has no words. A word's id comes from its 64-bit hash; ids start at 0 and have few gaps.
    """

    def __init__(self, docs: DataFrame, keep: list[str], text_col: str = "text"):
        checkpoint_root(docs.sparkSession)
        row = docs.select(F.struct(*keep).alias("doc"), F.col(text_col).cast("binary").alias("text"))
        self.doc_type = row.schema["doc"].dataType.simpleString()
        shards = stored(row.mapInArrow(_shards, f"shard bigint, docs array<{self.doc_type}>, indptr binary, codes binary, "
                                                "counts binary, words binary, n_words bigint"), "word-shards")
        self.buckets = int(1 + (shards.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS)
        ids = (shards.select("shard", "words").mapInArrow(_vocabularies(self.buckets), "bucket bigint, shard bigint, hashes binary")
               .groupBy("bucket").applyInPandas(_number_words(self.buckets), "shard bigint, bucket bigint, ids binary")
               .groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("bucket", "ids"))).alias("ids")))
        self.shards = shards.join(ids, "shard", "left")

    def _read(self, run, schema: str) -> DataFrame:
        buckets = self.buckets
        return self.shards.mapInArrow(lambda batches: run(_rows(buckets, batches)), schema)

    def dictionary(self) -> DataFrame:
        """Every word (as bytes) with its id."""
        def run(rows):
            for *_, words, ids in rows:
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(words, pa.binary())], ["id", "word"])
        return self._read(run, "id bigint, word binary").distinct()

    def compressed_rows(self) -> DataFrame:
        """Shards of documents: docs; indptr; columns, the ids of the words of each document, those of document i from
        indptr[i] up to indptr[i + 1]; and counts, how often each occurs."""
        def run(rows):
            for docs, indptr, columns, counts, *_ in rows:
                yield pa.RecordBatch.from_arrays([pa.array([part.tolist()]) for part in (docs, indptr, columns, counts)],
                                                 ["docs", "indptr", "columns", "counts"])
        return self._read(run, f"docs array<{self.doc_type}>, indptr array<bigint>, columns array<bigint>, counts array<bigint>")

    def row_sums(self) -> DataFrame:
        """Every document's kept columns, with n_words, the sum of its row, and n_distinct, the number of its entries."""
        def run(rows):
            for docs, indptr, columns, counts, *_ in rows:
                sums = np.diff(np.append(0, np.cumsum(counts, dtype="i8"))[indptr])
                entries = np.diff(np.minimum(indptr, len(columns)))
                yield pa.RecordBatch.from_arrays([docs, pa.array(sums), pa.array(entries)], ["doc", "n_words", "n_distinct"])
        return self._read(run, f"doc {self.doc_type}, n_words bigint, n_distinct bigint").select("doc.*", "n_words", "n_distinct")


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part (lang, null as empty) and `fails`, a bit for each filter that they fail, A the lowest.

    A: under 100 words. B: distinct words make up less than 80 % of the words. C: more
    than 10 % of the characters are in A-Z. D: holds one of # $ % & * |. E: the text is
    also that of a smaller doc_id, or of a repeated row.

    Columns part, fails, docs, good and toxic: all documents, those labelled quality 1
    and those labelled toxic 1. A repeated id counts with its highest labels; rows
    without an id have none and come last for E. Null texts are empty.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    symbols = reduce(Column.__or__, [text.contains(symbol) for symbol in "#$%&*|"])
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                       F.unhex(F.md5(text.cast("binary"))).alias("text_key"),
                       (100 * capitals > 10 * F.length(text)).alias("c"), symbols.alias("d"))
    matrix = DocumentTermMatrix(read, keep=["doc_id", "part", "text_key", "c", "d"])
    tests = [F.col("n_words") < 100, 100 * F.col("n_distinct") < 80 * F.col("n_words"), F.col("c"), F.col("d")]
    fails = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(tests)), F.lit(0))
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    kinds = ["part", "fails", "good", "toxic"]
    same = (matrix.row_sums().join(known, "doc_id", "left")
            .withColumns({"fails": fails, "good": F.coalesce("good", F.lit(False)), "toxic": F.coalesce("toxic", F.lit(False))})
            .groupBy("text_key", *kinds).agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first")))
    # Of all rows with one text, only the first passes E. They are counted by kind already, so few are compared.
    place = F.row_number().over(Window.partitionBy("text_key").orderBy(F.col("first").asc_nulls_last(), *kinds))
    passed = F.when(place == 1, 1).otherwise(0)
    return (same.withColumn("passed", passed)
            .select("part", "good", "toxic", F.inline(F.array(
                F.struct("fails", F.col("passed").cast("bigint").alias("docs")),
                F.struct((F.col("fails") + (1 << 4)).alias("fails"), (F.col("docs") - F.col("passed")).alias("docs")))))
            .groupBy("part", "fails").agg(
                F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
                F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic")))


def audit_orders(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every place of every order, for each part of `failed` (see `failed_filters`).

    One row per part, filter_order and step (from 1; its filter is that letter of the
    order), with zeros where nothing happens. Numbers of documents: kept after the
    step; removed by it; redundant, which fail its filter but were removed earlier;
    unique_fails, which fail no other filter; good_lost and toxic_lost, removed and
    labelled so; shapley, removed by this filter over all orders and steps.
    """
    orders = F.split(F.lit(",".join(map("".join, permutations(filters)))), ",")
    places = [F.instr(F.col("filter_order"), name) for name in filters]
    bits = lambda chosen: sum((F.when(chosen(place), 1 << bit).otherwise(0) for bit, place in enumerate(places)), F.lit(0))
    steps = (failed.select("*", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
             .withColumns({"own": bits(lambda place: place == F.col("step")), "earlier": bits(lambda place: place < F.col("step"))}))
    fails, n = F.col("fails"), F.col("docs")
    own, earlier = fails.bitwiseAND(F.col("own")) != 0, fails.bitwiseAND(F.col("earlier")) != 0
    total = lambda chosen, what=n: F.sum(F.when(chosen, what).otherwise(0)).cast("bigint")
    # A document that fails k filters is removed by each of them in one k-th of all orders.
    share = F.lit(factorial(len(filters))) / F.greatest(F.bit_count("fails"), F.lit(1))
    return (steps.groupBy("part", "filter_order", "step").agg(
        total(~own & ~earlier).alias("kept"), total(own & ~earlier).alias("removed"), total(own & earlier).alias("redundant"),
        total(fails == F.col("own")).alias("unique_fails"), total(own & ~earlier, F.col("good")).alias("good_lost"),
        total(own & ~earlier, F.col("toxic")).alias("toxic_lost"), total(own, n * share.cast("bigint")).alias("shapley")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`audit_orders` of `failed_filters`: an empty table of documents has no parts and gives an empty result."""
    return audit_orders(failed_filters(docs, labels))
