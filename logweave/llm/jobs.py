"""The corpus operators as jobs of (spark, folder), over the Parquet tables of a corpus in `folder`.

documents(doc_id, text, lang, source, n_chars)   benchmark(item_id, text)
labels(doc_id, quality, toxic)                   pages(page_id, url, html)
conversations(conv_id, turn, role, text)         embeddings(vec_id, embedding, label)

Every job reads its whole table. Models are trained on one part of the labelled
rows and mark the others as held out, so that results can be judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (decontamination, filter_audit, language_id, line_dedup, mixing, ngram_join, personal_data, quality,
                          sharding, topk_search, toxicity)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(of: int) -> Column:
    """A document's fold among `of`, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of 3-word shingles and the group it links to at a similarity of 0.9."""
    return ngram_join.shingle_components(corpus_table(spark, folder, "documents"), width=3, percent=90)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that benchmark windows hit, the items found, and whether it is contaminated."""
    docs, hits = corpus_table(spark, folder, "documents"), F.col("hits")
    found = decontamination.benchmark_hits(docs, corpus_table(spark, folder, "benchmark"))
    return docs.select("doc_id", found.alias("hits")).select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(hits).alias("contaminated"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by at most one."""
    text = F.col("text")
    return sharding.shuffle_into_shards(corpus_table(spark, folder, "documents"), shards=8).select(
        "doc_id", sharding.record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by inner product of whole numbers."""
    vectors = corpus_table(spark, folder, "embeddings").filter(topk_search.is_finite_vector(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return topk_search.top_k_by_inner_product(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every page without the lines that its host repeats on most pages."""
    return line_dedup.drop_site_boilerplate(corpus_table(spark, folder, "pages"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mixing.plan_mix(corpus_table(spark, folder, "documents"), keep=["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.size("finishes")).alias("taken"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    model = toxicity.train_toxicity(docs, labels.filter(_fold(5) != 0))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"),
                       toxicity.toxicity_score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from three quarters of the labels."""
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    model = quality.train_quality(docs, labels.filter(_fold(4) != 2))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                       quality.quality_score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, learned from three quarters of the documents."""
    docs = corpus_table(spark, folder, "documents")
    model = language_id.train_language_field(docs.filter(_fold(4) != 2))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                       language_id.predict_language(docs, model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from the documents of each language, in every order."""
    return filter_audit.audit_filters(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's addresses and numbers, counted by kind, and all spans that identify a person."""
    found = personal_data.find_personal_data(corpus_table(spark, folder, "documents"), keep=["doc_id"])
    of_kind = lambda *kinds: F.filter("personal_data", lambda span: span["kind"].isin(*kinds))
    patterned = personal_data.KINDS[:-1]
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in patterned],
        F.sha2(personal_data.written_spans(of_kind(*patterned)).cast("binary"), 256).alias("base_sha256"),
        personal_data.written_spans(F.col("personal_data")).alias("spans"))
