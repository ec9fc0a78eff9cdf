"""Ready-made corpus jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source),
``benchmark.parquet`` (item_id, text), ``labels.parquet`` (doc_id, quality,
toxic), ``pages.parquet`` (page_id, url, html) and ``embeddings.parquet``
(vec_id, embedding).
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrun.llm import clusters, decontaminate, exact_dedup, language_id, main_text, mixing, near_dedup, pseudonyms
from millrun.llm import repeated_passages, url_filter, whitening
from millrun.sources.store import work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, over a fresh digest index: one row per document."""
    index = exact_dedup.DigestIndex(spark, work_root(spark, "digest-index"), f"digests_{uuid.uuid4().hex[:12]}")
    return index.add(table(spark, folder, "documents"), "first").select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat 13-word windows of benchmark items, and whether it is contaminated."""
    found = decontaminate.scan(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by models trained on the documents that are not held out."""
    documents = table(spark, folder, "documents")
    model = language_id.train(documents.where(~language_id.held_out()))
    return language_id.identify(documents, model).select(
        "doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "accepted", "cross_entropy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from each document, sources weighted 1, 2, 3 in turn."""
    return mixing.mix(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate texts that each document belongs to."""
    return near_dedup.near_duplicates(table(spark, folder, "documents")).drop("digest")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once every 200-byte string that occurs elsewhere is removed."""
    found = repeated_passages.repeated_passages(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = main_text.main_text(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rules above or else by trees trained on the URLs they cover."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES)


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms that stay linked across documents.

    The key is the setting ``spark.millrun.pseudonym.key``; without it each call
    draws a new one, so values are linked within that result only.
    """
    key = spark.conf.get("spark.millrun.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), key)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of eight centroids for every embedding, after ten rounds of moving them."""
    return clusters.cluster(table(spark, folder, "embeddings")).described()


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding, fitted to the distinct vectors."""
    return whitening.whiten(table(spark, folder, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
