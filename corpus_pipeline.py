"""From raw documents to a training mix: five filters and selections run one after the other.

1. ``language``: documents that fit no language of the corpus go.
2. ``exact_copies``: of identical texts one document stays.
3. ``near_copies``: of each group of near-duplicate texts one document stays.
4. ``benchmark_overlap``: documents that repeat benchmark passages go.
5. ``source_mix``: each source gives its target share of words; a document taken
   several times is returned once per epoch.

Every stage takes ``(spark, docs, sf_dir)`` and all documents its predecessor
kept.  :func:`run` stores each stage's result under ``spark.checkpoint.dir`` and
reads it back for the next, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrun.llm import decontaminate, exact_dedup, language_id, mixing, near_dedup
from millrun.llm.batches import stored, where_annotated
from millrun.llm.queries import table
from millrun.sources.store import work_root


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text fits a language learned from the labelled documents."""
    model = language_id.train(docs)
    return where_annotated(docs, language_id.PREDICTED.names,
                           lambda d, keep: language_id.identify(d, model, keep), "accepted")


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text, that with the largest id."""
    index = exact_dedup.DigestIndex(spark, work_root(spark, "digest-index"), f"digests_{uuid.uuid4().hex[:12]}")
    return exact_dedup.keep_first_copies(docs, index.add(docs, "corpus"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near-duplicate texts, that with the smallest id."""
    return near_dedup.keep_one_of_each(docs, near_dedup.near_duplicates(docs))


def benchmark_overlap(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats windows of benchmark items."""
    benchmark = table(spark, sf_dir, "benchmark")
    return where_annotated(docs, decontaminate.FOUND.names,
                           lambda d, keep: decontaminate.scan(d, benchmark, keep=keep), ~decontaminate.contaminated())


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, once per ``epoch`` in which they are taken, with their ``size`` in words."""
    mixed = mixing.mix(docs, keep=docs.columns).where("copies > 0")
    return mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop(
        "copies", "taken")


STAGES = [
    ("language", language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("benchmark_overlap", benchmark_overlap),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the stored training mix."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
