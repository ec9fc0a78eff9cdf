"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of the
text.  A new batch is reduced to one row per digest, compared with the index
by a sort-merge anti-join that reads the index bucket by bucket without
shuffling it, and the texts not seen before are appended.  Only digests and
ids are shuffled, never texts, and copies are combined before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrun.llm.batches import stored

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the UTF-8 text as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256))


class DigestIndex:
    """The digests of every text taken so far, with the id of the document that holds each.

    ``location`` must be on storage that all executors share.  Opening a
    location that already holds an index continues it; ``buckets`` must then
    be the number it was made with.
    """

    def __init__(self, spark: SparkSession, location: str, name: str, buckets: int = 64):
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        self.spark, self.name, self.buckets = spark, name, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
            f"LOCATION '{location}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, documents: DataFrame, batch: str) -> DataFrame:
        """Append the batch's new texts and return what was decided for each of its rows.

        One row per input row: ``doc_id``, ``keep_id`` (the document that
        holds the text), ``group_size`` (rows of this batch with the text),
        ``kept`` and ``digest``.  Of equal texts in a batch the row with the
        largest ``doc_id`` stays (null ids sort lowest; of repeated rows one
        stays); a text of an earlier batch stays with its earlier document.
        A batch that was added before is not appended again and keeps the same
        documents, so a stopped call can be repeated.  Other columns are ignored.
        """
        rows = stored(
            documents.select("doc_id", text_digest("text").alias("digest"),
                             F.monotonically_increasing_id().alias("row")),
            "digests",
        )
        groups = stored(
            rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("best"),
                                       F.count(F.lit(1)).alias("group_size")),
            "digest-groups",
        )
        fresh = groups.join(self.table().hint("merge"), "digest", "left_anti")
        (
            fresh.select("digest", F.col("best.doc_id").cast("bigint").alias("keep_id"), F.lit(batch).alias("batch"))
            .repartition(self.buckets, "digest")
            .sortWithinPartitions("digest")
            .write.insertInto(self.name)
        )
        self.spark.catalog.refreshTable(self.name)
        # Which of the rows stays is decided by this call's own row numbers: those of an earlier call may differ.
        holders = groups.join(self.table(), "digest")
        return rows.join(holders, "digest").select(
            "doc_id", "keep_id", "group_size",
            ((F.col("batch") == batch) & (F.col("row") == F.col("best.row"))).alias("kept"),
            "digest",
        )


def keep_first_copies(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``documents`` that :meth:`DigestIndex.add` kept, with all their columns.

    Rows are matched on id and text; of repeated rows one stays.
    """
    kept = decisions.where("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_kept"))
    tagged = documents.withColumn("_digest", text_digest("text"))
    matched = tagged.join(kept, (F.col("_digest") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id")),
                          "left_semi")
    return matched.dropDuplicates(["_digest"]).drop("_digest")
