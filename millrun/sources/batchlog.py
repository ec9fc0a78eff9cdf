"""A stored table that grows batch by batch, with idempotent writes and compaction."""

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


class BatchLog:
    """Parquet table at ``path`` partitioned by ``_batch``; batch ids must rise.

    :meth:`write` replaces only the partition of its batch id, so writing the
    same batch twice leaves one copy.  :meth:`read` returns every batch's rows
    with the ``_batch`` column.

    :meth:`compact` merges all batches into few files in a new folder and
    notes that folder in a small table beside the log as its last step.  A stop
    before that leaves the log as it was.  Merged batches are final: writing one
    of them again changes nothing, as a replayed micro-batch requires.  Folders
    from before a compaction stay until the owner of the path deletes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _stored(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:  # nothing written there yet
            return None

    def _current(self) -> tuple[str, int]:
        """The folder in use and the last batch merged into it (-1: none)."""
        merges = self._stored(f"{self.path}.merges")
        if merges is None:
            return self.path, -1
        last = merges.agg(F.max(F.struct("upto", "folder")).alias("m")).first().m
        return last.folder, last.upto

    def _put(self, df: DataFrame, folder: str, batch_id: int) -> None:
        (
            df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(folder)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        folder, upto = self._current()
        if batch_id <= upto:
            return
        # A batch without rows writes no partition; the schema kept beside the log makes even an empty log readable.
        df.limit(0).write.mode("ignore").parquet(f"{self.path}.schema")
        self._put(df, folder, batch_id)

    def read(self) -> DataFrame:
        rows = self._stored(self._current()[0])
        if rows is not None:
            return rows
        schema = self.schema or self.spark.read.parquet(f"{self.path}.schema").schema
        return self.spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))

    def compact(self, merge: Callable[[DataFrame], DataFrame] | None = None, every: int = 1) -> bool:
        """Merge the batches once ``every`` or more ids follow the last merged one; True if it did.

        ``merge`` may replace the rows (with ``_batch``) by fewer that say the
        same, such as sums or newest versions.  The scan packs small files into
        partitions of ``spark.sql.files.maxPartitionBytes``; each becomes one file.
        """
        folder, upto = self._current()
        rows = self._stored(folder)
        newest = None if rows is None else rows.agg(F.max(BATCH).alias("b")).first().b
        if newest is None or newest - upto < every:
            return False
        target = f"{self.path}.merged/{uuid.uuid4().hex[:12]}"
        self._put((merge(rows) if merge else rows).drop(BATCH), target, newest)
        self.spark.createDataFrame([(int(newest), target)], "upto long, folder string").write.mode("append").parquet(
            f"{self.path}.merges")
        return True
