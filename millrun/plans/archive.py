"""A daily archive of the stored analyses, kept where later applications find it."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrun.plans.refresh import ANALYSES, analysis_as_of, build_analysis


class AnalysisArchive:
    """Results of the four analyses by as-of day, under ``root`` on shared storage.

    Every run of a day writes to a folder of its own.  Its last step notes that
    folder in the ``runs`` table, which makes its results the current ones of
    that day.  A run that stops earlier changes nothing, and no run touches
    another day.  Replaced results stay on disk until the owner of the root
    deletes them.

    With ``same_tables``, all days that this object adds are computed from the
    same tables.  What does not depend on the day is then computed for the
    first of them and copied to the others.
    """

    RUNS = "dt_referencia date, run long, folder string"

    def __init__(self, spark: SparkSession, root: str, same_tables: bool = False):
        self.spark, self.root, self.same_tables = spark, root.rstrip("/"), same_tables
        self._first: dict[str, str] = {}  # folder of each analysis of the first day, if its tables hold for all days

    def runs(self) -> DataFrame:
        """The newest finished run of each archived day."""
        try:
            rows = self.spark.read.schema(self.RUNS).parquet(f"{self.root}/runs")
        except AnalysisException:  # nothing archived yet
            rows = self.spark.createDataFrame([], self.RUNS)
        newest = F.max(F.struct("run", "folder")).alias("_newest")
        return rows.groupBy("dt_referencia").agg(newest).select("dt_referencia", "_newest.*")

    def add(self, typed: Callable[[str], DataFrame], day: _dt.date) -> None:
        """Compute the analyses as of ``day`` from typed tables, and archive them under that day."""
        run = (self.runs().agg(F.max("run")).first()[0] or 0) + 1
        folder = f"{self.root}/{day.isoformat()}-{uuid.uuid4().hex[:12]}"

        def read(path):
            return self.spark.read.parquet(path).drop("dt_referencia")

        for name in ANALYSES:
            first = self._first.get(name)
            result = analysis_as_of(name, read(first), day) if first else None
            if result is None:
                result = build_analysis(name, typed, lambda n: read(f"{folder}/{n}"), day)
            result.withColumn("dt_referencia", F.lit(day)).write.parquet(f"{folder}/{name}")
            if self.same_tables:
                self._first.setdefault(name, f"{folder}/{name}")
        self.spark.createDataFrame([(day, run, folder)], self.RUNS).write.mode("append").parquet(f"{self.root}/runs")

    def read(self, name: str, day: _dt.date | None = None) -> DataFrame:
        """Analysis ``name`` with its ``dt_referencia``, of one archived day or of all."""
        runs = self.runs() if day is None else self.runs().where(F.col("dt_referencia") == F.lit(day))
        folders = [r.folder for r in runs.select("folder").collect()]  # one short row per archived day
        if not folders:
            raise KeyError(f"{name} is not archived" + (f" for {day}" if day else ""))
        return self.spark.read.parquet(*[f"{f}/{name}" for f in folders])

    def counts(self) -> DataFrame:
        """Rows per archived day and analysis: (dt_referencia, table_name, row_count)."""
        days = self.runs().select("dt_referencia")
        return reduce(DataFrame.unionByName, [
            days.join(self.read(name).groupBy("dt_referencia").count(), "dt_referencia", "left").select(
                "dt_referencia", F.lit(name).alias("table_name"),
                F.coalesce("count", F.lit(0)).cast("long").alias("row_count"))
            for name in ANALYSES])
