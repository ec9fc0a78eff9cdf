"""Layer refresh jobs: land raw extracts, rebuild typed tables, rebuild stored analyses.

Layers are catalog namespaces managed by :class:`~millrun.sources.store.TableStore`.
Every write replaces a table whole, so a job re-run over the same input
gives identical tables and no table ever mixes rows of two runs.  Tables of a
layer that do not read each other are written side by side.
:func:`refresh_all_layers` records each finished step in a run log; started
again with the same run id after a stop, it skips the finished steps and
redoes the rest.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrun import config
from millrun.plans import availability as av
from millrun.plans import clean as cl
from millrun.plans import delivery as dl
from millrun.plans import production as pr
from millrun.plans import shortages as sh
from millrun.plans.checks import require_raw_columns
from millrun.sources import specs
from millrun.sources.extracts import read_csv_extract
from millrun.sources.store import TableStore, for_each_at_once

ANALYSES = ("delivery_coverage", "pending_operation", "material_availability", "shortage_causes")


def extract_file(source_dir: str, name: str) -> str:
    """Location of the text extract of table ``name`` (a file or a folder of parts)."""
    return f"{source_dir.rstrip('/')}/{name}.csv"


def _counts(store: TableStore, names, with_columns: bool = False) -> DataFrame:
    """One row per stored table: its name, row count and (optionally) column count."""
    parts = []
    for n in names:
        t = store.read(n)
        extra = [F.lit(len(t.columns)).alias("column_count")] if with_columns else []
        parts.append(
            t.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(n).alias("table_name"), "row_count", *extra
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _land(spark: SparkSession, source_dir: str, raw: TableStore, names, on_written=None) -> None:
    """Write the text extracts ``names`` as raw tables of text columns."""
    raw.create()
    for_each_at_once(names, lambda n: raw.write(read_csv_extract(spark, extract_file(source_dir, n)), n), on_written)


def load_raw_extracts(spark: SparkSession, source_dir: str, raw: TableStore,
                      names=specs.EXTRACTS) -> DataFrame:
    """Land every text extract as a raw table of text columns, replacing rows and schema.

    Returns (table_name, row_count, column_count) read back from the stored tables.
    """
    _land(spark, source_dir, raw, names)
    return _counts(raw, names, with_columns=True)


def load_missing_extracts(spark: SparkSession, source_dir: str, raw: TableStore,
                          names=specs.EXTRACTS) -> DataFrame:
    """Land only extracts whose raw table does not exist yet (tested under the name written).

    Returns (table_name, loaded, row_count) with the row count of the table after the job.
    """
    raw.create()
    loaded = {n: not raw.exists(n) for n in names}
    _land(spark, source_dir, raw, [n for n in names if loaded[n]])
    counts = _counts(raw, names)
    flags = spark.createDataFrame([(n, loaded[n]) for n in names], "table_name string, loaded boolean")
    return flags.join(counts, on="table_name", how="inner").select("table_name", "loaded", "row_count")


def copy_dimensions(raw_tables: dict, clean: TableStore) -> DataFrame:
    """Write the three dimensions unchanged into the clean layer; (table_name, row_count, column_count)."""
    for n in specs.DIMENSIONS:
        clean.write(raw_tables[n].select("*"), n)
    return _counts(clean, specs.DIMENSIONS, with_columns=True)


def refresh_clean_layer(raw_tables: dict, clean: TableStore, as_of: _dt.date = config.AS_OF,
                        on_written=None, skip=frozenset()) -> DataFrame:
    """Rebuild every typed table (and copy the dimensions) from raw tables.

    Fails before typing when a fact extract lacks a required column, and
    checks each typed schema before writing it.  ``on_written(name)`` is
    called after each table is stored; names in ``skip`` are left as stored.
    Returns (table_name, row_count) of the written tables.
    """
    require_raw_columns(raw_tables)

    def write(n):
        schema = cl.clean_schema(n) if n in specs.FACTS else None
        clean.write(cl.clean_table(n, raw_tables[n], as_of), n, schema)

    for_each_at_once([n for n in specs.EXTRACTS if n not in skip], write, on_written)
    return _counts(clean, specs.EXTRACTS)


def build_analysis(name: str, t: Callable[[str], DataFrame], stored: Callable[[str], DataFrame],
                   as_of: _dt.date) -> DataFrame:
    """One of the four analyses over the typed tables ``t`` (shortage causes reads the stored availability)."""
    if name == "delivery_coverage":
        return dl.delivery_coverage(t("schedule_lines"), t("inbound_shipments"))
    if name == "pending_operation":
        return pr.pending_operation_from_typed(t("order_operations"), t("order_headers"))
    if name == "material_availability":
        return av.material_availability(t("stock_positions"), t("order_components"))
    if name == "shortage_causes":
        return sh.shortage_causes(
            stored("material_availability"), t("stock_adjustments"), t("quality_blocks"),
            t("order_headers"), t("schedule_lines"), as_of,
        )
    raise KeyError(name)


def analysis_as_of(name: str, result: DataFrame, as_of: _dt.date) -> DataFrame | None:
    """Analysis ``name`` as of another day, from its ``result`` over the same tables; None if it has to be built anew.

    Coverage and availability look at no as-of date, and a pending operation only carries its order's due label.
    """
    if name == "shortage_causes":
        return None
    return cl.labelled("order_headers", result, as_of) if name == "pending_operation" else result


def refresh_analyses(clean: TableStore, analyses: TableStore, as_of: _dt.date = config.AS_OF,
                     on_written=None, skip=frozenset()) -> DataFrame:
    """Rebuild the four stored analyses in dependency order; (table_name, row_count)."""
    analyses.create()
    # Shortage causes read the stored availability, so they follow the other three.
    for names in (ANALYSES[:-1], ANALYSES[-1:]):
        for_each_at_once([n for n in names if n not in skip],
                         lambda n: analyses.write(build_analysis(n, clean.read, analyses.read, as_of), n), on_written)
    return _counts(analyses, ANALYSES)


class RunLog:
    """Finished steps per run id, appended to a small table after each step.

    Once a run is marked :data:`FINISHED`, the next one with its id starts afresh.
    """

    FINISHED = "finished"

    SCHEMA = T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ])

    def __init__(self, store: TableStore, run_id: str, name: str = "refresh_log"):
        self.store, self.run_id, self.name = store, run_id, name

    def done(self) -> set:
        if not self.store.exists(self.name):
            return set()
        own = self.store.read(self.name).where(F.col("run_id") == self.run_id)
        last = own.where(F.col("step") == self.FINISHED).agg(F.max("finished_at")).first()[0]
        rows = own if last is None else own.where(F.col("finished_at") > F.lit(last))
        return {r.step for r in rows.select("step").distinct().collect()}

    def mark(self, step: str) -> None:
        spark = self.store.spark
        row = spark.createDataFrame([(self.run_id, step, _dt.datetime.now())], self.SCHEMA)
        self.store.append(row, self.name)


def default_run_id(source_dir: str, as_of: _dt.date) -> str:
    return hashlib.sha1(f"{source_dir.rstrip('/')}|{as_of.isoformat()}".encode()).hexdigest()[:16]


def refresh_all_layers(spark: SparkSession, source_dir: str, root: str, as_of: _dt.date = config.AS_OF,
                       run_id: str | None = None, prefix: str = "") -> DataFrame:
    """Text extracts to stored analyses in one call; restartable.

    Namespaces ``<prefix>raw``, ``<prefix>clean``, ``<prefix>analyses`` and
    ``<prefix>control`` live under ``root``.  Each step (one table write) is
    logged under ``run_id`` once stored; a second call with the same run id
    skips logged steps, so a stop at any point followed by a restart ends
    with the same tables as one uninterrupted run.  After a finished run the
    next call loads everything again, new files included.
    """
    run_id = run_id or default_run_id(source_dir, as_of)
    raw = TableStore(spark, root, f"{prefix}raw").create()
    clean = TableStore(spark, root, f"{prefix}clean").create()
    analyses = TableStore(spark, root, f"{prefix}analyses").create()
    log = RunLog(TableStore(spark, root, f"{prefix}control").create(), run_id)
    done = log.done()

    _land(spark, source_dir, raw, [n for n in specs.EXTRACTS if f"raw:{n}" not in done],
          on_written=lambda n: log.mark(f"raw:{n}"))
    raw_tables = {n: raw.read(n) for n in specs.EXTRACTS}
    refresh_clean_layer(raw_tables, clean, as_of, on_written=lambda n: log.mark(f"clean:{n}"),
                        skip={s.split(":", 1)[1] for s in done if s.startswith("clean:")})
    summary = refresh_analyses(clean, analyses, as_of, on_written=lambda n: log.mark(f"analysis:{n}"),
                               skip={s.split(":", 1)[1] for s in done if s.startswith("analysis:")})
    log.mark(log.FINISHED)
    return summary
