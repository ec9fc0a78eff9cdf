"""Incremental refreshes: stored availability by (material, plant), and schedule merges by line.

Material availability depends only on sums over one (material, plant): usable
stock, and demand per need date.  Each batch adds its own sums to batch logs.
Only the pairs in them are computed anew and stored under the batch id; for
every other pair the earlier result stays the newest.  A refresh depends on
its inputs alone, so repeating it after a stop gives the same table.

Schedule merges keep the newest version per line, and a feed of changes says
what each extract adds, changes and drops.  All logs are compacted as
they grow, so neither reads nor refreshes slow down with the number of batches.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrun import config
from millrun.functions.parsing import number
from millrun.plans.availability import KEY, OUTPUT, availability_of_totals, daily_demand, usable_stock
from millrun.plans.delivery import LATEST_COLUMNS, LINE, latest_versions
from millrun.sources.batchlog import BATCH, BatchLog

PAIR = [T.StructField(c, T.StringType()) for c in KEY]
STOCK = T.StructType([*PAIR, T.StructField("nr_estoque", config.TOTAL)])
DEMAND = T.StructType([*PAIR, T.StructField("dt_necessidade", T.DateType()), T.StructField("nr_demanda", config.TOTAL)])
LINE_STATE = T.StructType([*[T.StructField(c, T.StringType()) for c in LINE], T.StructField("digest", T.StringType()),
                           T.StructField("saldo", config.NUMBER)])


def _stock_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(F.sum("nr_estoque").cast(config.TOTAL).alias("nr_estoque"))


def _demand_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY, "dt_necessidade").agg(F.sum("nr_demanda").cast(config.TOTAL).alias("nr_demanda"))


def _newest(rows: DataFrame) -> DataFrame:
    """Each row as its newest batch left it; a need date never leaves its pair, so none is outdated."""
    by = [*KEY, "dt_necessidade"]
    rest = [c for c in OUTPUT if c not in by]
    return rows.groupBy(*by).agg(F.max_by(F.struct(*rest), BATCH).alias("_r")).select(*by, "_r.*").select(*OUTPUT)


class IncrementalAvailability:
    """Material availability kept current under ``root`` as batches of stock and components arrive."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        root = root.rstrip("/")
        self.stock = BatchLog(spark, f"{root}/stock", STOCK)
        self.demand = BatchLog(spark, f"{root}/demand", DEMAND)
        self.results = BatchLog(spark, f"{root}/availability")
        self.compact_every = compact_every

    def apply(self, stock: DataFrame | None, components: DataFrame | None, batch_id: int) -> None:
        """Add a batch of typed stock and component rows (either may be None) and refresh the pairs it touches."""
        if stock is not None:
            self.stock.write(usable_stock(stock), batch_id)
        if components is not None:
            self.demand.write(daily_demand(components), batch_id)
        all_stock, all_demand = self.stock.read(), self.demand.read()
        touched = reduce(DataFrame.union, [
            rows.where(F.col(BATCH) == batch_id).select(*[F.col(c).alias(f"_{c}") for c in KEY])
            for rows in (all_stock, all_demand)]).distinct()
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY])
        self.results.write(availability_of_totals(
            _demand_totals(all_demand.join(touched, same, "left_semi")),
            _stock_totals(all_stock.join(touched, same, "left_semi"))), batch_id)
        # Results first: a batch stopped in between finds its own sums still apart when it is repeated.
        self.results.compact(_newest, self.compact_every)
        self.demand.compact(_demand_totals, self.compact_every)
        self.stock.compact(_stock_totals, self.compact_every)

    def read(self) -> DataFrame:
        return _newest(self.results.read())


def _newest_versions(rows: DataFrame) -> DataFrame:
    """The newest version per line of merged batches.

    Each batch holds a line once, so combining rows before the shuffle would
    sort them all for nothing.
    """
    return latest_versions(rows.repartition(*LINE))


class ScheduleMerge:
    """Current schedule table merged from successive extracts by line key.

    :meth:`merge` adds the batch's newest version per line and, once
    ``compact_every`` batches have gathered, rewrites the stored table with one
    row per line.  With 1 the stored table is current after every merge; a
    larger number spares frequent small batches the rewrite.  :meth:`current`
    is right in either case.  The latest ``etl_date`` wins, so an older version
    never replaces a newer one, and merging a batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 1):
        self.log = BatchLog(spark, f"{root.rstrip('/')}/schedule_versions")
        self.compact_every = compact_every

    def merge(self, typed_schedule: DataFrame, batch_id: int) -> None:
        self.log.write(latest_versions(typed_schedule.select(*LATEST_COLUMNS)), batch_id)
        self.log.compact(_newest_versions, self.compact_every)

    def current(self) -> DataFrame:
        return latest_versions(self.log.read())


class ScheduleChanges:
    """What each schedule extract adds, changes and drops, stored under ``root`` for later jobs.

    For each line the job keeps a digest of its columns and its open balance.
    An extract is compared with those, not with the rows of the one before it,
    and only the lines that differ are stored again.  Extracts are taken one a
    day, in order.  Each writes its changes first and the digests last, both
    under its day, so a stopped call is repeated whole and a finished one adds
    nothing.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.changes = BatchLog(spark, f"{root.rstrip('/')}/changes")
        self.lines = BatchLog(spark, f"{root.rstrip('/')}/lines", LINE_STATE)
        self.compact_every = compact_every

    def take(self, extract: DataFrame, day: _dt.date) -> None:
        """Compare the raw rows of ``day``'s extract, one per line, with the extract taken before it.

        ``etl_date`` does not count as a difference.  A day before the last
        one that brought changes is ignored.
        """
        number_of_day, rows = day.toordinal(), self.lines.read()
        if (rows.agg(F.max(BATCH)).first()[0] or 0) >= number_of_day:
            return
        known = _newest_lines(rows).where("digest is not null").select(
            *[F.col(c).alias(f"_{c}") for c in LINE], F.col("digest").alias("_digest"), F.col("saldo").alias("_saldo"))
        content = F.to_json(F.struct(*[c for c in extract.columns if c != "etl_date"]))
        listed = extract.select(*LINE, F.sha2(content, 256).alias("digest"), number("nr_saldo_divisao").alias("saldo"))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE])
        kind = F.when(F.col("_digest").isNull(), "Nova").when(F.col("digest").isNull(), "Removida").otherwise("Alterada")
        moved = listed.join(known, same, "full").where("digest is distinct from _digest").select(
            F.lit(day).alias("dt_extracao"), *[F.when(F.col("digest").isNull(), F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
                                               for c in LINE],
            kind.alias("ds_mudanca"), F.col("_saldo").alias("nr_saldo_anterior"), F.col("saldo").alias("nr_saldo_atual"), "digest")
        self.changes.write(moved, number_of_day)
        written = self.changes.read().where(F.col(BATCH) == number_of_day)
        self.lines.write(written.select(*LINE, "digest", F.col("nr_saldo_atual").alias("saldo")), number_of_day)
        self.lines.compact(_newest_lines, self.compact_every)

    def read(self) -> DataFrame:
        """All changes of all extracts taken."""
        return self.changes.read().drop(BATCH, "digest")


def _newest_lines(rows: DataFrame) -> DataFrame:
    """Each line as its newest batch left it; a dropped one has no digest."""
    return rows.groupBy(*LINE).agg(F.max_by(F.struct("digest", "saldo"), BATCH).alias("_r")).select(*LINE, "_r.*")
