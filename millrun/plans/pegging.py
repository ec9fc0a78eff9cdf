"""Which supply covers which need: two rows of intervals laid over each other.

Per material and plant, the needs in their order take up the numbers from 0 to
the total demand, each as many as its quantity, and so do the supplies.  A
need is covered by the supplies whose numbers it shares.  Every end of an
interval closes one such share, so needs and supplies together have at most as
many shares as intervals, and each is found by looking for the next end of the
other kind; no need is paired with all supplies.  Both steps keep the rows of a
material and plant together, unless there are too many for one task: those are
cut into pieces (:mod:`millrun.operators.prefix`).
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun import config
from millrun.operators.dedupe import one_row_per_key
from millrun.operators.joins import join_null_safe
from millrun.operators.prefix import next_known, next_known_in_task, prefix_totals
from millrun.operators.running import large_keys, running_total
from millrun.plans.availability import KEY, usable_stock
from millrun.plans.delivery import LINE, latest_schedule_lines
from millrun.sources.store import stored

#: More than all needs of a material can add up to: what no supply covers.
ENDLESS = "1e30"
_SORTED = ["_rank", "_day", "_a", "_b", "_c", "_order", "_q"]


def _interval(rows: DataFrame, rank, day, codes, order, quantity) -> DataFrame:
    text = [F.lit(None).cast("string") if c is None else F.col(c) for c in [*codes, order]]
    return rows.select(
        *KEY, rank.alias("_rank"), day.cast("date").alias("_day"),
        *[c.alias(n) for c, n in zip(text, ["_a", "_b", "_c", "_order"])],
        F.expr(quantity).cast(config.TOTAL).alias("_q"))


def pegged(needs: DataFrame, supplies: DataFrame) -> DataFrame:
    """Every (need, supply) that share a quantity, as structs ``_need`` and ``_supply`` with ``nr_quantidade``.

    Both inputs have the material and plant, ``_rank``, ``_day`` and codes, by
    which they sort (NULLs first), and the positive quantity ``_q``.  No two
    rows of one input may agree in all of them.  Both inputs are read several
    times.
    """
    both = needs.withColumn("_is_need", F.lit(True)).unionByName(supplies.withColumn("_is_need", F.lit(False)))
    large = F.broadcast(large_keys(both, KEY))
    totals = ["_is_need", *KEY], _SORTED, "_q", "_end"
    whole = running_total(join_null_safe(both, large, KEY, "left_anti"), *totals, dtype=config.TOTAL)
    cut = prefix_totals(join_null_safe(both, large, KEY), *totals, dtype=config.TOTAL)
    nearest = KEY, ["_end", "_is_need"], ["_need", "_supply"]
    return _shares(next_known_in_task(_intervals(whole), *nearest).unionByName(next_known(_intervals(cut), *nearest)))


def _intervals(ends: DataFrame) -> DataFrame:
    """The interval of each row, as ``_need`` or ``_supply``."""
    interval = F.struct("_day", "_a", "_b", "_c", "_order", (F.col("_end") - F.col("_q")).alias("_start"), "_end")
    return ends.select(*KEY, "_end", "_is_need", F.when(F.col("_is_need"), interval).alias("_need"),
                       F.when(~F.col("_is_need"), interval).alias("_supply"))


def _shares(met: DataFrame) -> DataFrame:
    shared = F.least("_need._end", "_supply._end") - F.greatest("_need._start", "_supply._start")
    return met.where("_need is not null and _supply is not null").withColumn(
        "nr_quantidade", shared.cast(config.TOTAL)).where("nr_quantidade > 0")


def supply_demand_pegging(stock: DataFrame, components: DataFrame, schedule: DataFrame,
                          as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per pending reservation item, the stock and supplier deliveries that cover it, and from which day.

    Needs go by need date (NULL first) and reservation item.  Usable stock is
    used first, on ``as_of``, then the open balance of each schedule line's
    latest version by delivery date; an overdue one is expected on ``as_of``,
    one without a date last.  Stock has no document.  What nothing covers is a
    row with neither document nor day.  Repeated reservation items count once.
    """
    today, none = F.lit(as_of), F.lit(None)
    items = one_row_per_key(
        components, ["cod_reserva", "cod_item_reserva"],
        [*KEY, "cod_ordem", "cod_reserva", "cod_item_reserva", "dt_necessidade", "nr_qtd_pendente"],
    ).where("nr_qtd_pendente > 0")
    needs = stored(_interval(items, F.lit(0), F.col("dt_necessidade"), ["cod_reserva", "cod_item_reserva", None],
                             "cod_ordem", "nr_qtd_pendente"), "needs")
    held = usable_stock(stock).where("nr_estoque > 0")
    due = latest_schedule_lines(schedule).where("nr_saldo_divisao > 0").withColumn(
        "_due", F.when(F.col("dt_data_remessa").isNotNull(), F.greatest("dt_data_remessa", today)))
    supplies = (
        _interval(held, F.lit(0), today, [None] * 3, None, "nr_estoque")
        .unionByName(_interval(due, F.when(F.col("_due").isNull(), 2).otherwise(1), F.col("_due"), LINE, None,
                               "nr_saldo_divisao"))
        .where(F.col("cod_material").isNotNull())
        .unionByName(_interval(needs.select(*KEY).distinct(), F.lit(3), none, [None] * 3, None, ENDLESS))
    )
    need, supply = F.col("_need"), F.col("_supply")
    return pegged(needs, stored(supplies, "supplies")).select(
        need["_order"].alias("cod_ordem"), need["_a"].alias("cod_reserva"), need["_b"].alias("cod_item_reserva"), *KEY,
        need["_day"].alias("dt_necessidade"), *[supply[c].alias(name) for c, name in zip(["_a", "_b", "_c"], LINE)],
        supply["_day"].alias("dt_disponivel"), "nr_quantidade")
