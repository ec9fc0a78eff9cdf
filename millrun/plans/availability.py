"""Does usable stock cover cumulative component demand?

Inputs are the typed stock positions and order components.  Demand is summed
per (material, plant, need date) first, with map-side partial aggregation, so
the running total runs over at most one row per need date of a key; a material
that carries a large share of all component rows costs no more in the window
than any other.  The per-key stock total is joined on (material, plant), the
same partitioning the window already produced.
"""

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrun import config
from millrun.operators.running import running_total, stepped_total

KEY = ["cod_material", "cod_centro"]
OUTPUT = [
    "cod_material", "cod_centro", "dt_necessidade", "nr_demanda", "nr_demanda_acumulada", "nr_estoque",
    "ds_disponibilidade",
]


def usable_stock(stock: DataFrame, token: str = config.FREE_STOCK_TOKEN,
                 excluded=config.EXCLUDED_LOCATIONS) -> DataFrame:
    """Free stock in valid locations per (material, plant).

    A row counts when its class contains ``token`` (case-sensitive) and its
    location is neither NULL, empty nor one of ``excluded``.
    """
    loc = F.col("cod_deposito")
    valid = F.col("ds_classe_estoque").contains(token) & loc.isNotNull() & (loc != "") & ~loc.isin(*excluded)
    return stock.where(valid).groupBy(*KEY).agg(F.sum("nr_qtd_estoque").cast(config.TOTAL).alias("nr_estoque"))


def located_stock(stock: DataFrame, excluded=config.EXCLUDED_LOCATIONS) -> DataFrame:
    """Stock of every class per (material, plant), locations not NULL and not excluded (empty counts)."""
    loc = F.col("cod_deposito")
    return (
        stock.where(loc.isNotNull() & ~loc.isin(*excluded))
        .groupBy(*KEY)
        .agg(F.sum("nr_qtd_estoque").cast(config.TOTAL).alias("nr_estoque"))
    )


def daily_demand(components: DataFrame) -> DataFrame:
    """Pending demand per (material, plant, need date); every row counts, NULL keys group together."""
    return components.groupBy(*KEY, "dt_necessidade").agg(
        F.sum("nr_qtd_pendente").cast(config.TOTAL).alias("nr_demanda")
    )


def daily_demand_in_date_order(components: DataFrame) -> DataFrame:
    """Daily demand as one list sorted by need date, then material and plant (NULLs first)."""
    return daily_demand(components).orderBy(
        F.col("dt_necessidade").asc_nulls_first(),
        F.col("cod_material").asc_nulls_first(),
        F.col("cod_centro").asc_nulls_first(),
    )


def _cover(demand: DataFrame, stock_by_key: DataFrame, how: str) -> DataFrame:
    cum = running_total(demand, KEY, ["dt_necessidade"], "nr_demanda", "nr_demanda_acumulada", config.TOTAL)
    joined = cum.join(stock_by_key, on=KEY, how=how)
    label = F.when(F.col("nr_estoque") >= F.col("nr_demanda_acumulada"), F.lit(config.COVERED)).otherwise(
        F.lit(config.NOT_COVERED)
    )
    return joined.withColumn("ds_disponibilidade", label).select(*OUTPUT)


def availability_of_totals(demand: DataFrame, stock_by_key: DataFrame) -> DataFrame:
    """Availability from demand per need date and usable stock, both already summed per (material, plant)."""
    return _cover(demand, stock_by_key, "left")


def material_availability(stock: DataFrame, components: DataFrame) -> DataFrame:
    """Per (material, plant, need date): demand, cumulative demand, usable stock and 'OK'/'NOK'.

    Undated demand sorts first.  With no usable stock the stock stays NULL and
    the row is 'NOK', even for zero demand.
    """
    return availability_of_totals(daily_demand(components), usable_stock(stock))


def stocked_material_availability(stock: DataFrame, components: DataFrame) -> DataFrame:
    """Availability over all stock classes, only for keys holding stock in a valid location."""
    return _cover(daily_demand(components), located_stock(stock), "inner")


# Shortage pairs as a parameterised statement: the label and the as-of date are bound as
# parameters (never spliced into the text), and the availability DataFrame is exposed to
# the statement as a temporary view for the duration of the analysis.
DUE_SHORTAGES_STATEMENT = """
SELECT DISTINCT cod_material, cod_centro
FROM {availability}
WHERE ds_disponibilidade = :short_label AND dt_necessidade <= :as_of
"""


def due_shortages(availability: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """(material, plant) pairs with a 'NOK' row dated on or before ``as_of``; undated rows never qualify."""
    return availability.sparkSession.sql(
        DUE_SHORTAGES_STATEMENT,
        args={"short_label": config.NOT_COVERED, "as_of": as_of},
        availability=availability,
    )


def shortage_first_date(availability: DataFrame) -> DataFrame:
    """Per pair: the earliest dated 'NOK' need date, the gap on that date and the number of 'NOK' dates."""
    short = availability.where(
        (F.col("ds_disponibilidade") == config.NOT_COVERED) & F.col("dt_necessidade").isNotNull()
    )
    gap = F.col("nr_demanda_acumulada") - F.coalesce(F.col("nr_estoque"), F.lit(0))
    first = F.min(F.struct(F.col("dt_necessidade").alias("d"), gap.alias("g")))
    return (
        short.groupBy(*KEY)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_datas_falta"))
        .select(
            *KEY,
            F.col("_first.d").alias("dt_primeira_falta"),
            F.col("_first.g").cast(config.TOTAL).alias("nr_falta"),
            "n_datas_falta",
        )
    )


def short_component_rows(availability: DataFrame, components: DataFrame) -> DataFrame:
    """Component rows needed on a dated 'NOK' (material, plant, date); a semi join keeps repeats."""
    short_keys = availability.where(
        (F.col("ds_disponibilidade") == config.NOT_COVERED) & F.col("dt_necessidade").isNotNull()
    ).select(*KEY, "dt_necessidade")
    return components.join(short_keys, on=[*KEY, "dt_necessidade"], how="left_semi")


def orders_hit_by_shortage(availability: DataFrame, components: DataFrame) -> DataFrame:
    """Orders with at least one component needed on a short date, with counts and first short date."""
    rows = short_component_rows(availability, components)
    return rows.groupBy("cod_ordem").agg(
        F.count(F.lit(1)).alias("n_itens_falta"),
        F.countDistinct("cod_material").alias("n_materiais_falta"),
        F.min("dt_necessidade").alias("dt_primeira_falta"),
    )


def demand_without_stock(stock: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs with positive pending demand and no usable stock row at all."""
    pairs = (
        components.where(F.col("cod_material").isNotNull() & F.col("cod_centro").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.sum("nr_qtd_pendente").cast(config.TOTAL).alias("nr_demanda_total"),
            F.countDistinct("cod_ordem").alias("n_ordens"),
        )
        .where(F.col("nr_demanda_total") > 0)
    )
    return pairs.join(usable_stock(stock).select(*KEY), on=KEY, how="left_anti")


def shortages_by_material_type(availability: DataFrame, materials: DataFrame,
                               as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Due shortage pairs counted per (plant, material type); unknown materials have type NULL."""
    types = materials.select("cod_material", "cod_tipo_material").dropDuplicates(["cod_material"])
    return (
        due_shortages(availability, as_of)
        .join(types, on="cod_material", how="left")
        .groupBy("cod_centro", "cod_tipo_material")
        .agg(F.count(F.lit(1)).alias("n_materiais"))
    )


def stock_allocation_by_need_date(stock: DataFrame, components: DataFrame) -> DataFrame:
    """Allocate usable stock to component rows, earliest need first, per (material, plant).

    Rows sort by need date (NULL first), reservation and item as text; rows
    equal on all three are not before each other.  Demand before each row and
    the pair's stock come from :func:`~millrun.operators.running.stepped_total`,
    which spreads a material holding a large share of all rows over its need
    dates.
    """
    pending = F.greatest(F.coalesce(F.col("nr_qtd_pendente"), F.lit(0)), F.lit(0)).cast(config.TOTAL)
    rows = components.select(
        "cod_ordem", "cod_reserva", "cod_item_reserva", *KEY, "dt_necessidade", "nr_qtd_pendente",
        pending.alias("_p"),
    )
    order = ["dt_necessidade", "cod_reserva", "cod_item_reserva"]
    out = (
        stepped_total(rows, KEY, order, "_p", "_b", strict=True, facts=usable_stock(stock))
        .withColumn("_s", F.coalesce(F.col("nr_estoque"), F.lit(0)))
        .withColumn("nr_alocado", F.least(F.col("_p"), F.greatest(F.lit(0), F.col("_s") - F.col("_b"))))
    )
    return out.select(
        "cod_ordem", "cod_reserva", "cod_item_reserva", *KEY, "dt_necessidade", "nr_qtd_pendente",
        F.col("nr_alocado").cast(config.TOTAL).alias("nr_alocado"),
        (F.col("_p") - F.col("nr_alocado")).cast(config.TOTAL).alias("nr_nao_coberto"),
    )


def stock_transfer_proposals(stock: DataFrame, components: DataFrame) -> DataFrame:
    """Transfers of a material from plants with more usable stock than pending demand to plants with less.

    Per material, the largest shortage is filled first, from the largest
    surplus; equal amounts go by plant code.  Surpluses and shortages are laid
    end to end as two rows of intervals, and every overlap is a transfer.  A
    material has at most one interval per plant.  Negative stock counts as 0,
    and so does negative demand; repeated reservation items count once.
    """
    demand = (
        components.where(F.col("cod_material").isNotNull())
        .dropDuplicates(["cod_reserva", "cod_item_reserva"])
        .groupBy(*KEY).agg(F.sum(F.greatest("nr_qtd_pendente", F.lit(0))).cast(config.TOTAL).alias("_d"))
    )
    zero = F.lit(0).cast(config.TOTAL)
    left = F.greatest(F.coalesce("nr_estoque", zero), zero) - F.coalesce("_d", zero)
    balance = usable_stock(stock).where(F.col("cod_material").isNotNull()).join(demand, KEY, "full").select(
        *KEY, left.cast(config.TOTAL).alias("_left"))
    largest_first = Window.partitionBy("cod_material").orderBy(F.desc("_q"), F.col("cod_centro").asc_nulls_first())

    def laid_out(rows, plant, start, end):
        upto = F.sum("_q").over(largest_first)
        return rows.select("cod_material", F.col("cod_centro").alias(plant), (upto - F.col("_q")).alias(start),
                           upto.alias(end))

    gives = laid_out(balance.where("_left > 0").withColumn("_q", F.col("_left")), "cod_centro_origem", "_a", "_b")
    takes = laid_out(balance.where("_left < 0").withColumn("_q", -F.col("_left")), "cod_centro_destino", "_c", "_e")
    shared = F.least("_b", "_e") - F.greatest("_a", "_c")
    return gives.join(takes, "cod_material").where(shared > 0).select(
        "cod_material", "cod_centro_origem", "cod_centro_destino", shared.cast(config.TOTAL).alias("nr_quantidade"))


def component_coverage_by_order(allocation: DataFrame) -> DataFrame:
    """Per production order: pending component quantity, the part the stock allocation covers, and readiness.

    ``allocation`` holds one row per component row as produced by
    :func:`stock_allocation_by_need_date`.  An order is covered when none of
    its component rows is left uncovered, so it can start with stock at hand.
    One partial aggregation per order.
    """
    pending = F.col("nr_alocado") + F.col("nr_nao_coberto")
    per_order = allocation.groupBy("cod_ordem").agg(
        F.count(F.lit(1)).alias("n_itens"),
        F.count(F.when(F.col("nr_nao_coberto") > 0, F.lit(1))).alias("n_itens_descobertos"),
        F.sum(pending).cast(config.TOTAL).alias("nr_pendente"),
        F.sum("nr_alocado").cast(config.TOTAL).alias("nr_alocado"),
        F.sum("nr_nao_coberto").cast(config.TOTAL).alias("nr_nao_coberto"),
    )
    share = F.when(F.col("nr_pendente") > 0,
                   F.col("nr_alocado").cast("double") / F.col("nr_pendente").cast("double"))
    return per_order.select(
        "cod_ordem", "n_itens", "n_itens_descobertos", "nr_pendente", "nr_alocado", "nr_nao_coberto",
        share.alias("nr_cobertura"), (F.col("nr_nao_coberto") == 0).alias("bool_coberta"),
    )


def availability_by_week(availability: DataFrame) -> DataFrame:
    """Material availability rolled up per (material, plant, week), for planning in weekly buckets.

    Weeks start on Monday; undated demand forms its own bucket with a NULL
    week.  Per bucket: the week's demand, the cumulative demand and the label
    at the week's last need date, the stock, and how many need dates of the
    week are short.  One partial aggregation over the daily availability rows.
    """
    week = F.to_date(F.date_trunc("week", F.col("dt_necessidade"))).alias("dt_semana")
    last = F.max(F.struct("dt_necessidade", "nr_demanda_acumulada", "ds_disponibilidade")).alias("_last")
    return (
        availability.groupBy(*KEY, week)
        .agg(
            F.sum("nr_demanda").cast(config.TOTAL).alias("nr_demanda"),
            last,
            F.max("nr_estoque").alias("nr_estoque"),
            F.count(F.when(F.col("ds_disponibilidade") == config.NOT_COVERED, F.lit(1))).alias("n_datas_falta"),
        )
        .select(
            *KEY, "dt_semana", "nr_demanda",
            F.col("_last.nr_demanda_acumulada").cast(config.TOTAL).alias("nr_demanda_acumulada"),
            F.col("nr_estoque").cast(config.TOTAL).alias("nr_estoque"),
            "n_datas_falta",
            F.col("_last.ds_disponibilidade").alias("ds_disponibilidade"),
        )
    )


def availability_with_receipts(stock: DataFrame, components: DataFrame, schedule: DataFrame,
                               as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Material availability that also counts scheduled supplier receipts due by each need date.

    Receipts are the open balances of the latest version of each schedule
    line, summed per (material, plant, delivery date); lines without a
    delivery date are left out.  A balance still open on ``as_of`` cannot have
    arrived earlier, so overdue lines count from that day.  Each need date gets the receipts due on or
    before it (an as-of join), written as one keyed window over the union of
    demand days and receipt days, so a key holds at most two rows per
    calendar day.  A row is 'OK' when usable stock (NULL as 0) plus those
    receipts covers the cumulative demand.
    """
    from millrun.plans.delivery import latest_schedule_lines

    demand = daily_demand(components).select(*KEY, "dt_necessidade", "nr_demanda",
                                             F.lit(None).cast(config.TOTAL).alias("_r"), F.lit(True).alias("_d"))
    receipts = (
        latest_schedule_lines(schedule)
        .where(F.col("dt_data_remessa").isNotNull() & F.col("cod_material").isNotNull()
               & F.col("cod_centro").isNotNull())
        .groupBy(*KEY, F.greatest("dt_data_remessa", F.lit(as_of)).alias("dt_necessidade"))
        .agg(F.sum("nr_saldo_divisao").cast(config.TOTAL).alias("_r"))
        .select(*KEY, "dt_necessidade", F.lit(None).cast(config.TOTAL).alias("nr_demanda"), "_r",
                F.lit(False).alias("_d"))
    )
    events = demand.unionByName(receipts)
    w = Window.partitionBy(*KEY).orderBy(F.col("dt_necessidade").asc_nulls_first())
    cum = (
        events.withColumn("nr_demanda_acumulada", F.sum("nr_demanda").over(w).cast(config.TOTAL))
        .withColumn("nr_entradas_acumuladas", F.sum("_r").over(w).cast(config.TOTAL))
        .where(F.col("_d"))
    )
    cover = F.coalesce(F.col("nr_estoque"), F.lit(0)) + F.coalesce(F.col("nr_entradas_acumuladas"), F.lit(0))
    label = F.when(cover >= F.col("nr_demanda_acumulada"), F.lit(config.COVERED)).otherwise(F.lit(config.NOT_COVERED))
    return cum.join(usable_stock(stock), on=KEY, how="left").select(
        *KEY, "dt_necessidade", "nr_demanda", "nr_demanda_acumulada", "nr_estoque", "nr_entradas_acumuladas",
        label.alias("ds_disponibilidade"),
    )


def material_coverage_days(stock: DataFrame, components: DataFrame, as_of: _dt.date = config.AS_OF,
                           horizon_days: int = 28) -> DataFrame:
    """Days of upcoming demand that usable stock covers, per (material, plant).

    Upcoming demand is the pending quantity needed after ``as_of`` and at most
    ``horizon_days`` later; its daily average counts days without demand as
    zero.  Pairs with no upcoming demand are not listed.  Coverage is usable
    stock (none counts as 0) over that average; NULL when the average is not
    positive.  Two partial aggregations joined on the pair.
    """
    end = as_of + _dt.timedelta(days=horizon_days)
    need = F.col("dt_necessidade")
    upcoming = (
        components.where(need.isNotNull() & (need > F.lit(as_of)) & (need <= F.lit(end)))
        .groupBy(*KEY)
        .agg(F.sum("nr_qtd_pendente").cast(config.TOTAL).alias("nr_demanda_horizonte"))
    )
    daily = F.col("nr_demanda_horizonte").cast("double") / F.lit(float(horizon_days))
    stock_qty = F.coalesce(F.col("nr_estoque"), F.lit(0)).cast("double")
    return upcoming.join(usable_stock(stock), on=KEY, how="left").select(
        *KEY, "nr_estoque", "nr_demanda_horizonte", daily.alias("nr_demanda_media_dia"),
        F.when(daily > 0, stock_qty / daily).alias("nr_dias_cobertura"),
    )
