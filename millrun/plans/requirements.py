"""What to buy and make, how much and by when, through all levels of the product structure.

The structure comes from the production orders: what an order consumed per
unit it made.  A material is planned once everything it goes into is planned,
so its level is the longest path from a finished product.  Level by level,
stock and expected receipts are netted against the needs of each day, what is
missing becomes planned orders, and their components become needs of deeper
levels.  Needs are summed per day before the running totals, so no material
has more rows there than days.

Real structures have loops, usually by mistake.  Where materials go into each
other, only the links from the material that takes up more of the others to
the one that takes up fewer are followed; the rest are reported by
:func:`structure_loops` and cause no needs.
"""

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrun import config
from millrun.operators.dedupe import one_row_per_key
from millrun.operators.graph import levels, loops, reliable
from millrun.plans.availability import KEY, usable_stock
from millrun.plans.delivery import latest_schedule_lines
from millrun.sources.store import stored

#: Types of material that a plant makes itself.
MADE_TYPES = ("FERT", "HALB")
MADE, BOUGHT = "Produção", "Compra"


def _items(components: DataFrame) -> DataFrame:
    """Reservation items that still count: one row each, deleted ones left out."""
    return one_row_per_key(
        components.where("bool_item_eliminado is distinct from 'X' and cod_material is not null and cod_centro is not null"),
        ["cod_reserva", "cod_item_reserva"],
        [*KEY, "cod_ordem", "cod_reserva", "cod_item_reserva", "dt_necessidade", "nr_quantidade_necessaria",
         "nr_qtd_pendente"])


def product_structure(headers: DataFrame, components: DataFrame) -> DataFrame:
    """Quantity of each component per unit of a product at a plant, over all its production orders.

    Columns ``parent`` and ``child`` are (plant, material) pairs, ``nr_por_unidade`` the quantity.
    """
    orders = one_row_per_key(headers.where("nr_quantidade_teorica > 0"), ["cod_ordem"],
                             ["cod_ordem", *KEY, "nr_quantidade_teorica"])
    parent = F.struct("cod_centro", "cod_material").alias("parent")
    made = orders.groupBy(parent).agg(F.sum("nr_quantidade_teorica").cast("double").alias("_made"))
    used = _items(components).where("nr_quantidade_necessaria > 0").select(
        "cod_ordem", F.struct("cod_centro", "cod_material").alias("child"), "nr_quantidade_necessaria")
    return (
        used.join(orders.select("cod_ordem", parent), "cod_ordem").groupBy("parent", "child")
        .agg(F.sum("nr_quantidade_necessaria").cast("double").alias("_used"))
        .join(made, "parent").select("parent", "child", (F.col("_used") / F.col("_made")).alias("nr_por_unidade"))
    )


def without_loops(structure: DataFrame) -> DataFrame:
    """``structure`` with ``loop`` (of both ends, if any) and ``followed``, whether the link is used for planning."""
    made = structure.select(F.col("parent").alias("child")).distinct()  # what has no components is on no loop
    between = reliable(structure.select("parent", "child").join(made, "child", "left_semi"))
    looped = loops(between)
    inner = between.join(looped.select(F.col("node").alias("parent"), "loop"), "parent").join(
        looped.select(F.col("node").alias("child"), "loop"), ["child", "loop"])
    rank = inner.select(F.explode(F.array(
        F.struct(F.col("parent").alias("node"), F.lit(1).alias("n")),
        F.struct(F.col("child").alias("node"), F.lit(-1).alias("n")))).alias("e")).groupBy("e.node").agg(
        F.sum("e.n").alias("rank"))
    above, below = (rank.select(F.col("node").alias(end), F.struct("rank", "node").alias(f"_{end}"))
                    for end in ("parent", "child"))
    judged = inner.join(above, "parent").join(below, "child").select(
        "parent", "child", "loop", (F.col("_parent") > F.col("_child")).alias("followed"))
    return stored(structure.join(stored(judged, "loops"), ["parent", "child"], "left").withColumn(
        "followed", F.coalesce("followed", F.lit(True))), "structure")


def structure_loops(headers: DataFrame, components: DataFrame) -> DataFrame:
    """Links of the product structure that close a loop, so that planners can correct them."""
    found = without_loops(stored(product_structure(headers, components), "structure")).where("not followed")
    return found.select(
        F.col("parent.cod_centro").alias("cod_centro"), F.col("parent.cod_material").alias("cod_material"),
        F.col("child.cod_material").alias("cod_componente"), F.col("loop.cod_material").alias("cod_ciclo"), "nr_por_unidade")


def _balance(headers, components, stock, schedule, as_of) -> DataFrame:
    """Known receipts less known needs per (plant, material) and day; what is overdue or in stock counts on ``as_of``."""
    today = F.lit(as_of)

    def moves(rows, day, quantity):
        return rows.select(F.struct("cod_centro", "cod_material").alias("node"), F.greatest(day, today).alias("day"),
                           F.expr(quantity).cast(config.TOTAL).alias("q"))

    orders = one_row_per_key(headers, ["cod_ordem"]).where("dt_data_fim_real_ordem is null").withColumn(
        "_open", F.expr("nr_quantidade_teorica - coalesce(nr_quantidade_confirmada, 0)"))
    lines = latest_schedule_lines(schedule).where("nr_saldo_divisao > 0 and dt_data_remessa is not null")
    rows = [
        moves(usable_stock(stock).where("nr_estoque > 0"), today, "nr_estoque"),
        moves(orders.where("_open > 0 and dt_data_fim_programado_ordem is not null"), F.col("dt_data_fim_programado_ordem"),
              "_open"),
        moves(lines, F.col("dt_data_remessa"), "nr_saldo_divisao"),
        moves(_items(components).where("nr_qtd_pendente > 0"), F.col("dt_necessidade"), "-nr_qtd_pendente"),
    ]
    return reduce(DataFrame.unionByName, rows).groupBy("node", "day").agg(F.sum("q").cast(config.TOTAL).alias("q"))


def planned_orders(balance: DataFrame) -> DataFrame:
    """The quantity that has to come in on each day so that no day ends short, as (``node``, ``day``, ``planned``).

    ``balance`` has receipts less needs ``q``, any number of rows per day.  The
    total planned up to a day is the worst shortfall up to it.
    """
    days = balance.groupBy("node", "day").agg(F.sum("q").cast(config.TOTAL).alias("q"))
    upto = Window.partitionBy("node").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    short = days.withColumn("_left", F.sum("q").over(upto)).withColumn(
        "_due", F.greatest(F.max(-F.col("_left")).over(upto), F.lit(0).cast(config.TOTAL)))
    before = F.coalesce(F.lag("_due").over(Window.partitionBy("node").orderBy("day")), F.lit(0))
    return short.select("node", "day", (F.col("_due") - before).cast(config.TOTAL).alias("planned")).where("planned > 0")


def plan_levels(balance: DataFrame, links: DataFrame, lead: DataFrame, as_of: _dt.date) -> DataFrame:
    """Planned orders of all levels: ``node``, ``day``, ``planned``, ``start`` and ``level``.

    ``links`` is the product structure without loops, ``lead`` the days that
    each node's orders take.  A component is needed when the order it goes into
    starts, but not before ``as_of``; quantities are rounded up to three places.
    """
    depth = levels(links)
    made = stored(
        links.select(F.col("parent").alias("node")).distinct().join(depth, "node", "left").join(lead, "node", "left")
        .select("node", F.coalesce("level", F.lit(0)).alias("level"), F.coalesce("lead", F.lit(0)).alias("lead")), "made")
    between = stored(links.join(made.select(F.col("node").alias("child"), "level"), "child").join(
        made.select(F.col("node").alias("parent"), F.col("level").alias("_above")), "parent"), "between")

    def parts(orders, links, *names):
        """What the components of ``orders`` add to the needs."""
        used = F.ceil(F.col("planned").cast("double") * F.col("nr_por_unidade") * 1000) / 1000
        return orders.select("node", "planned", "start").join(links.withColumnRenamed("parent", "node"), "node").select(
            F.col("child").alias("node"), F.greatest("start", F.lit(as_of)).alias("day"),
            (-used).cast(config.TOTAL).alias("q"), *names)

    def planned(needs, about):
        return planned_orders(needs).join(about, "node", "left").select(
            "node", "day", "planned", F.date_sub("day", F.coalesce("lead", F.lit(0))).alias("start"),
            F.coalesce("level", F.lit(0)).cast("int").alias("level"))

    needs = reliable(balance.join(made.select("node", "level"), "node"))
    last = made.agg(F.max("level")).first()[0] or 0
    done = []
    for level in range(last + 1):
        here = F.col("level") == level
        orders = reliable(planned(needs.where(here), made.where(here)))
        done.append(orders)
        if level < last:
            needs = reliable(needs.where(F.col("level") > level).unionByName(
                parts(orders, between.where(F.col("_above") == level), "level")).groupBy("node", "day", "level").agg(
                F.sum("q").cast(config.TOTAL).alias("q")))
    orders = stored(reduce(DataFrame.unionByName, done), "orders")
    # Most materials have no components: they are planned together, once all that they go into is.
    bought = links.join(made.select(F.col("node").alias("child")), "child", "left_anti")
    needs = balance.join(made, "node", "left_anti").select("node", "day", "q").unionByName(parts(orders, bought))
    return orders.unionByName(planned(needs, lead.join(depth, "node", "full")))


def material_requirements_plan(headers: DataFrame, components: DataFrame, stock: DataFrame, schedule: DataFrame,
                               materials: DataFrame, as_of: _dt.date = config.AS_OF, default_days: int = 14) -> DataFrame:
    """Planned orders per material, plant and need date, with the day each has to start.

    Needs are the pending component quantities and the components of planned
    orders.  Usable stock, open production orders and supplier deliveries are
    used first, each unit once; receipts without a date are not counted on.
    Orders take as long as the scheduled times of the material's production
    orders, or the delivery times of its schedule lines, were on average, or
    ``default_days``.  ``bool_inicio_vencido`` marks orders that should have
    started before ``as_of``, ``bool_ciclo`` materials on a loop of the
    structure.
    """
    node = F.struct("cod_centro", "cod_material").alias("node")
    structure = without_loops(stored(product_structure(headers, components), "structure"))
    types = materials.select("cod_material", "cod_tipo_material").dropDuplicates(["cod_material"])

    def days(rows, start, end):
        taken = F.greatest(F.datediff(end, start), F.lit(0))
        return rows.groupBy(node).agg(F.ceil(F.avg(taken)).cast("int").alias("d"))

    balance = stored(_balance(headers, components, stock, schedule, as_of), "balance")
    made = days(one_row_per_key(headers, ["cod_ordem"]), "dt_data_inicio_programado_ordem", "dt_data_fim_programado_ordem")
    bought = days(schedule, "dt_data_pedido", "dt_data_remessa")
    nodes = balance.select("node").unionByName(structure.select(F.col("child").alias("node"))).distinct()
    about = stored(
        nodes.join(made.withColumnRenamed("d", "_made"), "node", "left")
        .join(bought.withColumnRenamed("d", "_bought"), "node", "left")
        .join(structure.select(F.col("parent").alias("node"), F.lit(True).alias("_parts")).distinct(), "node", "left")
        .join(structure.where("loop is not null").select(
            F.explode(F.array("parent", "child")).alias("node"), F.lit(True).alias("bool_ciclo")).distinct(), "node", "left")
        .join(types, F.col("node.cod_material") == F.col("cod_material"), "left")
        .withColumn("_own", F.coalesce("_parts", F.col("cod_tipo_material").isin(*MADE_TYPES), F.lit(False)))
        .select("node", "cod_tipo_material", F.coalesce("bool_ciclo", F.lit(False)).alias("bool_ciclo"),
                F.when(F.col("_own"), MADE).otherwise(BOUGHT).alias("ds_tipo_ordem"),
                F.coalesce(F.when(F.col("_own"), F.col("_made")).otherwise(F.col("_bought")), F.lit(default_days)).alias("lead")), "materials")
    orders = plan_levels(balance, structure.where("followed").select("parent", "child", "nr_por_unidade"),
                         about.select("node", "lead"), as_of)
    return orders.join(about, "node").select(
        F.col("node.cod_material").alias("cod_material"), F.col("node.cod_centro").alias("cod_centro"), "cod_tipo_material",
        F.col("level").cast("int").alias("nr_nivel"), "ds_tipo_ordem", F.col("start").alias("dt_inicio"),
        F.col("day").alias("dt_necessidade"), F.col("planned").alias("nr_quantidade"),
        (F.col("start") < F.lit(as_of)).alias("bool_inicio_vencido"), "bool_ciclo")
