"""Order structure: leading-order trees and shortage propagation up the product structure.

Both jobs iterate joins until nothing changes.  Each round's state is
``checkpoint()``-ed to the cluster's shared checkpoint folder, so lineage stays
short and a lost executor recomputes one round, not the whole chain.  The
driver only sees one count per round.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun import config
from millrun.functions.parsing import number
from millrun.operators.steps import classify_steps
from millrun.operators.trees import branch_totals, numbered, opened_loops, topmost
from millrun.sources.store import checkpoint_root

CUSTOMER_ITEM = ["cod_cliente", "cod_ordem_cliente", "cod_item_ordem_cliente"]


def _reliable(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _leading_order():
    """The order above an order; one that names itself has none."""
    return F.when(F.col("cod_ordem_principal") != F.col("cod_ordem"), F.col("cod_ordem_principal"))


def order_tree_roots(headers: DataFrame) -> DataFrame:
    """Each order's root in its leading-order chain, the steps to it, and whether the chain loops.

    Pointer doubling: every node holds (target, steps); each round replaces
    the target by the target's target, so a chain of length L resolves in
    about log2(L) rounds.  A node is resolved once its target has no parent
    (an order without leading order, or a code without header).  When a round
    resolves nothing new, the nodes left unresolved lead into a loop.
    """
    orders = headers.select("cod_ordem", "cod_ordem_principal").where(F.col("cod_ordem").isNotNull()) \
        .dropDuplicates(["cod_ordem"])
    edges = orders.select(F.col("cod_ordem").alias("node"), _leading_order().alias("parent"))
    # Parents without a header row are roots themselves.
    known = edges.select("node")
    dangling = (
        edges.where(F.col("parent").isNotNull()).select(F.col("parent").alias("node")).distinct()
        .join(known, on="node", how="left_anti")
        .select("node", F.lit(None).cast("string").alias("parent"))
    )
    nodes = edges.unionByName(dangling)
    state = _reliable(
        nodes.select(
            "node",
            F.coalesce("parent", "node").alias("target"),
            F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
            F.col("parent").isNull().alias("done"),
        )
    )
    # A node whose target has no parent is resolved.
    roots = nodes.where(F.col("parent").isNull()).select(F.col("node").alias("target"))
    state = _reliable(
        state.join(roots.withColumn("_root", F.lit(True)), on="target", how="left")
        .withColumn("done", F.col("done") | F.coalesce(F.col("_root"), F.lit(False)))
        .drop("_root")
    )
    unresolved = state.where(~F.col("done")).count()
    while unresolved:
        hop = state.select(
            F.col("node").alias("target"),
            F.col("target").alias("_t2"),
            F.col("steps").alias("_s2"),
            F.col("done").alias("_d2"),
        )
        stepped = state.where(~F.col("done")).join(hop, on="target", how="left").select(
            "node",
            F.col("_t2").alias("target"),
            (F.col("steps") + F.col("_s2")).alias("steps"),
            F.col("_d2").alias("done"),
        )
        state = _reliable(state.where(F.col("done")).unionByName(stepped))
        left = state.where(~F.col("done")).count()
        if left == unresolved:
            break
        unresolved = left
    cyc = ~F.col("done")
    return orders.select(F.col("cod_ordem").alias("node")).join(state, on="node", how="inner").select(
        F.col("node").alias("cod_ordem"),
        F.when(cyc, F.lit(None).cast("string")).otherwise(F.col("target")).alias("cod_ordem_raiz"),
        F.when(cyc, F.lit(None).cast("int")).otherwise(F.col("steps").cast("int")).alias("nr_nivel"),
        cyc.alias("bool_ciclo"),
    )


def order_tree_shortage_roots(roots: DataFrame, hit_orders: DataFrame) -> DataFrame:
    """Per top order of a leading-order tree: how many of the tree's orders are hit by a shortage.

    ``roots`` is the result of :func:`order_tree_roots` and ``hit_orders``
    one row per order short of a component (with its short items and first
    short date).  Orders in a loop have no root and are left out.  Per root:
    the orders of its tree, those hit, their short items and the earliest
    short need date; only trees with a hit order are returned.  Both inputs
    are one row per order, so this is one join and one partial aggregation.
    """
    trees = roots.where(F.col("cod_ordem_raiz").isNotNull()).select("cod_ordem", "cod_ordem_raiz")
    sizes = trees.groupBy("cod_ordem_raiz").agg(F.count(F.lit(1)).alias("n_ordens_arvore"))
    hit = (
        trees.join(hit_orders.select("cod_ordem", "n_itens_falta", "dt_primeira_falta"), on="cod_ordem",
                   how="inner")
        .groupBy("cod_ordem_raiz")
        .agg(
            F.count(F.lit(1)).alias("n_ordens_falta"),
            F.sum("n_itens_falta").cast("bigint").alias("n_itens_falta"),
            F.min("dt_primeira_falta").alias("dt_primeira_falta"),
        )
    )
    return hit.join(sizes, on="cod_ordem_raiz", how="inner").select(
        "cod_ordem_raiz", "n_ordens_arvore", "n_ordens_falta", "n_itens_falta", "dt_primeira_falta"
    )


def customer_orders_at_risk(headers: DataFrame, hit_orders: DataFrame) -> DataFrame:
    """Customer order items with open production orders, sub-orders included, that are late or short of components.

    An item's orders are those that carry it and all below them; orders whose
    chain loops are below each other.  Orders are counted once per tree from
    the bottom up, and an item adds up the topmost orders that carry it, so
    neither deep chains nor items with many orders are listed out in pairs.
    ``hit_orders`` has one row per order short of a component.
    """
    orders = _reliable(headers.where("cod_ordem is not null").dropDuplicates(["cod_ordem"]).join(
        hit_orders.select("cod_ordem", F.lit(True).alias("_short")), "cod_ordem", "left").select(
        "cod_ordem", "cod_ordem_principal", *CUSTOMER_ITEM,
        (F.col("dt_data_fim_real_ordem").isNull() & (F.col("ds_status_finalizacao_ordem") == config.LATE)).alias("_late"),
        (F.col("dt_data_fim_real_ordem").isNull() & F.coalesce("_short", F.lit(False))).alias("_short")))
    parents = orders.select(F.col("cod_ordem").alias("parent"))
    nodes = orders.select(
        F.col("cod_ordem").alias("node"), _leading_order().alias("parent"), F.lit(1).cast("long").alias("n_ordens"),
        F.col("_late").cast("long").alias("n_atrasadas"), F.col("_short").cast("long").alias("n_com_falta"))
    known = nodes.join(parents, "parent", "left_semi").unionByName(
        nodes.join(parents, "parent", "left_anti").withColumn("parent", F.lit(None).cast("string")))
    trees = _reliable(opened_loops(known))
    counts = ["n_ordens", "n_atrasadas", "n_com_falta"]
    totals = branch_totals(trees.drop("loop"), below=counts).select("node", *counts)
    carriers = (
        orders.where("cod_ordem_cliente <> ''")
        .join(trees.select(F.col("node").alias("cod_ordem"), "loop"), "cod_ordem")
        .select(*CUSTOMER_ITEM, F.coalesce("loop", "cod_ordem").alias("node")).distinct()
        .join(numbered(trees.select("node", "parent")), "node")
    )
    return (
        topmost(carriers, CUSTOMER_ITEM).join(totals, "node").groupBy(*CUSTOMER_ITEM)
        .agg(*[F.sum(c).alias(c) for c in counts]).where("n_atrasadas + n_com_falta > 0")
    )


def open_minutes(operations: DataFrame) -> DataFrame:
    """Planned minutes of each order's open steps, from raw routing rows; exact copies of a row count once.

    Steps planned in other units than hours ('H') and minutes ('MIN') count as
    0, and so do negative and unreadable values.
    """
    unit = F.col("cod_unidade_medida_valor_standard_01")
    factor = F.when(unit == "H", 60).when(unit == "MIN", 1).otherwise(0)
    minutes = F.greatest(F.coalesce(number("vl_standard1"), F.lit(0)), F.lit(0)) * factor
    is_open = F.col("ds_classificacao_operacao").isin(config.STEP_IN_PROCESS, config.STEP_NOT_STARTED)
    return classify_steps(operations.distinct()).where(is_open).groupBy("cod_ordem").agg(
        F.sum(minutes).cast(config.TOTAL).alias("nr_minutos"))


def order_tree_critical_path(headers: DataFrame, operations: DataFrame) -> DataFrame:
    """Per top order, the chain of sub-orders whose open work sets its finish, from the top down.

    An order starts once its direct sub-orders are finished.  With each
    order's work summed from the top of its tree, the longest chain below it
    is the greatest such sum below less its own, so no chain is walked.  An
    order is on the critical path when it and all above it have the longest
    chain among their parent's sub-orders.
    """
    roots = order_tree_roots(headers).where("not bool_ciclo").select("cod_ordem", "cod_ordem_raiz", "nr_nivel")
    listed = roots.join(headers.select("cod_ordem", _leading_order().alias("parent")).dropDuplicates(["cod_ordem"]), "cod_ordem") \
        .select("cod_ordem", "cod_ordem_raiz", "nr_nivel", F.when(F.col("nr_nivel") > 0, F.col("parent")).alias("parent"))
    tops = listed.select("cod_ordem_raiz").distinct()
    unlisted = tops.join(listed.select(F.col("cod_ordem").alias("cod_ordem_raiz")), "cod_ordem_raiz", "left_anti").select(
        F.col("cod_ordem_raiz").alias("cod_ordem"), "cod_ordem_raiz", F.lit(0).alias("nr_nivel"),
        F.lit(None).cast("string").alias("parent"))
    orders = listed.unionByName(unlisted).join(open_minutes(operations), "cod_ordem", "left").withColumn(
        "nr_minutos", F.coalesce("nr_minutos", F.lit(0).cast(config.TOTAL)))
    summed = branch_totals(orders.withColumnRenamed("cod_ordem", "node").withColumn("_sum", F.col("nr_minutos")), above=["_sum"])
    longest = branch_totals(summed.withColumn("_most", F.col("_sum")), highest=["_most"]).withColumn(
        "nr_minutos_acumulados", (F.col("_most") - F.col("_sum") + F.col("nr_minutos")).cast(config.TOTAL))
    worked = _reliable(longest.where("nr_minutos_acumulados > 0"))
    first = worked.where("parent is not null").groupBy("parent").agg(
        F.min(F.struct(-F.col("nr_minutos_acumulados"), "node"))["node"].alias("node"))
    chosen = worked.join(first.select("node", F.lit(0).alias("_off")), "node", "left").withColumn(
        "_off", F.when(F.col("parent").isNull(), 0).otherwise(F.coalesce("_off", F.lit(1))).cast("long"))
    return branch_totals(chosen, above=["_off"]).where("_off = 0").select(
        "cod_ordem_raiz", F.col("nr_nivel").cast("int").alias("nr_posicao"), F.col("node").alias("cod_ordem"), "nr_minutos",
        "nr_minutos_acumulados")


def multi_level_shortage_impact(hit_orders: DataFrame, components: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders affected by shortages, level by level up the product structure.

    Level 0 is ``hit_orders``.  Level k+1 holds orders not yet reached that
    consume (have a component row for) a (material, plant) produced by a
    level-k order.  Stops when a level adds nothing.  Both inputs are reduced and
    stored once; each level is stored by itself and earlier ones are not
    written again.
    """
    consumes = _reliable(components.select("cod_ordem", "cod_material", "cod_centro").where(
        F.col("cod_ordem").isNotNull() & F.col("cod_material").isNotNull() & F.col("cod_centro").isNotNull()
    ).distinct())
    produces = _reliable(headers.select("cod_ordem", "cod_material", "cod_centro").where(
        F.col("cod_material").isNotNull() & F.col("cod_centro").isNotNull()
    ).distinct())
    levels = [_reliable(hit_orders.select("cod_ordem").distinct().withColumn("nr_nivel", F.lit(0)))]
    while True:
        reached = reduce(DataFrame.unionByName, levels)
        produced = levels[-1].join(produces, on="cod_ordem", how="inner").select("cod_material", "cod_centro") \
            .distinct()
        nxt = _reliable(
            consumes.join(produced, on=["cod_material", "cod_centro"], how="left_semi")
            .select("cod_ordem").distinct()
            .join(reached.select("cod_ordem"), on="cod_ordem", how="left_anti")
            .withColumn("nr_nivel", F.lit(len(levels)))
        )
        if nxt.isEmpty():
            return reached.select("cod_ordem", F.col("nr_nivel").cast("int").alias("nr_nivel"))
        levels.append(nxt)
