"""Supplier schedules and inbound shipments: coverage, lateness and reconciliation.

Schedule lines are keyed by (document, item, line) and repeat in several
extracted versions; shipments are keyed by (document, item) with the item's
leading zeros stripped.  Every shipment measure is aggregated per (document,
item) before it meets the schedule, so the join is many-to-one.  The running
open balance comes from :func:`~millrun.operators.running.stepped_total`, so a
document item with too many lines for one task is spread over its delivery dates.
"""

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrun import config
from millrun.functions.parsing import day, strip_leading_zeros
from millrun.operators.running import stepped_total

LINE = ["cod_documento_compras", "cod_item_documento_compras", "cod_divisao_remessa"]
LATEST_COLUMNS = [
    "cod_documento_compras", "cod_item_documento_compras", "cod_divisao_remessa", "cod_fornecedor", "cod_material",
    "cod_centro", "ds_status_remessa", "dt_data_remessa", "etl_date", "nr_qtd_divisao", "nr_qtd_fornecida",
    "nr_saldo_divisao",
]


def shipped_by_status(shipments: DataFrame) -> DataFrame:
    """Shipped quantity per (document, stripped item, receipt status as written)."""
    return shipments.groupBy("cod_doc_compras", "cod_item_doc_compras", "ds_status_recebimento").agg(
        F.sum("nr_quantidade_remessa").cast(config.TOTAL).alias("nr_quantidade_remessa")
    )


def supply_tiers(shipments: DataFrame) -> DataFrame:
    """Per (document, item): totals of the first ('AvPed') and second ('AvTran') supply tier."""
    status, qty = F.col("ds_status_recebimento"), F.col("nr_quantidade_remessa")
    return (
        shipments.where(status.isin(config.TIER_ONE, config.TIER_TWO))
        .groupBy(F.col("cod_doc_compras").alias("cod_documento_compras"),
                 F.col("cod_item_doc_compras").alias("cod_item_documento_compras"))
        .agg(
            F.sum(F.when(status == config.TIER_TWO, qty)).cast(config.TOTAL).alias("AVTRAN"),
            F.sum(F.when(status == config.TIER_ONE, qty)).cast(config.TOTAL).alias("AVPED"),
        )
    )


def coverage_label(cum, tier_one, tier_two):
    """'AvPed' when the first tier strictly exceeds ``cum``, 'AvTran' when both do, else 'Não Faturado'."""
    both = F.coalesce(tier_one, F.lit(0)) + F.coalesce(tier_two, F.lit(0))
    return (
        F.when(tier_one > cum, F.lit(config.TIER_ONE))
        .when(both > cum, F.lit(config.TIER_TWO))
        .otherwise(F.lit(config.NOT_INVOICED))
    )


def _covered(schedule: DataFrame, shipments: DataFrame) -> DataFrame:
    cum = stepped_total(
        schedule, ["cod_documento_compras", "cod_item_documento_compras"], ["dt_data_remessa", "cod_divisao_remessa"],
        "nr_saldo_divisao", "nr_quantidade_acumulada", dtype=config.TOTAL, facts=supply_tiers(shipments),
        few_per_key=True)
    return cum.withColumn(
        "_coverage", coverage_label(F.col("nr_quantidade_acumulada"), F.col("AVPED"), F.col("AVTRAN"))
    )


def delivery_coverage(schedule: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each schedule row with its running open balance and the tier of supply covering it.

    The running balance is per (document, item), ordered by delivery date
    (NULL first) and then the line code as text; rows tying on both share one
    total.  Shipment items are matched after stripping their zeros; schedule
    items are matched as written.
    """
    return _covered(schedule, shipments).select(
        "cod_documento_compras", "cod_item_documento_compras", "cod_divisao_remessa", "dt_data_remessa",
        "nr_saldo_divisao", "nr_quantidade_acumulada", "AVTRAN", "AVPED",
        F.col("_coverage").alias("ds_status_remessa"),
    )


def supplier_coverage_summary(schedule: DataFrame, shipments: DataFrame) -> DataFrame:
    """Schedule rows and open balance per (supplier, coverage status)."""
    return (
        _covered(schedule, shipments)
        .groupBy("cod_fornecedor", F.col("_coverage").alias("ds_status_remessa"))
        .agg(F.count(F.lit(1)).alias("n_linhas"), F.sum("nr_saldo_divisao").cast(config.TOTAL).alias("nr_saldo"))
    )


def supplier_late_balance(schedule: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Late rows and late open balance per supplier, with the supplier's name from the master."""
    late = F.col("ds_status_remessa") == config.LATE
    per_supplier = (
        schedule.groupBy("cod_fornecedor")
        .agg(
            F.count(F.lit(1)).alias("n_linhas"),
            F.count(F.when(late, F.lit(1))).alias("n_linhas_atraso"),
            F.sum(F.when(late, F.col("nr_saldo_divisao"))).cast(config.TOTAL).alias("nr_saldo_atraso"),
        )
        .where(F.col("n_linhas_atraso") > 0)
    )
    names = suppliers.select("cod_fornecedor", "nm_fornecedor").dropDuplicates(["cod_fornecedor"])
    return per_supplier.join(names, on="cod_fornecedor", how="left").select(
        "cod_fornecedor", "nm_fornecedor", "n_linhas", "n_linhas_atraso", "nr_saldo_atraso"
    )


def unmatched_shipments(shipments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Shipments whose (document, stripped item) matches no schedule row, per status."""
    items = schedule.select(
        F.col("cod_documento_compras").alias("cod_doc_compras"),
        F.col("cod_item_documento_compras").alias("cod_item_doc_compras"),
    ).distinct()
    return (
        shipments.join(items, on=["cod_doc_compras", "cod_item_doc_compras"], how="left_anti")
        .groupBy("cod_doc_compras", "cod_item_doc_compras", "ds_status_recebimento")
        .agg(
            F.count(F.lit(1)).alias("n_remessas"),
            F.sum("nr_quantidade_remessa").cast(config.TOTAL).alias("nr_quantidade_remessa"),
        )
    )


def padded_item_mismatches(schedule: DataFrame, shipments: DataFrame) -> DataFrame:
    """Zero-padded schedule items that would match shipments of the same item number once stripped."""
    items = (
        schedule.where(F.col("cod_item_documento_compras").startswith("0"))
        .groupBy("cod_documento_compras", "cod_item_documento_compras")
        .agg(F.count(F.lit(1)).alias("n_linhas"))
        .withColumn("cod_item_normalizado", strip_leading_zeros("cod_item_documento_compras"))
    )
    shipped = (
        shipments.groupBy(
            F.col("cod_doc_compras").alias("cod_documento_compras"),
            strip_leading_zeros("cod_item_doc_compras").alias("cod_item_normalizado"),
        ).agg(F.count(F.lit(1)).alias("n_remessas"))
    )
    return items.join(shipped, on=["cod_documento_compras", "cod_item_normalizado"], how="inner").select(
        "cod_documento_compras", "cod_item_documento_compras", "cod_item_normalizado", "n_linhas", "n_remessas"
    )


def latest_versions(rows: DataFrame, cols=LATEST_COLUMNS) -> DataFrame:
    """One row per schedule line: the one with the greatest ``etl_date``.

    A row whose time failed to parse (NULL) loses to any parsed one and is
    kept only when its line has nothing else.  The choice is a ``max`` over a
    struct led by ``etl_date``, which combines map-side, so a line with many
    versions never gathers in one task.
    """
    rest = [c for c in cols if c not in LINE and c != "etl_date"]
    best = F.max(F.struct("etl_date", *rest)).alias("_best")
    return rows.groupBy(*LINE).agg(best).select(*LINE, *[F.col(f"_best.{c}").alias(c) for c in cols
                                                          if c not in LINE]).select(*cols)


def supplier_lead_time(schedule: DataFrame) -> DataFrame:
    """Per supplier: days from order date to promised delivery date, over the latest version of each line.

    Only lines with both dates count.  The latest version per line is a
    ``max`` over a struct (map-side combined), then one partial aggregation
    per supplier, so the six suppliers that carry most lines never gather in
    one task.
    """
    cols = [*LATEST_COLUMNS, "dt_data_pedido"]
    latest = latest_versions(schedule.select(*cols), cols)
    days = F.datediff("dt_data_remessa", "dt_data_pedido")
    return (
        latest.where(F.col("dt_data_remessa").isNotNull() & F.col("dt_data_pedido").isNotNull())
        .groupBy("cod_fornecedor")
        .agg(
            F.count(F.lit(1)).alias("n_linhas"),
            F.avg(days).cast("double").alias("nr_prazo_medio"),
            F.min(days).cast("int").alias("nr_prazo_minimo"),
            F.max(days).cast("int").alias("nr_prazo_maximo"),
        )
    )


def supplier_promise_changes(schedule: DataFrame) -> DataFrame:
    """Per supplier: how often successive extracted versions of a schedule line move its delivery date.

    A line's versions are its distinct extraction times (rows of one line and
    time are copies, so they are combined first, map-side); versions whose
    time failed to parse are left out.  Each version is compared with the one
    extracted just before it (a window per line over its versions, whose
    count is the number of extractions, not the data size).  A change is a
    pair with both dates known and different; it counts for the supplier of
    the newer version.
    """
    versions = (
        schedule.where(F.col("etl_date").isNotNull())
        .groupBy(*LINE, "etl_date")
        .agg(F.max(F.struct("cod_fornecedor", "dt_data_remessa")).alias("_v"))
        .select(*LINE, "etl_date", F.col("_v.cod_fornecedor").alias("cod_fornecedor"),
                F.col("_v.dt_data_remessa").alias("dt_data_remessa"))
    )
    previous = F.lag("dt_data_remessa").over(Window.partitionBy(*LINE).orderBy("etl_date"))
    shift = F.datediff(F.col("dt_data_remessa"), F.col("_prev"))
    paired = versions.withColumn("_prev", previous).withColumn("_nth", F.row_number().over(
        Window.partitionBy(*LINE).orderBy("etl_date")))
    changed = shift.isNotNull() & (shift != 0)
    return paired.groupBy("cod_fornecedor").agg(
        F.count(F.when(F.col("_nth") == 2, F.lit(1))).alias("n_linhas_versionadas"),
        F.count(F.when(F.col("_nth") >= 2, F.lit(1))).alias("n_comparacoes"),
        F.count(F.when(changed, F.lit(1))).alias("n_mudancas"),
        F.count(F.when(changed & (shift > 0), F.lit(1))).alias("n_adiamentos"),
        F.count(F.when(changed & (shift < 0), F.lit(1))).alias("n_antecipacoes"),
        F.avg(F.when(changed, F.abs(shift))).cast("double").alias("nr_deslocamento_medio"),
    ).where(F.col("n_comparacoes") > 0)


def latest_schedule_lines(schedule: DataFrame) -> DataFrame:
    """The most recent extracted version of each (document, item, line)."""
    return latest_versions(schedule.select(*LATEST_COLUMNS))


def supplier_delivery_reliability(schedule: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Share of each supplier's due lines (latest version, due before ``as_of``) delivered in full."""
    latest = latest_schedule_lines(schedule).where(F.col("dt_data_remessa") < F.lit(as_of))
    full = F.col("nr_qtd_fornecida") >= F.col("nr_qtd_divisao")
    return (
        latest.groupBy("cod_fornecedor")
        .agg(F.count(F.lit(1)).alias("n_devidas"), F.count(F.when(full, F.lit(1))).alias("n_entregues"))
        .withColumn("nr_taxa_entrega", (F.col("n_entregues") / F.col("n_devidas")).cast("double"))
    )


def supplier_receipt_punctuality(schedule: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per supplier: how many days early or late each delivery arrived, against the promised day.

    ``receipts`` are raw goods receipts; repeats of a document item are one
    delivery.  The promise is the delivery date of the line's latest version.
    Deliveries without a line or without both dates are left out, and part
    deliveries count one by one.
    """
    arrived = receipts.dropDuplicates(
        ["cod_documento_material", "cod_item_documento_material", "cod_ano_documento_material"]
    ).select(*LINE, day("dt_lancamento").alias("_arrived"))
    delays = arrived.join(latest_schedule_lines(schedule), LINE).select(
        "cod_fornecedor", F.datediff("_arrived", "dt_data_remessa").alias("_d")).where("_d is not null")
    return delays.groupBy("cod_fornecedor").agg(
        F.count(F.lit(1)).alias("n_entregas"),
        F.count_if(F.col("_d") < 0).alias("n_adiantadas"),
        F.count_if(F.col("_d") == 0).alias("n_no_prazo"),
        F.count_if(F.col("_d") > 0).alias("n_atrasadas"),
        F.avg("_d").alias("nr_dias_medio"),
        F.min("_d").alias("nr_dias_minimo"),
        F.max("_d").alias("nr_dias_maximo"),
    )


def shipment_status_mix_by_plant(shipments: DataFrame) -> DataFrame:
    """Shipment rows and quantity per plant and normalised status (trimmed, upper case)."""
    status = F.upper(F.trim(F.col("ds_status_recebimento")))
    return shipments.groupBy("cod_centro", status.alias("ds_status_recebimento")).agg(
        F.count(F.lit(1)).alias("n_remessas"),
        F.sum("nr_quantidade_remessa").cast(config.TOTAL).alias("nr_quantidade_remessa"),
    )


def approx_balance_quantiles_by_supplier(schedule: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of open balance per supplier (rank error about 1/accuracy)."""
    v = F.col("nr_saldo_divisao").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return (
        schedule.where(v.isNotNull())
        .groupBy("cod_fornecedor")
        .agg(F.count(F.lit(1)).alias("n_valores"), q.alias("_q"))
        .select("cod_fornecedor", "n_valores", F.col("_q")[0].alias("nr_p50"), F.col("_q")[1].alias("nr_p90"))
    )


def late_supply_working_days(schedule: DataFrame, calendar: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Working days each late schedule row is overdue: working days d with due < d <= as_of.

    The calendar (one row per day, so bounded by its span, not by the data)
    becomes a lookup of "working days after date c up to the as-of date"
    through one ordered window; each late row then needs a single equi-join
    on its due date instead of a range join.  Due dates before the calendar's
    first day count every working day up to the as-of date; a day missing from
    the calendar is not a working day.
    """
    listed = (
        calendar.select(day("dt_data").alias("_d"), (F.col("bool_dia_util") == "X").cast("int").alias("_w"))
        .where(F.col("_d").isNotNull() & (F.col("_d") <= F.lit(as_of)))
        .groupBy("_d")
        .agg(F.max("_w").alias("_w"))
    )
    span = listed.agg(F.min("_d").alias("first"), F.sum("_w").alias("total")).first()
    first, total = span["first"], int(span["total"] or 0)
    every = listed.agg(F.min("_d").alias("_first")).select(F.explode(F.sequence("_first", F.lit(as_of))).alias("_d"))
    days = every.join(listed, "_d", "left")
    # Working days strictly after each calendar date, up to the as-of date.
    after = days.withColumn(
        "_after",
        F.coalesce(
            F.sum("_w").over(Window.orderBy(F.col("_d").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(F.col("_d").alias("dt_data_remessa"), "_after")
    late = schedule.where(F.col("ds_status_remessa") == config.LATE)
    before_calendar = F.col("dt_data_remessa") < F.lit(first) if first is not None else F.lit(True)
    overdue = F.coalesce(F.col("_after"), F.when(before_calendar, F.lit(total)))
    return late.join(after, on="dt_data_remessa", how="left").select(
        "cod_documento_compras", "cod_item_documento_compras", "cod_divisao_remessa", "cod_fornecedor",
        "cod_material", "cod_centro", "dt_data_remessa", "nr_saldo_divisao",
        overdue.cast("int").alias("nr_dias_uteis_atraso"),
    )
