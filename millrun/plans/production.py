"""Where does each production order wait, and how do orders and steps progress?

Inputs are raw routing rows (states are decided on raw text) and typed order
headers.  Per-order step numbers come from one partial aggregation over the
routing rows; rows are joined back to it rather than windowed per order.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun import config
from millrun.functions.parsing import day, integer, number
from millrun.operators.steps import PENDING
from millrun.plans.clean import classify_operation_steps, clean_order_operations


def _pending_rows(raw_ops: DataFrame, as_of: _dt.date) -> DataFrame:
    """Typed routing rows whose step number equals their order's pending step, with that number."""
    typed = clean_order_operations(raw_ops, as_of, keep_pending=True)
    return typed.where(integer("cod_operacao") == F.col(PENDING))


def pending_rows_from_typed(typed_ops: DataFrame) -> DataFrame:
    """Like the raw path, from a typed routing table that already carries step states."""
    n = integer("cod_operacao")
    waiting = F.col("ds_classificacao_operacao").isin(config.STEP_IN_PROCESS, config.STEP_NOT_STARTED)
    pend = typed_ops.where(waiting & n.isNotNull()).groupBy("cod_ordem").agg(F.min(n).alias(PENDING))
    return typed_ops.join(pend, on="cod_ordem", how="inner").where(n == F.col(PENDING))


def _with_headers(rows: DataFrame, headers: DataFrame) -> DataFrame:
    hdr = headers.select(
        "cod_ordem",
        F.col("cod_material").alias("_h_material"),
        F.col("dt_data_fim_programado_ordem").alias("_h_due"),
        F.col("nr_quantidade_teorica").alias("_h_qty"),
        F.col("ds_status_finalizacao_ordem").alias("_h_status"),
    )
    return rows.join(hdr, on="cod_ordem", how="inner")


def pending_operation(raw_ops: DataFrame, headers: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Per order with a waiting step: each row of its lowest waiting step, with header data.

    The pending step is the lowest step number among rows in process or not
    started.  Every row carrying that number joins every header row of the
    order, so repeated rows repeat; orders without header are dropped.
    """
    return _pending_operation_columns(_with_headers(_pending_rows(raw_ops, as_of), headers))


def pending_operation_from_typed(typed_ops: DataFrame, headers: DataFrame) -> DataFrame:
    """:func:`pending_operation` over the stored typed routing table."""
    return _pending_operation_columns(_with_headers(pending_rows_from_typed(typed_ops), headers))


def _pending_operation_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "cod_ordem",
        F.col("_h_material").alias("cod_material"),
        F.col("_h_due").alias("dt_data_fim_programado_ordem"),
        F.col("_h_qty").alias("nr_quantidade_teorica"),
        F.col(PENDING).alias("cod_operacao_pendente"),
        "cod_centro_trabalho",
        "ds_operacao",
        "ds_proc_group",
        F.col("_h_status").alias("ds_status_finalizacao_ordem"),
    )


def pending_operation_detail(raw_ops: DataFrame, headers: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """The pending-operation rows with the step's raw code and its own due label."""
    rows = _with_headers(_pending_rows(raw_ops, as_of), headers)
    return rows.select(
        "cod_ordem",
        "cod_operacao",
        "cod_centro_trabalho",
        "ds_operacao",
        "ds_proc_group",
        "ds_status_finalizacao_operacao",
        F.col("_h_material").alias("cod_material"),
        F.col("_h_due").alias("dt_data_fim_programado_ordem"),
        F.col("_h_qty").alias("nr_quantidade_teorica"),
        F.col("_h_status").alias("ds_status_finalizacao_ordem"),
    )


def work_center_backlog(pending: DataFrame) -> DataFrame:
    """Orders waiting at each work centre (from pending-operation rows), and how many are late."""
    late = F.when(F.col("ds_status_finalizacao_ordem") == config.LATE, F.col("cod_ordem"))
    return pending.groupBy("cod_centro_trabalho").agg(
        F.countDistinct("cod_ordem").alias("n_ordens"),
        F.countDistinct(late).alias("n_ordens_atraso"),
    )


def order_step_progress(raw_ops: DataFrame) -> DataFrame:
    """Per order: routing rows per state, rows without state, and all rows."""
    states = classify_operation_steps(raw_ops).where(F.col("cod_ordem").isNotNull())
    s = F.col("ds_classificacao_operacao")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return states.groupBy("cod_ordem").agg(
        n(s == config.STEP_CLOSED)("n_encerrado"),
        n(s == config.STEP_FINISHED)("n_finalizado"),
        n(s == config.STEP_IN_PROCESS)("n_em_processo"),
        n(s == config.STEP_NOT_STARTED)("n_nao_iniciado"),
        n(s.isNull())("n_sem_estado"),
        F.count(F.lit(1)).alias("n_passos"),
    )


def order_finish_delay(headers: DataFrame) -> DataFrame:
    """Days between scheduled and actual finish of each finished order (negative when early)."""
    due, done = F.col("dt_data_fim_programado_ordem"), F.col("dt_data_fim_real_ordem")
    return (
        headers.where(due.isNotNull() & done.isNotNull())
        .select("cod_ordem", "cod_material", "cod_centro", F.datediff(done, due).alias("nr_dias_atraso"))
        .dropDuplicates(["cod_ordem"])
    )


def operation_delay_by_work_center(ops: DataFrame) -> DataFrame:
    """Mean and worst delay (actual minus due finish, days) of finished steps per work centre."""
    done, due = F.col("dt_data_fim_real_operacao"), F.col("dt_ultima_data_fim_operacao")
    delay = F.datediff(done, due)
    return (
        ops.where(done.isNotNull() & due.isNotNull())
        .withColumn("_d", delay)
        .groupBy("cod_centro_trabalho")
        .agg(
            F.count(F.lit(1)).alias("n_operacoes"),
            F.avg("_d").cast("double").alias("nr_atraso_medio"),
            F.max("_d").alias("nr_atraso_maximo"),
            F.count(F.when(F.col("_d") > 0, F.lit(1))).alias("n_atrasadas"),
        )
    )


def late_orders_by_controller(headers: DataFrame) -> DataFrame:
    """Late orders (each counted once) and their planned quantity per controller and plant."""
    orders = headers.where(F.col("ds_status_finalizacao_ordem") == config.LATE).dropDuplicates(["cod_ordem"])
    return orders.groupBy("cod_responsavel_controle_producao", "cod_centro").agg(
        F.count(F.lit(1)).alias("n_ordens_atraso"),
        F.sum("nr_quantidade_teorica").cast(config.TOTAL).alias("nr_quantidade_atraso"),
    )


def component_withdrawal_progress(components: DataFrame) -> DataFrame:
    """Per order: reservation items (each once) and their required, withdrawn and pending sums."""
    items = components.select(
        "cod_ordem", "cod_reserva", "cod_item_reserva", "nr_quantidade_necessaria", "nr_quantidade_retirada",
        "nr_qtd_pendente",
    ).dropDuplicates(["cod_reserva", "cod_item_reserva"])
    return items.groupBy("cod_ordem").agg(
        F.count(F.lit(1)).alias("n_itens"),
        F.sum("nr_quantidade_necessaria").cast(config.TOTAL).alias("nr_necessaria"),
        F.sum("nr_quantidade_retirada").cast(config.TOTAL).alias("nr_retirada"),
        F.sum("nr_qtd_pendente").cast(config.TOTAL).alias("nr_pendente"),
    )


def _open_time(typed_ops: DataFrame) -> DataFrame:
    """Standard time of waiting steps per work centre and scheduled start day: exact hours and minutes apart."""
    unit, v = F.col("cod_unidade_medida_valor_standard_01"), F.col("vl_standard1")
    waiting = F.col("ds_classificacao_operacao").isin(config.STEP_IN_PROCESS, config.STEP_NOT_STARTED)
    return (
        typed_ops.where(waiting)
        .groupBy("cod_centro_trabalho", "dt_data_inicio_programado_operacao")
        .agg(
            F.sum(F.when(unit == "H", v)).alias("_h"),
            F.sum(F.when(unit == "MIN", v)).alias("_min"),
            F.count(F.lit(1)).alias("n_passos"),
        )
    )


def _hours():
    h, m = F.col("_h").cast("double"), F.col("_min").cast("double")
    return F.when(h.isNull() & m.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(h, F.lit(0.0)) + F.coalesce(m, F.lit(0.0)) / 60.0
    )


def work_center_open_hours_by_day(typed_ops: DataFrame) -> DataFrame:
    """Standard hours of waiting steps per work centre and scheduled start day ('H' or 'MIN'/60).

    Hours and minutes are summed separately as exact decimals and combined
    once, so the result does not depend on the order rows are added in.
    """
    return _open_time(typed_ops).select("cod_centro_trabalho", "dt_data_inicio_programado_operacao",
                                        _hours().alias("nr_horas"), "n_passos")


def work_center_load_vs_capacity(typed_ops: DataFrame, capacity: DataFrame) -> DataFrame:
    """Planned hours of waiting steps against the hours each work centre has, per day, and whether it is overloaded.

    ``capacity`` holds raw rows per centre and day.  A day without a row is a
    closed one (0 hours); a row with unreadable hours gives NULL and no
    verdict.  Loads are compared as exact minutes.
    """
    place = ["cod_centro_trabalho", "dt_data"]
    planned = _open_time(typed_ops).withColumnRenamed("dt_data_inicio_programado_operacao", "dt_data")
    available = capacity.select(
        "cod_centro_trabalho", day("dt_data").alias("dt_data"), number("nr_horas_disponiveis").alias("_has"),
        F.lit(True).alias("_listed"),
    ).where(F.col("dt_data").isNotNull()).dropDuplicates(place)
    has = F.when(F.col("_listed"), F.col("_has")).otherwise(F.lit(0).cast(config.NUMBER))
    minutes = F.coalesce("_h", F.lit(0)) * 60 + F.coalesce("_min", F.lit(0))
    return planned.where(F.col("dt_data").isNotNull()).join(available, place, "full").select(
        *place, F.coalesce(_hours(), F.lit(0.0)).alias("nr_horas_planejadas"), has.alias("nr_horas_disponiveis"),
        (minutes > has * 60).alias("bool_sobrecarga"))
