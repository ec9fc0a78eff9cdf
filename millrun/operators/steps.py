"""Routing-step states and each order's first open step.

A step is *open* when its status is known and not deleted, it has no actual
finish and its code reads as a step number.  The states, first rule winning:
deleted status -> closed; any actual finish text -> finished; the order's
lowest open number -> in process; otherwise not started.  A row without
order or step code has no state.

Both per-order numbers come from one partial aggregation and are joined back
to the rows, instead of a window over each order, so an order with very many
rows is combined map-side and the join can be split by adaptive execution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrun import config
from millrun.functions.parsing import integer

FIRST_OPEN = "_first_open_step"
PENDING = "_pending_step"


def _open(status: Column, finish: Column, number: Column) -> Column:
    return status.isNotNull() & ~status.contains(config.DELETED_TOKEN) & finish.isNull() & number.isNotNull()


def _waiting(order: Column, step: Column, status: Column, finish: Column, number: Column) -> Column:
    """Rows whose state is in process or not started, with a step number."""
    not_deleted = status.isNull() | ~status.contains(config.DELETED_TOKEN)
    return order.isNotNull() & step.isNotNull() & not_deleted & finish.isNull() & number.isNotNull()


def step_summary(ops: DataFrame, order="cod_ordem", step="cod_operacao", status="ds_status_operacao",
                 finish="dt_data_fim_real_operacao") -> DataFrame:
    """Per order: the lowest open step number and the lowest waiting step number."""
    o, s, st, fin = F.col(order), F.col(step), F.col(status), F.col(finish)
    n = integer(s)
    return (
        ops.where(o.isNotNull())
        .groupBy(order)
        .agg(
            F.min(F.when(_open(st, fin, n), n)).alias(FIRST_OPEN),
            F.min(F.when(_waiting(o, s, st, fin, n), n)).alias(PENDING),
        )
    )


def state_of(order: Column, step: Column, status: Column, finish: Column, first_open: Column) -> Column:
    n = integer(step)
    return (
        F.when(order.isNull() | step.isNull(), F.lit(None).cast("string"))
        .when(status.contains(config.DELETED_TOKEN), F.lit(config.STEP_CLOSED))
        .when(finish.isNotNull(), F.lit(config.STEP_FINISHED))
        .when(n == first_open, F.lit(config.STEP_IN_PROCESS))
        .otherwise(F.lit(config.STEP_NOT_STARTED))
    )


def classify_steps(ops: DataFrame, out="ds_classificacao_operacao", order="cod_ordem", step="cod_operacao",
                   status="ds_status_operacao", finish="dt_data_fim_real_operacao", keep_summary=False) -> DataFrame:
    """Add the state column ``out`` to every raw routing row (k rows in, k rows out).

    Works on raw text: an unreadable finish such as '00/00/0000' still counts
    as finished.  With ``keep_summary`` the per-order step numbers stay as
    columns for later use.
    """
    summary = step_summary(ops, order, step, status, finish)
    joined = ops.join(summary, on=order, how="left")
    res = joined.withColumn(
        out, state_of(F.col(order), F.col(step), F.col(status), F.col(finish), F.col(FIRST_OPEN))
    )
    if not keep_summary:
        res = res.drop(FIRST_OPEN, PENDING)
    return res
