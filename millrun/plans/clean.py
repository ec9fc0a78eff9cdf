"""Cleaning jobs: one raw extract in, one typed table out.

None of them filters or deduplicates: k raw rows give k typed rows, and a
value that fails to parse becomes NULL in its column.  Each job is a single
projection over the scan (plus, for routing steps, one per-order aggregate
joined back), so Spark runs it as one pipelined stage.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun import config
from millrun.functions.labels import due_label
from millrun.functions.parsing import day
from millrun.operators.steps import PENDING, classify_steps
from millrun.operators.typing import typed
from millrun.sources import specs


def clean_stock_positions(raw: DataFrame) -> DataFrame:
    """Typed stock positions: five quantities and values, last movement date, idle days."""
    return typed(raw, specs.STOCK_POSITIONS)


def clean_order_components(raw: DataFrame) -> DataFrame:
    """Typed component demand; deleted and dummy items are kept, flags stay text."""
    return typed(raw, specs.ORDER_COMPONENTS)


def clean_order_headers(raw: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Typed production orders, labelled late when the scheduled finish is before ``as_of``."""
    label = due_label(day("dt_data_fim_programado_ordem"), as_of)
    return typed(raw, specs.ORDER_HEADERS, {"ds_status_finalizacao_ordem": label})


def classify_operation_steps(raw: DataFrame) -> DataFrame:
    """Raw routing rows with their state (closed, finished, in process, not started)."""
    return classify_steps(raw).select(
        "cod_ordem", "cod_operacao", "ds_status_operacao", "dt_data_fim_real_operacao", "ds_classificacao_operacao"
    )


def clean_order_operations(raw: DataFrame, as_of: _dt.date = config.AS_OF, keep_pending: bool = False) -> DataFrame:
    """Typed routing steps with their due label and their state.

    With ``keep_pending`` the order's lowest waiting step number is kept as an
    extra column (see :mod:`millrun.operators.steps`).
    """
    with_state = classify_steps(raw, out="_state", keep_summary=keep_pending)
    labels = {
        "ds_status_finalizacao_operacao": due_label(day("dt_ultima_data_fim_operacao"), as_of),
        "ds_classificacao_operacao": F.col("_state"),
    }
    extra = (PENDING,) if keep_pending else ()
    return typed(with_state, specs.ORDER_OPERATIONS, labels, extra)


def clean_schedule_lines(raw: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Typed supplier schedule lines (all versions), labelled late by delivery date."""
    label = due_label(day("dt_data_remessa"), as_of)
    return typed(raw, specs.SCHEDULE_LINES, {"ds_status_remessa": label})


def clean_inbound_shipments(raw: DataFrame) -> DataFrame:
    """Typed inbound shipments; the purchasing item code loses its leading zeros."""
    return typed(raw, specs.INBOUND_SHIPMENTS)


def clean_stock_adjustments(raw: DataFrame) -> DataFrame:
    """Typed inventory adjustments (write-downs negative)."""
    return typed(raw, specs.STOCK_ADJUSTMENTS)


def clean_quality_blocks(raw: DataFrame) -> DataFrame:
    """Typed quality blocks and releases (releases negative); posting date renamed."""
    return typed(raw, specs.QUALITY_BLOCKS)


def clean_table(name: str, raw: DataFrame, as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Run the cleaning job of extract ``name``; dimensions are copied unchanged."""
    jobs = {
        "stock_positions": clean_stock_positions,
        "order_components": clean_order_components,
        "order_headers": lambda r: clean_order_headers(r, as_of),
        "order_operations": lambda r: clean_order_operations(r, as_of),
        "schedule_lines": lambda r: clean_schedule_lines(r, as_of),
        "inbound_shipments": clean_inbound_shipments,
        "stock_adjustments": clean_stock_adjustments,
        "quality_blocks": clean_quality_blocks,
    }
    if name in specs.DIMENSIONS:
        return raw.select("*")
    return jobs[name](raw)


#: Label that depends on the as-of date, and the typed date that it is taken from.
DUE = {
    "order_headers": ("ds_status_finalizacao_ordem", "dt_data_fim_programado_ordem"),
    "order_operations": ("ds_status_finalizacao_operacao", "dt_ultima_data_fim_operacao"),
    "schedule_lines": ("ds_status_remessa", "dt_data_remessa"),
}


def labelled(name: str, typed_table: DataFrame, as_of: _dt.date) -> DataFrame:
    """Typed table ``name`` with its due labels as of another day, without typing the raw rows again."""
    if name not in DUE:
        return typed_table
    label, due = DUE[name]
    return typed_table.withColumn(label, due_label(F.col(due), as_of))


def clean_schema(name: str):
    """The exact typed schema of a fact table (used to check writes)."""
    from pyspark.sql import types as T

    kinds = {
        "text": T.StringType(),
        "stripped": T.StringType(),
        "label": T.StringType(),
        "number": config.NUMBER,
        "integer": T.IntegerType(),
        "date": T.DateType(),
        "time": T.TimestampType(),
    }
    return T.StructType([T.StructField(c.name, kinds[c.kind]) for c in specs.FACTS[name]])
