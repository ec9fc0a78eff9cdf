"""Reference SQL (DuckDB, over raw extracts) for the cleaning jobs."""

from millrun.plans.typed_sql import STEP_STATES_SQL, typed_sql

TYPED_STOCK_POSITIONS = typed_sql("stock_positions")
TYPED_ORDER_COMPONENTS = typed_sql("order_components")
TYPED_ORDER_HEADERS = typed_sql("order_headers")
TYPED_ORDER_OPERATIONS = typed_sql("order_operations")
TYPED_SCHEDULE_LINES = typed_sql("schedule_lines")
TYPED_INBOUND_SHIPMENTS = typed_sql("inbound_shipments")
TYPED_STOCK_ADJUSTMENTS = typed_sql("stock_adjustments")
TYPED_QUALITY_BLOCKS = typed_sql("quality_blocks")

OPERATION_STEP_STATES = f"""SELECT cod_ordem, cod_operacao, ds_status_operacao, dt_data_fim_real_operacao,
    ds_classificacao_operacao FROM ({STEP_STATES_SQL})"""
