"""Column specifications of the raw extracts and their typed tables.

Each fact spec lists the typed table's columns in order as
``(typed_name, kind, raw_name)``.  Kinds: ``text`` (copied unchanged),
``number`` (decimal(18,3)), ``integer``, ``date``, ``time``, ``stripped``
(leading zeros removed) and ``label`` (derived by the cleaning job, no raw
column).  The specs drive typing, schema validation and the parse-failure
report, so a column's kind is stated once.
"""

from collections import namedtuple

Col = namedtuple("Col", "name kind raw")


def _cols(*entries):
    out = []
    for e in entries:
        if isinstance(e, str):
            out.append(Col(e, "text", e))
        elif len(e) == 2:
            out.append(Col(e[0], e[1], e[0] if e[1] != "label" else None))
        else:
            out.append(Col(*e))
    return tuple(out)


def _texts(*names):
    return tuple(names)


STOCK_POSITIONS = _cols(
    *_texts(
        "cod_material", "cod_centro", "cod_deposito", "ds_deposito", "cod_estoque_especial", "cod_lote",
        "cod_documento_vendas", "cod_item_documento_vendas", "cod_cliente", "cod_fornecedor", "cod_elemento_pep",
        "ds_classe_estoque", "ds_tipo_estoque", "ds_tipo_estoque_resumo", "cod_tipo_documento_vendas",
        "ds_classificacao_mercado_venda", "vl_grau_baixo_giro",
    ),
    ("nr_qtd_estoque", "number"),
    ("vl_valor_final", "number"),
    ("vl_valor_estoque_preco_medio_movel", "number"),
    ("vl_valor_estoque_preco_standard", "number"),
    ("vl_valor_provisao", "number"),
    ("dt_movimento", "date"),
    ("nr_dias_sem_consumo", "integer"),
)

ORDER_COMPONENTS = _cols(
    *_texts(
        "cod_ordem", "cod_centro", "cod_reserva", "cod_item_reserva", "cod_tipo_ordem", "cod_material", "cod_origem",
        "cod_tipo_movimento", "cod_operacao", "cod_deposito", "cod_baixa_explosao", "bool_item_dummy",
        "bool_permitido_movimento", "bool_registro_final", "bool_item_eliminado", "bool_material_granel",
    ),
    ("dt_ultima_data_necessidade", "date"),
    ("dt_necessidade", "date"),
    ("nr_quantidade_necessaria", "number"),
    ("nr_quantidade_retirada", "number"),
    ("nr_qtd_pendente", "number"),
    ("nr_quantidade_falta", "number"),
    ("nr_quantidade_verific", "number"),
)

ORDER_HEADERS = _cols(
    *_texts(
        "cod_ordem", "cod_centro", "cod_ordem_cliente", "cod_item_ordem_cliente", "cod_tipo_ordem", "cod_serie",
        "cod_responsavel_controle_producao", "cod_material", "cod_cliente", "cod_numero_objeto",
        "cod_ordem_principal",
    ),
    ("ds_status_finalizacao_ordem", "label"),
    ("dt_data_inicio_programado_ordem", "date"),
    ("dt_data_inicio_real_ordem", "date"),
    ("dt_data_fim_programado_ordem", "date"),
    ("dt_data_fim_real_ordem", "date"),
    ("dt_data_fim_real_ordem_confirmacao", "date"),
    ("dt_data_entrada_ordem", "date"),
    ("dt_data_modificacao_ordem", "date"),
    ("dt_fim_real_ordem", "time"),
    ("dt_inicio_programado_ordem", "time"),
    ("nr_quantidade_teorica", "number", "nr_qtd_teorica"),
    ("nr_quantidade_confirmada", "number"),
)

ORDER_OPERATIONS = _cols(
    *_texts(
        "cod_ordem", "cod_centro", "cod_operacao", "cod_centro_trabalho", "cod_chave_controle", "ds_operacao",
        "ds_proc_group", "ds_status_operacao",
    ),
    ("ds_status_finalizacao_operacao", "label"),
    ("ds_classificacao_operacao", "label"),
    ("nr_empregados", "number"),
    ("vl_standard1", "number"),
    ("vl_standard2", "number"),
    "cod_unidade_medida_valor_standard_01",
    "cod_unidade_medida_valor_standard_02",
    ("dt_data_inicio_programado_operacao", "date"),
    ("dt_ultima_data_fim_operacao", "date"),
    ("dt_data_fim_real_operacao", "date"),
    ("dt_inicio_programado_operacao", "time"),
    ("dt_inicio_real_operacao", "time"),
)

SCHEDULE_LINES = _cols(
    *_texts(
        "cod_documento_compras", "cod_item_documento_compras", "cod_divisao_remessa", "cod_fornecedor",
        "cod_incoterm_01", "cod_incoterm_02", "cod_periodo_fixado", "cod_material", "cod_centro",
    ),
    ("ds_status_remessa", "label"),
    ("dt_data_pedido", "date"),
    ("dt_data_remessa", "date"),
    ("etl_date", "time"),
    ("nr_qtd_divisao", "number"),
    ("nr_qtd_fornecida", "number"),
    ("nr_saldo_divisao", "number"),
)

INBOUND_SHIPMENTS = _cols(
    "cod_doc_compras",
    ("cod_item_doc_compras", "stripped"),
    *_texts(
        "cod_doc_referencia", "cod_material", "cod_centro", "cod_fornecedor", "cod_incoterm", "ds_status_recebimento",
        "cod_recebimento",
    ),
    ("nr_quantidade_remessa", "number"),
    ("dt_criacao", "date"),
)

STOCK_ADJUSTMENTS = _cols(
    *_texts(
        "cod_documento_material", "cod_item_documento_material", "cod_ano_documento_material", "cod_material",
        "cod_centro", "cod_item_ordem_cliente_estoque_avaliado_cliente", "cod_ordem_cliente_estoque_avaliado_cliente",
        "cod_deposito", "cod_tipo_movimento", "ds_ajuste",
    ),
    ("nr_quantidade", "number"),
    ("vl_montante_moeda_interna", "number"),
    ("nr_preco_medio_unitario", "number"),
    ("dt_lancamento", "date"),
)

QUALITY_BLOCKS = _cols(
    *_texts(
        "cod_documento_material", "cod_item_documento_material", "cod_deposito", "cod_material", "cod_centro",
        "cod_tipo_movimento", "ds_bloqueio_qualidade", "ds_texto_cabecalho_documento", "nm_usuario",
    ),
    ("dt_lancamento", "date", "dt_lancamento_documento"),
    ("nr_quantidade", "number"),
    ("nr_preco_medio_unitario", "number"),
    ("vl_montante_moeda_interna", "number"),
)

# Typed spec of every fact extract, by raw table name.
FACTS = {
    "order_headers": ORDER_HEADERS,
    "order_operations": ORDER_OPERATIONS,
    "order_components": ORDER_COMPONENTS,
    "stock_positions": STOCK_POSITIONS,
    "schedule_lines": SCHEDULE_LINES,
    "inbound_shipments": INBOUND_SHIPMENTS,
    "stock_adjustments": STOCK_ADJUSTMENTS,
    "quality_blocks": QUALITY_BLOCKS,
}

# Dimensions are copied unchanged.
DIMENSIONS = ("material_master", "supplier_master", "calendar_days")

# Every raw extract, dimensions first.
EXTRACTS = DIMENSIONS + tuple(FACTS)

def required_raw_columns(table: str):
    """Raw column names a cleaning job reads from ``table``, in spec order."""
    return tuple(c.raw for c in FACTS[table] if c.raw is not None)


def checked_columns(table: str):
    """(raw_name, kind) of the raw columns whose text must parse."""
    return tuple((c.raw, c.kind) for c in FACTS[table] if c.kind in ("number", "integer", "date", "time"))
