"""DuckDB SQL for the typed tables, generated from the same column specs.

Reference SQL for the queries (the ``*_sql`` modules beside each plan) is
written for DuckDB over the raw extracts registered as views under their
table names.  It restates the typing rules in DuckDB's dialect so every
reference query starts from raw text, independently of Spark.
"""

from millrun import config
from millrun.sources import specs

AS_OF = f"DATE '{config.AS_OF.isoformat()}'"


def parse_sql(raw: str, kind: str) -> str:
    r = f'"{raw}"'
    if kind == "number":
        return (f"CASE WHEN regexp_full_match({r}, ' *-?[0-9]+([.,][0-9]+)? *') "
                f"THEN TRY_CAST(replace(trim({r}), ',', '.') AS DECIMAL(18,3)) END")
    if kind == "integer":
        return f"CASE WHEN regexp_full_match({r}, ' *-?[0-9]+ *') THEN TRY_CAST(trim({r}) AS INTEGER) END"
    if kind == "date":
        return (f"CASE WHEN regexp_full_match({r}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
                f"THEN CAST(TRY_STRPTIME({r}, '%d/%m/%Y') AS DATE) END")
    if kind == "time":
        return (f"CASE WHEN regexp_full_match({r}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
                f"THEN TRY_STRPTIME({r}, '%d/%m/%Y %H:%M') END")
    if kind == "stripped":
        return f"ltrim({r}, '0')"
    return r


def _due(raw_date: str, as_of: str) -> str:
    return f"CASE WHEN {parse_sql(raw_date, 'date')} < {as_of} THEN 'Atraso' ELSE 'Pendente' END"


# Raw columns each derived label is computed from.
_LABELS = {
    ("order_headers", "ds_status_finalizacao_ordem"): lambda a: _due("dt_data_fim_programado_ordem", a),
    ("order_operations", "ds_status_finalizacao_operacao"): lambda a: _due("dt_ultima_data_fim_operacao", a),
    ("schedule_lines", "ds_status_remessa"): lambda a: _due("dt_data_remessa", a),
}

# Step state of a raw routing row, given the row alias ``o`` and its order's first open number ``f``.
STEP_STATE_SQL = """CASE
    WHEN o.cod_ordem IS NULL OR o.cod_operacao IS NULL THEN NULL
    WHEN o.ds_status_operacao LIKE '%ELIM%' THEN 'Encerrado'
    WHEN o.dt_data_fim_real_operacao IS NOT NULL THEN 'Finalizado'
    WHEN (CASE WHEN regexp_full_match(o.cod_operacao, ' *-?[0-9]+ *') THEN TRY_CAST(trim(o.cod_operacao) AS INTEGER) END) = f.first_open THEN 'Em Processo'
    ELSE 'Não Iniciado' END"""

STEP_NUMBER_SQL = "CASE WHEN regexp_full_match(cod_operacao, ' *-?[0-9]+ *') THEN TRY_CAST(trim(cod_operacao) AS INTEGER) END"

# Lowest open step number per order (status known and not deleted, no finish, a number).
FIRST_OPEN_SQL = f"""SELECT cod_ordem, MIN({STEP_NUMBER_SQL}) AS first_open
    FROM order_operations
    WHERE ds_status_operacao IS NOT NULL AND ds_status_operacao NOT LIKE '%ELIM%'
      AND dt_data_fim_real_operacao IS NULL AND {STEP_NUMBER_SQL} IS NOT NULL
    GROUP BY cod_ordem"""

# Raw routing rows with their state (joined, not windowed).
STEP_STATES_SQL = f"""SELECT o.*, {STEP_STATE_SQL} AS ds_classificacao_operacao
    FROM order_operations o LEFT JOIN ({FIRST_OPEN_SQL}) f ON o.cod_ordem = f.cod_ordem"""


def typed_sql(table: str, as_of: str = AS_OF) -> str:
    """``SELECT`` typing raw ``table`` exactly as the cleaning job does."""
    cols = []
    for c in specs.FACTS[table]:
        if c.kind == "label":
            if c.name == "ds_classificacao_operacao":
                cols.append('"ds_classificacao_operacao"')
            else:
                cols.append(f'{_LABELS[(table, c.name)](as_of)} AS "{c.name}"')
        else:
            cols.append(f'{parse_sql(c.raw, c.kind)} AS "{c.name}"')
    source = f"({STEP_STATES_SQL})" if table == "order_operations" else table
    return f"SELECT {', '.join(cols)} FROM {source}"
