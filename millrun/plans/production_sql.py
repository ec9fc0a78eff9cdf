"""Reference SQL (DuckDB, over raw extracts) for the production analyses."""

from millrun.plans.typed_sql import STEP_NUMBER_SQL, STEP_STATES_SQL, parse_sql, typed_sql

_HDR = f"({typed_sql('order_headers')})"
_OPS = f"({typed_sql('order_operations')})"

# Lowest step number among rows in process or not started, per order.
_PENDING_STEP = f"""SELECT cod_ordem, MIN({STEP_NUMBER_SQL}) AS pend FROM ({STEP_STATES_SQL}) x
  WHERE ds_classificacao_operacao IN ('Em Processo', 'Não Iniciado') GROUP BY cod_ordem"""

_PENDING_ROWS = f"""SELECT o.*, ps.pend FROM (SELECT *, {STEP_NUMBER_SQL} AS n FROM {_OPS} y) o
  JOIN ({_PENDING_STEP}) ps ON o.cod_ordem = ps.cod_ordem AND o.n = ps.pend"""

PENDING_OPERATION = f"""SELECT h.cod_ordem, h.cod_material, h.dt_data_fim_programado_ordem, h.nr_quantidade_teorica,
  r.pend AS cod_operacao_pendente, r.cod_centro_trabalho, r.ds_operacao, r.ds_proc_group,
  h.ds_status_finalizacao_ordem
FROM ({_PENDING_ROWS}) r JOIN {_HDR} h ON r.cod_ordem = h.cod_ordem"""

PENDING_OPERATION_DETAIL = f"""SELECT h.cod_ordem, r.cod_operacao, r.cod_centro_trabalho, r.ds_operacao, r.ds_proc_group,
  r.ds_status_finalizacao_operacao, h.cod_material, h.dt_data_fim_programado_ordem, h.nr_quantidade_teorica,
  h.ds_status_finalizacao_ordem
FROM ({_PENDING_ROWS}) r JOIN {_HDR} h ON r.cod_ordem = h.cod_ordem"""

WORK_CENTER_BACKLOG = f"""SELECT cod_centro_trabalho, COUNT(DISTINCT cod_ordem) AS n_ordens,
  COUNT(DISTINCT CASE WHEN ds_status_finalizacao_ordem = 'Atraso' THEN cod_ordem END) AS n_ordens_atraso
FROM ({PENDING_OPERATION}) p GROUP BY cod_centro_trabalho"""

ORDER_STEP_PROGRESS = f"""SELECT cod_ordem,
  COUNT(*) FILTER (WHERE ds_classificacao_operacao = 'Encerrado') AS n_encerrado,
  COUNT(*) FILTER (WHERE ds_classificacao_operacao = 'Finalizado') AS n_finalizado,
  COUNT(*) FILTER (WHERE ds_classificacao_operacao = 'Em Processo') AS n_em_processo,
  COUNT(*) FILTER (WHERE ds_classificacao_operacao = 'Não Iniciado') AS n_nao_iniciado,
  COUNT(*) FILTER (WHERE ds_classificacao_operacao IS NULL) AS n_sem_estado,
  COUNT(*) AS n_passos
FROM ({STEP_STATES_SQL}) s WHERE cod_ordem IS NOT NULL GROUP BY cod_ordem"""

ORDER_FINISH_DELAY = f"""SELECT DISTINCT cod_ordem, cod_material, cod_centro,
  CAST(dt_data_fim_real_ordem - dt_data_fim_programado_ordem AS INTEGER) AS nr_dias_atraso
FROM {_HDR} h WHERE dt_data_fim_programado_ordem IS NOT NULL AND dt_data_fim_real_ordem IS NOT NULL"""

OPERATION_DELAY_BY_WORK_CENTER = f"""SELECT cod_centro_trabalho, COUNT(*) AS n_operacoes,
  AVG(d) AS nr_atraso_medio, CAST(MAX(d) AS INTEGER) AS nr_atraso_maximo, COUNT(*) FILTER (WHERE d > 0) AS n_atrasadas
FROM (SELECT cod_centro_trabalho, dt_data_fim_real_operacao - dt_ultima_data_fim_operacao AS d FROM {_OPS} o
  WHERE dt_data_fim_real_operacao IS NOT NULL AND dt_ultima_data_fim_operacao IS NOT NULL) x
GROUP BY cod_centro_trabalho"""

LATE_ORDERS_BY_CONTROLLER = f"""SELECT cod_responsavel_controle_producao, cod_centro, COUNT(*) AS n_ordens_atraso,
  SUM(nr_quantidade_teorica) AS nr_quantidade_atraso
FROM (SELECT DISTINCT * FROM {_HDR} h WHERE ds_status_finalizacao_ordem = 'Atraso') x
GROUP BY cod_responsavel_controle_producao, cod_centro"""

COMPONENT_WITHDRAWAL_PROGRESS = f"""SELECT cod_ordem, COUNT(*) AS n_itens,
  SUM(nr_quantidade_necessaria) AS nr_necessaria, SUM(nr_quantidade_retirada) AS nr_retirada,
  SUM(nr_qtd_pendente) AS nr_pendente
FROM (SELECT DISTINCT * FROM ({typed_sql('order_components')}) c) x GROUP BY cod_ordem"""

WORK_CENTER_LOAD_VS_CAPACITY = f"""WITH l AS (SELECT cod_centro_trabalho AS c, dt_data_inicio_programado_operacao AS d,
    COALESCE(SUM(vl_standard1) FILTER (WHERE cod_unidade_medida_valor_standard_01 = 'H'), 0) AS h,
    COALESCE(SUM(vl_standard1) FILTER (WHERE cod_unidade_medida_valor_standard_01 = 'MIN'), 0) AS m
  FROM {_OPS} o WHERE ds_classificacao_operacao IN ('Em Processo', 'Não Iniciado')
    AND dt_data_inicio_programado_operacao IS NOT NULL GROUP BY ALL),
a AS (SELECT DISTINCT cod_centro_trabalho AS c, {parse_sql('dt_data', 'date')} AS d,
    {parse_sql('nr_horas_disponiveis', 'number')} AS h FROM work_center_capacity),
x AS (SELECT COALESCE(l.c, a.c) AS c, COALESCE(l.d, a.d) AS d, COALESCE(l.h, 0) AS h, COALESCE(m, 0) AS m,
    CASE WHEN a.c IS NULL THEN 0 ELSE a.h END AS has
  FROM l FULL JOIN (SELECT * FROM a WHERE d IS NOT NULL) a ON l.c = a.c AND l.d = a.d)
SELECT c AS cod_centro_trabalho, d AS dt_data, CAST(h AS DOUBLE) + CAST(m AS DOUBLE) / 60 AS nr_horas_planejadas,
  has AS nr_horas_disponiveis, h * 60 + m > has * 60 AS bool_sobrecarga FROM x"""

WORK_CENTER_OPEN_HOURS_BY_DAY = f"""SELECT cod_centro_trabalho, dt_data_inicio_programado_operacao,
  CASE WHEN h IS NULL AND m IS NULL THEN NULL
       ELSE COALESCE(CAST(h AS DOUBLE), 0) + COALESCE(CAST(m AS DOUBLE), 0) / 60 END AS nr_horas,
  n_passos
FROM (SELECT cod_centro_trabalho, dt_data_inicio_programado_operacao,
    SUM(CASE WHEN cod_unidade_medida_valor_standard_01 = 'H' THEN vl_standard1 END) AS h,
    SUM(CASE WHEN cod_unidade_medida_valor_standard_01 = 'MIN' THEN vl_standard1 END) AS m,
    COUNT(*) AS n_passos
  FROM {_OPS} o WHERE ds_classificacao_operacao IN ('Em Processo', 'Não Iniciado')
  GROUP BY cod_centro_trabalho, dt_data_inicio_programado_operacao) s"""
