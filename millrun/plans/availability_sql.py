"""Reference SQL (DuckDB, over raw extracts) for the availability analyses.

Running totals are written as self-joins, independently of the windows the
Spark jobs use.
"""

from millrun.plans.typed_sql import AS_OF, typed_sql

_S = f"({typed_sql('stock_positions')})"
_C = f"({typed_sql('order_components')})"

USABLE_STOCK = f"""SELECT cod_material, cod_centro, SUM(nr_qtd_estoque) AS nr_estoque
FROM {_S} s
WHERE ds_classe_estoque LIKE '%Livre%' AND cod_deposito IS NOT NULL AND cod_deposito <> ''
  AND cod_deposito NOT IN ('203', '230')
GROUP BY cod_material, cod_centro"""

DAILY_DEMAND = f"""SELECT cod_material, cod_centro, dt_necessidade, SUM(nr_qtd_pendente) AS nr_demanda
FROM {_C} c GROUP BY cod_material, cod_centro, dt_necessidade"""

DAILY_DEMAND_IN_DATE_ORDER = DAILY_DEMAND + " ORDER BY dt_necessidade NULLS FIRST, cod_material NULLS FIRST, cod_centro NULLS FIRST"


def _availability(stock_cte: str, how: str) -> str:
    return f"""WITH st AS ({stock_cte}),
d AS ({DAILY_DEMAND}),
cum AS (
  SELECT a.cod_material, a.cod_centro, a.dt_necessidade, a.nr_demanda, SUM(b.nr_demanda) AS acc
  FROM d a JOIN d b
    ON a.cod_material IS NOT DISTINCT FROM b.cod_material AND a.cod_centro IS NOT DISTINCT FROM b.cod_centro
   AND (b.dt_necessidade IS NULL OR (a.dt_necessidade IS NOT NULL AND b.dt_necessidade <= a.dt_necessidade))
  GROUP BY a.cod_material, a.cod_centro, a.dt_necessidade, a.nr_demanda)
SELECT cum.cod_material, cum.cod_centro, cum.dt_necessidade,
  CAST(cum.nr_demanda AS DECIMAL(38,3)) AS nr_demanda,
  CAST(cum.acc AS DECIMAL(38,3)) AS nr_demanda_acumulada,
  CAST(st.nr_estoque AS DECIMAL(38,3)) AS nr_estoque,
  CASE WHEN st.nr_estoque >= cum.acc THEN 'OK' ELSE 'NOK' END AS ds_disponibilidade
FROM cum {how} JOIN st ON cum.cod_material = st.cod_material AND cum.cod_centro = st.cod_centro"""


MATERIAL_AVAILABILITY = _availability(USABLE_STOCK, "LEFT")

LOCATED_STOCK = f"""SELECT cod_material, cod_centro, SUM(nr_qtd_estoque) AS nr_estoque
FROM {_S} s WHERE cod_deposito IS NOT NULL AND cod_deposito NOT IN ('203', '230')
GROUP BY cod_material, cod_centro"""

STOCKED_MATERIAL_AVAILABILITY = _availability(LOCATED_STOCK, "INNER")

DUE_SHORTAGES = f"""SELECT DISTINCT cod_material, cod_centro FROM ({MATERIAL_AVAILABILITY}) a
WHERE ds_disponibilidade = 'NOK' AND dt_necessidade <= {AS_OF}"""

SHORTAGE_FIRST_DATE = f"""WITH a AS (SELECT * FROM ({MATERIAL_AVAILABILITY}) x
  WHERE ds_disponibilidade = 'NOK' AND dt_necessidade IS NOT NULL),
f AS (SELECT cod_material, cod_centro, MIN(dt_necessidade) AS d, COUNT(*) AS n FROM a GROUP BY ALL)
SELECT f.cod_material, f.cod_centro, f.d AS dt_primeira_falta,
  CAST(a.nr_demanda_acumulada - COALESCE(a.nr_estoque, 0) AS DECIMAL(38,3)) AS nr_falta, f.n AS n_datas_falta
FROM f JOIN a ON a.cod_material IS NOT DISTINCT FROM f.cod_material
  AND a.cod_centro IS NOT DISTINCT FROM f.cod_centro AND a.dt_necessidade = f.d"""

ORDERS_HIT_BY_SHORTAGE = f"""WITH a AS (SELECT * FROM ({MATERIAL_AVAILABILITY}) x
  WHERE ds_disponibilidade = 'NOK' AND dt_necessidade IS NOT NULL)
SELECT c.cod_ordem, COUNT(*) AS n_itens_falta, COUNT(DISTINCT c.cod_material) AS n_materiais_falta,
  MIN(c.dt_necessidade) AS dt_primeira_falta
FROM {_C} c JOIN a ON c.cod_material = a.cod_material AND c.cod_centro = a.cod_centro
  AND c.dt_necessidade = a.dt_necessidade
GROUP BY c.cod_ordem"""

DEMAND_WITHOUT_STOCK = f"""WITH st AS ({USABLE_STOCK}),
p AS (SELECT cod_material, cod_centro, CAST(SUM(nr_qtd_pendente) AS DECIMAL(38,3)) AS nr_demanda_total,
  COUNT(DISTINCT cod_ordem) AS n_ordens FROM {_C} c
  WHERE cod_material IS NOT NULL AND cod_centro IS NOT NULL GROUP BY ALL)
SELECT p.* FROM p WHERE nr_demanda_total > 0
  AND NOT EXISTS (SELECT 1 FROM st WHERE st.cod_material = p.cod_material AND st.cod_centro = p.cod_centro)"""

SHORTAGES_BY_MATERIAL_TYPE = f"""SELECT d.cod_centro, m.cod_tipo_material, COUNT(*) AS n_materiais
FROM ({DUE_SHORTAGES}) d LEFT JOIN material_master m ON d.cod_material = m.cod_material
GROUP BY d.cod_centro, m.cod_tipo_material"""

STOCK_ALLOCATION_BY_NEED_DATE = f"""WITH st AS ({USABLE_STOCK}),
c AS (SELECT *, GREATEST(COALESCE(nr_qtd_pendente, 0), 0) AS p FROM {_C} x),
b AS (
  SELECT c.*, COALESCE((SELECT SUM(e.p) FROM c e
      WHERE e.cod_material IS NOT DISTINCT FROM c.cod_material AND e.cod_centro IS NOT DISTINCT FROM c.cod_centro
        AND ((e.dt_necessidade IS NULL AND c.dt_necessidade IS NOT NULL) OR e.dt_necessidade < c.dt_necessidade
          OR (e.dt_necessidade IS NOT DISTINCT FROM c.dt_necessidade AND
              (e.cod_reserva < c.cod_reserva OR (e.cod_reserva = c.cod_reserva AND e.cod_item_reserva < c.cod_item_reserva))))
    ), 0) AS before
  FROM c)
SELECT b.cod_ordem, b.cod_reserva, b.cod_item_reserva, b.cod_material, b.cod_centro, b.dt_necessidade,
  b.nr_qtd_pendente,
  CAST(LEAST(b.p, GREATEST(0, COALESCE(st.nr_estoque, 0) - b.before)) AS DECIMAL(38,3)) AS nr_alocado,
  CAST(b.p - LEAST(b.p, GREATEST(0, COALESCE(st.nr_estoque, 0) - b.before)) AS DECIMAL(38,3)) AS nr_nao_coberto
FROM b LEFT JOIN st ON b.cod_material = st.cod_material AND b.cod_centro = st.cod_centro"""

STOCK_TRANSFER_PROPOSALS = f"""WITH st AS ({USABLE_STOCK}),
d AS (SELECT cod_material, cod_centro, SUM(p) AS q FROM (SELECT DISTINCT cod_reserva, cod_item_reserva, cod_material,
    cod_centro, GREATEST(COALESCE(nr_qtd_pendente, 0), 0) AS p FROM {_C} c WHERE cod_material IS NOT NULL) x GROUP BY ALL),
b AS (SELECT COALESCE(st.cod_material, d.cod_material) AS m, COALESCE(st.cod_centro, d.cod_centro) AS p,
    GREATEST(COALESCE(nr_estoque, 0), 0) - COALESCE(q, 0) AS l
  FROM st FULL JOIN d ON st.cod_material = d.cod_material AND st.cod_centro = d.cod_centro),
i AS (SELECT m, p, l > 0 AS gives, abs(l) AS q, COALESCE((SELECT SUM(abs(o.l)) FROM b o WHERE o.m = b.m
    AND sign(o.l) = sign(b.l) AND (abs(o.l) > abs(b.l) OR (abs(o.l) = abs(b.l) AND o.p < b.p))), 0) AS a
  FROM b WHERE l <> 0)
SELECT g.m AS cod_material, g.p AS cod_centro_origem, t.p AS cod_centro_destino,
  CAST(LEAST(g.a + g.q, t.a + t.q) - GREATEST(g.a, t.a) AS DECIMAL(38,3)) AS nr_quantidade
FROM i g JOIN i t ON g.m = t.m AND g.gives AND NOT t.gives AND LEAST(g.a + g.q, t.a + t.q) > GREATEST(g.a, t.a)"""

COMPONENT_COVERAGE_BY_ORDER = f"""SELECT cod_ordem, COUNT(*) AS n_itens,
  COUNT(*) FILTER (WHERE nr_nao_coberto > 0) AS n_itens_descobertos,
  CAST(SUM(nr_alocado + nr_nao_coberto) AS DECIMAL(38,3)) AS nr_pendente,
  CAST(SUM(nr_alocado) AS DECIMAL(38,3)) AS nr_alocado,
  CAST(SUM(nr_nao_coberto) AS DECIMAL(38,3)) AS nr_nao_coberto,
  CASE WHEN SUM(nr_alocado + nr_nao_coberto) > 0
       THEN CAST(SUM(nr_alocado) AS DOUBLE) / CAST(SUM(nr_alocado + nr_nao_coberto) AS DOUBLE) END AS nr_cobertura,
  SUM(nr_nao_coberto) = 0 AS bool_coberta
FROM ({STOCK_ALLOCATION_BY_NEED_DATE}) a GROUP BY cod_ordem"""

AVAILABILITY_BY_WEEK = f"""SELECT cod_material, cod_centro, CAST(date_trunc('week', dt_necessidade) AS DATE) AS dt_semana,
  CAST(SUM(nr_demanda) AS DECIMAL(38,3)) AS nr_demanda,
  CAST(arg_max(nr_demanda_acumulada, COALESCE(dt_necessidade, DATE '0001-01-01')) AS DECIMAL(38,3)) AS nr_demanda_acumulada,
  CAST(MAX(nr_estoque) AS DECIMAL(38,3)) AS nr_estoque,
  COUNT(*) FILTER (WHERE ds_disponibilidade = 'NOK') AS n_datas_falta,
  arg_max(ds_disponibilidade, COALESCE(dt_necessidade, DATE '0001-01-01')) AS ds_disponibilidade
FROM ({MATERIAL_AVAILABILITY}) a
GROUP BY cod_material, cod_centro, CAST(date_trunc('week', dt_necessidade) AS DATE)"""

# Latest version per schedule line (same tie rule as the Spark job), then receipts per delivery day.
_RECEIPTS = f"""SELECT cod_material, cod_centro, GREATEST(dt_data_remessa, {AS_OF}) AS dt, SUM(nr_saldo_divisao) AS q
FROM (SELECT DISTINCT ON (cod_documento_compras, cod_item_documento_compras, cod_divisao_remessa)
        cod_material, cod_centro, dt_data_remessa, nr_saldo_divisao
      FROM ({typed_sql('schedule_lines')}) s
      ORDER BY cod_documento_compras, cod_item_documento_compras, cod_divisao_remessa, etl_date DESC NULLS LAST,
        cod_fornecedor DESC NULLS LAST, cod_material DESC NULLS LAST, cod_centro DESC NULLS LAST,
        ds_status_remessa DESC NULLS LAST, dt_data_remessa DESC NULLS LAST, nr_qtd_divisao DESC NULLS LAST,
        nr_qtd_fornecida DESC NULLS LAST, nr_saldo_divisao DESC NULLS LAST) l
WHERE dt_data_remessa IS NOT NULL AND cod_material IS NOT NULL AND cod_centro IS NOT NULL
GROUP BY cod_material, cod_centro, dt_data_remessa"""

AVAILABILITY_WITH_RECEIPTS = f"""WITH a AS ({MATERIAL_AVAILABILITY}), r AS ({_RECEIPTS}),
c AS (SELECT a.*, (SELECT SUM(r.q) FROM r WHERE r.cod_material = a.cod_material AND r.cod_centro = a.cod_centro
    AND r.dt <= a.dt_necessidade) AS rec FROM a)
SELECT cod_material, cod_centro, dt_necessidade, nr_demanda, nr_demanda_acumulada, nr_estoque,
  CAST(rec AS DECIMAL(38,3)) AS nr_entradas_acumuladas,
  CASE WHEN COALESCE(nr_estoque, 0) + COALESCE(rec, 0) >= nr_demanda_acumulada THEN 'OK' ELSE 'NOK' END
    AS ds_disponibilidade
FROM c"""

MATERIAL_COVERAGE_DAYS = f"""WITH u AS (SELECT cod_material, cod_centro, SUM(nr_qtd_pendente) AS q FROM {_C} c
    WHERE dt_necessidade > {AS_OF} AND dt_necessidade <= {AS_OF} + INTERVAL 28 DAY GROUP BY ALL),
st AS ({USABLE_STOCK})
SELECT u.cod_material, u.cod_centro, CAST(st.nr_estoque AS DECIMAL(38,3)) AS nr_estoque,
  CAST(u.q AS DECIMAL(38,3)) AS nr_demanda_horizonte, CAST(u.q AS DOUBLE) / 28 AS nr_demanda_media_dia,
  CASE WHEN CAST(u.q AS DOUBLE) / 28 > 0
       THEN CAST(COALESCE(st.nr_estoque, 0) AS DOUBLE) / (CAST(u.q AS DOUBLE) / 28) END AS nr_dias_cobertura
FROM u LEFT JOIN st ON u.cod_material = st.cod_material AND u.cod_centro = st.cod_centro"""
