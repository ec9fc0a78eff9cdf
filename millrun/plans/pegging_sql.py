"""Reference SQL (DuckDB, over raw extracts) for supply and demand pegging: overlapping intervals, joined in full."""

from millrun.plans.availability_sql import USABLE_STOCK
from millrun.plans.delivery_sql import LATEST_SCHEDULE_LINES
from millrun.plans.typed_sql import AS_OF, typed_sql

SUPPLY_DEMAND_PEGGING = f"""WITH n AS (
  SELECT *, SUM(q) OVER w - q AS a, SUM(q) OVER w AS b FROM (
    SELECT DISTINCT cod_ordem, cod_reserva, cod_item_reserva, cod_material, cod_centro, dt_necessidade,
      nr_qtd_pendente AS q FROM ({typed_sql('order_components')}) c WHERE nr_qtd_pendente > 0) x
  WINDOW w AS (PARTITION BY cod_material, cod_centro
    ORDER BY dt_necessidade NULLS FIRST, cod_reserva, cod_item_reserva)),
s AS (
  SELECT *, SUM(q) OVER w - q AS a, SUM(q) OVER w AS b FROM (
    SELECT cod_material, cod_centro, NULL AS d, NULL AS i, NULL AS l, {AS_OF} AS day, nr_estoque AS q
    FROM ({USABLE_STOCK}) u WHERE nr_estoque > 0
    UNION ALL
    SELECT cod_material, cod_centro, cod_documento_compras, cod_item_documento_compras, cod_divisao_remessa,
      CASE WHEN dt_data_remessa < {AS_OF} THEN {AS_OF} ELSE dt_data_remessa END, nr_saldo_divisao
    FROM ({LATEST_SCHEDULE_LINES}) v WHERE nr_saldo_divisao > 0) x
  WINDOW w AS (PARTITION BY cod_material, cod_centro ORDER BY d IS NOT NULL, day NULLS LAST, d, i, l)),
p AS (SELECT n.*, s.d, s.i, s.l, s.day, LEAST(n.b, s.b) - GREATEST(n.a, s.a) AS shared
  FROM n JOIN s ON n.cod_material = s.cod_material AND n.cod_centro = s.cod_centro AND n.a < s.b AND s.a < n.b),
t AS (SELECT cod_material, cod_centro, SUM(q) AS total FROM s GROUP BY ALL)
SELECT cod_ordem, cod_reserva, cod_item_reserva, cod_material, cod_centro, dt_necessidade, d AS cod_documento_compras,
  i AS cod_item_documento_compras, l AS cod_divisao_remessa, CAST(day AS DATE) AS dt_disponivel,
  CAST(shared AS DECIMAL(38,3)) AS nr_quantidade
FROM p
UNION ALL
SELECT cod_ordem, cod_reserva, cod_item_reserva, n.cod_material, n.cod_centro, dt_necessidade, NULL, NULL, NULL, NULL,
  CAST(n.b - GREATEST(n.a, COALESCE(total, 0)) AS DECIMAL(38,3))
FROM n LEFT JOIN t ON n.cod_material = t.cod_material AND n.cod_centro = t.cod_centro WHERE n.b > COALESCE(total, 0)"""
