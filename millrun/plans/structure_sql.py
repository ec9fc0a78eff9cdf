"""Reference SQL (DuckDB, over raw extracts) for the order-structure jobs: a plain recursive walk."""

from millrun.plans.availability_sql import ORDERS_HIT_BY_SHORTAGE
from millrun.plans.typed_sql import STEP_STATES_SQL, parse_sql, typed_sql

ORDER_TREE_ROOTS = """WITH RECURSIVE o AS (
  SELECT DISTINCT cod_ordem, CASE WHEN cod_ordem_principal IS NOT NULL AND cod_ordem_principal <> cod_ordem
    THEN cod_ordem_principal END AS parent
  FROM order_headers WHERE cod_ordem IS NOT NULL),
walk AS (
  SELECT cod_ordem AS start, cod_ordem AS cur, 0 AS steps, [cod_ordem] AS seen, false AS cyc FROM o
  UNION ALL
  SELECT w.start, o.parent, w.steps + 1, list_append(w.seen, o.parent), list_contains(w.seen, o.parent)
  FROM walk w JOIN o ON o.cod_ordem = w.cur
  WHERE o.parent IS NOT NULL AND NOT w.cyc)
SELECT start AS cod_ordem,
  CASE WHEN bool_or(cyc) THEN NULL ELSE arg_max(cur, steps) END AS cod_ordem_raiz,
  CASE WHEN bool_or(cyc) THEN NULL ELSE CAST(max(steps) AS INTEGER) END AS nr_nivel,
  bool_or(cyc) AS bool_ciclo
FROM walk GROUP BY start"""

ORDER_TREE_SHORTAGE_ROOTS = f"""WITH r AS ({ORDER_TREE_ROOTS}), h AS ({ORDERS_HIT_BY_SHORTAGE}),
t AS (SELECT cod_ordem, cod_ordem_raiz FROM r WHERE cod_ordem_raiz IS NOT NULL)
SELECT t.cod_ordem_raiz,
  (SELECT COUNT(*) FROM t t2 WHERE t2.cod_ordem_raiz = t.cod_ordem_raiz) AS n_ordens_arvore,
  COUNT(*) AS n_ordens_falta, CAST(SUM(h.n_itens_falta) AS BIGINT) AS n_itens_falta,
  MIN(h.dt_primeira_falta) AS dt_primeira_falta
FROM t JOIN h ON t.cod_ordem = h.cod_ordem GROUP BY t.cod_ordem_raiz"""

# Every order below each customer order item, listed out.
CUSTOMER_ORDERS_AT_RISK = f"""WITH RECURSIVE h AS (SELECT DISTINCT cod_ordem, cod_cliente, cod_ordem_cliente, cod_item_ordem_cliente,
    dt_data_fim_real_ordem IS NULL AS is_open, ds_status_finalizacao_ordem = 'Atraso' AS late
  FROM ({typed_sql('order_headers')}) t),
o AS (SELECT DISTINCT cod_ordem, cod_ordem_principal AS parent FROM order_headers WHERE cod_ordem_principal <> cod_ordem),
below AS (
  SELECT cod_cliente AS c, cod_ordem_cliente AS d, cod_item_ordem_cliente AS i, cod_ordem AS x FROM h
  WHERE cod_ordem_cliente <> ''
  UNION
  SELECT c, d, i, o.cod_ordem FROM below JOIN o ON o.parent = below.x)
SELECT c AS cod_cliente, d AS cod_ordem_cliente, i AS cod_item_ordem_cliente, COUNT(*) AS n_ordens,
  COUNT(*) FILTER (WHERE is_open AND late) AS n_atrasadas, COUNT(*) FILTER (WHERE is_open AND s.cod_ordem IS NOT NULL) AS n_com_falta
FROM below JOIN h ON h.cod_ordem = below.x LEFT JOIN ({ORDERS_HIT_BY_SHORTAGE}) s ON s.cod_ordem = below.x
GROUP BY c, d, i HAVING n_atrasadas + n_com_falta > 0"""

# The longest chain from each order, found by walking every chain up from its lowest order.
ORDER_TREE_CRITICAL_PATH = f"""WITH RECURSIVE r AS ({ORDER_TREE_ROOTS}),
m AS (SELECT cod_ordem, SUM(GREATEST(COALESCE({parse_sql('vl_standard1', 'number')}, 0), 0)
    * CASE cod_unidade_medida_valor_standard_01 WHEN 'H' THEN 60 WHEN 'MIN' THEN 1 ELSE 0 END) AS q
  FROM (SELECT DISTINCT * FROM ({STEP_STATES_SQL}) a) s
  WHERE ds_classificacao_operacao IN ('Em Processo', 'Não Iniciado') GROUP BY cod_ordem),
o AS (SELECT DISTINCT h.cod_ordem, CASE WHEN h.cod_ordem_principal <> h.cod_ordem THEN h.cod_ordem_principal END AS parent, cod_ordem_raiz AS root
    FROM order_headers h JOIN r ON r.cod_ordem = h.cod_ordem WHERE NOT bool_ciclo
  UNION SELECT cod_ordem_raiz, NULL, cod_ordem_raiz FROM r
    WHERE NOT bool_ciclo AND cod_ordem_raiz NOT IN (SELECT cod_ordem FROM order_headers)),
w AS (SELECT o.*, COALESCE(q, 0) AS q FROM o LEFT JOIN m ON m.cod_ordem = o.cod_ordem),
chain AS (
  SELECT cod_ordem AS x, parent, q AS total FROM w
  UNION ALL SELECT w.cod_ordem, w.parent, chain.total + w.q FROM chain JOIN w ON w.cod_ordem = chain.parent),
a AS (SELECT w.*, t.total FROM w JOIN (SELECT x, MAX(total) AS total FROM chain GROUP BY x) t ON t.x = w.cod_ordem),
best AS (SELECT * FROM a WHERE parent IS NOT NULL AND total > 0
  QUALIFY ROW_NUMBER() OVER (PARTITION BY parent ORDER BY total DESC, cod_ordem) = 1),
path AS (
  SELECT root, 0 AS pos, cod_ordem AS x, q, total FROM a WHERE parent IS NULL AND total > 0
  UNION ALL SELECT path.root, pos + 1, best.cod_ordem, best.q, best.total FROM path JOIN best ON best.parent = path.x)
SELECT root AS cod_ordem_raiz, CAST(pos AS INTEGER) AS nr_posicao, x AS cod_ordem, CAST(q AS DECIMAL(38,3)) AS nr_minutos,
  CAST(total AS DECIMAL(38,3)) AS nr_minutos_acumulados FROM path"""
