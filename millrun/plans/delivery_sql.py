"""Reference SQL (DuckDB, over raw extracts) for the supply analyses."""

from millrun.plans.delivery import LATEST_COLUMNS
from millrun.plans.typed_sql import AS_OF, parse_sql, typed_sql

_SCH = f"({typed_sql('schedule_lines')})"
_SHP = f"({typed_sql('inbound_shipments')})"

SHIPPED_BY_STATUS = f"""SELECT cod_doc_compras, cod_item_doc_compras, ds_status_recebimento,
  SUM(nr_quantidade_remessa) AS nr_quantidade_remessa
FROM {_SHP} s GROUP BY cod_doc_compras, cod_item_doc_compras, ds_status_recebimento"""

_COVERED = f"""WITH s AS (SELECT row_number() OVER () AS rid, * FROM {_SCH} x),
cum AS (SELECT a.rid, SUM(b.nr_saldo_divisao) AS acc FROM s a JOIN s b
   ON a.cod_documento_compras = b.cod_documento_compras AND a.cod_item_documento_compras = b.cod_item_documento_compras
  AND ((b.dt_data_remessa IS NULL AND a.dt_data_remessa IS NOT NULL) OR b.dt_data_remessa < a.dt_data_remessa
       OR (b.dt_data_remessa IS NOT DISTINCT FROM a.dt_data_remessa AND b.cod_divisao_remessa <= a.cod_divisao_remessa))
  GROUP BY a.rid),
t AS (SELECT cod_doc_compras, cod_item_doc_compras,
    SUM(CASE WHEN ds_status_recebimento = 'AvPed' THEN nr_quantidade_remessa END) AS avped,
    SUM(CASE WHEN ds_status_recebimento = 'AvTran' THEN nr_quantidade_remessa END) AS avtran
  FROM {_SHP} y WHERE ds_status_recebimento IN ('AvPed', 'AvTran') GROUP BY ALL)
SELECT s.*, CAST(cum.acc AS DECIMAL(38,3)) AS acc, CAST(t.avtran AS DECIMAL(38,3)) AS avtran,
  CAST(t.avped AS DECIMAL(38,3)) AS avped,
  CASE WHEN t.avped > cum.acc THEN 'AvPed'
       WHEN COALESCE(t.avped, 0) + COALESCE(t.avtran, 0) > cum.acc THEN 'AvTran'
       ELSE 'Não Faturado' END AS coverage
FROM s JOIN cum ON s.rid = cum.rid
LEFT JOIN t ON s.cod_documento_compras = t.cod_doc_compras AND s.cod_item_documento_compras = t.cod_item_doc_compras"""

DELIVERY_COVERAGE = f"""SELECT cod_documento_compras, cod_item_documento_compras, cod_divisao_remessa, dt_data_remessa,
  nr_saldo_divisao, acc AS nr_quantidade_acumulada, avtran AS "AVTRAN", avped AS "AVPED", coverage AS ds_status_remessa
FROM ({_COVERED}) c"""

SUPPLIER_COVERAGE_SUMMARY = f"""SELECT cod_fornecedor, coverage AS ds_status_remessa, COUNT(*) AS n_linhas,
  SUM(nr_saldo_divisao) AS nr_saldo FROM ({_COVERED}) c GROUP BY cod_fornecedor, coverage"""

SUPPLIER_LATE_BALANCE = f"""SELECT s.cod_fornecedor, m.nm_fornecedor, COUNT(*) AS n_linhas,
  COUNT(*) FILTER (WHERE ds_status_remessa = 'Atraso') AS n_linhas_atraso,
  SUM(CASE WHEN ds_status_remessa = 'Atraso' THEN nr_saldo_divisao END) AS nr_saldo_atraso
FROM {_SCH} s LEFT JOIN supplier_master m ON s.cod_fornecedor = m.cod_fornecedor
GROUP BY s.cod_fornecedor, m.nm_fornecedor HAVING COUNT(*) FILTER (WHERE ds_status_remessa = 'Atraso') > 0"""

UNMATCHED_SHIPMENTS = f"""SELECT cod_doc_compras, cod_item_doc_compras, ds_status_recebimento, COUNT(*) AS n_remessas,
  SUM(nr_quantidade_remessa) AS nr_quantidade_remessa
FROM {_SHP} sh WHERE NOT EXISTS (SELECT 1 FROM schedule_lines s
  WHERE s.cod_documento_compras = sh.cod_doc_compras AND s.cod_item_documento_compras = sh.cod_item_doc_compras)
GROUP BY cod_doc_compras, cod_item_doc_compras, ds_status_recebimento"""

PADDED_ITEM_MISMATCHES = """WITH i AS (SELECT cod_documento_compras, cod_item_documento_compras,
    ltrim(cod_item_documento_compras, '0') AS norm, COUNT(*) AS n_linhas
  FROM schedule_lines WHERE cod_item_documento_compras LIKE '0%' GROUP BY ALL),
sh AS (SELECT cod_doc_compras, ltrim(cod_item_doc_compras, '0') AS norm FROM inbound_shipments)
SELECT i.cod_documento_compras, i.cod_item_documento_compras, i.norm AS cod_item_normalizado, i.n_linhas,
  COUNT(*) AS n_remessas
FROM i JOIN sh ON sh.cod_doc_compras = i.cod_documento_compras AND sh.norm = i.norm
GROUP BY i.cod_documento_compras, i.cod_item_documento_compras, i.norm, i.n_linhas"""

_LATEST_COLUMNS = """cod_documento_compras, cod_item_documento_compras, cod_divisao_remessa, cod_fornecedor, cod_material,
  cod_centro, ds_status_remessa, dt_data_remessa, etl_date, nr_qtd_divisao, nr_qtd_fornecida, nr_saldo_divisao"""

LATEST_SCHEDULE_LINES = f"""SELECT DISTINCT ON (cod_documento_compras, cod_item_documento_compras, cod_divisao_remessa)
  {_LATEST_COLUMNS}
FROM {_SCH} s
ORDER BY cod_documento_compras, cod_item_documento_compras, cod_divisao_remessa, etl_date DESC NULLS LAST,
  cod_fornecedor DESC NULLS LAST, cod_material DESC NULLS LAST, cod_centro DESC NULLS LAST"""

SUPPLIER_DELIVERY_RELIABILITY = f"""SELECT cod_fornecedor, COUNT(*) AS n_devidas,
  COUNT(*) FILTER (WHERE nr_qtd_fornecida >= nr_qtd_divisao) AS n_entregues,
  CAST(COUNT(*) FILTER (WHERE nr_qtd_fornecida >= nr_qtd_divisao) AS DOUBLE) / COUNT(*) AS nr_taxa_entrega
FROM ({LATEST_SCHEDULE_LINES}) l WHERE dt_data_remessa < {AS_OF} GROUP BY cod_fornecedor"""

SUPPLIER_RECEIPT_PUNCTUALITY = f"""WITH r AS (SELECT DISTINCT cod_documento_material, cod_item_documento_material,
    cod_ano_documento_material, cod_documento_compras AS d, cod_item_documento_compras AS i, cod_divisao_remessa AS l,
    {parse_sql('dt_lancamento', 'date')} AS arrived FROM goods_receipts),
x AS (SELECT s.cod_fornecedor, r.arrived - s.dt_data_remessa AS days FROM r JOIN ({LATEST_SCHEDULE_LINES}) s
  ON s.cod_documento_compras = r.d AND s.cod_item_documento_compras = r.i AND s.cod_divisao_remessa = r.l)
SELECT cod_fornecedor, COUNT(*) AS n_entregas, COUNT(*) FILTER (WHERE days < 0) AS n_adiantadas,
  COUNT(*) FILTER (WHERE days = 0) AS n_no_prazo, COUNT(*) FILTER (WHERE days > 0) AS n_atrasadas,
  AVG(days) AS nr_dias_medio, MIN(days) AS nr_dias_minimo, MAX(days) AS nr_dias_maximo
FROM x WHERE days IS NOT NULL GROUP BY cod_fornecedor"""

SHIPMENT_STATUS_MIX_BY_PLANT = f"""SELECT cod_centro, upper(trim(ds_status_recebimento)) AS ds_status_recebimento,
  COUNT(*) AS n_remessas, SUM(nr_quantidade_remessa) AS nr_quantidade_remessa
FROM {_SHP} s GROUP BY cod_centro, upper(trim(ds_status_recebimento))"""

LATE_SUPPLY_WORKING_DAYS = f"""WITH cal AS (SELECT DISTINCT {parse_sql('dt_data', 'date')} AS d FROM calendar_days
  WHERE bool_dia_util = 'X')
SELECT s.cod_documento_compras, s.cod_item_documento_compras, s.cod_divisao_remessa, s.cod_fornecedor,
  s.cod_material, s.cod_centro, s.dt_data_remessa, s.nr_saldo_divisao,
  CAST((SELECT COUNT(*) FROM cal WHERE cal.d > s.dt_data_remessa AND cal.d <= {AS_OF}) AS INTEGER)
    AS nr_dias_uteis_atraso
FROM {_SCH} s WHERE ds_status_remessa = 'Atraso'"""

_LEAD_COLUMNS = ", ".join(c for c in LATEST_COLUMNS if c not in ("cod_documento_compras",
                                                                 "cod_item_documento_compras",
                                                                 "cod_divisao_remessa", "etl_date"))

SUPPLIER_LEAD_TIME = f"""WITH latest AS (
  SELECT DISTINCT ON (cod_documento_compras, cod_item_documento_compras, cod_divisao_remessa)
    cod_fornecedor, dt_data_pedido, dt_data_remessa
  FROM {_SCH} s
  ORDER BY cod_documento_compras, cod_item_documento_compras, cod_divisao_remessa, etl_date DESC NULLS LAST,
    {", ".join(f"{c} DESC NULLS LAST" for c in _LEAD_COLUMNS.split(", "))}, dt_data_pedido DESC NULLS LAST)
SELECT cod_fornecedor, COUNT(*) AS n_linhas,
  CAST(AVG(dt_data_remessa - dt_data_pedido) AS DOUBLE) AS nr_prazo_medio,
  CAST(MIN(dt_data_remessa - dt_data_pedido) AS INTEGER) AS nr_prazo_minimo,
  CAST(MAX(dt_data_remessa - dt_data_pedido) AS INTEGER) AS nr_prazo_maximo
FROM latest WHERE dt_data_remessa IS NOT NULL AND dt_data_pedido IS NOT NULL GROUP BY cod_fornecedor"""

# Versions ordered by extraction time; each compared with the previous one by a self-join on the
# greatest earlier extraction of the same line.
SUPPLIER_PROMISE_CHANGES = f"""WITH v AS (
  SELECT cod_documento_compras AS d, cod_item_documento_compras AS i, cod_divisao_remessa AS l, etl_date AS t,
    arg_max(cod_fornecedor, (cod_fornecedor IS NOT NULL, cod_fornecedor, dt_data_remessa IS NOT NULL, dt_data_remessa)) AS f,
    arg_max(dt_data_remessa, (cod_fornecedor IS NOT NULL, cod_fornecedor, dt_data_remessa IS NOT NULL, dt_data_remessa)) AS r
  FROM {_SCH} s WHERE etl_date IS NOT NULL GROUP BY ALL),
p AS (SELECT a.d, a.i, a.l, a.t, a.f, a.r, (SELECT MAX(b.t) FROM v b WHERE b.d = a.d AND b.i = a.i AND b.l = a.l
    AND b.t < a.t) AS pt FROM v a),
c AS (SELECT p.f, p.pt, p.r - prev.r AS shift,
    (SELECT COUNT(*) FROM v b WHERE b.d = p.d AND b.i = p.i AND b.l = p.l AND b.t < p.t) AS earlier
  FROM p LEFT JOIN v prev ON prev.d = p.d AND prev.i = p.i AND prev.l = p.l AND prev.t = p.pt)
SELECT f AS cod_fornecedor,
  COUNT(*) FILTER (WHERE earlier = 1) AS n_linhas_versionadas,
  COUNT(*) FILTER (WHERE earlier >= 1) AS n_comparacoes,
  COUNT(*) FILTER (WHERE shift IS NOT NULL AND shift <> 0) AS n_mudancas,
  COUNT(*) FILTER (WHERE shift > 0) AS n_adiamentos,
  COUNT(*) FILTER (WHERE shift < 0) AS n_antecipacoes,
  CAST(AVG(abs(shift)) FILTER (WHERE shift IS NOT NULL AND shift <> 0) AS DOUBLE) AS nr_deslocamento_medio
FROM c GROUP BY f HAVING COUNT(*) FILTER (WHERE earlier >= 1) > 0"""
