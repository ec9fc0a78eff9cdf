"""Reference SQL (DuckDB, over raw extracts) for stock, quality and adjustment reports."""

from millrun.plans.availability_sql import MATERIAL_AVAILABILITY
from millrun.plans.typed_sql import typed_sql

_S = f"({typed_sql('stock_positions')})"
_B = f"({typed_sql('quality_blocks')})"
_A = f"({typed_sql('stock_adjustments')})"

STOCK_VALUE_BY_PLANT_CLASS = f"""SELECT cod_centro, ds_classe_estoque, COUNT(*) AS n_posicoes,
  SUM(nr_qtd_estoque) AS nr_qtd_estoque, SUM(vl_valor_final) AS vl_valor_final
FROM {_S} s GROUP BY cod_centro, ds_classe_estoque"""

SLOW_MOVING_STOCK = f"""SELECT cod_material, cod_centro, SUM(nr_qtd_estoque) AS nr_qtd_estoque,
  SUM(vl_valor_final) AS vl_valor_final, SUM(vl_valor_provisao) AS vl_valor_provisao,
  MAX(nr_dias_sem_consumo) AS nr_dias_max
FROM {_S} s WHERE nr_dias_sem_consumo > 180 GROUP BY cod_material, cod_centro"""

BLOCKED_STOCK_SHARE = f"""SELECT cod_material, cod_centro,
  CAST(COALESCE(SUM(nr_qtd_estoque) FILTER (WHERE ds_classe_estoque LIKE '%Livre%'), 0) AS DECIMAL(38,3)) AS nr_livre,
  CAST(COALESCE(SUM(nr_qtd_estoque) FILTER (WHERE ds_classe_estoque = 'Bloqueado'), 0) AS DECIMAL(38,3)) AS nr_bloqueado,
  CAST(COALESCE(SUM(nr_qtd_estoque) FILTER (WHERE ds_classe_estoque = 'Controle de Qualidade'), 0) AS DECIMAL(38,3)) AS nr_qualidade,
  CAST(COALESCE(SUM(nr_qtd_estoque), 0) AS DECIMAL(38,3)) AS nr_total
FROM {_S} s GROUP BY cod_material, cod_centro"""

OPEN_QUALITY_BLOCKS = f"""WITH i AS (SELECT DISTINCT ON (cod_documento_material, cod_item_documento_material) * FROM {_B} b)
SELECT * FROM (SELECT cod_material, cod_centro, SUM(nr_quantidade) AS nr_bloqueado_liquido,
  MIN(CASE WHEN nr_quantidade > 0 THEN dt_lancamento END) AS dt_primeiro_bloqueio,
  COUNT(DISTINCT cod_documento_material) AS n_documentos
FROM i GROUP BY cod_material, cod_centro) x WHERE nr_bloqueado_liquido > 0"""

QUALITY_BLOCKS_BY_USER = f"""WITH i AS (SELECT DISTINCT ON (cod_documento_material, cod_item_documento_material) * FROM {_B} b)
SELECT upper(trim(nm_usuario)) AS nm_usuario,
  COUNT(*) FILTER (WHERE cod_tipo_movimento = '344') AS n_bloqueios,
  COUNT(*) FILTER (WHERE cod_tipo_movimento = '343') AS n_liberacoes,
  SUM(nr_quantidade) AS nr_liquido
FROM i GROUP BY upper(trim(nm_usuario))"""

DAILY_ADJUSTMENT_TOTALS = f"""WITH i AS (SELECT DISTINCT ON (cod_documento_material, cod_item_documento_material,
    cod_ano_documento_material) * FROM {_A} a)
SELECT cod_centro, dt_lancamento, ds_ajuste, COUNT(*) AS n_itens, SUM(nr_quantidade) AS nr_quantidade,
  SUM(vl_montante_moeda_interna) AS vl_montante_moeda_interna
FROM i GROUP BY cod_centro, dt_lancamento, ds_ajuste"""

OUTLIER_ADJUSTMENTS = f"""WITH i AS (SELECT DISTINCT ON (cod_documento_material, cod_item_documento_material,
    cod_ano_documento_material) * FROM {_A} a WHERE nr_quantidade IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY cod_material, cod_centro ORDER BY nr_quantidade) AS k,
    COUNT(*) OVER (PARTITION BY cod_material, cod_centro) AS n FROM i),
m AS (SELECT cod_material, cod_centro, SUM(nr_quantidade) AS m2 FROM r
    WHERE k = (n + 1) // 2 OR k = n // 2 + 1 GROUP BY ALL),
m_fix AS (SELECT m.cod_material, m.cod_centro,
    CASE WHEN (SELECT MAX(n) FROM r WHERE r.cod_material = m.cod_material AND r.cod_centro = m.cod_centro) % 2 = 1
         THEN m.m2 * 2 ELSE m.m2 END AS m2 FROM m),
dv AS (SELECT i.*, abs(i.nr_quantidade * 2 - m_fix.m2) AS dev2 FROM i JOIN m_fix USING (cod_material, cod_centro)),
rd AS (SELECT *, row_number() OVER (PARTITION BY cod_material, cod_centro ORDER BY dev2) AS k,
    COUNT(*) OVER (PARTITION BY cod_material, cod_centro) AS n FROM dv),
d AS (SELECT cod_material, cod_centro, CASE WHEN MAX(n) % 2 = 1 THEN SUM(dev2) * 2 ELSE SUM(dev2) END AS d4 FROM rd
    WHERE k = (n + 1) // 2 OR k = n // 2 + 1 GROUP BY ALL)
SELECT dv.cod_documento_material, dv.cod_item_documento_material, dv.cod_ano_documento_material, dv.cod_material,
  dv.cod_centro, dv.nr_quantidade, CAST(dv.dev2 AS DOUBLE) * 2.0 / (1.4826 * CAST(d.d4 AS DOUBLE)) AS nr_escore
FROM dv JOIN d USING (cod_material, cod_centro)
WHERE d.d4 > 0 AND CAST(dv.dev2 AS DOUBLE) * 2.0 / (1.4826 * CAST(d.d4 AS DOUBLE)) > 3.5"""

BLOCKED_QUANTITY_ON_NEED_DATES = f"""WITH i AS (SELECT DISTINCT ON (cod_documento_material, cod_item_documento_material) * FROM {_B} b
    WHERE dt_lancamento IS NOT NULL),
a AS (SELECT m.*, CAST(GREATEST(COALESCE((SELECT SUM(nr_quantidade) FROM i WHERE i.cod_material = m.cod_material
      AND i.cod_centro = m.cod_centro AND i.dt_lancamento <= m.dt_necessidade), 0), 0) AS DECIMAL(38,3)) AS q
  FROM ({MATERIAL_AVAILABILITY}) m WHERE dt_necessidade IS NOT NULL)
SELECT cod_material, cod_centro, dt_necessidade, ds_disponibilidade, q AS nr_bloqueado,
  COALESCE(ds_disponibilidade = 'NOK' AND q > 0 AND COALESCE(nr_estoque, 0) + q >= nr_demanda_acumulada, false)
    AS bool_resolve_com_liberacao
FROM a"""
