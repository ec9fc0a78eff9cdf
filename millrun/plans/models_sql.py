"""Reference SQL (DuckDB, over raw extracts) for the exact models and profiles."""

from millrun.plans.typed_sql import typed_sql

OPERATION_DURATION_MODEL = f"""WITH r AS (
  SELECT cod_centro_trabalho, CAST(vl_standard1 * 1000 AS DECIMAL(20,0)) AS x,
    CAST(dt_data_fim_real_operacao - CAST(dt_inicio_real_operacao AS DATE) AS DECIMAL(20,0)) AS y
  FROM ({typed_sql('order_operations')}) o
  WHERE cod_unidade_medida_valor_standard_01 = 'H' AND vl_standard1 IS NOT NULL
    AND dt_data_fim_real_operacao IS NOT NULL AND dt_inicio_real_operacao IS NOT NULL),
s AS (SELECT cod_centro_trabalho, COUNT(*) AS n, CAST(SUM(x) AS HUGEINT) AS sx, CAST(SUM(y) AS HUGEINT) AS sy,
    CAST(SUM(x * x) AS HUGEINT) AS sxx, CAST(SUM(x * y) AS HUGEINT) AS sxy, CAST(SUM(y * y) AS HUGEINT) AS syy
  FROM r GROUP BY cod_centro_trabalho),
c AS (SELECT cod_centro_trabalho, n, n * sxy - sx * sy AS cov, n * sxx - sx * sx AS varx,
    n * syy - sy * sy AS vary, sy * sxx - sx * sxy AS icpt FROM s)
SELECT cod_centro_trabalho, n AS n_linhas,
  CAST(cov * 1000 AS DOUBLE) / CAST(varx AS DOUBLE) AS nr_inclinacao,
  CAST(icpt AS DOUBLE) / CAST(varx AS DOUBLE) AS nr_intercepto,
  CASE WHEN vary > 0 THEN (CAST(cov AS DOUBLE) * CAST(cov AS DOUBLE)) / (CAST(varx AS DOUBLE) * CAST(vary AS DOUBLE))
  END AS nr_r2
FROM c WHERE n >= 3 AND varx > 0"""

HEAVY_DEMAND_MATERIALS = """SELECT cod_material, COUNT(*) AS n_linhas FROM order_components
WHERE cod_material IS NOT NULL GROUP BY cod_material
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM order_components)"""
