"""Reference SQL (DuckDB, over raw extracts) for the shortage-cause analyses."""

from millrun.plans.availability_sql import MATERIAL_AVAILABILITY
from millrun.plans.delivery_sql import LATEST_SCHEDULE_LINES
from millrun.plans.typed_sql import AS_OF, typed_sql

_ADJ = f"({typed_sql('stock_adjustments')})"
_BLK = f"({typed_sql('quality_blocks')})"
_HDR = f"({typed_sql('order_headers')})"
_SCH = f"({typed_sql('schedule_lines')})"

RECENT_WRITE_DOWNS = f"""SELECT cod_material, cod_centro, CAST(-SUM(nr_quantidade) AS DECIMAL(38,3)) AS nr_quantidade
FROM {_ADJ} a WHERE ds_ajuste = 'Negativo' AND dt_lancamento BETWEEN {AS_OF} - INTERVAL 14 DAY AND {AS_OF}
GROUP BY cod_material, cod_centro"""

RECENT_NET_BLOCKS = f"""SELECT * FROM (SELECT cod_material, cod_centro, SUM(nr_quantidade) AS nr_quantidade
FROM {_BLK} b WHERE dt_lancamento BETWEEN {AS_OF} - INTERVAL 14 DAY AND {AS_OF}
GROUP BY cod_material, cod_centro) x WHERE nr_quantidade > 0"""

LATE_PRODUCTION = f"""SELECT cod_material, cod_centro, SUM(nr_quantidade_teorica) AS nr_quantidade
FROM {_HDR} h WHERE ds_status_finalizacao_ordem = 'Atraso' GROUP BY cod_material, cod_centro"""

LATE_SUPPLY = f"""SELECT cod_material, cod_centro, SUM(nr_saldo_divisao) AS nr_quantidade
FROM {_SCH} s WHERE ds_status_remessa = 'Atraso' GROUP BY cod_material, cod_centro"""

def _shortage_causes(late_supply: str) -> str:
    return f"""WITH k AS (SELECT DISTINCT cod_material, cod_centro FROM ({MATERIAL_AVAILABILITY}) a
    WHERE ds_disponibilidade = 'NOK' AND dt_necessidade <= {AS_OF}),
w AS ({RECENT_WRITE_DOWNS}), b AS ({RECENT_NET_BLOCKS}), p AS ({LATE_PRODUCTION}), s AS ({late_supply}),
m AS (SELECT k.cod_material, k.cod_centro,
    CAST(COALESCE(w.nr_quantidade, 0) AS DECIMAL(38,3)) AS nr_ajustes,
    CAST(COALESCE(b.nr_quantidade, 0) AS DECIMAL(38,3)) AS nr_bloqueios,
    CAST(COALESCE(p.nr_quantidade, 0) AS DECIMAL(38,3)) AS nr_atraso_producao,
    CAST(COALESCE(s.nr_quantidade, 0) AS DECIMAL(38,3)) AS nr_atraso_fornecedor
  FROM k
  LEFT JOIN w ON k.cod_material = w.cod_material AND k.cod_centro = w.cod_centro
  LEFT JOIN b ON k.cod_material = b.cod_material AND k.cod_centro = b.cod_centro
  LEFT JOIN p ON k.cod_material = p.cod_material AND k.cod_centro = p.cod_centro
  LEFT JOIN s ON k.cod_material = s.cod_material AND k.cod_centro = s.cod_centro)
SELECT *, CAST(nr_ajustes + nr_bloqueios + nr_atraso_producao + nr_atraso_fornecedor AS DECIMAL(38,3))
  AS nr_total_disturbios FROM m"""



SHORTAGE_CAUSES = _shortage_causes(LATE_SUPPLY)

# Late supply counted once per schedule line: its latest extracted version.
LATE_SUPPLY_LATEST_VERSIONS = f"""SELECT cod_material, cod_centro, SUM(nr_saldo_divisao) AS nr_quantidade
FROM ({LATEST_SCHEDULE_LINES}) l WHERE ds_status_remessa = 'Atraso' GROUP BY cod_material, cod_centro"""

SHORTAGE_CAUSES_LATEST_SUPPLY = _shortage_causes(LATE_SUPPLY_LATEST_VERSIONS)

SHORTAGE_CAUSES_HISTORY = f"""WITH dates AS (SELECT CAST(d AS DATE) AS r FROM range(DATE '2024-07-25', DATE '2024-08-09', INTERVAL 1 DAY) t(d)),
av AS (SELECT * FROM ({MATERIAL_AVAILABILITY}) a WHERE ds_disponibilidade = 'NOK' AND dt_necessidade IS NOT NULL),
k AS (SELECT DISTINCT dates.r, av.cod_material, av.cod_centro FROM dates JOIN av ON av.dt_necessidade <= dates.r),
adj AS (SELECT * FROM {_ADJ} x WHERE ds_ajuste = 'Negativo'),
w AS (SELECT dates.r, cod_material, cod_centro, -SUM(nr_quantidade) AS q FROM dates JOIN adj
      ON adj.dt_lancamento BETWEEN dates.r - INTERVAL 14 DAY AND dates.r GROUP BY ALL),
b AS (SELECT * FROM (SELECT dates.r, cod_material, cod_centro, SUM(nr_quantidade) AS q FROM dates JOIN {_BLK} blk
      ON blk.dt_lancamento BETWEEN dates.r - INTERVAL 14 DAY AND dates.r GROUP BY ALL) y WHERE q > 0),
p AS (SELECT dates.r, cod_material, cod_centro, SUM(nr_quantidade_teorica) AS q FROM dates JOIN {_HDR} h
      ON h.dt_data_fim_programado_ordem < dates.r GROUP BY ALL),
s AS (SELECT dates.r, cod_material, cod_centro, SUM(nr_saldo_divisao) AS q FROM dates JOIN {_SCH} sc
      ON sc.dt_data_remessa < dates.r GROUP BY ALL),
m AS (SELECT k.r AS dt_referencia, k.cod_material, k.cod_centro,
    CAST(COALESCE(w.q, 0) AS DECIMAL(38,3)) AS nr_ajustes,
    CAST(COALESCE(b.q, 0) AS DECIMAL(38,3)) AS nr_bloqueios,
    CAST(COALESCE(p.q, 0) AS DECIMAL(38,3)) AS nr_atraso_producao,
    CAST(COALESCE(s.q, 0) AS DECIMAL(38,3)) AS nr_atraso_fornecedor
  FROM k
  LEFT JOIN w ON k.r = w.r AND k.cod_material = w.cod_material AND k.cod_centro = w.cod_centro
  LEFT JOIN b ON k.r = b.r AND k.cod_material = b.cod_material AND k.cod_centro = b.cod_centro
  LEFT JOIN p ON k.r = p.r AND k.cod_material = p.cod_material AND k.cod_centro = p.cod_centro
  LEFT JOIN s ON k.r = s.r AND k.cod_material = s.cod_material AND k.cod_centro = s.cod_centro)
SELECT *, CAST(nr_ajustes + nr_bloqueios + nr_atraso_producao + nr_atraso_fornecedor AS DECIMAL(38,3))
  AS nr_total_disturbios FROM m"""
