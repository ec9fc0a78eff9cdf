"""Reference SQL (DuckDB, over raw extracts) for the row counts the refresh jobs report."""

from millrun.plans import delivery_sql, availability_sql, production_sql, shortages_sql
from millrun.sources import specs

REFRESH_CLEAN_LAYER = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in specs.EXTRACTS
)

COPY_DIMENSIONS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, "
    f"CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS column_count "
    f"FROM {t}"
    for t in specs.DIMENSIONS
)

REFRESH_ANALYSES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql}) x"
    for name, sql in (
        ("delivery_coverage", delivery_sql.DELIVERY_COVERAGE),
        ("pending_operation", production_sql.PENDING_OPERATION),
        ("material_availability", availability_sql.MATERIAL_AVAILABILITY),
        ("shortage_causes", shortages_sql.SHORTAGE_CAUSES),
    )
)

ARCHIVED_ANALYSES = f"""SELECT CAST(d AS DATE) AS dt_referencia, table_name, row_count
FROM ({REFRESH_ANALYSES}) a, range(DATE '2024-08-06', DATE '2024-08-09', INTERVAL 1 DAY) t(d)
WHERE table_name <> 'shortage_causes'
UNION ALL
SELECT dt_referencia, 'shortage_causes', COUNT(*) FROM ({shortages_sql.SHORTAGE_CAUSES_HISTORY}) h
WHERE dt_referencia >= DATE '2024-08-06' GROUP BY dt_referencia"""
