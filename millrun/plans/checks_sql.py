"""Reference SQL (DuckDB, over raw extracts) for the data-quality reports."""

from millrun.plans.checks import ORPHAN_CHECKS
from millrun.plans.typed_sql import parse_sql
from millrun.sources import specs


def _failures(table: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{raw}' AS column_name, \"{raw}\" AS raw_value FROM {table} "
        f"WHERE \"{raw}\" IS NOT NULL AND ({parse_sql(raw, kind)}) IS NULL"
        for raw, kind in specs.checked_columns(table)
    ]
    return " UNION ALL ".join(parts)


PARSE_FAILURE_REPORT = (
    "SELECT table_name, column_name, raw_value, COUNT(*) AS n_rows FROM ("
    + " UNION ALL ".join(_failures(t) for t in specs.FACTS)
    + ") f GROUP BY table_name, column_name, raw_value"
)

DUPLICATE_ROW_REPORT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS n_rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}) d) AS n_distinct, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}) d) AS n_extra"
    for t in specs.FACTS
)

ORPHAN_KEY_REPORT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS n_linhas_orfas, "
    f"COUNT(DISTINCT \"{c}\") AS n_codigos_orfaos FROM {t} f "
    f"WHERE \"{c}\" IS NOT NULL AND \"{c}\" NOT IN (SELECT \"{mc}\" FROM {m} WHERE \"{mc}\" IS NOT NULL)"
    for t, c, m, mc in ORPHAN_CHECKS
)

VALIDATE_RAW_SCHEMAS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"EXISTS (SELECT 1 FROM information_schema.columns WHERE table_name = '{t}' AND column_name = '{c}') AS present"
    for t in specs.FACTS for c in specs.required_raw_columns(t)
)
