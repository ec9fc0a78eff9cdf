"""Specification-driven typing of a raw table in one projection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun.functions.parsing import parse


def typed(raw: DataFrame, spec, labels=None, extra=()) -> DataFrame:
    """Select ``spec`` columns from ``raw``, each parsed by its kind.

    ``labels`` maps the names of derived (``label``) columns to Column
    expressions over the raw columns.  The result has exactly the spec's
    columns, in order, followed by the ``extra`` columns passed through;
    row count is unchanged (nothing is filtered).
    """
    labels = labels or {}
    cols = []
    for c in spec:
        if c.kind == "label":
            cols.append(labels[c.name].alias(c.name))
        else:
            cols.append(parse(F.col(c.raw), c.kind).alias(c.name))
    return raw.select(*cols, *extra)
