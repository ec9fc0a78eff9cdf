"""Running totals per key.

Spark's default frame for an ordered window is ``RANGE BETWEEN UNBOUNDED
PRECEDING AND CURRENT ROW``: rows that tie on every ordering column share one
total, and NULLs sort first.

A window sends all rows of a key to one task.  :func:`running_total` does just
that and is meant for inputs with a bounded number of rows per key, such as
demand already summed per need date.  :func:`stepped_total` is for rows ordered
by a day first: it shuffles them by key and day, so a key that holds a large
share of all rows is spread over its days, and cuts a day that is too large
itself.  Where the first ordering column has many values per key, use
:func:`millrun.operators.prefix.prefix_totals`.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrun.operators.joins import join_null_safe
from millrun.operators.prefix import prefix_totals
from millrun.sources.store import stored

#: A step with fewer rows than this is never cut.
SMALL_STEP = 10_000


def _asc(cols):
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def large_keys(df: DataFrame, keys) -> DataFrame:
    """The ``keys`` that have more rows than one task's even share.

    There are fewer of them than tasks, so they can be broadcast.  The rows of
    each key are counted when this is called, and the counts are stored.
    """
    sizes = stored(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "sizes")
    rows = sizes.agg(F.sum("_n")).first()[0] or 0
    share = max(SMALL_STEP, rows // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return sizes.where(F.col("_n") > share).select(*keys)


def running_total(df: DataFrame, keys, order, value: str, out: str, dtype=None) -> DataFrame:
    """``out`` = sum of ``value`` over rows of the same ``keys`` sorting at or before this row."""
    w = Window.partitionBy(*keys).orderBy(*_asc(order))
    total = F.sum(value).over(w)
    return df.withColumn(out, total.cast(dtype) if dtype is not None else total)


def stepped_total(df: DataFrame, keys, order, value: str, out: str, strict: bool = False, dtype=None,
                  facts: DataFrame | None = None, few_per_key: bool = False) -> DataFrame:
    """Every row of ``df`` with ``out``, the running total of ``value`` per ``keys`` in ``order``.

    With ``strict`` only rows sorting before the row count, and a row with none
    gets 0.  ``facts`` (at most one row per key) adds its other columns to the
    rows of the key, as a left join would.

    The first column of ``order`` cuts a key into steps.  The total of all
    earlier steps, and the facts, enter each step as one opening row, so the
    rows themselves are shuffled once and never joined.  Steps with more rows
    than an even share of all tasks' (undated demand, a busy day) are totalled
    in pieces instead; there are fewer of them than tasks.  A job that totals
    and counts the rows of each step runs when this is called, and stores them.

    With ``few_per_key``, for keys such as document items, only the rows of
    each key are counted first.  If none has more than one task's even share,
    keys are totalled whole, and no steps are made.
    """
    keys, (step, *rest) = list(keys), order
    names = [c for c in facts.columns if c not in keys] if facts is not None else []
    if few_per_key and large_keys(df, keys).isEmpty():
        known = facts.dropna(subset=keys) if facts is not None else None  # a missing key has no facts
        return _opened(df, known, keys, order, value, out, strict, dtype, names)
    earlier = Window.partitionBy(*keys).orderBy(*_asc([step])).rowsBetween(Window.unboundedPreceding, -1)
    steps = stored(df.groupBy(*keys, step).agg(F.sum(value).alias("_v"), F.count(F.lit(1)).alias("_n")), "steps")
    opening = steps.select(
        *keys, step, F.sum("_v").over(earlier).alias("_v"), "_n")
    if facts is not None:
        opening = opening.join(facts, keys, "left")
    found = steps.agg(F.sum("_n").alias("rows"), F.max("_n").alias("most")).first()
    share = max(SMALL_STEP, (found.rows or 0) // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if not rest or (found.most or 0) <= share:
        return _opened(df, opening.drop("_n"), [*keys, step], rest, value, out, strict, dtype, names)
    large = F.broadcast(opening.where(F.col("_n") > share).drop("_n"))
    cut = _cut(join_null_safe(df, large.withColumnRenamed("_v", "_before"), [*keys, step]), keys, order, value, out, strict,
               dtype)
    others = df.join(large.select(*[F.col(c).alias(f"_l_{c}") for c in [*keys, step]]),
                     reduce(and_, [F.col(c).eqNullSafe(F.col(f"_l_{c}")) for c in [*keys, step]]), "left_anti")
    return _opened(others, opening.where(F.col("_n") <= share).drop("_n"), [*keys, step], rest, value, out, strict, dtype,
                   names).unionByName(cut.select(*df.columns, out, *names))


def _cut(rows, keys, order, value, out, strict, dtype) -> DataFrame:
    """Totals of rows whose steps' opening totals are in ``_before``, each step cut into pieces."""
    within = join_null_safe(rows, prefix_totals(rows, keys + order[:1], order[1:], value, "_within", strict), keys + order)
    known = F.coalesce("_within", "_before")
    total = F.when(known.isNotNull(), F.coalesce("_within", F.lit(0)) + F.coalesce("_before", F.lit(0)))
    return within.select(*rows.columns, (total.cast(dtype) if dtype is not None else total).alias(out))


def _opened(df, opening, within, order, value, out, strict, dtype, names) -> DataFrame:
    """Totals of the rows that agree in ``within``, which start with their opening row if there is one."""
    rows = df.select("*", F.col(value).alias("_v"), F.lit(1).alias("_row"))
    if opening is not None:
        rows = rows.unionByName(opening.withColumn("_row", F.lit(0)), allowMissingColumns=True)
    upto = Window.partitionBy(*within).orderBy("_row", *_asc(order))
    total = F.sum("_v").over(upto)
    if strict:
        tied = F.sum("_v").over(Window.partitionBy(*within, "_row", *order))
        total = F.coalesce(total, F.lit(0)) - F.coalesce(tied, F.lit(0))
    return rows.select(
        *df.columns, (total.cast(dtype) if dtype is not None else total).alias(out),
        *[F.max(c).over(upto).alias(c) for c in names], "_row",
    ).where("_row = 1").drop("_row")
