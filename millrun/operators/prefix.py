"""Running totals that stay balanced when one key holds a large share of the rows.

A window partitioned by a key sends every row of that key to one task, so a
material or document carrying a third of the data would be summed by a single
core.  :func:`prefix_totals` avoids that:

1. rows are combined per (key, ordering value) with map-side partial
   aggregation, so copies and ties collapse before any shuffle;
2. the combined rows are range-partitioned on (key, ordering), which cuts a
   hot key into several contiguous pieces of similar size;
3. each piece gets a local running total (a window over (piece, key));
4. the local results are checkpointed, which fixes the pieces and cuts the
   lineage, and a summary with one first-key and one last-key row per piece
   yields, per piece, the total of the same key in all earlier pieces;
5. that offset table has at most one row per range partition, a bound set by
   the partition count and not by the data, so it is broadcast to the pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrun.operators.joins import join_null_safe
from millrun.sources.store import checkpoint_root

PIECE = "_piece"


def _asc(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def prefix_totals(df: DataFrame, keys, order, value: str, out: str, strict: bool = False,
                  pieces: int | None = None, dtype=None) -> DataFrame:
    """One row per distinct (``keys``, ``order``) with ``out`` = a running total of ``value``.

    ``out`` sums ``value`` over the rows of the same ``keys`` whose ordering
    values sort at or before the row's own, NULL when all of those values are
    NULL, as a window sum would be.  With ``strict=True`` it sums the rows
    sorting strictly before, NULLs counting as 0, so a row with nothing
    before it gets 0.  Ordering is ascending with NULLs first; NULL keys form
    one group, as in a window.  ``pieces`` is the number of range partitions
    (default: the session's shuffle partition count).  The result is backed
    by a checkpoint, so this call runs one Spark job.
    """
    keys, order = list(keys), list(order)
    spark = df.sparkSession
    checkpoint_root(spark)
    n = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))

    combined = df.groupBy(*keys, *order).agg(F.sum(value).alias("_v"))
    ranged = combined.repartitionByRange(n, *_asc(keys + order)).withColumn(PIECE, F.spark_partition_id())
    local_w = Window.partitionBy(PIECE, *keys).orderBy(*_asc(order))
    local = ranged.withColumn("_loc", F.sum("_v").over(local_w)).checkpoint(eager=True)

    edges = local.groupBy(PIECE).agg(
        F.min(F.struct(*keys)).alias("_first"),
        F.max(F.struct(*keys, *order, "_loc")).alias("_last"),
    )
    firsts = edges.select(PIECE, *[F.col("_first")[k].alias(k) for k in keys],
                          F.lit(None).cast(local.schema["_loc"].dataType).alias("_t"), F.lit(0).alias("_kind"))
    lasts = edges.select(PIECE, *[F.col("_last")[k].alias(k) for k in keys],
                         F.col("_last._loc").alias("_t"), F.lit(1).alias("_kind"))
    # For the first key of piece p: the sum of that key's totals in the pieces before p.
    before = Window.partitionBy(*keys).orderBy(PIECE, "_kind").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    offsets = (
        firsts.unionByName(lasts)
        .withColumn("_off", F.sum("_t").over(before))
        .where(F.col("_kind") == 0)
        .select(PIECE, *keys, "_off")
    )
    joined = join_null_safe(local, F.broadcast(offsets), [PIECE, *keys], "left")
    # A sum over only NULLs is NULL; otherwise NULL parts count as nothing.
    loc, off = F.col("_loc"), F.col("_off")
    total = F.when(loc.isNull() & off.isNull(), F.lit(None)).otherwise(
        F.coalesce(loc, F.lit(0)) + F.coalesce(off, F.lit(0))
    )
    if strict:
        total = F.coalesce(total, F.lit(0)) - F.coalesce(F.col("_v"), F.lit(0))
    if dtype is not None:
        total = total.cast(dtype)
    return joined.select(*keys, *order, total.alias(out))


def next_known_in_task(df: DataFrame, keys, order, values) -> DataFrame:
    """:func:`next_known` by a plain window, for keys that have a bounded number of rows."""
    # Read backwards: a frame that ends at the current row is filled in one pass, one that starts there is not.
    ahead = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({v: F.last(v, ignorenulls=True).over(ahead) for v in values})


def next_known(df: DataFrame, keys, order, values, pieces: int | None = None) -> DataFrame:
    """``df`` with each NULL in the columns ``values`` filled from the next row of its ``keys`` that has one.

    Next is by ``order`` (NULLs first, no ties); what no later row has stays
    NULL.  Rows are cut into pieces as in :func:`prefix_totals`, so a hot key
    is filled by many tasks; what a piece lacks comes from a table with two
    rows per piece.  The result is backed by a checkpoint.
    """
    keys, order, values = list(keys), list(order), list(values)
    checkpoint_root(df.sparkSession)
    n = pieces or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces_of = df.repartitionByRange(n, *_asc(keys + order)).withColumn(PIECE, F.spark_partition_id())
    local = next_known_in_task(pieces_of, [PIECE, *keys], order, values).checkpoint(eager=True)
    edges = local.groupBy(PIECE).agg(
        F.min(F.struct(*keys, *order, F.struct(*values).alias("_v"))).alias("_first"),
        F.max(F.struct(*keys)).alias("_last"))
    ends = edges.select(PIECE, F.explode(F.array(
        F.struct(*[F.col("_first")[k].alias(k) for k in keys], F.col("_first._v").alias("_v"), F.lit(True).alias("_open")),
        F.struct(*[F.col("_last")[k].alias(k) for k in keys], F.lit(None).alias("_v"), F.lit(False).alias("_open")),
    )).alias("_e")).select(PIECE, "_e.*")
    later = Window.partitionBy(*keys).orderBy(F.desc(PIECE)).rangeBetween(Window.unboundedPreceding, -1)
    missing = ends.select(PIECE, *keys, "_open", *[
        F.last(F.col("_v")[v], ignorenulls=True).over(later).alias(f"_next_{v}") for v in values]).where("not _open")
    joined = join_null_safe(local, F.broadcast(missing.drop("_open")), [PIECE, *keys], "left")
    return joined.select(*[F.coalesce(c, f"_next_{c}").alias(c) if c in values else c for c in df.columns])
