"""Exact per-group medians without gathering a group's values in memory.

Values are first counted per (group, value) with map-side combining; a running
count over the sorted distinct values of each group
(:func:`~millrun.operators.prefix.prefix_totals`, range-partitioned so a group
with very many distinct values is split over several tasks) then locates the
middle positions.  No group's values are ever held in one aggregation buffer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun.operators.joins import join_null_safe
from millrun.operators.prefix import prefix_totals


def doubled_median(df: DataFrame, keys, value: str, out: str) -> DataFrame:
    """Per group of ``keys``: ``out`` = twice the median of non-NULL ``value`` (exact, same type family).

    Twice the median is the sum of the two middle values (the middle value
    twice for an odd count), which stays exact for decimals.
    """
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).withColumn("_one", F.lit(1))
    ranked = prefix_totals(counted, keys, [value], "_one", "_cum")
    n = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    lo_pos = F.floor((F.col("_n") + 1) / 2)
    hi_pos = F.floor(F.col("_n") / 2) + 1
    return (
        join_null_safe(ranked, n, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("_cum") >= lo_pos, F.col(value))).alias("_lo"),
            F.min(F.when(F.col("_cum") >= hi_pos, F.col(value))).alias("_hi"),
        )
        .select(*keys, (F.col("_lo") + F.col("_hi")).alias(out))
    )
