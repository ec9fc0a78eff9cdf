"""Demand-line profiles: approximate distinct materials per plant and heavy-demand materials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_materials_by_plant(components: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per plant: HyperLogLog++ estimate of distinct materials (relative s.d. ``rsd``) and exact rows."""
    rows = components.where(F.col("cod_material").isNotNull())
    return rows.groupBy("cod_centro").agg(
        F.approx_count_distinct("cod_material", rsd).cast("bigint").alias("n_materiais"),
        F.count(F.lit(1)).alias("n_linhas"),
    )


def heavy_demand_materials(components: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Materials holding at least ``min_share`` of all component rows, with their exact row counts.

    Rows are counted per material with map-side combining (one partial row
    per material and task), so the hot materials this report looks for never
    gather in one task; the total is a single scalar.
    """
    total = components.count()
    per_material = (
        components.where(F.col("cod_material").isNotNull())
        .groupBy("cod_material")
        .agg(F.count(F.lit(1)).alias("n_linhas"))
    )
    return per_material.where(F.col("n_linhas") >= F.lit(min_share * total))
