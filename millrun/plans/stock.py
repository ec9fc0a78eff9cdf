"""Stock position reports: value by class, slow movers and the free/blocked split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun import config

KEY = ["cod_material", "cod_centro"]


def stock_value_by_plant_class(stock: DataFrame) -> DataFrame:
    """Positions, quantity and final value per plant and stock class (class as written)."""
    return stock.groupBy("cod_centro", "ds_classe_estoque").agg(
        F.count(F.lit(1)).alias("n_posicoes"),
        F.sum("nr_qtd_estoque").cast(config.TOTAL).alias("nr_qtd_estoque"),
        F.sum("vl_valor_final").cast(config.TOTAL).alias("vl_valor_final"),
    )


def slow_moving_stock(stock: DataFrame, threshold_days: int = 180) -> DataFrame:
    """Stock idle for more than ``threshold_days`` per (material, plant), with value and provision."""
    idle = F.col("nr_dias_sem_consumo")
    return (
        stock.where(idle.isNotNull() & (idle > threshold_days))
        .groupBy(*KEY)
        .agg(
            F.sum("nr_qtd_estoque").cast(config.TOTAL).alias("nr_qtd_estoque"),
            F.sum("vl_valor_final").cast(config.TOTAL).alias("vl_valor_final"),
            F.sum("vl_valor_provisao").cast(config.TOTAL).alias("vl_valor_provisao"),
            F.max(idle).alias("nr_dias_max"),
        )
    )


def blocked_stock_share(stock: DataFrame) -> DataFrame:
    """Free, blocked, quality-inspection and total quantity per (material, plant); 0 when none."""
    cls, qty = F.col("ds_classe_estoque"), F.col("nr_qtd_estoque")
    zero = F.lit(0).cast(config.TOTAL)

    def total(cond, name):
        summed = F.sum(F.when(cond, qty)) if cond is not None else F.sum(qty)
        return F.coalesce(summed.cast(config.TOTAL), zero).alias(name)

    return stock.groupBy(*KEY).agg(
        total(cls.contains(config.FREE_STOCK_TOKEN), "nr_livre"),
        total(cls == config.BLOCKED_CLASS, "nr_bloqueado"),
        total(cls == config.QUALITY_CLASS, "nr_qualidade"),
        total(None, "nr_total"),
    )
