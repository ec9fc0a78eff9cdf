"""Quality blocks and inventory adjustments: open blocks, users, daily totals and outliers.

Block and adjustment extracts repeat an item as exact copies; every report
here counts each item once (see :func:`millrun.operators.dedupe.one_row_per_key`).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrun import config
from millrun.operators.dedupe import one_row_per_key
from millrun.operators.median import doubled_median

KEY = ["cod_material", "cod_centro"]
BLOCK_ITEM = ["cod_documento_material", "cod_item_documento_material"]
ADJUSTMENT_ITEM = ["cod_documento_material", "cod_item_documento_material", "cod_ano_documento_material"]


def open_quality_blocks(blocks: DataFrame) -> DataFrame:
    """Pairs still net-blocked over all time, with the first block date and the documents involved."""
    items = one_row_per_key(blocks, BLOCK_ITEM)
    q = F.col("nr_quantidade")
    return (
        items.groupBy(*KEY)
        .agg(
            F.sum(q).cast(config.TOTAL).alias("nr_bloqueado_liquido"),
            F.min(F.when(q > 0, F.col("dt_lancamento"))).alias("dt_primeiro_bloqueio"),
            F.countDistinct("cod_documento_material").alias("n_documentos"),
        )
        .where(F.col("nr_bloqueado_liquido") > 0)
    )


def quality_blocks_by_user(blocks: DataFrame) -> DataFrame:
    """Blocks, releases and net quantity per user (names trimmed and compared in upper case)."""
    items = one_row_per_key(blocks, BLOCK_ITEM)
    mv = F.col("cod_tipo_movimento")
    return items.groupBy(F.upper(F.trim(F.col("nm_usuario"))).alias("nm_usuario")).agg(
        F.count(F.when(mv == config.BLOCK_MOVEMENT, F.lit(1))).alias("n_bloqueios"),
        F.count(F.when(mv == config.RELEASE_MOVEMENT, F.lit(1))).alias("n_liberacoes"),
        F.sum("nr_quantidade").cast(config.TOTAL).alias("nr_liquido"),
    )


def daily_adjustment_totals(adjustments: DataFrame) -> DataFrame:
    """Items, quantity and value per plant, posting day and direction label (as written)."""
    items = one_row_per_key(adjustments, ADJUSTMENT_ITEM)
    return items.groupBy("cod_centro", "dt_lancamento", "ds_ajuste").agg(
        F.count(F.lit(1)).alias("n_itens"),
        F.sum("nr_quantidade").cast(config.TOTAL).alias("nr_quantidade"),
        F.sum("vl_montante_moeda_interna").cast(config.TOTAL).alias("vl_montante_moeda_interna"),
    )


def outlier_adjustments(adjustments: DataFrame, threshold: float = 3.5, scale: float = 1.4826) -> DataFrame:
    """Items whose quantity is far from their (material, plant) median, by the robust z-score.

    score = |q - m| / (scale * d), with m the median and d the median absolute
    deviation of the group; groups with d = 0 give no rows.  Medians are kept
    doubled (exact decimals) until the final division.
    """
    items = one_row_per_key(adjustments, ADJUSTMENT_ITEM).where(F.col("nr_quantidade").isNotNull())
    m2 = doubled_median(items, KEY, "nr_quantidade", "_m2")
    dev = items.join(m2, on=KEY, how="inner").withColumn(
        "_dev2", F.abs(F.col("nr_quantidade") * 2 - F.col("_m2"))
    )
    d4 = doubled_median(dev, KEY, "_dev2", "_d4")
    score = (F.col("_dev2").cast("double") * 2.0) / (F.lit(scale) * F.col("_d4").cast("double"))
    return (
        dev.join(d4.where(F.col("_d4") > 0), on=KEY, how="inner")
        .withColumn("nr_escore", score)
        .where(F.col("nr_escore") > threshold)
        .select(*ADJUSTMENT_ITEM, *KEY, "nr_quantidade", "nr_escore")
    )


def blocked_quantity_on_need_dates(availability: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per dated need: the quantity blocked for quality on that day, and whether its release would end the shortage.

    Blocks less releases posted up to the day count, never less than 0; each
    document item counts once.  Both sides have at most one row per material,
    plant and day before they meet in one running total.
    """
    posted = (
        one_row_per_key(blocks.where("dt_lancamento is not null and cod_material is not null"),
                        BLOCK_ITEM, [*BLOCK_ITEM, *KEY, "dt_lancamento", "nr_quantidade"])
        .groupBy(*KEY, F.col("dt_lancamento").alias("dt_necessidade"))
        .agg(F.sum("nr_quantidade").cast(config.TOTAL).alias("_q"))
    )
    days = availability.where("dt_necessidade is not null").withColumn("_need", F.lit(True)).unionByName(
        posted, allowMissingColumns=True)
    upto = F.sum("_q").over(Window.partitionBy(*KEY).orderBy("dt_necessidade"))
    held = F.greatest(F.coalesce(upto, F.lit(0)), F.lit(0)).cast(config.TOTAL)
    solved = ((F.col("ds_disponibilidade") == config.NOT_COVERED) & (F.col("nr_bloqueado") > 0)
              & (F.coalesce("nr_estoque", F.lit(0)) + F.col("nr_bloqueado") >= F.col("nr_demanda_acumulada")))
    return days.withColumn("nr_bloqueado", held).where("_need").select(
        *KEY, "dt_necessidade", "ds_disponibilidade", "nr_bloqueado",
        F.coalesce(solved, F.lit(False)).alias("bool_resolve_com_liberacao"))
