"""Which disturbances explain today's shortages?

Four measures per (material, plant), each a partial aggregation keyed the same
way, are left-joined to the short pairs.  All inputs are typed tables; the
look-back and lateness are relative to the as-of date.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun import config
from millrun.plans.availability import due_shortages

KEY = ["cod_material", "cod_centro"]
MEASURES = ["nr_ajustes", "nr_bloqueios", "nr_atraso_producao", "nr_atraso_fornecedor"]


def _in_lookback(c: str, as_of: _dt.date, days: int):
    return F.col(c).between(F.lit(as_of - _dt.timedelta(days=days)), F.lit(as_of))


def recent_write_downs(adjustments: DataFrame, as_of: _dt.date = config.AS_OF,
                       days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Minus the sum of 'Negativo' adjustments posted in [as_of - days, as_of] per pair."""
    rows = adjustments.where((F.col("ds_ajuste") == config.WRITE_DOWN) & _in_lookback("dt_lancamento", as_of, days))
    return rows.groupBy(*KEY).agg((-F.sum("nr_quantidade")).cast(config.TOTAL).alias("nr_quantidade"))


def recent_net_blocks(blocks: DataFrame, as_of: _dt.date = config.AS_OF,
                      days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Blocks net of releases posted in [as_of - days, as_of], only where positive."""
    rows = blocks.where(_in_lookback("dt_lancamento", as_of, days))
    net = rows.groupBy(*KEY).agg(F.sum("nr_quantidade").cast(config.TOTAL).alias("nr_quantidade"))
    return net.where(F.col("nr_quantidade") > 0)


def late_production(headers: DataFrame) -> DataFrame:
    """Planned quantity of late orders per produced (material, plant); all header rows count."""
    rows = headers.where(F.col("ds_status_finalizacao_ordem") == config.LATE)
    return rows.groupBy(*KEY).agg(F.sum("nr_quantidade_teorica").cast(config.TOTAL).alias("nr_quantidade"))


def late_supply(schedule: DataFrame) -> DataFrame:
    """Open balance of late schedule rows per (material, plant), every version counted."""
    rows = schedule.where(F.col("ds_status_remessa") == config.LATE)
    return rows.groupBy(*KEY).agg(F.sum("nr_saldo_divisao").cast(config.TOTAL).alias("nr_quantidade"))


def _attach(short: DataFrame, measure: DataFrame, name: str) -> DataFrame:
    return short.join(measure.withColumnRenamed("nr_quantidade", name), on=KEY, how="left")


def shortage_causes(availability: DataFrame, adjustments: DataFrame, blocks: DataFrame, headers: DataFrame,
                    schedule: DataFrame, as_of: _dt.date = config.AS_OF,
                    days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Per due shortage pair: write-downs, net blocks, late production, late supply and their total.

    ``headers`` and ``schedule`` must carry due labels relative to ``as_of``.
    Missing measures are 0; a non-positive net block counts as 0.
    """
    short = due_shortages(availability, as_of)
    out = _attach(short, recent_write_downs(adjustments, as_of, days), "nr_ajustes")
    out = _attach(out, recent_net_blocks(blocks, as_of, days), "nr_bloqueios")
    out = _attach(out, late_production(headers), "nr_atraso_producao")
    out = _attach(out, late_supply(schedule), "nr_atraso_fornecedor")
    zero = F.lit(0).cast(config.TOTAL)
    filled = [F.coalesce(F.col(m), zero).cast(config.TOTAL).alias(m) for m in MEASURES]
    out = out.select(*KEY, *filled)
    total = sum((F.col(m) for m in MEASURES[1:]), F.col(MEASURES[0]))
    return out.withColumn("nr_total_disturbios", total.cast(config.TOTAL))


def shortage_causes_history(availability: DataFrame, adjustments: DataFrame, blocks: DataFrame,
                            headers: DataFrame, schedule: DataFrame, first: _dt.date, last: _dt.date,
                            days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Shortage causes recomputed for every as-of date D in [first, last], one pass per measure.

    Instead of one job per date, rows are summed per (material, plant, day)
    first.  Each of these sums is then paired with only the as-of dates it
    counts for: its look-back window, or the dates after the due date.
    ``headers`` and ``schedule`` are typed tables; lateness is re-labelled per D.
    """
    if last < first:
        raise ValueError("last as-of date precedes the first")
    key = ["dt_referencia", *KEY]

    def dates(start, end):
        return F.explode(F.sequence(start, end)).alias("dt_referencia")

    def per_date(rows, day, qty, start, end):
        daily = rows.groupBy(*KEY, day).agg(F.sum(qty).alias("_daily"))
        return daily.select(*KEY, "_daily", dates(start, end)).groupBy(*key).agg(F.sum("_daily").alias("_sum"))

    short_rows = availability.where(
        (F.col("ds_disponibilidade") == config.NOT_COVERED) & F.col("dt_necessidade").isNotNull()
        & (F.col("dt_necessidade") <= F.lit(last))
    )
    # A pair is short as of D when its earliest dated 'NOK' need is on or before D.
    short = (
        short_rows.groupBy(*KEY)
        .agg(F.min("dt_necessidade").alias("_first_short"))
        .select(dates(F.greatest("_first_short", F.lit(first)), F.lit(last)), *KEY)
    )

    posted = F.col("dt_lancamento")
    recent = posted.between(F.lit(first - _dt.timedelta(days=days)), F.lit(last))
    window = F.greatest(posted, F.lit(first)), F.least(F.date_add(posted, days), F.lit(last))
    wd = per_date(adjustments.where((F.col("ds_ajuste") == config.WRITE_DOWN) & recent), "dt_lancamento",
                  "nr_quantidade", *window).select(*key, (-F.col("_sum")).cast(config.TOTAL).alias("nr_ajustes"))
    nb = per_date(blocks.where(recent), "dt_lancamento", "nr_quantidade", *window).where("_sum > 0").select(
        *key, F.col("_sum").cast(config.TOTAL).alias("nr_bloqueios"))

    def late_by_date(df, due, qty, name):
        # Rows due before the first date are late for every D: one aggregate per pair.
        base = (
            df.where(F.col(due) < F.lit(first)).groupBy(*KEY).agg(F.sum(qty).alias(f"_{name}_base"))
        )
        # Rows due inside the range are late only for later D.
        inside = df.where((F.col(due) >= F.lit(first)) & (F.col(due) < F.lit(last)))
        inc = per_date(inside, due, qty, F.date_add(due, 1), F.lit(last))
        return base, inc.withColumnRenamed("_sum", f"_{name}_inc")

    lp_base, lp_inc = late_by_date(headers, "dt_data_fim_programado_ordem", "nr_quantidade_teorica",
                                   "nr_atraso_producao")
    ls_base, ls_inc = late_by_date(schedule, "dt_data_remessa", "nr_saldo_divisao", "nr_atraso_fornecedor")
    out = short.join(wd, on=key, how="left").join(nb, on=key, how="left")
    out = out.join(lp_base, on=KEY, how="left").join(lp_inc, on=key, how="left")
    out = out.join(ls_base, on=KEY, how="left").join(ls_inc, on=key, how="left")
    zero = F.lit(0).cast(config.TOTAL)
    for m in ("nr_atraso_producao", "nr_atraso_fornecedor"):
        out = out.withColumn(m, F.coalesce(F.col(f"_{m}_base"), zero) + F.coalesce(F.col(f"_{m}_inc"), zero))
    filled = [F.coalesce(F.col(m), zero).cast(config.TOTAL).alias(m) for m in MEASURES]
    out = out.select(*key, *filled)
    total = sum((F.col(m) for m in MEASURES[1:]), F.col(MEASURES[0]))
    return out.withColumn("nr_total_disturbios", total.cast(config.TOTAL))
