"""When open routing steps can really be done, given the hours of their work centres.

A centre's hours are one long row, and each step takes its share of it.  Steps
queue by the day on which they can begin, then by their order's due date, so
where a step ends on that row follows from two running totals: the work queued
before it, and the hours that passed while the queue was empty.  No step is
placed one by one, and a centre with very many steps is spread over tasks.

When a step can begin depends on when the step before it ends, perhaps on
another centre.  Rounds of placing all steps and moving their beginnings go on
until nothing moves.  That happens, because a step always begins at least a
day after the one before it: each round settles at least one more day.
"""

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrun import config
from millrun.functions.parsing import day, integer, number
from millrun.operators.graph import reliable
from millrun.operators.running import stepped_total
from millrun.operators.steps import classify_steps

#: Stands for "after the last day with known hours" while steps are being placed.
NEVER = _dt.date(9999, 1, 1)
STEP = ["cod_ordem", "nr_operacao", "cod_centro_trabalho"]


def open_steps(operations: DataFrame, headers: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open steps with their place in the order, work in minutes, due date and the first day they may begin.

    Rows of one order, step number and centre are one step; exact copies count
    once.  Steps with one number are done side by side, steps without a number
    last.  Work planned in other units than hours and minutes counts as 0.
    """
    unit = F.col("cod_unidade_medida_valor_standard_01")
    factor = F.when(unit == "H", 60).when(unit == "MIN", 1).otherwise(0)
    minutes = F.greatest(F.coalesce(number("vl_standard1"), F.lit(0)), F.lit(0)) * factor
    orders = headers.select(
        "cod_ordem", F.col("dt_data_fim_programado_ordem").alias("_due"),
        F.greatest("dt_data_inicio_programado_ordem", F.lit(as_of)).alias("_from")).dropDuplicates(["cod_ordem"])
    steps = (
        classify_steps(operations.distinct())
        .where(F.col("ds_classificacao_operacao").isin(config.STEP_IN_PROCESS, config.STEP_NOT_STARTED))
        .groupBy("cod_ordem", integer("cod_operacao").alias("nr_operacao"), "cod_centro_trabalho")
        .agg(F.sum(minutes).cast(config.TOTAL).alias("nr_minutos"))
    )
    place = F.dense_rank().over(Window.partitionBy("cod_ordem").orderBy(F.col("nr_operacao").asc_nulls_last()))
    return steps.withColumn("_place", place).join(orders, "cod_ordem", "left").withColumn(
        "_from", F.coalesce("_from", F.lit(as_of)))


def centre_days(capacity: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per work centre, its days from ``as_of`` on with the minutes it has up to the end of each, in order.

    Raw rows; a day listed twice counts once, unreadable or negative hours as 0.
    """
    minutes = F.greatest(F.coalesce(number("nr_horas_disponiveis"), F.lit(0)), F.lit(0)) * 60
    days = capacity.select("cod_centro_trabalho", day("dt_data").alias("day"), minutes.alias("m")).where(
        F.col("day") >= F.lit(as_of)).groupBy("cod_centro_trabalho", "day").agg(F.max("m").alias("m"))
    upto = F.sum("m").over(Window.partitionBy("cod_centro_trabalho").orderBy("day")).cast(config.TOTAL)
    return days.select("cod_centro_trabalho", F.struct("day", upto.alias("upto")).alias("d")).groupBy(
        "cod_centro_trabalho").agg(F.array_sort(F.collect_list("d")).alias("days"))


def _placed(steps: DataFrame, days: DataFrame) -> DataFrame:
    """``steps`` with the days on which they start and end if each may begin on ``release``."""
    centre = ["cod_centro_trabalho"]
    none = F.lit(0).cast(config.TOTAL)
    passed = F.coalesce(F.try_element_at(F.filter("days", lambda d: d.day < F.col("release")), F.lit(-1)).upto, none)
    earlier = Window.partitionBy(*centre).orderBy("release")
    idle = (
        steps.groupBy(*centre, "release").agg(F.sum("nr_minutos").alias("_m"))
        .withColumn("_queued", F.coalesce(F.sum("_m").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(days, centre, "left")
        .select(*centre, "release", F.max(passed - F.col("_queued")).over(earlier).alias("_idle"))
    )
    queued = stepped_total(steps, centre, ["release", "_due", "cod_ordem", "nr_operacao"], "nr_minutos", "_end",
                           dtype=config.TOTAL)
    end = F.col("_end") + F.col("_idle")
    begin = end - F.col("nr_minutos")

    def first(reached):
        return F.greatest(F.coalesce(F.get(F.filter("days", reached), F.lit(0)).day, F.lit(NEVER)), F.col("release"))

    return queued.join(idle, [*centre, "release"], "left").join(days, centre, "left").select(
        *steps.columns, first(lambda d: (d.upto > begin) | (d.upto >= end)).alias("dt_inicio"),
        first(lambda d: d.upto >= end).alias("dt_fim"))


def finite_capacity_schedule(headers: DataFrame, operations: DataFrame, capacity: DataFrame,
                             as_of: _dt.date = config.AS_OF) -> DataFrame:
    """Start and finish day of every open routing step within the hours of its work centre.

    Per centre, steps are done in the order in which they can begin, those of
    orders due first ahead; no day holds more work than the centre has hours.  An order's first open
    step can begin on its scheduled start, or on ``as_of`` if that is past, and
    each further step on the day after the one before it.  Steps that do not
    fit into the known hours, and those after them, have no days, and their
    order no ``dt_fim_ordem``.
    """
    steps = reliable(open_steps(operations, headers, as_of))
    days = reliable(centre_days(capacity, as_of))
    before = Window.partitionBy("cod_ordem").orderBy("_place").rangeBetween(-1, -1)
    state = steps.withColumn("release", F.date_add("_from", F.col("_place") - 1))
    while True:
        follows = F.date_add(F.max("dt_fim").over(before), 1)
        placed = reliable(_placed(state, days).withColumn(
            "_next", F.when(follows.isNull(), F.col("_from")).otherwise(F.least(follows, F.lit(NEVER)))))
        if placed.where("_next <> release").isEmpty():
            break
        state = placed.select(*steps.columns, F.col("_next").alias("release"))
    known = F.col("dt_fim") < F.lit(NEVER)
    last = F.max("dt_fim").over(Window.partitionBy("cod_ordem"))
    return placed.select(
        *STEP, "nr_minutos", F.when(F.col("release") < F.lit(NEVER), F.col("release")).alias("dt_liberacao"),
        F.when(known, F.col("dt_inicio")).alias("dt_inicio"), F.when(known, F.col("dt_fim")).alias("dt_fim"),
        F.when(last < F.lit(NEVER), last).alias("dt_fim_ordem"), F.col("_due").alias("dt_fim_programado_ordem"))
