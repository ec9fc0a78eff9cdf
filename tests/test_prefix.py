"""The skew-safe running total equals a plain window total, whatever the partitioning."""

import random
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrun.operators import running
from millrun.operators.prefix import prefix_totals
from millrun.operators.running import stepped_total


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    # One hot key holding most rows, several small keys, NULL keys and NULL ordering values.
    for _ in range(3000):
        key = "HOT" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        plant = rnd.choice(["P1", "P2", None]) if key != "HOT" else "P1"
        day = rnd.choice([None, *range(1, 40)])
        qty = None if rnd.random() < 0.05 else Decimal(rnd.randint(-50, 200)) / 10
        rows.append((key, plant, day, qty))
    # Exact copies, and ordering values whose only quantities are NULL.
    rows += [("HOT", "P1", 7, Decimal("1.5"))] * 50
    rows += [("HOT", "P1", d, None) for d in range(100, 140)] + [("a", "P1", 100 + d, None) for d in range(5)]
    return rows


def _window_reference(df, strict):
    w = Window.partitionBy("k", "p").orderBy(F.col("d").asc_nulls_first())
    combined = df.groupBy("k", "p", "d").agg(F.sum("q").alias("_v"))
    total = F.sum("_v").over(w)
    if strict:
        total = F.coalesce(total, F.lit(0)) - F.coalesce(F.col("_v"), F.lit(0))
    return combined.select("k", "p", "d", total.alias("run"))


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("pieces", [1, 5, 16, 37])
def test_prefix_totals_match_window(spark, strict, pieces):
    df = spark.createDataFrame(_rows(pieces), "k string, p string, d int, q decimal(18,1)")
    got = prefix_totals(df, ["k", "p"], ["d"], "q", "run", strict=strict, pieces=pieces)
    want = _window_reference(df, strict)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_prefix_totals_several_ordering_columns(spark):
    rows = [("m", 1, "10", 1), ("m", 1, "2", 2), ("m", None, "1", 4), ("m", 1, "10", 8), ("n", 2, None, 16)]
    df = spark.createDataFrame(rows, "k string, d int, line string, q int")
    got = {(r.k, r.d, r.line): r.run for r in prefix_totals(df, ["k"], ["d", "line"], "q", "run", pieces=3).collect()}
    # NULL date first; '10' sorts before '2' as text; the two ('m', 1, '10') rows share one total.
    assert got == {("m", None, "1"): 4, ("m", 1, "10"): 13, ("m", 1, "2"): 15, ("n", 2, None): 16}


def test_offsets_are_broadcast(spark):
    df = spark.createDataFrame(_rows(3), "k string, p string, d int, q decimal(18,1)")
    plan = prefix_totals(df, ["k", "p"], ["d"], "q", "run", pieces=4)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("small", [running.SMALL_STEP, 1])
@pytest.mark.parametrize("strict", [False, True])
def test_stepped_total_matches_window(spark, monkeypatch, strict, small):
    """Every row keeps its columns and gets its window total and its key's facts; NULL keys have no facts."""
    monkeypatch.setattr(running, "SMALL_STEP", small)
    rows = [(*r, str(i % 7)) for i, r in enumerate(_rows(9))]
    df = spark.createDataFrame(rows, "k string, p string, d int, q decimal(18,1), line string")
    facts = spark.createDataFrame([("HOT", "P1", 5), ("a", "P2", 6), (None, "P1", 7)], "k string, p string, fact int")
    got = stepped_total(df, ["k", "p"], ["d", "line"], "q", "run", strict=strict, facts=facts)
    total = F.sum("q").over(Window.partitionBy("k", "p").orderBy("d", "line"))
    if strict:
        total = F.coalesce(total, F.lit(0)) - F.coalesce(
            F.sum("q").over(Window.partitionBy("k", "p", "d", "line")), F.lit(0))
    want = df.withColumn("run", total).join(facts, ["k", "p"], "left").select(*got.columns)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("small, cut", [(running.SMALL_STEP, False), (1000, True)])
def test_few_rows_per_key_need_no_steps(spark, monkeypatch, small, cut, strict):
    """Totals and facts are the same either way, also for missing keys and repeated rows."""
    df = spark.createDataFrame([(*r, "1") for r in _rows(4)], "k string, p string, d int, q decimal(18,1), line string")
    facts = spark.createDataFrame([("HOT", "P1", 5), ("x", "P2", 6), (None, "P1", 7)], "k string, p string, fact int")
    args = ["k", "p"], ["d", "line"], "q", "run", strict
    want = stepped_total(df, *args, facts=facts).collect()
    monkeypatch.setattr(running, "SMALL_STEP", small)
    stored, names = running.stored, []
    monkeypatch.setattr(running, "stored", lambda rows, name: names.append(name) or stored(rows, name))
    got = stepped_total(df, *args, facts=facts, few_per_key=True).collect()
    assert ("steps" in names) == cut
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_undated_rows_of_one_key_are_spread(spark):
    rows = spark.range(200_000).selectExpr("'m' as k", "cast(null as date) as d", "id as line", "1 as q")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = stepped_total(rows, ["k"], ["d", "line"], "q", "run")
        tasks = [r["count"] for r in got.where("run = line + 1").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(tasks) == 200_000 and max(tasks) < 100_000


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", None]), st.one_of(st.none(), st.integers(0, 6)),
              st.one_of(st.none(), st.integers(-5, 20))),
    min_size=1, max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, pieces=st.integers(1, 9), strict=st.booleans())
def test_prefix_totals_property(spark, rows, pieces, strict):
    df = spark.createDataFrame(rows, "k string, d int, q int")
    got = prefix_totals(df, ["k"], ["d"], "q", "run", strict=strict, pieces=pieces)
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first())
    combined = df.groupBy("k", "d").agg(F.sum("q").alias("_v"))
    total = F.sum("_v").over(w)
    if strict:
        total = F.coalesce(total, F.lit(0)) - F.coalesce(F.col("_v"), F.lit(0))
    want = combined.select("k", "d", total.alias("run"))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
