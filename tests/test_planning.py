"""Pegging and requirements planning against plain versions; all needs and supplies here are made up."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrun import config
from millrun.operators import graph, running
from millrun.operators.prefix import PIECE, next_known
from millrun.plans import pegging, requirements

DAY = dt.date(2024, 8, 8)


def _lines(rng, keys, most):
    return [(k, "P", 0, DAY, f"{i:05}", None, None, None, rng.randint(1, most)) for k in keys for i in range(rng.randint(0, 60))]


def _plain_pegs(needs, supplies):
    found = []
    for key in {n[0] for n in needs}:
        left = [[s[4], s[8]] for s in sorted((s for s in supplies if s[0] == key), key=lambda s: s[4])]
        for need in sorted((n for n in needs if n[0] == key), key=lambda n: n[4]):
            wanted = need[8]
            while wanted and left:
                used = min(wanted, left[0][1])
                found.append((key, need[4], left[0][0], used))
                wanted, left[0][1] = wanted - used, left[0][1] - used
                if not left[0][1]:
                    left.pop(0)
    return sorted(found)


@pytest.mark.parametrize("small", [running.SMALL_STEP, 20])
def test_pegs_equal_using_up_supplies_one_by_one(spark, monkeypatch, small):
    """Also when a material has so many rows that it is cut into pieces."""
    monkeypatch.setattr(running, "SMALL_STEP", small)
    rng = random.Random(2)
    needs, supplies = _lines(rng, "aaaaabcdef", 9), _lines(rng, "aaabbcdeg", 30)
    needs, supplies = (list({(r[0], r[4]): r for r in rows}.values()) for rows in (needs, supplies))
    frames = [spark.createDataFrame(rows, (
        "cod_material string, cod_centro string, _rank int, _day date, _a string, _b string, _c string, _order string, "
        "_q int")).withColumn("_q", F.col("_q").cast(config.TOTAL)) for rows in (needs, supplies)]
    got = pegging.pegged(*frames).selectExpr("cod_material", "_need._a", "_supply._a", "int(nr_quantidade)").collect()
    assert sorted(map(tuple, got)) == _plain_pegs(needs, supplies)


def test_pegging_cuts_only_keys_too_large_for_one_task(spark, monkeypatch):
    """The rows of all others are dealt by key, once for the totals and once for the next end, without range sampling."""
    columns = "cod_material string, cod_centro string, _rank int, _day date, _a string, _b string, _c string, _order string"
    rows = [(k, "P", 0, DAY, str(i), None, None, None) for k in ("a", "b", None) for i in range(9)]
    frame = spark.createDataFrame(rows, columns).withColumn("_q", F.lit(2).cast(config.TOTAL))
    cut, prefix_totals = [], pegging.prefix_totals
    monkeypatch.setattr(pegging, "prefix_totals", lambda df, *a, **b: cut.append(df.count()) or prefix_totals(df, *a, **b))
    found = pegging.pegged(frame, frame)
    assert len(found.collect()) == 27 and cut == [0]  # a missing material is a key of its own
    final = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "rangepartitioning" not in final and final.count("Exchange hashpartitioning") == 2


def test_next_known_value_of_a_key_in_many_pieces(spark):
    rows = spark.range(20_000).selectExpr("if(id < 19000, 'hot', string(id % 7)) k", "id", "if(id % 6000 = 11, id, null) v")
    found = next_known(rows, ["k"], ["id"], ["v"], pieces=16)
    for r in found.collect():
        later = [v for v in range(11, 20_000, 6000) if v >= r.id and (v < 19_000) == (r.k == "hot")]
        assert r.v == (later[0] if later and r.k == "hot" else None)
    spread = rows.repartitionByRange(16, "k", "id").groupBy(F.spark_partition_id().alias(PIECE)).count()
    assert spread.agg(F.max("count")).first()[0] < 3_000


def _plain_plan(balance, links, lead):
    """Planned orders of an acyclic structure, one material and day after another."""
    needs = defaultdict(lambda: defaultdict(int))
    for node, day, q in balance:
        needs[node][day] += q
    found = {}
    for node in sorted(set(needs) | {c for _, c, _ in links}):  # components have greater codes than what they go into
        have = 0
        for day in sorted(needs[node]):
            have += needs[node][day]
            if have < 0:
                start = day - dt.timedelta(lead[node])
                found[node, day] = -have
                for parent, child, per in links:
                    if parent == node:
                        needs[child][max(start, DAY)] -= math.ceil(-have * per * 1000) / 1000
                have = 0
    return found


def test_plan_equals_a_plain_version_and_leaves_no_day_short(spark):
    rng = random.Random(4)
    nodes = [f"{i:02}" for i in range(25)]
    links = [(a, b, rng.choice([0.5, 1.0, 2.0])) for a in nodes for b in nodes if a < b and rng.random() < 0.12]
    balance = [(rng.choice(nodes), DAY + dt.timedelta(rng.randrange(40)), rng.randint(-9, 8)) for _ in range(200)]
    lead = {n: rng.randrange(12) for n in nodes}
    orders = requirements.plan_levels(
        spark.createDataFrame(balance, "node string, day date, q int").withColumn("q", F.col("q").cast(config.TOTAL)),
        spark.createDataFrame(links, "parent string, child string, nr_por_unidade double"),
        spark.createDataFrame(list(lead.items()), "node string, lead int"), DAY).collect()
    assert {(r.node, r.day): float(r.planned) for r in orders} == _plain_plan(balance, links, lead)
    assert all(r.start == r.day - dt.timedelta(lead[r.node]) for r in orders)


def test_levels_do_not_carry_materials_without_components(spark, monkeypatch):
    kept = []

    def counted(df, checkpoint=graph.reliable):
        df = checkpoint(df)
        kept.append(df.count())
        return df

    for module in (graph, requirements):
        monkeypatch.setattr(module, "reliable", counted)
    links = [(f"{i}", f"{i + 1}", 1.0) for i in range(5)] + [(f"{i}", f"{i}-{j}", 2.0) for i in range(6) for j in range(100)]
    orders = requirements.plan_levels(
        spark.createDataFrame([("0", DAY, -3)], "node string, day date, q int").withColumn("q", F.col("q").cast(config.TOTAL)),
        spark.createDataFrame(links, "parent string, child string, nr_por_unidade double"),
        spark.createDataFrame([("0", 0)], "node string, lead int"), DAY).collect()
    assert {r.node: (r.level, float(r.planned)) for r in orders} == {"0": (0, 3.0)} | {
        child: (int(parent) + 1, 3 * per) for parent, child, per in links}
    assert sum(kept) < 2 * len(links)
