"""Shortage propagation up the product structure against a plain breadth-first search."""

from collections import defaultdict
from millrun.plans import structure as su


def _levels_by_search(hit, components, headers):
    """Level of every affected order: level 0 = hit orders, then orders consuming what a level produces."""
    consumers = defaultdict(set)
    for order, material, plant in components:
        if order is not None and material is not None and plant is not None:
            consumers[(material, plant)].add(order)
    produces = defaultdict(set)
    for order, material, plant in headers:
        if material is not None and plant is not None:
            produces[order].add((material, plant))
    level = {o: 0 for o in hit}
    frontier = set(hit)
    depth = 0
    while frontier:
        depth += 1
        reached = set()
        for o in frontier:
            for pair in produces.get(o, ()):
                reached |= consumers.get(pair, set())
        frontier = {o for o in reached if o not in level}
        for o in frontier:
            level[o] = depth
    return level


def test_levels_on_built_rows(spark):
    # Made-up structure: C1 is short; A makes X consumed by B; B makes Y consumed by C and by A (a loop);
    # D consumes Y too but has no header; E is unrelated.
    components = [("A", "C1", "P1"), ("B", "X", "P1"), ("C", "Y", "P1"), ("A", "Y", "P1"), ("D", "Y", "P1"),
                  ("E", "Z", "P1"), ("B", "X", "P2")]
    headers = [("A", "X", "P1"), ("B", "Y", "P1"), ("C", "W", "P1"), ("E", "X", "P2")]
    comp_df = spark.createDataFrame(components, "cod_ordem string, cod_material string, cod_centro string")
    hdr_df = spark.createDataFrame(headers, "cod_ordem string, cod_material string, cod_centro string")
    hit = spark.createDataFrame([("A",)], "cod_ordem string")
    got = {r.cod_ordem: r.nr_nivel for r in su.multi_level_shortage_impact(hit, comp_df, hdr_df).collect()}
    assert got == {"A": 0, "B": 1, "C": 2, "D": 2}
    assert got == _levels_by_search(["A"], components, headers)
