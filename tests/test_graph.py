"""Loops and levels of many random graphs at once, against plain searches."""

import random
from collections import defaultdict

from millrun.operators.graph import levels, loops


def _reached(edges, start):
    seen, todo = set(), [start]
    while todo:
        for child in edges[todo.pop()]:
            if child not in seen:
                seen.add(child)
                todo.append(child)
    return seen


def _graphs(acyclic):
    rng = random.Random(5)
    rows = [("chain", f"{i:02}", f"{i + 1:02}") for i in range(6)] + [("self", "a", "a"), ("self", "a", "b")]
    rows += [] if acyclic else [("ring", f"{i:02}", f"{(i + 1) % 9:02}") for i in range(9)]
    for g in range(60):
        n = rng.randint(2, 12)
        for _ in range(rng.randint(1, 2 * n)):
            a, b = rng.randrange(n), rng.randrange(n)
            rows.append((f"g{g}", f"{min(a, b) if acyclic else a:02}", f"{max(a, b) if acyclic else b:02}"))
    rows = [r for r in rows if not acyclic or r[1] != r[2]]
    edges = defaultdict(set)
    for graph, a, b in rows:
        edges[graph, a].add((graph, b))
        edges[graph, b]
    return rows, edges


def _frame(spark, rows):
    df = spark.createDataFrame(rows + rows[:5], "g string, a string, b string")
    return df.selectExpr("struct(g, a as n) as parent", "struct(g, b as n) as child")


def test_loops(spark):
    rows, edges = _graphs(acyclic=False)
    found = {tuple(r.node): tuple(r.loop) for r in loops(_frame(spark, rows)).collect()}
    reach = {node: _reached(edges, node) for node in list(edges)}
    assert set(found) == {node for node in reach if node in reach[node]}
    for a in found:
        for b in found:
            assert (found[a] == found[b]) == (a == b or (b in reach[a] and a in reach[b]))


def test_levels(spark):
    rows, edges = _graphs(acyclic=True)
    found = {tuple(r.node): r.level for r in levels(_frame(spark, rows)).collect()}
    longest = defaultdict(int)
    for node in sorted(edges):
        for child in edges[node]:
            longest[child] = max(longest[child], longest[node] + 1)
    assert found == {node: n for node, n in longest.items() if n}


def test_no_edges(spark):
    none = _frame(spark, [("g", "a", "b")]).where("false")
    assert loops(none).isEmpty() and levels(none).isEmpty()
