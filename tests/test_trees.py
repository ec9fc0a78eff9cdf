"""Totals over leading-order trees against plain walks, loops and long chains included. All orders are made up."""

import datetime as dt
import random
from collections import defaultdict

from millrun.operators.trees import branch_totals, numbered, opened_loops
from millrun.plans import structure


def _orders(rng, sizes):
    """(order, leading order) of random trees, some of which have a loop, and one long chain."""
    rows = [(f"chain{i:03}", f"chain{i - 1:03}" if i else None) for i in range(200)]
    for g, size in enumerate(sizes):
        for i in range(size):
            up = rng.randrange(i) if i else None
            rows.append((f"t{g}-{i:02}", None if up is None else f"t{g}-{up:02}"))
        if g % 2:
            rows[-size] = (rows[-size][0], f"t{g}-{rng.randrange(size):02}")
    return rows


def _above(parents, order):
    """The order and all above it, each once."""
    seen = {order: None}
    while (order := parents.get(order)) and order not in seen:
        seen[order] = None
    return list(seen)


def test_totals_of_trees(spark):
    rng = random.Random(3)
    rows = [r for r in _orders(rng, [12] * 20) if r[0][1:].split("-")[0] not in {str(g) for g in range(1, 20, 2)}]
    values = {order: rng.randint(0, 9) for order, _ in rows}
    nodes = spark.createDataFrame([(o, p, values[o], values[o], values[o]) for o, p in rows],
                                  "node string, parent string, a int, b int, c int")
    got = {r.node: r for r in branch_totals(nodes, above=["a"], below=["b"], highest=["c"]).collect()}
    parents, below = dict(rows), defaultdict(list)
    for order in parents:
        for up in _above(parents, order):
            below[up].append(order)
    for order in parents:
        assert got[order].a == sum(values[o] for o in _above(parents, order))
        assert (got[order].b, got[order].c) == (sum(values[o] for o in below[order]), max(values[o] for o in below[order]))
    ranges = {r.node: r for r in numbered(nodes.select("node", "parent")).collect()}
    for a in rng.sample(sorted(ranges), 60):
        inside = {o for o, r in ranges.items() if ranges[a].start <= r.start < ranges[a].end}
        assert inside == set(below[a])


def test_loops_are_opened_once(spark):
    parents = dict(_orders(random.Random(8), [9, 2, 9, 7, 9, 16]))
    parents |= {f"ring{i:02}": f"ring{(i + 1) % 12:02}" for i in range(12)}
    nodes = spark.createDataFrame([(o, None if p == o else p) for o, p in parents.items()], "node string, parent string")
    parents = {o: None if p == o else p for o, p in parents.items()}
    for r in opened_loops(nodes).collect():
        ring = set(_above(parents, parents[r.node])) if parents[r.node] else set()
        on = r.node in ring
        first = min(o for o in ring if o in set(_above(parents, parents[o]))) if on else None
        assert r.loop == first and r.parent == (None if r.node == first else parents[r.node])


def test_customer_items_with_orders_above_and_on_loops(spark):
    rng = random.Random(6)
    rows = _orders(rng, [10, 11, 12, 3, 9, 14])
    items = {o: rng.choice([None, "", "A", "A", "B", "C"]) for o, _ in rows}
    late = {o: rng.random() < 0.1 for o, _ in rows}
    done = {o: rng.random() < 0.3 for o, _ in rows}
    headers = spark.createDataFrame(
        [(o, p, None, items[o], "1", dt.date(2024, 1, 1) if done[o] else None, "Atraso" if late[o] else "Pendente")
         for o, p in [*rows, *rows[:9]]],
        "cod_ordem string, cod_ordem_principal string, cod_cliente string, cod_ordem_cliente string, "
        "cod_item_ordem_cliente string, dt_data_fim_real_ordem date, ds_status_finalizacao_ordem string")
    hit = {o for o, _ in rows if rng.random() < 0.1}
    got = structure.customer_orders_at_risk(headers, spark.createDataFrame([(o,) for o in hit], "cod_ordem string"))
    expected = defaultdict(set)
    for order, _ in rows:
        for up in _above(dict(rows), order):
            if items[up]:
                expected[items[up]].add(order)
    assert {r.cod_ordem_cliente: (r.n_ordens, r.n_atrasadas, r.n_com_falta) for r in got.collect()} == {
        i: (len(os), sum(late[o] and not done[o] for o in os), sum(o in hit and not done[o] for o in os))
        for i, os in expected.items()}
