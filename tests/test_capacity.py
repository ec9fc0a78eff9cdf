"""Finite capacity schedule against a queue worked off minute by minute. Orders and hours are made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from millrun.plans import capacity

DAY = dt.date(2024, 8, 8)


def _text(d):
    return d.strftime("%d/%m/%Y")


def _check(rows, minutes):
    """No centre exceeds its minutes, steps queue in order, and each begins after the one before it."""
    by_centre, by_order = defaultdict(list), defaultdict(list)
    for r in rows:
        by_centre[r.cod_centro_trabalho].append(r)
        by_order[r.cod_ordem].append(r)
    for order in by_order.values():
        order.sort(key=lambda r: r.nr_operacao)
        for a, b in zip(order, order[1:]):
            assert b.dt_liberacao == (a.dt_fim and a.dt_fim + dt.timedelta(1))
    for centre, queue in by_centre.items():
        days = sorted((d, m) for (c, d), m in minutes.items() if c == centre)
        used = defaultdict(int)
        queue = [r for r in queue if r.dt_liberacao]
        for r in sorted(queue, key=lambda r: (r.dt_liberacao, r.dt_fim_programado_ordem, r.cod_ordem, r.nr_operacao)):
            left, touched = r.nr_minutos, []
            for d, m in days:
                free = m - used[d]
                if d >= r.dt_liberacao and free > 0 and left > 0:
                    part = min(free, left)
                    used[d] += part
                    left -= part
                    touched.append(d)
            assert (r.dt_inicio, r.dt_fim) == ((touched[0], touched[-1]) if not left else (None, None)), r


@pytest.mark.parametrize("orders", [12, 150])
def test_schedule_is_feasible_and_leaves_no_gap(spark, orders):
    rng = random.Random(orders)
    headers, steps = [], []
    for i in range(orders):
        start = DAY + dt.timedelta(rng.randint(-5, 8))
        headers.append((f"{i:04}", start, start + dt.timedelta(9)))
        steps += [(f"{i:04}", f"{10 * (s + 1):04}", rng.choice("AAAB") if s else "C", "LIB", None, str(rng.randint(1, 90)), "MIN")
                  for s in range(rng.randint(1, 5))]
    hours = {(c, DAY + dt.timedelta(i)): rng.choice([0, 2, 8]) for c in "ABC" for i in range(-3, 25) if rng.random() < 0.8}
    rows = capacity.finite_capacity_schedule(
        spark.createDataFrame(headers, "cod_ordem string, dt_data_inicio_programado_ordem date, dt_data_fim_programado_ordem date"),
        spark.createDataFrame(steps + steps[:5], (
            "cod_ordem string, cod_operacao string, cod_centro_trabalho string, ds_status_operacao string, "
            "dt_data_fim_real_operacao string, vl_standard1 string, cod_unidade_medida_valor_standard_01 string")),
        spark.createDataFrame([(c, _text(d), str(h)) for (c, d), h in hours.items()],
                              "cod_centro_trabalho string, dt_data string, nr_horas_disponiveis string")).collect()
    assert len(rows) == len(steps) and any(r.dt_fim for r in rows)
    _check(rows, {(c, d): 60 * h for (c, d), h in hours.items() if d >= DAY})
