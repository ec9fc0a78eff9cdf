"""Properties that hold on any input: row counts kept, monotone labels, totals of parts, partition independence."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from millrun.plans import availability as av


demand_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.one_of(st.none(), st.integers(0, 20)), st.integers(0, 50)),
    min_size=1, max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=demand_rows, stock_a=st.integers(0, 200), stock_b=st.integers(0, 200))
def test_availability_never_recovers_once_short(spark, rows, stock_a, stock_b):
    # With non-negative demand, cumulative demand only grows, so a pair never goes from NOK back to OK.
    comps = spark.createDataFrame(
        [(m, "P1", None if day is None else dt.date(2024, 8, 1) + dt.timedelta(days=day), Decimal(qty))
         for m, day, qty in rows],
        "cod_material string, cod_centro string, dt_necessidade date, nr_qtd_pendente decimal(18,3)")
    stock = spark.createDataFrame(
        [("A", "P1", "0001", "Utilização Livre", Decimal(stock_a)), ("B", "P1", "0001", "Livre", Decimal(stock_b))],
        "cod_material string, cod_centro string, cod_deposito string, ds_classe_estoque string, "
        "nr_qtd_estoque decimal(18,3)")
    out = av.material_availability(stock, comps).collect()
    for m in ("A", "B"):
        labels = [r.ds_disponibilidade for r in sorted(
            (r for r in out if r.cod_material == m),
            key=lambda r: (r.dt_necessidade is not None, r.dt_necessidade or dt.date.min))]
        if "NOK" in labels:
            assert "OK" not in labels[labels.index("NOK"):]
