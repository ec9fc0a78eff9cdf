"""Models and approximate reports: held-out accuracy on built rows, bounds against exact answers.

The rows below are made up for the tests: each carries one clear signal a
model must learn, and the checks score it on rows it did not train on.
"""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from millrun.plans import profiles as pf
from millrun.plans.delivery import approx_balance_quantiles_by_supplier
from millrun.sources.extracts import read_extract
from millrun.plans import clean as cl

AS_OF = dt.date(2024, 8, 8)


def _orders(spark):
    headers, ops, comps = [], [], []
    for i in range(400):
        big = i % 2 == 0
        qty = Decimal(900 + i % 7) if big else Decimal(10 + i % 7)
        start = dt.date(2024, 3, 1) + dt.timedelta(days=i % 60)
        due = start + dt.timedelta(days=20)
        finished = i < 300
        late = big
        actual = (due + dt.timedelta(days=5 if late else -2)) if finished else None
        order = f"O{i:05d}"
        headers.append((order, f"M{i % 9}", "P1", "PP01", start, due, actual, qty))
        ops.append((order, Decimal(3)))
        comps.append((order, f"R{i}", "0001", Decimal(1)))
    h = spark.createDataFrame(headers, "cod_ordem string, cod_material string, cod_centro string, "
                                       "cod_tipo_ordem string, dt_data_inicio_programado_ordem date, "
                                       "dt_data_fim_programado_ordem date, dt_data_fim_real_ordem date, "
                                       "nr_quantidade_teorica decimal(18,3)")
    o = spark.createDataFrame(ops, "cod_ordem string, vl_standard1 decimal(18,3)")
    c = spark.createDataFrame(comps, "cod_ordem string, cod_reserva string, cod_item_reserva string, "
                                     "nr_quantidade_necessaria decimal(18,3)")
    return h, o, c


def _lines(spark):
    schedule, shipments = [], []
    for i in range(600):
        supplier = "S1" if i % 3 == 0 else "S2"
        due = AS_OF + dt.timedelta(days=(i % 40) - 30)
        qty = Decimal(100)
        delivered = (Decimal(40) if supplier == "S1" else qty) if due < AS_OF else None
        doc = f"D{i:05d}"
        schedule.append((doc, "10", "1", supplier, "M1", "P1", "Pendente", due, dt.datetime(2024, 8, 1), qty,
                         delivered, qty, due - dt.timedelta(days=30)))
        shipments.append((doc, "10", "AvPed", Decimal(5)))
    s = spark.createDataFrame(schedule, "cod_documento_compras string, cod_item_documento_compras string, "
                                        "cod_divisao_remessa string, cod_fornecedor string, cod_material string, "
                                        "cod_centro string, ds_status_remessa string, dt_data_remessa date, "
                                        "etl_date timestamp, nr_qtd_divisao decimal(18,3), "
                                        "nr_qtd_fornecida decimal(18,3), nr_saldo_divisao decimal(18,3), "
                                        "dt_data_pedido date")
    sh = spark.createDataFrame(shipments, "cod_doc_compras string, cod_item_doc_compras string, "
                                          "ds_status_recebimento string, nr_quantidade_remessa decimal(18,3)")
    sup = spark.createDataFrame([("S1", "", "BR"), ("S2", "", "BR")],
                                "cod_fornecedor string, bool_bloqueado string, cod_pais string")
    return s, sh, sup


def _weekly_components(spark):
    rows = []
    day = AS_OF - dt.timedelta(days=56)
    while day <= AS_OF + dt.timedelta(days=28):
        if day.weekday() == 0:  # demand on Mondays only
            rows.append(("M1", "P1", day, Decimal(10)))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "cod_material string, cod_centro string, dt_necessidade date, "
                                       "nr_qtd_pendente decimal(18,3)")


def _small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_approx_balance_quantiles_rank_error(spark):
    folder = _small(spark)
    typed = cl.clean_schedule_lines(read_extract(spark, folder, "schedule_lines"))
    got = {r.cod_fornecedor: r for r in approx_balance_quantiles_by_supplier(typed).collect()}
    values = {}
    for r in typed.where(F.col("nr_saldo_divisao").isNotNull()).select("cod_fornecedor", "nr_saldo_divisao").collect():
        values.setdefault(r.cod_fornecedor, []).append(float(r.nr_saldo_divisao))
    assert set(values) == set(got)
    for sup, vals in values.items():
        n = len(vals)
        assert got[sup].n_valores == n
        for qv, v in ((0.5, got[sup].nr_p50), (0.9, got[sup].nr_p90)):
            assert sum(x <= v for x in vals) / n >= qv - 0.01
            assert sum(x < v for x in vals) / n <= qv + 0.01


def test_heavy_demand_materials_bounds(spark):
    folder = _small(spark)
    raw = read_extract(spark, folder, "order_components")
    n = raw.count()
    exact = {r.cod_material: r.c for r in raw.where(F.col("cod_material").isNotNull())
             .groupBy("cod_material").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.cod_material: r.n_linhas for r in pf.heavy_demand_materials(raw).collect()}
    for m, c in exact.items():
        if c / n >= 0.01:
            assert m in got
        if c / n < 0.009:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * n
