"""Hand-sized raw extracts that pin the boundary and NULL cases of the main jobs.

All rows are made up for the tests.  The as-of date is 2024-08-08 and the
plant is always P1.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrun.functions.parsing import parse
from millrun.plans import availability as av
from millrun.plans import clean as cl
from millrun.plans import delivery as dl
from millrun.plans import production as pr
from millrun.plans import shortages as sh
from millrun.sources import specs


def raw(spark, table, rows):
    cols = specs.required_raw_columns(table)
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in cols))


def d(day_month):
    day, month = day_month.split("/")
    return f"{int(day):02d}/{int(month):02d}/2024"


@pytest.mark.parametrize("kind,text,value", [
    ("number", "1,5", Decimal("1.5")), ("number", "-2", Decimal("-2")), ("number", "1.234", Decimal("1.234")),
    ("number", " 7 ", Decimal("7")), ("number", "0,0005", Decimal("0.001")), ("number", "-0,0005", Decimal("-0.001")),
    ("number", "1.234,5", None), ("number", "5-", None), ("number", "", None), ("number", None, None),
    ("integer", "0010", 10), ("integer", "1,5", None), ("integer", "1.5", None), ("integer", "A1", None),
    ("date", "01/08/2024", dt.date(2024, 8, 1)), ("date", "31/02/2024", None), ("date", "00/00/0000", None),
    ("date", "8/8/2024", None), ("date", "08/08/2024 10:00", None), ("date", "2024-08-08", None),
    ("time", "01/08/2024 10:00", dt.datetime(2024, 8, 1, 10, 0)), ("time", "08/08/2024 10:00:01", None),
    ("time", "08/08/2024 24:00", None), ("time", "31/02/2024 10:00", None),
    ("stripped", "00010", "10"), ("stripped", "000", ""), ("stripped", "10", "10"), ("stripped", None, None),
])
def test_typing(spark, kind, text, value):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse(F.col("v"), kind).alias("x")).first().x == value


def _stock(spark):
    rows = [("M1", "100", "Utilização Livre", "10"), ("M1", "203", "Livre", "99"), ("M1", "230", "Livre", "99"),
            ("M1", None, "Livre", "99"), ("M1", "100", "Bloqueado", "5"), ("M3", "100", "livre", "50")]
    return cl.clean_stock_positions(raw(spark, "stock_positions", [
        dict(cod_material=m, cod_centro="P1", cod_deposito=loc, ds_classe_estoque=cls, nr_qtd_estoque=q)
        for m, loc, cls, q in rows]))


def _components(spark):
    rows = [("WO1", "M1", None, "1"), ("WO1", "M1", "01/08", "4"), ("WO2", "M1", "01/08", "5"),
            ("WO2", "M1", "08/08", "2,5"), ("WO3", "M2", "07/08", "3"), ("WO3", "M3", "09/08", "7")]
    return cl.clean_order_components(raw(spark, "order_components", [
        dict(cod_ordem=o, cod_reserva=f"R{i}", cod_item_reserva="0001", cod_material=m, cod_centro="P1",
             dt_necessidade=d(day) if day else None, nr_qtd_pendente=q)
        for i, (o, m, day, q) in enumerate(rows)]))


def _by_key(df):
    return {(r.cod_material, r.dt_necessidade): (r.nr_estoque, r.ds_disponibilidade, r.nr_demanda_acumulada)
            for r in df.collect()}


def test_material_availability(spark):
    got = _by_key(av.material_availability(_stock(spark), _components(spark)))
    assert got == {
        ("M1", None): (Decimal(10), "OK", Decimal(1)),
        ("M1", dt.date(2024, 8, 1)): (Decimal(10), "OK", Decimal(10)),
        ("M1", dt.date(2024, 8, 8)): (Decimal(10), "NOK", Decimal("12.5")),
        ("M2", dt.date(2024, 8, 7)): (None, "NOK", Decimal(3)),
        ("M3", dt.date(2024, 8, 9)): (None, "NOK", Decimal(7)),
    }


def test_stocked_material_availability(spark):
    got = _by_key(av.stocked_material_availability(_stock(spark), _components(spark)))
    assert got == {
        ("M1", None): (Decimal(15), "OK", Decimal(1)),
        ("M1", dt.date(2024, 8, 1)): (Decimal(15), "OK", Decimal(10)),
        ("M1", dt.date(2024, 8, 8)): (Decimal(15), "OK", Decimal("12.5")),
        ("M3", dt.date(2024, 8, 9)): (Decimal(50), "OK", Decimal(7)),
    }


def _schedule(spark):
    rows = [("PO1", "10", "1", "M1", "01/08", "5"), ("PO1", "10", "10", "M1", "08/08", "5"),
            ("PO1", "10", "2", "M1", "08/08", "4"), ("PO1", "10", "3", "M1", "20/08", "6"),
            ("PO2", "10", "1", "M3", "20/08", "1")]
    return cl.clean_schedule_lines(raw(spark, "schedule_lines", [
        dict(cod_documento_compras=doc, cod_item_documento_compras=item, cod_divisao_remessa=line,
             cod_material=m, cod_centro="P1", dt_data_remessa=d(day), nr_saldo_divisao=q,
             etl_date="08/08/2024 06:00")
        for doc, item, line, m, day, q in rows]))


def _shipments(spark):
    rows = [("AvPed", "6"), ("AvPed", "4"), ("AvTran", "10"), ("Recebido", "99")]
    return cl.clean_inbound_shipments(raw(spark, "inbound_shipments", [
        dict(cod_doc_compras="PO1", cod_item_doc_compras="00010", cod_material="M1", cod_centro="P1",
             ds_status_recebimento=s, nr_quantidade_remessa=q) for s, q in rows]))


def test_delivery_coverage(spark):
    got = {(r.cod_documento_compras, r.cod_divisao_remessa):
           (r.nr_quantidade_acumulada, r.AVPED, r.AVTRAN, r.ds_status_remessa)
           for r in dl.delivery_coverage(_schedule(spark), _shipments(spark)).collect()}
    ten = Decimal(10)
    assert got == {
        ("PO1", "1"): (Decimal(5), ten, ten, "AvPed"),
        ("PO1", "10"): (ten, ten, ten, "AvTran"),
        ("PO1", "2"): (Decimal(14), ten, ten, "AvTran"),
        ("PO1", "3"): (Decimal(20), ten, ten, "Não Faturado"),
        ("PO2", "1"): (Decimal(1), None, None, "Não Faturado"),
    }


def _headers(spark):
    rows = [("WO1", "M1", "07/08", None, "20"), ("WO2", "M1", "08/08", None, "30"),
            ("WO3", "M1", "01/08", "02/08", "5")]
    return cl.clean_order_headers(raw(spark, "order_headers", [
        dict(cod_ordem=o, cod_material=m, cod_centro="P1", cod_tipo_ordem="PP01",
             dt_data_fim_programado_ordem=d(due), dt_data_fim_real_ordem=d(done) if done else None,
             nr_qtd_teorica=q) for o, m, due, done, q in rows]))


def _operations(spark):
    rows = [("WO1", "0010", "LIB", "01/08/2024"), ("WO1", "0020", "LIB ELIM", None), ("WO1", "0030", "LIB", None),
            ("WO1", "0100", "LIB", None), ("WO2", "5", None, None), ("WO2", "9", "LIB", None),
            ("WO2", "10", "LIB", None), ("WO2", "A1", "LIB", None), ("WO2", None, "LIB", None),
            ("WO3", "0010", "ELIM", "02/08/2024"), ("WO3", "0020", "LIB", "00/00/0000"), ("WO4", "0010", "LIB", None)]
    return raw(spark, "order_operations", [
        dict(cod_ordem=o, cod_centro="P1", cod_operacao=s, ds_status_operacao=st, dt_data_fim_real_operacao=f,
             cod_centro_trabalho="WC1") for o, s, st, f in rows])


def test_due_labels(spark):
    got = {r.cod_ordem: r.ds_status_finalizacao_ordem for r in _headers(spark).collect()}
    assert got == {"WO1": "Atraso", "WO2": "Pendente", "WO3": "Atraso"}


def test_step_states(spark):
    got = {(r.cod_ordem, r.cod_operacao): r.ds_classificacao_operacao
           for r in cl.classify_operation_steps(_operations(spark)).collect()}
    assert got == {
        ("WO1", "0010"): "Finalizado", ("WO1", "0020"): "Encerrado", ("WO1", "0030"): "Em Processo",
        ("WO1", "0100"): "Não Iniciado", ("WO2", "5"): "Não Iniciado", ("WO2", "9"): "Em Processo",
        ("WO2", "10"): "Não Iniciado", ("WO2", "A1"): "Não Iniciado", ("WO2", None): None,
        ("WO3", "0010"): "Encerrado", ("WO3", "0020"): "Finalizado", ("WO4", "0010"): "Em Processo",
    }


def test_pending_operation(spark):
    got = sorted((r.cod_ordem, r.cod_operacao_pendente, r.ds_status_finalizacao_ordem)
                 for r in pr.pending_operation(_operations(spark), _headers(spark)).collect())
    # WO2 waits at step 5 (no status, so not started), not at 9; WO3 has no open step; WO4 has no header.
    assert got == [("WO1", 30, "Atraso"), ("WO2", 5, "Pendente")]


def test_shortage_causes(spark):
    adjustments = cl.clean_stock_adjustments(raw(spark, "stock_adjustments", [
        dict(cod_documento_material=f"D{i}", cod_item_documento_material="0001", cod_ano_documento_material="2024",
             cod_material="M1", cod_centro="P1", ds_ajuste=label, dt_lancamento=d(day), nr_quantidade=q,
             dt_hora_registro=f"{d(day)} 10:00")
        for i, (label, day, q) in enumerate([("Negativo", "24/07", "-100"), ("Negativo", "25/07", "-2"),
                                             ("Negativo", "08/08", "-1"), ("Negativo", "09/08", "-100"),
                                             ("Positivo", "01/08", "50")])]))
    blocks = cl.clean_quality_blocks(raw(spark, "quality_blocks", [
        dict(cod_documento_material=f"Q{i}", cod_item_documento_material="0001", cod_material=m, cod_centro="P1",
             dt_lancamento_documento=d(day), nr_quantidade=q, dt_hora_registro=f"{d(day)} 10:00")
        for i, (m, day, q) in enumerate([("M1", "01/08", "6"), ("M1", "02/08", "-2"), ("M2", "01/08", "1"),
                                         ("M2", "02/08", "-4")])]))
    availability = av.material_availability(_stock(spark), _components(spark))
    out = sh.shortage_causes(availability, adjustments, blocks, _headers(spark), _schedule(spark))
    got = {r.cod_material: (r.nr_ajustes, r.nr_bloqueios, r.nr_atraso_producao, r.nr_atraso_fornecedor,
                            r.nr_total_disturbios) for r in out.collect()}
    zero = Decimal(0)
    assert got == {
        "M1": (Decimal(3), Decimal(4), Decimal(25), Decimal(5), Decimal(37)),
        "M2": (zero, zero, zero, zero, zero),
    }


def test_working_days_count_from_days_the_calendar_lacks(spark):
    calendar = spark.createDataFrame([(d(day), flag) for day, flag in [
        ("30/07", "X"), ("02/08", "X"), ("05/08", None), ("08/08", "X"), ("09/08", "X")]],
        "dt_data string, bool_dia_util string")
    rows = dl.late_supply_working_days(_schedule(spark), calendar).collect()  # one late line, due on the 1st
    assert [r.nr_dias_uteis_atraso for r in rows] == [2]


def test_supplier_promise_changes(spark):
    rows = [("L1", "01/08/2024 06:00", "10/08"), ("L1", "05/08/2024 06:00", "15/08"),
            ("L1", "05/08/2024 06:00", "15/08"), ("L1", "08/08/2024 06:00", "12/08"),
            ("L2", "08/08/2024 06:00", "20/08"), ("L3", "01/08/2024 06:00", None), ("L3", "08/08/2024 06:00", "10/08"),
            ("L4", "xx", "01/09"), ("L4", "08/08/2024 06:00", "02/09")]
    schedule = cl.clean_schedule_lines(raw(spark, "schedule_lines", [
        dict(cod_documento_compras="PO9", cod_item_documento_compras="10", cod_divisao_remessa=line,
             cod_fornecedor="S1", cod_material="M1", cod_centro="P1", etl_date=etl,
             dt_data_remessa=d(day) if day else None, nr_saldo_divisao="1") for line, etl, day in rows]))
    (r,) = dl.supplier_promise_changes(schedule).collect()
    # L1 moves +5 then -3 days (its repeated version counts once); L3's first date is unknown; L2 has one
    # version; L4's unreadable extraction time is left out, leaving it one version.
    assert (r.cod_fornecedor, r.n_linhas_versionadas, r.n_comparacoes, r.n_mudancas, r.n_adiamentos,
            r.n_antecipacoes, r.nr_deslocamento_medio) == ("S1", 2, 3, 2, 1, 1, 4.0)


def test_availability_with_receipts(spark):
    stock = _stock(spark).where(F.col("cod_material") == "M1")  # 10 usable
    comps = cl.clean_order_components(raw(spark, "order_components", [
        dict(cod_ordem="WO9", cod_reserva=f"R{i}", cod_item_reserva="0001", cod_material="M1", cod_centro="P1",
             dt_necessidade=d(day) if day else None, nr_qtd_pendente=q)
        for i, (day, q) in enumerate([(None, "1"), ("01/08", "4"), ("05/08", "10"), ("09/08", "3")])]))
    schedule = cl.clean_schedule_lines(raw(spark, "schedule_lines", [
        dict(cod_documento_compras="PO7", cod_item_documento_compras="10", cod_divisao_remessa=line,
             cod_material="M1", cod_centro="P1", dt_data_remessa=d(day), nr_saldo_divisao=q, etl_date=etl)
        for line, day, q, etl in [("1", "03/08", "100", "01/08/2024 06:00"),  # older version of line 1
                                  ("1", "03/08", "4", "08/08/2024 06:00"),
                                  ("2", "05/08", "1", "08/08/2024 06:00"),
                                  ("3", "20/08", "50", "08/08/2024 06:00")]]))
    got = {r.dt_necessidade: (r.nr_demanda_acumulada, r.nr_entradas_acumuladas, r.ds_disponibilidade)
           for r in av.availability_with_receipts(stock, comps, schedule).collect()}
    assert got == {
        None: (Decimal(1), None, "OK"),
        dt.date(2024, 8, 1): (Decimal(5), None, "OK"),
        # Open on the 8th, so not there on the 5th, whatever was promised; the older 100 never counts.
        dt.date(2024, 8, 5): (Decimal(15), None, "NOK"),
        dt.date(2024, 8, 9): (Decimal(18), Decimal(5), "NOK"),
    }
