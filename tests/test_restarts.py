"""Stored jobs survive stops: reruns give identical tables, replays count once, loads skip what exists."""

import datetime as dt
import os
import shutil
import tempfile
import threading
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrun.plans import availability as av
from millrun.plans import clean as cl
from millrun.plans import refresh as rf
from millrun.plans.availability import material_availability
from millrun.plans.incremental import IncrementalAvailability, ScheduleChanges, ScheduleMerge, _newest_versions
from millrun.plans.delivery import LATEST_COLUMNS, latest_versions
from millrun.sources import specs
from millrun.sources.batchlog import BATCH, BatchLog
from millrun.sources.extracts import read_extract
from millrun.sources.extracts import read_csv_extract
from millrun.sources.store import TableStore, for_each_at_once
from millrun.streaming import WriteDownsStream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def text_extracts(spark, tiny_dir):
    """The small sample written as ';'-separated text extracts with a header."""
    folder = tempfile.mkdtemp(prefix="millrun-text-")
    for n in specs.EXTRACTS:
        (read_extract(spark, tiny_dir, n).coalesce(1).write.option("header", "true").option("sep", ";")
         .option("nullValue", "").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(rf.extract_file(folder, n)))
    return folder


class Stop(RuntimeError):
    pass


def _streamed(table):
    """Raw columns that the streams read: those of the cleaning job and the entry time."""
    return *specs.required_raw_columns(table), "dt_hora_registro"


def test_refresh_all_layers_restarts_to_the_same_tables(spark, text_extracts, monkeypatch):
    whole_root = tempfile.mkdtemp(prefix="millrun-whole-")
    rf.refresh_all_layers(spark, text_extracts, whole_root, prefix="w_")

    root = tempfile.mkdtemp(prefix="millrun-stopped-")
    real_write = TableStore.write
    # 26 table writes in all; each attempt stops after a few more of them.
    for stop_after in (5, 9, 7):
        calls = {"n": 0}

        def stopping_write(self, df, name, schema=None):
            calls["n"] += 1
            if calls["n"] > stop_after:
                raise Stop(name)
            return real_write(self, df, name, schema)

        monkeypatch.setattr(TableStore, "write", stopping_write)
        with pytest.raises(Stop):
            rf.refresh_all_layers(spark, text_extracts, root, prefix="s_")
    monkeypatch.setattr(TableStore, "write", real_write)
    summary = rf.refresh_all_layers(spark, text_extracts, root, prefix="s_")

    assert {r.table_name for r in summary.collect()} == set(rf.ANALYSES)
    for layer, names in (("raw", specs.EXTRACTS), ("clean", specs.EXTRACTS), ("analyses", rf.ANALYSES)):
        whole = TableStore(spark, whole_root, f"w_{layer}")
        stopped = TableStore(spark, root, f"s_{layer}")
        for n in names:
            assert _rows(stopped.read(n)) == _rows(whole.read(n)), (layer, n)


def test_a_finished_refresh_is_followed_by_a_fresh_one(spark, text_extracts):
    """A later call with changed files loads them, also when the folder is written with a slash at its end."""
    folder, root = tempfile.mkdtemp(prefix="millrun-new-files-"), tempfile.mkdtemp(prefix="millrun-daily-")
    shutil.copytree(text_extracts, folder, dirs_exist_ok=True)
    rf.refresh_all_layers(spark, folder, root, prefix="d_")
    raw = TableStore(spark, root, "d_raw")
    before = raw.read("calendar_days").count()
    fewer = read_csv_extract(spark, rf.extract_file(text_extracts, "calendar_days")).limit(5)
    fewer.write.mode("overwrite").option("header", "true").option("sep", ";").csv(rf.extract_file(folder, "calendar_days"))
    rf.refresh_all_layers(spark, folder + "/", root, prefix="d_")
    assert before > 5 and raw.read("calendar_days").count() == 5


def test_a_result_survives_the_next_version_of_its_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="millrun-versions-"), "versions")
    first = store.write(spark.range(3), "t")
    second = store.write(first.selectExpr("id + 10 AS id", "'x' AS more"), "t")  # reads the table it replaces
    with pytest.raises(Exception):
        store.write(spark.range(3).selectExpr("raise_error('stopped') AS id"), "t")
    store.append(second.limit(1), "t")
    assert _rows(first) == [(0,), (1,), (2,)] and store.read("t").count() == 4


def test_readers_always_find_a_whole_version(spark):
    """While a table is replaced again and again, every read gives all rows of one version."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="millrun-versions-"), "always_there")
    store.write(spark.range(100).selectExpr("0 AS version"), "t")
    seen, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            try:
                seen.append([(r.version, r["count"]) for r in store.read("t").groupBy("version").count().collect()])
            except Exception as e:
                seen.append(repr(e))

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 8):
        store.write(spark.range(100).selectExpr(f"{n} AS version"), "t")
    stop.set()
    reader.join()
    assert seen and all(len(s) == 1 and s[0][1] == 100 for s in seen), seen


def test_versions_are_listed_restored_and_removed(spark):
    root = tempfile.mkdtemp(prefix="millrun-versions-")
    store = TableStore(spark, root, "kept_versions")
    for n in (1, 2):
        store.write(spark.range(n), "t")
    with pytest.raises(Exception, match="stopped"):
        store.write(spark.range(3).selectExpr("raise_error('stopped') AS id"), "t")
    assert (store.versions("t"), store.current_version("t"), store.read("t").count()) == ([1, 2], 2, 2)
    assert store.restore("t", 1).count() == 1
    store.remove_versions("t", [1])
    assert store.current_version("t") == store.versions("t")[-1] and store.read("t").count() == 1
    for kept in ([store.current_version("t")], [1]):
        with pytest.raises(ValueError):
            store.remove_versions("t", kept)
    with pytest.raises(ValueError, match="not written here"):
        TableStore(spark, root, "kept_versions").remove_versions("t", [2])
    with pytest.raises(KeyError):
        store.restore("t", 1)
    assert store.read_version("t", 2).count() == 2


def test_load_raw_extracts_twice_gives_identical_tables(spark, text_extracts):
    raw = TableStore(spark, tempfile.mkdtemp(prefix="millrun-raw-"), "raw_twice")
    first = _rows(rf.load_raw_extracts(spark, text_extracts, raw))
    snapshot = {n: _rows(raw.read(n)) for n in specs.EXTRACTS}
    assert _rows(rf.load_raw_extracts(spark, text_extracts, raw)) == first
    assert {n: _rows(raw.read(n)) for n in specs.EXTRACTS} == snapshot
    for n in specs.EXTRACTS:
        assert all(f.dataType.simpleString() == "string" for f in raw.read(n).schema.fields)


def test_tables_that_do_not_read_each_other_are_written_side_by_side(spark, text_extracts, monkeypatch):
    """The first write goes on only once a second one has begun."""
    real_write, begun, two = TableStore.write, [], threading.Event()

    def write(self, df, name, schema=None):
        begun.append(name)
        if len(begun) > 1:
            two.set()
        assert two.wait(30), "no second table is written beside the first"
        return real_write(self, df, name, schema)

    monkeypatch.setattr(TableStore, "write", write)
    raw = TableStore(spark, tempfile.mkdtemp(prefix="millrun-beside-"), "raw_beside")
    found = rf.load_raw_extracts(spark, text_extracts, raw, ("calendar_days", "supplier_master"))
    assert {r.table_name for r in found.collect()} == {"calendar_days", "supplier_master"}


def test_jobs_that_end_beside_a_failed_one_are_still_reported():
    begun, failed, done = [], threading.Event(), []

    def job(n):
        begun.append(n)
        if n == 1:
            failed.set()
            raise Stop(n)
        assert failed.wait(30)
        time.sleep(0.05)

    with pytest.raises(Stop):
        for_each_at_once(range(20), job, done.append, at_once=2)
    assert {0, 1} <= set(begun) and len(begun) < 20
    assert set(done) == set(begun) - {1}


def test_load_missing_extracts_leaves_existing_tables(spark, text_extracts, tiny_dir):
    raw = TableStore(spark, tempfile.mkdtemp(prefix="millrun-missing-"), "raw_missing").create()
    raw.write(read_extract(spark, tiny_dir, "order_headers").limit(10), "order_headers")
    kept = _rows(raw.read("order_headers"))
    out = {r.table_name: r for r in rf.load_missing_extracts(spark, text_extracts, raw).collect()}
    assert out["order_headers"].loaded is False and out["order_headers"].row_count == 10
    assert _rows(raw.read("order_headers")) == kept
    others = [n for n in specs.EXTRACTS if n != "order_headers"]
    assert all(out[n].loaded for n in others)
    assert out["stock_positions"].row_count == read_extract(spark, tiny_dir, "stock_positions").count()


def test_batch_log_replay_replaces_itself(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="millrun-log-") + "/log")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    log.write(df, 1)
    log.write(df, 2)
    log.write(df, 1)
    assert log.read().count() == 4


def _schedule_row(doc, line, etl, balance):
    values = dict.fromkeys(LATEST_COLUMNS)
    values.update(cod_documento_compras=doc, cod_item_documento_compras="10", cod_divisao_remessa=line,
                  etl_date=etl, nr_saldo_divisao=Decimal(balance), cod_material="M1", cod_centro="P1")
    return tuple(values[c] for c in LATEST_COLUMNS)


SCHEDULE_SCHEMA = (
    "cod_documento_compras string, cod_item_documento_compras string, cod_divisao_remessa string, "
    "cod_fornecedor string, cod_material string, cod_centro string, ds_status_remessa string, "
    "dt_data_remessa date, etl_date timestamp, nr_qtd_divisao decimal(18,3), nr_qtd_fornecida decimal(18,3), "
    "nr_saldo_divisao decimal(18,3)"
)


def test_merged_schedule_batches_are_sorted_once(spark, capsys):
    rows = spark.range(6).select(*[
        F.timestamp_seconds("id").alias(c) if c == "etl_date" else (F.col("id") % 3).cast("string").alias(c)
        for c in LATEST_COLUMNS])
    newest = _newest_versions(rows)
    newest.explain()
    assert capsys.readouterr().out.count("- Sort [") == 1
    assert sorted(map(tuple, newest.collect())) == sorted(map(tuple, rows.where("id > 2").collect()))


def test_schedule_merge_never_lets_an_older_version_win(spark):
    old, new = dt.datetime(2024, 8, 1, 6), dt.datetime(2024, 8, 8, 6)
    b1 = spark.createDataFrame([_schedule_row("D1", "1", old, 50), _schedule_row("D1", "2", old, 20)],
                               SCHEDULE_SCHEMA)
    b2 = spark.createDataFrame([_schedule_row("D1", "1", new, 30), _schedule_row("D2", "1", new, 5)],
                               SCHEDULE_SCHEMA)
    b3 = spark.createDataFrame([_schedule_row("D1", "1", old, 99)], SCHEDULE_SCHEMA)  # an old version, late
    merge = ScheduleMerge(spark, tempfile.mkdtemp(prefix="millrun-merge-"))
    merge.merge(b1, 1)
    merge.merge(b2, 2)
    once = _rows(merge.current())
    assert _rows(merge.log.read().drop(BATCH)) == once  # the stored table itself holds one row per line
    merge.merge(b2, 2)
    assert _rows(merge.current()) == once
    merge.merge(b3, 3)
    current = {(r.cod_documento_compras, r.cod_divisao_remessa): r.nr_saldo_divisao for r in merge.current().collect()}
    assert current == {("D1", "1"): Decimal(30), ("D1", "2"): Decimal(20), ("D2", "1"): Decimal(5)}
    assert _rows(merge.current()) == _rows(latest_versions(b1.unionByName(b2).unionByName(b3)))


def test_schedule_changes_survive_a_stop_and_a_repeat(spark, monkeypatch):
    """Made-up extracts of three days: a line is added, changed, dropped and comes back; nothing is noted twice."""
    def extract(*lines):
        return spark.createDataFrame([(d, "10", None, bal, text, "x") for d, bal, text in lines], (
            "cod_documento_compras string, cod_item_documento_compras string, cod_divisao_remessa string, "
            "nr_saldo_divisao string, cod_material string, etl_date string"))

    days = [(dt.date(2024, 8, 1), extract(("A", "5", "m"), ("B", "1,5", None))),
            (dt.date(2024, 8, 2), extract(("A", "5", "m"), ("B", "1,5", ""), ("C", "7", "m"))),
            (dt.date(2024, 8, 3), extract(("B", "2", ""))),
            (dt.date(2024, 8, 5), extract(("A", "5", "m"), ("B", "2", "")))]
    job = ScheduleChanges(spark, tempfile.mkdtemp(prefix="millrun-changes-"), compact_every=2)
    for day, rows in days:
        with monkeypatch.context() as m:
            m.setattr(job.lines, "write", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError):
                job.take(rows, day)
        job.take(rows, day)
        job.take(rows, day)
    job.take(days[1][1], days[1][0])  # an older extract again
    got = sorted((r.dt_extracao.day, r.cod_documento_compras, r.ds_mudanca, r.nr_saldo_anterior, r.nr_saldo_atual)
                 for r in job.read().collect())
    d = Decimal
    assert got == [(1, "A", "Nova", None, d(5)), (1, "B", "Nova", None, d("1.5")), (2, "B", "Alterada", d("1.5"), d("1.5")),
                   (2, "C", "Nova", None, d(7)), (3, "A", "Removida", d(5), None), (3, "B", "Alterada", d("1.5"), d(2)),
                   (3, "C", "Removida", d(7), None), (5, "A", "Nova", None, d(5))]


def _adjustment(item, label, posted, entered, qty):
    # Made-up adjustment postings for the test.
    values = dict.fromkeys(_streamed("stock_adjustments"))
    values.update(cod_documento_material="49000001", cod_item_documento_material=item,
                  cod_ano_documento_material="2024", cod_material="M1", cod_centro="P1", ds_ajuste=label,
                  dt_lancamento=posted, dt_hora_registro=entered, nr_quantidade=qty)
    return values


def _land(spark, folder, rows):
    cols = list(_streamed("stock_adjustments"))
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    df.coalesce(1).write.mode("append").parquet(folder)
    return df.schema


@pytest.mark.parametrize("max_delay", [None, 7])
def test_write_down_stream_resumes_without_double_counting(spark, max_delay):
    state = tempfile.mkdtemp(prefix="millrun-stream-")
    landing = os.path.join(state, "landing")
    first = [
        _adjustment("0001", "Negativo", "01/08/2024", "01/08/2024 10:00", "-5"),
        _adjustment("0003", "Positivo", "01/08/2024", "01/08/2024 11:00", "8"),
        _adjustment("0004", "Negativo", None, "02/08/2024 09:00", "-3"),
    ]
    second = [
        _adjustment("0001", "Negativo", "01/08/2024", "01/08/2024 10:00", "-5"),  # delivered again
        _adjustment("0002", "Negativo", "01/08/2024", "20/08/2024 09:00", "-7"),  # entered 19 days late
    ]
    schema = _land(spark, landing, first)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    WriteDownsStream(spark, state, max_delay_days=max_delay).run(reader.parquet(landing))
    _land(spark, landing, second)
    job = WriteDownsStream(spark, state, max_delay_days=max_delay)  # a new job object: a restart
    job.run(reader.parquet(landing))
    job.run(reader.parquet(landing))  # nothing new: nothing changes

    got = [(r.dt_lancamento, r.nr_quantidade, r.n_itens) for r in job.result().collect()]
    if max_delay is None:
        assert got == [(dt.date(2024, 8, 1), Decimal(12), 2)]
    else:
        assert got == [(dt.date(2024, 8, 1), Decimal(5), 1)]
        assert sorted(r.cod_item_documento_material for r in job.late_rows().collect()) == ["0002", "0004"]


def test_write_downs_entered_earlier_but_arriving_later_count(spark):
    state = tempfile.mkdtemp(prefix="millrun-order-")
    landing = os.path.join(state, "landing")
    job = WriteDownsStream(spark, state, max_delay_days=30)
    for item, entered in (("0001", "20/08/2024 10:00"), ("0002", "01/08/2024 10:00"), ("0002", "01/08/2024 10:00")):
        schema = _land(spark, landing, [_adjustment(item, "Negativo", "01/08/2024", entered, "-5")])
        job.run(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing))
    assert [(r.nr_quantidade, r.n_itens) for r in job.result().collect()] == [(Decimal(10), 2)]
    assert job.late_rows().count() == 0  # nothing was late: the log is empty, and readable


@pytest.mark.parametrize("compact_every", [1, 20])
def test_incremental_availability_rewrites_only_touched_pairs(spark, compact_every):
    stock_schema = ("cod_material string, cod_centro string, cod_deposito string, ds_classe_estoque string, "
                    "nr_qtd_estoque decimal(18,3)")
    comp_schema = "cod_material string, cod_centro string, dt_necessidade date, nr_qtd_pendente decimal(18,3)"
    names, free = [None, *(f"M{i}" for i in range(9))], "Utilização Livre"
    comps1 = spark.createDataFrame([(m, "P1", dt.date(2024, 8, 1), Decimal(4)) for m in names], comp_schema)
    stock2 = spark.createDataFrame([(m, "P1", "0001", free, Decimal(10)) for m in names], stock_schema)
    stock3 = spark.createDataFrame([("M0", "P1", "1100", free, Decimal(1))], stock_schema)
    comps3 = spark.createDataFrame([("M0", "P1", dt.date(2024, 8, 9), Decimal(9)), ("M0", "P1", None, Decimal(2)),
                                    (None, "P1", dt.date(2024, 8, 1), Decimal(3))], comp_schema)

    job = IncrementalAvailability(spark, tempfile.mkdtemp(prefix="millrun-incr-"), compact_every)
    job.apply(None, comps1, 1)  # no stock has arrived yet
    assert {r.ds_disponibilidade for r in job.read().collect()} == {"NOK"}
    job.apply(stock2, None, 2)
    for _ in range(2):  # applying a batch again changes nothing
        job.apply(stock3, comps3, 3)
        full = material_availability(stock2.unionByName(stock3), comps1.unionByName(comps3))
        assert _rows(job.read()) == _rows(full)
    if compact_every > 1:
        assert {r.cod_material for r in job.results.read().where(F.col(BATCH) == 3).collect()} == {None, "M0"}


def _files(df):
    return df.select(F.input_file_name()).distinct().count()


def test_compaction_keeps_rows_and_survives_a_stop(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="millrun-compact-") + "/log")
    batch = spark.createDataFrame([(None, "a"), (2, ""), (2, "")], "x int, y string").repartition(3)
    for n in range(3):
        log.write(batch, n)
    rows, files = _rows(log.read().drop(BATCH)), _files(log.read())
    with pytest.raises(Exception):
        log.compact(lambda df: df.withColumn("x", F.raise_error(F.lit("stopped")).cast("int")))
    assert _rows(log.read().drop(BATCH)) == rows
    assert not log.compact(every=4) and log.compact() and not log.compact()
    log.write(batch, 2)  # replayed after it was merged
    assert _rows(log.read().drop(BATCH)) == rows and _files(log.read()) < files
    log.write(batch, 3)
    assert log.read().count() == 12 and log.compact() and log.read().count() == 12


def test_stream_results_stay_the_same_when_logs_are_compacted(spark, monkeypatch):
    monkeypatch.setattr(WriteDownsStream, "compact_every", 1)
    test_write_downs_entered_earlier_but_arriving_later_count(spark)
    test_write_down_stream_resumes_without_double_counting(spark, 7)


def test_operation_states_restate_earlier_rows(spark):
    from millrun.streaming import OperationStatesStream
    from millrun.plans.clean import classify_operation_steps

    state = tempfile.mkdtemp(prefix="millrun-ops-")
    landing = os.path.join(state, "landing")
    cols = [c.raw for c in specs.ORDER_OPERATIONS if c.raw is not None]

    def land(rows):
        values = [tuple(dict(zip(("cod_ordem", "cod_operacao", "ds_status_operacao",
                                  "dt_data_fim_real_operacao"), r)).get(c) for c in cols) for r in rows]
        df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in cols))
        df.coalesce(1).write.mode("append").parquet(landing)
        return df.schema

    first = [("O1", "0020", "LIB", None), ("O1", "0030", "CRTD", None), ("O2", "0010", "LIB", "01/08/2024"),
             (None, "0010", "LIB", None)]
    second = [("O1", "0010", "LIB", None), ("O2", "0020", "LIB ELIM", None)]
    schema = land(first)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    OperationStatesStream(spark, state).run(reader.parquet(landing))
    before = {(r.cod_ordem, r.cod_operacao): r.ds_classificacao_operacao
              for r in OperationStatesStream(spark, state).result().collect()}
    assert before[("O1", "0020")] == "Em Processo"
    land(second)
    job = OperationStatesStream(spark, state)
    job.run(reader.parquet(landing))
    job.run(reader.parquet(landing))
    after = {(r.cod_ordem, r.cod_operacao): r.ds_classificacao_operacao for r in job.result().collect()}
    # Step 0010 of O1 arrived later and is now the first open step: 0020 is restated.
    assert after[("O1", "0010")] == "Em Processo" and after[("O1", "0020")] == "Não Iniciado"
    assert after[("O2", "0020")] == "Encerrado" and after[(None, "0010")] is None
    whole = spark.read.parquet(landing)
    assert _rows(job.result()) == _rows(classify_operation_steps(whole))


def test_raw_ingest_loads_each_landed_file_once(spark):
    from millrun.streaming import RawIngestStream

    state = tempfile.mkdtemp(prefix="millrun-ingest-")
    landing = os.path.join(state, "landing")
    os.makedirs(landing)

    def land(i, rows):
        # Made-up extract files for the test; the value keeps its leading zeros and spaces.
        with open(os.path.join(landing, f"part-{i:02d}.csv"), "w", encoding="utf-8") as f:
            f.write("cod_material;cod_centro;nr_quantidade\n")
            for m, p, qty in rows:
                f.write(f"{m};{p};{qty}\n")

    land(0, [("000123", "P1", "1,5"), ("000124", "P1", " 2")])
    land(1, [("000123", "P1", "1,5")])
    schema = "cod_material string, cod_centro string, nr_quantidade string"
    reader = spark.readStream.schema(schema).option("sep", ";").option("header", "true") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .option("maxFilesPerTrigger", 1)
    RawIngestStream(spark, state, "stock_adjustments").run(reader.csv(landing))
    land(2, [("000125", "P2", "3")])
    job = RawIngestStream(spark, state, "stock_adjustments")  # a restart
    job.run(reader.csv(landing))
    job.run(reader.csv(landing))
    (r,) = job.result().collect()
    assert (r.table_name, r.n_arquivos, r.row_count) == ("stock_adjustments", 3, 4)
    assert sorted(tuple(x) for x in job.raw_table().collect()) == [
        ("000123", "P1", "1,5"), ("000123", "P1", "1,5"), ("000124", "P1", " 2"), ("000125", "P2", "3")]


def test_net_block_stream_counts_a_repeated_item_once(spark):
    from millrun.streaming import NetBlocksStream

    state = tempfile.mkdtemp(prefix="millrun-blocks-")
    landing = os.path.join(state, "landing")
    cols = list(_streamed("quality_blocks"))

    def land(rows):
        # Made-up block and release postings for the test.
        data = []
        for doc, item, qty, entered in rows:
            v = dict.fromkeys(cols)
            v.update(cod_documento_material=doc, cod_item_documento_material=item, cod_material="M1",
                     cod_centro="P1", nm_usuario="usr01", cod_tipo_movimento="344" if qty[0] != "-" else "343",
                     dt_lancamento_documento="01/08/2024", nr_quantidade=qty, dt_hora_registro=entered)
            data.append(tuple(v[c] for c in cols))
        df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))
        df.coalesce(1).write.mode("append").parquet(landing)
        return df.schema

    schema = land([("Q1", "0001", "10", "01/08/2024 08:00"), ("Q2", "0001", "-4", "01/08/2024 09:00")])
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    NetBlocksStream(spark, state).run(reader.parquet(landing))
    land([("Q1", "0001", "10", "01/08/2024 08:00"), ("Q3", "0001", "1", "02/08/2024 08:00")])
    job = NetBlocksStream(spark, state)
    job.run(reader.parquet(landing))
    (r,) = job.result().collect()
    assert (r.cod_material, r.nr_liquido, r.n_itens) == ("M1", Decimal(7), 3)


def _land_raw(spark, folder, table, rows):
    cols = list(specs.required_raw_columns(table))
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))
    df.coalesce(1).write.mode("append").parquet(folder)
    return df.schema


def test_schedule_upsert_stream_keeps_the_newest_version(spark):
    from millrun.streaming import ScheduleUpsertStream

    state = tempfile.mkdtemp(prefix="millrun-upsert-")
    landing = os.path.join(state, "landing")

    def line(no, etl, balance):
        # Made-up schedule line versions for the test.
        return dict(cod_documento_compras="PO5", cod_item_documento_compras="10", cod_divisao_remessa=no,
                    cod_fornecedor="S1", cod_material="M1", cod_centro="P1", dt_data_remessa="20/08/2024",
                    etl_date=etl, nr_saldo_divisao=balance)

    schema = _land_raw(spark, landing, "schedule_lines", [line("1", "08/08/2024 06:00", "3"),
                                                          line("2", "01/08/2024 06:00", "9")])
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    ScheduleUpsertStream(spark, state).run(reader.parquet(landing))
    # An older version of line 1 arrives after the newer one; line 2 gets a newer version.
    _land_raw(spark, landing, "schedule_lines", [line("1", "01/08/2024 06:00", "50"), line("2", "08/08/2024 06:00", "4")])
    job = ScheduleUpsertStream(spark, state)
    job.run(reader.parquet(landing))
    got = {r.cod_divisao_remessa: r.nr_saldo_divisao for r in job.result().collect()}
    assert got == {"1": Decimal(3), "2": Decimal(4)}


def test_daily_demand_stream_matches_the_batch_job(spark):
    from millrun.streaming import DailyDemandStream

    state = tempfile.mkdtemp(prefix="millrun-demand-")
    landing = os.path.join(state, "landing")

    def comp(i, material, day, qty):
        # Made-up component rows for the test, NULL material and need date included.
        return dict(cod_ordem="O1", cod_reserva=f"R{i}", cod_item_reserva="0001", cod_material=material,
                    cod_centro="P1", dt_necessidade=day, nr_qtd_pendente=qty)

    first = [comp(1, "M1", "01/08/2024", "2"), comp(2, None, "01/08/2024", "1"), comp(3, "M1", None, "4")]
    second = [comp(4, "M1", "01/08/2024", "3"), comp(5, None, "01/08/2024", None), comp(3, "M1", None, "4")]
    schema = _land_raw(spark, landing, "order_components", first)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    DailyDemandStream(spark, state).run(reader.parquet(landing))
    _land_raw(spark, landing, "order_components", second)
    job = DailyDemandStream(spark, state)
    job.run(reader.parquet(landing))
    job.run(reader.parquet(landing))
    batch = av.daily_demand(cl.clean_order_components(spark.read.parquet(landing)))
    assert _rows(job.result()) == _rows(batch)
    assert {(r.cod_material, r.dt_necessidade): r.nr_demanda for r in job.result().collect()} == {
        ("M1", dt.date(2024, 8, 1)): Decimal(5), (None, dt.date(2024, 8, 1)): Decimal(1), ("M1", None): Decimal(8)}


def test_shipped_by_status_stream_counts_every_row(spark):
    from millrun.plans import delivery as dl
    from millrun.streaming import ShippedByStatusStream

    state = tempfile.mkdtemp(prefix="millrun-shipped-")
    landing = os.path.join(state, "landing")

    def ship(status, qty):
        # Made-up shipments for the test; the item code loses its leading zeros when typed.
        return dict(cod_doc_compras="PO1", cod_item_doc_compras="00010", cod_material="M1", cod_centro="P1",
                    ds_status_recebimento=status, nr_quantidade_remessa=qty)

    schema = _land_raw(spark, landing, "inbound_shipments", [ship("AvPed", "6"), ship("AvPed ", "1")])
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    ShippedByStatusStream(spark, state).run(reader.parquet(landing))
    _land_raw(spark, landing, "inbound_shipments", [ship("AvPed", "6"), ship("AvTran", None)])
    job = ShippedByStatusStream(spark, state)
    job.run(reader.parquet(landing))
    got = {(r.cod_item_doc_compras, r.ds_status_recebimento): r.nr_quantidade_remessa for r in job.result().collect()}
    # Shipments have no item key, so the repeated row counts twice; trailing spaces keep statuses apart.
    assert got == {("10", "AvPed"): Decimal(12), ("10", "AvPed "): Decimal(1), ("10", "AvTran"): None}
    batch = dl.shipped_by_status(cl.clean_inbound_shipments(spark.read.parquet(landing)))
    assert _rows(job.result()) == _rows(batch)
