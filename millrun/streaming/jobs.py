"""Streaming jobs over raw extract rows.

Each job class takes the folder where it keeps its state (stream checkpoint
and batch logs; shared storage on a cluster), exposes :meth:`run` to process a
streaming source of raw rows (by default everything available, then stop) and
:meth:`result` to read the current answer.  Calling :meth:`run` again with a
new source over the same landing folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrun import config
from millrun.functions.parsing import moment
from millrun.operators.steps import FIRST_OPEN, state_of, step_summary
from millrun.operators.typing import typed as typed_columns
from millrun.plans import clean as cl
from millrun.plans.incremental import ScheduleMerge
from millrun.sources import specs
from millrun.sources.batchlog import BATCH, BatchLog


class StreamJob:
    """Shared plumbing: foreachBatch into batch logs, checkpointed, trigger once-available.

    After every ``compact_every`` micro-batches the small files of the logs are merged.
    """

    name = "stream"
    compact_every = 20

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.checkpoint = f"{self.state_dir}/checkpoint"
        self._logs: dict[str, BatchLog] = {}

    def log(self, name: str) -> BatchLog:
        return self._logs.setdefault(name, BatchLog(self.spark, f"{self.state_dir}/{name}"))

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            for log in self._logs.values():
                log.compact()

    def prepare(self, source: DataFrame) -> DataFrame:
        """Streaming transformation before each micro-batch is handed to :meth:`process`."""
        return source

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self, source: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the stream; with ``available_now`` process what is there, then return."""
        writer = (
            self.prepare(source)
            .writeStream.queryName(f"{self.name}_{abs(hash(self.state_dir)) % 10**8}")
            .foreachBatch(self._step)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute"
        )
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query


def _entry_time(df: DataFrame) -> DataFrame:
    return df.withColumn("_entry", moment("dt_hora_registro"))


def _once(log: BatchLog, keys) -> DataFrame:
    """The log's rows, each item once.

    Copies of an item are identical, entry time included.  They may arrive in
    any order and any time apart, so they are dropped when the log is read.
    """
    return log.read().dropDuplicates([*keys, "_entry"])


class DailyDemandStream(StreamJob):
    """Pending component demand per (material, plant, need date), every arriving row counted."""

    name = "daily_demand"
    KEY = ["cod_material", "cod_centro", "dt_necessidade"]

    def process(self, batch, batch_id):
        typed = cl.clean_order_components(batch)
        part = typed.groupBy(*self.KEY).agg(F.sum("nr_qtd_pendente").alias("_s"))
        self.log("partials").write(part, batch_id)

    def result(self) -> DataFrame:
        return self.log("partials").read().groupBy(*self.KEY).agg(
            F.sum("_s").cast(config.TOTAL).alias("nr_demanda")
        )


class ShippedByStatusStream(StreamJob):
    """Shipped quantity per (document, stripped item, status), every arriving row counted."""

    name = "shipped_by_status"
    KEY = ["cod_doc_compras", "cod_item_doc_compras", "ds_status_recebimento"]

    def process(self, batch, batch_id):
        typed = cl.clean_inbound_shipments(batch)
        part = typed.groupBy(*self.KEY).agg(F.sum("nr_quantidade_remessa").alias("_s"))
        self.log("partials").write(part, batch_id)

    def result(self) -> DataFrame:
        return self.log("partials").read().groupBy(*self.KEY).agg(
            F.sum("_s").cast(config.TOTAL).alias("nr_quantidade_remessa")
        )


class NetBlocksStream(StreamJob):
    """Running net quality-blocked quantity per (material, plant); each document item once."""

    name = "net_blocks"
    ITEM = ["cod_documento_material", "cod_item_documento_material"]
    KEY = ["cod_material", "cod_centro"]

    def process(self, batch, batch_id):
        typed = typed_columns(_entry_time(batch), specs.QUALITY_BLOCKS, extra=("_entry",))
        items = typed.select(*self.ITEM, *self.KEY, "nr_quantidade", "_entry")
        self.log("items").write(items.dropDuplicates([*self.ITEM, "_entry"]), batch_id)

    def result(self) -> DataFrame:
        return _once(self.log("items"), self.ITEM).groupBy(*self.KEY).agg(
            F.sum("nr_quantidade").cast(config.TOTAL).alias("nr_liquido"), F.count(F.lit(1)).alias("n_itens")
        )


class WriteDownsStream(StreamJob):
    """Daily write-down totals per (material, plant, posting day), late postings included.

    With ``max_delay_days`` set, an item entered more than that many days after
    its posting day (or without posting day) is kept out of the totals and
    written to the ``late_rows`` log instead.
    """

    name = "write_downs"
    ITEM = ["cod_documento_material", "cod_item_documento_material", "cod_ano_documento_material"]
    KEY = ["cod_material", "cod_centro", "dt_lancamento"]

    def __init__(self, spark, state_dir, max_delay_days: int | None = None):
        super().__init__(spark, state_dir)
        self.max_delay_days = max_delay_days

    def process(self, batch, batch_id):
        batch = _entry_time(batch).dropDuplicates([*self.ITEM, "_entry"])
        typed = typed_columns(batch, specs.STOCK_ADJUSTMENTS, extra=("_entry",))
        if self.max_delay_days is not None:
            late = F.col("dt_lancamento").isNull() | (
                F.to_date("_entry") > F.date_add("dt_lancamento", self.max_delay_days)
            )
            typed = typed.withColumn("_late", F.coalesce(late, F.lit(True)))
            self.log("late_rows").write(typed.where("_late").drop("_late"), batch_id)
            typed = typed.where(~F.col("_late"))
        rows = typed.where((F.col("ds_ajuste") == config.WRITE_DOWN) & F.col("dt_lancamento").isNotNull())
        self.log("items").write(rows.select(*self.ITEM, *self.KEY, "nr_quantidade", "_entry"), batch_id)

    def result(self) -> DataFrame:
        return _once(self.log("items"), self.ITEM).groupBy(*self.KEY).agg(
            (-F.sum("nr_quantidade")).cast(config.TOTAL).alias("nr_quantidade"), F.count(F.lit(1)).alias("n_itens")
        )

    def late_rows(self) -> DataFrame:
        return _once(self.log("late_rows"), self.ITEM).drop(BATCH)


class ScheduleUpsertStream(StreamJob):
    """Current schedule: newest extracted version per line wins, whatever the arrival order.

    Each micro-batch is merged into the stored schedule by line key, so an older
    version arriving late never replaces a newer one and replaying a batch
    changes nothing.  :meth:`publish` copies the current schedule to a catalog table.
    """

    name = "schedule_upsert"

    def __init__(self, spark, state_dir, as_of=config.AS_OF):
        super().__init__(spark, state_dir)
        self.as_of = as_of
        self.schedule = ScheduleMerge(spark, self.state_dir)

    def process(self, batch, batch_id):
        self.schedule.merge(cl.clean_schedule_lines(batch, self.as_of), batch_id)

    def result(self) -> DataFrame:
        return self.schedule.current()

    def publish(self, store, name: str = "current_schedule") -> DataFrame:
        return store.write(self.result(), name)


class OperationStatesStream(StreamJob):
    """Every routing row's state, kept current as rows of an order keep arriving.

    A row's state depends on its own fields and on one number of its order:
    the lowest open step.  Each micro-batch appends its rows to a rows log and
    its per-order partial lowest open step to a summary log (both written
    under the batch id, so a replayed batch replaces itself); the work per
    batch follows the batch's size, not the history.  :meth:`result` combines
    the summaries (a minimum per order, partially aggregated) and joins them
    to every stored row, so a new row that opens a lower step restates the
    earlier rows of its order the next time the states are read.
    """

    name = "operation_states"
    COLUMNS = ["cod_ordem", "cod_operacao", "ds_status_operacao", "dt_data_fim_real_operacao"]

    def process(self, batch, batch_id):
        rows = batch.select(*self.COLUMNS)
        self.log("rows").write(rows, batch_id)
        self.log("summaries").write(step_summary(rows).select("cod_ordem", FIRST_OPEN), batch_id)

    def result(self) -> DataFrame:
        rows = self.log("rows").read().drop(BATCH)
        first_open = self.log("summaries").read().groupBy("cod_ordem").agg(F.min(FIRST_OPEN).alias(FIRST_OPEN))
        joined = rows.join(first_open, on="cod_ordem", how="left")
        state = state_of(F.col("cod_ordem"), F.col("cod_operacao"), F.col("ds_status_operacao"),
                         F.col("dt_data_fim_real_operacao"), F.col(FIRST_OPEN))
        return joined.select(*self.COLUMNS, state.alias("ds_classificacao_operacao"))


class RawIngestStream(StreamJob):
    """Append landed text files of one extract to its raw table, each file exactly once.

    The raw table is a batch log (text columns plus ``_batch``); a file log
    records which files each batch loaded and how many rows each had.
    """

    name = "raw_ingest"

    def __init__(self, spark, state_dir, table: str):
        super().__init__(spark, state_dir)
        self.table = table

    def prepare(self, source):
        return source.withColumn("_file", F.input_file_name())

    def process(self, batch, batch_id):
        batch = batch.persist()
        self.log("files").write(
            batch.groupBy("_file").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")), batch_id
        )
        self.log("table").write(batch.drop("_file"), batch_id)
        batch.unpersist()

    def raw_table(self) -> DataFrame:
        return self.log("table").read().drop(BATCH)

    def result(self) -> DataFrame:
        files = self.log("files").read()
        return files.agg(
            F.countDistinct("_file").cast("bigint").alias("n_arquivos"),
        ).select(F.lit(self.table).alias("table_name"), "n_arquivos").join(
            self.raw_table().agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).withColumn(
                "table_name", F.lit(self.table)
            ),
            on="table_name",
        )


