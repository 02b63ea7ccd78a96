"""Streaming jobs over arriving transaction files and partner drops.

Stateless streams (bronze landing, validation, payload binding) write with
Spark's Parquet file sink, whose commit log makes every micro-batch land
exactly once across stops and restarts.  The data-quality monitor is a
streaming aggregation (state kept per run date) whose updated rows are
upserted by key.  Loads run in ``foreachBatch``: each step of a micro-batch
is idempotent and recorded under the job's folder, so a re-executed batch
adds nothing twice.

All jobs use ``Trigger.AvailableNow`` by default: they consume everything
that has arrived, in micro-batches, and stop; scheduling them again resumes
from the saved progress.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow import schema as S
from ledgerflow.functions.timefn import utc_date
from ledgerflow.operators import anomalies as A
from ledgerflow.operators import keys as K
from ledgerflow.operators import lateness as L
from ledgerflow.operators import validation as V
from ledgerflow.plans import warehouse as W
from ledgerflow.sources.payloads import ingest_payloads
from ledgerflow.sources.tables import on_dates
from ledgerflow.sources.text_lines import text_lines, with_line_numbers

_MARKS = StructType([StructField("batch_id", LongType(), False), StructField("step", StringType(), False)])


def incoming_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Transaction files as they arrive in ``path``, oldest first."""
    return spark.readStream.schema(S.INCOMING).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _start(writer, available_now: bool = True) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def drain(*queries: StreamingQuery) -> None:
    """Wait until each available-now query has consumed its input and stopped."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(partition)
        .outputMode("append")
    )
    return _start(writer, available_now)


# -- stateless streams -------------------------------------------------------


def land_stream(source: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land every arriving row as received into a bronze folder partitioned by run date."""
    return _file_sink(source, bronze_path, checkpoint, "run_date", available_now)


def validation_stream(
    source: DataFrame, catalog: DataFrame, silver_path: str, quarantine_path: str, checkpoint_root: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Send clean rows to silver and rule-breaking rows, with issues, to quarantine.

    The catalog is a static side of a stream-static join.  Each sink has its
    own commit log, so every input row lands in exactly one sink, once.
    """
    validated = V.with_issues(source, catalog)
    clean = V.clean_columns(validated.where(V.is_clean()))
    rejected = validated.where(~V.is_clean()).select(*[f.name for f in S.QUARANTINE.fields])
    return (
        _file_sink(clean, silver_path, f"{checkpoint_root}/silver", "run_date", available_now),
        _file_sink(rejected, quarantine_path, f"{checkpoint_root}/quarantine", "run_date", available_now),
    )


def payload_line_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Captured partner lines (file_name, line_no, payload, landed_at), one Parquet drop per partner file."""
    return spark.readStream.schema(S.PAYLOAD_LINES).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def payload_stream(
    lines: DataFrame, out_path: str, quarantine_path: str, checkpoint_root: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Bind streamed payload lines; malformed lines go to quarantine, each file once."""
    good, bad = ingest_payloads(lines)
    good = good.withColumn("landed_date", utc_date(F.col("landed_at")))
    bad = bad.withColumn("landed_date", utc_date(F.col("landed_at")))
    return (
        _file_sink(good, out_path, f"{checkpoint_root}/bound", "landed_date", available_now),
        _file_sink(bad, quarantine_path, f"{checkpoint_root}/malformed", "landed_date", available_now),
    )


def payload_file_stream(
    spark: SparkSession, drop_root: str, out_path: str, quarantine_path: str, checkpoint: str, files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Bind the lines of raw partner files of any size as the files land under ``drop_root``.

    A file belongs to one micro-batch as a whole, so its lines are numbered there, although several tasks read them.  The
    file's path below the drop root is its name, and its modification time the landing time.  Each micro-batch has folders
    of its own in both tables, which are replaced when it runs again.
    """
    root = drop_root.rstrip("/") + "/"

    def bind(batch: DataFrame, batch_id: int) -> None:
        lines = with_line_numbers(batch).select(
            F.substring_index("file_path", root, -1).alias("file_name"),
            F.col("line_no").cast("int").alias("line_no"),
            F.regexp_replace("line", "\r$", "").alias("payload"),
            F.col("file_modification_time").alias("landed_at"),
        )
        for rows, path in zip(ingest_payloads(lines), (out_path, quarantine_path)):
            dated = rows.withColumn("landed_date", utc_date(F.col("landed_at")))
            dated.write.mode("overwrite").partitionBy("landed_date").parquet(f"{path}/batch_id={batch_id}")

    source = text_lines(spark.readStream.option("maxFilesPerTrigger", files_per_trigger), drop_root)
    return _start(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(bind), available_now)


# -- data-quality monitor ----------------------------------------------------


def dq_monitor_stream(
    source: DataFrame, catalog: DataFrame, counts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-run-date data-quality counters current as rows stream in.

    A streaming aggregation holds one state row per run date; each
    micro-batch upserts the run dates it changed, carrying their full
    counters, so replaying a batch writes the same values.
    """
    counts = V.dq_counts(V.with_issues(source, catalog))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date")
            .parquet(counts_path)
        )

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _start(writer, available_now)


def read_dq_monitor(spark: SparkSession, counts_path: str) -> DataFrame:
    """The current data-quality record per run date from the monitor's counters."""
    return V.dq_from_counts(spark.read.parquet(counts_path))


# -- loads -------------------------------------------------------------------


class BatchMarks:
    """Steps completed per micro-batch, stored under the job's folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def done(self, batch_id: int) -> set[str]:
        try:
            marks = self.spark.read.schema(_MARKS).parquet(self.path)
        except AnalysisException:
            return set()
        return {r.step for r in marks.where(F.col("batch_id") == batch_id).collect()}

    def mark(self, batch_id: int, step: str) -> None:
        mark = self.spark.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(step).alias("step"))
        mark.write.mode("append").parquet(self.path)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


_INSERTED = StructType(S.CLEAN.fields + [StructField("ingested_at", S.TRANSACTIONS["ingested_at"].dataType)])
_TOTALS = StructType(
    [
        StructField("tx_date", S.CLEAN["tx_date"].dataType),
        StructField("category", StringType()),
        StructField("total_amount", S.DAILY_SUMMARY["total_amount"].dataType),
        StructField("tx_count", LongType()),
        StructField("max_amount", S.DAILY_SUMMARY["max_amount"].dataType),
    ]
)
_ALERTS = StructType(
    [
        StructField("tx_date", S.CLEAN["tx_date"].dataType),
        StructField("anomaly_count", LongType()),
        StructField("status", StringType()),
    ]
)


@dataclass
class LoadJob:
    """First-wins loading of a transaction stream into a warehouse, with running monitors.

    ``root`` holds the job's own state: the rows each micro-batch inserted,
    per-batch category-total deltas, per-date alert status and step marks.
    """

    wh: W.Warehouse
    catalog: DataFrame
    root: str
    alert_threshold: int = S.ALERT_THRESHOLD
    z_threshold: float = S.Z_THRESHOLD

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def inserted(self) -> DataFrame:
        """Every row the stream has inserted, with the micro-batch that inserted it."""
        return _read_or_empty(
            self.spark, f"{self.root}/inserted", StructType(_INSERTED.fields + [StructField("batch_id", LongType())])
        )

    def category_totals(self) -> DataFrame:
        """Running totals per (tx_date, category) of the inserted rows.

        Each micro-batch stores its own small delta; the running total folds
        the deltas (sum, sum, max), so replaying a batch never counts twice.
        """
        deltas = _read_or_empty(self.spark, f"{self.root}/totals", _TOTALS)
        return deltas.groupBy("tx_date", "category").agg(
            F.sum("total_amount").cast(S.DAILY_SUMMARY["total_amount"].dataType).alias("total_amount"),
            F.sum("tx_count").cast("long").alias("tx_count"),
            F.max("max_amount").alias("max_amount"),
        )

    def alerts(self) -> DataFrame:
        return _read_or_empty(self.spark, f"{self.root}/alerts", _ALERTS).select("tx_date", "anomaly_count", "status")

    def _write_alerts(self, rows: DataFrame) -> None:
        status = A.stored_alert_status(rows, self.alert_threshold, self.z_threshold)
        (
            status.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("tx_date")
            .parquet(f"{self.root}/alerts")
        )

    def initialize(self) -> None:
        """Alert status of every stored date before the stream starts (safe to repeat)."""
        marks = BatchMarks(self.spark, f"{self.root}/marks")
        if "alerts" not in marks.done(-1):
            self._write_alerts(self.wh.read("transactions"))
            marks.mark(-1, "alerts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch: insert new ids (first arrival wins), then update monitors."""
        marks = BatchMarks(self.spark, f"{self.root}/marks")
        done = marks.done(batch_id)
        path, totals = f"{self.root}/inserted/batch_id={batch_id}", f"{self.root}/totals/batch_id={batch_id}"
        if "select" not in done:
            clean = V.clean_transactions(batch, self.catalog)
            candidates = clean.where(F.col("user_id").isNotNull() & F.col("tx_date").isNotNull())
            new = K.select_new_for_small_batch(candidates, self.wh.read("transactions"))
            new.write.mode("overwrite").parquet(path)
            marks.mark(batch_id, "select")
        rows = _read_or_empty(self.spark, path, _INSERTED)
        if "append" not in done:
            W.insert_selected(self.wh, rows.select(*S.TRANSACTIONS.fieldNames()), resumed="select" in done)
            marks.mark(batch_id, "append")
        if "totals" not in done:
            delta = rows.groupBy("tx_date", "category").agg(
                F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("tx_count"),
                F.max("amount").alias("max_amount"),
            )
            delta.select(*[F.col(f.name).cast(f.dataType) for f in _TOTALS.fields]).write.mode("overwrite").parquet(totals)
            marks.mark(batch_id, "totals")
        if "alerts" not in done:
            touched = _read_or_empty(self.spark, totals, _TOTALS).select("tx_date")  # a few rows a date
            self._write_alerts(on_dates(self.wh.read("transactions"), touched))
            marks.mark(batch_id, "alerts")

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        self.initialize()
        writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return _start(writer, available_now)


@dataclass
class GatedLoadJob:
    """Load a stream day by day, releasing a run date once complete and past the gate.

    A run date is complete when a row of a later run date arrives, or when
    the stream ends (:meth:`finish`).  Its gate and null-key block are decided
    over the rows that had arrived by then; later ones are not loaded and are
    counted per date by :meth:`late_rows`.  Staged rows are stored by run
    date, and each decision reads only the dates that it decides.
    """

    wh: W.Warehouse
    catalog: DataFrame
    root: str
    gate_limit: str = S.GATE_LIMIT

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def _staged(self) -> DataFrame:
        return _read_or_empty(
            self.spark, f"{self.root}/staged", StructType(S.INCOMING.fields + [StructField("batch_id", LongType())])
        )

    def _closing_points(self) -> DataFrame:
        """Where each run date seen so far closes; every micro-batch adds one small row per date to what this reads."""
        schema = StructType([StructField("run_date", S.INCOMING["run_date"].dataType), StructField("first_seq", LongType())])
        return W.materialize(L.closing_points(_read_or_empty(self.spark, f"{self.root}/arrivals", schema)))

    _DECISION = StructType(
        [StructField("run_date", S.INCOMING["run_date"].dataType), StructField("loaded", S.GATE["passed"].dataType)]
    )

    def _decided(self) -> DataFrame:
        """Decisions so far: run_date, the turn that decided it, and whether it loaded (null: no row was in time)."""
        schema = StructType(self._DECISION.fields + [StructField("decided_turn", LongType())])
        return _read_or_empty(self.spark, f"{self.root}/decisions", schema)

    def _decide(self, turn: int, final: bool) -> None:
        """Decide the complete, not yet decided run dates and load those that pass.

        ``turn`` is twice the newest micro-batch, plus one at the end of the
        stream, so a stream can end, go on and end again.

        The chosen rows and decisions are saved before the insert, so a
        repeated decision appends exactly the same rows.
        """
        marks = BatchMarks(self.spark, f"{self.root}/marks")
        done = marks.done(turn)
        new_path = f"{self.root}/inserted/decided_turn={turn}"
        if "decide_select" not in done:
            # A repeated turn decides its own dates again.
            decided = self._decided().where(F.col("decided_turn") != turn)
            pending = self._closing_points().join(decided, "run_date", "left_anti")
            if not final:
                pending = pending.where(F.col("closes_at").isNotNull())
            staged = on_dates(self._staged(), pending.select("run_date"), "run_date")
            in_time = staged.join(pending, "run_date").where(~L.is_late())
            validated = V.with_issues(in_time, self.catalog)
            new = K.select_new_for_small_batch(K.loadable_rows(validated, self.gate_limit), self.wh.read("transactions"))
            new.write.mode("overwrite").parquet(new_path)
            ok = V.loadable_dates(validated, self.gate_limit).withColumn("_ok", F.lit(True))
            judged = in_time.select("run_date").distinct().join(ok, "run_date", "left").select(
                "run_date", F.coalesce("_ok", F.lit(False)).alias("loaded")
            )
            decision = pending.select("run_date").join(judged, "run_date", "left")
            decision.write.mode("overwrite").parquet(f"{self.root}/decisions/decided_turn={turn}")
            marks.mark(turn, "decide_select")
        new = _read_or_empty(self.spark, new_path, _INSERTED)
        W.insert_selected(self.wh, new.select(*S.TRANSACTIONS.fieldNames()), resumed="decide_select" in done)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        marks = BatchMarks(self.spark, f"{self.root}/marks")
        done = marks.done(batch_id)
        if "stage" not in done:
            batch.write.mode("overwrite").partitionBy("run_date").parquet(f"{self.root}/staged/batch_id={batch_id}")
            L.first_arrivals(batch).write.mode("overwrite").parquet(f"{self.root}/arrivals/batch_id={batch_id}")
            marks.mark(batch_id, "stage")
        if "decide" not in done:
            self._decide(2 * batch_id, final=False)
            marks.mark(batch_id, "decide")

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return _start(writer, available_now)

    def finish(self) -> None:
        """Decide the dates still held once the stream has ended; the stream may go on later and end again."""
        newest = self._staged().agg(F.max("batch_id")).first()[0]
        if newest is not None:
            self._decide(2 * newest + 1, final=True)

    def loaded_rows(self) -> DataFrame:
        """Rows the job inserted, with run date, landing order and load time."""
        return _read_or_empty(self.spark, f"{self.root}/inserted", _INSERTED).select(*_INSERTED.fieldNames())

    def late_rows(self) -> DataFrame:
        """Per run date with late rows: how many arrived after the date was decided, and whether it was loaded."""
        rows = self._staged().join(self._closing_points(), "run_date").join(W.materialize(self._decided()), "run_date")
        late = L.is_late() | (2 * F.col("batch_id") > F.col("decided_turn"))
        return rows.where(late).groupBy("run_date").agg(
            F.count(F.lit(1)).alias("late_rows"), F.first("loaded").alias("loaded")
        )
