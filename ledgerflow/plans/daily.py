"""The daily run and its backfill, as one set-based Spark job over any set of run dates.

A daily run lands a batch, quarantines rejected rows, gates on the reject
rate, logs data quality, loads new transactions (first row per tx_id wins),
upserts the category summary of the date and appends newly flagged
anomalies.  Running the dates of a backfill one after another is equivalent
to running them together with the order carried in the data:

* first-wins uses (run_date, ingest_seq), so an id's earliest passing date wins;
* the summary and anomalies of date d see the rows stored before the run
  plus the rows inserted by run dates up to d, which is exactly what d would
  have seen had the dates run one by one.

So a backfill of N dates costs one pass of each step instead of N, and the
anti-join against all stored keys (the costliest step) runs once.  Set
``days_per_pass`` to run ascending slices of dates instead.

A run has four recorded steps: ``stage`` (land the batch, quarantine its
rejected rows, log data quality of the dates that pass the gate), ``select``
(fix the rows to insert), ``load`` (append them) and ``publish`` (upsert the
summaries, append the anomalies).  Every write inside a step is idempotent,
and completed steps are recorded in a progress table under
``<warehouse>/_runs/<run_id>``; a restarted run skips completed steps and
repeats the interrupted one safely.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow import schema as S
from ledgerflow.functions.timefn import utc_time_on
from ledgerflow.operators import anomalies as A
from ledgerflow.operators import keys as K
from ledgerflow.operators import summary as M
from ledgerflow.operators import validation as V
from ledgerflow.plans import warehouse as W
from ledgerflow.sources.tables import day_slice, on_dates

STEPS = ("stage", "select", "load", "publish")

_PROGRESS = StructType([StructField("step", StringType(), False)])


class StopRequested(Exception):
    """Raised internally when a run reaches its step budget."""


@dataclass
class RunOptions:
    gate_limit: str = S.GATE_LIMIT
    z_threshold: float = S.Z_THRESHOLD
    alert_threshold: int = S.ALERT_THRESHOLD
    load_hour: int = S.LOAD_HOUR_UTC
    max_steps: int | None = None  # stop after this many steps (a resumable pause)
    done_steps: list = field(default_factory=list)


def content_hash(rows: DataFrame) -> Column:
    """Sum of row hashes: the same for the same rows in any order, repeats counted; nulls count by their column."""
    row = F.xxhash64(*rows.columns, *(F.col(c).isNull() for c in rows.columns))
    return F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0)).cast("string")


def batch_fingerprint(incoming: DataFrame, catalog: DataFrame) -> list[tuple]:
    """(run_date, rows and content) of a batch, ascending: one small aggregate, one row per run date.

    The content covers every column and the merchant catalog, so a corrected batch of the same size is another batch.
    """
    rules = catalog.agg(content_hash(catalog)).first()[0]
    counts = incoming.groupBy("run_date").agg(F.count(F.lit(1)).alias("n"), content_hash(incoming).alias("content")).collect()
    return sorted((r.run_date, f"{r.n}/{r.content}/{rules}") for r in counts)


def run_id_for(fingerprint: list[tuple], opts: RunOptions, name: str = "run") -> str:
    """A run id that stays the same for a resumed run and changes when the batch changes."""
    parts = [f"{d.isoformat()}:{n}" for d, n in fingerprint]
    text = "|".join([name, ",".join(parts), opts.gate_limit, str(opts.z_threshold), str(opts.load_hour)])
    return f"{name}-{hashlib.sha1(text.encode()).hexdigest()[:16]}"


class Progress:
    """Completed steps of one run, stored beside the warehouse tables."""

    def __init__(self, wh: W.Warehouse, run_id: str):
        self.wh = wh
        self.base = f"{wh.root}/_runs/{run_id}"

    def done(self) -> set[str]:
        try:
            return {r.step for r in self.wh.spark.read.schema(_PROGRESS).parquet(f"{self.base}/progress").collect()}
        except AnalysisException:
            return set()

    def mark(self, step: str) -> None:
        self.wh.spark.createDataFrame([(step,)], _PROGRESS).coalesce(1).write.mode("append").parquet(
            f"{self.base}/progress"
        )

    def table(self, name: str) -> str:
        return f"{self.base}/{name}"


@dataclass
class DayBatch:
    """Validated rows of the run dates being processed, with per-date decisions."""

    incoming: DataFrame
    validated: DataFrame
    gate: DataFrame
    completed: DataFrame  # run dates that pass the gate and are not blocked


def prepare(incoming: DataFrame, catalog: DataFrame, opts: RunOptions) -> DayBatch:
    validated = V.with_issues(incoming, catalog)
    counts = validated.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(~V.is_clean()).alias("rejected_rows")
    )
    gate = V.gate_from_counts(counts, opts.gate_limit)
    completed = V.loadable_dates(validated, opts.gate_limit)
    return DayBatch(incoming, validated, gate, completed)


def visible_rows(wh: W.Warehouse, inserted: DataFrame, completed: DataFrame) -> DataFrame:
    """Stored rows each completed date d sees: tx_date = d, minus rows inserted by later run dates.

    Only the columns that summaries and anomalies are made of.
    """
    stored = on_dates(wh.read("transactions"), completed).select("tx_id", "user_id", "amount", "category", "tx_date")
    later = on_dates(inserted, completed).where(F.col("run_date") > F.col("tx_date"))
    return stored.join(later.select("tx_id"), "tx_id", "left_anti")


@dataclass
class RunResult:
    inserted: DataFrame  # rows this run inserted
    completed: DataFrame  # run dates that passed the gate and were not blocked


def run_dates(
    wh: W.Warehouse,
    incoming: DataFrame,
    catalog: DataFrame,
    opts: RunOptions | None = None,
    run_id: str | None = None,
) -> RunResult:
    """Run the daily pipeline for every run date in ``incoming``.

    Raises :class:`StopRequested` when ``opts.max_steps`` steps have run.
    """
    opts = opts or RunOptions()
    spark = wh.spark
    run_id = run_id or run_id_for(batch_fingerprint(incoming, catalog), opts)
    progress = Progress(wh, run_id)
    done = progress.done()
    b = prepare(incoming, catalog, opts)
    # The validated batch feeds every step; keep it (spilling to disk) for the
    # run, and fix the small set of completed dates once.
    b.validated.persist(StorageLevel.MEMORY_AND_DISK)
    b.completed = W.materialize(b.completed)

    def step(name: str, action) -> None:
        if name in done:
            return
        if opts.max_steps is not None and len(opts.done_steps) >= opts.max_steps:
            raise StopRequested(name)
        action()
        progress.mark(name)
        opts.done_steps.append(name)

    # stage: land the batch as received, quarantine its rejected rows and log
    # data quality for every date that passes the gate (before any load).
    def stage():
        W.land(wh, incoming)
        rejected = b.validated.where(~V.is_clean()).select(*[f.name for f in S.QUARANTINE.fields])
        W.quarantine(wh, rejected, incoming.select("run_date"))
        passed = b.gate.where(F.col("passed")).select("run_date")
        dq = V.dq_from_counts(V.dq_counts(b.validated)).join(passed, "run_date", "left_semi")
        W.upsert_dq_log(wh, dq.withColumn("logged_at", utc_time_on(F.col("run_date"), opts.load_hour)))

    step("stage", stage)

    # select, load: fix the rows to insert (saved, so a resumed load appends
    # exactly the same set), then append them; a resumed load leaves out those stored by now.
    inserted_path = progress.table("inserted")

    def select_rows():
        clean = V.clean_columns(b.validated.where(V.is_clean()))
        candidates = clean.join(b.completed, "run_date", "left_semi").select(*clean.columns)
        new = K.select_new_for_small_batch(
            candidates, wh.read("transactions"), ("run_date", "ingest_seq"), opts.load_hour
        )
        new.write.mode("overwrite").parquet(inserted_path)

    step("select", select_rows)

    def inserted() -> DataFrame:
        try:
            return spark.read.schema(_INSERTED).parquet(inserted_path)
        except AnalysisException:
            return spark.createDataFrame([], _INSERTED)

    step("load", lambda: W.insert_selected(wh, inserted().select(*S.TRANSACTIONS.fieldNames()), resumed="select" in done))

    # publish: summary and anomalies of each completed date over the rows it sees.
    def publish():
        rows = W.materialize(visible_rows(wh, inserted(), b.completed))
        summary = M.category_summary(rows.where(F.col("category").isNotNull()), ordered=False).withColumn(
            "processed_at", utc_time_on(F.col("summary_date"), opts.load_hour)
        )
        W.upsert_summary(wh, summary)
        flagged = A.zscore_anomalies(rows, opts.z_threshold)
        W.append_anomalies(wh, flagged, utc_time_on(F.col("tx_date"), opts.load_hour))

    step("publish", publish)
    b.validated.unpersist()
    return RunResult(inserted(), b.completed)


_INSERTED = StructType(
    [f for f in S.CLEAN.fields] + [StructField("ingested_at", S.TRANSACTIONS["ingested_at"].dataType, True)]
)


def kpi_report(wh: W.Warehouse, completed: DataFrame, inserted: DataFrame, opts: RunOptions) -> DataFrame:
    """Per completed date and category: total, count, share, the date's anomaly count and status."""
    rows = W.materialize(visible_rows(wh, inserted, completed))
    shares = M.revenue_share(rows).select("summary_date", "category", "total_amount", "tx_count", "revenue_share")
    alerts = A.alert_status(rows.select("tx_date"), A.zscore_anomalies(rows, opts.z_threshold), opts.alert_threshold)
    return shares.join(alerts.withColumnRenamed("tx_date", "summary_date"), "summary_date", "left").select(
        F.col("summary_date").alias("run_date"),
        "category",
        "total_amount",
        "tx_count",
        "revenue_share",
        F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
        F.coalesce("status", F.lit("OK")).alias("status"),
    )


def daily_run(
    wh: W.Warehouse,
    incoming: DataFrame,
    catalog: DataFrame,
    run_date,
    opts: RunOptions | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run one business date end to end and return its KPI report.

    The report is empty when the date stops at the gate or is blocked.
    Calling again with the same batch resumes (or, once finished, repeats
    nothing); a changed batch gets a new run id and is processed afresh.
    """
    opts = opts or RunOptions()
    batch = day_slice(incoming, run_date, "run_date")
    result = run_dates(wh, batch, catalog, opts, run_id)
    return kpi_report(wh, result.completed, result.inserted, opts)


def backfill(
    wh: W.Warehouse,
    incoming: DataFrame,
    catalog: DataFrame,
    opts: RunOptions | None = None,
    days_per_pass: int | None = None,
    name: str = "backfill",
) -> DataFrame:
    """Run every run date of ``incoming`` in ascending order; returns the stored summary.

    With ``days_per_pass`` unset all dates run in one set-based pass;
    otherwise ascending slices of that many dates run one after another.
    A restarted backfill with the same inputs resumes where it stopped.
    """
    opts = opts or RunOptions()
    fingerprint = batch_fingerprint(incoming, catalog)
    size = days_per_pass or max(len(fingerprint), 1)
    for i in range(0, len(fingerprint), size):
        chunk = fingerprint[i : i + size]
        part = incoming.where(F.col("run_date").isin([d for d, _ in chunk]))
        run_dates(wh, part, catalog, opts, run_id_for(chunk, opts, name))
    return wh.read("daily_summary")


def run_until_stopped(fn, *args, **kwargs):
    """Call ``fn`` and treat a reached step budget as a normal pause."""
    try:
        return fn(*args, **kwargs)
    except StopRequested:
        return None

