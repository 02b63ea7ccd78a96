"""Jobs that write: landing, quarantine, loads, upserts, exports and whole daily runs.

Each job takes a SparkSession and the folder holding the input tables.  It
opens a fresh warehouse in a new folder under the session's checkpoint
directory (a shared folder on a cluster) on top of the stored tables of the
input folder, which it reads but never copies or changes, performs its
writes and returns what it wrote or the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerflow import schema as S
from ledgerflow.functions.timefn import date_lit, instant_lit, utc_time_on
from ledgerflow.operators import anomalies as A
from ledgerflow.operators import keys as K
from ledgerflow.operators import summary as M
from ledgerflow.operators import validation as V
from ledgerflow.plans import daily as D
from ledgerflow.plans import warehouse as W
from ledgerflow.scratch import materialize, scratch_root
from ledgerflow.sources import tables as T

SUMMARY_FROM = "2025-03-01"
SUMMARY_AS_OF = "2025-04-10T06:00:00+00:00"
APPEND_AS_OF = "2025-04-10T06:00:00+00:00"
RESUMMARY_AS_OF = "2025-04-30T06:00:00+00:00"

_ADOPT = {
    "transactions": "tx_loaded",
    "anomalies": "anomaly_log",
    "daily_summary": "category_daily",
    "dq_log": "dq_history",
}


def open_warehouse(spark: SparkSession, folder: str, adopt: tuple[str, ...] = (), root: str | None = None) -> W.Warehouse:
    """A warehouse at ``root`` (default: a new scratch folder) built on stored tables of ``folder``."""
    base = {name: T.read_table(spark, folder, _ADOPT[name]) for name in adopt}
    return W.Warehouse(spark, root or scratch_root(spark), base)


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land every batch as received into the bronze table, partitioned by run date."""
    wh = open_warehouse(spark, folder)
    W.land(wh, T.incoming(spark, folder))
    return wh.read("bronze")


def rejected_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every rule-breaking row with its issues; a re-run replaces a date's rows."""
    wh = open_warehouse(spark, folder)
    incoming = T.incoming(spark, folder)
    W.quarantine(wh, V.rejected_rows(incoming, T.merchant_catalog(spark, folder)), incoming.select("run_date"))
    return wh.read("quarantine")


def load_candidates(spark: SparkSession, folder: str, limit=S.GATE_LIMIT) -> DataFrame:
    """Clean rows of run dates that pass the gate and are not blocked."""
    return K.loadable_rows(V.with_issues(T.incoming(spark, folder), T.merchant_catalog(spark, folder)), limit)


def new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows an insert-if-absent load of all batches would add to the stored table."""
    return K.select_new_transactions(load_candidates(spark, folder), T.stored_transactions(spark, folder))


def load_batches(wh: W.Warehouse, folder: str) -> DataFrame:
    """Load the incoming batches of ``folder`` into ``wh``; returns the inserted rows."""
    return W.insert_if_absent(wh, materialize(K.first_candidates(load_candidates(wh.spark, folder))))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Load new clean transactions, skipping ids stored on any date; returns the inserted rows."""
    return load_batches(open_warehouse(spark, folder, ("transactions",)), folder)


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the batches and report per run date: rows read, clean, rejected, and appended by the write.

    The rows are validated once and stored; the gate, the load and the counts read what they need from there.
    """
    wh = open_warehouse(spark, folder, ("transactions",))
    validated = materialize(V.with_issues(T.incoming(spark, folder), T.merchant_catalog(spark, folder)))
    counts = validated.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(V.is_clean()).alias("rows_clean"),
        F.count_if(~V.is_clean()).alias("rows_rejected"),
    )
    appended = W.insert_if_absent(wh, materialize(K.first_candidates(K.loadable_rows(validated))))
    inserted = appended.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return counts.join(inserted, "run_date", "left").select(
        "run_date", "rows_read", "rows_clean", "rows_rejected",
        F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
    )


def fresh_summary(tx: DataFrame, processed_at) -> DataFrame:
    """Summary rows to store: null categories are not stored."""
    return M.category_summary(tx.where(F.col("category").isNotNull()), ordered=False).withColumn(
        "processed_at", processed_at
    )


def summary_upsert(spark: SparkSession, folder: str, from_date=SUMMARY_FROM, as_of=SUMMARY_AS_OF) -> DataFrame:
    """Merge summaries of stored dates from ``from_date`` on into the stored summary."""
    wh = open_warehouse(spark, folder, ("daily_summary",))
    tx = T.stored_transactions(spark, folder).where(F.col("tx_date") >= date_lit(from_date))
    W.upsert_summary(wh, fresh_summary(tx, instant_lit(as_of)))
    return wh.read("daily_summary")


def export_summary(wh: W.Warehouse, tx: DataFrame) -> None:
    """Write the summary (with minimum) of the dates in ``tx``, replacing only those dates."""
    wh.replace_partitions("summary_export", M.category_summary(tx, with_min=True, ordered=False))


def summary_export(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """Export category summaries as a date-partitioned folder, replacing only this run's dates."""
    wh = open_warehouse(spark, folder)
    tx = T.stored_transactions(spark, folder)
    if dates is not None:
        tx = tx.where(F.col("tx_date").isin([date_lit(d) for d in dates]))
    export_summary(wh, tx)
    return wh.read("summary_export")


def anomaly_log_append(spark: SparkSession, folder: str, as_of=APPEND_AS_OF) -> DataFrame:
    """Append newly flagged anomalies keyed on tx_id; returns the appended rows."""
    wh = open_warehouse(spark, folder, ("anomalies",))
    flagged = A.zscore_anomalies(T.stored_transactions(spark, folder))
    return W.append_anomalies(wh, flagged, instant_lit(as_of))


def dq_log_upsert(spark: SparkSession, folder: str, limit=S.GATE_LIMIT) -> DataFrame:
    """Upsert the data-quality row of every run date that passes the gate; returns the log."""
    wh = open_warehouse(spark, folder, ("dq_log",))
    incoming = T.incoming(spark, folder)
    catalog = T.merchant_catalog(spark, folder)
    passed = V.reject_rate_gate(incoming, catalog, limit).where(F.col("passed")).select("run_date")
    dq = V.dq_metrics(incoming, catalog).join(passed, "run_date", "left_semi")
    W.upsert_dq_log(wh, dq.withColumn("logged_at", utc_time_on(F.col("run_date"))))
    return wh.read("dq_log")


def touched_dates_resummary(spark: SparkSession, folder: str, as_of=RESUMMARY_AS_OF) -> DataFrame:
    """After a load, recompute and upsert the summary of every tx_date that received rows."""
    wh = open_warehouse(spark, folder, ("transactions", "daily_summary"))
    inserted = load_batches(wh, folder)
    rows = T.on_dates(wh.read("transactions"), inserted.select("tx_date"))
    return W.upsert_summary(wh, fresh_summary(rows, instant_lit(as_of)))


def warehouse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Create every warehouse table when absent, on top of the stored tables; lists them."""
    wh = open_warehouse(spark, folder, tuple(_ADOPT))
    wh.bootstrap()
    rows = []
    for name, (schema, part) in W.TABLES.items():
        rows.append((name, part, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)))
    listing = spark.createDataFrame(
        rows,
        StructType(
            [
                StructField("table_name", StringType()),
                StructField("partition_column", StringType()),
                StructField("columns", StringType()),
            ]
        ),
    )
    counts = None
    for name in W.TABLES:
        c = wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    return listing.join(counts, "table_name").select("table_name", "partition_column", "columns", "row_count")


def analytics_run(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """One-date analytics over stored transactions (default: the latest stored date).

    Produces the summary with minimum (returned), the z-score anomalies and
    the top spenders of the date, and overwrites that date's summary export.
    """
    wh = open_warehouse(spark, folder)
    result = analytics_for_day(wh, T.stored_transactions(spark, folder), day)
    return result["summary"]


def stored_analytics(wh: W.Warehouse, name: str, day) -> str:
    """Where one date's ``anomalies`` or ``top_spenders`` are stored."""
    return f"{wh.root}/analytics/{name}/{day}"


def analytics_for_day(wh: W.Warehouse, stored: DataFrame, day=None, show: int = 0) -> dict[str, DataFrame]:
    """Summary with minimum, anomalies and top spenders of one date, each stored for that date.

    With ``show`` > 0 the input and each result are previewed on the console.
    """
    if day is None:
        day = T.latest_date(stored)
    rows = T.day_slice(stored, day)
    export_summary(wh, rows)
    summary = M.category_summary(rows, with_min=True).drop("summary_date")
    results = {
        "summary": summary,
        "anomalies": A.zscore_anomalies_window(rows, bind=False),
        "top_spenders": M.top_spenders(rows),
    }
    for name in ("anomalies", "top_spenders"):
        path = stored_analytics(wh, name, day)
        results[name].write.mode("overwrite").parquet(path)
        results[name] = wh.spark.read.schema(results[name].schema).parquet(path)
    if show:
        from ledgerflow.plans.preview import preview

        preview({"input": rows, **results}, show)
    return results


def daily_run(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Run one business date end to end (default: the first run date) and return its KPI report."""
    wh = open_warehouse(spark, folder, tuple(_ADOPT))
    incoming = T.incoming(spark, folder)
    if run_date is None:
        run_date = T.earliest_date(incoming, "run_date")
    return D.daily_run(wh, incoming, T.merchant_catalog(spark, folder), run_date)


def daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run every run date in ascending order and return the final stored daily summary."""
    wh = open_warehouse(spark, folder, tuple(_ADOPT))
    return D.backfill(wh, T.incoming(spark, folder), T.merchant_catalog(spark, folder))


def backfill_resume(spark: SparkSession, folder: str, stop_after_steps: int = 2) -> DataFrame:
    """Stop a backfill after ``stop_after_steps`` steps, restart it, and return the stored transactions.

    The default pause falls between choosing the rows to insert and appending
    them, inside a date's writes.
    """
    wh = open_warehouse(spark, folder, tuple(_ADOPT))
    incoming = T.incoming(spark, folder)
    catalog = T.merchant_catalog(spark, folder)
    D.run_until_stopped(D.backfill, wh, incoming, catalog, D.RunOptions(max_steps=stop_after_steps))
    D.backfill(wh, incoming, catalog)
    return wh.read("transactions")


def payload_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bind partner JSON-lines payloads; malformed lines go to the payload quarantine table."""
    from ledgerflow.sources.payloads import ingest_payloads

    wh = open_warehouse(spark, folder)
    good, bad = ingest_payloads(T.payload_lines(spark, folder))
    wh.replace_partitions("payload_quarantine", bad)
    return good


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Partner lines that are empty or not JSON objects, as the payload quarantine table stores them."""
    from ledgerflow.sources.payloads import ingest_payloads

    wh = open_warehouse(spark, folder)
    _, bad = ingest_payloads(T.payload_lines(spark, folder))
    wh.replace_partitions("payload_quarantine", bad)
    return wh.read("payload_quarantine")
