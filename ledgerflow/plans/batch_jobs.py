"""Read-only jobs over the input tables.

Each job takes a SparkSession and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.operators import anomalies as A
from ledgerflow.operators import keys as K
from ledgerflow.operators import report as R
from ledgerflow.operators import summary as M
from ledgerflow.operators import validation as V
from ledgerflow.operators.heavy import heavy_spenders
from ledgerflow.sources import tables as T

RECENT_AS_OF = "2025-04-12T06:00:00+00:00"


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily category summary of the stored transactions."""
    return M.category_summary(T.stored_transactions(spark, folder))


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation per date and category, as the anomaly rule uses them."""
    return A.category_stats(T.stored_transactions(spark, folder))


def zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions more than 2.5 sample deviations above their group mean."""
    return A.zscore_anomalies(T.stored_transactions(spark, folder))


def zscore_anomalies_window(spark: SparkSession, folder: str) -> DataFrame:
    """Received rows scored against their group, null dates and categories as groups."""
    return A.zscore_anomalies_window(T.incoming(spark, folder))


def recent_anomalies(spark: SparkSession, folder: str, as_of=RECENT_AS_OF) -> DataFrame:
    """The 20 largest anomalies logged in the seven days before ``as_of``."""
    return A.recent_anomalies(T.anomaly_log(spark, folder), as_of)


def anomaly_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomaly_counts_daily(T.anomaly_log(spark, folder))


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return M.revenue_share(T.stored_transactions(spark, folder))


def revenue_share_history(spark: SparkSession, folder: str) -> DataFrame:
    return M.revenue_share_history(T.category_daily(spark, folder))


def user_spend(spark: SparkSession, folder: str) -> DataFrame:
    return M.user_spend(T.stored_transactions(spark, folder))


def top_spenders(spark: SparkSession, folder: str, k: int = S.TOP_K) -> DataFrame:
    return M.top_spenders(T.stored_transactions(spark, folder), k)


def top_spenders_overall(spark: SparkSession, folder: str, k: int = S.TOP_K) -> DataFrame:
    return M.top_spenders_overall(T.stored_transactions(spark, folder), k)


def approx_top_spenders_overall(spark: SparkSession, folder: str, k: int = S.TOP_K) -> DataFrame:
    """About the k largest spenders over all stored transactions, each total within a thousandth of all spend."""
    return heavy_spenders(T.stored_transactions(spark, folder), k).drop("max_error")


def summary_drift(spark: SparkSession, folder: str) -> DataFrame:
    return M.summary_drift(T.category_daily(spark, folder), T.stored_transactions(spark, folder))


def alert_status(spark: SparkSession, folder: str, threshold: int = S.ALERT_THRESHOLD) -> DataFrame:
    return A.stored_alert_status(T.stored_transactions(spark, folder), threshold)


def daily_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_kpi_report(T.stored_transactions(spark, folder))


def daily_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_report_lines(T.stored_transactions(spark, folder))


def orphan_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return A.orphan_anomalies(T.anomaly_log(spark, folder), T.stored_transactions(spark, folder))


def anomaly_log_first_detection(spark: SparkSession, folder: str) -> DataFrame:
    return A.first_detection(T.anomaly_log(spark, folder))


def anomaly_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomaly_log_reconcile(T.stored_transactions(spark, folder), T.anomaly_log(spark, folder))


def key_uniqueness_audit(spark: SparkSession, folder: str) -> DataFrame:
    return K.key_uniqueness_audit(
        T.incoming(spark, folder),
        T.stored_transactions(spark, folder),
        T.anomaly_log(spark, folder),
        T.category_daily(spark, folder),
        T.dq_history(spark, folder),
    )


def validation_issues(spark: SparkSession, folder: str) -> DataFrame:
    return V.validation_issues(T.incoming(spark, folder), T.merchant_catalog(spark, folder))


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return V.clean_transactions(T.incoming(spark, folder), T.merchant_catalog(spark, folder))


def batch_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    return K.batch_first_wins(clean_transactions(spark, folder))


def reject_rate_gate(spark: SparkSession, folder: str, limit=S.GATE_LIMIT) -> DataFrame:
    return V.reject_rate_gate(T.incoming(spark, folder), T.merchant_catalog(spark, folder), limit)


def dq_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return V.dq_metrics(T.incoming(spark, folder), T.merchant_catalog(spark, folder))


def dq_record_json(spark: SparkSession, folder: str) -> DataFrame:
    return V.dq_record_json(dq_metrics(spark, folder))


def dq_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The stored data-quality log, newest run date first."""
    log = T.dq_history(spark, folder)
    return log.select("run_date", "total_count", "reject_count", "reject_rate").orderBy(F.desc("run_date"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return V.constraint_violations(T.incoming(spark, folder), T.merchant_catalog(spark, folder))


def stored_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return V.stored_constraint_audit(T.stored_transactions(spark, folder))


def amount_binding(spark: SparkSession, folder: str) -> DataFrame:
    return V.amount_binding(T.incoming(spark, folder))


def warehouse_day_scan(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Stored transactions of one business date (default: the latest stored date)."""
    tx = T.stored_transactions(spark, folder)
    if day is None:
        day = T.latest_date(tx)
    return T.day_slice(tx, day)


SYNTHETIC_RUN_DATE = "2025-04-30"


def synthetic_outlier_batch(
    spark: SparkSession, folder: str, n: int = 500, run_date=SYNTHETIC_RUN_DATE, seed: int = 42
) -> DataFrame:
    """A seeded synthetic daily batch with about 2% planted outliers, drawn from the catalog."""
    from ledgerflow.sources.synthetic import synthetic_batch

    return synthetic_batch(spark, T.merchant_catalog(spark, folder), n, run_date, seed)


def synthetic_like_received(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Synthetic transactions with each received day's number of rows by category and amounts spread like the received ones."""
    from ledgerflow.sources.synthetic import batch_like

    catalog = T.merchant_catalog(spark, folder)
    return batch_like(V.clean_transactions(T.incoming(spark, folder), catalog), catalog, seed)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date, rows arriving late, early or without a business date."""
    return V.arrival_lateness(T.incoming(spark, folder))


def payload_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner file, how many lines were malformed and where the first one is."""
    from ledgerflow.sources.payloads import quarantine_report

    return quarantine_report(T.payload_lines(spark, folder))


def dq_log_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Run dates that delivered a batch but were never logged; ``passed`` tells an owed row from a gate stop."""
    gate = V.reject_rate_gate(T.incoming(spark, folder), T.merchant_catalog(spark, folder))
    logged = spark.read.parquet(f"{folder}/dq_history.parquet").select("run_date")
    return gate.join(logged, "run_date", "left_anti").select(
        "run_date", "total_rows", "rejected_rows", "gate_reject_rate", "passed"
    )


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and category: the last seven days' revenue against the seven days before."""
    return M.revenue_trend(T.stored_transactions(spark, folder))
