"""ledgerflow: daily payment-transaction analytics on Spark.

The library turns a day's (or many days') payment records into a validated,
deduplicated warehouse and its reports: quarantine of rule-breaking rows, a
reject-rate gate, data-quality metrics, idempotent loads, category summaries,
revenue shares, z-score anomalies, spender rankings and a KPI report.

Every operator is a plain ``DataFrame -> DataFrame`` function that carries the
business date as a grouping key, so one Spark job handles one day or a
backfill of many.  Sinks live in :mod:`ledgerflow.plans.warehouse`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schema"]
