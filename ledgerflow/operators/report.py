"""The daily KPI report: revenue, count and share per category with the date's alert status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from ledgerflow import schema as S
from ledgerflow.operators.anomalies import stored_alert_status
from ledgerflow.operators.summary import revenue_share


def daily_kpi_report(tx: DataFrame, threshold: int = S.ALERT_THRESHOLD) -> DataFrame:
    """Per (date, category): total, count and share, with the date's anomaly count and status.

    The alert table has one row per date, so Spark broadcasts it whenever its
    measured size is under the broadcast threshold.
    """
    shares = revenue_share(tx)
    alerts = stored_alert_status(tx, threshold).withColumnRenamed("tx_date", "summary_date")
    return shares.join(alerts, "summary_date", "left").select(
        F.col("summary_date").alias("report_date"),
        "category",
        "total_amount",
        "tx_count",
        "revenue_share",
        F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
        F.coalesce("status", F.lit("OK")).alias("status"),
    )


def report_lines(report: DataFrame) -> DataFrame:
    """Render a KPI report as fixed-width text lines, one block per date.

    One line per category in share order (total descending, then category),
    then '  Anomalies: N [S]'.  Padding never truncates: long categories are
    kept whole.
    """
    day = Window.partitionBy("report_date")
    ordered = day.orderBy(F.desc("total_amount"), F.asc_nulls_last("category"))
    pct = F.concat(F.round(F.col("revenue_share") * F.lit(100), 1).cast(DecimalType(5, 1)).cast("string"), F.lit("%"))
    line = F.format_string(
        "  %-15s | %10s PLN | tx: %4d | share: %5s",
        F.coalesce(F.col("category"), F.lit("null")),
        F.col("total_amount").cast("string"),
        F.col("tx_count"),
        pct,
    )
    cats = report.select(
        "report_date",
        F.row_number().over(ordered).cast(IntegerType()).alias("line_no"),
        line.alias("line"),
        F.count(F.lit(1)).over(day).alias("_n"),
        "anomaly_count",
        "status",
    )
    tail = (
        cats.where(F.col("line_no") == 1)
        .select(
            "report_date",
            (F.col("_n") + 1).cast(IntegerType()).alias("line_no"),
            F.format_string("  Anomalies: %d [%s]", F.col("anomaly_count"), F.col("status")).alias("line"),
        )
    )
    return cats.select("report_date", "line_no", "line").unionByName(tail)


def daily_report_lines(tx: DataFrame, threshold: int = S.ALERT_THRESHOLD) -> DataFrame:
    return report_lines(daily_kpi_report(tx, threshold))
