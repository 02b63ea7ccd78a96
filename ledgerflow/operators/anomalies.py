"""Z-score anomaly detection and anomaly-log maintenance.

Detection aggregates per-(date, category) statistics and joins them back to
the rows instead of using a window partitioned by category: a window would
put a whole category-day (one of only a handful per day) into one task,
while the aggregate combines map-side and its output is one row per group.
The statistics are stored first, so Spark knows their size when it plans the
join: it broadcasts them when they are small and leaves the rows where they
are; otherwise it plans a shuffle join whose skewed partitions adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from ledgerflow import schema as S
from ledgerflow.functions.money import MONEY, TOTAL, bind_amount, mean_money
from ledgerflow.functions.timefn import instant_lit, utc_date
from ledgerflow.scratch import materialize


def _stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    amount_d = F.col("amount").cast(DoubleType())
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").cast(TOTAL).alias("_total"),
        # Merging partial deviations leaves rounding noise, so equal amounts are recognised by their range.
        F.when((F.count(F.lit(1)) > 1) & (F.min("amount") == F.max("amount")), F.lit(0.0))
        .otherwise(F.stddev_samp(amount_d))
        .alias("std_amount"),
    ).withColumn("mean_amount", (F.col("_total") / F.col("n")).cast(DoubleType()))


def category_stats(tx: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of amount per (tx_date, category).

    Null categories are left out.  std is null for a single row and 0 when
    all amounts are equal.
    """
    return _stats(tx.where(F.col("category").isNotNull()), ["tx_date", "category"]).select(
        "tx_date", "category", "n", "mean_amount", "std_amount"
    )


def _zscore(amount: Column, mean: Column, std: Column) -> Column:
    return F.try_divide(amount.cast(DoubleType()) - mean, F.when(std != 0, std))


def reason_text(category: Column, z_score: Column, amount: Column, avg: Column) -> Column:
    """'[<category>] z-score=<z> | <amount> PLN vs category avg <avg> PLN', numbers to 2 places."""
    z_text = z_score.cast(DecimalType(20, 2)).cast("string")
    return F.concat(
        F.lit("["), F.coalesce(category, F.lit("null")), F.lit("] z-score="), z_text,
        F.lit(" | "), amount.cast(MONEY).cast("string"),
        F.lit(" PLN vs category avg "), avg.cast("string"), F.lit(" PLN"),
    )


def _scored(rows: DataFrame, null_safe: bool, how: str = "inner") -> DataFrame:
    keys = ["tx_date", "category"]
    stats = materialize(
        _stats(rows, keys).select(
            F.col("tx_date").alias("_s_date"),
            F.col("category").alias("_s_cat"),
            "mean_amount",
            "std_amount",
            mean_money(F.col("_total"), F.col("n")).alias("category_avg"),
        )
    )
    if null_safe:
        cond = rows["tx_date"].eqNullSafe(stats["_s_date"]) & rows["category"].eqNullSafe(stats["_s_cat"])
    else:
        cond = (rows["tx_date"] == stats["_s_date"]) & (rows["category"] == stats["_s_cat"])
    return rows.join(stats, cond, how).withColumn(
        "_z", _zscore(F.col("amount"), F.col("mean_amount"), F.col("std_amount"))
    )


def zscore_anomalies(tx: DataFrame, threshold: float = S.Z_THRESHOLD) -> DataFrame:
    """Stored transactions more than ``threshold`` sample deviations above their group mean.

    Groups are (tx_date, category); null categories are left out.  The scored
    row is part of its own statistics, the test is strict and one-sided, and
    z is rounded only after filtering, so a group under 9 rows never flags.
    """
    rows = tx.where(F.col("category").isNotNull())
    scored = _scored(rows, null_safe=False).where(F.col("_z") > F.lit(threshold))
    z_score = F.round(F.col("_z"), 2)
    return scored.select(
        "tx_id",
        "user_id",
        F.col("amount").cast(MONEY).alias("amount"),
        "category",
        "tx_date",
        "category_avg",
        z_score.alias("z_score"),
        reason_text(F.col("category"), z_score, F.col("amount"), F.col("category_avg")).alias("reason"),
    )


def zscore_anomalies_window(rows: DataFrame, threshold: float = S.Z_THRESHOLD, bind: bool = True) -> DataFrame:
    """Score rows against their (tx_date, category) statistics, null keys as their own groups.

    No validation: received amounts are bound to money (``bind=True``) and
    rows whose bound amount is null are neither counted nor scored.
    Repeated rows count each time.  Null dates and categories group
    null-safely, which Spark plans as an equi-join on the keys plus their
    null flags.
    """
    amount = bind_amount(F.col("amount")) if bind else F.col("amount").cast(MONEY)
    base = rows.withColumn("amount", amount).where(F.col("amount").isNotNull())
    scored = _scored(base, null_safe=True).where(F.col("_z") > F.lit(threshold))
    cols = ["tx_id", "user_id", "amount", "category", "tx_date", "category_avg",
            F.round(F.col("_z"), 2).alias("z_score")]
    if "ingest_seq" in rows.columns:
        cols.insert(0, "ingest_seq")
    return scored.select(*cols)


def alert_status(dates: DataFrame, anomalies: DataFrame, threshold: int = S.ALERT_THRESHOLD) -> DataFrame:
    """Anomaly count per date (0 when none) and 'ALERT' when it exceeds ``threshold``."""
    counts = anomalies.groupBy("tx_date").agg(F.count(F.lit(1)).alias("anomaly_count"))
    return _with_status(dates.select("tx_date").distinct().join(counts, "tx_date", "left"), threshold)


def _with_status(counts: DataFrame, threshold: int) -> DataFrame:
    n = F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("long")
    return counts.select(
        "tx_date",
        n.alias("anomaly_count"),
        F.when(n > threshold, F.lit("ALERT")).otherwise(F.lit("OK")).alias("status"),
    )


def stored_alert_status(tx: DataFrame, threshold: int = S.ALERT_THRESHOLD, z: float = S.Z_THRESHOLD) -> DataFrame:
    """Alert status of every stored transaction date.

    Dates and anomalies are counted in one pass over the scored rows; rows without a category have no score.
    """
    scored = _scored(tx.select("tx_date", "category", "amount"), null_safe=False, how="left")
    return _with_status(scored.groupBy("tx_date").agg(F.count_if(F.col("_z") > F.lit(z)).alias("anomaly_count")), threshold)


def recent_anomalies(log: DataFrame, as_of, days: int = S.TRAILING_DAYS, limit: int = 20) -> DataFrame:
    """The ``limit`` largest logged anomalies detected at or after ``as_of`` minus ``days``.

    Ordered by amount descending, then tx_id, detection time and id; Spark
    runs the sort and limit as a bounded top-k per task.
    """
    start = instant_lit(as_of) - F.make_dt_interval(F.lit(days))
    return (
        log.where(F.col("detected_at") >= start)
        .orderBy(F.desc("amount"), F.asc("tx_id"), F.asc("detected_at"), F.asc("id"))
        .limit(limit)
        .select("tx_id", "user_id", "amount", "reason", "detected_at")
    )


def anomaly_counts_daily(log: DataFrame) -> DataFrame:
    """Logged anomalies per UTC detection day: rows and distinct transactions."""
    return (
        log.withColumn("detected_date", utc_date(F.col("detected_at")))
        .groupBy("detected_date")
        .agg(F.count(F.lit(1)).alias("anomaly_rows"), F.countDistinct("tx_id").alias("distinct_tx"))
    )


def orphan_anomalies(log: DataFrame, tx: DataFrame) -> DataFrame:
    """Logged anomalies whose tx_id is not a stored transaction (a foreign-key check)."""
    return log.join(tx.select("tx_id"), "tx_id", "left_anti").select(*log.columns)


def first_detection(log: DataFrame) -> DataFrame:
    """One row per logged tx_id: the earliest detection, ties broken by the smallest id.

    ``min`` over a struct led by (detected_at, id) is an aggregate, so a
    tx_id logged many times is combined map-side instead of sorted in one task.
    """
    cols = [c for c in log.columns if c not in ("detected_at", "id", "tx_id")]
    best = F.min(F.struct("detected_at", "id", *cols)).alias("_b")
    return log.groupBy("tx_id").agg(best).select(
        F.col("_b.id").alias("id"), "tx_id", *[F.col(f"_b.{c}").alias(c) for c in cols],
        F.col("_b.detected_at").alias("detected_at"),
    ).select(*log.columns)


def anomaly_log_reconcile(tx: DataFrame, log: DataFrame, threshold: float = S.Z_THRESHOLD) -> DataFrame:
    """Compare a fresh detection over all stored dates with the anomaly log.

    'missing': flagged now but never logged; 'stale': logged but no longer
    flagged (orphans included).  log_rows counts the log rows of the id.
    """
    flagged = zscore_anomalies(tx, threshold).select("tx_id").distinct().withColumn("_flagged", F.lit(True))
    logged = log.groupBy("tx_id").agg(F.count(F.lit(1)).alias("log_rows"))
    j = flagged.join(logged, "tx_id", "full_outer")
    status = F.when(F.col("log_rows").isNull(), F.lit("missing")).when(
        F.col("_flagged").isNull(), F.lit("stale")
    )
    return j.select("tx_id", status.alias("status"), F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows")).where(
        F.col("status").isNotNull()
    )
