"""Category summaries, revenue shares and spender rankings.

Every aggregate groups by the business date as well, so one job serves any
number of days.  All aggregates are algebraic (sum, count, max, min) and run
as partial plus final hash aggregation, so a hot key is combined map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from ledgerflow import schema as S
from ledgerflow.functions.money import MONEY, TOTAL, cents, mean_money, ratio_half_up


def category_totals(tx: DataFrame, with_min: bool = False) -> DataFrame:
    """Per (tx_date, category): total, count, maximum (and minimum) amount.

    A null category is its own group; categories compare exactly.
    """
    aggs = [
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        F.count(F.lit(1)).alias("tx_count"),
        F.max("amount").cast(MONEY).alias("max_amount"),
    ]
    if with_min:
        aggs.append(F.min("amount").cast(MONEY).alias("min_amount"))
    return tx.groupBy("tx_date", "category").agg(*aggs)


def category_summary(tx: DataFrame, with_min: bool = False, ordered: bool = True) -> DataFrame:
    """Daily category summary: total, count, exact half-up average, maximum.

    Outliers are included.  With ``ordered`` rows come ordered by date, total
    descending, then category; writers pass ``ordered=False`` to skip the sort.
    """
    t = category_totals(tx, with_min)
    cols = [
        F.col("tx_date").alias("summary_date"),
        "category",
        "total_amount",
        "tx_count",
        mean_money(F.col("total_amount"), F.col("tx_count")).alias("avg_amount"),
        "max_amount",
    ]
    if with_min:
        cols.append("min_amount")
    out = t.select(*cols)
    if not ordered:
        return out
    return out.orderBy(
        "summary_date", F.desc("total_amount"), F.asc_nulls_last("category")
    )


def share_of(total: Column, grand_total: Column) -> Column:
    """``total / grand_total`` rounded half-up to 4 places on the exact quotient."""
    return ratio_half_up(cents(total), cents(grand_total), 4, 5).cast(DecimalType(5, 4))


def revenue_share(tx: DataFrame) -> DataFrame:
    """Each category's share of its day's revenue and its average ticket.

    The window runs over the already aggregated (date, category) rows, a few
    per date, so it never sees raw transactions.
    """
    t = category_totals(tx)
    day = Window.partitionBy("tx_date")
    return t.select(
        F.col("tx_date").alias("summary_date"),
        "category",
        "total_amount",
        "tx_count",
        share_of(F.col("total_amount"), F.sum("total_amount").over(day)).alias("revenue_share"),
        mean_money(F.col("total_amount"), F.col("tx_count")).alias("avg_tx_value"),
    ).orderBy("summary_date", F.desc("total_amount"), F.asc_nulls_last("category"))


def revenue_share_history(summary: DataFrame) -> DataFrame:
    """Every stored summary row with its share of that date's total.

    Ordered newest date first, then largest total, then category.
    """
    day = Window.partitionBy("summary_date")
    return summary.select(
        "summary_date",
        "category",
        "total_amount",
        share_of(F.col("total_amount"), F.sum("total_amount").over(day)).alias("share"),
    ).orderBy(F.desc("summary_date"), F.desc("total_amount"), F.asc_nulls_last("category"))


def user_spend(tx: DataFrame) -> DataFrame:
    """Total stored spend and transaction count per user and date."""
    return tx.groupBy("tx_date", "user_id").agg(
        F.sum("amount").cast(TOTAL).alias("total_spent"), F.count(F.lit(1)).alias("tx_count")
    )


def top_spenders(tx: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """Per date, users ranked by total spend (dense rank, ties share a rank), rank <= k.

    Spark plans the rank filter as a window group limit, which drops rows
    that cannot reach rank k before the shuffle by date.
    """
    spend = user_spend(tx).select("tx_date", "user_id", "total_spent")
    w = Window.partitionBy("tx_date").orderBy(F.desc("total_spent"))
    return (
        spend.withColumn("rank", F.dense_rank().over(w).cast(IntegerType()))
        .where(F.col("rank") <= k)
    )


def top_spenders_overall(tx: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """Users ranked by total spend over all dates (dense rank), rank <= k.

    The unpartitioned rank runs after a partial window group limit, so only
    the top-k candidates of each partition reach the single final task.
    """
    spend = tx.groupBy("user_id").agg(F.sum("amount").cast(TOTAL).alias("total_spent"))
    w = Window.orderBy(F.desc("total_spent"))
    return spend.withColumn("rank", F.dense_rank().over(w).cast(IntegerType())).where(F.col("rank") <= k)


def summary_drift(stored: DataFrame, tx: DataFrame) -> DataFrame:
    """Keys where the stored daily summary disagrees with a recomputation.

    Only dates present in the stored summary are recomputed (a semi-join on
    its small date list).  Exact copies in the stored summary count once.
    A key missing on one side shows nulls there; null differs from any value.
    """
    stored_rows = stored.select(
        "summary_date",
        "category",
        F.col("total_amount").alias("stored_total"),
        F.col("tx_count").alias("stored_count"),
    ).dropDuplicates()
    dates = stored.select(F.col("summary_date").alias("tx_date")).distinct()
    computed = (
        category_totals(tx.join(dates, "tx_date", "left_semi"))
        .select(
            F.col("tx_date").alias("c_date"),
            F.col("category").alias("c_category"),
            F.col("total_amount").alias("computed_total"),
            F.col("tx_count").alias("computed_count"),
        )
    )
    cond = stored_rows["summary_date"].eqNullSafe(computed["c_date"]) & stored_rows["category"].eqNullSafe(
        computed["c_category"]
    )
    j = stored_rows.join(computed, cond, "full_outer")
    differs = (~F.col("stored_total").eqNullSafe(F.col("computed_total"))) | (
        ~F.col("stored_count").cast("long").eqNullSafe(F.col("computed_count"))
    )
    return j.where(differs).select(
        F.coalesce("summary_date", "c_date").alias("summary_date"),
        F.coalesce("category", "c_category").alias("category"),
        F.col("stored_total").cast(DecimalType(14, 2)),
        F.col("computed_total").cast(TOTAL),
        F.col("stored_count").cast("int"),
        F.col("computed_count").cast("long"),
    )


def revenue_trend(tx: DataFrame) -> DataFrame:
    """Revenue per (tx_date, category) with its seven-day totals and their rate of change.

    Transactions are summed per day first, so the windows see one row per
    day and category, however many transactions a category has.
    """
    daily = tx.groupBy("tx_date", "category").agg(F.sum("amount").cast(TOTAL).alias("total_amount"))
    day = F.datediff("tx_date", F.lit("1970-01-01").cast("date"))
    by_day = Window.partitionBy("category").orderBy("_day")
    last7 = F.sum("total_amount").over(by_day.rangeBetween(-6, 0)).cast(TOTAL)
    prev7 = F.sum("total_amount").over(by_day.rangeBetween(-13, -7)).cast(TOTAL)
    sums = daily.withColumn("_day", day).select(
        "tx_date", "category", "total_amount", last7.alias("last7_total"), prev7.alias("prev7_total")
    )
    change = ratio_half_up(cents(F.col("last7_total") - F.col("prev7_total")), cents(F.col("prev7_total")), 4)
    return sums.withColumn("change_rate", change.cast("decimal(28,4)"))
