"""Anomaly statistics that loads add to instead of computing them again.

Per date and category the store keeps the number of rows, the sum and the sum of squares of their amounts in whole cents, and
the smallest and largest amount.  These are exact and add up in any order, so the statistics after many loads equal those
of one pass over all rows.  From mean and deviation follows the amount above which a row is an anomaly, which the Parquet
scan can use to skip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerflow import schema as S
from ledgerflow.functions.money import TOTAL, cents, mean_money
from ledgerflow.operators.anomalies import reason_text

KEYS = ["tx_date", "category"]
_WIDE = "decimal(38,0)"
_SLACK = 1e-9  # relative; the scan's bound lies a little lower than the exact rule, which decides afterwards


def moments(tx: DataFrame) -> DataFrame:
    """n, total and squares (in cents), lowest and highest amount per date and category; null categories are left out."""
    unit = cents(F.col("amount"))
    return tx.where("category IS NOT NULL").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(unit).cast(_WIDE).alias("total"),
        F.sum((unit.cast("decimal(19,0)") * unit.cast("decimal(19,0)")).cast(_WIDE)).cast(_WIDE).alias("squares"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )


def merged(*parts: DataFrame) -> DataFrame:
    """The moments of all rows that the parts stand for."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    sums = [F.sum(c).cast(t).alias(c) for c, t in (("n", "long"), ("total", _WIDE), ("squares", _WIDE))]
    return rows.groupBy(*KEYS).agg(*sums, F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))


def _deviation() -> Column:
    """Sample deviation of the amounts: null for a single row, 0 if all are equal.

    n * squares - total^2 is exact in whole cents while it fits 38 digits; beyond that it is taken in double precision.
    """
    n, total, squares = (F.col(c).cast(_WIDE) for c in ("n", "total", "squares"))
    exact = F.try_subtract(F.try_multiply(n, squares), F.try_multiply(total, total)).cast(DoubleType())
    wide = n.cast("double") * squares.cast("double") - total.cast("double") * total.cast("double")
    spread = F.sqrt(F.greatest(F.coalesce(exact, wide), F.lit(0.0)) / (n.cast("double") * (n.cast("double") - 1))) / 100
    return F.when(F.col("n") > 1, F.when(F.col("lowest") == F.col("highest"), F.lit(0.0)).otherwise(spread))


def statistics(stored: DataFrame, threshold: float = S.Z_THRESHOLD) -> DataFrame:
    """Mean, deviation and ``bound`` per date and category: no amount up to ``bound`` is an anomaly, null if none can be."""
    mean = F.col("total").cast("double") / F.col("n") / 100
    found = stored.select(
        *KEYS, mean.alias("mean_amount"), _deviation().alias("std_amount"), mean_money((F.col("total") / 100).cast(TOTAL), F.col("n")).alias("category_avg")
    )
    bound = (F.col("mean_amount") + threshold * F.col("std_amount")) * (1 - _SLACK)
    return found.withColumn("bound", F.when(F.col("std_amount") > 0, bound))


def changed_anomalies(rows: DataFrame, before: DataFrame, after: DataFrame, threshold: float = S.Z_THRESHOLD) -> DataFrame:
    """Rows that are an anomaly by only one of two statistics: 'raised' by the later, 'cleared' by the earlier.

    rows: transactions with ``is_new``, true for those that the earlier statistics didn't count.  ``before`` and ``after`` come
    from :func:`statistics` and have one row per date and category.  Only rows above the lowest bound of all are read.
    """
    old = before.select(*KEYS, F.col("mean_amount").alias("_mean"), F.col("std_amount").alias("_std"), F.col("bound").alias("_bound"))
    both = after.join(old, KEYS, "left")
    lowest = both.agg(F.min(F.least("bound", "_bound"))).first()[0]
    if lowest is None:  # no group has a deviation
        rows = rows.limit(0)
    else:
        rows = rows.where(F.col("amount") >= F.floor(F.lit(max(lowest, 0.0))).cast("decimal(12,2)"))
    amount = F.col("amount").cast("double")

    def flagged(mean: str, std: str) -> Column:
        z = F.try_divide(amount - F.col(mean), F.when(F.col(std) != 0, F.col(std)))
        return F.coalesce(z > threshold, F.lit(False))

    judged = rows.join(both, KEYS).select(
        "*", (flagged("_mean", "_std") & ~F.col("is_new")).alias("_was"), flagged("mean_amount", "std_amount").alias("_is"),
        F.round(F.try_divide(amount - F.col("mean_amount"), F.when(F.col("std_amount") != 0, F.col("std_amount"))), 2).alias("z_score"),
    )
    return judged.where("_was != _is").select(
        "tx_id", F.when(F.col("_is"), "raised").otherwise("cleared").alias("change"), "user_id", "amount", "category", "tx_date", "z_score",
        reason_text(F.col("category"), F.col("z_score"), F.col("amount"), F.col("category_avg")).alias("reason"),
    )
