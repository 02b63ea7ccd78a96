"""When a run date of a stream is decided, and which rows reach it too late.

Rows arrive in ``ingest_seq`` order.  A run date is decided when the first row of a later run date arrives, so one number
per date, the landing number at which it closes, settles for every row whether it was in time.  The answer does not depend
on how the rows are split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Per run date, the landing number of its first row."""
    return rows.groupBy("run_date").agg(F.min("ingest_seq").alias("first_seq"))


def closing_points(arrivals: DataFrame) -> DataFrame:
    """Per run date, ``closes_at``: the first landing number of any later run date, null while there is none.

    ``arrivals`` are first arrivals, in parts if need be.  The window sees one row per run date, whatever the number of
    transactions.
    """
    later_dates = Window.orderBy(F.desc("run_date")).rowsBetween(Window.unboundedPreceding, -1)
    per_date = arrivals.groupBy("run_date").agg(F.min("first_seq").alias("first_seq"))
    return per_date.select("run_date", F.min("first_seq").over(later_dates).alias("closes_at"))


def is_late() -> Column:
    """Whether a row, joined to its date's closing point, landed after it."""
    return F.coalesce(F.col("ingest_seq") > F.col("closes_at"), F.lit(False))
