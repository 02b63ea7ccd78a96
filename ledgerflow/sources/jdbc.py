"""Reading one business date of stored transactions from a JDBC database.

The date predicate is pushed to the database, and the read is split into
``num_partitions`` ranges of a numeric column (``user_id`` by default) so
several executors read in parallel instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timefn import date_lit, to_day


def read_day(
    spark: SparkSession,
    url: str,
    table: str,
    day,
    properties: dict | None = None,
    partition_column: str = "user_id",
    lower_bound: int = 0,
    upper_bound: int = 10_000_000,
    num_partitions: int = 8,
) -> DataFrame:
    """Stored transactions with ``tx_date = day`` from ``table`` at ``url``.

    The bounds only spread the read over partitions; rows outside them are
    still read by the first and last partition.
    """
    d = to_day(day).isoformat()
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}, pushDownPredicate="true"),
    )
    return df.where(F.col("tx_date") == date_lit(d))
