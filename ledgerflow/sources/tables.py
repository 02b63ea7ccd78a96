"""Reading the input tables.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Reads
are lazy, so filters and column lists reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.timefn import date_lit


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction batches as received, one row per delivered record."""
    return read_table(spark, folder, "tx_incoming")


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction batches in the order in which they reach the streaming load."""
    return read_table(spark, folder, "tx_feed")


def stored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions stored by earlier runs."""
    return read_table(spark, folder, "tx_loaded")


def anomaly_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "anomaly_log")


def category_daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_daily")


def dq_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dq_history")


def merchant_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "merchant_catalog")


def payload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tx_payloads")


def day_slice(df: DataFrame, day, column: str = "tx_date") -> DataFrame:
    """Keep the rows of one business date; the filter is pushed to the scan."""
    return df.where(F.col(column) == date_lit(day))


def on_dates(df: DataFrame, dates: DataFrame, column: str = "tx_date") -> DataFrame:
    """Keep the rows whose ``column`` is one of ``dates`` (one column of dates, repeats allowed).

    There is one value per calendar day at most.  They become literals of the
    filter, so only their partitions are scanned and no row is shuffled.
    """
    days = [r[0] for r in dates.distinct().collect() if r[0] is not None]
    return df.where(F.col(column).isin(days))


def latest_date(df: DataFrame, column: str = "tx_date"):
    """The latest business date of a table (a one-row aggregate)."""
    return df.agg(F.max(column)).first()[0]


def earliest_date(df: DataFrame, column: str = "run_date"):
    return df.agg(F.min(column)).first()[0]
