"""Ids that follow the stored ones, and synthetic batches that look like received rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY
from ledgerflow.plans.warehouse import with_new_ids


def test_new_ids_follow_the_largest_stored_one_without_gaps(spark):
    log = spark.createDataFrame([(7,), (None,), (41,)], "id long")
    rows = spark.range(0, 1000, 1, 7).select(F.col("id").alias("row")).where("row % 3 <> 0 and row > 200")  # some tasks write nothing
    numbered = with_new_ids(rows, log)
    first = {r.row: r.id for r in numbered.collect()}
    assert sorted(first.values()) == list(range(42, 42 + rows.count()))
    assert {r.row: r.id for r in numbered.repartition(3).collect()} == first
    assert [r.id for r in with_new_ids(rows.limit(1), log.limit(0)).collect()] == [1]
    assert with_new_ids(rows.limit(0), log).count() == 0


def received(spark):
    """Made-up valid rows: a third of all in one group of one day, amounts with a long tail, a category that the catalog lacks."""
    i = F.col("id")
    day = F.date_add(F.lit(dt.date(2025, 4, 1)), F.when(i % 3 == 0, 0).otherwise(i % 5).cast("int"))
    category = F.when(i % 3 == 0, "food").when(i % 7 == 0, "gone").otherwise("travel")
    amount = F.exp((i * 7919 % 10007) / 10007 * 6).cast(MONEY)
    return spark.range(40_000).select(day.alias("run_date"), category.alias("category"), amount.alias("amount"))
