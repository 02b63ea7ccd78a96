"""One key holding a third of all rows: results stay whole and exact, and hot keys combine map-side."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.operators import anomalies as A
from ledgerflow.operators import keys as K
from ledgerflow.operators import summary as M

DAY = dt.date(2025, 3, 1)


def skewed_clean(spark, n=30000):
    """A third of the rows redeliver one made-up id; the rest are distinct ids."""
    hot = n // 3
    df = spark.range(n).select(
        F.when(F.col("id") < hot, F.lit("hot")).otherwise(F.concat(F.lit("id-"), F.col("id").cast("string"))).alias("tx_id"),
        (F.col("id") % 7).cast("int").alias("user_id"),
        ((F.col("id") % 1000) + 1).cast(S.CLEAN["amount"].dataType).alias("amount"),
        F.lit("PLN").alias("currency"),
        F.lit("m").alias("merchant"),
        F.lit("food").alias("category"),
        F.lit(DAY).alias("tx_date"),
        F.lit(DAY).alias("run_date"),
        (F.lit(10**6) - F.col("id")).alias("ingest_seq"),
    )
    return df.repartition(16)


def test_first_wins_on_a_hot_id(spark):
    df = skewed_clean(spark)
    out = K.batch_first_wins(df)
    hot = out.where(F.col("tx_id") == "hot").collect()
    assert out.count() == 30000 - 10000 + 1
    assert len(hot) == 1 and hot[0].ingest_seq == 10**6 - 9999
    text = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in text  # combined before the shuffle


def test_hot_user_and_single_category_stay_exact(spark):
    df = skewed_clean(spark).withColumn("tx_id", F.concat(F.col("tx_id"), F.lit("-"), F.col("ingest_seq")))
    tx = df.select(*[c for c in S.TRANSACTIONS.fieldNames() if c != "ingested_at"]).withColumn(
        "ingested_at", F.lit(dt.datetime(2025, 3, 2, 6)))
    spend = {r.user_id: r.total_spent for r in M.user_spend(tx).collect()}
    want = {}
    for i in range(30000):
        want[i % 7] = want.get(i % 7, Decimal(0)) + Decimal((i % 1000) + 1)
    assert spend == want
    stats = A.category_stats(tx).collect()
    assert len(stats) == 1 and stats[0].n == 30000
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "partial_stddev_samp" in plan(A.category_stats(tx))  # combined before the shuffle
    assert "Window" not in plan(A.zscore_anomalies(tx))
