"""Loads of a few rows find their ids in the stored table without reading all of it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.operators import anomalies as A
from ledgerflow.operators import keys as K
from ledgerflow.operators import validation as V
from ledgerflow.plans import warehouse as W
from ledgerflow.scratch import materialize

from .frames import DAY, stored

PER_DAY, DAYS = 2000, 12


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    """A warehouse whose ids are spread over all dates by a hash, so no range of ids tells the dates apart."""
    wh = W.Warehouse(spark, str(tmp_path_factory.mktemp("small-loads")))
    rows = spark.range(PER_DAY * DAYS).select(
        F.md5(F.col("id").cast("string")).alias("tx_id"), F.lit(1).alias("user_id"), F.lit("5.00").cast(S.TRANSACTIONS["amount"].dataType).alias("amount"),
        F.lit("PLN").alias("currency"), F.lit("m").alias("merchant"), F.lit("food").alias("category"),
        F.date_add(F.lit(DAY), (F.col("id") % DAYS).cast("int")).alias("tx_date"), F.lit(dt.datetime(2025, 4, 1, 6)).alias("ingested_at"),
    )
    wh.append("transactions", rows)
    return wh


def rows_read(df):
    """Rows that the scans of an executed query returned."""
    df.collect()

    def walk(node):
        own = node.metrics().apply("numOutputRows").value() if "Scan" in node.nodeName() else 0
        children = node.children()
        return own + sum(walk(children.apply(i)) for i in range(children.size()))

    return walk(df._jdf.queryExecution().executedPlan())


def ids_of(spark, *numbers):
    return [r[0] for r in spark.createDataFrame([(str(n),) for n in numbers], "n string").select(F.md5("n")).collect()]


def test_absent_ids_read_no_rows_and_present_ones_read_their_dates(spark, filled):
    tx = filled.read("transactions")
    assert rows_read(K.ids_among(tx, ids_of(spark, *range(10**6, 10**6 + 25)))) <= PER_DAY  # by chance a filter lets one pass
    found = K.ids_among(tx, ids_of(spark, 3, 3 + DAYS, 10**6))
    assert rows_read(found) <= 2 * PER_DAY
    assert sorted(r.tx_id for r in found.collect()) == sorted(ids_of(spark, 3, 3 + DAYS))
    assert K.ids_among(tx, []).count() == 0


@pytest.mark.parametrize("few, threshold", [(1000, "10485760"), (0, "10485760"), (0, "-1")])
def test_all_ways_of_comparing_ids_insert_the_same_rows(spark, filled, monkeypatch, few, threshold):
    monkeypatch.setattr(K, "FEW_IDS", few)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        ids = ids_of(spark, *range(0, 400, 7), *range(10**7, 10**7 + 40))
        rows = materialize(stored(spark, [(i, 2, "9.00", "food") for i in ids] + [("", 2, "9.00", "food")]))
        new = K.not_stored(rows, filled.read("transactions"))
        assert sorted(r.tx_id for r in new.collect()) == sorted([*ids_of(spark, *range(10**7, 10**7 + 40)), ""])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_filters_stay_small_in_small_files(spark, filled, scratch_dir):
    """A file of a few rows has a filter of a few kilobytes, not one of the largest size."""
    wh = W.Warehouse(spark, scratch_dir)
    wh.append("transactions", stored(spark, [(str(i), 1, "1.00", "food") for i in range(50)]))
    [size] = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(wh.path("transactions")).select("length").collect()
    assert size.length < 40_000


def test_selected_rows_are_compared_with_the_table_only_when_a_load_resumes(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    rows = stored(spark, [("a", 1, "1.00", "food"), ("b", 1, "2.00", "food")])
    ran = []
    wh.read = lambda name, read=wh.read: ran.append(name) or read(name)
    W.insert_selected(wh, rows.where("tx_id = 'a'"), resumed=False)
    assert ran == []
    W.insert_selected(wh, rows, resumed=True)
    W.insert_selected(wh, rows, resumed=True)
    assert sorted(r.tx_id for r in wh.read("transactions").collect()) == ["a", "b"]


def test_a_resumed_load_reads_no_ids_of_read_only_tables(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir, {"transactions": stored(spark, [("old", 1, "1.00", "food")])})
    rows = stored(spark, [("a", 1, "1.00", "food"), ("b", 1, "2.00", "food")])
    ran = []
    wh.read = lambda name, read=wh.read: ran.append(name) or read(name)
    W.insert_selected(wh, rows.where("tx_id = 'a'"), resumed=True)
    W.insert_selected(wh, rows, resumed=True)
    assert ran == []
    assert sorted(r.tx_id for r in wh.read("transactions").collect()) == ["a", "b", "old"]


def test_a_large_batch_moves_its_rows_once(spark, filled, monkeypatch):
    monkeypatch.setattr(K, "FEW_IDS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = filled.read("transactions").limit(50).select("*", F.lit(DAY).alias("run_date"), F.lit(1).alias("ingest_seq"))
        new = K.select_new_for_small_batch(rows.unionByName(rows.withColumn("tx_id", F.concat("tx_id", F.lit("x")))).drop("ingested_at"), filled.read("transactions"))
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(tx_id") == 2  # the batch and the stored ids
        assert new.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_a_large_batch_is_not_counted_to_its_end(spark, monkeypatch):
    late = F.when(F.col("id") >= 3000, F.raise_error(F.lit("read too far"))).otherwise(F.col("id").cast("string"))
    rows = spark.range(0, 6000, 1, 2).select(late.alias("tx_id"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert K._ids_fit(rows) == (K.FEW_IDS + 1, False)
        assert K._ids_fit(spark.range(5).select(F.col("id").cast("string").alias("tx_id"))) == (5, False)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_clean_rows_are_those_without_issues(spark):
    amounts = [1.0, 0.004, -1.0, float("nan"), 1e12, None]
    rows = [(i, a, c, m) for i in ("a", "", " ", None) for a in amounts for c in ("food", "Food", None) for m in ("m", None)]
    incoming = spark.createDataFrame(rows, "tx_id string, amount double, category string, merchant string").select(
        "*", F.lit(1).alias("user_id"), F.lit(None).cast("string").alias("currency"), F.lit(DAY).alias("tx_date"),
        F.lit(DAY).alias("run_date"), F.monotonically_increasing_id().alias("ingest_seq"),
    )
    catalog = spark.createDataFrame([("m", "food"), ("n", "food"), ("o", None)], "merchant string, category string")
    want = V.clean_columns(V.with_issues(incoming, catalog).where(V.is_clean()))
    got = V.clean_transactions(incoming, catalog)
    assert got.schema == want.schema
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() == 4


def test_alert_status_counts_dates_and_anomalies_in_one_pass(spark, filled):
    rows = filled.read("transactions")
    plan = A.stored_alert_status(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2  # the rows and their statistics
    odd = [("x", 1, "100.00", "food"), *((f"f{i}", 1, "10.00", "food") for i in range(9)), ("no category", 1, "1.00", None, dt.date(1999, 1, 1))]
    rows = rows.unionByName(stored(spark, odd))
    status = sorted(map(tuple, A.stored_alert_status(rows, threshold=0).collect()))
    assert status == sorted(map(tuple, A.alert_status(rows, A.zscore_anomalies(rows), threshold=0).collect()))
    assert status[:2] == [(dt.date(1999, 1, 1), 0, "OK"), (DAY, 1, "ALERT")]
