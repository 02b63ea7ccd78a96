"""Physical plans: built-in expressions only, filters reach the scan, rankings limit before the shuffle."""

import datetime as dt

import pytest

from ledgerflow import schema as S
from ledgerflow.operators import anomalies as A
from ledgerflow.operators import keys as K
from ledgerflow.plans import batch_jobs, sink_jobs
from ledgerflow.plans import daily as D
from ledgerflow.plans import warehouse as W
from ledgerflow.scratch import materialize
from ledgerflow.sources import tables as T

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
READ_ONLY = [n for n in dir(batch_jobs) if not n.startswith("_") and callable(getattr(batch_jobs, n))
             and getattr(batch_jobs, n).__module__ == batch_jobs.__name__ and n != "warehouse_day_scan"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plans(spark, name):
    text = plan(getattr(batch_jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_day_scan_pushes_the_date_filter(spark):
    df = batch_jobs.warehouse_day_scan(spark, data_dir("sf0.001"), "2025-03-01")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(tx_date), EqualTo(tx_date,2025-03-01)]" in text


def test_warehouse_reads_prune_date_partitions(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    wh.adopt("transactions", T.stored_transactions(spark, data_dir("sf0.001")))
    text = plan(T.day_slice(wh.read("transactions"), dt.date(2025, 3, 1)))
    assert "PartitionFilters: [isnotnull(tx_date" in text and "(tx_date#" in text


@pytest.fixture()
def low_threshold(spark):
    """A broadcast threshold below the size of the stored transactions, as for any large store."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_zscore_leaves_the_transactions_where_they_are(spark, low_threshold):
    text = plan(A.zscore_anomalies(T.stored_transactions(spark, data_dir("sf0.01"))))
    assert "Window" not in text and "BroadcastHashJoin" in text and "hashpartitioning" not in text


def test_load_candidates_are_not_shuffled_to_meet_their_dates(spark, low_threshold):
    text = plan(sink_jobs.load_candidates(spark, data_dir("sf0.01")))
    assert "hashpartitioning(run_date" not in text and "LeftSemi" in text


def test_small_loads_do_not_shuffle_stored_ids(spark, low_threshold):
    stored = T.stored_transactions(spark, data_dir("sf0.01"))
    text = plan(K.not_stored(materialize(stored.limit(5)), stored))
    assert "BroadcastHashJoin [tx_id" in text and "LeftSemi, BuildRight" in text


def test_a_daily_run_scans_only_its_date(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    wh.adopt("transactions", T.stored_transactions(spark, data_dir("sf0.001")))
    day = spark.createDataFrame([(dt.date(2025, 3, 1),)], "run_date date")
    inserted = spark.createDataFrame([], S.CLEAN)
    text = plan(D.visible_rows(wh, inserted, day))
    assert "(tx_date#" in text.split("PartitionFilters: [")[1].split("]")[0]


def test_overall_rank_limits_before_single_partition(spark):
    text = plan(batch_jobs.top_spenders_overall(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_amount_binding_is_one_scan_projection(spark):
    text = plan(batch_jobs.amount_binding(spark, data_dir("sf0.001")))
    assert "Exchange" not in text
    assert "ReadSchema: struct<amount:double,ingest_seq:bigint>" in text
