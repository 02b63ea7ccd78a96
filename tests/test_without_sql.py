"""Jobs whose result SQL cannot state exactly (hash ids, JSON text, estimates), checked by brute force."""

import datetime as dt
import json
from decimal import Decimal

import duckdb
import pytest

from ledgerflow.operators.anomalies import category_stats
from ledgerflow.operators.summary import revenue_trend
from ledgerflow.plans import batch_jobs, sink_jobs

from .conftest import data_dir
from .helpers import duck

AS_OF = dt.datetime(2025, 4, 10, 6, 0)

from .frames import DAY, stored


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_approx_top_spenders_within_bounds(spark, folder):
    con = duck(folder)
    totals = dict(con.execute("SELECT user_id, SUM(amount) FROM tx_loaded GROUP BY user_id").fetchall())
    grand = sum(totals.values())
    got = batch_jobs.approx_top_spenders_overall(spark, folder).collect()
    assert len(got) == min(10, len(totals))
    assert sorted(r.est_rank for r in got) == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.est_spent - totals[r.user_id]) <= Decimal("0.001") * grand
    tenth = sorted(totals.values(), reverse=True)[min(10, len(totals)) - 1]
    must = {u for u, t in totals.items() if t > tenth + Decimal("0.002") * grand}
    assert must <= {r.user_id for r in got}


def test_dq_record_json_matches_metrics(spark, folder):
    metrics = {r.run_date: r for r in batch_jobs.dq_metrics(spark, folder).collect()}
    records = batch_jobs.dq_record_json(spark, folder).collect()
    assert len(records) == len(metrics)
    for r in records:
        d = json.loads(r.dq_json, parse_float=Decimal)
        m = metrics[r.run_date]
        assert d["run_date"] == r.run_date.isoformat()
        for k in ("total_count", "reject_count", "reject_rate", "null_merchants", "avg_amount", "max_amount"):
            assert Decimal(str(d[k])) == Decimal(str(getattr(m, k))), k


def test_dq_log_upsert(spark, folder):
    log = {r.run_date: r for r in sink_jobs.dq_log_upsert(spark, folder).collect()}
    history = duck(folder).execute("SELECT DISTINCT id, run_date, total_count, reject_count, reject_rate FROM dq_history")
    history = {row[1]: row for row in history.fetchall()}
    gate = {r.run_date: r.passed for r in batch_jobs.reject_rate_gate(spark, folder).collect()}
    metrics = {r.run_date: r for r in batch_jobs.dq_metrics(spark, folder).collect()}
    assert len({r.id for r in log.values()}) == len(log)
    for day, passed in gate.items():
        assert (day in log) == (passed or day in history)
        if passed:
            r, m = log[day], metrics[day]
            assert (r.total_count, r.reject_count, r.reject_rate, r.null_merchants) == (
                m.total_count, m.reject_count, m.reject_rate, m.null_merchants)
            assert r.logged_at == dt.datetime.combine(day, dt.time(6, 0))
            if day in history:
                assert r.id == history[day][0]
    for day, row in history.items():
        if not gate.get(day, False):
            assert (log[day].id, log[day].total_count, log[day].reject_count) == (row[0], row[2], row[3])
            assert log[day].gate_reject_rate is None and log[day].null_merchants is None


def test_anomaly_log_append(spark, folder):
    appended = sink_jobs.anomaly_log_append(spark, folder).collect()
    flagged = {r.tx_id: r for r in batch_jobs.zscore_anomalies(spark, folder).collect()}
    logged = duck(folder).execute("SELECT DISTINCT tx_id FROM anomaly_log").fetchall()
    logged_ids = {r[0] for r in logged}
    existing_ids = {r[0] for r in duck(folder).execute("SELECT id FROM anomaly_log").fetchall()}
    assert {r.tx_id for r in appended} == set(flagged) - logged_ids
    assert len({r.id for r in appended}) == len(appended)
    assert not ({r.id for r in appended} & existing_ids)
    for r in appended:
        f = flagged[r.tx_id]
        assert (r.user_id, r.amount, r.reason, r.detected_at) == (f.user_id, f.amount, f.reason, AS_OF)


def test_warehouse_bootstrap_lists_tables(spark, folder):
    rows = {r.table_name: r for r in sink_jobs.warehouse_bootstrap(spark, folder).collect()}
    assert set(rows) >= {"transactions", "anomalies", "daily_summary", "dq_log", "bronze", "quarantine"}
    con = duck(folder)
    assert rows["transactions"].row_count == con.execute("SELECT COUNT(*) FROM tx_loaded").fetchone()[0]
    assert rows["daily_summary"].row_count == con.execute(
        "SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category_daily)").fetchone()[0]
    assert rows["bronze"].row_count == 0
    assert rows["transactions"].partition_column == "tx_date"


def test_synthetic_job_reads_the_catalog(spark, folder):
    rows = batch_jobs.synthetic_outlier_batch(spark, folder).collect()
    cats = {r[0] for r in duckdb.sql(f"SELECT DISTINCT category FROM '{folder}/merchant_catalog.parquet'").fetchall()}
    assert len(rows) == 500 and {r.category for r in rows} <= cats
    assert all(r.tx_date == dt.date(2025, 4, 30) for r in rows)


def test_equal_amounts_have_no_deviation(spark):
    rows = stored(spark, [(f"t{i}", 1, "49.99", "food") for i in range(37)]).repartition(4)
    assert [r.std_amount for r in category_stats(rows).collect()] == [0.0]


def test_revenue_trend(spark):
    day = lambda n: DAY + dt.timedelta(n)
    rows = stored(spark, [("a", 1, "60.00", "food", day(0)), ("b", 1, "40.00", "food", day(2)), ("c", 1, "100.00", "food", day(8)),
                          ("d", 1, "50.00", "food", day(9)), ("e", 1, "5.00", None, day(9))])
    got = {(r.tx_date, r.category): (str(r.last7_total), str(r.prev7_total), str(r.change_rate)) for r in revenue_trend(rows).collect()}
    assert got == {
        (day(0), "food"): ("60.00", "None", "None"), (day(2), "food"): ("100.00", "None", "None"),
        (day(8), "food"): ("140.00", "60.00", "1.3333"), (day(9), "food"): ("150.00", "100.00", "0.5000"),
        (day(9), None): ("5.00", "None", "None"),
    }
