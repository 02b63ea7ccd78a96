"""Writes: re-runs change nothing, partitions are replaced only where intended, resumes are exact."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.operators import validation as V
from ledgerflow.operators import keys as K
from ledgerflow.plans import daily as D
from ledgerflow.plans import sink_jobs
from ledgerflow.plans import warehouse as W

from .frames import DAY, catalog, golden_day, incoming, stored


def rows(df, *order):
    return sorted(map(tuple, df.select(*order).collect()) if order else map(tuple, df.collect()))


def test_bootstrap_creates_empty_typed_tables(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    created = wh.bootstrap()
    assert all(created.values())
    assert not any(wh.bootstrap().values())
    for name, (schema, _) in W.TABLES.items():
        df = wh.read(name)
        assert df.count() == 0 and df.schema.fieldNames() == schema.fieldNames()


def test_insert_if_absent_twice_inserts_once(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    wh.adopt("transactions", stored(spark, [("a", 1, "5.00", "food")]))
    batch = incoming(spark, [("a", 1, 7.0, "food"), ("b", 2, 1.0, "food"), ("b", 2, 2.0, "food")])
    new = K.select_new_transactions(V.clean_transactions(batch, catalog(spark)), wh.read("transactions"))
    first = W.insert_if_absent(wh, new)
    assert [(r.tx_id, str(r.amount)) for r in first.collect()] == [("b", "1.00")]
    again = K.select_new_transactions(V.clean_transactions(batch, catalog(spark)), wh.read("transactions"))
    assert W.insert_if_absent(wh, again).count() == 0
    assert wh.read("transactions").count() == 2


def _summary(spark, data):
    t = dt.datetime(2025, 3, 2, 6, 0)
    return spark.createDataFrame(
        [(DAY, c, Decimal(v), 1, Decimal(v), Decimal(v), t) for c, v in data], S.DAILY_SUMMARY
    )


def test_upsert_keeps_untouched_categories(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    wh.adopt("daily_summary", _summary(spark, [("food", "10.00"), ("transport", "20.00")]))
    other_day = _summary(spark, [("food", "1.00")]).withColumn("summary_date", F.lit(DAY + dt.timedelta(1)))
    wh.replace_partitions("daily_summary", other_day)
    new = _summary(spark, [("food", "15.00"), ("shopping", "5.00")]).withColumn(
        "processed_at", F.lit(dt.datetime(2025, 3, 9, 6, 0))
    )
    W.upsert_summary(wh, new)
    W.upsert_summary(wh, new)
    got = {(r.summary_date, r.category): (str(r.total_amount), r.processed_at) for r in wh.read("daily_summary").collect()}
    assert got[(DAY, "food")] == ("15.00", dt.datetime(2025, 3, 9, 6, 0))
    assert got[(DAY, "transport")] == ("20.00", dt.datetime(2025, 3, 2, 6, 0))
    assert got[(DAY, "shopping")][0] == "5.00"
    assert got[(DAY + dt.timedelta(1), "food")][0] == "1.00"
    assert len(got) == 4


def test_quarantine_rerun_replaces_date(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    bad = incoming(spark, [("a", 1, -1.0, "food"), ("b", 1, 5.0, "food")])
    W.quarantine(wh, V.rejected_rows(bad, catalog(spark)), bad.select("run_date"))
    W.quarantine(wh, V.rejected_rows(bad, catalog(spark)), bad.select("run_date"))
    assert wh.read("quarantine").count() == 1
    fixed = incoming(spark, [("a", 1, 1.0, "food"), ("b", 1, 5.0, "food")])
    W.quarantine(wh, V.rejected_rows(fixed, catalog(spark)), fixed.select("run_date"))
    assert wh.read("quarantine").count() == 0


def test_land_replaces_only_its_dates(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    d2 = DAY + dt.timedelta(1)
    W.land(wh, incoming(spark, [("a", 1, 1.0, "food"), ("b", 1, 2.0, "food", d2)]))
    W.land(wh, incoming(spark, [("c", 1, 3.0, "food"), ("c", 1, 3.0, "food")]))
    got = rows(wh.read("bronze"), "tx_id", "run_date")
    assert got == [("b", d2), ("c", DAY), ("c", DAY)]


def test_dq_log_ids_stay_stable(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    batch = incoming(spark, [("a", 1, 1.0, "food"), ("b", 1, 2.0, "food", DAY + dt.timedelta(1))])
    dq = V.dq_metrics(batch, catalog(spark)).withColumn("logged_at", F.lit(dt.datetime(2025, 3, 1, 6)))
    first = {r.run_date: r.id for r in W.upsert_dq_log(wh, dq).collect()}
    second = {r.run_date: r.id for r in W.upsert_dq_log(wh, dq).collect()}
    assert first == second and len(set(first.values())) == 2
    assert wh.read("dq_log").count() == 2


def test_anomaly_append_is_keyed_on_tx_id(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    flagged = spark.createDataFrame(
        [("x", 1, Decimal("9.00"), "r"), ("y", 2, Decimal("8.00"), "r")],
        "tx_id string, user_id int, amount decimal(12,2), reason string",
    )
    t = F.lit(dt.datetime(2025, 4, 10, 6, 0))
    assert W.append_anomalies(wh, flagged, t).count() == 2
    assert W.append_anomalies(wh, flagged, t).count() == 0
    log = wh.read("anomalies").collect()
    assert len(log) == 2 and len({r.id for r in log}) == 2


def _run_inputs(spark):
    d1, d2, d3 = DAY, DAY + dt.timedelta(1), DAY + dt.timedelta(2)
    batch = incoming(
        spark,
        [
            ("a", 1, 10.0, "food", d1, 1),
            ("b", 2, 20.0, "food", d1, 2),
            ("late", 3, 5.0, "food", d2, 3, d1),  # a late row for d1, loaded by the run of d2
            ("b", 2, 99.0, "food", d2, 4),  # a correction of b, which d1 already loaded
            ("c", 4, 7.0, "transport", d2, 5),
            ("x", 5, -1.0, "food", d3, 6),  # d3 fails the gate: one row, rejected
        ],
    )
    return batch


def test_backfill_resume_equals_uninterrupted(spark, scratch_dir):
    batch = _run_inputs(spark)
    cat = catalog(spark)
    full = W.Warehouse(spark, scratch_dir + "/full")
    D.backfill(full, batch, cat)
    for stop in range(0, len(D.STEPS) + 1):
        wh = W.Warehouse(spark, f"{scratch_dir}/stop{stop}")
        D.run_until_stopped(D.backfill, wh, batch, cat, D.RunOptions(max_steps=stop))
        D.backfill(wh, batch, cat)
        D.backfill(wh, batch, cat)
        for table in ("transactions", "daily_summary", "anomalies", "dq_log", "bronze", "quarantine"):
            cols = [c for c in wh.read(table).columns if c != "id"]
            assert rows(wh.read(table), *cols) == rows(full.read(table), *cols), (stop, table)
    got = {r.tx_id: (str(r.amount), r.tx_date) for r in full.read("transactions").collect()}
    assert got == {"a": ("10.00", DAY), "b": ("20.00", DAY), "late": ("5.00", DAY),
                   "c": ("7.00", DAY + dt.timedelta(1))}
    summary = {(r.summary_date, r.category): r.tx_count for r in full.read("daily_summary").collect()}
    # d1 was summarised by its own run, before the late row arrived with d2.
    assert summary == {(DAY, "food"): 2, (DAY + dt.timedelta(1), "transport"): 1}
    assert sorted(r.run_date for r in full.read("dq_log").collect()) == [DAY, DAY + dt.timedelta(1)]


def test_backfill_in_slices_equals_one_pass(spark, scratch_dir):
    batch = _run_inputs(spark)
    cat = catalog(spark)
    one = W.Warehouse(spark, scratch_dir + "/one")
    sliced = W.Warehouse(spark, scratch_dir + "/sliced")
    D.backfill(one, batch, cat)
    D.backfill(sliced, batch, cat, days_per_pass=1)
    for table in ("transactions", "daily_summary", "dq_log"):
        cols = [c for c in one.read(table).columns if c != "id"]
        assert rows(one.read(table), *cols) == rows(sliced.read(table), *cols), table


def test_daily_run_rerun_changes_nothing(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    batch = _run_inputs(spark)
    cat = catalog(spark)
    first = rows(D.daily_run(wh, batch, cat, DAY))
    snapshot = {t: rows(wh.read(t)) for t in ("transactions", "daily_summary", "anomalies", "dq_log")}
    second = rows(D.daily_run(wh, batch, cat, DAY, D.RunOptions()))
    assert first == second
    assert {t: rows(wh.read(t)) for t in snapshot} == snapshot
    assert [r[1] for r in first] == ["food"]
    stopped = D.daily_run(wh, batch, cat, DAY + dt.timedelta(2))
    assert stopped.count() == 0


def test_daily_run_with_a_changed_batch_runs_again(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    cat = catalog(spark)
    first = incoming(spark, [("a", 1, 10.0, "food", DAY, 1)])
    D.daily_run(wh, first, cat, DAY)
    more = incoming(spark, [("a", 1, 10.0, "food", DAY, 1), ("z", 2, 30.0, "food", DAY, 2)])
    report = D.daily_run(wh, more, cat, DAY).collect()
    assert [(r.category, str(r.total_amount), r.tx_count) for r in report] == [("food", "40.00", 2)]
    assert sorted(r.tx_id for r in wh.read("transactions").collect()) == ["a", "z"]


def test_daily_run_with_a_repaired_batch_of_the_same_size_loads(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    cat = catalog(spark)
    D.daily_run(wh, incoming(spark, [("a", 1, -10.0, "food", DAY, 1)]), cat, DAY)
    assert wh.read("transactions").count() == 0  # stopped at the gate
    D.daily_run(wh, incoming(spark, [("a", 1, 10.0, "food", DAY, 1)]), cat, DAY)
    assert [str(r.amount) for r in wh.read("transactions").collect()] == ["10.00"]
    assert [r.amount for r in wh.read("bronze").collect()] == [10.0]


def test_a_changed_catalog_is_another_run(spark):
    batch = incoming(spark, [("a", 1, 10.0, "food", DAY, 1)])
    cat = catalog(spark)
    same = D.batch_fingerprint(batch, cat.repartition(3))
    assert D.batch_fingerprint(batch, cat) == same != D.batch_fingerprint(batch, cat.where("category <> 'food'"))


def test_analytics_of_a_day_are_stored(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    found = sink_jobs.analytics_for_day(wh, golden_day(spark), DAY)
    read = lambda name: spark.read.parquet(sink_jobs.stored_analytics(wh, name, DAY))
    assert read("anomalies").count() == found["anomalies"].count() == 1
    assert read("top_spenders").count() == found["top_spenders"].count() > 0
    assert wh.read("summary_export").count() == found["summary"].count() == 6
