"""Streaming jobs on small drops written by the tests (all rows made up for the tests)."""

import datetime as dt
import os

import pytest

from ledgerflow.operators import validation as V
from ledgerflow.plans import warehouse as W
from ledgerflow.streaming import jobs as J

from .frames import DAY, catalog, incoming, stored

D2 = DAY + dt.timedelta(1)
D3 = DAY + dt.timedelta(2)

_mtime = [1_700_000_000]


def drop(df, folder, name):
    """Write one drop file with a later modification time than the previous one."""
    staging = f"{folder}.staging/{name}"
    df.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/{name}.parquet"
    os.link(f"{staging}/{part}", target)
    _mtime[0] += 10
    os.utime(target, (_mtime[0], _mtime[0]))


def wave1(spark):
    return incoming(spark, [("a", 1, 10.0, "food", DAY, 1), ("b", 2, -1.0, "food", DAY, 2),
                            ("c", 3, 5.0, "food", DAY, 3)])


def wave2(spark):
    return incoming(spark, [("a", 1, 99.0, "food", D2, 4), ("d", 4, 7.0, "transport", D2, 5),
                            ("c", 3, 5.0, "food", DAY, 6)])


def test_landing_survives_restart(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/bronze"
    drop(wave1(spark), landing, "w1")
    J.drain(J.land_stream(J.incoming_stream(spark, landing), out, f"{scratch_dir}/ckpt"))
    drop(wave2(spark), landing, "w2")
    J.drain(J.land_stream(J.incoming_stream(spark, landing), out, f"{scratch_dir}/ckpt"))
    J.drain(J.land_stream(J.incoming_stream(spark, landing), out, f"{scratch_dir}/ckpt"))
    got = sorted(r.ingest_seq for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3, 4, 5, 6]


def test_validation_stream_splits_each_row_once(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    drop(wave1(spark), landing, "w1")
    drop(wave2(spark), landing, "w2")
    qs = J.validation_stream(J.incoming_stream(spark, landing), catalog(spark), f"{scratch_dir}/silver",
                             f"{scratch_dir}/quarantine", f"{scratch_dir}/ckpt")
    J.drain(*qs)
    silver = sorted(r.ingest_seq for r in spark.read.parquet(f"{scratch_dir}/silver").collect())
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert silver == [1, 3, 4, 5, 6]
    assert [(r.ingest_seq, r.issues) for r in quarantine] == [(2, ["non-positive amount (-1.00)"])]


def test_dq_monitor_equals_batch_metrics(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    drop(wave1(spark), landing, "w1")
    J.drain(J.dq_monitor_stream(J.incoming_stream(spark, landing), catalog(spark), f"{scratch_dir}/dq", f"{scratch_dir}/ckpt"))
    drop(wave2(spark), landing, "w2")
    J.drain(J.dq_monitor_stream(J.incoming_stream(spark, landing), catalog(spark), f"{scratch_dir}/dq", f"{scratch_dir}/ckpt"))
    got = sorted(map(tuple, J.read_dq_monitor(spark, f"{scratch_dir}/dq").collect()))
    both = wave1(spark).unionByName(wave2(spark))
    assert got == sorted(map(tuple, V.dq_metrics(both, catalog(spark)).collect()))


def test_load_job_first_arrival_wins_and_replays_add_nothing(spark, scratch_dir):
    wh = W.Warehouse(spark, f"{scratch_dir}/wh", {"transactions": stored(spark, [("c", 3, "5.00", "food")])})
    job = J.LoadJob(wh, catalog(spark), f"{scratch_dir}/job")
    landing = f"{scratch_dir}/landing"
    drop(wave1(spark), landing, "w1")
    J.drain(job.start(J.incoming_stream(spark, landing), f"{scratch_dir}/ckpt"))
    drop(wave2(spark), landing, "w2")
    J.drain(job.start(J.incoming_stream(spark, landing), f"{scratch_dir}/ckpt"))
    job.process(wave2(spark), 1)  # a replayed micro-batch
    inserted = {r.tx_id: (str(r.amount), r.run_date) for r in job.inserted().collect()}
    assert inserted == {"a": ("10.00", DAY), "d": ("7.00", D2)}
    totals = {(r.tx_date, r.category): (str(r.total_amount), r.tx_count) for r in job.category_totals().collect()}
    assert totals == {(DAY, "food"): ("10.00", 1), (D2, "transport"): ("7.00", 1)}
    alerts = {r.tx_date: (r.anomaly_count, r.status) for r in job.alerts().collect()}
    assert alerts == {DAY: (0, "OK"), D2: (0, "OK")}
    assert wh.read("transactions").count() == 3


def test_gated_load_holds_dates_until_complete(spark, scratch_dir):
    wh = W.Warehouse(spark, f"{scratch_dir}/wh")
    job = J.GatedLoadJob(wh, catalog(spark), f"{scratch_dir}/job")
    landing = f"{scratch_dir}/landing"
    drop(incoming(spark, [("a", 1, 10.0, "food", DAY, 1), ("b", 1, 3.0, "food", DAY, 2)]), landing, "w1")
    J.drain(job.start(J.incoming_stream(spark, landing), f"{scratch_dir}/ckpt"))
    assert job.loaded_rows().count() == 0  # the first date is not complete yet
    drop(incoming(spark, [("c", 1, 4.0, "food", D2, 3)]), landing, "w2")
    J.drain(job.start(J.incoming_stream(spark, landing), f"{scratch_dir}/ckpt"))
    drop(incoming(spark, [("late", 1, 4.0, "food", DAY, 4), ("x", 1, -4.0, "food", D3, 5)]), landing, "w3")
    J.drain(job.start(J.incoming_stream(spark, landing), f"{scratch_dir}/ckpt"))
    job.finish()
    job.finish()
    loaded = sorted((r.tx_id, r.run_date) for r in job.loaded_rows().collect())
    assert loaded == [("a", DAY), ("b", DAY), ("c", D2)]
    assert {r.run_date: r.late_rows for r in job.late_rows().collect()} == {DAY: 1}
    assert wh.read("transactions").count() == 3


def test_gated_load_ends_goes_on_and_ends_again(spark, scratch_dir):
    wh = W.Warehouse(spark, f"{scratch_dir}/wh")
    job = J.GatedLoadJob(wh, catalog(spark), f"{scratch_dir}/job")
    landing = f"{scratch_dir}/landing"
    drop(incoming(spark, [("a", 1, 10.0, "food", DAY, 1)]), landing, "w1")
    J.drain(job.start(J.incoming_stream(spark, landing), f"{scratch_dir}/ckpt"))
    job.finish()
    drop(incoming(spark, [("late", 1, 4.0, "food", DAY, 2), ("b", 1, 3.0, "food", D2, 3)]), landing, "w2")
    J.drain(job.start(J.incoming_stream(spark, landing), f"{scratch_dir}/ckpt"))
    job.finish()
    job.finish()
    assert sorted((r.tx_id, r.run_date) for r in job.loaded_rows().collect()) == [("a", DAY), ("b", D2)]
    assert {r.run_date: r.late_rows for r in job.late_rows().collect()} == {DAY: 1}


def test_lateness_follows_landing_order_within_one_micro_batch(spark, scratch_dir):
    job = J.GatedLoadJob(W.Warehouse(spark, f"{scratch_dir}/wh"), catalog(spark), f"{scratch_dir}/job")
    rows = [("a", 1, 10.0, "food", DAY, 1), ("b", 1, 3.0, "food", D3, 2), ("late", 1, 4.0, "food", DAY, 3),
            ("late", 1, 4.0, "food", DAY, 3), ("never in time", 1, 4.0, "food", D2, 4)]
    drop(incoming(spark, rows), f"{scratch_dir}/landing", "w1")
    J.drain(job.start(J.incoming_stream(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/ckpt"))
    job.finish()
    assert sorted(r.tx_id for r in job.loaded_rows().collect()) == ["a", "b"]
    assert {tuple(r) for r in job.late_rows().collect()} == {(DAY, 2, True), (D2, 1, None)}


def test_gated_load_stopped_inside_a_micro_batch_loses_nothing(spark, scratch_dir, monkeypatch):
    wh = W.Warehouse(spark, f"{scratch_dir}/wh")
    job = J.GatedLoadJob(wh, catalog(spark), f"{scratch_dir}/job")
    batch = incoming(spark, [("a", 1, 10.0, "food", DAY, 1), ("b", 1, 3.0, "food", D2, 2)])
    mark = J.BatchMarks.mark

    def stop(self, batch_id, step):
        if step == "decide_select":
            raise RuntimeError("stopped")
        mark(self, batch_id, step)

    monkeypatch.setattr(J.BatchMarks, "mark", stop)
    with pytest.raises(RuntimeError):
        job.process(batch, 0)
    monkeypatch.undo()
    job.process(batch, 0)
    job.finish()
    assert sorted(r.tx_id for r in wh.read("transactions").collect()) == ["a", "b"]


def test_raw_json_lines_files(spark, scratch_dir):
    root = f"{scratch_dir}/drops"
    os.makedirs(f"{root}/drop/2025/03/04")
    # Made-up partner file: a good line, a blank line, a truncated line.
    with open(f"{root}/drop/2025/03/04/batch_1.jsonl", "w") as fh:
        fh.write('{"tx_id": "a", "user_id": 1, "amount": "2.50", "tx_date": "2025-03-04"}\n\n{"tx_id": \n')
    J.drain(J.payload_file_stream(spark, root, f"{scratch_dir}/bound", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt"))
    good = spark.read.parquet(f"{scratch_dir}/bound").collect()
    bad = sorted(r.line_no for r in spark.read.parquet(f"{scratch_dir}/bad").collect())
    assert [(r.file_name, r.line_no, r.tx_id, str(r.amount), r.currency) for r in good] == [
        ("drop/2025/03/04/batch_1.jsonl", 1, "a", "2.50", "PLN")]
    assert bad == [2, 3]
