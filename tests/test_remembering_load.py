"""The load that remembers every id: first wins, across micro-batches and restarts, and stored ids stay out."""

import datetime as dt

from ledgerflow import schema as S
from ledgerflow.streaming import jobs as J
from ledgerflow.streaming.remembered import remembering_load_stream

from .frames import DAY, catalog, incoming, stored

D2 = DAY + dt.timedelta(1)


def test_ids_are_remembered_across_restarts(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    old = stored(spark, [("old", 1, "5.00", "food"), ("older", 1, "5.00", "food")])
    drops = [
        [("a", 1, 3.0, "food", DAY, 5), ("a", 1, 2.0, "food", DAY, 4), ("old", 1, 9.0, "food", DAY, 6), ("bad", 1, -1.0, "food", DAY, 7)],
        [("a", 1, 1.0, "food", D2, 1), ("b", 2, 7.0, "food", D2, 9), ("", 2, 7.0, "food", D2, 10), ("n", None, 7.0, "food", D2, 11)],
        [("bad", 1, 4.0, "food", D2, 12), ("b", 2, 8.0, "food", D2, 8), ("older", 1, 1.0, "food", D2, 13)],
    ]
    for drop in drops:
        incoming(spark, drop).write.mode("append").parquet(landing)
        source = J.incoming_stream(spark, landing, files_per_trigger=100)
        query = remembering_load_stream(source, catalog(spark), old, out, f"{scratch_dir}/checkpoint")
        J.drain(query)
        old = old.limit(0)  # later starts no longer look at the stored table
    found = spark.read.parquet(out).select(*S.CLEAN.fieldNames()).collect()
    assert sorted((r.tx_id, str(r.amount), r.ingest_seq) for r in found) == [("a", "2.00", 4), ("b", "7.00", 9), ("bad", "4.00", 12)]


def test_ids_are_looked_up_by_spark_itself(spark, scratch_dir):
    incoming(spark, [("a", 1, 3.0, "food", DAY, 5), ("old", 1, 9.0, "food", DAY, 6)]).write.parquet(f"{scratch_dir}/landing")
    source = J.incoming_stream(spark, f"{scratch_dir}/landing")
    old = stored(spark, [("old", 1, "5.00", "food")])
    query = remembering_load_stream(source, catalog(spark), old, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    J.drain(query)
    kept = [op for progress in query.recentProgress for op in progress["stateOperators"]]
    assert {op["operatorName"] for op in kept} == {"stateStoreSave"}  # not one call of Python for every id
    assert kept[-1]["numRowsTotal"] == 2
