"""Repaired rows leave the quarantine only when the load inserts them."""

from ledgerflow.operators import validation as V
from ledgerflow.plans import after_load
from ledgerflow.plans import warehouse as W

from .frames import catalog, incoming, stored


def test_a_repaired_row_with_a_stored_id_stays_in_quarantine(spark, scratch_dir):
    wh = W.Warehouse(spark, scratch_dir)
    wh.adopt("transactions", stored(spark, [("a", 1, "5.00", "food")]))
    batch = incoming(spark, [("a", 1, 9.0, " Food"), ("b", 1, 3.0, "FOOD"), ("b", 1, 4.0, "Food"), ("c", 1, 1.0, "unknown")])
    W.quarantine(wh, V.rejected_rows(batch, catalog(spark)), batch.select("run_date"))
    inserted = after_load.repair_quarantine(wh, catalog(spark), batch.select("run_date").distinct())
    assert [(r.tx_id, str(r.amount)) for r in inserted.collect()] == [("b", "3.00")]
    assert sorted((r.tx_id, r.amount) for r in wh.read("quarantine").collect()) == [("a", 9.0), ("b", 4.0), ("c", 1.0)]
