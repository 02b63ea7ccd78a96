"""Hand-sized golden cases, one per boundary of the business rules."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.operators import anomalies as A
from ledgerflow.operators import keys as K
from ledgerflow.operators import report as R
from ledgerflow.operators import summary as M
from ledgerflow.operators import validation as V
from ledgerflow.plans.after_load import with_repaired_category

from .frames import DAY, catalog, golden_day, incoming, stored


def test_summary_share_and_order(spark):
    rows = M.revenue_share(golden_day(spark)).collect()
    got = [(r.category, str(r.total_amount), r.tx_count, str(r.avg_tx_value), str(r.revenue_share)) for r in rows]
    assert got == [
        ("transport", "1070.00", 8, "133.75", "0.4889"),
        ("shopping", "801.00", 9, "89.00", "0.3660"),
        ("food", "180.00", 9, "20.00", "0.0822"),
        ("healthcare", "75.50", 1, "75.50", "0.0345"),
        ("utilities", "60.00", 3, "20.00", "0.0274"),
        ("entertainment", "2.01", 2, "1.01", "0.0009"),
    ]


def test_only_food_is_an_anomaly(spark):
    rows = A.zscore_anomalies(golden_day(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.category, str(r.amount), str(r.category_avg), r.z_score) == ("food", "100.00", "20.00", 2.67)
    assert r.reason == "[food] z-score=2.67 | 100.00 PLN vs category avg 20.00 PLN"


def test_stats_single_row_and_constant_group(spark):
    stats = {r.category: r for r in A.category_stats(golden_day(spark)).collect()}
    assert stats["healthcare"].std_amount is None
    assert stats["utilities"].std_amount == 0.0
    assert stats["utilities"].n == 3


def test_null_category_join_drops_window_scores(spark):
    tx = golden_day(spark).withColumn(
        "category", F.when(F.col("category") == "food", F.lit(None)).otherwise(F.col("category"))
    )
    assert A.zscore_anomalies(tx).count() == 0
    flagged = A.zscore_anomalies_window(tx, bind=False).collect()
    assert [(r.category, str(r.amount)) for r in flagged] == [(None, "100.00")]


def test_validation_rules_in_order(spark):
    # Made-up rows with deliberately broken amounts, ids and categories, one per rule.
    rows = [
        ("a", 1, 0.01, "food"),
        (" ", 2, 5.0, "food"),
        ("b", 3, 0.0, "food"),
        ("", 4, 5.0, "food"),
        ("c", 5, 5.0, "Food"),
        ("d", 6, 5.0, None),
        (None, 7, -5.0, "other"),
        ("e", 8, 0.004, "food"),
        ("f", 9, None, "food"),
        ("g", 10, float("nan"), "food"),
        ("h", 11, 1.005, " food"),
        ("i", 12, 1e12, "food"),
    ]
    got = {r.ingest_seq: r.issues for r in V.validation_issues(incoming(spark, rows), catalog(spark)).collect()}
    assert got[1] == [] and got[2] == []
    assert got[3] == ["non-positive amount (0.00)"]
    assert got[4] == ["missing tx_id"]
    assert got[5] == ["unknown category (Food)"]
    assert got[6] == ["unknown category (null)"]
    assert got[7] == ["non-positive amount (-5.00)", "missing tx_id", "unknown category (other)"]
    assert got[8] == ["non-positive amount (0.00)"]
    assert got[9] == ["missing amount"] and got[10] == ["missing amount"] and got[12] == ["missing amount"]
    assert got[11] == ["unknown category ( food)"]


def test_clean_plus_rejected_is_the_input(spark):
    # Made-up rows, including a repeated row and broken ones.
    rows = [("a", 1, 1.005, "food"), ("a", 1, 1.005, "food"), ("b", None, -1.0, "food"), (None, 2, 3.0, "x")]
    inc = incoming(spark, rows)
    clean = V.clean_transactions(inc, catalog(spark))
    rejected = V.rejected_rows(inc, catalog(spark))
    assert clean.count() + rejected.count() == inc.count()
    assert [str(r.amount) for r in clean.collect()] == ["1.01", "1.01"]
    nan_row = incoming(spark, [("z", 1, float("nan"), "food")])
    assert math.isnan(V.rejected_rows(nan_row, catalog(spark)).first().amount)


def _batch(spark, clean_n, bad_n):
    rows = [(f"ok{i}", i, 10.0, "food") for i in range(clean_n)] + [(f"bad{i}", i, -1.0, "food") for i in range(bad_n)]
    return incoming(spark, rows)


def test_gate_and_dq_metrics(spark):
    cat = catalog(spark)
    g = V.reject_rate_gate(_batch(spark, 9, 1), cat).first()
    assert (g.total_rows, g.rejected_rows, str(g.gate_reject_rate), g.passed) == (10, 1, "0.1000", True)
    g = V.reject_rate_gate(_batch(spark, 8, 1), cat).first()
    assert (str(g.gate_reject_rate), g.passed) == ("0.1111", False)
    dq = V.dq_metrics(_batch(spark, 9, 1), cat).first()
    assert (dq.total_count, dq.reject_count, str(dq.reject_rate)) == (9, 1, "0.1111")
    empty = V.dq_metrics(_batch(spark, 0, 3), cat).first()
    assert (empty.total_count, str(empty.avg_amount), str(empty.max_amount)) == (0, "0.00", "0.00")
    assert str(empty.reject_rate) == "3.0000"


def test_dq_json_record(spark):
    rec = V.dq_record_json(V.dq_metrics(_batch(spark, 9, 1), catalog(spark))).first().dq_json
    import json

    d = json.loads(rec)
    assert d["run_date"] == "2025-03-01" and d["total_count"] == 9 and d["reject_rate"] == 0.1111
    assert set(d) == {"run_date", "total_count", "reject_count", "reject_rate", "null_merchants", "avg_amount",
                      "max_amount"}


def test_constraint_violations_block(spark):
    rows = [("a", None, 5.0, "food"), ("b", 1, 5.0, "food", DAY, 2, None)]
    got = {r.rule: r.violations for r in V.constraint_violations(incoming(spark, rows), catalog(spark)).collect()}
    assert got == {"tx_id null": 0, "user_id null": 1, "amount null": 0, "amount not positive": 0, "tx_date null": 1}


def test_first_wins_and_insert_if_absent(spark):
    have = stored(spark, [("a", 1, "5.00", "food")])
    d2 = DAY + dt.timedelta(days=1)
    batch = incoming(spark, [("a", 1, 7.0, "food", d2, 1), ("b", 2, 1.0, "food", d2, 2), ("b", 2, 2.0, "food", d2, 3),
                             ("B", 2, 3.0, "food", d2, 4)])
    clean = V.clean_transactions(batch, catalog(spark))
    new = K.select_new_transactions(clean, have).orderBy("tx_id").collect()
    assert [(r.tx_id, str(r.amount)) for r in new] == [("B", "3.00"), ("b", "1.00")]
    assert new[0].ingested_at == dt.datetime(2025, 3, 2, 6, 0)


def test_dense_rank_ties(spark):
    totals = [100, 100, 90, 80, 70, 60, 50, 40, 30, 20, 10, 5]
    tx = stored(spark, [(f"t{i}", i, f"{t}.00", "food") for i, t in enumerate(totals)])
    ranks = sorted(r["rank"] for r in M.top_spenders(tx).collect())
    assert ranks == [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert sorted(r["rank"] for r in M.top_spenders_overall(tx).collect()) == ranks


def test_alert_threshold(spark):
    dates = spark.createDataFrame([(DAY,), (DAY + dt.timedelta(1),), (DAY + dt.timedelta(2),)], "tx_date date")
    anomalies = spark.createDataFrame(
        [(DAY + dt.timedelta(1),)] * 10 + [(DAY + dt.timedelta(2),)] * 11, "tx_date date"
    )
    got = {r.tx_date: (r.anomaly_count, r.status) for r in A.alert_status(dates, anomalies).collect()}
    assert sorted(got.values()) == [(0, "OK"), (10, "OK"), (11, "ALERT")]


def test_trailing_window_is_inclusive(spark):
    as_of = dt.datetime(2025, 4, 12, 6, 0)
    log = spark.createDataFrame(
        [(1, "x", 1, Decimal("5.00"), "r", as_of - dt.timedelta(days=7)),
         (2, "y", 1, Decimal("9.00"), "r", as_of - dt.timedelta(days=7, seconds=1))],
        "id long, tx_id string, user_id int, amount decimal(12,2), reason string, detected_at timestamp",
    )
    assert [r.tx_id for r in A.recent_anomalies(log, "2025-04-12T06:00:00+00:00").collect()] == ["x"]


def test_report_lines(spark):
    lines = [r.line for r in R.daily_report_lines(golden_day(spark)).orderBy("line_no").collect()]
    assert lines[0] == "  transport       |    1070.00 PLN | tx:    8 | share: 48.9%"
    assert lines[-1] == "  Anomalies: 1 [OK]"
    assert len(lines) == 7


def test_long_category_is_not_truncated(spark):
    long_cat = "x" * 40
    lines = [r.line for r in R.daily_report_lines(stored(spark, [("a", 1, "5.00", long_cat)])).collect()]
    assert any(long_cat in line for line in lines)


def test_first_detection_ties_by_id(spark):
    t = dt.datetime(2025, 4, 1, 6, 0)
    log = spark.createDataFrame(
        [(5, "x", 1, Decimal("5.00"), "r", t), (3, "x", 1, Decimal("5.00"), "r", t),
         (1, "x", 1, Decimal("5.00"), "r", t + dt.timedelta(1))],
        "id long, tx_id string, user_id int, amount decimal(12,2), reason string, detected_at timestamp",
    )
    assert [r.id for r in A.first_detection(log).collect()] == [3]


def test_results_survive_repartitioning(spark):
    tx = golden_day(spark)
    a = sorted(map(tuple, M.revenue_share(tx).collect()))
    b = sorted(map(tuple, M.revenue_share(tx.repartition(7)).collect()))
    assert a == b


def test_small_batch_selection_equals_anti_join(spark):
    have = stored(spark, [("a", 1, "5.00", "food"), ("x", 1, "5.00", "food")])
    batch = incoming(spark, [("a", 1, 7.0, "food"), ("b", 2, 1.0, "food"), ("b", 2, 2.0, "food"), ("c", 3, 4.0, "food")])
    clean = V.clean_transactions(batch, catalog(spark))
    small = K.select_new_for_small_batch(clean, have)
    plain = K.select_new_transactions(clean, have)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, plain.collect()))
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fallback = K.select_new_for_small_batch(clean, have)
        assert sorted(map(tuple, fallback.collect())) == sorted(map(tuple, plain.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_misspelt_categories_are_repaired(spark):
    names = [" Food", "food", "FOOD ", "foods", "", "Tax", None]
    rows = incoming(spark, [(str(i), 1, 1.0, c) for i, c in enumerate(names)])
    known = spark.createDataFrame([("m", "food"), ("n", "food"), ("o", "TAX"), ("p", "tax")], "merchant string, category string")
    got = with_repaired_category(rows, known).select("tx_id", "category", "received_category").collect()
    assert sorted(map(tuple, got)) == [("0", "food", " Food"), ("2", "food", "FOOD ")]


def test_size_settings_parse():
    from ledgerflow.operators.keys import parse_size

    assert parse_size("10485760b") == 10485760
    assert parse_size("10MB") == parse_size("10m") == 10 * 2**20
    assert parse_size("1g") == 2**30 and parse_size("512k") == 512 * 2**10
    assert parse_size("-1") == -1 and parse_size("1048576") == 1048576
