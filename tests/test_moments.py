"""Statistics that loads add to: equal to one pass over all rows, whatever the order and size of the loads."""

import random

from pyspark.sql import functions as F

from ledgerflow.operators import anomalies as A
from ledgerflow.operators import moments as N

from .frames import golden_day, stored


def made_up_rows(n):
    draw = random.Random(43)
    price = lambda: draw.choice([f"{draw.randrange(1, 1500)}.{draw.randrange(100):02d}", "9000000000.01", "12.00"] if draw.random() < 0.1 else ["20.00", "20.01", "35.50"])
    return [(f"t{i}", 1, price(), draw.choice(["food", "shopping", "utilities", None])) for i in range(n)] + [("one", 1, "7.00", "alone")] + [
        (f"e{i}", 1, "4.00", "equal") for i in range(20)]


def test_merged_moments_equal_one_pass_in_any_order(spark):
    rows = made_up_rows(900)
    whole = {tuple(r) for r in N.moments(stored(spark, rows)).collect()}
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        parts = [N.moments(stored(spark, rows[a:b])) for a, b in ((0, 3), (3, 500), (500, len(rows)))]
        assert {tuple(r) for r in N.merged(N.merged(parts[2], parts[0]), parts[1]).collect()} == whole


def test_statistics_equal_those_of_the_anomaly_rule(spark):
    tx = stored(spark, made_up_rows(900))
    want = {r.category: (r.mean_amount, r.std_amount) for r in A.category_stats(tx).collect()}
    found = {r.category: (r.mean_amount, r.std_amount) for r in N.statistics(N.moments(tx)).collect()}
    assert found.keys() == want.keys() and found["alone"][1] is None and found["equal"][1] == 0
    for category, pair in want.items():
        assert all(x == y or abs(x - y) <= 1e-9 * abs(y) for x, y in zip(found[category], pair))


def test_anomalies_from_bounds_equal_the_rule_and_the_bound_reaches_the_scan(spark, scratch_dir):
    golden_day(spark).withColumn("is_new", F.lit(True)).write.parquet(f"{scratch_dir}/tx")
    tx = spark.read.parquet(f"{scratch_dir}/tx")
    stats = N.statistics(N.moments(tx))
    found = N.changed_anomalies(tx, stats.limit(0), stats)
    assert {(r.tx_id, r.z_score, r.reason) for r in found.collect()} == {(r.tx_id, r.z_score, r.reason) for r in A.zscore_anomalies(tx).collect()}
    assert "GreaterThanOrEqual(amount," in found._jdf.queryExecution().executedPlan().toString()
