"""Heavy spenders in bounded memory, also when the rows come in the worst order."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.heavy import Summary, _summarise, heavy_spenders


def made_up_spend(order):
    """500 small users for each of twelve heavy ones; the heavy ones come in single rows, never in one batch together."""
    draw = random.Random(41)
    rows = [(u, 300 + u) for u in range(12) for _ in range(90)] + [(1000 + i, draw.randrange(1, 60)) for i in range(6000)]
    rows.sort(key={"small users first": lambda r: -r[0], "heavy users first": lambda r: r[0], "mixed": lambda r: hash((r, 7))}[order])
    return rows


@pytest.mark.parametrize("order", ["small users first", "heavy users first", "mixed"])
def test_error_and_size_stay_bounded(order):
    rows, places = made_up_spend(order), 50
    want, parts = Counter(), [Summary(places) for _ in range(7)]
    for i in range(0, len(rows), 40):
        users, spent = np.array(rows[i : i + 40]).T
        part = parts[i // 40 % 7]
        part.add(users, spent)
        assert len(part.users) <= places
        for u, s in rows[i : i + 40]:
            want[u] += s
    merged = Summary(places)
    for part in parts:
        merged.add(part.users, part.spent)
        merged.taken += part.taken
    assert len(merged.users) <= places and merged.taken <= sum(want.values()) / (places + 1)
    kept = dict(zip(merged.users.tolist(), merged.spent.tolist()))
    assert all(0 <= n - kept.get(u, 0) <= merged.taken for u, n in want.items())


def test_heavy_users_are_found_with_their_stated_error(spark):
    rows = made_up_spend("small users first")
    tx = spark.createDataFrame([(u, Decimal(s) / 100) for u, s in rows] + [(None, Decimal(9)), (3, None), (3, Decimal(-5))], "user_id int, amount decimal(12,2)")
    want = Counter()
    for u, s in rows:
        want[u] += Decimal(s) / 100
    found = heavy_spenders(tx.repartition(9), k=10, places=100).collect()
    assert {r.user_id for r in found} == set(range(2, 12)) and sorted(r.est_rank for r in found) == list(range(1, 11))
    assert all(abs(r.est_spent - want[r.user_id]) <= r.max_error + Decimal("0.01") for r in found)
    assert 0 < found[0].max_error <= sum(want.values()) / 202 + Decimal("0.01")
    exact = heavy_spenders(tx, k=3, places=7000).collect()  # with room for everyone nothing is taken
    assert [(r.user_id, r.est_spent, r.max_error) for r in exact] == [(u, want[u], 0) for u in (11, 10, 9)]
    assert heavy_spenders(tx.limit(0)).count() == 0


def test_no_task_passes_on_more_than_its_places(spark):
    tx = spark.range(50000).select(F.col("id").alias("user_id"), (F.col("id") % 90 + 1).alias("spent")).repartition(4)
    rows = tx.mapInArrow(_summarise(30), "user_id long, spent long").groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) == 4 and all(r["count"] <= 31 for r in rows)
