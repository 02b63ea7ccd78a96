"""Small hand-built frames for golden-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow import schema as S

DAY = dt.date(2025, 3, 1)
CATALOG = [(f"m_{c}_{i}", c) for c in ("food", "transport", "entertainment", "shopping", "utilities", "healthcare")
           for i in range(5)]


def catalog(spark):
    return spark.createDataFrame(CATALOG, "merchant string, category string")


def stored(spark, rows):
    """rows: (tx_id, user_id, amount text, category[, tx_date]) -> stored transactions."""
    out = []
    for r in rows:
        tx_id, user, amount, cat = r[:4]
        day = r[4] if len(r) > 4 else DAY
        out.append((tx_id, user, Decimal(amount), "PLN", "m", cat, day, dt.datetime(2025, 3, 2, 6, 0)))
    return spark.createDataFrame(out, S.TRANSACTIONS)


def incoming(spark, rows):
    """rows: (tx_id, user_id, amount, category[, run_date, seq, tx_date, merchant, currency])."""
    out = []
    for i, r in enumerate(rows):
        tx_id, user, amount, cat = r[:4]
        run = r[4] if len(r) > 4 else DAY
        seq = r[5] if len(r) > 5 else i + 1
        tx_date = r[6] if len(r) > 6 else run
        merchant = r[7] if len(r) > 7 else "m"
        currency = r[8] if len(r) > 8 else "PLN"
        out.append((tx_id, user, amount, currency, merchant, cat, tx_date, run, seq,
                    dt.datetime.combine(run, dt.time(6, 5))))
    return spark.createDataFrame(out, S.INCOMING)


def golden_day(spark):
    """One date, 32 rows, total 2188.51: six categories, one anomaly (food, 100.00)."""
    rows = []
    n = 0

    def add(cat, amounts):
        nonlocal n
        for a in amounts:
            n += 1
            rows.append((f"t{n:02d}", n, a, cat))

    add("transport", ["10.00"] * 7 + ["1000.00"])
    add("shopping", ["100.00"] * 8 + ["1.00"])
    add("food", ["10.00"] * 8 + ["100.00"])
    add("healthcare", ["75.50"])
    add("utilities", ["20.00"] * 3)
    add("entertainment", ["1.00", "1.01"])
    return stored(spark, rows)
