"""Partner payload binding and the seeded synthetic batch."""

import datetime as dt
import math
from decimal import Decimal
from ledgerflow.sources.payloads import ingest_payloads

from .frames import catalog

LANDED = dt.datetime(2025, 3, 4, 5, 30)


def _lines(spark, payloads):
    return spark.createDataFrame(
        [("drop/f.jsonl", i + 1, p, LANDED) for i, p in enumerate(payloads)],
        "file_name string, line_no int, payload string, landed_at timestamp",
    )


def test_payload_binding_rules(spark):
    # Made-up partner lines, one per binding rule.
    payloads = [
        '{"tx_id": "a", "user_id": 7, "amount": 12.5, "currency": "PLN", "merchant": "M", "category": "food", "tx_date": "2025-03-04"}',
        '{"tx_id": "b", "user_id": "8", "amount": "12.50", "tx_date": "04.03.2025"}',
        '{"tx_id": "c", "user_id": "x8", "amount": "1 234,50", "currency": null, "tx_date": "2025-02-30"}',
        '{"tx_id": 5, "user_id": 12.0, "amount": 1.005, "extra": {"k": 1}, "category": "Food"}',
        '{"user_id": 99999999999, "amount": -3, "merchant": "Caf\\u00e9"}',
        '{"tx_id": "d", "amount": ',
        "",
        "[1, 2]",
    ]
    good, bad = ingest_payloads(_lines(spark, payloads))
    got = {r.line_no: r for r in good.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert sorted(r.line_no for r in bad.collect()) == [6, 7, 8]
    assert (got[1].tx_id, got[1].user_id, got[1].amount, got[1].tx_date) == ("a", 7, Decimal("12.50"), dt.date(2025, 3, 4))
    assert (got[2].user_id, got[2].amount, got[2].currency, got[2].tx_date) == (8, Decimal("12.50"), "PLN", None)
    assert (got[3].user_id, got[3].amount, got[3].currency, got[3].tx_date) == (None, None, "PLN", None)
    assert (got[4].tx_id, got[4].user_id, got[4].amount, got[4].category) == (None, None, Decimal("1.01"), "Food")
    assert (got[5].user_id, got[5].amount, got[5].merchant) == (None, Decimal("-3.00"), "Café")


def test_lines_with_more_than_one_object_are_quarantined(spark):
    # Made-up partner lines.
    good = '{"tx_id": "a", "user_id": "7", "amount": 2}'
    lines = [good, good + " xyz", good + good, good + " ", "[1]", "", '{"tx_id": "b", "user_id": "7\\n", "amount": "1.5\\n"}']
    rows = [("f", i, text, dt.datetime(2025, 3, 4)) for i, text in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file_name string, line_no int, payload string, landed_at timestamp")
    bound, bad = ingest_payloads(frame)
    assert {(r.line_no, r.user_id, str(r.amount)) for r in bound.collect()} == {(0, 7, "2.00"), (3, 7, "2.00"), (6, None, "None")}
    assert {r.line_no for r in bad.collect()} == {1, 2, 4, 5}
