"""Table schemas, business constants and defaults.

The constants are the business rules of the daily pipeline: the reject-rate
limit of the gate, the z-score threshold of the anomaly rule, the alert
threshold of the KPI report and the size of the spender ranking.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerflow.functions.money import MONEY, TOTAL

# Business rules and their defaults.
GATE_LIMIT = "0.10"  # a batch with more than 10% rejected rows is not loaded
Z_THRESHOLD = 2.5  # strict, upper tail only, sample standard deviation
ALERT_THRESHOLD = 10  # more than this many anomalies in a day raises ALERT
TOP_K = 10  # dense-rank cut of the spender ranking
TRAILING_DAYS = 7  # window of the recent-anomalies report
LOAD_HOUR_UTC = 6  # daily runs load at 06:00 UTC
DEFAULT_CURRENCY = "PLN"

# Validation messages, in rule order (%s is the bound amount or the category as received).
MSG_MISSING_AMOUNT = "missing amount"
MSG_NON_POSITIVE = "non-positive amount (%s)"
MSG_MISSING_TX_ID = "missing tx_id"
MSG_UNKNOWN_CATEGORY = "unknown category (%s)"

# Rules of the stored transaction table.
STORED_RULES = (
    "tx_id null",
    "user_id null",
    "amount null",
    "amount not positive",
    "currency null",
    "tx_date null",
    "ingested_at null",
)
# The subset a clean incoming row can still break before it is loaded.
LOAD_RULES = ("tx_id null", "user_id null", "amount null", "amount not positive", "tx_date null")


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


INCOMING = _s(
    ("tx_id", StringType()),
    ("user_id", IntegerType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("merchant", StringType()),
    ("category", StringType()),
    ("tx_date", DateType()),
    ("run_date", DateType()),
    ("ingest_seq", LongType()),
    ("received_at", TimestampType()),
)

CLEAN = _s(
    ("tx_id", StringType()),
    ("user_id", IntegerType()),
    ("amount", MONEY),
    ("currency", StringType()),
    ("merchant", StringType()),
    ("category", StringType()),
    ("tx_date", DateType()),
    ("run_date", DateType()),
    ("ingest_seq", LongType()),
)

QUARANTINE = StructType(INCOMING.fields + [StructField("issues", ArrayType(StringType()), True)])

TRANSACTIONS = _s(
    ("tx_id", StringType()),
    ("user_id", IntegerType()),
    ("amount", MONEY),
    ("currency", StringType()),
    ("merchant", StringType()),
    ("category", StringType()),
    ("tx_date", DateType()),
    ("ingested_at", TimestampType()),
)

ANOMALIES = _s(
    ("id", LongType()),
    ("tx_id", StringType()),
    ("user_id", IntegerType()),
    ("amount", MONEY),
    ("reason", StringType()),
    ("detected_at", TimestampType()),
    ("detected_date", DateType()),
)

DAILY_SUMMARY = _s(
    ("summary_date", DateType()),
    ("category", StringType()),
    ("total_amount", TOTAL),
    ("tx_count", LongType()),
    ("avg_amount", MONEY),
    ("max_amount", MONEY),
    ("processed_at", TimestampType()),
)

DQ_LOG = _s(
    ("id", LongType()),
    ("run_date", DateType()),
    ("total_count", LongType()),
    ("reject_count", LongType()),
    ("reject_rate", DecimalType(24, 4)),
    ("gate_reject_rate", DecimalType(6, 4)),
    ("null_merchants", LongType()),
    ("max_amount", MONEY),
    ("avg_amount", MONEY),
    ("logged_at", TimestampType()),
)

SUMMARY_EXPORT = _s(
    ("summary_date", DateType()),
    ("category", StringType()),
    ("total_amount", TOTAL),
    ("tx_count", LongType()),
    ("avg_amount", MONEY),
    ("max_amount", MONEY),
    ("min_amount", MONEY),
)

PAYLOAD_LINES = _s(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("payload", StringType()),
    ("landed_at", TimestampType()),
)

GATE = _s(
    ("run_date", DateType()),
    ("total_rows", LongType()),
    ("rejected_rows", LongType()),
    ("gate_reject_rate", DecimalType(6, 4)),
    ("passed", BooleanType()),
)
