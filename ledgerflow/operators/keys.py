"""Key handling: first-wins deduplication, insert-if-absent selection, key audits.

First-wins is an aggregate: ``min`` over a struct led by the ordering
columns picks the earliest row per key.  Unlike ``row_number`` over a window
partitioned by the key, it combines map-side, so a key redelivered millions
of times costs one row per task before the shuffle.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions.timefn import utc_time_on
from ledgerflow.operators import validation as V
from ledgerflow.scratch import materialize


def first_wins(df: DataFrame, key: str = "tx_id", order: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` values.

    Rows equal in the ordering columns are exact copies (a replayed
    landing), so which of them survives does not matter.  Keys compare
    exactly: case, spaces and Unicode form matter.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("_first")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )


def loadable_rows(validated: DataFrame, limit=S.GATE_LIMIT) -> DataFrame:
    """Clean rows of the run dates that may load.

    The dates are computed first and stored, one row each.  Spark then knows
    how small they are and filters the rows without shuffling them.
    """
    dates = materialize(V.loadable_dates(validated, limit))
    clean = V.clean_columns(validated.where(V.is_clean()))
    return clean.join(dates, "run_date", "left_semi").select(*clean.columns)


def first_candidates(
    candidates: DataFrame, order: tuple[str, ...] = ("ingest_seq",), load_hour: int = S.LOAD_HOUR_UTC
) -> DataFrame:
    """The first candidate per tx_id with its load time (run date at the load hour, UTC)."""
    first = first_wins(candidates, "tx_id", order).select(*candidates.columns)
    return first.withColumn("ingested_at", utc_time_on(F.col("run_date"), load_hour))


def select_new_transactions(
    candidates: DataFrame,
    stored: DataFrame,
    order: tuple[str, ...] = ("ingest_seq",),
    load_hour: int = S.LOAD_HOUR_UTC,
) -> DataFrame:
    """Rows to insert: the first candidate per tx_id whose id is not stored on any date.

    ``ingested_at`` is the run date at the load hour (UTC).  The anti-join
    against every stored key is the costliest step at scale; both sides are
    deduplicated on the key first, so no side is skewed.
    """
    first = first_candidates(candidates, order, load_hour)
    return first.join(stored.select("tx_id"), "tx_id", "left_anti").select(*first.columns)


_SIZE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def parse_size(text: str) -> int:
    """Bytes of a Spark size setting such as '10485760', '10485760b', '10MB', '20m' or '-1'."""
    m = re.fullmatch(r"\s*(-?\d+(?:\.\d+)?)\s*([kmgt]?)(?:i?b)?\s*", text.lower())
    if not m:
        raise ValueError(f"not a size: {text!r}")
    return int(float(m.group(1)) * _SIZE_UNITS[m.group(2)])


_ENTRY_BYTES = 64  # what a key costs in a broadcast table besides its text
FEW_IDS = 1000  # a load of at most so many ids names them in the filter of the stored table
_LIST_LENGTH = 10  # Spark hands no longer list of values down to Parquet


def ids_among(stored: DataFrame, ids: list[str]) -> DataFrame:
    """The tx_ids of ``ids`` that are stored.

    The ids go into the filter of the scan, in short lists.  Files with a Bloom filter on tx_id skip the row groups that hold
    none of them.
    """
    lists = [F.col("tx_id").isin(ids[i : i + _LIST_LENGTH]) for i in range(0, len(ids), _LIST_LENGTH)]
    return stored.where(reduce(or_, lists, F.lit(False))).select("tx_id")


def _ids_fit(rows: DataFrame) -> tuple[int, bool]:
    """How many tx_ids ``rows`` hold, and whether they measure less than the broadcast threshold.

    Ids that are too many to fit, however short, are not counted further: reading stops as soon as that is known.
    """
    threshold = parse_size(rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760"))
    most = max(threshold // _ENTRY_BYTES, FEW_IDS)
    if rows.where("tx_id IS NOT NULL").select(F.lit(1)).offset(most).limit(1).collect():
        return most + 1, False
    n, size = rows.agg(F.count("tx_id"), F.sum(F.octet_length("tx_id") + F.lit(_ENTRY_BYTES))).first()
    return n, (size or 0) <= threshold


def not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows whose tx_id is not among the stored ones; ``rows`` and ``stored`` hold each tx_id once.

    An anti-join cannot broadcast its left side, so it would shuffle every stored tx_id also for a few rows.  Up to
    ``FEW_IDS`` ids are looked up by :func:`ids_among`.  While the ids measure less than the broadcast threshold, they are
    broadcast to find the stored ones among them, and only those are taken away.  Larger sets use the plain anti-join.
    ``rows`` is read more than once, so it should be a stored table.
    """
    n, fits = _ids_fit(rows)
    seen = stored.select("tx_id")
    if n <= FEW_IDS:
        seen = ids_among(stored, [r.tx_id for r in rows.select("tx_id").where("tx_id IS NOT NULL").collect()])
    if n <= FEW_IDS or fits:
        seen = seen.join(F.broadcast(rows.select("tx_id")), "tx_id", "left_semi")
    if n <= FEW_IDS:
        seen = F.broadcast(seen)
    return rows.join(seen, "tx_id", "left_anti").select(*rows.columns)


def select_new_for_small_batch(
    candidates: DataFrame,
    stored: DataFrame,
    order: tuple[str, ...] = ("ingest_seq",),
    load_hour: int = S.LOAD_HOUR_UTC,
) -> DataFrame:
    """:func:`select_new_transactions` for a batch that may be small next to the stored table.

    A large batch is reduced and compared in one shuffle by tx_id; a small one is stored in between, to look up its ids.
    """
    n, fits = _ids_fit(candidates)
    if n > FEW_IDS and not fits:
        return select_new_transactions(candidates, stored, order, load_hour)
    return not_stored(materialize(first_candidates(candidates, order, load_hour)), stored)


def batch_first_wins(clean: DataFrame) -> DataFrame:
    """Reduce clean rows of all run dates to one per tx_id, the earliest landed one."""
    return first_wins(clean, "tx_id", ("ingest_seq",))


def key_uniqueness_audit(
    incoming: DataFrame,
    transactions: DataFrame,
    anomaly_log: DataFrame,
    summary: DataFrame,
    dq_log: DataFrame,
) -> DataFrame:
    """Key values occurring in two or more rows of a table whose key should be unique.

    Keys: incoming tx_id (null and empty ignored), stored tx_id, logged
    tx_id, summary (date|category) and DQ-log run_date.  Counts are partial
    aggregates, so a hot key is combined map-side.
    """

    def dupes(df: DataFrame, table: str, key) -> DataFrame:
        return (
            df.select(key.alias("key_value"))
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
        )

    inc = incoming.where(F.coalesce(F.col("tx_id"), F.lit("")) != "")
    summary_key = F.concat(F.date_format("summary_date", "yyyy-MM-dd"), F.lit("|"), F.col("category"))
    parts = [
        dupes(inc, "tx_incoming", F.col("tx_id")),
        dupes(transactions, "tx_loaded", F.col("tx_id")),
        dupes(anomaly_log, "anomaly_log", F.col("tx_id")),
        dupes(summary, "category_daily", summary_key),
        dupes(dq_log, "dq_history", F.date_format("run_date", "yyyy-MM-dd")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
