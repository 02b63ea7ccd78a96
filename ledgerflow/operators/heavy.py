"""Heavy spenders in bounded memory.

A summary keeps a fixed number of users, each with a part of the spend that is surely theirs.  When a summary overflows, the
amount of the largest user that has no place is taken from everyone (the weighted form of Misra and Gries).  With k places at
most 1/(k + 1) of all spend is ever taken from a user, in any order of rows and however summaries are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerflow import schema as S
from ledgerflow.functions.money import TOTAL, cents

PLACES = 2000
MERGERS = 64  # tasks that merge the summaries of all others, before one merges theirs


class Summary:
    """At most ``places`` users with their sure spend, and how much may be missing from any user's spend (``taken``)."""

    def __init__(self, places: int):
        self.places, self.taken = places, 0
        self.users, self.spent = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, users: np.ndarray, spent: np.ndarray) -> None:
        """Add amounts above 0 of any users, also repeated ones."""
        users, at = np.unique(np.concatenate([self.users, users]), return_inverse=True)
        total = np.zeros(len(users), np.int64)
        np.add.at(total, at, np.concatenate([self.spent, spent]))
        if len(users) > self.places:
            over = np.partition(total, len(total) - self.places - 1)[len(total) - self.places - 1]
            self.taken += int(over)
            total -= over
            users, total = users[total > 0], total[total > 0]
        self.users, self.spent = users, total

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The users, and a row without a user that carries what was taken."""
        users = pa.array([*self.users.tolist(), None], pa.int64())
        yield pa.RecordBatch.from_pydict({"user_id": users, "spent": np.r_[self.spent, self.taken]})


def _summarise(places: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(places)
        for batch in batches:
            users, spent = batch.columns
            named = np.array(users.is_valid())
            summary.taken += int(spent.to_numpy()[~named].sum())  # of the summaries that are merged here
            summary.add(users.fill_null(0).to_numpy()[named], spent.to_numpy()[named])
        yield from summary.rows()

    return run


def heavy_spenders(tx: DataFrame, k: int = S.TOP_K, places: int = PLACES) -> DataFrame:
    """About the k largest spenders over all rows: user_id, est_spent, est_rank and ``max_error``.

    A user's true total differs from ``est_spent`` by at most ``max_error``, which is at most G / (2 * places + 2) for all
    spend G.  Tasks hold ``places`` users, however many there are.  Rows without a user or an amount above 0 don't count.
    """
    spend = tx.where("user_id IS NOT NULL AND amount > 0").select(F.col("user_id").cast("long").alias("user_id"), cents(F.col("amount")).cast("long").alias("spent"))
    found, schema = spend, "user_id long, spent long"
    for tasks in (None, MERGERS, 1):
        found = (found.repartition(tasks, "user_id") if tasks else found).mapInArrow(_summarise(places), schema)
    # The truth lies between the sure spend and that plus what was taken; the middle halves the error.
    taken = F.max(F.when(F.col("user_id").isNull(), F.col("spent"))).over(Window.partitionBy())  # over one summary
    middle = found.withColumn("_error", taken / 2).where("user_id IS NOT NULL").select(
        F.col("user_id").cast(IntegerType()).alias("user_id"),
        ((F.col("spent") + F.col("_error")) / 100).cast(TOTAL).alias("est_spent"),
        (F.ceil("_error") / 100).cast(TOTAL).alias("max_error"),
    )
    top = middle.orderBy(F.desc("est_spent"), "user_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("est_spent"), "user_id")).cast(IntegerType())
    return top.select("user_id", "est_spent", rank.alias("est_rank"), "max_error")
