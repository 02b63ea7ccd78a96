"""The warehouse: date-partitioned Parquet tables and their idempotent writes.

Parquet has no upsert, constraints or transactions, so every write here is
built to be safe to repeat:

* partition replacement uses dynamic partition overwrite, which rewrites only
  the partitions present in the written rows;
* inserts anti-join against the stored keys, so a repeated insert adds nothing;
* upserts merge the touched partitions (old rows without a new row, plus the
  new rows) and replace just those partitions.

Rows derived from a table that is about to be rewritten are materialised
first with ``checkpoint()`` into the session's checkpoint directory, which
on a cluster must be a shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow import schema as S
from ledgerflow.functions.timefn import utc_date
from ledgerflow.operators import keys as K
from ledgerflow.scratch import materialize

TABLES: dict[str, tuple[StructType, str]] = {
    "transactions": (S.TRANSACTIONS, "tx_date"),
    "anomalies": (S.ANOMALIES, "detected_date"),
    "daily_summary": (S.DAILY_SUMMARY, "summary_date"),
    "dq_log": (S.DQ_LOG, "run_date"),
    "bronze": (S.INCOMING, "run_date"),
    "quarantine": (S.QUARANTINE, "run_date"),
    "summary_export": (S.SUMMARY_EXPORT, "summary_date"),
    "payload_quarantine": (S.PAYLOAD_LINES, "landed_date"),
}

# Every file of stored transactions has a Bloom filter on tx_id, so a small load reads only row groups that may hold its ids.
# One id in 10,000 passes by chance.  Each filter is as large as its row group needs, up to 8 MB.
_WRITE_OPTIONS = {
    "transactions": {
        "parquet.bloom.filter.enabled#tx_id": "true",
        "parquet.bloom.filter.fpp#tx_id": "0.0001",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.candidates.number#tx_id": "12",
        "parquet.bloom.filter.max.bytes": str(8 << 20),
    }
}

_IN_TASK = (1 << 33) - 1  # the bits of a row number that count within a task; the task's own number lies above them


def with_new_ids(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Store ``rows`` and add ``id``: the numbers that follow the largest id of ``log``, without gaps.

    Each task that writes rows numbers its own, and a sum over the tasks gives each its range.  So ids are
    unique by construction, no row is moved, and reading the result again gives the same ids.
    """
    last = log.agg(F.greatest(F.max("id"), F.lit(0)).cast("long")).first()[0]
    stored = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    stored = stored.withColumn("_task", F.shiftright("_row", 33))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("_task").agg(F.count("*").alias("_n"))
    ranges = counts.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = stored.join(F.broadcast(ranges), "_task")  # one row per task that wrote
    place = F.col("_before") + F.col("_row").bitwiseAND(F.lit(_IN_TASK)) + 1
    return numbered.withColumn("id", F.lit(last) + place).drop("_row", "_task", "_before")


APPEND_ONLY = frozenset({"transactions", "anomalies"})


class Warehouse:
    """A set of typed, date-partitioned Parquet tables under one root folder.

    ``base`` optionally maps table names to existing, read-only tables that
    the warehouse builds on without copying them: an append-only table reads
    as base plus its own rows; a keyed table reads its own partitions and
    the base rows of every other partition value, so a rewritten date
    shadows the base rows of that date.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    # -- layout -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> StructType:
        return TABLES[name][0]

    def partition_column(self, name: str) -> str:
        return TABLES[name][1]

    def _file_schema(self, name: str) -> StructType:
        schema, part = TABLES[name]
        if part in schema.fieldNames():
            return schema
        from pyspark.sql.types import DateType, StructField

        return StructType(schema.fields + [StructField(part, DateType(), True)])

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema(self._file_schema(name)).parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    def written(self, name: str) -> DataFrame | None:
        """The rows under the warehouse's own root, without those of ``base``; None while there are none."""
        try:
            df = self.spark.read.schema(self._file_schema(name)).parquet(self.path(name))
        except AnalysisException:
            return None
        return df.select(*self.schema(name).fieldNames())

    def read(self, name: str) -> DataFrame:
        """The table's rows in schema order; an absent table reads as empty."""
        own = self.written(name)
        if name not in self.base:
            return own if own is not None else self.spark.createDataFrame([], self.schema(name))
        base = conform(self.base[name], self.schema(name), keyed=name not in APPEND_ONLY)
        if own is None:
            return base
        if name in APPEND_ONLY:
            return base.unionByName(own)
        part = self.partition_column(name)
        return base.join(own.select(part).distinct(), part, "left_anti").unionByName(own)

    def create_if_absent(self, name: str) -> bool:
        """Create an empty typed table; returns True when it was created."""
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], self._file_schema(name))
        empty.write.mode("ignore").partitionBy(self.partition_column(name)).parquet(self.path(name))
        return True

    def bootstrap(self) -> dict[str, bool]:
        """Create every absent table with its schema and partitioning."""
        return {name: self.create_if_absent(name) for name in TABLES}

    # -- writes -----------------------------------------------------------
    def _with_partition(self, name: str, df: DataFrame) -> DataFrame:
        part = self.partition_column(name)
        if part == "detected_date" and part not in df.columns:
            df = df.withColumn(part, utc_date(F.col("detected_at")))
        if part == "landed_date" and part not in df.columns:
            df = df.withColumn(part, utc_date(F.col("landed_at")))
        cols = self._file_schema(name).fieldNames()
        out = df.select(*[F.col(c).cast(self._file_schema(name)[c].dataType) for c in cols])
        # Adaptive execution sizes the write tasks per partition value and
        # splits a hot date, so files stay few and even.
        return out.hint("rebalance", self.partition_column(name))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``; others stay untouched."""
        out = self._with_partition(name, df)
        (
            out.write.mode("overwrite")
            .options(**_WRITE_OPTIONS.get(name, {}))
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_column(name))
            .parquet(self.path(name))
        )

    def empty_partitions(self, name: str, values: list) -> None:
        """Make the given partitions hold no rows (a replacement by an empty set)."""
        part = self.partition_column(name)
        schema = StructType([f for f in self._file_schema(name).fields if f.name != part])
        for v in values:
            empty = self.spark.createDataFrame([], schema)
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{part}={v.isoformat()}")

    def append(self, name: str, df: DataFrame) -> None:
        out = self._with_partition(name, df)
        writer = out.write.mode("append").options(**_WRITE_OPTIONS.get(name, {}))
        writer.partitionBy(self.partition_column(name)).parquet(self.path(name))

    # -- adopting existing tables ------------------------------------------
    def adopt(self, name: str, df: DataFrame) -> None:
        """Copy an existing table into the warehouse layout, replacing its partitions."""
        self.replace_partitions(name, conform(df, self.schema(name), keyed=True))


def conform(df: DataFrame, schema: StructType, keyed: bool) -> DataFrame:
    """Cast an existing table to a warehouse schema.

    Missing columns become nulls (``detected_date`` derives from
    ``detected_at``); for keyed tables exact copies of a row count once.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "detected_date":
            cols.append(utc_date(F.col("detected_at")).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    out = df.select(*cols)
    return out.dropDuplicates() if keyed else out


# -- keyed writes ------------------------------------------------------------


def land(wh: Warehouse, batch: DataFrame, table: str = "bronze") -> None:
    """Land rows as received, replacing the run dates they carry."""
    wh.replace_partitions(table, batch)


def quarantine(wh: Warehouse, rejected: DataFrame, run_dates: DataFrame) -> None:
    """Replace the quarantined rows of ``run_dates`` with ``rejected``.

    A run date with no rejected row this time is emptied, so a re-run never
    leaves rows of an earlier attempt behind.
    """
    rejected = materialize(rejected)
    run_dates = materialize(run_dates.select("run_date").distinct())  # may be read from the table replaced next
    wh.replace_partitions("quarantine", rejected)
    clean_dates = run_dates.join(
        rejected.select("run_date").distinct(), "run_date", "left_anti"
    )
    stale = wh.read("quarantine").select("run_date").distinct().join(clean_dates, "run_date", "left_semi")
    wh.empty_partitions("quarantine", [r.run_date for r in stale.collect()])


def insert_if_absent(wh: Warehouse, new_rows: DataFrame) -> DataFrame:
    """Append rows whose tx_id is not stored yet; returns the rows appended.

    ``new_rows`` must hold one row per tx_id.  They are compared with the
    table as it is now, so repeating the call (also after a partial write)
    appends only what is still missing.
    """
    todo = materialize(K.not_stored(new_rows, wh.read("transactions")))
    wh.append("transactions", todo)
    return todo


def insert_selected(wh: Warehouse, new_rows: DataFrame, resumed: bool) -> None:
    """Append rows that were selected because their tx_id was not stored, once.

    Right after the selection they are appended as they are.  A ``resumed``
    load first leaves out what is stored by now.  That is little or nothing,
    so only ids are compared and the rows stay where they are.  The tables
    that the warehouse builds on are read-only, so they hold none of them.
    """
    own = wh.written("transactions") if resumed else None
    if own is not None:
        ids = new_rows.select("tx_id")
        stored = materialize(ids.join(own.select("tx_id"), "tx_id", "left_semi"))
        new_rows = new_rows.join(stored, "tx_id", "left_anti").select(*new_rows.columns)
    wh.append("transactions", new_rows)


def upsert_summary(wh: Warehouse, new_rows: DataFrame, table: str = "daily_summary") -> DataFrame:
    """Merge summary rows keyed by (summary_date, category): new values win.

    Only the dates in ``new_rows`` are rewritten; their other categories are
    carried over unchanged, and nothing is deleted.
    """
    new_rows = materialize(new_rows.select(*wh.schema(table).fieldNames()))
    touched = new_rows.select("summary_date").distinct()
    old = wh.read(table).join(touched, "summary_date", "left_semi")
    keep = old.join(new_rows.select("summary_date", "category"), ["summary_date", "category"], "left_anti")
    merged = materialize(keep.unionByName(new_rows))
    wh.replace_partitions(table, merged)
    return new_rows


def upsert_dq_log(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Upsert data-quality rows keyed on run_date; an existing date keeps its id."""
    log = wh.read("dq_log")
    known = log.select("run_date", F.col("id").alias("_old_id"))
    j = rows.join(known, "run_date", "left")
    j = with_new_ids(j, log)
    out = j.withColumn("id", F.coalesce(F.col("_old_id"), F.col("id"))).drop("_old_id")
    out = materialize(out.select(*wh.schema("dq_log").fieldNames()))
    wh.replace_partitions("dq_log", out)
    return out


def append_anomalies(wh: Warehouse, flagged: DataFrame, detected_at) -> DataFrame:
    """Append flagged anomalies whose tx_id is not logged yet; returns the appended rows.

    ``detected_at`` is a timestamp column.  The earlier detection of a tx_id
    is kept, so re-running a detection adds nothing twice.
    """
    log = wh.read("anomalies")
    new = flagged.select("tx_id", "user_id", "amount", "reason", detected_at.alias("detected_at"))
    new = new.join(log.select("tx_id"), "tx_id", "left_anti")
    new = with_new_ids(new, log).select(*[c for c in wh.schema("anomalies").fieldNames() if c != "detected_date"])
    wh.append("anomalies", new)
    return new
