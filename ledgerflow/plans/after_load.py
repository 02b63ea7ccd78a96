"""Jobs that follow the daily load: partner files, late and repaired rows, corrections never applied, merchant revenue.

The writing jobs open a fresh warehouse on top of the stored transactions, as those of :mod:`ledgerflow.plans.sink_jobs`
do, let the load run that they follow, and return the rows that they insert themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schema as S
from ledgerflow.functions.money import MONEY, TOTAL, mean_money
from ledgerflow.functions.text import composed
from ledgerflow.functions.timefn import instant_lit, utc_date
from ledgerflow.operators import keys as K
from ledgerflow.operators import lateness as L
from ledgerflow.operators import moments as N
from ledgerflow.operators import validation as V
from ledgerflow.plans import sink_jobs
from ledgerflow.plans import warehouse as W
from ledgerflow.scratch import materialize
from ledgerflow.sources import tables as T
from ledgerflow.sources.payloads import bind_lines, parse_lines

_LOADED = [c for c in S.CLEAN.fieldNames() if c not in ("run_date", "ingest_seq")]


# -- partner files -------------------------------------------------------------


def load_partner_lines(wh: W.Warehouse, lines: DataFrame, catalog: DataFrame, limit=S.GATE_LIMIT) -> DataFrame:
    """Load partner lines, one batch per UTC landing date; returns the inserted rows with file name and line number.

    A line is rejected when it is no JSON object, breaks a validation rule or lacks a user or a date.  Rejected lines go to
    the payload quarantine, and a batch with too many of them loads nothing.  The first line of a tx_id wins.
    """
    bound = bind_lines(parse_lines(lines), "payload", "well_formed")
    judged = materialize(
        V.with_issues(bound, catalog).select(
            *_LOADED, "file_name", "line_no", "payload", "landed_at", utc_date(F.col("landed_at")).alias("landed_date"),
            (~F.col("well_formed") | ~V.is_clean() | V.is_refused()).alias("rejected"),
        )
    )
    wh.replace_partitions("payload_quarantine", judged.where("rejected"))
    batches = judged.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("rejected").alias("bad")
    )
    passing = materialize(batches.where(V.within_limit(F.col("bad"), F.col("total"), limit)).select("landed_date"))
    good = judged.where("NOT rejected").join(passing, "landed_date", "left_semi")
    first = K.first_wins(good.select(*_LOADED, "file_name", "line_no", "landed_at"), "tx_id", ("landed_at", "file_name", "line_no"))
    return W.insert_if_absent(wh, materialize(first.withColumn("ingested_at", F.col("landed_at"))))


def partner_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the partner files after the daily batches; returns the inserted rows and where each came from."""
    wh = sink_jobs.open_warehouse(spark, folder, ("transactions",))
    sink_jobs.load_batches(wh, folder)
    rows = load_partner_lines(wh, T.payload_lines(spark, folder), T.merchant_catalog(spark, folder))
    return rows.select(*_LOADED, "file_name", "line_no")


# -- late rows -----------------------------------------------------------------


def late_rows_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Load what the gated stream left out because it landed late; returns the inserted rows.

    Every run date with late rows is judged again over all its rows.  Where it passes now, all its clean rows load, also
    those in time of a date that was stopped before.
    """
    wh = sink_jobs.open_warehouse(spark, folder, ("transactions",))
    feed = T.feed(spark, folder)
    closes = materialize(L.closing_points(L.first_arrivals(feed)))
    rows = V.with_issues(feed, T.merchant_catalog(spark, folder)).join(closes, "run_date")
    in_time = K.loadable_rows(rows.where(~L.is_late()))
    W.insert_if_absent(wh, materialize(K.first_candidates(in_time)))
    return catch_up(wh, rows)


def catch_up(wh: W.Warehouse, rows: DataFrame) -> DataFrame:
    """Insert the clean rows of dates with late rows that pass as a whole; ``rows`` are validated and have ``closes_at``."""
    affected = T.on_dates(rows, rows.where(L.is_late()).select("run_date"), "run_date")
    new = W.insert_if_absent(wh, materialize(K.first_candidates(K.loadable_rows(affected))))
    return new.select(*S.CLEAN.fieldNames())


# -- anomalies of touched dates --------------------------------------------------

ANOMALIES_AS_OF = "2025-04-30T06:00:00+00:00"


def judge_touched_dates(wh: W.Warehouse, stored_moments: DataFrame, inserted: DataFrame, as_of=ANOMALIES_AS_OF) -> DataFrame:
    """Which transactions became anomalies, or are none any more, by the rows that a load inserted.

    ``stored_moments`` are the moments of the dates before the load; those of the inserted rows are added, so no date is
    aggregated again.  Raised transactions join the anomaly log unless they are logged; cleared ones stay there.
    """
    before = materialize(T.on_dates(stored_moments, inserted.select("tx_date")))
    after = materialize(N.merged(before, N.moments(inserted)))
    rows = T.on_dates(wh.read("transactions"), inserted.select("tx_date"))
    new = inserted.select("tx_id", F.lit(True).alias("_new"))
    old, now = materialize(N.statistics(before)), materialize(N.statistics(after))
    marked = rows.join(new, "tx_id", "left").withColumn("is_new", F.coalesce("_new", F.lit(False))).drop("_new")
    changed = materialize(N.changed_anomalies(marked, old, now))
    W.append_anomalies(wh, changed.where("change = 'raised'"), instant_lit(as_of))
    return changed.drop("reason")


def touched_dates_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every transaction date again that the daily batches brought rows for; returns the changed transactions."""
    wh = sink_jobs.open_warehouse(spark, folder, ("transactions", "anomalies"))
    stored = materialize(N.moments(wh.read("transactions")))
    return judge_touched_dates(wh, stored, sink_jobs.load_batches(wh, folder))


# -- misspelt categories -------------------------------------------------------


def with_repaired_category(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose category is a catalog category but for letter case and outer spaces, with that category.

    The category as received is kept in ``received_category``.  Rows whose category is right, unknown, or like more than
    one catalog category are left out.
    """

    def plain(name: str):
        return F.lower(F.trim(F.col(name)))

    known = V.allowed_categories(catalog).groupBy(plain("_allowed_category").alias("_plain")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_allowed_category").alias("_repaired")
    )
    found = rows.join(known.where("_n = 1"), plain("category") == F.col("_plain")).where("_repaired != category")
    return found.withColumn("received_category", F.col("category")).withColumn("category", F.col("_repaired")).drop(
        "_plain", "_n", "_repaired"
    )


def repair_quarantine(wh: W.Warehouse, catalog: DataFrame, dates: DataFrame) -> DataFrame:
    """Load quarantined rows of the run ``dates`` that only had a misspelt category; returns the inserted rows.

    The inserted rows leave the quarantine.  All others stay, also a repaired row that was not inserted because its tx_id
    was stored already or an earlier row had it.
    """
    held = wh.read("quarantine")
    repaired = with_repaired_category(T.on_dates(held, dates, "run_date").drop("issues"), catalog)
    checked = V.with_issues(repaired, catalog).where(V.is_clean() & ~V.is_refused())
    fixed = materialize(V.clean_columns(checked, "received_category"))
    inserted = W.insert_if_absent(wh, materialize(K.first_candidates(fixed)))
    touched = T.on_dates(held, inserted.select("run_date"), "run_date")
    W.quarantine(wh, touched.join(inserted.select("ingest_seq"), "ingest_seq", "left_anti"), touched.select("run_date"))
    return inserted


def quarantine_repair_load(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and load quarantined rows after the daily batches; returns the inserted rows."""
    wh = sink_jobs.open_warehouse(spark, folder, ("transactions",))
    sink_jobs.load_batches(wh, folder)
    incoming, catalog = T.incoming(spark, folder), T.merchant_catalog(spark, folder)
    W.quarantine(wh, V.rejected_rows(incoming, catalog), incoming.select("run_date"))
    rows = repair_quarantine(wh, catalog, V.loadable_dates(V.with_issues(incoming, catalog)))
    return rows.select(*_LOADED, "received_category", "run_date", "ingest_seq")


# -- reports -------------------------------------------------------------------


def missed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions whose latest delivered amount differs from the stored one.

    The row that a load inserts and the latest delivery of an id come from one aggregate, so the deliveries are shuffled
    once and meet the stored table once.
    """
    validated = V.with_issues(T.incoming(spark, folder), T.merchant_catalog(spark, folder))
    dates = materialize(V.loadable_dates(validated)).withColumn("_loads", F.lit(True))
    clean = V.clean_columns(validated.where(V.is_clean())).join(dates, "run_date", "left")
    delivered = clean.groupBy("tx_id").agg(
        F.min(F.when(F.col("_loads"), F.struct("ingest_seq", "amount"))).alias("_first"),
        F.max(F.struct("ingest_seq", "amount", "run_date")).alias("_latest"),
    )
    stored = T.stored_transactions(spark, folder).select("tx_id", F.col("amount").alias("_stored"))
    both = delivered.join(stored, "tx_id", "left").select(
        "tx_id",
        F.coalesce("_stored", "_first.amount").cast(MONEY).alias("stored_amount"),
        F.col("_latest.amount").alias("latest_amount"),
        F.col("_latest.run_date").alias("latest_run_date"),
    )
    return both.where("stored_amount != latest_amount").select(
        "tx_id", "stored_amount", "latest_amount",
        (F.col("latest_amount") - F.col("stored_amount")).cast("decimal(13,2)").alias("amount_change"),
        "latest_run_date",
    )


def merchant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and average ticket per catalog merchant over all transactions, the incoming batches included.

    Names are compared in composed Unicode form.  Transactions without a catalog merchant share the row whose merchant is
    null.  Amounts are added up per spelling first, so only distinct names are brought into composed form.
    """
    columns = ["merchant", "amount"]
    tx = T.stored_transactions(spark, folder).select(*columns).unionByName(
        sink_jobs.new_transactions(spark, folder).select(*columns)
    )
    spellings = tx.groupBy("merchant").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))
    names = T.merchant_catalog(spark, folder).select(composed("merchant").alias("name")).distinct()
    sold = spellings.withColumn("_name", composed("merchant")).join(names, F.col("_name") == F.col("name"), "left")
    unsold = names.select("name", F.lit(0).cast(TOTAL).alias("total"), F.lit(0).cast("long").alias("n"))
    sums = sold.select("name", F.col("total").cast(TOTAL).alias("total"), "n").unionByName(unsold).groupBy("name").agg(
        F.sum("total").cast(TOTAL).alias("total_amount"), F.sum("n").alias("tx_count")
    )
    return sums.select(
        F.col("name").alias("merchant"), "total_amount", "tx_count",
        F.when(F.col("tx_count") > 0, mean_money(F.col("total_amount"), F.col("tx_count"))).alias("avg_tx_value"),
    )
