"""Validation, quarantine split, reject-rate gate and data-quality metrics.

All rules are evaluated on every row in one narrow projection; only the
per-date aggregates shuffle, and they combine map-side first.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow import schema as S
from ledgerflow.functions.money import MONEY, bind_amount, cents, ratio_half_up


def allowed_categories(catalog: DataFrame) -> DataFrame:
    """Distinct categories of the merchant catalog, the allowed category list."""
    return catalog.select(F.col("category").alias("_allowed_category")).where(
        F.col("_allowed_category").isNotNull()
    ).distinct()


def _issue_list(amount: Column, tx_id: Column, category: Column, allowed: Column) -> Column:
    amount_issue = (
        F.when(amount.isNull(), F.lit(S.MSG_MISSING_AMOUNT))
        .when(amount <= 0, F.format_string(S.MSG_NON_POSITIVE, amount.cast("string")))
    )
    id_issue = F.when(F.coalesce(tx_id, F.lit("")) == "", F.lit(S.MSG_MISSING_TX_ID))
    category_issue = F.when(
        ~allowed,
        F.format_string(S.MSG_UNKNOWN_CATEGORY, F.coalesce(category, F.lit("null"))),
    )
    return F.array_compact(F.array(amount_issue, id_issue, category_issue))


def with_issues(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``bound_amount`` and the rule violations ``issues`` to every row.

    Rules, in order: (1) the bound amount is missing or not positive;
    (2) tx_id is null or empty (whitespace counts as present); (3) the
    category is not exactly one of the catalog's categories.  The catalog
    side is a distinct list of categories; Spark broadcasts it when its size
    is under the broadcast threshold and falls back to a shuffle join above.
    """
    cats = allowed_categories(catalog)
    joined = incoming.join(cats, incoming["category"] == cats["_allowed_category"], "left")
    bound = bind_amount(F.col("amount"))
    return joined.withColumn("bound_amount", bound).withColumn(
        "issues",
        _issue_list(
            F.col("bound_amount"),
            F.col("tx_id"),
            F.col("category"),
            F.col("_allowed_category").isNotNull(),
        ),
    ).drop("_allowed_category")


def is_clean() -> Column:
    return F.size("issues") == 0


def validation_issues(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per incoming row with its issues in rule order (empty if valid)."""
    return with_issues(incoming, catalog).select("ingest_seq", "run_date", "tx_id", "issues")


def clean_columns(df: DataFrame, *also: str) -> DataFrame:
    """Project validated rows to the clean transaction layout, followed by the columns ``also``."""
    return df.select(
        "tx_id",
        "user_id",
        F.col("bound_amount").alias("amount"),
        F.coalesce(F.col("currency"), F.lit(S.DEFAULT_CURRENCY)).alias("currency"),
        "merchant",
        "category",
        "tx_date",
        "run_date",
        "ingest_seq",
        *also,
    )


def clean_transactions(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows passing every rule, amount bound to money and null currency set to PLN.

    The rules of :func:`with_issues` are tested without making their messages.
    """
    allowed = incoming.join(allowed_categories(catalog), F.col("category") == F.col("_allowed_category"), "left_semi")
    bound = allowed.withColumn("bound_amount", bind_amount(F.col("amount")))
    return clean_columns(bound.where((F.col("bound_amount") > 0) & (F.col("tx_id") != "")))


def rejected_rows(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, every received value unchanged, plus issues."""
    cols = [f.name for f in S.INCOMING.fields]
    return with_issues(incoming, catalog).where(~is_clean()).select(*cols, "issues")


def amount_binding(incoming: DataFrame) -> DataFrame:
    """Received amounts next to their exact two-place money binding."""
    return incoming.select(
        "ingest_seq",
        F.col("amount").alias("raw_amount"),
        bind_amount(F.col("amount")).alias("bound_amount"),
    )


def _limit_lit(limit) -> Column:
    return F.lit(Decimal(str(limit))).cast(DecimalType(20, 10))


def within_limit(rejected: Column, total: Column, limit=S.GATE_LIMIT) -> Column:
    """Whether at most ``limit`` of the rows are rejected, compared in exact decimals without rounding."""
    return ~(rejected.cast(DecimalType(20, 0)) > _limit_lit(limit) * total.cast(DecimalType(20, 0)))


def gate_from_counts(counts: DataFrame, limit=S.GATE_LIMIT) -> DataFrame:
    """Gate decision from per-date ``total_rows`` and ``rejected_rows``.

    ``passed`` is false exactly when rejected > limit x total, compared in
    exact decimals without rounding.
    """
    total = F.col("total_rows")
    rejected = F.col("rejected_rows")
    rate = F.coalesce(ratio_half_up(rejected, total, 4, 6), F.lit(0).cast(DecimalType(6, 4)))
    passed = within_limit(rejected, total, limit)
    return counts.select(
        "run_date",
        total.cast("long").alias("total_rows"),
        rejected.cast("long").alias("rejected_rows"),
        rate.cast(DecimalType(6, 4)).alias("gate_reject_rate"),
        passed.alias("passed"),
    )


def reject_rate_gate(incoming: DataFrame, catalog: DataFrame, limit=S.GATE_LIMIT) -> DataFrame:
    """Per run date: may the batch be loaded?  Its rejected share must not exceed ``limit``."""
    counts = (
        with_issues(incoming, catalog)
        .groupBy("run_date")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(~is_clean()).alias("rejected_rows"))
    )
    return gate_from_counts(counts, limit)


def is_refused() -> Column:
    """A row that the stored table would refuse although it breaks no validation rule."""
    return F.col("user_id").isNull() | F.col("tx_date").isNull()


def loadable_dates(validated: DataFrame, limit=S.GATE_LIMIT) -> DataFrame:
    """Run dates whose batch may load: it passes the gate and no clean row lacks a user or a date."""
    counts = validated.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~is_clean()).alias("rejected"),
        F.count_if(is_clean() & is_refused()).alias("refused"),
    )
    return counts.where(within_limit(F.col("rejected"), F.col("total"), limit) & (F.col("refused") == 0)).select("run_date")


def _rule_violated(rule: str) -> Column:
    return {
        "tx_id null": F.col("tx_id").isNull(),
        "user_id null": F.col("user_id").isNull(),
        "amount null": F.col("amount").isNull(),
        "amount not positive": F.col("amount") <= 0,
        "currency null": F.col("currency").isNull(),
        "tx_date null": F.col("tx_date").isNull(),
        "ingested_at null": F.col("ingested_at").isNull(),
    }[rule]


def _unpivot_rules(df: DataFrame, ids: list[str], rules) -> DataFrame:
    return df.unpivot(ids, [f"`{r}`" for r in rules], "rule", "violations")


def constraint_violations(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run date and load rule, the clean rows that would break the stored table's rules.

    A date with any nonzero count must not load.  Every run date of the input
    appears, with zeros.
    """
    clean = with_issues(incoming, catalog).withColumn("_clean", is_clean())
    clean = clean.withColumn("amount", F.col("bound_amount"))
    aggs = [
        F.count_if(F.col("_clean") & F.coalesce(_rule_violated(r), F.lit(False))).alias(r)
        for r in S.LOAD_RULES
    ]
    per_date = clean.groupBy("run_date").agg(*aggs)
    return _unpivot_rules(per_date, ["run_date"], S.LOAD_RULES).select(
        "run_date", "rule", F.col("violations").cast("long")
    )


def stored_constraint_audit(transactions: DataFrame) -> DataFrame:
    """Per rule of the stored transaction table, the rows breaking it (zeros included)."""
    aggs = [F.count_if(F.coalesce(_rule_violated(r), F.lit(False))).alias(r) for r in S.STORED_RULES]
    one = transactions.agg(*aggs).withColumn("_k", F.lit(1))
    return _unpivot_rules(one, ["_k"], S.STORED_RULES).select("rule", F.col("violations").cast("long"))


def dq_counts(validated: DataFrame) -> DataFrame:
    """Additive per-date data-quality counters of validated rows.

    Kept separate from :func:`dq_from_counts` so that a stream can maintain
    the counters incrementally and derive the rates at read time.
    """
    clean = is_clean()
    merchant_missing = F.coalesce(F.col("merchant"), F.lit("")) == ""
    return validated.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(clean & merchant_missing).alias("null_merchants"),
        F.sum(F.when(clean, F.col("bound_amount"))).alias("clean_total"),
        F.max(F.when(clean, F.col("bound_amount"))).alias("clean_max"),
    )


def dq_from_counts(counts: DataFrame) -> DataFrame:
    """Data-quality record from the per-date counters.

    total_count is the clean rows and reject_count the rejected rows.
    reject_rate divides by max(clean, 1); gate_reject_rate by all rows.
    Average and maximum clean amounts are 0.00 when a date has no clean row.
    """
    total = F.col("clean_rows")
    rejected = F.col("all_rows") - F.col("clean_rows")
    zero = F.lit(0).cast(MONEY)
    return counts.select(
        "run_date",
        total.cast("long").alias("total_count"),
        rejected.cast("long").alias("reject_count"),
        ratio_half_up(rejected, F.greatest(total, F.lit(1)), 4, 24).alias("reject_rate"),
        F.coalesce(ratio_half_up(rejected, F.col("all_rows"), 4, 6), F.lit(0).cast(DecimalType(6, 4))).alias(
            "gate_reject_rate"
        ),
        F.col("null_merchants").cast("long").alias("null_merchants"),
        F.coalesce(ratio_half_up(cents(F.col("clean_total")), total * F.lit(100), 2).cast(MONEY), zero).alias(
            "avg_amount"
        ),
        F.coalesce(F.col("clean_max").cast(MONEY), zero).alias("max_amount"),
    )


def dq_metrics(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """The data-quality record of each run date."""
    return dq_from_counts(dq_counts(with_issues(incoming, catalog)))


def dq_record_json(dq: DataFrame) -> DataFrame:
    """Serialise each data-quality record as one JSON object for monitoring."""
    record = F.struct(
        F.date_format("run_date", "yyyy-MM-dd").alias("run_date"),
        "total_count",
        "reject_count",
        "reject_rate",
        "null_merchants",
        "avg_amount",
        "max_amount",
    )
    return dq.select("run_date", F.to_json(record).alias("dq_json"))


def arrival_lateness(incoming: DataFrame) -> DataFrame:
    """Per run date: rows whose business date lies before it (late), after it (early) or is missing.

    Late rows still load and are summarised under their own date, so this
    sizes the summaries that a run date's load leaves out of date.
    """
    late = F.col("tx_date") < F.col("run_date")
    days_late = F.when(late, F.datediff("run_date", "tx_date"))
    return incoming.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("tx_date") > F.col("run_date")).alias("early_rows"),
        F.count_if(F.col("tx_date").isNull()).alias("undated_rows"),
        F.coalesce(F.max(days_late), F.lit(0)).alias("max_days_late"),
        F.countDistinct(F.when(late, F.col("tx_date"))).alias("late_dates"),
    )
