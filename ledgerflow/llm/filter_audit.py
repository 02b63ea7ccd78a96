"""How five text filters overlap and share the credit, for every order in which they could run.

    A  under 200 words                     D  holds one of the symbols #$%&*|
    B  under half of the words distinct    E  the text of a smaller doc_id again, anywhere in the table
    C  over 2 percent capitals (A-Z)

A document is reduced to the set of filters that it fails. The number of documents that a coalition of filters removes
follows from counts of these sets alone, so the texts are read once, however many orders there are. What each filter removes
at its step of an order is the difference between two coalitions. Its Shapley share is the Hart-Mas-Colell potential of all
filters minus the potential without it; potentials follow from those of the coalitions with one filter less.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1  # a set of filters is a number with one bit for each
_COPY = 1 << FILTERS.index("E")
_MEASURES = ("removed", "good", "toxic")


def _text_failures(docs: DataFrame) -> DataFrame:
    """doc_id, part, the filters A to D that the text fails (`mask`), and a digest of the text. Null is empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    read = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    sizes = read.select(
        "doc_id", "part", "text", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
    )
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    fails = (
        F.col("n_words") < 200,
        100 * F.col("n_distinct") < 50 * F.col("n_words"),
        100 * capitals > 2 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    )
    mask = reduce(add, (F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)))
    return sizes.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("same"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by `part` (their source) and the filters that they fail (`mask`): all, `good` and `toxic` ones.

    Rows without an id are copies of none and no original; repeated rows of one id are no copies of each other. Of repeated
    labels the largest values count, and documents without a label are neither good nor toxic.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    flags = [F.coalesce(F.col(c) == 1, F.lit(False)).alias(c) for c in ("good", "toxic")]
    marked = _text_failures(docs).join(known, "doc_id", "left").select("doc_id", "part", "mask", "same", *flags)
    # Copies are added up before they meet: for each text and kind of document, all rows and those with the smallest id.
    kind = ["same", "part", "mask", "good", "toxic"]
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    kinds = marked.groupBy("doc_id", *kind).agg(F.count("*").alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min(named).alias("first"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed")
    )
    original = F.when(F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("same")), F.col("first.n"))
    kinds = kinds.withColumn("kept", F.col("unnamed") + F.coalesce(original, F.lit(0)))
    split = F.explode(F.array(
        F.struct("mask", F.col("kept").alias("n")),
        F.struct((F.col("mask") + _COPY).alias("mask"), (F.col("n") - F.col("kept")).alias("n")),
    ))
    return kinds.select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.mask").agg(
        F.sum("s.n").alias("removed"), *(F.sum(F.when(F.col(c), F.col("s.n")).otherwise(0)).alias(c) for c in ("good", "toxic"))
    )


def coalition_losses(counts: DataFrame) -> DataFrame:
    """Per part: its `total` documents and, for each measure, an array of what each coalition of filters removes."""
    sets = F.explode(F.sequence(F.lit(0), F.lit(ALL))).alias("coalition")
    hit = F.col("mask").bitwiseAND(F.col("coalition")) != 0
    losses = counts.select("*", sets).groupBy("part", "coalition").agg(
        F.sum("removed").alias("total"), *(F.sum(F.when(hit, F.col(m)).otherwise(0)).alias(m) for m in _MEASURES)
    )
    in_order = F.array_sort(F.collect_list(F.struct("coalition", *_MEASURES)))  # one entry for each of the coalitions
    return losses.groupBy("part").agg(F.first("total").alias("total"), in_order.alias("c")).select(
        "part", "total", *(F.col(f"c.{m}").alias(m) for m in _MEASURES)
    )


def potentials(removed: Column) -> Column:
    """The potential of every coalition, times the number of orders, which makes it a whole number.

    The empty coalition has none; that of S is what S removes plus the potentials of S without each member, over S's size.
    """
    orders = factorial(len(FILTERS))

    def step(done: Column, coalition: Column) -> Column:
        bits = [F.lit(1 << i) for i in range(len(FILTERS))]
        smaller = reduce(add, (F.when(coalition.bitwiseAND(b) != 0, F.get(done, coalition - b)).otherwise(0) for b in bits))
        value = (F.get(removed, coalition) * orders + smaller) / F.bit_count(coalition)
        return F.concat(done, F.array(F.round(value).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ALL)), F.array(F.lit(0).cast("long")), step)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what is kept after it, and what its filter removes then.

    `redundant` documents fail the filter but went earlier, `unique_fails` fail no other, and `shapley` is the filter's share
    of all removals, summed over the orders. docs: doc_id, text, source; labels: doc_id, quality, toxic. Without documents
    there are no rows.
    """
    losses = coalition_losses(failure_counts(docs, labels)).withColumn("potential", potentials(F.col("removed")))
    orders = F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])).alias("filter_order")
    steps = losses.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def members(letters: Column) -> Column:
        return reduce(add, (F.when(letters.contains(f), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)))

    order, step = F.col("filter_order"), F.col("step")
    steps = steps.withColumn("before", members(order.substr(F.lit(1), step - 1))).withColumn("own", members(order.substr(step, F.lit(1))))

    def gain(values: str, start: Column, end: Column) -> Column:
        return F.get(values, end) - F.get(values, start)

    before, own = F.col("before"), F.col("own")
    after, others = before + own, F.lit(ALL) - own
    removed = gain("removed", before, after)
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("removed", after)).alias("kept"),
        removed.alias("removed"),
        (F.get("removed", own) - removed).alias("redundant"),
        gain("removed", others, F.lit(ALL)).alias("unique_fails"),
        gain("good", before, after).alias("good_lost"),
        gain("toxic", before, after).alias("toxic_lost"),
        gain("potential", others, F.lit(ALL)).alias("shapley"),
    )
