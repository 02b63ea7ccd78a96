"""Benchmark passages in training text, found by spaced seeds.

A mask picks some of six neighbouring words and ignores the others, so a passage with substituted words still shares
seeds with its source. Seeds of the documents are joined with seeds of the benchmark, and each hit is verified on the
spot: the document and the item are laid over each other at the hit, and the longest stretch that is alike is taken.

Words are runs of letters and digits, case folded. Null texts, and texts of fewer than six words, have no seeds and match
nothing. Only `doc_id`, `item_id` and the texts are read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ((0, 1, 4, 5), (0, 2, 3, 5))  # positions that count, of six
SPAN = 6
SEEDS_AT_ONCE = 200_000  # benchmark seeds that are sent to every executor together, some 10 MB; more go in further passes


def _word_hashes(text: str) -> Column:
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: Column) -> Column:
    """Seed hashes of both masks: all of the first, then all of the second."""
    starts = F.when(F.size(words) >= SPAN, F.sequence(F.lit(0), F.size(words) - SPAN)).otherwise(F.array().cast("array<int>"))

    def masked(mask: tuple[int, ...]) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(F.lit(str(mask)), *(words[i + p] for p in mask)))

    return F.concat(*map(masked, MASKS))


def _seeded(hashed: DataFrame, words: str, at: str) -> DataFrame:
    """One row per seed of a column of word hashes, with the seed's position; rows without a seed stay once."""
    # The outer form keeps Spark from testing the size of the seed array first, for which it would make it twice.
    seeds = hashed.select("*", _seeds(F.col(words)).alias("_seeds"))
    placed = seeds.select(*hashed.columns, F.posexplode_outer("_seeds").alias("_n", "seed"))
    return placed.select(*hashed.columns, "seed", (F.col("_n") % (F.size(words) - SPAN + 1)).alias(at))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", similarity: float = 0.8, min_words: int = 10) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): where a document repeats a benchmark item or a part of it.

    A stretch counts if it has `min_words` words, or all of a shorter item, and `similarity` of them are the item's own in
    place. It may begin and end anywhere in the item, so an excerpt counts as well, but only with a word that is the same,
    or where the document or the item begins or ends. Of several stretches at one place the longest is given.
    """
    # Items are known by id and words, so rows that share an id stay apart. Their words are sent once, not with each seed.
    items = benchmark.select("item_id", _word_hashes("text").alias("item")).distinct()
    items = items.withColumn("_item", F.xxhash64("item_id", "item")).checkpoint()
    n = items.agg(F.sum(F.greatest(F.size("item") - SPAN + 1, F.lit(0)))).first()[0] or 0
    passes = max(1, ceil(n * len(MASKS) / SEEDS_AT_ONCE))
    own = _seeded(docs.select("doc_id", _word_hashes(text).alias("words")), "words", "word_at")
    hits = None
    for k in range(passes):
        part = items if passes == 1 else items.where(F.pmod("_item", F.lit(passes)) == k)
        seeds = _seeded(part.drop("item_id"), "item", "item_at").select("seed", "_item", "item_at")
        found = _verified(own.join(F.broadcast(seeds), "seed").join(F.broadcast(part), "_item"), similarity, min_words)
        hits = found if hits is None else hits.unionByName(found)
    best = F.max(F.struct("n_words", "similarity", (-F.col("start_word")).alias("_start")))
    return hits.groupBy("doc_id", "item_id", "_place").agg(best.alias("b")).select(
        "doc_id", "item_id", (-F.col("b._start")).alias("start_word"), "b.n_words", "b.similarity"
    )


def _longest_alike(first: Column, last: Column, same: Callable[[Column], Column], similarity: float) -> Column:
    """The longest stretch within first..last of which `similarity` is the same: (n_words, -n_different, -start).

    Such a stretch reaches from one difference to another, or to an end. Between the i-th difference, at p, and the j-th,
    at q, there are j - i - 1 others among q - p - 1 words. So each difference gets a height, place * (1 - similarity) -
    number, and a stretch is alike enough if it ends at most `similarity` lower than it begins. In order of height, the
    leftmost beginning so far is the best for each end, which takes one pass.
    """
    borders = F.concat(F.array(first - 1), F.filter(F.sequence(first, last - 1), lambda i: ~same(i)), F.array(last))

    def both(at: Column, n: Column) -> Column:
        height = at * F.lit(1 - similarity) - n
        return F.array(*(
            F.struct((height + F.lit(extra)).alias("height"), F.lit(ends).alias("ends"), at.alias("at"), n.alias("n"), counts.alias("counts"))
            for ends, extra, counts in (
                (False, 0.0, (at < first) | F.coalesce(same(at + 1), F.lit(False))),
                (True, similarity + 1e-9, (at == last) | F.coalesce(same(at - 1), F.lit(False))),  # the margin covers rounding
            )
        ))

    marks = F.filter(F.flatten(F.transform(borders, both)), lambda mark: mark["counts"])

    def step(state: Column, mark: Column) -> Column:
        begin, best = state["begin"], state["best"]
        found = F.struct(
            (mark["at"] - begin["at"] - 1).alias("n_words"), (begin["n"] + 1 - mark["n"]).alias("same"), (-begin["at"] - 1).alias("start")
        )
        return F.struct(
            F.when(mark["ends"], begin).otherwise(F.least(begin, F.struct(mark["at"].alias("at"), mark["n"].alias("n")))).alias("begin"),
            F.when(mark["ends"], F.greatest(best, found)).otherwise(best).alias("best"),
        )

    none = F.struct(
        F.struct(F.lit(1 << 30).alias("at"), F.lit(0).alias("n")).alias("begin"),
        F.struct(F.lit(0).alias("n_words"), F.lit(0).alias("same"), F.lit(0).alias("start")).alias("best"),
    )
    return F.aggregate(F.array_sort(marks), none, step, lambda state: state["best"])


def _verified(hits: DataFrame, similarity: float, min_words: int) -> DataFrame:
    size, shift = F.size("item"), F.col("word_at") - F.col("item_at")
    first, last = F.greatest(F.lit(0), -shift), F.least(size, F.size("words") - shift)  # the item's words that overlap

    def same(i: Column) -> Column:
        return F.get("words", i + shift) == F.get("item", i)

    # A hit one word earlier lies at the same place and gives the same stretch, so the first of a run is enough.
    before = F.col("item_at") - 1
    follows = (before >= first) & reduce(or_, (reduce(and_, (same(before + p) for p in mask)) for mask in MASKS))
    # Exploded, so that Spark does not move the search into the join, which would then hold all seeds of a text at once.
    laid = hits.where(~F.coalesce(follows, F.lit(False))).select(
        "doc_id", "item_id", size.alias("size"), shift.alias("_place"), F.explode(F.array(_longest_alike(first, last, same, similarity))).alias("s")
    )
    return laid.where(F.col("s.n_words") >= F.least(F.lit(min_words), F.col("size"))).select(
        "doc_id", "item_id", "_place", "s.n_words", ((F.col("s.n_words") + F.col("s.same")) / F.col("s.n_words")).alias("similarity"), (F.col("_place") - F.col("s.start")).alias("start_word")
    )
