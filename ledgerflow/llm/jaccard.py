"""Exact Jaccard join of word-shingle sets over prefix trees.

Two documents link when `percent` of all distinct shingles that either has are in both. Every set is sorted by one global
order, rare shingles first.

1. Equal sets are one class, however many documents have them. A set can only have a partner if enough of its shingles with
   the smallest hashes occur in another set too; the others drop out before any text is moved.
2. Classes that share a shingle among those that no partner could miss all of (their prefixes) form a cluster.
3. The sets of a cluster go into a prefix tree. Each set walks down the tree: sets with a common beginning share their partial
   overlap, and a branch is left as soon as the shingles that remain on either side can't lift it to the asked similarity.
   A large cluster is dealt out as pairs of blocks.

A null or blank text has an empty set, which links with nothing. Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.graph import components
from ledgerflow.llm.text import mixed, runs, span_hashes, utf8
from ledgerflow.scratch import materialize

SENT_ROWS = 1 << 20  # while no more sets than this may have a partner, their ids are sent to the texts, not the texts to them
BLOCK_SHINGLES = 1 << 20  # a cluster with more shingles is split into blocks of about this size
STRIDE = 32  # shingles between two looks at the bound along an unbranched stretch of the tree
_BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_PLACES = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64))  # tells apart the words of a shingle by their place


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For ranges of texts: the distinct shingle hashes of all of them, ascending within each text, and where each text starts."""
    data, starts = utf8(texts)
    for first, last in runs(starts):
        begin = starts[first]
        part, edges = _LOWER[data[begin : starts[last]]], starts[first : last + 1] - begin
        inside = np.concatenate([[False], ~_BLANKS[part], [False]])
        split = np.zeros(len(part) + 1, bool)
        split[edges] = True
        word_start = np.flatnonzero(inside[1:-1] & (split[:-1] | ~inside[:-2]))
        word_end = np.flatnonzero(inside[1:-1] & (split[1:] | ~inside[2:])) + 1
        word = span_hashes(part, word_start, word_end)
        owner = np.searchsorted(edges, word_start, side="right") - 1
        n_words = np.bincount(owner, minlength=last - first)
        # A text with fewer words is one shingle; its length keeps it apart from those of other lengths.
        whole = np.flatnonzero((n_words > 0) & (n_words < words))
        firsts = (np.cumsum(n_words) - n_words)[whole]
        short = np.array([np.sum(word[f : f + n] * _PLACES[:n]) for f, n in zip(firsts, n_words[whole])], np.uint64)
        n = max(len(word) - words + 1, 0)
        long = np.zeros(n, np.uint64)
        for i in range(words):
            long += word[i : i + n] * _PLACES[i]
        fits = owner[:n] == owner[words - 1 :] if n else np.zeros(0, bool)
        hashes = np.concatenate([mixed(long[fits] + np.uint64(words)), mixed(short + n_words[whole].astype(np.uint64))])
        owner = np.concatenate([owner[:n][fits], whole])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield hashes[new], np.searchsorted(owner[new], np.arange(last - first + 1))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches, which may be empty."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def _set_ids(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    return mixed(_sums(mixed(hashes + np.uint64(1)), starts) + np.diff(starts).astype(np.uint64)).view(np.int64)


def _profile(words: int):
    @F.arrow_udf("struct<set_id:long,n_shingles:long>")
    def profile(texts: pa.Array) -> pa.Array:
        ids, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for hashes, starts in shingle_sets(texts, words):
            ids.append(_set_ids(hashes, starts))
            sizes.append(np.diff(starts))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(sizes))], ["set_id", "n_shingles"])

    return profile


def _spare(n, percent: int):
    """How many of its n shingles a set may miss in a partner."""
    return n - (n * percent + 99) // 100


_SHARED = 0  # stands for the owner of a shingle that is known to lie in several sets


def _samples(words: int, percent: int):
    """The smallest shingle hashes of every set, one row each; a hash that several sets of a batch have is settled there.

    If a partner misses at most `spare` shingles, then of the first spare + k in any order k are common, and they are among
    the first spare + k of the partner too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, picked, seen = [], [], set()
            for hashes, starts in shingle_sets(batch.column(0), words):
                sizes, ids = np.diff(starts), _set_ids(hashes, starts)
                for i in np.flatnonzero(sizes):
                    if ids[i] not in seen:
                        seen.add(ids[i])
                        spare = _spare(sizes[i], percent)
                        picked.append(hashes[starts[i] : starts[i] + min(sizes[i], spare + spare // 2 + 1)])
                        owners.append(np.full(len(picked[-1]), ids[i]))
            if not picked:
                continue
            owner, picked = np.concatenate(owners), np.concatenate(picked).view(np.int64)
            order = np.argsort(picked, kind="stable")
            owner, picked = owner[order], picked[order]
            new = np.r_[True, picked[1:] != picked[:-1]]
            alone = new & np.r_[new[1:], True]
            known, times = np.unique(owner[~alone], return_counts=True)
            for keys, sets, n in (
                (picked[alone], owner[alone], np.zeros(alone.sum(), np.int64)),
                (picked[new & ~alone], np.full((new & ~alone).sum(), _SHARED), np.zeros((new & ~alone).sum(), np.int64)),
                (known, known, times),  # already counted; dealt out by set
            ):
                yield pa.RecordBatch.from_pydict({"shingle": keys, "set_id": sets, "n": n})

    return run


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle, how many shared shingles each set has."""
    last, waiting = None, np.zeros(0, np.int64)  # the newest shingle, and the one set that has it so far
    for batch in batches:
        shingle, owner, n = (batch.column(i).to_numpy() for i in range(3))
        yield pa.RecordBatch.from_pydict({"set_id": owner[n > 0], "n": n[n > 0]})
        shingle, owner = shingle[n == 0], owner[n == 0]
        if not len(shingle):
            continue
        more = len(waiting) if shingle[0] == last else 0
        if more:
            shingle, owner = np.r_[last, shingle], np.r_[waiting[:1], owner]
        new = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        low, high = np.minimum.reduceat(owner, new), np.maximum.reduceat(owner, new)
        shared = np.repeat(low != high, np.diff(np.r_[new, len(owner)]))
        # Of a shingle that goes on in the next batch, one set stays behind; a set that was counted leaves the mark.
        tail = slice(new[-1], len(owner))
        last, waiting = shingle[-1], np.array([_SHARED if low[-1] != high[-1] else owner[-1]])
        if low[-1] == high[-1]:
            shared[tail] = False
        found = owner[shared & (owner != _SHARED)]
        ids, times = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_pydict({"set_id": ids, "n": times.astype(np.int64)})


def _hashes(words: int):
    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        parts, ends = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for found, starts in shingle_sets(texts, words):
            parts.append(found)
            ends.append(starts[1:] + ends[-1][-1])
        return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(parts).view(np.int64))

    return hashes


class PrefixTree:
    """Sets as sorted arrays of small integers, in a tree of their common beginnings, laid out level by level."""

    def __init__(self, sets: list[np.ndarray]):
        """sets: in lexicographic order."""
        size = np.array([len(s) for s in sets])
        common = np.zeros(len(sets) + 1, np.int64)  # with the set before
        for i in range(1, len(sets)):
            n = min(size[i - 1], size[i])
            differ = np.flatnonzero(sets[i - 1][:n] != sets[i][:n])
            common[i] = differ[0] if len(differ) else n
        self.size, self.leaf = size, np.zeros(len(sets), np.int64)
        low, high, end, parent, items, children = [0], [len(sets)], [0], [0], [np.zeros(0, np.int64)], []
        at = 0
        while at < len(low):
            lo, hi, depth, first = low[at], high[at], end[at], len(low)
            while lo < hi and size[lo] == depth:  # sets that end here come first
                self.leaf[lo], lo = at, lo + 1
            cuts = np.flatnonzero(common[lo + 1 : hi] <= depth) + lo + 1 if hi > lo else []
            for a, b in zip([lo, *cuts], [*cuts, hi]) if hi > lo else ():
                reach = min(int(common[a + 1 : b].min()) if b > a + 1 else int(size[a]), depth + STRIDE)
                low.append(a), high.append(b), end.append(reach), parent.append(at)
                items.append(sets[a][depth:reach])
            children.append((first, len(low)))
            at += 1
        self.high, self.end, self.parent, self.children = np.array(high), np.array(end), np.array(parent), np.array(children)
        self.last = np.array([i[-1] if len(i) else -1 for i in items])
        self.items, self.starts = np.concatenate(items), np.cumsum([0, *map(len, items)])
        self.longest = np.array([size[a:b].max() for a, b in zip(low, high)])
        self.low = np.array(low)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges in a row."""
    n = ends - starts
    return np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)


def linked_sets(sets: list[np.ndarray], totals: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later ones that it links with; `sets` are in lexicographic order, `totals` their full sizes.

    A set may leave out shingles that no other set here has; its total counts them.
    """
    tree = PrefixTree(sets)
    fewest = np.array([totals[a:b].min() for a, b in zip(tree.low, tree.high)])
    here = np.zeros(int(max((s[-1] for s in sets if len(s)), default=0)) + 1, np.int64)
    for x, own in enumerate(sets):
        here[own] = 1
        got = np.full(len(tree.low), -1)
        got[0], alive = 0, np.zeros(1, np.int64)
        while len(alive):
            alive = _ranges(*tree.children[alive].T)
            alive = alive[tree.high[alive] > x + 1]
            if not len(alive):
                break
            starts, ends = tree.starts[alive], tree.starts[alive + 1]
            overlap = got[tree.parent[alive]] + np.add.reduceat(here[tree.items[_ranges(starts, ends)]], np.cumsum(ends - starts) - (ends - starts))
            rest = np.minimum(len(own) - np.searchsorted(own, tree.last[alive], side="right"), tree.longest[alive] - tree.end[alive])
            fits = (overlap + rest) * (100 + percent) >= percent * (totals[x] + fewest[alive])
            alive = alive[fits]
            got[alive] = overlap[fits]
        here[own] = 0
        later = np.arange(x + 1, len(sets))
        overlap = got[tree.leaf[later]]
        yield x, later[(overlap >= 0) & (overlap * (100 + percent) >= percent * (totals[x] + totals[later]))]


def _join_cluster(rows: pa.Table, percent: int) -> pa.RecordBatch:
    lists = rows.column("shingles").combine_chunks()
    _, small = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    ends = np.cumsum(np.r_[0, lists.value_lengths().to_numpy()])
    sets = [small[a:b] for a, b in zip(ends, ends[1:])]
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
    ids, totals, copies, block = (rows.column(c).to_numpy()[order] for c in ("set", "n_shingles", "copies", "own"))
    within = rows.column("within")[0].as_py()  # else only sets of different blocks are paired
    group, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for x, found in linked_sets([sets[i] for i in order], totals, percent):
        if not within:
            found = found[block[found] != block[x]]
        if len(found):
            links[x] += copies[found].sum()
            links[found] += copies[x]
            joined = np.unique(group[np.r_[x, found]])
            group[np.isin(group, joined)] = joined[0]
    linked = links > 0
    return pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[group[linked]], "links": links[linked]})


def _join_clusters(percent: int):
    """Join the clusters that arrive one after the other; a table is joined once the next one begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            part = batch.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)] if len(part) else []
            for a, b in zip(cuts, cuts[1:]):
                if waiting and waiting[0].column("part")[0].as_py() != part[a]:
                    yield _join_cluster(pa.Table.from_batches(waiting), percent)
                    waiting = []
                waiting.append(batch.slice(a, b - a))
        if waiting:
            yield _join_cluster(pa.Table.from_batches(waiting), percent)

    return run


def _candidates(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Sets that may have a partner, with those of their shingles that other such sets have, in global order."""
    counted = (
        texts.select("_text").mapInArrow(_samples(words, percent), "shingle long, set_id long, n long")
        .repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_count_shared, "set_id long, n long")
        .groupBy("set_id").agg(F.sum("n").alias("_shared"))
    )
    spare = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    least = F.least("n_shingles", spare + F.floor(spare / 2) + 1) - spare
    chosen = materialize(sets.join(counted, "set_id").where(F.col("_shared") >= least).select("set", "_row", "n_shingles", "copies"))
    wanted = chosen.select("set", "_row")
    if chosen.count() <= SENT_ROWS:
        wanted = F.broadcast(wanted)
    single = materialize(texts.join(wanted, "_row").select("set", _hashes(words)("_text").alias("shingles")))
    single = single.select("set", F.explode("shingles").alias("shingle"))
    frequent = single.groupBy("shingle").agg(F.count("*").alias("_n")).where("_n > 1")
    # One number holds the order and the shingle: how often it occurs, in powers of two, and 57 bits of its hash.
    ranked = F.shiftleft(F.floor(F.log2("_n")).cast("long"), 57).bitwiseOR(F.shiftrightunsigned("shingle", 7))
    listed = F.array_sort(F.array_distinct(F.collect_list(ranked)))  # a repeated row brings its shingles again
    ordered = single.join(frequent, "shingle").groupBy("set").agg(listed.alias("shingles"))
    enough = F.size("shingles") * 100 >= F.col("n_shingles") * percent
    return materialize(ordered.join(chosen.drop("_row"), "set").where(enough))


def _clusters(found: DataFrame, percent: int) -> DataFrame:
    """(node, component) for sets that share a shingle of their prefixes, directly or through others."""
    prefix = F.size("shingles") - F.ceil(F.col("n_shingles") * percent / 100).cast("int") + 1
    prefixes = found.select("set", F.explode(F.slice("shingles", F.lit(1), prefix)).alias("shingle"))
    first = prefixes.groupBy("shingle").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a < b")
    return components(prefixes.join(first.select("shingle", "a"), "shingle").select("a", F.col("set").alias("b")))


def shingle_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, `n_shingles`, `component_id` (the smallest id reachable over links) and `n_links`.

    `n_links` counts the documents that it links with, copies included. Repeated rows are documents of their own. Ids may be
    null; a group without any id has a null `component_id`.
    """
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), F.xxhash64(doc_id, text).alias("_row"))
    profiles = materialize(texts.select("_id", "_row", _profile(words)("_text").alias("_set")).select("_id", "_row", "_set.*"))
    sets = materialize(
        profiles.where("n_shingles > 0").groupBy("set_id")
        .agg(F.first("n_shingles").alias("n_shingles"), F.min("_row").alias("_row"), F.min("_id").alias("_first"), F.count("*").alias("copies"))
        .withColumn("set", F.monotonically_increasing_id())  # small numbers travel lighter than hashes
    )
    found = _candidates(texts, sets.drop("_first"), words, percent)
    clustered = found.join(_clusters(found, percent), F.col("set") == F.col("node"))
    blocks = clustered.groupBy("component").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (
        clustered.join(blocks, "component")
        .withColumn("own", F.pmod("set", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "own", F.expr("own = other").alias("within"), "set", "n_shingles", "copies", "shingles")
    )
    joined = materialize(
        dealt.repartition("part").sortWithinPartitions("part").mapInArrow(_join_clusters(percent), "a long, b long, links long")
    )
    groups = components(joined.select("a", "b"))
    links = joined.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("_links"))
    named = sets.join(groups, F.col("set") == F.col("node"), "left").withColumn("_group", F.coalesce("component", "set"))
    smallest = named.groupBy("_group").agg(F.min("_first").alias("_smallest"))
    final = named.join(smallest, "_group").join(links, "set", "left").select(
        "set_id", "_smallest", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_links")
    )
    some: Column = F.col("n_shingles") > 0
    return profiles.join(materialize(final), "set_id", "left").select(
        F.col("_id").alias(doc_id), "n_shingles", F.when(some, F.col("_smallest")).otherwise(F.col("_id")).alias("component_id"),
        F.when(some, F.col("_links")).otherwise(0).alias("n_links"),
    )
