"""Approximate nearest neighbours by inner product, with balanced posting lists.

Centroids are fitted on a bounded sample. Every vector goes to the list of its nearest centroid, and a vector near a
border to further lists, as long as those are hardly farther. A query walks a graph of the centroids, held in memory, to
the closest ones, and searches them in order of distance until they hold several times the vectors asked for, and further
lists only if their centroid is not much farther than the nearest.

Neighbouring lists stand together on shelves of bounded size, and a long list is spread over several. A query travels once
to every shelf that holds a list of its own, so what is moved does not grow with the number of lists that it searches.
The closest lists are searched first. From the others come only vectors that score as high as the last of the best found
there, so what a query finds does not grow with the number of shelves either.

To search by inner product, vectors get one more component that brings all to the same length; then the largest inner
product is the smallest distance. Vectors that are null, zero, of another length than the first, or hold null or
non-finite components take no part. Extra columns are not read. Scores are inner products of the original vectors in
double precision; equal scores go to the smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ledgerflow.scratch import materialize

SAMPLE = 20_000  # vectors that centroids are fitted on, at most
LISTS = 2_048  # centroids, at most
SHELF = 1 << 21  # numbers in the vectors of one shelf, about
SHELVES = 64  # smaller tables have so many shelves, about, of SMALL vectors at least
SMALL = 4_096
AT_ONCE = 1 << 20  # scores that a task holds at once, about
COPIES = 4  # lists that a border vector is in, at most
BORDER = 1.15  # how much farther than the nearest a further list's centroid may be
REACH = 1.35  # the same for the lists that a query searches
PROBES = 48  # lists that a query searches, at most; with many lists, one in PROBED of them
PROBED = 6
FIRST = 8  # lists that a query searches first; what it finds there bounds what the others return
ENOUGH = 4  # times `top` vectors that the searched lists hold at least, however far they are
DEGREE = 16


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0))


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each with its nearest others; `entries` are where searches begin."""

    centroids: np.ndarray
    near: np.ndarray
    entries: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 5) -> CentroidGraph:
        """K-means; a cluster that has run empty restarts inside the largest one, which keeps the lists balanced."""
        draw = np.random.default_rng(seed)
        centroids = sample[draw.choice(len(sample), lists, replace=False)].copy()
        for _ in range(12):
            own = np.concatenate([_distances(part, centroids).argmin(1) for part in np.array_split(sample, len(sample) // 2000 + 1)])
            sizes = np.bincount(own, minlength=lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, own, sample)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
            large = np.argsort(-sizes, kind="stable")
            for k, empty in enumerate(np.flatnonzero(sizes == 0)):
                centroids[empty] = sample[draw.choice(np.flatnonzero(own == large[k % max(1, (sizes > 1).sum())]))]
        near = np.argsort(_distances(centroids, centroids), axis=1, kind="stable")[:, : DEGREE + 1]
        return cls(centroids, near, np.unique(np.linspace(0, lists - 1, min(lists, 16)).astype(int)))

    def search(self, x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The closest centroids of each row, nearest first, and their distances. Walks from neighbour to neighbour."""
        count, width = min(count, len(self.centroids)), min(max(count, 16), len(self.centroids))
        distance, left = np.full((len(x), len(self.centroids)), np.inf), np.zeros((len(x), len(self.centroids)), bool)
        row, met = np.repeat(np.arange(len(x)), len(self.entries)), np.tile(self.entries, len(x))
        while True:
            distance[row, met] = np.sqrt(((self.centroids[met] - x[row]) ** 2).sum(axis=1))
            beam = np.sort(np.argpartition(distance, width - 1, axis=1)[:, :width], axis=1)
            row, at = np.nonzero(np.isfinite(np.take_along_axis(distance, beam, 1)) & ~np.take_along_axis(left, beam, 1))
            met = beam[row, at]
            left[row, met] = True
            new = np.zeros(distance.shape, bool)
            new[row[:, None], self.near[met]] = True
            row, met = np.nonzero(new & np.isinf(distance))
            if not len(row):
                order = np.argsort(np.take_along_axis(distance, beam, 1), axis=1, kind="stable")[:, :count]
                found = np.take_along_axis(beam, order, 1)
                return found, np.take_along_axis(distance, found, 1)


def _rows(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _usable(vector: str) -> F.Column:
    value = F.col(vector)
    sound = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return value.isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists(value, lambda v: v != 0)


def _shelves(sizes: np.ndarray, centroids: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The first shelf of each list, and how many shelves it is spread over."""
    spread = np.maximum(1, -(-sizes // room))
    first, shelf, filled = np.zeros(len(sizes), np.int64), 0, 0
    middle = centroids - centroids.mean(axis=0)
    for k in np.argsort(middle @ np.linalg.svd(middle, full_matrices=False)[2][0], kind="stable"):  # neighbours stand together
        if filled and filled + sizes[k] > room:
            shelf, filled = shelf + 1, 0
        first[k] = shelf
        shelf, filled = (shelf, filled + sizes[k]) if spread[k] == 1 else (shelf + spread[k], 0)
    return first, spread


def _best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Where the `top` highest scores of each group are, equal ones by id; what occurs twice counts once."""
    order = np.lexsort((ids, -score, group))
    again = np.ones(len(order), bool)
    again[:1] = False
    for x in (group, score, ids):
        again[1:] &= x[order[1:]] == x[order[:-1]]
    order = order[~again]
    group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < top]


def _search_shelf(size: int, top: int):
    """The nearest vectors of one shelf for each query, from those lists that the query searches, that score `least` or more."""

    def run(asked: pa.Table, shelf: pa.Table) -> pa.Table:
        own, x = asked["id"].to_numpy(), _rows(asked["v"], size)
        ids, lists, y = shelf["id"].to_numpy(), shelf["list"].to_numpy(), _rows(shelf["v"], size)
        # Of equal vectors in a list only those with the smallest ids can be found, and one more where a query is among them.
        raw = pa.Array.from_buffers(pa.binary(8 * size), len(y), [None, pa.py_buffer(y)])
        alike = lists.astype(np.int64) * len(y) + raw.dictionary_encode().indices.to_numpy()
        kept = _best(alike, np.zeros(len(y)), ids, top + 1)
        kept = kept[np.argsort(lists[kept], kind="stable")]
        ids, lists, y = ids[kept], lists[kept], y[kept]
        searched = asked["lists"].combine_chunks()
        row = np.repeat(np.arange(len(x)), searched.value_lengths().to_numpy())
        searched = searched.flatten().to_numpy()
        order = np.argsort(searched, kind="stable")
        row, searched = row[order], searched[order]
        columns, members = np.ascontiguousarray(x.T), np.ascontiguousarray(y.T)
        # A product of matrices may round equal vectors differently, so it only picks those that are then scored one by one.
        slack = 1e-12 * np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1).max(initial=0))
        least, found = asked["least"].to_numpy().copy(), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for k in np.unique(lists):
            a, b = np.searchsorted(lists, (k, k + 1))
            first, last = np.searchsorted(searched, (k, k + 1))
            step = max(1, AT_ONCE // (b - a))
            for part in (row[i : min(i + step, last)] for i in range(first, last, step)):
                score = x[part] @ members[:, a:b]
                score[own[part][:, None] == ids[a:b]] = -np.inf
                high = score >= (least[part] - slack[part])[:, None]
                if b - a > top and np.count_nonzero(high) > top * len(part):
                    least[part] = np.maximum(least[part], np.partition(score, -top, axis=1)[:, -top])
                    high = score >= (least[part] - slack[part])[:, None]
                i, j = np.nonzero(high & (score > -np.inf))
                i, j, exact = part[i], a + j, np.zeros(len(i))
                for c in range(size):  # in one fixed order, so equal vectors score exactly alike
                    exact += columns[c][i] * members[c][j]
                best = _best(i, exact, ids[j], top)
                found.append((i[best], ids[j[best]], exact[best]))
        row, ids, score = map(np.concatenate, zip(*found))
        best = _best(row, score, ids, top)
        return pa.table({"query_id": own[row[best]], "vec_id": ids[best], "score": score[best]})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the `top` nearest vectors found, itself excluded."""
    single = all(d.schema[vector].dataType in (ArrayType(FloatType(), null) for null in (True, False)) for d in (vectors, queries))
    kind = "array<float>" if single else "array<double>"
    rows, asked = (d.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast(kind).alias("v")).where(_usable("v")) for d in (vectors, queries))
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()] or [[1.0]], dtype=object)
    size = len(sample[0])
    rows, asked = (d.where(F.size("v") == size) for d in (rows, asked))
    sample = np.array([v for v in sample if len(v) == size], float)
    square = F.aggregate("v", F.lit(0.0).cast("double"), lambda s, x: s + x.cast("double") * x.cast("double"))
    n, longest = rows.agg(F.count("*"), F.max(square)).first()
    lists = int(min(LISTS, max(1, n // 128), len(sample)))
    longest = float(longest or 1.0)
    probes = max(PROBES, lists // PROBED)
    lift = lambda x: np.hstack([x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))[:, None]])
    graph = CentroidGraph.fit(lift(sample), lists)

    @F.arrow_udf("array<int>")
    def lists_of(v: pa.Array) -> pa.Array:
        """The lists that a vector is in, nearest first."""
        out = []
        for first in range(0, len(v), 64):
            found, distance = graph.search(lift(_rows(v[first : first + 64], size)), COPIES)
            near = distance <= distance[:, :1] * BORDER + 1e-9
            out += [f[k].tolist() for f, k in zip(found, near)]
        return pa.array(out, pa.list_(pa.int32()))

    placed = materialize(rows.select("id", "v", lists_of("v").alias("lists")))
    held, sizes = np.zeros((2, lists), np.int64)  # each vector counts in its nearest list only; all that are in a list
    each = placed.select(F.posexplode("lists").alias("nth", "list"))
    for k, nearest_ones, count in each.groupBy("list").agg(F.count_if(F.col("nth") == 0), F.count("*")).collect():
        held[k], sizes[k] = nearest_ones, count
    room = int(max(1, min(SHELF // size, max(SMALL, sizes.sum() // SHELVES))))
    first_shelf, spread = _shelves(sizes, graph.centroids, room)

    def by_shelf(chosen: np.ndarray, first: bool) -> list[dict]:
        own = np.repeat(chosen, spread[chosen])
        nth = np.arange(len(own)) - np.repeat(np.cumsum(spread[chosen]) - spread[chosen], spread[chosen])
        shelf = first_shelf[own] + nth
        order = np.argsort(shelf, kind="stable")
        shelves, starts = np.unique(shelf[order], return_index=True)
        return [{"first": first, "shelf": s, "lists": part} for s, part in zip(shelves.tolist(), np.split(own[order], starts[1:]))]

    @F.arrow_udf("array<struct<first: boolean, shelf: int, lists: array<int>>>")
    def searched_by(v: pa.Array) -> pa.Array:
        """The lists that a query searches, by shelf."""
        out, step = [], max(4, 3000 // probes)
        for first in range(0, len(v), step):
            x = _rows(v[first : first + step], size)
            # A query has no length of its own: at the vectors' common length, distance ranks as the inner product does.
            x = np.hstack([x * np.sqrt(longest / (x * x).sum(1))[:, None], np.zeros((len(x), 1))])
            found, distance = graph.search(x, probes)
            near = distance <= distance[:, :1] * REACH + 1e-9
            # On the centroid of a small list, the nearest distance is about 0 and rules out all others.
            near |= (np.cumsum(held[found], axis=1) - held[found] < ENOUGH * top) & np.isfinite(distance)
            chosen = [f[k] for f, k in zip(found, near)]
            for i in np.flatnonzero((held[found] * near).sum(axis=1) < ENOUGH * top):
                order = _distances(x[i : i + 1], graph.centroids)[0].argsort(kind="stable")
                chosen[i] = order[: np.searchsorted(np.cumsum(held[order]), ENOUGH * top) + 1]
            out += [by_shelf(c[:FIRST], True) + by_shelf(c[FIRST:], False) for c in chosen]
        return pa.array(out, pa.list_(pa.struct([("first", pa.bool_()), ("shelf", pa.int32()), ("lists", pa.list_(pa.int32()))])))

    parts = -(-asked.count() // (4 * SHELF // size)) or 1  # so many queries that one task could not hold them meet copies of a shelf
    stands = rows.sparkSession.createDataFrame(list(zip(range(lists), first_shelf.tolist(), spread.tolist())), "list int, first int, spread int")
    stored = placed.select("id", "v", F.explode("lists").alias("list")).join(F.broadcast(stands), "list").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), "spread")).cast("int").alias("shelf"), "id", "v", "list",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    routed = materialize(asked.select("id", "v", searched_by("v").alias("routes")))

    def search(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.select("id", "v", "least", F.explode(F.filter("routes", lambda s: s["first"] == first)).alias("s")).select(
            "s.shelf", "id", "v", "s.lists", "least", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
        )
        return sent.groupBy("shelf", "part").cogroup(stored.groupBy("shelf", "part")).applyInArrow(
            _search_shelf(size, top), "query_id long, vec_id long, score double"
        )

    def best_of(found: DataFrame) -> DataFrame:
        """A vector may be found on several shelves. Each query keeps `top` finds of a shelf, so its group is bounded."""
        finds = F.collect_set(F.struct((-F.col("score")).alias("s"), "vec_id"))
        return found.groupBy("query_id").agg(F.slice(F.array_sort(finds), 1, top).alias("b"))

    none = F.lit(float("-inf"))
    close = materialize(best_of(search(routed.withColumn("least", none), True)))
    bounds = close.select(F.col("query_id").alias("id"), (-F.get("b", F.lit(top - 1))["s"]).alias("least"))
    further = search(routed.join(bounds, "id", "left").withColumn("least", F.coalesce("least", none)), False)
    again = close.select("query_id", F.explode("b").alias("b")).select("query_id", "b.vec_id", (-F.col("b.s")).alias("score"))
    return best_of(further.unionByName(again)).select("query_id", F.posexplode("b").alias("p", "b")).select(
        "query_id", (F.col("p") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.s")).alias("score")
    )
