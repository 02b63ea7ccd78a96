"""Connected components of link tables, without gathering a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and links between them, the smallest node of each node's component."""
    root = np.arange(size)
    while True:
        before, low = root.copy(), np.minimum(root[left], root[right])
        np.minimum.at(root, before[left], low)
        np.minimum.at(root, before[right], low)
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = np.minimum(root, root[root])
        if (root == before).all():
            return root


def _minimum_star(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node with the smallest of itself and its neighbours in `pairs` (node, other)."""
    least = pairs.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return least, pairs.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): component is the smallest node of its connected component.

    Alternating star contractions: larger neighbours move to the smallest node that their neighbour sees, then each node
    and its smaller neighbours do. Repeats until nothing moves; the rounds grow with the logarithm of the component size.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        _, seen = _minimum_star(both)
        large = seen.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        least, seen = _minimum_star(large)
        small = seen.where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = small.unionByName(least.select("node", F.col("low").alias("other"))).where("node <> other").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
