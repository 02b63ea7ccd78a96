"""Turn raw document scores into scores from 0 to 1, with a threshold taken from the scores' quantiles."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = 1000  # thresholds that are tried, spread evenly over the ranks of all scores


def choose_cut(scores: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> tuple[float, float]:
    """The threshold with the best F1 on the labelled documents, and the scores' spread.

    scores: (doc_id, raw) for every document. labels: (doc_id, label). Candidates lie midway between neighbouring
    quantiles of all scores; of equally good ones the one in the widest gap is taken. The driver gets one pair of counts
    for each. Without any labels: the median.
    """
    marks = scores.agg(F.percentile_approx("raw", [i / QUANTILES for i in range(QUANTILES + 1)], 20 * QUANTILES)).first()[0]
    marks = np.unique(np.array(marks or [0.0]))
    cuts = (marks[1:] + marks[:-1]) / 2 if len(marks) > 1 else marks
    spread = float(marks[int(len(marks) * 0.9)] - marks[int(len(marks) * 0.1)]) or 1.0
    bounds = F.lit(cuts.tolist())
    above = F.aggregate(F.transform(bounds, lambda c: (F.col("raw") >= c).cast("int")), F.lit(0), lambda a, b: a + b)
    rows = scores.join(labels, doc_id).groupBy(above.alias("passed")).agg(F.sum("label"), F.sum(1 - F.col("label"))).collect()
    good, bad = np.zeros(len(cuts) + 1), np.zeros(len(cuts) + 1)
    for passed, ones, zeros in rows:
        good[passed], bad[passed] = ones, zeros
    if not good.sum():
        return float(cuts[len(cuts) // 2]), spread
    kept, wrong = good[::-1].cumsum()[::-1][1:], bad[::-1].cumsum()[::-1][1:]  # documents at or above each cut
    quality = 2 * kept / (kept + wrong + good.sum())
    best = np.flatnonzero(quality == quality.max())
    gaps = np.diff(marks)[best] if len(marks) > 1 else np.ones(1)
    return float(cuts[best[gaps.argmax()]]), spread


def as_score(raw: Column, cut: float, spread: float, at_cut: float) -> Column:
    """A logistic curve over the raw score that passes through `at_cut` at the threshold."""
    return 1 / (1 + F.exp(-((raw - F.lit(cut)) * (4 / spread) + math.log(at_cut / (1 - at_cut)))))
