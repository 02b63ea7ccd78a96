"""Document quality by Bradley-Terry pairwise ranking.

A document's score is linear in features of its whole text: character classes, word lengths, repetition. The weights are
those under which preferred documents most likely beat the others: logistic loss on feature differences of preference
pairs. The threshold between good and bad is a quantile of the scores of all documents.

Null and empty texts are scored like any other: all their features are 0. Without labels of both kinds every document
gets the same score. Extra columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.calibration import as_score, choose_cut
from ledgerflow.llm.text import utf8

SAMPLE = 20_000  # labelled documents, at most, that preference pairs are drawn from
PAIRS = 100_000
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
SIZE = 12 + len(_MARKS)  # features of a document


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text."""
    data, starts = utf8(texts)
    out = np.zeros((len(texts), SIZE))
    for i, text in enumerate(texts):
        n = int(starts[i + 1] - starts[i])
        if not n:
            continue
        count = np.bincount(data[starts[i] : starts[i + 1]], minlength=256)
        words, lines = text.as_py().split(), text.as_py().splitlines()
        kinds = len(set(words))
        share = [count[97:123].sum(), count[65:91].sum(), count[48:58].sum(), count[32], count[10], count[128:].sum(), *count[_MARKS]]
        out[i, : len(share)] = np.log1p(1000 * np.array(share) / n)
        out[i, len(share) :] = (np.log1p(n), np.log1p(len(words)), n / (len(words) + 1) / 10, kinds / (len(words) + 1),
                                len(set(lines)) / (len(lines) + 1), np.log1p(kinds))
    return out


def fit_preferences(features: np.ndarray, good: np.ndarray, seed: int = 7, ridge: float = 1e-3) -> np.ndarray:
    """Bradley-Terry weights: every pair prefers a good document (1) to a bad one (0). Newton's method."""
    better, worse = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
    weights = np.zeros(features.shape[1])
    if not len(better) or not len(worse):
        return weights
    spread = features.std(axis=0)
    spread[spread == 0] = 1
    draw = np.random.default_rng(seed)
    x = (features[draw.choice(better, PAIRS)] - features[draw.choice(worse, PAIRS)]) / spread
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (1 - p) / len(x) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(weights)), slope)
        weights += step * min(1, 1 / np.abs(step).max(initial=1e-9))  # short steps: separable pairs make the curve flat
        if np.abs(step).max() < 1e-6:
            break
    return weights / spread


def rank_quality(docs: DataFrame, labels: DataFrame, at_cut: float = 0.3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score): 0 to 1 for every document, `at_cut` or more for those on the good side of the threshold.

    labels: (doc_id, label) with label 1 for good and 0 for bad documents. Pairs are drawn from at most SAMPLE labelled
    documents, picked by a hash of the id; the threshold uses every score and every label.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    labels = labels.where("doc_id is not null and label is not null")
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = text_features(texts)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * SIZE, rows.ravel())

    sample = docs.join(F.broadcast(picked), "doc_id").select(features("text").alias("x"), "label").toArrow()
    x = np.array(sample["x"].to_pylist(), float).reshape(-1, SIZE)
    weights = fit_preferences(x, sample["label"].to_numpy())

    @F.arrow_udf("double")
    def strength(texts: pa.Array) -> pa.Array:
        return pa.array(text_features(texts) @ weights)

    scores = docs.select("doc_id", strength("text").alias("raw")).checkpoint()
    return scores.select("doc_id", as_score(F.col("raw"), *choose_cut(scores, labels), at_cut).alias("score"))
