"""Toxic documents by two Kneser-Ney language models, one of toxic and one of ordinary text.

The models predict each letter from the three before it. Both back off to the same continuation counts, so a rare
expression, which neither model knows, counts for neither. A word's evidence is the difference of its log-likelihoods per
letter, and a document is as toxic as its most toxic word: a slur does not fade in a long text.

The counts cover every labelled document. There are 32^4 of them, whatever the size of the corpus. Null and empty texts
have no word: their evidence is that of a single blank. Extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.calibration import as_score, choose_cut
from ledgerflow.llm.text import runs, utf8

ORDER = 4
SYMBOLS = 32  # blank, a-z, and five classes of other letters' bytes
SENT_LABELS = 1 << 20  # up to so many labels are sent to the texts; beyond, texts and labels meet in a shuffle
SHORTEST = 4  # letters that a word's evidence is shared among at least
DISCOUNT = 0.75
_SYMBOL = np.zeros(256, np.uint32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 5


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of texts: first and last text, the n-grams that end at each symbol, and where each text's begin."""
    data, starts = utf8(pc.utf8_lower(texts))
    for first, last in runs(starts):
        sizes = np.diff(starts[first : last + 1])
        # Every text begins with blanks, so no n-gram spans two texts, and ends with one, which closes its last word.
        begins = np.concatenate([[0], np.cumsum(sizes + ORDER)])
        symbols = np.zeros(begins[-1], np.uint32)
        at = np.arange(int(sizes.sum())) + np.repeat(ORDER - 1 + ORDER * np.arange(last - first), sizes)
        symbols[at] = _SYMBOL[data[starts[first] : starts[last]]]
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)  # one blank between words
        keep[begins[:-1]] = True
        symbols = symbols[keep]
        begins = np.concatenate([[0], np.cumsum(keep)])[begins]
        grams = symbols.copy()
        for back in range(1, ORDER):
            grams[back:] += symbols[:-back] << np.uint32(5 * back)
            blank = begins[:-1, None] + np.arange(back)
            grams[blank[blank < len(grams)]] &= np.uint32((1 << (5 * back)) - 1)
        yield first, last, grams, begins


def count_letters(labelled: DataFrame) -> np.ndarray:
    """N-gram counts of ordinary (row 0) and toxic (row 1) text. labelled: (text, label)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SYMBOLS**ORDER), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for first, last, grams, begins in _grams(batch.column(0)):
                toxic = np.repeat(labels[first:last], np.diff(begins)).astype(bool)
                for kind in (0, 1):
                    np.add.at(totals[kind], grams[toxic == kind], 1)
        found = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_pydict({"gram": found.astype(np.int32), "ordinary": totals[0][found], "toxic": totals[1][found]})

    rows = labelled.mapInArrow(count, "gram int, ordinary long, toxic long").groupBy("gram").agg(F.sum("ordinary"), F.sum("toxic")).toArrow()
    counts = np.zeros((2, SYMBOLS**ORDER))
    for kind in (0, 1):
        counts[kind][rows[0].to_numpy()] = rows[kind + 1].to_numpy()
    return counts


def _discounted(counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Probability of each n-gram's last symbol: discounted counts plus the freed mass spread by the shorter n-gram."""
    table, below = counts.reshape(-1, SYMBOLS), np.tile(backoff.reshape(-1, SYMBOLS), (SYMBOLS, 1))
    total, kinds = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
    mixed = (np.maximum(table - DISCOUNT, 0) + DISCOUNT * kinds * below) / np.maximum(total, 1)
    return np.where(total > 0, mixed, below).ravel()


def log_ratio(counts: np.ndarray) -> np.ndarray:
    """Per n-gram, by how much toxic text makes its last symbol likelier than ordinary text does."""
    continuations = [counts.sum(axis=0)]  # how many different symbols stand before each shorter n-gram, in either kind
    for _ in range(ORDER - 1):
        continuations.append((continuations[-1] > 0).reshape(SYMBOLS, -1).sum(axis=0).astype(float))
    shared = (continuations[-1] + 0.5) / (continuations[-1] + 0.5).sum()
    for table in continuations[-2:0:-1]:
        shared = _discounted(table, shared)
    ordinary, toxic = (np.log(_discounted(c, shared)) for c in counts)
    return toxic - ordinary


def strongest_words(texts: pa.Array, ratio: np.ndarray) -> np.ndarray:
    """Each text's highest log-likelihood difference per letter over its words."""
    out = np.zeros(len(texts))
    for first, last, grams, begins in _grams(texts):
        sums = np.concatenate([[0], np.cumsum(ratio[grams])])
        ends = np.flatnonzero(grams & np.uint32(SYMBOLS - 1) == 0) + 1  # a word reaches to the blank after it
        words = np.concatenate([[0], ends])
        value = np.diff(sums[words]) / np.maximum(np.diff(words), SHORTEST)
        out[first:last] = np.maximum.reduceat(value, np.searchsorted(ends, begins[:-1], side="right"))
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame, at_cut: float = 0.3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score): 0 to 1 for every document, `at_cut` or more for toxic ones. labels: (doc_id, label), 1 for toxic.

    Without labels of both kinds the models are alike, and every document gets the same score.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    labels = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    known = F.broadcast(labels) if labels.count() <= SENT_LABELS else labels
    counts = count_letters(docs.join(known, "doc_id").select("text", "label"))
    ratio = log_ratio(counts).astype(np.float32) if counts.any(axis=1).all() else np.zeros(SYMBOLS**ORDER, np.float32)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(strongest_words(texts, ratio))

    scores = docs.select("doc_id", evidence("text").alias("raw")).checkpoint()
    return scores.select("doc_id", as_score(F.col("raw"), *choose_cut(scores, labels), at_cut).alias("score"))
