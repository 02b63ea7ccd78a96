"""Language identification by multilingual mixture inference.

Every document is seen as a mixture of languages. Letter trigrams have a likelihood under each language, learned from
labelled text; expectation-maximisation estimates the document's language proportions; and the language set is the one
with the best likelihood after a penalty for each further language.

Null texts and texts without a letter are `und` with score 0, as is every text when nothing was learned. Equal
proportions go to the language that sorts first. Existing columns with the names of the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import runs, utf8

BITS = 14  # trigrams fall into 2^14 hashed classes, which bounds the model
UNKNOWN = "und"
ROUNDS = 12  # of expectation-maximisation
_FOLD = np.full(256, 32, np.uint8)  # ASCII that is no letter becomes a space
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """languages: sorted names. log_likelihood: one row per trigram class, one column per language."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray


def _trigram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text with letters: its number, its trigram classes and their counts."""
    data, starts = utf8(pc.utf8_lower(texts))
    for first, last in runs(starts):
        begin = int(starts[first])
        part = _FOLD[data[begin : starts[last]]].astype(np.uint32)
        if len(part) < 3:
            continue
        code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        blank = (part == 32).astype(np.uint8)
        useful = (blank[:-2] + blank[1:-1] + blank[2:]) < 2
        classes = ((code * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int64)
        for i in range(first, last):
            a, b = int(starts[i]) - begin, int(starts[i + 1]) - begin - 2
            if b > a:
                counts = np.bincount(classes[a:b][useful[a:b]], minlength=1 << BITS)
                found = np.flatnonzero(counts)
                if len(found):
                    yield i, found, counts[found]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the trigrams of every labelled text. The driver gets one count per language and trigram class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for i, found, counts in _trigram_counts(batch.column(0)):
                totals.setdefault(names[i], np.zeros(1 << BITS, np.int64))[found] += counts
        for name, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(found), "trigram": found.astype(np.int32), "n": total[found]})

    rows = (
        labelled.select(F.col(text), F.col(lang))
        .where(F.col(lang).isNotNull() & F.col(text).isNotNull())
        .mapInArrow(count, "lang string, trigram int, n long")
        .groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names = rows["lang"].to_numpy(zero_copy_only=False)
    languages = tuple(sorted(set(names)))
    counts = np.full((1 << BITS, len(languages)), 0.5)
    for k, name in enumerate(languages):
        own = names == name
        counts[rows["trigram"].to_numpy()[own], k] += rows["n"].to_numpy()[own]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)) if languages else counts)


def _mixture(p: np.ndarray, n: np.ndarray, of: np.ndarray, starts: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of several texts at once, and the log-likelihood of each text under them.

    p: likelihood per trigram (scaled) and language, n: counts, of: the text a trigram belongs to, starts: the first
    trigram of each text, share: where to begin; languages at 0 stay out.
    """
    total = np.add.reduceat(n, starts)[:, None]
    for _ in range(ROUNDS):
        joint = p * share[of]
        joint *= (n / joint.sum(axis=1))[:, None]
        share = np.add.reduceat(joint, starts, axis=0) / total
    return share, np.add.reduceat(n * np.log((p * share[of]).sum(axis=1)), starts)


def _identify(found: list[np.ndarray], counts: list[np.ndarray], model: LanguageModel) -> np.ndarray:
    """Proportions of the chosen language set for each text, 0 for languages outside the set."""
    sizes = np.array([len(x) for x in found])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    n, of = np.concatenate(counts).astype(float), np.repeat(np.arange(len(found)), sizes)
    log_p = model.log_likelihood[np.concatenate(found)]
    top = log_p.max(axis=1, keepdims=True)
    p, base = np.exp(log_p - top), np.add.reduceat(n * top[:, 0], starts)
    k = len(model.languages)
    share, best = _mixture(p, n, of, starts, np.full((len(found), k), 1 / k))
    penalty = np.log(np.add.reduceat(n, starts) + 1)
    alone = np.add.reduceat(n[:, None] * log_p, starts, axis=0)
    chosen = np.zeros_like(share)
    chosen[np.arange(len(found)), alone.argmax(axis=1)] = 1
    value = alone.max(axis=1)
    # No set of two or more can win unless all languages together beat one by more than the penalty.
    left = np.flatnonzero(best + base - penalty > value)
    order = np.argsort(-share, axis=1, kind="stable")
    for size in range(2, k + 1):
        if not len(left):
            break
        inside = np.zeros((len(found), k))
        inside[left[:, None], order[left, :size]] = 1 / size
        rows = np.isin(of, left)
        renumbered = np.cumsum(np.r_[0, np.diff(of[rows]) != 0])
        own, fit = _mixture(p[rows], n[rows], renumbered, np.flatnonzero(np.r_[True, np.diff(renumbered) != 0]), inside[left])
        fit = fit + base[left] - penalty[left] * (size - 1)
        better = fit > value[left]
        chosen[left[better]], value[left[better]] = own[better], fit[better]
    return chosen


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred` (the main language), `score` (its proportion) and `languages` (the chosen set, main one first)."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.string()))])

    @F.arrow_udf("struct<lang_pred: string, score: double, languages: array<string>>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            out = [{"lang_pred": UNKNOWN, "score": 0.0, "languages": []} for _ in range(len(texts))]
            letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_pylist()
            numbers, found, counts = [], [], []

            def settle() -> None:
                for i, row in zip(numbers, _identify(found, counts, model)):
                    order = [k for k in np.argsort(-row, kind="stable") if row[k] > 0]
                    out[i] = {"lang_pred": model.languages[order[0]], "score": min(1.0, float(row[order[0]])), "languages": [model.languages[k] for k in order]}
                numbers.clear(), found.clear(), counts.clear()

            if model.languages:
                for i, has in enumerate(letters):
                    if has:  # a text too short for a trigram gets the language that sorts first
                        out[i] = {"lang_pred": model.languages[0], "score": 1 / len(model.languages), "languages": []}
                for i, grams, n in _trigram_counts(texts):
                    if letters[i]:
                        numbers.append(i), found.append(grams), counts.append(n)
                        if len(numbers) == 500:
                            settle()
                if numbers:
                    settle()
            yield pa.array(out, kind)

    # Called nondeterministic, or Spark would run it once more for a filter on its result.
    found = docs.withColumn("_language", identify.asNondeterministic()(F.col(text)))
    return found.withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score", "languages")}).drop("_language")
