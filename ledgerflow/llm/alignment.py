"""Where the tokens of two tokenizers cover the same bytes of a text, and how often pairs of tokens do so in a corpus.

A: byte-level BPE over a blank and the text. B: sentence pieces, which put the blank there themselves. Both cut the same bytes,
so one as-of merge gives the B token that covers the start of each A token, another the A token that covers the start of each
B token, and together they are all overlaps. Where an A token and a B token end at the same byte, a group ends.

A text whose pieces spell other bytes than the text (white space or letters that the pieces can't hold) has no tokens, like a
null or empty one.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import PATTERN
from ledgerflow.scratch import materialize

TOGETHER = 1 << 20  # characters of text that are aligned at once
FREQUENT = 1 << 20  # fewer pairs than this hold more than one in so many of all counts; only these are broadcast
LONG_BLANK = re.compile(r"\s{50000}")  # the fast encoder can't split white space of about a million characters


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: visible ones stand for themselves, others follow from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabularies:
    """Two tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        """byte_level: the JSON file of A as text. pieces: the model file of B."""
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in json.loads(byte_level)["model"]["vocab"].items() if set(token) <= set(letters)}
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        special = {token["id"] for token in json.loads(byte_level)["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in special}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.slow_a = tokenizers.Tokenizer.from_str(byte_level)
        self.slow_a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.size_a, self.size_b = (np.array([*map(len, t)]) for t in (self.bytes_a, self.bytes_b))
        self.joined_b = pa.array(self.bytes_b, pa.large_binary())

    def encode_a(self, text: str) -> np.ndarray:
        if len(text) >= 50000 and LONG_BLANK.search(text):
            return np.array(self.slow_a.encode(text, add_special_tokens=False).ids, np.int64)
        return np.array(self.a.encode_ordinary(text), np.int64)

    def encode(self, texts: list[str]) -> tuple[list, list]:
        """Token ids of both; none for texts that the pieces don't spell exactly."""
        b = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]
        spelled = self.joined_b.take(pa.array(np.concatenate([np.zeros(0, np.int64), *b])))
        spelled = spelled.buffers()[2].to_pybytes() if len(spelled) else b""
        ends = np.cumsum([0, *(int(self.size_b[ids].sum()) for ids in b)])
        exact = [bool(t) and spelled[x:y] == b" " + t.encode() for t, x, y in zip(texts, ends, ends[1:])]
        none = np.zeros(0, np.int64)
        a = [self.encode_a(" " + t) if fits else none for t, fits in zip(texts, exact)]
        return a, [ids if fits else none for ids, fits in zip(b, exact)]


def covering(starts: np.ndarray, docs: np.ndarray, other_starts: np.ndarray, other_docs: np.ndarray) -> np.ndarray:
    """For each token start, the token of the other side that covers it, in the same document."""
    left = pd.DataFrame({"start": starts, "doc": docs})
    right = pd.DataFrame({"start": other_starts, "doc": other_docs, "token": np.arange(len(other_starts))})
    return pd.merge_asof(left, right, on="start", by="doc")["token"].to_numpy()


class Aligner:
    """Aligns many texts at once."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.tokens = tokens = Vocabularies(byte_level, pieces)
        # An id as text, followed by the mark between tokens or the one at the end of a group.
        self.text_a, self.text_b = (
            np.array([f"{i}{mark}" for i in range(len(names)) for mark in marks], object) for names, marks in ((tokens.bytes_a, ",|"), (tokens.bytes_b, ",;"))
        )

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """One row per text: token, group and link counts, a digest of the groups, and its linked pairs with their numbers.

        A pair is one number, A's id times the size of B plus B's id.
        """
        tokens, n = self.tokens, len(texts)
        a, b = tokens.encode(texts)
        n_a, n_b = (np.array([*map(len, ids)], np.int64) for ids in (a, b))
        doc_a, doc_b = (np.repeat(np.arange(n), sizes) for sizes in (n_a, n_b))
        a, b = np.concatenate(a), np.concatenate(b)
        end_a, end_b = np.cumsum(tokens.size_a[a]), np.cumsum(tokens.size_b[b])
        start_a, start_b = end_a - tokens.size_a[a], end_b - tokens.size_b[b]
        of_a, of_b = covering(start_a, doc_a, start_b, doc_b), covering(start_b, doc_b, start_a, doc_a)
        new = np.flatnonzero(start_a[of_b] != start_b)  # equal starts were found from A's side
        left, right = np.r_[np.arange(len(a)), of_b[new]], np.r_[of_a, new]
        keys, times = np.unique((doc_a[left] << 40) | (a[left] * len(tokens.bytes_b) + b[right]), return_counts=True)
        ends = np.searchsorted(keys, np.arange(n + 1) << 40).astype(np.int32)
        groups = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(groups, end_a), np.searchsorted(groups, end_b)
        last_a, last_b = (groups[g] == e for g, e in ((group_a, end_a), (group_b, end_b)))
        before_a, before_b = (np.searchsorted(g, np.arange(len(groups) + 1)) for g in (group_a, group_b))
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + before_b[group_a]] = self.text_a[2 * a + last_a]
        written[np.arange(len(b)) + before_a[group_b + 1]] = self.text_b[2 * b + last_b]
        cuts = np.cumsum(np.r_[0, n_a + n_b])
        listed = ["".join(written[x:y].tolist())[:-1] for x, y in zip(cuts, cuts[1:])]
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b),
            "n_groups": pa.array(np.bincount(doc_a[last_a], minlength=n)), "n_links": pa.array(np.bincount(doc_a[left], minlength=n)),
            "groups_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in listed]),
            "pairs": pa.ListArray.from_arrays(ends, (keys & ((1 << 40) - 1)).astype(np.int32)),
            "times": pa.ListArray.from_arrays(ends, times.astype(np.int32)),
        }


@cache
def _aligner(shared) -> Aligner:
    """One aligner for each process and pair of vocabularies."""
    return Aligner(*shared.value)


_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<int>"


def _align(shared):
    @F.arrow_udf(f"struct<{_ALIGNED.replace(' ', ':').replace(',:', ',')}>")
    def align(texts: pa.Array) -> pa.Array:
        parts, waiting, size = [], [], 0
        for i, text in enumerate(texts, 1):
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size >= TOGETHER or i == len(texts):
                columns = _aligner(shared).align(waiting)
                parts.append(pa.StructArray.from_arrays([*columns.values()], [*columns]))
                waiting, size = [], 0
        return pa.concat_arrays(parts)

    return align


def align_tokens(docs: DataFrame, folder: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: tokens, groups and links of both tokenizers, and how usual its links are in all documents.

    The count of a pair of ids is the number of documents that link it. `n_best` links have the highest count of their A id,
    and `count_sum` adds up the counts of all links. Repeated rows are documents of their own, and ids may be null.
    folder: where byte_bpe_50k.json and piece_bpe_32k.model are, by default the folder that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        vocabularies = a.read(), b.read()
    size_b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1]).get_piece_size()
    align = _align(docs.sparkSession.sparkContext.broadcast(vocabularies))
    aligned = materialize(
        docs.select(F.col(doc_id).alias("_id"), F.monotonically_increasing_id().alias("_row"), align(F.col(text)).alias("_t")).select("_id", "_row", "_t.*")
    )
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = materialize(counts.withColumn("a", F.floor(F.col("pair") / size_b).cast("int")))
    best = counts.groupBy("a").agg(F.max("n").alias("highest"))  # at most one row per id of A
    counts = counts.join(F.broadcast(best), "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * FREQUENT > total
    links = aligned.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("_row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    usual = F.broadcast(counts.where(often))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")]
    scored = links.join(usual, "pair").groupBy("_row").agg(*sums).unionByName(
        links.join(usual, "pair", "left_anti").join(counts.where(~often), "pair").groupBy("_row").agg(*sums)
    )
    scored = scored.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(scored, "_row", "left").select(
        F.col("_id").alias(doc_id), "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256",
    )
