"""SimHash near-duplicates through an inverted index on byte positions.

A 64-bit fingerprint has eight bytes. Two fingerprints that differ in at most d bits differ in at most d bytes, so they
share at least 8 - d bytes in place. The index holds, for every choice of a few positions, the bytes found there; any
linked pair meets in one of its posting lists. Pairs that meet are tallied on all eight positions, those that reach the
guaranteed number of shared bytes are verified by bit distance, and each list passes on a star of links per group found,
never all its pairs.

Equal fingerprints are one entry of the index, however many documents have them. Null and empty texts have no shingle:
their fingerprint is 0, linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.graph import components, local_components

BLOCK = 1024  # members of a posting list that are compared at once; longer lists are dealt out as pairs of blocks
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
_LANES = np.arange(8) * 256


def fingerprint_of(text: str | None, words: int) -> int:
    """The SimHash of one text: a bit is set if more than half the shingle hashes have it."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes fold A-Z only and split at ASCII blanks
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(counts @ _BITS > len(hashes) / 2).tobytes(), "big")


def fingerprint(text: Column | str, words: int = 4) -> Column:
    """SimHash of lower-cased word shingles, as a long that holds the 64 bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return simhash(F.col(text) if isinstance(text, str) else text)


def _postings(max_bits: int) -> list[tuple[int, ...]]:
    """Choices of byte positions of which any linked pair shares at least one in full."""
    shared = min(3, 8 - max_bits)
    return list(combinations(range(max_bits + shared), shared))


def _link_lists(max_bits: int):
    """Link the members of posting lists that arrive sorted by list."""
    least = 8 - max_bits

    def link(keys: np.ndarray, members: np.ndarray) -> pa.RecordBatch:
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for step in range(1, len(keys)):
            at = np.flatnonzero(keys[step:] == keys[:-step])
            if not len(at):
                break
            differ = members[at] ^ members[at + step]
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            at = at[(shared >= least) & (np.bitwise_count(differ) <= max_bits)]
            left.append(at), right.append(at + step)
        left, right = np.concatenate(left), np.concatenate(right)
        root = local_components(len(keys), left, right)
        linked = np.flatnonzero(root != np.arange(len(keys)))
        return pa.RecordBatch.from_pydict({"a": members[root[linked]].view(np.int64), "b": members[linked].view(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, members = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            members = np.concatenate([members, batch.column(1).to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(keys == keys[-1], True)) if len(keys) else 0  # the last list may go on
            if cut:
                yield link(keys[:cut], members[:cut])
                keys, members = keys[cut:], members[cut:]
        if len(keys):
            yield link(keys, members)

    return run


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints that span all groups within `max_bits` differing bits.

    fingerprints: one column `fingerprint`, without repeats or nulls.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    value = F.col("fingerprint")

    def key(number: int, positions: tuple[int, ...]) -> Column:
        out = F.lit(number).cast("long")
        for p in positions:
            out = F.shiftleft(out, 8).bitwiseOR(F.shiftrightunsigned(value, 8 * p).bitwiseAND(F.lit(255)))
        return out

    lists = fingerprints.select(value, F.explode(F.array(*(key(i, p) for i, p in enumerate(_postings(max_bits))))).alias("list"))
    shared = lists.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        lists.join(shared, "list")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "fingerprint")
    )
    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(_link_lists(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: its id, `fingerprint` (long) and `component_id`, the smallest id reachable over links."""
    prints = docs.select(F.col(doc_id), fingerprint(text, words).alias("fingerprint")).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("_first")).checkpoint()
    groups = components(fingerprint_links(first.select("fingerprint"), max_bits))
    named = (
        first.join(groups, first.fingerprint == groups.node, "left")
        .select("fingerprint", F.coalesce("component", "fingerprint").alias("_group"), "_first")
    )
    smallest = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    final = named.join(smallest, "_group").select("fingerprint", "component_id").checkpoint()
    return prints.join(final, "fingerprint").select(doc_id, "fingerprint", "component_id")
