"""Remove text that an earlier document holds already, byte for byte.

Every window of 50 bytes that also starts in a document with a smaller id is removed. Each window picks an anchor: of the
18-byte strings in it, the one with the smallest hash. Equal windows pick equal anchors, so windows are compared only
where their anchors meet.

1. Anchors that occur in two documents or more are marked in a bitmap of fixed size.
2. The text around shared anchors is dealt out by anchor, and each window there learns the smallest id that has it. Where
   documents of one batch agree, only the one with the smallest id is sent.
3. Each document joins its removed stretches and is cut.

A crowded bitmap only lets more text through to step 2; the result stays the same. Null texts are empty, and texts under
50 bytes stay whole. Ids must be unique. Extra columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import POWERS, mixed, runs, span_hashes, utf8

WINDOW = 50
ANCHOR = 18
MAP_BITS = 28  # the bitmap of shared anchors has 2^28 bits, 32 MB
SLICES = 256  # parts of the bitmap that are filled apart
PART_BYTES = 4 << 20  # text, about, whose anchors share a part in step 2
_LOW = np.uint64(0xFFFFFFFF)


def _anchors(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For ranges of texts, one entry per anchor: its hash, its text, and the first and last window (byte) that picks it."""
    for first, last in runs(starts):
        begin, part = int(starts[first]), data[starts[first] : starts[last]]
        if len(part) < WINDOW:
            continue
        POWERS.grow(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * POWERS.up[: len(part)], out=sums[1:])
        hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * POWERS.down[: len(part) - ANCHOR + 1])
        order = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first wins
        least, reach = order, 1
        span = WINDOW - ANCHOR + 1
        while 2 * reach <= span:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        least = np.minimum(least[: len(order) - span + 1], least[span - reach :])
        ends = np.repeat(starts[first + 1 : last + 1], np.diff(starts[first : last + 1])) - begin
        windows = np.flatnonzero(np.arange(len(least)) + WINDOW <= ends[: len(least)])
        if not len(windows):
            continue
        picked = (least[windows] & _LOW).astype(np.int64)
        change = np.flatnonzero(np.diff(picked)) + 1
        lo, hi = windows[np.r_[0, change]], windows[np.r_[change - 1, len(windows) - 1]]
        text = np.searchsorted(starts, lo + begin, side="right") - 1
        yield hashes[picked[np.r_[0, change]]], text, lo + begin, hi + begin


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's anchors, by slice: 32 more bits of their hashes; `shared` ones stem from two documents of the batch."""
    for batch in batches:
        found = [(h >> np.uint64(24), text) for h, text, _, _ in _anchors(*utf8(batch.column(1)))]
        if not found:
            continue
        keys, text = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        order = np.argsort(keys, kind="stable")
        keys, text = keys[order], text[order]
        new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        shared = np.minimum.reduceat(text, new) != np.maximum.reduceat(text, new)
        keys = keys[new]
        for own, again in ((keys[~shared], False), (keys[shared], True)):
            cuts = np.searchsorted((own >> np.uint64(32)).astype(np.int64), np.arange(SLICES + 1))
            low, full = (own & _LOW).astype(np.uint32), np.flatnonzero(np.diff(cuts))
            if not len(full):
                continue
            yield pa.RecordBatch.from_pydict({
                "slice": full.astype(np.int32), "shared": [again] * len(full), "keys": [low[cuts[s] : cuts[s + 1]].tobytes() for s in full]
            })


def _merge_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice, a bitmap of the anchors that came from two batches or were shared within one."""
    once: dict[int, list[np.ndarray]] = {}
    maps: dict[int, np.ndarray] = {}
    drop = np.uint32(32 - (MAP_BITS - 8))
    for batch in batches:
        for part, shared, keys in zip(*(batch.column(i).to_pylist() for i in range(3))):
            keys, own = np.frombuffer(keys, np.uint32), maps.setdefault(part, np.zeros(1 << (MAP_BITS - 8), bool))
            if shared:
                own[keys >> drop] = True
            once.setdefault(part, []).append(keys)
    for part, own in maps.items():
        keys = np.sort(np.concatenate(once.pop(part)))
        own[keys[1:][keys[1:] == keys[:-1]] >> drop] = True
        yield pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int32()), "map": [np.packbits(own).tobytes()]})


def _runs_of(ids: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> pa.RecordBatch:
    """Removed bytes from windows lo..hi (both removed), adjoining ones of a document joined."""
    order = np.lexsort((lo, ids))
    ids, lo, end = ids[order], lo[order], hi[order] + WINDOW
    new = np.r_[True, (ids[1:] != ids[:-1]) | (lo[1:] > end[:-1])][: len(ids)]
    first = np.flatnonzero(new)
    return pa.RecordBatch.from_pydict({
        "doc_id": ids[first], "start": lo[first].astype(np.int64),
        "end": (np.maximum.reduceat(end, first) if len(first) else end).astype(np.int64),
        "part": (ids[first] % (1 << 30)).astype(np.int32), "ids": pa.nulls(len(first), pa.binary()),
        "at": pa.nulls(len(first), pa.binary()), "n": pa.nulls(len(first), pa.binary()), "bytes": pa.nulls(len(first), pa.binary()),
    })


_SENT = "doc_id long, start long, end long, part int, ids binary, at binary, n binary, bytes binary"


def _send(shared: np.ndarray, parts: int):
    """Text around shared anchors, packed by part; and what a smaller id of the same batch settles already."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, (data, starts) = batch.column(0).to_numpy(), utf8(batch.column(1))
            found = []
            for h, text, lo, hi in _anchors(data, starts):
                bit = (h >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                keep = (shared[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                if keep.any():
                    h, text, lo, hi = h[keep], text[keep], lo[keep], hi[keep]
                    base, end = int(lo[0]), int(hi[-1]) + WINDOW
                    found.append((h, text, lo, hi, span_hashes(data[base:end], lo - base, hi - base + WINDOW)))
            if not found:
                continue
            h, text, lo, hi, content = (np.concatenate(f) for f in zip(*found))
            ids, at = names[text], lo - starts[text]
            order = np.lexsort((ids, content))
            new = np.r_[True, content[order][1:] != content[order][:-1]]
            smallest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            later = np.zeros(len(ids), bool)
            later[order] = ids[order] > smallest
            if later.any():
                yield _runs_of(ids[later], at[later], (at + hi - lo)[later])
            part = ((h & _LOW) % np.uint64(parts)).astype(np.int64)
            left = np.flatnonzero(~later)
            left = left[np.argsort(part[left], kind="stable")]
            edges = np.flatnonzero(np.r_[True, np.diff(part[left]) != 0, True])
            rows = []
            for a, b in zip(edges[:-1], edges[1:]):
                own = left[a:b]
                size = hi[own] - lo[own] + WINDOW
                where = np.repeat(lo[own] - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
                rows.append((int(part[own[0]]), ids[own].astype(np.int64).tobytes(), at[own].astype(np.int64).tobytes(), size.astype(np.int32).tobytes(), pa.compress(data[where].tobytes(), codec="zstd", asbytes=True)))
            if rows:
                nothing = pa.nulls(len(rows), pa.int64())
                packed = zip(("part", "ids", "at", "n", "bytes"), zip(*rows))
                kinds = {"part": pa.int32()}
                yield pa.RecordBatch.from_pydict({"doc_id": nothing, "start": nothing, "end": nothing, **{k: pa.array(v, kinds.get(k, pa.binary())) for k, v in packed}})

    return run


def _settle(rows: list[tuple[bytes, ...]]) -> pa.RecordBatch:
    """For the text around some anchors: the windows that a smaller id has too."""
    ids, at = (np.concatenate([np.frombuffer(r[k], np.int64) for r in rows]) for k in (0, 1))
    size = np.concatenate([np.frombuffer(r[2], np.int32) for r in rows]).astype(np.int64)
    texts = [pa.decompress(r[3], int(np.frombuffer(r[2], np.int32).sum()), codec="zstd", asbytes=True) for r in rows]
    data = np.frombuffer(b"".join(texts), np.uint8)
    count = size - WINDOW + 1
    of = np.repeat(np.arange(len(ids)), count)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    begin = np.repeat(np.cumsum(size) - size, count) + offset
    windows = span_hashes(data, begin, begin + WINDOW)
    order = np.argsort(windows, kind="stable")
    new = np.flatnonzero(np.r_[True, windows[order][1:] != windows[order][:-1]])
    smallest = np.empty(len(of), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(ids[of[order]], new), np.diff(np.r_[new, len(of)]))
    removed = np.flatnonzero(ids[of] > smallest)
    place = at[of[removed]] + offset[removed]
    return _runs_of(ids[of[removed]], place, place).select(["doc_id", "start", "end"])


def _settle_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle each part once all its rows are there; stretches that are settled already pass through."""
    part, waiting = None, []
    for batch in batches:
        packed = batch.column("ids").is_valid()
        done = batch.filter(pc.invert(packed))
        yield pa.RecordBatch.from_pydict({c: done.column(c) for c in ("doc_id", "start", "end")})
        batch = batch.filter(packed)
        for name, *row in zip(*(batch.column(c).to_pylist() for c in ("part", "ids", "at", "n", "bytes"))):
            if name != part and waiting:
                yield _settle(waiting)
                waiting = []
            part = name
            waiting.append(row)
    if waiting:
        yield _settle(waiting)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): bytes of `docs` (doc_id, text) to remove. Stretches of one document may overlap."""
    marks = docs.mapInArrow(_mark, "slice int, shared boolean, keys binary").repartition("slice")
    shared = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    step = len(shared) // SLICES
    for row in marks.mapInArrow(_merge_marks, "slice int, map binary").toLocalIterator():
        shared[row["slice"] * step : (row["slice"] + 1) * step] = np.frombuffer(row["map"], np.uint8)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bitmap = docs.sparkSession.sparkContext.broadcast(shared)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _send(bitmap.value, max(16, size // PART_BYTES))(batches)

    sent = docs.mapInArrow(send, _SENT).repartition("part").sortWithinPartitions("part")
    return sent.mapInArrow(_settle_parts, "doc_id long, start long, end long")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, removed, kept_sha256): removed holds the maximal runs (start, end) of removed bytes."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    cuts = repeated_stretches(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = pa.struct([("removed", span), ("kept_sha256", pa.string())])

    @F.arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept_sha256: string>")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out, (data, starts) = [], utf8(texts)
        for i, own in enumerate(cuts.to_pylist()):
            removed, kept, at = [], hashlib.sha256(), int(starts[i])
            for s in sorted(own or [], key=lambda s: s["start"]):
                if removed and s["start"] <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], s["end"])
                else:
                    removed.append(s)
            for s in removed:
                kept.update(data[at : starts[i] + s["start"]])
                at = int(starts[i]) + s["end"]
            kept.update(data[at : starts[i + 1]])
            out.append({"removed": removed, "kept_sha256": kept.hexdigest()})
        return pa.array(out, kind)

    found = docs.join(cuts, "doc_id", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "cuts").alias("c"))
    return found.select("doc_id", "n_bytes", "c.removed", "c.kept_sha256")
