"""Byte-level BPE by dynamic programming over prefixes.

The BPE encoding of a text ends, for each of its byte prefixes, in one token only. A table of these last tokens therefore
holds the encoding of every prefix: to append bytes, the table grows at its end; to edit, it is cut at the edit and grown
again; reading it backwards gives the token ids. A token can follow another exactly if no merge would have joined bytes
across their border, which is decided by undoing the two tokens' merges from the latest on.

A null text has the encoding of an empty one: no tokens. Extra columns are not read.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerflow.llm.text import runs

#: How text is cut before encoding: contractions, words, numbers, other marks (each with a blank before it), white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BORDER = r" (?=[^\s\x1c-\x1f\x85])"
BLANKS = r" [\s\x1c-\x1f\x85]"
TOGETHER = 1 << 20  # characters of text that are encoded at once
REMEMBERED = 200_000  # words whose ids a process keeps; then it begins anew
SHORT = 64  # bytes of the longest piece that is encoded together with others


class Vocabulary:
    """Token bytes by id, and the two tokens that each longer token is merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=0)
        self.merges: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, token in enumerate(self.tokens):  # by rank: only earlier merges may decide how a token comes about
            for cut in range(1, len(token)):
                pair = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if max(pair) < rank and all(len(self.tokens[t]) == 1 or t in self.halves for t in pair) and self.separate(*pair):
                    self.halves[rank], self.merges[pair] = pair, rank
                    break

    def separate(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two neighbours apart."""
        halves, before = self.halves, len(self.tokens) + 1  # merges from `before` on came too late to join the pair
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            age = left if left in halves else -1
            if right in halves and right >= age:
                before, right = right + 1, halves[right][0]  # of equal merges the left one goes first
            elif age >= 0:
                before, left = left, halves[left][1]
            else:
                return True

    def whole(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this token."""
        return len(self.tokens[token]) == 1 or token in self.halves


class PrefixTable:
    """The last token of every prefix of a growing piece of text."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last, self.apart = vocabulary, b"", [], {}
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Encode further bytes; the entries of the earlier prefixes stay as they are."""
        vocabulary, last, apart = self.vocabulary, self.last, self.apart
        ranks, longest = vocabulary.ranks, vocabulary.longest
        self.piece = piece = self.piece + more
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):  # most last tokens are short
                token = ranks.get(piece[start:end])
                if token is None:
                    continue
                if not start:
                    fits = vocabulary.whole(token)
                else:
                    pair = last[start - 1], token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = vocabulary.whole(token) and vocabulary.separate(*pair)
                if fits:
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {piece[end - 1]}")

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Replace piece[start:end]; only what follows `start` is encoded again."""
        rest = self.piece[end:]
        self.piece, self.last = self.piece[:start], self.last[:start]
        self.append(new + rest)

    def ids(self) -> tuple[int, ...]:
        """The token ids, read from the end."""
        out, at = [], len(self.piece)
        while at:
            out.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[out[-1]])
        return tuple(reversed(out))


class _Tree:
    """Tokens by their bytes, one step for each; many places in the tree move on at once."""

    def __init__(self, tokens: dict[bytes, int]):
        steps, token = {}, [-1]
        for name, i in tokens.items():
            at = 0
            for byte in name:
                at = steps.setdefault(at << 8 | byte, len(token))
                if at == len(token):
                    token.append(-1)
            token[at] = i
        self.token = np.array(token)
        self.steps, self.reached = np.ascontiguousarray(np.array([*sorted(steps.items()), (1 << 62, 0)]).T)
        self.first = np.array([steps.get(byte, 0) for byte in range(256)])

    def step(self, at: np.ndarray, node: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Move pieces `at` on from their nodes by their bytes in `text`; those without such a step are left out."""
        byte = text[at]
        if not node.any():
            node = self.first[byte]
            return at[node > 0], node[node > 0]
        step = node << 8 | byte
        found = np.searchsorted(self.steps, step)
        known = self.steps[found] == step
        return at[known], self.reached[found[known]]


class PrefixTables:
    """The last tokens of all prefixes of many short pieces at once, one column of the tables after the other."""

    def __init__(self, vocabulary: Vocabulary):
        self.count = n = len(vocabulary.tokens) + 1
        self.size = np.array([*map(len, vocabulary.tokens), 0])
        self.left, self.right = np.full(n, -1), np.full(n, -1)  # the halves of merged tokens
        for token, (left, right) in vocabulary.halves.items():
            self.left[token], self.right[token] = left, right
        pairs = sorted((left * n + right, token) for (left, right), token in vocabulary.merges.items())
        self.pairs, self.merged = np.ascontiguousarray(np.array([*pairs, (1 << 62, n)]).T)
        self.maybe = np.zeros(1 << 22, bool)  # by a hash of the pair; few pairs need a search
        self.maybe[self._hash(self.pairs)] = True
        whole = {token: i for i, token in enumerate(vocabulary.tokens) if token and vocabulary.whole(i)}
        self.forward, self.backward = _Tree(whole), _Tree({token[::-1]: i for token, i in whole.items()})

    @staticmethod
    def _hash(pairs: np.ndarray) -> np.ndarray:
        return (pairs * 0x9E3779B97F4A7 >> 20) & ((1 << 22) - 1)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """`Vocabulary.separate` for many pairs."""
        out, at, before = np.ones(len(left), bool), np.arange(len(left)), np.full(len(left), self.count)
        while len(at):
            pair = left * self.count + right
            joined = self.maybe[self._hash(pair)]
            some = np.flatnonzero(joined)
            found = np.searchsorted(self.pairs, pair[some])
            joined[some] = (self.pairs[found] == pair[some]) & (self.merged[found] < before[some])
            out[at[joined]] = False
            age = np.where(self.left[left] >= 0, left, -1)
            open_right = (self.left[right] >= 0) & (right >= age)
            go = ~joined & (open_right | (age >= 0))
            before = np.where(open_right, right + 1, left)[go]
            left, right = np.where(open_right, left, self.right[left])[go], np.where(open_right, self.left[right], right)[go]
            at = at[go]
        return out

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces in a row, and how many each has."""
        size = np.array([*map(len, pieces)], np.int64)
        order = np.argsort(-size, kind="stable")
        longest = int(size.max(initial=0))
        # By place, then by piece. Numpy pads the pieces with zero bytes.
        text = np.ascontiguousarray(np.array(pieces, f"S{longest or 1}").view(np.uint8).reshape(len(pieces), longest or 1)[order].T)
        last = np.full((longest + 1, len(pieces)), -1, np.int32)
        rows = np.searchsorted(-size[order], -np.arange(longest + 1), side="right")  # the first so many pieces reach this far
        whole, node = np.arange(len(pieces)), np.zeros(len(pieces), np.int64)
        for end in range(1, longest + 1):
            # Most short prefixes are a token themselves.
            some = whole < rows[end]
            whole, node = self.forward.step(whole[some], node[some], text[end - 1])
            last[end, whole] = self.forward.token[node]
            at = np.flatnonzero(last[end, : rows[end]] < 0)
            back = np.zeros(len(at), np.int64)
            for start in range(end - 1, 0, -1):  # most last tokens are short
                at, back = self.backward.step(at, back, text[start])
                if not len(at):
                    break
                token = self.backward.token[back]
                fits = token >= 0
                fits[fits] = self.apart(last[start, at[fits]].astype(np.int64), token[fits])
                last[end, at[fits]] = token[fits]
                at, back = at[~fits], back[~fits]
            if (last[end, : rows[end]] < 0).any():
                raise ValueError("the vocabulary has no token for some byte")
        # Read from the end of every piece.
        ids, owner, at, end = [], [], np.arange(len(pieces)), size[order]
        at, end = at[end > 0], end[end > 0]
        while len(at):
            ids.append(last[end, at])
            owner.append(order[at])
            end = end - self.size[ids[-1]]
            at, end = at[end > 0], end[end > 0]
        if not ids:
            return np.zeros(0, np.int32), np.zeros(len(pieces), np.int64)
        owner, ids = np.concatenate(owner[::-1]), np.concatenate(ids[::-1])
        return ids[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(pieces))


def _gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Several stretches of `ids` in a row."""
    return ids[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new


class Encoder:
    """Encodes many texts at once, and remembers the ids of words that it has met.

    The pieces of new words are encoded together by `PrefixTables`; a very long piece gets a table of its own.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary, self.cut = vocabulary, regex.compile(pattern).findall
        self.tables = PrefixTables(vocabulary)
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()  # of words, without the blank before them
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)  # of all known words in a row

    def _pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [p.encode("utf-8", "replace") for p in pieces]
        long = [i for i, p in enumerate(coded) if len(p) > SHORT]
        ids, sizes = self.tables.encode([b"" if len(p) > SHORT else p for p in coded])
        if long:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i in long:
                parts[i] = np.array(PrefixTable(self.vocabulary, coded[i]).ids(), np.int32)
            ids, sizes = np.concatenate(parts), np.array([*map(len, parts)])
        return ids, sizes

    def _words(self, words: list[str], before: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words in a row, each with `before` in front of it, and how many each has."""
        # The pattern leaves words of plain letters whole.
        cuts = [[before + word] if word.isascii() and word.isalpha() else self.cut(before + word) for word in words]
        number = _Numbers()
        own = np.fromiter(map(number.__getitem__, chain.from_iterable(cuts)), np.int64)
        ids, sizes = self._pieces(number.take_new())
        ends = np.cumsum(np.r_[0, sizes[own]])
        return _gather(ids, (np.cumsum(sizes) - sizes)[own], sizes[own]), np.diff(ends[np.cumsum([0, *map(len, cuts)])])

    def encode_together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each text has."""
        # A blank before a visible character always begins a piece, so texts can be cut there and the parts remembered.
        parts = [re.split(BORDER, t) if re.search(BLANKS, t) else t.split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        firsts = _Numbers()
        n_words = np.array([*map(len, parts)], np.int64)
        starts = np.cumsum(n_words) - n_words
        first = np.fromiter((firsts[words[0]] for words in parts), np.int64, len(parts))
        own = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, n_words.sum())
        ids, sizes = self._words(self.known.take_new(), " ")
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        own[starts] = first + len(self.known)  # a text's first word has no blank before it
        ids, sizes = self._words(firsts.take_new(), "")
        ids, sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        ends = np.cumsum(np.r_[0, sizes[own]])
        return _gather(ids, (np.cumsum(sizes) - sizes)[own], sizes[own]), np.diff(ends[np.r_[starts, len(own)]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        ids, sizes = self.encode_together(texts)
        return np.split(ids, np.cumsum(sizes)[:-1]) if texts else []


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def ranks_path(folder: str | None = None) -> str:
    """The English rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Spark columns for encoding and decoding with one vocabulary. The vocabulary travels with the job."""

    def __init__(self, spark, path: str | None = None, pattern: str = PATTERN):
        self.shared = spark.sparkContext.broadcast((Vocabulary(read_ranks(path or ranks_path())), pattern))

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text column, as array<int>."""
        shared = self.shared

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder, ids, sizes, waiting, length = _encoder(shared), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], [], 0
            for i, text in enumerate(texts, 1):
                waiting.append(text.as_py() or "")
                length += len(waiting[-1])
                if length >= TOGETHER or i == len(texts):
                    more = encoder.encode_together(waiting)
                    ids.append(more[0]), sizes.append(more[1])
                    waiting, length = [], 0
            return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(ids))

        return encode(F.col(text) if isinstance(text, str) else text)

    def encode_rows(self, docs: DataFrame, text: str = "text", ids: str = "token_ids") -> DataFrame:
        """The rows with one more column, the token ids of `text`. Rows leave a task as soon as a few texts are encoded."""
        shared, at = self.shared, docs.columns.index(text)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(*shared.value)  # ends with the task, so its memory is free for the work that follows
            for batch in batches:
                starts = np.cumsum(np.r_[0, pc.binary_length(batch.column(at)).fill_null(0).to_numpy()])
                for first, last in runs(starts, TOGETHER):
                    rows = batch.slice(first, last - first)
                    found, sizes = encoder.encode_together([t.as_py() or "" for t in rows.column(at)])
                    lists = pa.ListArray.from_arrays(np.cumsum(np.r_[0, sizes]).astype(np.int32), found)
                    yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, ids])

        return docs.mapInArrow(encode, StructType([*docs.schema, StructField(ids, ArrayType(IntegerType()))]))

    def decode(self, ids: Column | str) -> Column:
        """The bytes that a column of token ids stands for; null ids give no bytes."""
        shared = self.shared

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            # The tokens of all lists in a row are the bytes of all texts in a row; only the borders between texts are counted.
            tokens = _token_bytes(shared).take(lists.flatten())
            borders = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            ends = np.frombuffer(tokens.buffers()[1], np.int64)[borders].astype(np.int32) if len(tokens) else borders.astype(np.int32)
            return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), tokens.buffers()[2]])

        return decode(F.col(ids) if isinstance(ids, str) else ids)


@cache
def _encoder(shared) -> Encoder:
    """One encoder for each process and vocabulary, so that words stay known from batch to batch."""
    return Encoder(*shared.value)


@cache
def _token_bytes(shared) -> pa.Array:
    """The bytes of every token, by id."""
    return pa.array(shared.value[0].tokens, pa.large_binary())
