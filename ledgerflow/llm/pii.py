"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Patterns find the plain cases. A linear-chain conditional random field over the shapes of words finds what the patterns
miss because something stands too close, such as two card numbers in a row. It is trained from a small labelled table and
reads the neighbourhood of every word that holds a digit or an @. What it adds must be a valid number or address, and
never touches a pattern's span.

Spans count code points, end exclusive. Null and empty texts have no spans. Extra columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<kind: string, start: int, end: int, base: boolean>>"

#: Invented examples: every marked part is an address or number of the kind named.
EXAMPLES = [
    "write to <email>ana.lee@mail.example.com</email> today",
    "mail <email>bob.42@post.example.org</email> or <email>carl@example.net</email> now",
    "from <email>dora_7@example.com</email> 12 new items",
    "by <email>eve.11@example.com</email> <phone>+1 (212) 555-0147</phone> at noon",
    "host <ip>10.20.30.40</ip> was down",
    "from <ip>192.0.2.17</ip> to <ip>198.51.100.4</ip> in 30 ms",
    "see <ip>203.0.113.9</ip> 80 times",
    "call <phone>+1 (212) 555-0147</phone> now",
    "ring <phone>+44 20 7946 0958</phone> or <phone>+1 (305) 555-0199</phone> today",
    "my number <phone>+1 (415) 555-0133</phone> <ip>198.51.100.23</ip> is new",
    "phone <phone>+1 (646) 555-0101</phone> <card>4111111111111111</card> was given",
    "call <phone>+1 (646) 555-0101</phone> 4111 times",
    "reach <phone>+49 30 901820</phone> before 18 today",
    "card <card>4111111111111111</card> was used",
    "cards <card>5500005555555559</card> <card>4111111111111111</card> and more",
    "paid by <card>4111 1111 1111 1111</card> on monday",
    "paid by <card>5500-0055-5555-5559</card> in may",
    "with <card>4012888888881881</card> <phone>+1 (212) 555-0110</phone> on file",
    "with <card>4012888888881881</card> <card>5500005555555559</card> <card>4111111111111111</card> on file",
    "ip <ip>192.0.2.99</ip> <card>4012888888881881</card> came up",
    "version 2.0 of 2024 has 15 parts",
    "license 4.0 and 3.1 apply",
    "about 1200 people in 1998 paid 35 each",
    "key a1b2c3d4e5f6 and 9f8e7d6c were lost",
    "token 04dbebab91ab85687d33eeaaf9ac699e is old",
    "on 2024-05-17 at 12:30 we had 7 guests",
    "ratio 3 to 4 or 10 to 20 at most",
    "room 101 floor 3 seat 12",
]
_LABELS = ["O", *(f"{part}-{kind}" for kind in KINDS for part in "BI")]
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_MARKED = re.compile(r"[0-9@]")
_EDGE = "\"'.,;:!?|*#$%&<>[]{}="


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def valid(kind: str, text: str) -> bool:
    """Whether a span of this kind holds a possible address or number."""
    digits = _digits(text)
    if kind == "card":
        doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and doubled % 10 == 0 and _CARD.fullmatch(text) is not None
    if kind == "ip":
        return _IP.fullmatch(text) is not None and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15 and _PHONE.fullmatch(text) is not None
    name, _, domain = text.partition("@")
    return bool(name) and _LOCAL.issuperset(name) and _DOMAIN.fullmatch(domain) is not None


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the patterns find, leftmost first for each kind; matches with impossible values are dropped."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, free := domain.end()))
        free = max(free, at + 1)
        at = text.find("@", free)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[0]) > 6 and valid(kind, m[0])]
    return found


def _shape(word: str) -> str:
    """Letters become a, runs of digits their length, other marks stay: +1 (212) gives +1 and (3)."""
    return re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 20)), re.sub(r"[^\W\d_]+", "a", word.strip(_EDGE)))[:24]


def _features(words: list[str]) -> list[tuple[str, ...]]:
    shapes = ["", *map(_shape, words), ""]
    return [
        (f"is {own}", f"kinds {re.sub('[0-9]+', '9', own)}", f"after {before}", f"before {after}", f"{before} {own}",
         f"digits {sum(c.isdigit() for c in word) // 4}", f"at {'@' in word} plus {word[:1] == '+'}")
        for before, own, after, word in zip(shapes, shapes[1:], shapes[2:], words)
    ]


class Tagger:
    """A linear-chain conditional random field: label weights for each feature and for each pair of neighbouring labels."""

    def __init__(self, examples: list[str], rounds: int = 150, ridge: float = 0.01):
        sentences = [self._read(e) for e in examples]
        names = sorted({f for words, _ in sentences for fs in _features(words) for f in fs})
        self.index = {name: i + 1 for i, name in enumerate(names)}  # 0: unknown, without weight
        self.weights, self.moves = np.zeros((len(names) + 1, len(_LABELS))), np.zeros((len(_LABELS),) * 2)
        for i, label in enumerate(_LABELS):
            for j, after in enumerate(_LABELS):
                if after[0] == "I" and label[1:] != after[1:]:
                    self.moves[i, j] = -1e3  # a span begins with B
        self._train([(self._encode(words), np.array(labels)) for words, labels in sentences], rounds, ridge)

    @staticmethod
    def _read(example: str) -> tuple[list[str], list[int]]:
        words, labels = [], []
        for part in re.split(r"(<(\w+)>.*?</\2>)", example)[::1]:
            if part in KINDS or part is None:
                continue
            marked = re.fullmatch(r"<(\w+)>(.*)</\1>", part)
            for i, word in enumerate((marked[2] if marked else part).split()):
                words.append(word)
                labels.append(_LABELS.index(f"{'I' if i else 'B'}-{marked[1]}") if marked else 0)
        return words, labels

    def _encode(self, words: list[str]) -> np.ndarray:
        return np.array([[self.index.get(f, 0) for f in fs] for fs in _features(words)])

    def _train(self, data: list[tuple[np.ndarray, np.ndarray]], rounds: int, ridge: float) -> None:
        free = self.moves > -1e3
        for _ in range(rounds):  # gradient ascent on the labels' log-likelihood, by forward and backward sums
            dw, dm = -ridge * self.weights, -ridge * self.moves * free
            for x, y in data:
                score = self.weights[x].sum(axis=1)
                forward, backward = score.copy(), np.zeros_like(score)
                forward[0, [i for i, label in enumerate(_LABELS) if label[0] == "I"]] = -1e3
                for t in range(1, len(x)):
                    forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + self.moves, axis=0)
                for t in range(len(x) - 2, -1, -1):
                    backward[t] = np.logaddexp.reduce(self.moves + score[t + 1] + backward[t + 1], axis=1)
                total = np.logaddexp.reduce(forward[-1])
                error = np.eye(len(_LABELS))[y] - np.exp(forward + backward - total)
                np.add.at(dw, x, error[:, None, :])
                for t in range(1, len(x)):
                    dm -= np.exp(forward[t - 1][:, None] + self.moves + score[t] + backward[t] - total)
                    dm[y[t - 1], y[t]] += 1
            dw[0] = 0
            self.weights += 0.1 * dw
            self.moves += 0.1 * dm * free

    def decode(self, sentences: list[list[str]]) -> list[list[str]]:
        """The likeliest labels of each sentence: Viterbi, one step at a time for all sentences together."""
        out: list[list[str]] = [[] for _ in sentences]
        order = sorted(range(len(sentences)), key=lambda i: len(sentences[i]))
        for part in (order[i : i + 2000] for i in range(0, len(order), 2000)):
            coded = [self._encode(sentences[i]) for i in part]
            sizes = np.array([len(c) for c in coded])
            score = np.zeros((sizes.max(), len(part), len(_LABELS)))
            for k, c in enumerate(coded):
                score[: len(c), k] = self.weights[c].sum(axis=1)
            best = score[0].copy()
            best[:, [i for i, label in enumerate(_LABELS) if label[0] == "I"]] = -1e3
            came, last = np.zeros(score.shape, np.int8), np.zeros(len(part), np.int64)
            for t in range(sizes.max()):
                if t:
                    ways = best[:, :, None] + self.moves
                    came[t] = ways.argmax(axis=1)
                    best = ways.max(axis=1) + score[t]
                ended = sizes == t + 1
                last[ended] = best[ended].argmax(axis=1)
            for k, i in enumerate(part):
                label, labels = last[k], []
                for t in range(sizes[k] - 1, -1, -1):
                    labels.append(_LABELS[label])
                    label = came[t, k, label]
                out[i] = labels[::-1]
        return out


_LONGEST = 20  # words that a number can have, each digit standing alone


def _neighbourhoods(text: str) -> Iterator[tuple[list[tuple[int, int]], int, int]]:
    """Runs of words that hold digits or an @, at most one other word between them, and from where to where each decides.

    A long run is cut. Its parts overlap by more words than two numbers have, and each decides on spans that begin at least a
    number's length from its own cut ends, so every number is seen whole by the part that decides on it.
    """
    run: list[tuple[int, int]] = []
    low = 0
    mark = _MARKED.search(text)
    while mark:
        start, end = mark.start(), mark.end()
        while start and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if run and text[run[-1][1] : start].count(" ") + text[run[-1][1] : start].count("\n") > 2:
            yield run, low, len(text)
            run, low = [], 0
        elif len(run) > 200:
            high = run[-_LONGEST][0]
            yield run, low, high
            run, low = run[-2 * _LONGEST :], high
        run.append((start, end))
        mark = _MARKED.search(text, end)
    if run:
        yield run, low, len(text)


def _sentence(text: str, run: list[tuple[int, int]]) -> list[tuple[int, int]]:
    spans = [(m.start() + run[0][0], m.end() + run[0][0]) for m in re.finditer(r"\S+", text[run[0][0] : run[-1][1]])]
    before = re.search(r"(\S{1,40})\s+$", text[max(0, run[0][0] - 50) : run[0][0]])
    after = re.match(r"\s+(\S{1,40})", text[run[-1][1] : run[-1][1] + 50])
    lead = [(max(0, run[0][0] - 50) + before.start(1), max(0, run[0][0] - 50) + before.end(1))] if before else []
    return lead + spans + ([(run[-1][1] + after.start(1), run[-1][1] + after.end(1))] if after else [])


def _added(texts: list[str], base: list[list[tuple[str, int, int]]], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Valid spans that the field finds and that touch none of the patterns' spans."""
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    places = [(i, _sentence(t, run), low, high) for i, t in enumerate(texts) for run, low, high in _neighbourhoods(t)]
    found = tagger.decode([[texts[i][a:b] for a, b in words] for i, words, _, _ in places]) if places else []
    for (i, words, low, high), labels in zip(places, found):
        text, k = texts[i], 0
        while k < len(words):
            kind, first = labels[k][2:], k
            k += 1
            while kind and k < len(words) and labels[k] == f"I-{kind}":
                k += 1
            if kind and low <= words[first][0] < high:
                start, end = words[first][0], words[k - 1][1]
                start += len(text[start:end]) - len(text[start:end].lstrip(_EDGE))
                end = start + len(text[start:end].rstrip(_EDGE))
                if valid(kind, text[start:end]) and all(end <= a or b <= start for _, a, b in base[i] + out[i]):
                    out[i].append((kind, start, end))
    return out


def _found(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text by kind and start, with whether a pattern found them."""
    base = [pattern_spans(t) for t in texts]
    both = ([(*s, True) for s in own] + [(*s, False) for s in more] for own, more in zip(base, _added(texts, base, tagger)))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in both]


def _covered(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:] if spans else text


def personal_data(text: Column | str, examples: list[str] | None = None) -> Column:
    """Spans of personal data by kind (in the order of KINDS) and start; `base` marks those that a pattern found."""
    tagger = Tagger(examples or EXAMPLES)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    @F.arrow_udf(SPAN)
    def find(column: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(column), 500):
            for spans in _found([t.as_py() or "" for t in column[first : first + 500]], tagger):
                out.append([dict(zip(("kind", "start", "end", "base"), s)) for s in spans])
        return pa.array(out, kind)

    return find(F.col(text) if isinstance(text, str) else text)


def redact(text: Column | str, spans: Column | str) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""

    @F.arrow_udf("string")
    def cover(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = zip(texts, found)
        return pa.array([_covered(t.as_py(), [(s["kind"], s["start"], s["end"]) for s in own.as_py() or []]) for t, own in rows], pa.string())

    return cover(F.col(text) if isinstance(text, str) else text, F.col(spans) if isinstance(spans, str) else spans)


def without_personal_data(text: Column | str, examples: list[str] | None = None) -> Column:
    """The text with all personal data replaced, as `redact` does with the spans of `personal_data`, but in one pass."""
    tagger = Tagger(examples or EXAMPLES)

    @F.arrow_udf("string")
    def clean(column: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(column), 500):
            texts = column[first : first + 500].to_pylist()
            out += [_covered(t, [s[:3] for s in spans]) for t, spans in zip(texts, _found([t or "" for t in texts], tagger))]
        return pa.array(out, pa.string())

    return clean(F.col(text) if isinstance(text, str) else text)
