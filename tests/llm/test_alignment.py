"""Token alignment against comparing the bytes of every token with every other."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import alignment
from ledgerflow.llm.alignment import align_tokens


def spans(sizes):
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    return [(e - s, e) for s, e in zip(sizes, ends)]


def by_all_pairs(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    letters = alignment._byte_letters()
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    docs, counts = [], Counter()
    for _, text in rows:
        text = text or ""
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        bytes_a, bytes_b = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or b"".join(bytes_a) != b" " + text.encode() or b"".join(bytes_b) != b" " + text.encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        at_a, at_b = spans([*map(len, bytes_a)]), spans([*map(len, bytes_b)])
        links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (t, f) in zip(b, at_b) if s < f and t < e]
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [[",".join(str(i) for i, (_, e) in zip(ids, at) if low < e <= high) for ids, at in ((a, at_a), (b, at_b))] for low, high in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest() if a else ""
        docs.append((len(a), len(b), len(cuts), links, digest))
        counts.update(set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    return sorted(
        (str(i), n_a, n_b, n, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest)
        for (i, _), (n_a, n_b, n, links, digest) in zip(rows, docs)
    )


@pytest.mark.parametrize("frequent", [1 << 20, 200])  # with the smaller bound most counts aren't broadcast
def test_alignment_equals_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "TOGETHER", 400)
    draw = random.Random(34)
    words = ["therein", "naïve", "  ", "\n\n", "漢字", "😀", "x1y22", "don't", "<|endoftext|>", "<s>", "<0x41>", "\t", "ing", "▁", "\x00", "\r\n"]
    texts = [None, "", " ", "▁", "a", *(draw.choice(["", " "]).join(draw.choices(words, k=draw.randrange(1, 25))) for _ in range(120))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (7, texts[7]), (None, texts[9])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_a string").repartition(4)
    found = align_tokens(docs)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == by_all_pairs(rows)


def test_very_long_blanks_and_no_documents(spark):
    rows = spark.createDataFrame([(1, " " * 1_200_000 + "a"), (2, "a" * 300_000)], "doc_id long, text string")
    assert all(r.n_a > 0 and r.n_groups > 0 for r in align_tokens(rows).collect())
    assert align_tokens(rows.limit(0)).count() == 0
