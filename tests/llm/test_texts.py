"""Operators on single texts, against brute force, exact round trips and held-out accuracy."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerflow.llm import bpe, pii, queries, toxicity
from ledgerflow.llm.language import UNKNOWN, fit_languages, identify_languages
from ledgerflow.llm.quality import rank_quality


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe.read_ranks(bpe.ranks_path()))


def test_tokens_equal_the_reference_library(vocabulary):
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    draw, letters = random.Random(3), "aaabct  \n\t'sé.1  　\x1c\x85​\r😀漢"
    texts = ["", *("".join(draw.choices(letters, k=draw.randrange(20))) for _ in range(2000)), "a" * 3000, "the " * 500]
    ids = bpe.Encoder(vocabulary).encode(texts)
    assert [i.tolist() for i in ids] == [known.encode_ordinary(t) for t in texts]


def test_prefix_table_appends_and_edits_like_a_fresh_one(vocabulary):
    table = bpe.PrefixTable(vocabulary, b" therein")
    table.append(b"after")
    assert table.ids() == bpe.PrefixTable(vocabulary, b" thereinafter").ids()
    table.edit(3, 6, b"ousan")
    assert table.piece == b" thousaninafter" and table.ids() == bpe.PrefixTable(vocabulary, table.piece).ids()


def test_tokens_decode_to_the_text(spark, odd_docs):
    coder = bpe.Tokenizer(spark)
    rows = odd_docs.select("text", coder.encode("text").alias("ids")).select("text", "ids", coder.decode("ids").alias("back")).collect()
    assert all(bytes(r.back) == (r.text or "").encode() for r in rows)
    assert [len(r.ids) for r in rows[:2]] == [0, 0]
    assert [r.token_ids for r in coder.encode_rows(odd_docs).collect()] == [r.ids for r in rows]


def spans(text):
    return [(k, text[a:b]) for k, a, b in pii.pattern_spans(text)]


def test_patterns():
    # Made-up addresses and numbers.
    assert spans("a@b.com_x@d.ee y") == [("email", "a@b.com"), ("email", "_x@d.ee")]
    assert spans("1.2.3.4.5 999.1.1.1 10.0.0.255") == [("ip", "1.2.3.4"), ("ip", "10.0.0.255")]
    assert spans("4111 1111 1111 1111, 4111111111111112") == [("card", "4111 1111 1111 1111")]
    assert spans("+1 (212) 555-0147, +12 34") == [("phone", "+1 (212) 555-0147")]
    assert spans("") == spans("@ @@ + - .") == []


def test_tagger_adds_numbers_that_stand_too_close(spark, odd_docs):
    # Made-up numbers: the patterns see one long number each time.
    texts = ["paid 5500005555555559 4111111111111111 in may", "call +1 (843) 555-0172 170.106.47.218 now", "key 04dbebab91ab85687d33 end"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pii.personal_data("text").alias("s")).collect()
    found = [[(s.kind, r.text[s.start : s.end], s.base) for s in r.s] for r in rows]
    assert found == [
        [("card", "5500005555555559", False), ("card", "4111111111111111", False)],
        [("ip", "170.106.47.218", True), ("phone", "+1 (843) 555-0172", False)],
        [],
    ]
    clean = odd_docs.select("text", pii.personal_data("text").alias("s")).select("text", "s", pii.redact("text", "s").alias("t")).collect()
    assert [r.t for r in odd_docs.select(pii.without_personal_data("text").alias("t")).collect()] == [r.t for r in clean]
    assert all(r.s == [] and r.t == r.text for r in clean)


def test_counts_and_digest_cover_what_the_patterns_found(spark, tmp_path):
    # Made-up numbers: the tagger adds both cards of the first text and the phone of the second.
    texts = ["paid 5500005555555559 4111111111111111 in may", "call +1 (843) 555-0172 170.106.47.218 now", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got] == [(0, 0, 0, 0), (0, 1, 0, 0), (0, 0, 0, 0)]
    assert [r.base_sha256 for r in got] == [hashlib.sha256(s).hexdigest() for s in (b"", b"ip:23:37", b"")]
    assert [r.spans for r in got] == ["card:5:21,card:22:38", "ip:23:37,phone:5:22", ""]


def test_languages(spark, odd_docs):
    rows = [("la maison est grande et le chat dort dans le jardin", "fr"), ("the house is large and the cat sleeps in the garden", "en")] * 3
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = [("le chat est dans la maison",), ("the cat is in the house",), ("12 !?",), (None,), ("the cat sleeps in the house and " * 5 + "le chat dort dans la maison et " * 5,)]
    got = identify_languages(spark.createDataFrame(asked, "text string"), model).collect()
    assert [r.lang_pred for r in got[:4]] == ["fr", "en", UNKNOWN, UNKNOWN]
    assert set(got[4].languages) == {"en", "fr"} and 0.3 < got[4].score < 0.7
    none = fit_languages(odd_docs.limit(0))
    assert {r.lang_pred for r in identify_languages(odd_docs, none).collect()} == {UNKNOWN}
    odd = identify_languages(odd_docs, model).collect()
    assert len(odd) == 10 and all(0 <= r.score <= 1 for r in odd)


def labelled(spark, make, n=400):
    rows = [(i, make(i), i % 4 == 0) for i in range(n)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(x)) for i, _, x in rows], "doc_id long, label int")


def test_toxic_word_is_found_in_unseen_documents(spark, odd_docs):
    # Made-up prose with an invented insult in every fourth document.
    draw = random.Random(1)
    make = lambda i: " ".join(draw.choices("river mill stone green water light over under near field".split(), k=60) + ["grubzak"] * (i % 4 == 0))
    docs, labels = labelled(spark, make)
    got = toxicity.score_toxicity(docs, labels.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in got)
    assert toxicity.score_toxicity(odd_docs, labels.limit(0)).count() == 10


def test_quality_ranks_unseen_documents(spark, odd_docs):
    draw = random.Random(2)
    words = "river mill stone green water light over under near field".split()
    make = lambda i: " ".join(w if i % 4 == 0 else w.upper() + "!!" for w in draw.choices(words, k=40))
    docs, labels = labelled(spark, make)
    got = rank_quality(docs, labels.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert [(r.doc_id, r.score) for r in got if (r.score >= 0.3) != (r.doc_id % 4 == 0)] == []
    assert rank_quality(odd_docs, labels.limit(0)).count() == 10


def test_ngrams_do_not_span_texts():
    both = np.concatenate([g for _, _, g, _ in toxicity._grams(pa.array(["ab", None, "cd"]))])
    alone = np.concatenate([g for t in ("ab", "", "cd") for _, _, g, _ in toxicity._grams(pa.array([t]))])
    assert both.tolist() == alone.tolist()


def test_numbers_in_a_long_table_are_found_wherever_they_stand():
    # Made-up numbers: two cards side by side, which the patterns take for one long number.
    tagger, cards = pii.Tagger(pii.EXAMPLES), "paid 5500005555555559 4111111111111111 in may"
    draw = random.Random(44)
    counts = set()
    for before in [0, 5, *range(150, 260, 3), 420]:
        text = " ".join([*(f"x{draw.randrange(10, 99)}" for _ in range(before)), cards, *(f"y{draw.randrange(10, 99)}" for _ in range(250))])
        [found] = pii._added([text], [pii.pattern_spans(text)], tagger)
        counts.add(tuple(text[a:b] for _, a, b in sorted(found, key=lambda s: s[1])))
    assert len(counts) == 1 and len(counts.pop()) > 0
