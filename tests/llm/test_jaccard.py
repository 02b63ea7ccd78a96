"""The Jaccard join against all pairs of sets."""

import random
import re
from collections import Counter

import numpy as np

from ledgerflow.llm import jaccard
from ledgerflow.llm.jaccard import linked_sets, shingle_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def by_all_pairs(rows):
    sets = [shingles(t) for _, t in rows]
    root, links = list(range(len(rows))), Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                links.update([i, j])
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    low = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted((str(rows[i][0]), len(s), str(low[root[i]]), links[i]) for i, s in enumerate(sets))


def made_up_documents():
    draw = random.Random(31)
    words = lambda n: ["".join(draw.choices("abcdefghé", k=4)) for _ in range(n)]
    notice = words(30)
    rows = []
    for size in [7, 12, 40, 40, 90, 300]:
        base = words(size)
        for _ in range(9):
            copy = [w if draw.random() > 0.02 else draw.choice(base) for w in base]
            rows.append(" ".join(copy + notice * draw.randrange(2)))
    rows += [" ".join(words(draw.randrange(60)) + notice) for _ in range(30)]
    rows += ["A b\tC", "a  B c", "a b", "a b c d", "A B C D", "x " * 400, "x " * 9, " \n", "", None, rows[5], rows[5].upper()]
    draw.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


def found(df):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.n_links) for r in df.collect())


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    rows = made_up_documents() + [(None, "no id but the text of others " * 3), (None, None), (4, "same id as another text"), (4, "same id as another text")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, set_id string, component_id int").repartition(5)
    want = by_all_pairs(rows)
    assert found(shingle_groups(docs)) == want
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 300)  # most clusters are then dealt out as pairs of blocks
    assert found(shingle_groups(docs)) == want


def test_no_documents(spark):
    assert shingle_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tree_finds_every_linked_pair():
    draw = random.Random(32)
    for percent in (50, 80, 100):
        sets = set()
        for _ in range(12):
            base = draw.sample(range(150), draw.randrange(1, 90))
            sets.update(tuple(sorted(x for x in base if draw.random() > 0.08)) for _ in range(8))
        sets = sorted(sets)
        totals = np.array([len(s) + draw.randrange(3) for s in sets])
        common = lambda i, j: len({*sets[i]} & {*sets[j]})
        want = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if common(i, j) * (100 + percent) >= percent * (totals[i] + totals[j])}
        got = {(i, int(j)) for i, js in linked_sets([np.array(s, np.int64) for s in sets], totals, percent) for j in js}
        assert got == want
