"""The filter audit against running all filters in every order."""

import random
import re
from itertools import permutations

from ledgerflow.llm.filter_audit import audit_filters


def by_running_them(rows, labels):
    quality, toxic = ({i: max(r[k] or 0 for r in labels if r[0] == i) for i in {r[0] for r in labels} - {None}} for k in (1, 2))
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and i > first[text],
        }.items() if failed}

    out = []
    for part in {s or "" for _, _, s in rows}:
        docs = [(i, fails(i, t or "")) for i, t, s in rows if (s or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        mine = []
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shares[f] += len(gone)
                mine.append(("".join(order), step, len(left), len(gone), sum(f in d[1] for d in docs) - len(gone), sum(d[1] == {f} for d in docs),
                             sum(quality.get(d[0]) == 1 for d in gone), sum(toxic.get(d[0]) == 1 for d in gone)))
        out += [(part, *row, shares[row[0][row[1] - 1]]) for row in mine]
    return sorted(out)


def test_audit_equals_running_the_filters(spark):
    draw = random.Random(33)
    texts = ["", None, " \t\n", "€ # one", "\x1codd\x85blank A"]
    for _ in range(60):
        pool = ["".join(draw.choices("abcdeÄ", k=4)) for _ in range(draw.choice([5, 40, 400]))] + draw.choice([[], ["SHOUT"] * 9, ["50%"]])
        texts.append(" ".join(draw.choices(pool, k=draw.randrange(120, 300))))
    rows = [(i, draw.choice(texts), draw.choice(["web", "book", None, ""])) for i in draw.sample(range(1000), 240)]
    rows += [rows[0], rows[0], (None, texts[7], "web"), (None, texts[7], "web"), (rows[1][0], rows[1][1], "book")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i, _, _ in rows[:200] if i is not None] + [(None, 1, 1), (5000, 1, 1)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, part int, quality int").repartition(6)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == by_running_them(rows, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
