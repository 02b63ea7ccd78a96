"""Operators that compare documents, vectors or captures, against brute force on small tables."""

import datetime as dt
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import decontaminate
from ledgerflow.llm import nearest as nearest_module
from ledgerflow.llm.decontaminate import benchmark_overlaps
from ledgerflow.llm.graph import components, local_components
from ledgerflow.llm.nearest import CentroidGraph, nearest
from ledgerflow.llm.sieve import sift
from ledgerflow.llm.simhash import fingerprint_links, fingerprint_of, near_duplicates
from ledgerflow.llm.substrings import without_repeats
from ledgerflow.llm.url_lists import judge_captures


def groups(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    draw = random.Random(4)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 140)]
    nodes = sorted({n for a, b in links if a != b for n in (a, b)})
    want = groups(nodes, [x for x in links if x[0] != x[1]])
    assert {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == want
    left, right = np.array(links).T
    assert {n: int(local_components(141, left, right)[n]) for n in nodes} == want


def test_fingerprint_links_join_the_same_groups_as_all_pairs(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for _ in range(500):
        x = draw.choice(sorted(prints))
        for bit in draw.sample(range(64), draw.randrange(1, 7)):
            x ^= 1 << bit
        prints.add(x)
    signed = sorted(x - (1 << 64) if x >> 63 else x for x in prints)
    mask = (1 << 64) - 1
    close = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & mask).bit_count() <= 4]
    found = fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 4).collect()
    assert groups(signed, [(r.a, r.b) for r in found]) == groups(signed, close)


def test_near_duplicates_on_odd_documents(spark, odd_docs):
    got = {r.doc_id: r for r in near_duplicates(odd_docs).collect()}
    assert [got[i].component_id for i in range(5)] == [0, 0, 0, 3, 3]
    assert got[0].fingerprint == 0 and fingerprint_of("A b\tC", 4) == fingerprint_of("a B c", 4)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_repeats_equal_brute_force(spark, odd_docs):
    draw = random.Random(6)
    shared = "".join(draw.choices("abcdef é", k=140))
    texts = ["".join(draw.choices("abcdef é", k=draw.randrange(120))) + shared[draw.randrange(60) : draw.randrange(60, 140)] * draw.randrange(3) for _ in range(80)]
    rows = list(enumerate(texts)) + [(100, None), (101, ""), (102, texts[3]), (103, "aab" * 50), (104, "ba" * 60 + "aab" * 30)]
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        want[i] = (len(data), len(gone), hashlib.sha256(bytes(c for k, c in enumerate(data) if k not in gone)).hexdigest())
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), r.kept_sha256) for r in without_repeats(docs).collect()}
    assert got == want
    assert without_repeats(odd_docs).count() == 10 and without_repeats(odd_docs.limit(0)).count() == 0


def test_benchmark_overlaps(spark, odd_docs):
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    item = [word() for _ in range(30)]
    filler = lambda n: [word() for _ in range(n)]
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    docs = [(1, filler(40) + item + filler(9)), (2, filler(5) + changed), (3, filler(90)), (4, filler(7) + item[12:] + filler(20)), (5, item[:7] + filler(30))]
    rows = [(i, " ".join(t).upper()) for i, t in docs] + [(6, None), (7, "")]
    bench = spark.createDataFrame([(9, ", ".join(item)), (8, None), (7, "")], "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert sorted(got) == [1, 2, 4]
    assert (got[1].start_word, got[1].n_words, got[1].similarity) == (40, 30, 1.0)
    assert got[2].similarity == 25 / 30 and got[4].n_words == 18
    assert benchmark_overlaps(odd_docs, bench).count() == 0


def test_excerpt_from_the_middle_of_an_item(spark):
    draw = random.Random(12)
    words = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    long, short = words(1000), words(55)
    gaps = [w if i % 10 else "other" for i, w in enumerate(long[301:420])]
    docs = [(1, words(300) + long[200:800] + words(300)), (2, words(60) + short[15:40] + words(60)), (3, words(400) + gaps + words(700)), (4, words(50) + short[20:29] + words(50))]
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(t)) for i, t in rows], f"{key} long, text string")
    got = benchmark_overlaps(frame(docs, "doc_id"), frame([(8, long), (9, short)], "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.n_words, r.similarity) for r in got) == [
        (1, 8, 300, 600, 1.0), (2, 9, 60, 25, 1.0), (3, 8, 401, 118, 107 / 118)
    ]


def test_benchmark_in_many_passes_with_repeated_rows_and_ids(spark, monkeypatch):
    draw = random.Random(15)
    words = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    texts = [words(40) for _ in range(12)]
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(t)) for i, t in rows], f"{key} long, text string")
    bench = frame([(i // 2, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, words(20) + texts[3])], "item_id")  # ids occur twice
    docs = frame([(i, words(i) + t + words(3)) for i, t in enumerate(texts)] + [(5, words(5) + texts[5])], "doc_id")
    want = sorted([(i, i // 2, i, 40) for i in range(12)] + [(3, -1, 0, 43)])  # the last lies over the whole beginning of its document
    for at_once in (decontaminate.SEEDS_AT_ONCE, 100):
        monkeypatch.setattr(decontaminate, "SEEDS_AT_ONCE", at_once)
        got = benchmark_overlaps(docs, bench).collect()
        assert sorted((r.doc_id, -1 if r.item_id is None else r.item_id, r.start_word, r.n_words) for r in got) == want


def test_nearest_equals_brute_force_on_few_lists(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(600, 8)).astype(np.float32)
    x[50:90] = x[50]  # one common vector
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(x)] + [(900, None, ""), (901, [0.0] * 8, ""), (902, [float("nan")] * 8, ""), (903, [None] * 8, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = nearest(vectors, vectors.where("vec_id % 20 = 0"), top=5).orderBy("query_id", "rank").collect()
    wide, hits = x.astype(float), 0
    for q in range(0, 600, 20):
        score = wide @ wide[q]
        score[q] = -np.inf
        own = [r.vec_id for r in got if r.query_id == q]
        hits += len(set(own) & set(np.lexsort((np.arange(600), -score))[:5].tolist()))
        assert len(own) == 5
    assert hits >= 0.9 * 150 and {r.query_id for r in got} == set(range(0, 600, 20))
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_queries_on_a_small_list_get_all_their_neighbours(spark):
    draw = np.random.default_rng(3)
    groups = draw.normal(size=(12, 8))  # each has 107 copies, and most get a list of their own
    vectors = spark.createDataFrame([(i, groups[i % 12].tolist()) for i in range(1284)], "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id < 12"), top=150).groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).collect()
    assert [r.n for r in got] == [150] * 12


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda d: dt.date(2024, 1, 1) + dt.timedelta(d)
    entries = [("bad.example", True, day(10)), ("bad.example", False, day(50)), ("BAD.example", True, day(200)), ("ok.example/ads", True, day(0)), (None, True, day(0))]
    pages = [("http://www.bad.example/x?q=1", 9), ("http://www.bad.example/x", 10), ("https://bad.example:80", 49), ("http://bad.example/", 50),
             ("http://bad.example/", 300), ("http://ok.example/ads/1#top", 5), ("http://ok.example/adsense", 5), ("http://notbad.example/", 20), (None, 20), ("", 20)]
    captures = spark.createDataFrame([(i, u, dt.datetime(2024, 1, 1, 12) + dt.timedelta(d), "x") for i, (u, d) in enumerate(pages)], "page_id long, url string, fetched_at timestamp, target string")
    rows = spark.createDataFrame(entries, "target string, listed boolean, dated date")
    got = {r.page_id: r for r in judge_captures(captures, rows).collect()}
    assert [i for i in range(len(pages)) if got[i].blocked] == [1, 2, 4, 5]
    assert got[5].matched == ["ok.example/ads"] and got[0].matched == []
    assert judge_captures(captures.limit(0), rows).count() == judge_captures(captures, rows.limit(0)).count() - len(pages) == 0


def test_list_entries_match_however_their_slashes_and_ports_are_written(spark):
    day = dt.date(2024, 1, 1)
    entries = [("one.example/en/853/", True, day), ("Two.example/", True, day), ("three.example:8080//a//b", True, day), ("/", True, day)]
    urls = ["http://one.example/en/853/", "http://one.example/en/853?x=1", "http://one.example/en/", "http://www.two.example/z", "http://three.example/a/b/c/", "http://four.example/"]
    captures = spark.createDataFrame([(i, u, dt.datetime(2024, 1, 2)) for i, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    got = judge_captures(captures, spark.createDataFrame(entries, "target string, listed boolean, dated date")).orderBy("page_id").collect()
    assert [r.matched for r in got] == [["one.example/en/853"], ["one.example/en/853"], [], ["two.example"], ["three.example/a/b"], []]


def test_corpus_keeps_one_row_of_each_group_whatever_its_id(spark, tmp_path):
    # Made-up documents: rows that occur twice, ids that occur twice, and rows without an id.
    draw = random.Random(21)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(40))
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(1, a), (1, a), (2, a), (3, b), (None, b), (None, c), (None, d), (None, d), (3, e)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 3), (c, None), (d, None), (e, 3)])
    spark.createDataFrame([(1, d), (2, e)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, kept, str(tmp_path))
    assert sorted((r.text, r.doc_id) for r in clean.collect()) == sorted([(a, 1), (b, 3), (c, None)])


def test_matches_do_not_depend_on_how_captures_are_dealt_out(spark):
    day = dt.date(2024, 1, 1)
    captures = spark.range(3000).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://h"), F.col("id") % 40, F.lit(".example/a/"), F.col("id") % 7).alias("url"),
        F.lit(dt.datetime(2024, 1, 2)).alias("fetched_at"),
    )
    entries = spark.createDataFrame([(f"h{i}.example/a/{i % 7}", True, day) for i in range(0, 40, 3)] + [("h5.example", True, day)], "target string, listed boolean, dated date")
    want = {i: [t for t in [f"h{i % 40}.example"] if i % 40 == 5] + [f"h{i % 40}.example/a/{i % 7}"] * (i % 40 % 3 == 0 and i % 40 % 7 == i % 7) for i in range(3000)}
    for frame in (captures, captures.repartition(7), captures.repartition(5).unionByName(captures.limit(0))):
        assert {r.page_id: r.matched for r in judge_captures(frame, entries).collect()} == want


def test_walk_finds_more_centroids_than_lie_around_its_entries():
    points = np.random.default_rng(2).normal(size=(2048, 8))
    graph = CentroidGraph.fit(points, 2048)
    found, distance = graph.search(points[:5] + 0.01, 341)  # 16 entries have 272 neighbours
    assert found.shape == (5, 341) and (np.diff(distance) >= 0).all()
    for x, own in zip(points[:5] + 0.01, found):
        true = ((graph.centroids - x) ** 2).sum(axis=1).argsort()[:341]
        assert len(set(own)) == 341 and len(set(own) & set(true)) >= 0.95 * 341


def test_nearest_on_many_shelves_and_long_lists(spark, monkeypatch):
    draw = np.random.default_rng(9)
    x = draw.normal(size=(3000, 6)).astype(np.float32)
    x[100:900] = x[100]  # one common vector, whose list is spread over several shelves
    for name, value in (("SMALL", 50), ("SHELF", 600)):
        monkeypatch.setattr(nearest_module, name, value)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = nearest(vectors, vectors.where("vec_id % 20 = 0"), top=10).orderBy("query_id", "rank").collect()
    wide, hits = x.astype(float), 0
    for q in range(0, 3000, 20):
        score = sum(wide[:, k] * wide[q, k] for k in range(6))
        score[q] = -np.inf
        true = np.lexsort((np.arange(3000), -score))[:10].tolist()
        own = [(r.vec_id, r.score) for r in got if r.query_id == q]
        assert len(own) == 10 and all(s == score[i] for i, s in own)
        hits += len({i for i, _ in own} & set(true))
    assert hits >= 0.95 * 1500


def test_finds_of_a_query_do_not_grow_with_the_shelves(spark, monkeypatch):
    x = np.random.default_rng(10).normal(size=(6000, 6))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    search, results, finds = nearest_module._search_shelf, [], []
    for small in (6000, 250):
        found = spark.sparkContext.accumulator(0)

        def counted(size, top, found=found):
            run = search(size, top)

            def count(asked, shelf):
                out = run(asked, shelf)
                found.add(len(out))
                return out

            return count

        monkeypatch.setattr(nearest_module, "SMALL", small)
        monkeypatch.setattr(nearest_module, "_search_shelf", counted)
        results.append(sorted(map(tuple, nearest(vectors, vectors.where("vec_id % 20 = 0"), top=10).collect())))
        finds.append(found.value)
    assert results[0] == results[1] and len(results[0]) == 3000
    assert finds[1] < 6 * finds[0]  # there are over 20 times as many shelves


def test_few_rows_have_to_meet_the_keys(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 9, F.sha2(F.col("id").cast("string"), 256)).alias("name"), "id")
    keys = rows.where("id % 10 = 3 and id > 9").select("name")
    apart, listed = (sorted(r.id for r in part.collect()) for part in sift(rows, keys, "name"))
    assert sorted(apart + listed) == list(range(20_000))
    assert {i for i in range(10, 20_000) if i % 10 == 3} <= set(listed) and len(listed) < 4_000
    apart, listed = sift(rows, keys.limit(0), "name")
    assert apart.count() == 20_000 and listed.count() == 0


def test_corpus_stages_do_not_shuffle_texts_that_stay(spark, tmp_path):
    # Made-up documents: every tenth repeats the one before, and one is a benchmark item.
    draw = random.Random(22)
    texts = [" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(30)) for _ in range(400)]
    texts = [texts[i - 1] if i % 10 == 9 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many rows to drop
    try:
        for stage, left in ((corpus_pipeline.one_of_each, {i for i in range(400) if i % 10 != 9}), (corpus_pipeline.without_benchmarks, set(range(1, 400)))):
            kept = stage(spark, docs, str(tmp_path))
            first = kept._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
            assert "Join LeftAnti" in first and "strategy=broadcast" in first
            assert {r.doc_id for r in kept.collect()} == left
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
