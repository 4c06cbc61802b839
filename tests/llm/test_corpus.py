"""Operators that compare texts, pages or vectors with each other, against brute force.

All texts, ratings and vectors are made up for these tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from adlens.llm import archives, components, grading, hamming_search, ngram_join, outliers, packing, queries


def closed(nodes, links) -> dict:
    """The smallest node of every node's component."""
    root = {}
    for node in sorted(nodes):
        todo = [node] if node not in root else []
        while todo:
            if (x := todo.pop()) not in root:
                root[x] = node
                todo += links[x]
    return root


def test_components_of_a_random_graph_and_a_chain(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1200)]
    links = defaultdict(set)
    for a, b in edges:
        if a != b:
            links[a].add(b)
            links[b].add(a)
    found = components.components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == closed(links, links)


def test_near_duplicates_lose_no_link(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        text = draw.choices(words, k=draw.choice((3, 60, 120)))
        for _ in range(draw.choice((1, 2, 12))):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    docs = list(enumerate(texts))
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} for i, t in docs if (w := t.split())}
    links = {i: {j for j, b in sets.items() if j != i and len(a & b) >= 0.8 * len(a | b)} for i, a in sets.items()}
    want = {i: (root, len(links[i])) for i, root in closed(sets, links).items()}
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    for block_rows in (4096, 4):  # whole groups, and groups cut into many blocks
        found = ngram_join.near_duplicates(rows, block_rows=block_rows)
        assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == want
    kept = {r.doc_id for r in ngram_join.without_near_duplicates(rows).collect()}
    assert kept == {root for root, _ in want.values()}


def test_nearest_vectors_are_nearly_all_found(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 32)) + 2 * rng.normal(size=(10, 32))[rng.integers(10, size=3000)]
    points[5] = points[300]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in hamming_search.nearest_vectors(table, F.col("vec_id") % 100 == 0, slice_rows=700).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert abs(r.score - np.linalg.norm(points[r.query_id] - points[r.vec_id])) < 1e-9
    hits = 0
    for query in range(0, 3000, 100):
        apart = ((points - points[query]) ** 2).sum(axis=1)
        apart[query] = np.inf
        assert len(found[query]) == 10
        hits += len(set(found[query]) & set(np.argsort(apart, kind="stable")[:10].tolist()))
    assert found[300][0] == 5
    assert hits >= 0.95 * 300


def test_packing_keeps_its_constraints(spark):
    draw = random.Random(4)
    texts = ["x" * draw.randrange(1, 1500) for _ in range(600)]
    rows = [(i, text, draw.choice(("hot", "hot", f"s{i % 40}", None))) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = packing.pack_documents(docs, capacity=1000, shard_rows=200)
    found = defaultdict(list)
    for r in packing.packed_texts(docs, places).collect():
        assert r.text == texts[r.doc_id][r.piece_start:r.piece_start + r.length]
        found[r.sequence].append(r)
    for held in found.values():
        held.sort(key=lambda r: r.start)
        assert all(a.start + a.length == b.start for a, b in zip(held, held[1:]))
        assert held[0].start == 0 and held[-1].start + held[-1].length <= 1000
        sources = [rows[r.doc_id][2] for r in held if rows[r.doc_id][2]]
        assert len(set(sources)) == len(sources)
        whole = [texts[r.doc_id] for r in held]
        assert len(set(whole)) == len(whole)
    assert sum(r.length for held in found.values() for r in held) == sum(map(len, texts))


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words[:-1], f"end{i}"]) for i in range(6)] + ["?!", "?!", None, ""]
    # Ids repeat and are missing; every text has a source of its own.
    rows = [((7, 7, None)[i % 3], text, f"s{i}") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.withColumn("n_chars", F.lit("x")).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.packed_sequences(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for size, copies in ((len(texts[0]), 6), (2, 2)):
        assert len({r.sequence for r in found if r.length == size}) == copies


def test_best_fit_takes_the_tightest_compatible_sequence():
    sequences = packing.Sequences(10)
    assert sequences.put(7, 1, 0) == (0, 0)  # 3 left
    assert sequences.put(6, 2, 0) == (1, 0)  # 4 left
    assert sequences.put(3, 1, 0) == (1, 6)  # the first is tighter but holds this source
    assert sequences.put(3, 4, 0) == (0, 7)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>\r\n\r\nWARC/1.1\r\n\r\né" * 20
    pages = {1: long, 2: "short", 3: long, 4: "short", 5: None, 6: long + "\r\n\r\n", 7: "\r\n\r\n", 8: long}
    table = spark.createDataFrame([(i, f"http://a.b/{i}", html) for i, html in pages.items()], "page_id long, url string, html string")
    archives.write_archives(table.repartition(3), str(tmp_path / "w"))
    found = {r.page_id: tuple(r)[1:] for r in archives.read_archives(spark, str(tmp_path / "w")).collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        again = i in (3, 8)
        assert found[i] == (len(data), sha256(data).hexdigest(), "revisit" if again else "response", 1 if again else None)


def test_grades_of_held_out_texts(spark):
    draw = random.Random(5)
    common = [f"w{i}" for i in range(200)]
    marks = (["vile", "awful", "nasty"], ["spam", "click", "cheap"], ["therefore", "evidence", "study"])
    rows = [(i, " ".join(draw.choices(common, k=40) + draw.choices(marks[i % 3], k=2))) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = docs.where("doc_id < 600").selectExpr("doc_id", "doc_id % 3 as rating")
    grader = grading.train_grader(docs, ratings, "rating")
    held_out = grading.grade_texts(docs.where("doc_id >= 600"), grader).collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in held_out]) > 0.9
    assert np.mean([r.selected == (r.doc_id % 3 == 2) for r in held_out]) > 0.95
    assert all(r.tails[0] >= r.tails[1] for r in held_out)
    kept = grading.select_texts(docs.where("doc_id >= 600"), grader)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in held_out if r.selected}


def statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_statistics_and_outliers(spark):
    draw = random.Random(6)
    parts = ["a", "bc", "#", "$x", "a b c d e f g h", "\n", "\n\n", "\t", "\x0b", "\x1c", " ", "é|", "a\nb"]
    texts = [" ".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(300)]
    usual = [" ".join(draw.choices([f"word{i}" for i in range(500)], k=100)) for _ in range(300)]
    strange = [" ".join(w + "###$$$%%%" for w in text.split()) for text in usual[:5]]
    rows = [(i, text, "x", "odd") for i, text in enumerate(texts)]
    rows += [(1000 + i, text, "en", "web") for i, text in enumerate(usual)] + [(2000 + i, t, "en", "web") for i, t in enumerate(strange)]
    found = outliers.judged_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    judged = {r.doc_id: r for r in found.collect()}
    for i, text, *_ in rows:
        n, *_, repeated = want = statistics(text)
        assert tuple(judged[i])[1:6] == want, text
        assert judged[i].base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert not (judged[i].base_failed and judged[i].kept)
    assert all(judged[1000 + i].kept for i in range(300))
    assert not any(judged[2000 + i].kept for i in range(5))


def test_ratings_of_one_grade_select_everything(spark):
    docs = spark.createDataFrame([(1, "good words"), (2, None)], "doc_id long, text string")
    grader = grading.train_grader(docs, docs.selectExpr("doc_id", "0 as rating"), "rating")
    assert [r.selected for r in grading.grade_texts(docs, grader).collect()] == [True, True]
    assert grading.select_texts(docs, grader).count() == 2


def test_usual_texts_are_judged_one_by_one(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good), (1, "short"), (None, good), (None, "short"), (2, None)]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], "doc_id long, text string, lang string, source string")
    assert [(r.doc_id, r.text) for r in outliers.usual_texts(docs).orderBy("doc_id").collect()] == [(None, good), (1, good)]
