"""Every operator gives a defined result for missing values, empty and long texts, repeats and clashing columns."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlens.llm import (archives, bpe, conversations, forest, grading, hamming_search, licenses, main_text, ngram_join,
                        outliers, packing, pii, spelling)

LONG = " ".join(f"word{i % 5000}" for i in range(60_000))
# Made up for these tests.
ROWS = [(1, None, "en", "a"), (2, "", "en", "a"), (3, "one two", None, None), (3, "one two", None, None),
        (4, LONG, "en", "a"), (5, LONG, None, "b"), (None, "no id here", "en", "a"), (6, " \n\t ", "de", None),
        (7, "\x00 odd   \U0001F600 é", "en", "b")]
# Names that operators use for columns of their own.
CLASHING = ("id", "size", "shard", "group", "bands", "grams", "component", "block", "copies", "score", "kept",
            "n_words", "spans", "labels", "distance", "selected", "sequence", "start", "length", "refers_to", "first")
VOCABULARY = json.dumps({
    "version": "1.0", "added_tokens": [],
    "model": {"type": "BPE", "vocab": {letter: byte for byte, letter in bpe.byte_letters().items()}, "merges": []}})


@pytest.fixture(scope="module", params=["odd rows", "no rows"])
def docs(spark, request):
    rows = ROWS if request.param == "odd rows" else []
    found = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return found.withColumns({name: F.lit("x") for name in CLASHING})


SCANS = {
    "licenses": licenses.license_notices,
    "personal data": pii.personal_data,
    "tokens": lambda docs: bpe.token_digests(docs, VOCABULARY),
    "ungraded": lambda docs: grading.grade_texts(docs, None),
    "graded": lambda docs: grading.grade_texts(docs, grading.fit(
        [grading.features("good"), grading.features("bad")], grading.np.array([1, 0]), steps=5)),
    "quality": outliers.judged_texts,
    "near duplicates": ngram_join.near_duplicates,
    "near copies": forest.near_copies,
    "main text": lambda docs: main_text.page_texts(docs, "doc_id", "source", "text"),
}


@pytest.mark.parametrize("name", SCANS)
def test_one_result_for_every_row(docs, name):
    found = SCANS[name](docs)
    assert len(set(found.columns)) == len(found.columns)
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))
    assert ids(found) == ids(docs)


FILTERS = {
    "masking": pii.mask_personal_data,
    "selection": lambda docs: grading.select_texts(docs, None),
    "usual texts": outliers.usual_texts,
    "one of each group": ngram_join.without_near_duplicates,
}


@pytest.mark.parametrize("name", FILTERS)
def test_columns_stay(docs, name):
    found = FILTERS[name](docs)
    assert found.columns == docs.columns
    assert found.count() <= docs.count()


def test_spelling_of_odd_rows(spark, docs):
    found = {r.word: (r.n, r.form, r.root) for r in spelling.spelling_variants(docs).collect()}
    if not docs.isEmpty():
        assert "word" not in found
    long = spark.createDataFrame([("a" * 30_000 + " " + "a" * 30_001,)] * 5, "text string")
    assert {(len(r.word), r.n_near) for r in spelling.spelling_variants(long).collect()} == {(30_000, 1), (30_001, 1)}


def test_conversations_of_odd_rows(docs):
    turns = docs.withColumns({"conv_id": F.col("doc_id"), "turn": F.col("doc_id"), "role": F.col("source")})
    found = {r.conv_id: r for r in conversations.audited_conversations(turns).collect()}
    assert set(found) == {r.doc_id for r in docs.collect()}
    if found:
        assert (found[1].blank, found[1].audit, found[3].duplicate, found[3].audit) == (1, "D", 1, "DD")
    assert conversations.repaired_turns(turns).columns == ["conv_id", "place", "role", "text"]


def test_packing_places_every_character(docs):
    total = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    places = packing.pack_documents(docs)
    assert places.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0] == total
    assert places.where("piece_start = 0").count() == docs.count()


def test_archives_of_odd_pages(spark, docs, tmp_path):
    pages = docs.withColumnsRenamed({"doc_id": "page_id"})
    archives.write_archives(pages, str(tmp_path / "w"), url_col="source", html_col="text")
    records = archives.read_archives(spark, str(tmp_path / "w")).collect()
    assert Counter(r.page_id for r in records) == Counter(r.page_id for r in pages.collect())
    found = {r.page_id: r for r in records}
    if found:
        assert (found[5].record_type, found[5].refers_to, found[5].payload_bytes) == ("revisit", 4, len(LONG))
        assert found[1].payload_bytes == found[2].payload_bytes == 0


def test_archives_keep_every_payload_of_a_repeated_page_id(spark, tmp_path):
    a, b = "a" * 200, "b" * 300
    pages = spark.createDataFrame([(1, a, "u"), (2, a, "u"), (2, b, "u"), (None, a, "u"), (None, b, "u")],
                                  "page_id long, html string, url string")
    archives.write_archives(pages, str(tmp_path / "w"))
    found = archives.read_archives(spark, str(tmp_path / "w")).collect()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (1, 200, "response", None), (2, 200, "revisit", 1), (2, 300, "response", None),
        (None, 200, "revisit", 1), (None, 300, "revisit", 2)}


def test_vectors_without_a_direction_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (100, None), (200, [0.0, 0.0]), (300, [nan, 1.0]), (400, [inf, 1.0]), (500, [None, 1.0]),
            (1, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (None, [1.0, 1.0]), (3, []), (4, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))
    for table, want in ((vectors, [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]), (vectors.limit(0), []), (vectors.where("vec_id = 0"), [])):
        found = hamming_search.nearest_vectors(table, F.col("vec_id") % 100 == 0)
        assert sorted(map(tuple, found.collect())) == want
