"""The corpus pipeline as a whole.  All texts are made up for this test."""

from __future__ import annotations

import corpus_pipeline


def test_repeated_and_missing_ids(spark, tmp_path):
    text = lambda letter: " ".join(f"{letter}word{i}" for i in range(40))
    rows = [(1, text("a"))] * 3 + [(1, text("b")), (None, text("c")), (None, text("d")), (2, text("e")), (3, text("e"))]
    docs = spark.createDataFrame([(*row, "en", "web") for row in rows], "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.text, r.doc_id) for r in found) == [
        (text("a"), 1), (text("b"), 1), (text("c"), None), (text("d"), None), (text("e"), 2)]
