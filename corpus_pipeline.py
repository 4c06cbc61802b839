"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept.  The stages are written
to the session's shared folder one by one, so a lost executor costs no earlier
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm import common, grading, ngram_join, outliers, packing, pii, queries


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the rated ones, grades as good."""
    ratings = queries.table(spark, sf_dir, "labels")
    return grading.select_texts(docs, grading.train_grader(docs, ratings, queries.GRADE))


def usual_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule and are no outliers in their language and source."""
    return outliers.usual_texts(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return pii.mask_personal_data(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of text with their places in training sequences."""
    # Document ids may repeat or be missing, so numbers of the rows lead from places to texts.
    rows = common.numbered(docs).select("row", "doc.doc_id", "doc.text", "doc.source")
    return packing.packed_texts(rows, packing.pack_documents(rows, "row"), "row", name_col="doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", usual_documents),
    ("near duplicates", distinct_documents),
    ("personal data", masked_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
