"""The text operators applied to the tables of a data folder.

A folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding) as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (archives, bpe, common, forest, grading, hamming_search, licenses, main_text, ngram_join,
                        outliers, packing, pii)

# Grades of a rated text: 0 for a toxic one, 1 for other poor ones, 2 for good ones.
GRADE = "CASE WHEN toxic = 1 THEN 0 ELSE 1 + quality END"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document, misspelt ones included."""
    return licenses.license_notices(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes in training sequences that mix sources and hold no near copies."""
    documents = ngram_join.copy_groups(table(spark, data_dir, "documents"), "doc_id", "source")
    return packing.pack_documents(documents, size_col="n_chars", group_col="copy_group")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data(table(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, learned from the rated ones."""
    documents = table(spark, data_dir, "documents")
    grader = grading.train_grader(documents, table(spark, data_dir, "labels"), GRADE)
    return grading.grade_texts(documents, grader)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives that hold each payload once, and list the records read back."""
    path = common.new_folder(spark, "archives")
    archives.write_archives(table(spark, data_dir, "pages"), path)
    return archives.read_archives(spark, path)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.page_texts(table(spark, data_dir, "pages"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether rules and its like let it pass."""
    return outliers.judged_texts(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file; without one,
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR is used.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.token_digests(table(spark, data_dir, "documents"), Path(path).read_text(encoding="utf-8"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return hamming_search.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and whether it stands for the group."""
    return forest.near_copies(table(spark, data_dir, "documents"))
