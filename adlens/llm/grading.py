"""Grades of texts, learned from ratings on an ordered scale.

One weight for every hashed text feature gives a text's score; ordered thresholds
on that score divide the grades (a cumulative-link model).  The model is fitted
here on a bounded sample of rated texts and applied to every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import id_and_text, scan_texts

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000
STEPS = 120
PENALTY = 2e-4


def features(text: str) -> np.ndarray:
    """Buckets of the distinct tokens of a text, of how often tokens repeat and of direct repeats."""
    tokens = TOKEN.findall(text.lower())
    distinct = set(tokens)
    repeated = 10 - 10 * len(distinct) // max(len(tokens), 1)
    names = {*distinct, f"\0repeated {repeated}"}
    if any(a == b for a, b in zip(tokens, tokens[1:])):
        names.add("\0again")
    return np.fromiter({crc32(name.encode("utf-8", "replace")) % BUCKETS for name in names}, np.int32)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class Grader:
    """Weights by bucket and the thresholds between grades; grade k lies between thresholds k-1 and k."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str) -> np.ndarray:
        """The probability of at least grade 1, 2, ..."""
        return logistic(self.weights[features(text)].sum(dtype=float) - self.thresholds)

    def __call__(self, text: str) -> tuple[float, list[float]]:
        tails = self.tails(text)
        return float(tails.sum()), tails.tolist()


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> Grader:
    """The most likely weights and thresholds, with a penalty on large weights."""
    top = int(grades.max())
    flat = np.concatenate(rows)
    sizes = np.array([len(row) for row in rows])
    starts, owner, each = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(rows)), sizes), np.arange(len(rows))
    values = np.concatenate([np.zeros(BUCKETS), np.arange(top) - top / 2])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, thresholds = values[:BUCKETS], values[BUCKETS:]
        below = logistic(thresholds - np.add.reduceat(weights[flat], starts)[:, None])
        below = np.column_stack([np.zeros(len(rows)), below, np.ones(len(rows))])
        chance = np.maximum(below[each, grades + 1] - below[each, grades], 1e-9)
        slope = below * (1 - below)
        upper, lower = slope[each, grades + 1] / chance, slope[each, grades] / chance
        by_threshold = [(lower[grades == k + 1].sum() - upper[grades == k].sum()) / len(rows) for k in range(top)]
        by_weight = np.bincount(flat, (upper - lower)[owner], BUCKETS) / len(rows) + penalty * weights
        slope = np.concatenate([by_weight, by_threshold])
        # Adam: steps of a size of its own for every weight.
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        values[BUCKETS:].sort()
    return Grader(values[:BUCKETS].astype(np.float32), values[BUCKETS:].copy())


def train_grader(docs: DataFrame, ratings: DataFrame, grade: str, id_col: str = "doc_id", text_col: str = "text",
                 sample_rows: int = SAMPLE_ROWS) -> Grader | None:
    """Fit a grader on at most ``sample_rows`` rated texts, drawn by a hash of their ids.

    ``grade`` is a SQL expression over the columns of ``ratings``, a whole number from 0 on;
    rows without a grade or an id are left out.  Returns None if no text is
    rated.  Only the feature buckets of the sample reach Spark's driver.
    """
    rated = ratings.select(F.col(id_col), F.expr(grade).cast("int").alias("grade")).dropna()
    rated = rated.orderBy(F.xxhash64(id_col), id_col, "grade").limit(sample_rows)
    texts = id_and_text(docs, id_col, text_col).join(F.broadcast(rated), id_col)

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch[id_col], "grade": batch["grade"],
                                "buckets": [features(text).tobytes() for text in batch[text_col]]})

    kind = texts.schema[id_col].dataType.simpleString()
    sample = texts.mapInPandas(buckets, f"id {kind}, grade int, buckets binary").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["id", "grade"])
    return fit([np.frombuffer(row, np.int32) for row in sample["buckets"]], sample["grade"].to_numpy())


def grade_texts(docs: DataFrame, grader: Grader | None, id_col: str = "doc_id", text_col: str = "text",
                least: float = 0.5) -> DataFrame:
    """Grade every text.

    Returns the row id, ``expected_grade``, ``tails`` (the probability of at
    least grade 1, 2, ...) and ``selected``: whether the top grade has at least
    the probability ``least``.  A missing text is graded as an empty one.
    Without a grader nothing is known: all texts are selected, ungraded.
    """
    if grader is None:
        return docs.select(id_col, F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("array<double>").alias("tails"), F.lit(True).alias("selected"))
    graded = scan_texts(docs, id_col, text_col, grader, "expected_grade double, tails array<double>")
    return graded.withColumn("selected", F.coalesce(F.try_element_at("tails", F.lit(-1)) >= least, F.lit(True)))


def select_texts(docs: DataFrame, grader: Grader | None, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has the top grade with at least the probability ``least``."""
    if grader is None or not len(grader.thresholds):
        return docs

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda text: bool(grader.tails(text)[-1] >= least)).astype(bool)

    return docs.where(good(F.col(text_col)))
