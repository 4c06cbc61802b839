"""Spelling variants of words, grouped under their most frequent form.

The words are put in a trie from their first letter on and in another from their
last letter on.  Every node has a number, a hash of the letters that lead to it.
A word cut at some place is a pair of nodes, one of each trie, and so is a word
with one letter left out.  Two words with an equal pair differ by one letter:
replaced if both leave one out, inserted if one does.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.shingles import letter_hashes, mixed, powers

LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES_AS_FREQUENT = 5
LETTERS_AT_ONCE = 1 << 16


def frequent_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                   least_count: int = LEAST_COUNT) -> DataFrame:
    """Each word of the texts with its count ``n``, and a ``number`` that rises in alphabetical order.

    Words are runs of letters up to U+00FF, and A-Z count as a-z.
    """
    runs = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0)))
    words = docs.select(runs.alias("run")).select(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word"))
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    # Numbers rise within a sorted partition and from one to the next.
    return stored(counted.orderBy("word").select(F.monotonically_increasing_id().alias("number"), "word", "n"), "words")


def cut_words(words: DataFrame) -> DataFrame:
    """The node pairs of every word: ``head`` and ``tail``.

    ``skips`` tells whether a letter between them is left out.  ``first`` is false
    where leaving out the letter before gives the same rest.
    """
    names = ["number", "n", "head", "tail", "skips", "first"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_hashes()

        def nodes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            """The node that the letters from each start to each end lead to."""
            ahead, back = powers(1 << max(len(codes), LETTERS_AT_ONCE).bit_length())
            sums = np.append(np.uint64(0), np.cumsum(letters.take(codes) * ahead[:len(codes)]))
            return mixed((sums[ends] - sums[starts]) * back[starts]).view(np.int64)

        for batch in batches:
            words = batch.column("word").to_pylist()
            sizes = np.array(list(map(len, words)), np.int64)
            for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(np.cumsum(sizes) // LETTERS_AT_ONCE)) + 1):
                codes = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), np.uint32)
                places = sizes[part] + 1
                word = np.repeat(np.arange(len(part)), places)
                ends = np.cumsum(sizes[part])[word]
                starts = ends - sizes[part][word]
                cuts = np.arange(len(word)) - word  # every place before, between and after the letters
                heads, tails = nodes(codes, starts, cuts), nodes(codes[::-1], len(codes) - ends, len(codes) - cuts)
                left_out = np.flatnonzero(cuts < ends)
                at = cuts[left_out]
                repeats = (at > starts[left_out]) & (codes[at] == codes[at - 1])
                rows = np.append(left_out, np.arange(len(word)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("number").take(pa.array(part[word[rows]])), batch.column("n").take(pa.array(part[word[rows]])),
                    pa.array(heads[rows]), pa.array(np.append(tails[left_out + 1], tails)),
                    pa.array(np.arange(len(rows)) < len(left_out)), pa.array(np.append(~repeats, np.ones(len(word), bool))),
                ], names=names)

    return words.select("number", "word", "n").mapInArrow(
        cut, "number long, n long, head long, tail long, skips boolean, first boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Every two words that differ by one letter, both ways: ``number``, ``other`` and ``other_n``.

    No more words share a pair of nodes than there are letters, so all of them are brought together.
    """
    word = F.struct("number", "n", "skips", "first")
    groups = cut_words(words).groupBy("head", "tail").agg(F.collect_list(word).alias("words")).where(F.size("words") > 1)
    pairs = groups.select("words", F.explode("words").alias("a")).select("a", F.explode("words").alias("b"))
    replaced = F.col("a.skips") & F.col("b.skips")
    inserted = (F.col("a.skips") != F.col("b.skips")) & F.col("a.first") & F.col("b.first")
    return pairs.where("a.number <> b.number").where(replaced | inserted).select(
        "a.number", F.col("b.number").alias("other"), F.col("b.n").alias("other_n"))


def roots(forms: DataFrame) -> DataFrame:
    """Where the steps from ``number`` to ``form`` end, as ``root``; every round doubles the steps taken."""
    found = stored(forms.select("number", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("number").alias("root"), F.col("root").alias("further"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(further, "root", "left").select("number", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Every frequent word with the word it is likely a variant of.

    Returns ``word``; ``form``, the most frequent word that differs from it by one
    inserted, deleted or replaced letter, if it is at least ``times`` as frequent
    (of equally frequent ones the first in code-point order); ``root``, where
    following the forms ends (the word itself without a form); the counts ``n``
    and ``form_n``; and ``n_near``, how many words differ by one letter.
    Missing and empty texts have no words.
    """
    words = frequent_words(docs, text_col, least_letters, least_count)
    best = F.max(F.struct(F.col("other_n").alias("n"), (-F.col("other")).alias("order")))
    near = near_words(words).groupBy("number").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "number", "left")
    likely = F.col("best.n") >= times * F.col("n")
    found = stored(found.select("number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(likely, -F.col("best.order")).alias("form"),
                                F.when(likely, F.col("best.n")).alias("form_n")), "near-words")
    ends = roots(found.where("form is not null"))
    name = lambda column: words.select(F.col("number").alias(column), F.col("word").alias(f"{column}_word"))
    return (found.join(ends, "number", "left").join(name("form"), "form", "left").join(name("root"), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
                    "n", "n_near", "form_n"))
