"""Quality rules and robust outliers among text statistics, in DataFrame operations alone.

Texts that break a plain rule are rejected.  The others are compared with texts
of the same language and source: a minimum-covariance-determinant estimate, made
from the most central three quarters of them, says what is usual there, and
texts too far from it (by Mahalanobis distance) are rejected as well.
"""

from __future__ import annotations

from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import numbered, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# The compared statistics, on scales on which usual texts vary evenly.
STATISTICS = {
    "word_length": "ln((word_chars + 1) / (n_words + 1))",
    "symbols": "ln(1 + 20 * n_symbols / (word_chars + 1))",
    "duplicate_lines": "ln(1 + 10 * n_dup_lines / (n_words + 1))",
    "repeated_words": "ln(1 + 10 * n_repeat_words / (n_words + 1))",
}
# The least deviation of each that counts as usual, so that rare small ones reject no text.
LEAST_SPREAD = 0.1
CENTRAL = 0.75
ROUNDS = 3
PRIOR_ROWS = 50
TAIL = 1e-9

KEYS = ("lang", "source")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that stand in a window of eight words found at least twice, the first included."""
    def covered(starts: Column) -> Column:
        """Words in the windows that begin at some sorted places."""
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, none, lambda at, start: F.struct(
            (at.n + start + WINDOW - F.greatest(at.end, start)).alias("n"), (start + WINDOW).alias("end")),
            lambda at: at.n)

    def places(windows: Column) -> Column:
        """Sorted starts of windows that occur twice or more."""
        marked = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("w"), i.alias("i"))))
        return let(marked, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda row, k: F.coalesce(F.get(rows, k - 1).w == row.w, F.lit(False))
                     | F.coalesce(F.get(rows, k + 1).w == row.w, F.lit(False))), lambda row: row.i)))

    windows = let(words, lambda w: F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(places(w))).otherwise(0))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Counts over every whole text: words, their characters, symbols, duplicate lines and repeated words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    both = let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    rows = docs.select(
        F.col(id_col), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), both.alias("words"),
        F.char_length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    return rows.select(id_col, "lang", "source", F.col("words.n").cast("long").alias("n_words"), "word_chars",
                       "n_symbols", "n_dup_lines", F.col("words.repeated").cast("long").alias("n_repeat_words"))


def broken_rule() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def chi_square(chance: float, freedom: int) -> float:
    """The value that a chi-square variable exceeds with a chance (Wilson and Hilferty's approximation)."""
    part = 2 / (9 * freedom)
    return freedom * (1 - part - NormalDist().inv_cdf(chance) * part**0.5) ** 3


def same_group(a: DataFrame, b: DataFrame) -> Column:
    """Equal language and source; missing ones are equal."""
    return a.lang.eqNullSafe(b.lang_) & a.source.eqNullSafe(b.source_)


def estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each language and source.

    Each group also counts ``PRIOR_ROWS`` rows like those of its language, and a
    language as many like the whole, so small groups have a usable estimate.
    """
    p = len(names)
    moments = {f"s{i}": F.col(a) for i, a in enumerate(names)}
    moments |= {f"q{i}_{j}": F.col(names[i]) * F.col(names[j]) for i in range(p) for j in range(i + 1)}
    groups = rows.groupBy(*KEYS).agg(F.count("*").alias("n"), *(F.sum(v).alias(k) for k, v in moments.items()))
    sums = lambda: [F.sum(k).alias(k) for k in ("n", *moments)]
    whole = groups.agg(*sums()).first()
    langs = groups.groupBy("lang").agg(*sums()).select(F.col("lang").alias("lang_"), *(
        ((F.col(k) + PRIOR_ROWS * (whole[k] or 0.0) / max(whole["n"] or 0, 1)) / (F.col("n") + PRIOR_ROWS)).alias(f"l{k}")
        for k in moments))
    groups = groups.join(langs, groups.lang.eqNullSafe(langs.lang_)).select(
        F.col("lang").alias("lang_"), F.col("source").alias("source_"),
        *(((F.col(k) + PRIOR_ROWS * F.col(f"l{k}")) / (F.col("n") + PRIOR_ROWS)).alias(k) for k in moments))
    for i in range(p):
        for j in range(i + 1):
            value = F.col(f"q{i}_{j}") - F.col(f"s{i}") * F.col(f"s{j}")
            for k in range(j):
                value -= F.col(f"c{i}_{k}") * F.col(f"c{j}_{k}")
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + LEAST_SPREAD**2) if i == j else value / F.col(f"c{j}_{j}")
            groups = groups.withColumn(f"c{i}_{j}", value)
    return groups.drop(*(k for k in moments if k[0] == "q"))


def distances(rows: DataFrame, groups: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from the centre of their group."""
    found = rows.join(groups, same_group(rows, groups), "left")
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"s{i}")
        for j in range(i):
            rest -= F.col(f"c{i}_{j}") * F.col(f"y{j}")
        found = found.withColumn(f"y{i}", rest / F.col(f"c{i}_{i}"))
    total = sum((F.col(f"y{i}") ** 2 for i in range(len(names))), F.lit(0.0))
    return found.select(*rows.columns, total.alias("distance"))


def median_distances(rows: DataFrame, names: list[str]) -> DataFrame:
    """Like ``distances``, from the medians, with one spread for every statistic: where the estimate starts."""
    groups = rows.groupBy(*KEYS).agg(*(F.percentile_approx(a, 0.5, 1000).alias(f"m{i}") for i, a in enumerate(names)))
    groups = groups.withColumnsRenamed({"lang": "lang_", "source": "source_"})
    total = sum(((F.col(a) - F.col(f"m{i}")) ** 2 for i, a in enumerate(names)), F.lit(0.0))
    return rows.join(groups, same_group(rows, groups), "left").select(*rows.columns, total.alias("distance"))


def central(rows: DataFrame) -> DataFrame:
    """The rows of each group with the smallest distances: the share ``CENTRAL`` of them, and ties."""
    limits = rows.groupBy(*KEYS).agg(F.percentile_approx("distance", CENTRAL, 1000).alias("most"))
    limits = limits.withColumnsRenamed({"lang": "lang_", "source": "source_"})
    return rows.join(limits, same_group(rows, limits)).where("distance <= most").drop("lang_", "source_", "most")


def judged_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 source_col: str = "source", tail: float = TAIL) -> DataFrame:
    """Judge every text.

    Returns the row id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than 20 words, or
    over 30 % of them repeated), ``distance`` and ``kept``.  A text that breaks
    no rule is rejected if a usual one would be as far from its group's centre
    with a chance under ``tail``.  A missing text has no words and fails.
    Missing languages and sources form groups of their own.
    """
    names = list(STATISTICS)
    counts = stored(text_statistics(docs, id_col, text_col, lang_col, source_col), "statistics")
    rows = counts.withColumn("base_failed", broken_rule()).withColumns(
        {name: F.expr(value) for name, value in STATISTICS.items()})
    usual = rows.where("not base_failed").select(*KEYS, *names)
    measured = median_distances(usual, names)
    for _ in range(ROUNDS):
        groups = stored(estimates(central(measured), names), "usual-texts")
        measured = distances(usual, groups, names)
    limit = chi_square(tail, len(names))
    result = distances(rows, groups, names)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))
    return result.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "distance", kept.alias("kept"))


def usual_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                **options) -> DataFrame:
    """The rows of ``docs`` that ``judged_texts`` keeps.  Each is judged alone, so ids may repeat or be missing."""
    rows = numbered(docs)
    texts = rows.select("row", *[F.col("doc").getField(name).alias(name) for name in (text_col, lang_col, source_col)])
    judged = judged_texts(texts, "row", text_col, lang_col, source_col, **options)
    return rows.join(judged.where("kept").select("row"), "row", "left_semi").select("doc.*")
