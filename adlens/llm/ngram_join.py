"""Near-duplicate texts: a join on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; texts that agree in a band are candidates.
Candidates that hang together are brought together once, and there the full
n-gram sets of all of them are compared.  Links are counted where they are found, so a
large group of copies never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import id_and_text, numbered, stored
from adlens.llm.components import components
from adlens.llm.shingles import Index, Shingles, Sketch, band_hashes

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9999
MOST_HASHES = 200
BLOCK_ROWS = 4096


def bands_and_rows(similarity: float, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """How many bands of how many rows find a pair of some similarity with the chance ``recall``.

    The longest bands within ``most_hashes`` let the fewest other pairs through.
    """
    found = 1, 1
    for rows in range(1, most_hashes + 1):
        bands = ceil(log(1 - recall) / log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows > most_hashes:
            break
        found = bands, rows
    return found


class Ngrams(Shingles):
    """Hashes the n-grams of texts, in lower case."""

    def __init__(self, n: int = NGRAM):
        super().__init__(r"\w", n)

    def __call__(self, text: str) -> np.ndarray:
        return super().__call__(text.lower())


def signatures(docs: DataFrame, id_col: str, text_col: str, n: int, bands: int, rows: int) -> DataFrame:
    """``id``, ``grams`` (a digest of the n-gram set, null if empty) and ``bands`` of every text."""
    texts = id_and_text(docs, id_col, text_col)
    kind = texts.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams, sketch = Ngrams(n), Sketch(bands * rows)
        for batch in batches:
            sets = list(map(ngrams, batch[text_col]))
            yield pd.DataFrame({"id": batch[id_col],
                                "grams": [md5(s.tobytes()).digest() if len(s) else None for s in sets],
                                "bands": [band_hashes(sketch(s), bands) if len(s) else None for s in sets]})

    return texts.mapInPandas(sign, f"id {kind}, grams binary, bands array<long>")


def linked_rows(left: pd.DataFrame, right: pd.DataFrame | None, similarity: float) -> pd.DataFrame:
    """Links within one block of texts, or between two: ``id``, ``links`` and ``root``.

    ``links`` counts the rows that the text is linked with; texts that hang
    together in these blocks have one ``root``, the smallest of their ids.
    """
    rows = left if right is None else pd.concat([left, right], ignore_index=True)
    shift = 0 if right is None else len(left)
    block = Index(list(rows["sets"][shift:]))
    copies, links, root = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
    for i, grams in enumerate(left["sets"]):
        others = block.linked(grams, similarity) + shift
        others = others[others != i]
        if len(others):
            links[i] += copies[others].sum()
            if shift:
                links[others] += copies[i]
            roots = np.unique(root[np.append(others, i)])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    smallest = rows["id"].groupby(root).transform("min")
    return pd.DataFrame({"id": rows["id"], "links": links, "root": smallest})


def compared(candidates: DataFrame, n: int, similarity: float) -> DataFrame:
    """Compare the texts of each ``component`` and pair of blocks (``i``, ``j``): see ``linked_rows``.

    The rows come sorted, so a task holds the n-gram sets of two blocks at most.
    """
    kind = candidates.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams, found, rows, at, seen = Ngrams(n), [], [], None, set()

        def finish() -> pd.DataFrame:
            held = pd.DataFrame(rows, columns=["block", "id", "copies", "sets"])
            left = held["block"] == at[1]
            if at[1] == at[2]:
                return linked_rows(held, None, similarity)
            if left.all() or not left.any():
                return held.assign(links=0, root=held["id"])[["id", "links", "root"]]
            return linked_rows(held[left].reset_index(drop=True), held[~left].reset_index(drop=True), similarity)

        for batch in batches:
            for component, i, j, *row, text in batch.itertuples(index=False, name=None):
                if (component, i, j) != at:
                    if rows:
                        found.append(finish())
                    rows, at, seen = [], (component, i, j), set()
                if row[1] not in seen:  # repeated rows count as copies already
                    seen.add(row[1])
                    rows.append((*row, ngrams(text)))
            if found:
                yield pd.concat(found)
                found = []
        if rows:
            yield finish()

    keys = ["component", "i", "j"]
    rows = candidates.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "block", "id", "copies", "text")
    return rows.mapInPandas(compare, f"id {kind}, links long, root {kind}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = NGRAM,
                    similarity: float = SIMILARITY, recall: float = RECALL, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Texts whose sets of word n-grams have at least a Jaccard similarity.

    Returns for every row its id, ``class_id`` (the smallest id among all texts
    that hang together by such links) and ``n_links``, the number of rows linked
    with it directly.  Words are compared in lower case, without punctuation; a
    text of fewer words than ``n`` has one n-gram.  Texts without words, missing
    ones among them, are linked with nothing.  A pair at the very limit is found
    with the chance ``recall``, more similar ones more surely.  Repeated rows are
    copies of each other.
    """
    signed = stored(signatures(docs, id_col, text_col, n, *bands_and_rows(similarity, recall)), "signatures")
    # Texts with one set are compared once.
    groups = signed.where("grams is not null").groupBy("grams").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    groups = stored(groups, "texts")
    banded = groups.select("first", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("first").alias("lead"), F.count("*").alias("n")).where("n > 1")
    hanging = components(banded.join(leads, "band").select(F.col("first").alias("a"), F.col("lead").alias("b")))
    # A large component is compared block by block; each text meets every block once.
    blocks = hanging.groupBy("component").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    placed = hanging.join(blocks, "component").select("component", F.col("node").alias("id"), "blocks",
                                                      F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    placed = placed.join(groups.select(F.col("first").alias("id"), "copies"), "id")
    texts = id_and_text(docs, id_col, text_col).toDF("id", "text")
    pairs = texts.join(placed, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    found = stored(compared(pairs, n, similarity), "links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).where("links > 0")
    linked = linked.join(roots, linked.id == roots.node, "left").select(F.col("id").alias("first"), "links", "component")
    classes = groups.select("grams", "first", "copies").join(linked, "first", "left")
    return signed.select("id", "grams").join(classes, "grams", "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "first", "id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))


def copy_groups(docs: DataFrame, *kept: str, text_col: str = "text", **options) -> DataFrame:
    """For every row its columns ``kept``, ``n_chars``, the length of the text, and ``copy_group``.

    That is a number which all near duplicates of a text share, and equal texts
    without words too; an empty or missing text has none.  Rows are told apart
    by numbers of their own, so row ids may repeat or be missing.
    """
    rows = numbered(docs.select(F.struct(*kept).alias("kept"), F.col(text_col).alias("text")))
    text = F.col("doc.text")
    found = near_duplicates(rows.select("row", text.alias("text")), "row", "text", **options)
    # Texts are measured before the join, so that it does not shuffle them.
    sizes = rows.select("row", "doc.kept", F.char_length(text).alias("n_chars"), F.xxhash64(text).alias("equal"))
    group = F.when(F.col("n_chars") > 0, F.when(F.col("n_links") > 0, F.col("class_id")).otherwise(F.col("equal")))
    return stored(sizes.join(found, "row").select("kept.*", "n_chars", group.alias("copy_group")), "copy-groups")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of each class of near duplicates: the one with the smallest id.

    Of repeated rows one stays, also if their text has no words.  Row ids may
    repeat or be missing.
    """
    rows = numbered(docs)
    name, text = F.col("doc").getField(id_col), F.col("doc").getField(text_col)
    found = near_duplicates(rows.select("row", text.alias("text")), "row", "text", **options)
    marked = rows.select("row", name.alias("id"), F.xxhash64(text).alias("equal")).join(found, "row")
    alone = F.col("n_links") == 0
    kept = marked.groupBy(F.when(~alone, F.col("class_id")), F.when(alone, F.col("id")), F.when(alone, F.col("equal"))).agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row")).getField("row").alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")
