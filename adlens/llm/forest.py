"""Near copies of texts, found by an LSH forest.

Every text gets a MinHash sketch.  Stretches of the sketch, the forest's trees,
each put the texts in an order of their own, in which near copies come to stand
next to each other.  Texts that share the first values of a tree are candidates.
Where few texts hang together that way, all of them are brought together and
compared.  Where many do, the trees are followed deeper: the order is cut into
short runs of texts with the longest common prefixes, and only texts that no run
joined to the rest are compared with all others.  Links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import stored
from adlens.llm.components import components
from adlens.llm.ngram_join import bands_and_rows
from adlens.llm.shingles import Index, Shingles, Sketch, band_hashes, similar

WORD_CHAR = r"[^\x20\x09-\x0D]"
NGRAM = 5
SIMILARITY = 0.85
RECALL = 0.99999
MOST_HASHES = 160
RUN_TEXTS = 512
ORDERS = 3
ORDER_DEPTH = 16


def shingles_of(n: int) -> Shingles:
    return Shingles(WORD_CHAR, n, ascii_uppercase, ascii_lowercase)


def planted(docs: DataFrame, id_col: str, text_col: str, n: int, trees: int, depth: int) -> DataFrame:
    """Every row with a number of its own, ``row``, its set's size and digest, and its places in the forest.

    ``regions`` holds one number for the first ``depth`` values of each tree, and
    ``orders`` longer stretches of the sketch to sort by.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, sketch = shingles_of(n), Sketch(trees * depth)
        for batch in batches:
            sets = [shingles(text) for text in batch.column("text").to_pylist()]
            values = [sketch(s) if len(s) else None for s in sets]
            tops = [None if v is None else (v >> np.uint64(32)).astype(">u4") for v in values]
            yield pa.RecordBatch.from_arrays([
                *batch.columns,
                pa.array(list(map(len, sets)), pa.int64()),
                pa.array([md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([None if v is None else band_hashes(v, trees) for v in values], pa.list_(pa.int64())),
                pa.array([None if v is None else [np.roll(v, -i * depth)[:ORDER_DEPTH].tobytes() for i in range(ORDERS)]
                          for v in tops], pa.list_(pa.binary())),
            ], names=[*batch.schema.names, "n_shingles", "digest", "regions", "orders"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(plant, f"row long, id {kind}, text string, n_shingles long, digest binary, "
                                  "regions array<long>, orders array<binary>")


def joined(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For every set the number of the first set it hangs together with.

    Neighbours are compared first.  What then is apart from the largest group is
    compared with all sets, so no link is missed and copies cost no pairs.
    """
    root = np.arange(len(sets))
    for i in range(1, len(sets)):
        if similar(sets[i - 1], sets[i], similarity):
            root[i] = root[i - 1]
    apart = np.flatnonzero(root != np.bincount(root).argmax())
    if len(apart) and len(sets) > 2:
        index = Index(sets)
        for i in apart:
            roots = np.unique(root[index.linked(sets[i], similarity)])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    return root


def links_in_runs(texts: DataFrame, n: int, similarity: float) -> DataFrame:
    """Compare the texts of each ``component``, ``tree`` and ``run``: ``a``, and ``b``, a text it hangs together with."""
    keys = ["component", "tree", "run"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, found = shingles_of(n), []
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, run in groupby(rows, itemgetter(0, 1, 2)):
            numbers, sets = zip(*((row, shingles(text)) for *_, row, text in run))
            found += ((numbers[i], numbers[j]) for i, j in enumerate(joined(sets, similarity)) if i != j)
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"])

    return (texts.repartition(*keys).sortWithinPartitions(*keys, "place").select(*keys, "row", "text")
            .mapInPandas(compare, "a long, b long"))


def links_of_rest(crowded: DataFrame, joins: DataFrame, texts: DataFrame, n: int, similarity: float,
                  run_texts: int) -> DataFrame:
    """Links between the texts of each crowded ``component`` that the runs did not join to its largest group.

    They meet all texts of the component, block by block.
    """
    groups = crowded.join(joins, crowded.row == joins.node, "left").select(
        "component", "row", F.coalesce("group", "row").alias("group"))
    sizes = groups.groupBy("component", "group").count()
    largest = sizes.groupBy("component").agg(
        F.max(F.struct("count", "group")).getField("group").alias("largest"), F.sum("count").alias("texts"),
        (F.sum("count") - F.max("count")).alias("rest")).where("rest > 0")
    blocks = lambda count: F.ceil(F.col(count) / run_texts)
    placed = groups.join(largest, "component").withColumns({"ours": blocks("rest"), "theirs": blocks("texts")})
    number = lambda count: F.pmod(F.xxhash64("row"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rest = placed.where(F.col("group") != F.col("largest")).select(
        "component", number("ours").alias("i"), every("theirs").alias("j"), F.lit(0).alias("side"), "group", "row")
    others = placed.select(
        "component", every("ours").alias("i"), number("theirs").alias("j"), F.lit(1).alias("side"), "group", "row")
    keys = ["component", "i", "j"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = shingles_of(n)
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for _, block in groupby(rows, itemgetter(0, 1, 2)):
            held = pd.DataFrame([(side, group, row, shingles(text)) for *_, side, group, row, text in block],
                                columns=["side", "group", "row", "set"])
            left, right = held[held["side"] == 0], held[held["side"] == 1]
            found = []
            if len(left) and len(right):
                index = Index(list(right["set"]))
                for group, row, elements in zip(left["group"], left["row"], left["set"]):
                    linked = right.iloc[index.linked(elements, similarity)]
                    linked = linked[linked["group"] != group].drop_duplicates("group")
                    found += ((row, other) for other in linked["row"])
            yield pd.DataFrame(found, columns=["a", "b"])

    return (rest.union(others).join(texts, "row").repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "side", "group", "row", "text").mapInPandas(compare, "a long, b long"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = NGRAM,
                similarity: float = SIMILARITY, recall: float = RECALL, run_texts: int = RUN_TEXTS) -> DataFrame:
    """Groups of texts that hang together by near copies.

    Two texts are linked if their sets of ``n`` words in a row have at least the
    Jaccard similarity ``similarity``.  Words end at ASCII white space, and A-Z
    count as a-z.  A text of fewer words has one sequence, all of them; texts
    without words, missing ones among them, are linked with nothing.

    Returns for every row its id, ``n_shingles`` (the size of the set),
    ``component_id`` (the smallest id among all texts it hangs together with) and
    ``kept``, true for that row.  Rows are compared by their texts, so ids may
    repeat or be missing; a group without any id has no ``component_id``, and
    ``kept`` is true for all of its rows.

    A pair at the very limit becomes a candidate with the chance ``recall``, more
    similar ones more surely.  A task holds ``run_texts`` texts, or two such
    blocks, however many copies a text has.
    """
    trees, depth = bands_and_rows(similarity, recall, MOST_HASHES)
    forest = stored(planted(docs, id_col, text_col, n, trees, depth), "forest")
    # Texts with one set are compared once.
    sets = stored(forest.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("row"), F.first("regions").alias("regions"), F.first("orders").alias("orders")), "sets")
    places = sets.select("row", F.explode("regions").alias("region"))
    firsts = places.groupBy("region").agg(F.min("row").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    hanging = components(places.join(firsts, "region").select(F.col("row").alias("a"), F.col("first").alias("b")))
    counts = hanging.groupBy("component").agg((F.count("*") > run_texts).alias("crowded"))
    hanging = stored(hanging.withColumnRenamed("node", "row").join(counts, "component").join(
        sets.select("row", "orders"), "row"), "candidates")
    few = hanging.where("not crowded").select(
        "component", F.lit(0).alias("tree"), F.lit(0).cast("long").alias("run"), F.col("orders")[0].alias("place"), "row")
    texts = forest.select("row", "text")
    crowded = hanging.where("crowded")
    links = links_in_runs(few.join(texts, "row"), n, similarity)
    if not crowded.isEmpty():
        ordered = crowded.select("component", F.posexplode("orders").alias("tree", "place"), "row")
        order = ["component", "tree", "place", "row"]
        ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)
        # Numbers rise within a partition, so a run is a stretch of the order.
        run = F.floor(F.monotonically_increasing_id() / run_texts)
        runs = stored(ordered.select("component", "tree", run.alias("run"), "place", "row"), "runs")
        near = stored(links_in_runs(runs.join(texts, "row"), n, similarity), "links")
        joins = components(near).withColumnRenamed("component", "group")
        links = links.union(near).union(
            links_of_rest(crowded.select("component", "row"), joins, texts, n, similarity, run_texts))
    groups = components(stored(links, "links"))
    members = sets.select("digest", "row").join(groups, sets.row == groups.node, "left").select(
        "digest", F.coalesce("component", "row").alias("group"))
    rows = forest.select("id", "n_shingles", "row", "digest").join(members, "digest", "left").select(
        "id", "n_shingles", F.when(F.col("digest").isNull(), F.struct(F.lit(1).alias("alone"), F.col("row").alias("key")))
        .otherwise(F.struct(F.lit(0).alias("alone"), F.col("group").alias("key"))).alias("group"))
    least = rows.groupBy("group").agg(F.min("id").alias("component_id"))
    return rows.join(least, "group").select(
        F.col("id").alias(id_col), "n_shingles", "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
