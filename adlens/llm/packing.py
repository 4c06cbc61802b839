"""Packing documents into training sequences of a fixed length.

Best fit: a document goes to the fullest sequence that still has room for it and
shares neither its source nor its group of duplicates.  Sequences are packed in
shards of a bounded number of documents, so the work spreads over the cluster
however many documents, or documents of one source, there are.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
SHARD_ROWS = 8192


class Sequences:
    """The sequences of one shard, found by the room they have left.

    A sequence carries a bitmap of the sources and one of the duplicate groups
    it holds.  ``occupied`` has bit r set if a sequence has r left.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.occupied = 0
        self.sources: list[int] = []
        self.groups: list[int] = []

    def fitting(self, size: int, source: int, group: int) -> tuple[int, int]:
        """Room and number of the fullest compatible sequence with ``size`` left, or of a new one."""
        rooms = self.occupied >> size
        room = size
        while rooms:
            step = (rooms & -rooms).bit_length() - 1
            room += step
            for place, sequence in enumerate(held := self.by_room[room]):
                if not (self.sources[sequence] & source or self.groups[sequence] & group):
                    held[place] = held[-1]
                    held.pop()
                    if not held:
                        self.occupied ^= 1 << room
                    return room, sequence
            rooms >>= step + 1
            room += 1
        self.sources.append(0)
        self.groups.append(0)
        return self.capacity, len(self.sources) - 1

    def put(self, size: int, source: int, group: int) -> tuple[int, int]:
        """Place a piece; returns its sequence and where in it the piece starts."""
        room, sequence = self.fitting(size, source, group)
        self.sources[sequence] |= source
        self.groups[sequence] |= group
        self.by_room[room - size].append(sequence)
        self.occupied |= 1 << room - size
        return sequence, self.capacity - room


def bits(keys: Iterable) -> list[int]:
    """A bit for each value that occurs more than once, and none for values that cannot conflict."""
    codes, _ = pd.factorize(pd.Series(keys))
    counts = np.bincount(codes[codes >= 0], minlength=1)
    numbers = np.cumsum(counts > 1) - 1
    return [1 << int(numbers[c]) if c >= 0 and counts[c] > 1 else 0 for c in codes]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   group_col: str | None = None, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS,
                   size_col: str | None = None) -> DataFrame:
    """Assign every document to sequences of ``capacity`` characters.

    Returns ``sequence``, ``start`` (where in the sequence the piece starts),
    the row id, ``piece_start`` (where in the text it starts) and ``length``.
    A longer text fills whole sequences of its own; what is left is packed like
    a short text.  No sequence holds two pieces of different rows with one source or
    one duplicate group (``group_col``; equal texts without one).  A missing
    source or group conflicts with nothing.  A missing or empty text takes a
    place of length 0, so every row is in the result; repeated rows are packed
    separately.  Texts are not shuffled, only their lengths; with ``size_col``, which
    holds them, and ``group_col`` the texts themselves are not needed.
    """
    size = F.coalesce(F.col(size_col) if size_col else F.char_length(text_col), F.lit(0))
    group = F.col(group_col) if group_col else F.when(size > 0, F.xxhash64(text_col))
    rows = docs.select(F.col(id_col).alias("id"), size.alias("size"), F.col(source_col).cast("string").alias("source"),
                       group.alias("group"))
    shards = max(1, -(-docs.count() // shard_rows))
    # A hash of all values spreads rows of one source, and copies of one text, over all shards.
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", "size"), F.lit(shards)))
    kind = rows.schema["id"].dataType.simpleString()

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "id"], ascending=[False, True], kind="stable")
        number = int(shard["shard"].iloc[0])
        sequences, placed, whole = Sequences(capacity), [], 0
        for doc, length, source, group in zip(shard["id"], shard["size"], bits(shard["source"]), bits(shard["group"])):
            at = 0
            while length - at > capacity:
                whole += 1
                placed.append((f"{number}-w{whole}", 0, doc, at, capacity))
                at += capacity
            sequence, start = sequences.put(length - at, source, group)
            placed.append((f"{number}-{sequence}", start, doc, at, length - at))
        return pd.DataFrame(placed, columns=["sequence", "start", id_col, "piece_start", "length"])

    return rows.groupBy("shard").applyInPandas(
        pack, f"sequence string, start long, {id_col} {kind}, piece_start long, length long")


def packed_texts(docs: DataFrame, places: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 name_col: str | None = None) -> DataFrame:
    """The places of ``pack_documents`` with the piece of text that goes there, in ``text``.

    Row ids must be unique and present; ``name_col`` is a column of ``docs`` to return
    in their place, which need not be.  Reading a sequence's pieces by ``start`` gives its text.
    """
    name = name_col or id_col
    texts = docs.select(F.col(id_col), F.col(name).alias("name"), F.coalesce(F.col(text_col), F.lit("")).alias("whole"))
    piece = F.substring("whole", F.col("piece_start").cast("int") + 1, F.col("length").cast("int"))
    columns = [F.col("name").alias(name) if column == id_col else F.col(column) for column in places.columns]
    return places.join(texts, id_col).select(*columns, piece.alias("text"))
