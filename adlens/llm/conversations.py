"""Repair of conversations whose turns are missing, repeated, blank, cut off or under the wrong role.

A sound conversation is empty, or a system turn that may be missing followed by
pairs of a user's and an assistant's turn.  Edits keep a turn, give it another
role, delete it or insert an empty one.  The cheapest edits are found turn by
turn, one best audit (the string of the edits' initials) for each role that the
repaired turns may end with.  Audits share their beginnings as linked nodes, so a
further edit costs one node, and of equally cheap ones the first in alphabetical
order is found by searching where they part.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3
# What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Where a turn of each kind may follow.
BEFORE = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
KINDS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}
MODULUS, BASE = (1 << 61) - 1, 0x1F3A5C7B9D
SETTLE_TURNS = 256
BLANKS = r"\x20\x09-\x0D"


class Audit:
    """The edits up to one turn: the last of them and the audit before it.

    ``back[k]`` is the audit 2**k edits shorter, and ``digest`` a rolling hash of all initials.
    """

    __slots__ = ("edit", "ends", "cost", "length", "digest", "back")

    def __init__(self, before: Audit | None = None, edit: str = "", ends: int = NOTHING, cost: int = 0):
        self.edit, self.ends, self.back = edit, ends, []
        self.cost = cost + before.cost if before else 0
        self.length = before.length + 1 if before else 0
        self.digest = (before.digest * BASE + ord(edit)) % MODULUS if before else 0
        step = 0
        while before:
            self.back.append(before)
            before = before.back[step] if step < len(before.back) else None
            step += 1

    def shortened(self, length: int) -> Audit:
        found = self
        while found.length > length:
            found = found.back[(found.length - length).bit_length() - 1]
        return found

    def path(self) -> list[Audit]:
        """The audits of every length up to this one, as far as they are still linked."""
        found = [self]
        while found[-1].back:
            found.append(found[-1].back[0])
        return found[::-1]

    def precedes(self, other: Audit) -> bool:
        """Whether this audit comes before the other one in alphabetical order."""
        length = min(self.length, other.length)
        a, b = self.shortened(length), other.shortened(length)
        if a is b:
            return self.length < other.length
        for step in reversed(range(min(len(a.back), len(b.back)))):
            if step < min(len(a.back), len(b.back)) and a.back[step].digest != b.back[step].digest:
                a, b = a.back[step], b.back[step]
        if a.digest == b.digest or a.back[0] is not b.back[0]:  # different edits with one hash
            return [x.edit for x in self.path()] < [x.edit for x in other.path()]
        return a.edit < b.edit


def better(a: Audit | None, b: Audit | None) -> Audit | None:
    """The cheaper of two audits, of equally cheap ones the first in alphabetical order."""
    if a is None or b is None:
        return a or b
    if a.cost != b.cost:
        return a if a.cost < b.cost else b
    return a if a is b or a.precedes(b) else b


class Repair:
    """The cheapest repair of one conversation, read turn by turn.

    ``settled`` gives the edits that every way to go on has in common, so that
    only turns whose edits are still open are held.
    """

    def __init__(self):
        self.certain = Audit()
        self.best: list[Audit | None] = [self.certain, None, None, None]
        self.open: deque = deque()
        self.insert()

    def insert(self) -> None:
        for kind in (USER, ASSISTANT):
            ways = [Audit(self.best[before], INSERT, kind, COST[INSERT]) for before in BEFORE[kind] if self.best[before]]
            self.best[kind] = reduce(better, ways, self.best[kind])

    def read(self, role: str, text: str, usable: bool, cut_off: bool) -> None:
        self.open.append((role, text))
        best = [old and Audit(old, DELETE, old.ends, COST[DELETE]) for old in self.best]
        extra = CUT_OFF_COST if cut_off else 0
        own = KINDS.get(role[:1])
        for kind, edit in ((own, KEEP), (USER, REROLE), (ASSISTANT, REROLE)) if usable else ():
            for before in BEFORE.get(kind, ()):
                if self.best[before]:
                    best[kind] = better(best[kind], Audit(self.best[before], edit, kind, COST[edit] + extra))
        self.best = best
        self.insert()
        # After an assistant's turn all can follow that can follow nothing or a system
        # turn, but for a system turn, which can be deleted.
        for ends, spare in ((NOTHING, COST[DELETE]), (SYSTEM, 0)):
            if self.best[ends] and self.best[ends].cost > self.best[ASSISTANT].cost + spare:
                self.best[ends] = None

    def settled(self, last: bool = False) -> Iterator[tuple[str, str | None, str | None]]:
        """Each edit that is certain by now, with the role and text of the repaired turn, null if deleted."""
        if last:
            common = better(self.best[NOTHING], self.best[ASSISTANT])
        else:
            ways = [way for way in self.best if way]
            least, most = self.certain.length, min(way.length for way in ways)
            while least < most:
                length = (least + most + 1) // 2
                if len({id(way.shortened(length)) for way in ways}) == 1:
                    least = length
                else:
                    most = length - 1
            common = ways[0].shortened(least)
        self.certain = common
        for audit in common.path()[1:]:
            role, text = ("", "") if audit.edit == INSERT else self.open.popleft()
            if audit.edit == DELETE:
                yield audit.edit, None, None
            else:
                yield audit.edit, role if audit.edit == KEEP else ROLES[audit.ends], text
            audit.back = []  # later audits go back to the last certain one


def checked_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn's place and first fault, each conversation's turns in one partition and in order."""
    text, role = (F.coalesce(F.col(name), F.lit("")) for name in (text_col, role_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        role.alias("role"), text.alias("text")).repartition("id")
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")))
    fault = F.when(~F.col("text").rlike(f"[^{BLANKS}]"), "blank").when(F.col("copy") > 1, "duplicate").when(
        ~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated")
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("id", "turn", "role", "text", "copy")
    return ordered.select("id", "turn", "role", "text", "fault")


def _repaired(rows: DataFrame, results: Callable, schema: str) -> DataFrame:
    """Run ``results(id, turns)`` on every conversation; the turns are read one by one."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for conversation, held in groupby(turns, itemgetter(0)):
            for row in results(conversation, held):
                found.append(row)
                if len(found) == 1000:
                    yield as_batch(found)
                    found = []
        yield as_batch(found)

    def as_batch(found: list) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)

    id_kind = rows.schema["id"].dataType.simpleString()
    declared = [field.split() for field in f"id {id_kind}, {schema}".split(", ")]
    arrow = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    names, kinds = [name for name, _ in declared], [arrow[kind] for _, kind in declared]
    return rows.mapInArrow(repair, f"id {id_kind}, {schema}")


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The turns of every repaired conversation: its id, ``place`` from 0, ``role`` and ``text``."""
    def results(conversation, rows) -> Iterator[tuple]:
        place = 0
        for _, role, text in edits(rows):
            if role is not None:
                yield conversation, place, role, text
                place += 1

    checked = checked_turns(turns, id_col, turn_col, role_col, text_col)
    return _repaired(checked, results, "place long, role string, text string").withColumnRenamed("id", id_col)


def edits(rows: Iterator[tuple]) -> Iterator[tuple[str, str | None, str | None]]:
    repair = Repair()
    for i, (_, _, role, text, fault) in enumerate(rows, 1):
        repair.read(role, text, fault not in ("blank", "duplicate"), fault == "truncated")
        if i % SETTLE_TURNS == 0:
            yield from repair.settled()
    yield from repair.settled(last=True)


def audited_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                          text_col: str = "text") -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair.

    Returns its id, ``gaps`` (turn numbers missing between the first and the last),
    the number of ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` turns (without a final ``.``, ``!`` or ``?``), each turn counted
    by its first fault, ``illegal`` (neighbouring turns whose roles may not follow
    each other), ``cost`` and ``audit`` of the repair, and ``repaired_sha256``, the
    digest of the repaired turns written as ``role:text`` lines.

    Blank and duplicate turns are deleted, and truncated ones cost more to keep.
    Turns without a number come first; turns of one number are read by role and
    text.  A missing role or text counts as an empty one, and turns without a
    conversation id as one conversation.  Turns of a conversation are read one
    after the other, and only those with an open repair are held.
    """
    def results(conversation, rows) -> Iterator[tuple]:
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        first = last = before = None
        distinct = illegal = cost = 0
        written, digest, audit = False, sha256(), []

        def watched() -> Iterator[tuple]:
            nonlocal first, last, before, distinct, illegal
            for row in rows:
                _, turn, role, _, fault = row
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and before + role[:1] not in SOUND_PAIRS
                before = role[:1]
                kept_cut_off.append(fault == "truncated")
                yield row

        kept_cut_off: deque = deque()
        for edit, role, text in edits(watched()):
            audit.append(edit)
            cost += COST[edit]
            if edit != INSERT and kept_cut_off.popleft() and edit != DELETE:
                cost += CUT_OFF_COST
            if role is not None:
                digest.update((f"\n{role}:{text}" if written else f"{role}:{text}").encode("utf-8", "replace"))
                written = True
        gaps = 0 if first is None else last - first + 1 - distinct
        yield (conversation, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest())

    checked = checked_turns(turns, id_col, turn_col, role_col, text_col)
    return _repaired(checked, results, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                       "audit string, repaired_sha256 string").withColumnRenamed("id", id_col)
