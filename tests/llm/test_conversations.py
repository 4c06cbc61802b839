"""Repairs against a plain search for the cheapest one.  All conversations are made up for this test."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from adlens.llm import conversations

MAY_FOLLOW = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}


def with_insertions(best: dict) -> dict:
    for last in "uaua":
        for before in MAY_FOLLOW[last]:
            if before in best:
                cost, audit, turns = best[before]
                way = cost + 3, audit + "I", [*turns, ({"u": "user", "a": "assistant"}[last], "")]
                best[last] = min(best.get(last, way), way, key=lambda w: w[:2])
    return best


def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """Cost, audit and turns of the best repair, with whole strings for every role to end with."""
    best, seen = with_insertions({"": (0, "", [])}), set()
    for role, text in turns:
        new = {last: (cost + 4, audit + "D", kept) for last, (cost, audit, kept) in best.items()}
        if text.strip() and (role, text) not in seen:
            extra = 0 if text.strip()[-1] in ".!?" else 3
            for last, edit, name, cost in ((role[:1], "K", role, 0), ("u", "R", "user", 3), ("a", "R", "assistant", 3)):
                for before in MAY_FOLLOW.get(last, ()):
                    if before in best:
                        way = best[before][0] + cost + extra, best[before][1] + edit, [*best[before][2], (name, text)]
                        new[last] = min(new.get(last, way), way, key=lambda w: w[:2])
        seen.add((role, text))
        best = with_insertions(new)
    return min((best[last] for last in ("", "a") if last in best), key=lambda w: w[:2])


@pytest.mark.parametrize("settle_turns", [256, 3])
def test_the_cheapest_repair_is_found(spark, monkeypatch, settle_turns):
    monkeypatch.setattr(conversations, "SETTLE_TURNS", settle_turns)
    draw = random.Random(9)
    want = {}
    for i in range(120):
        roles = draw.choice((["user", "assistant"], ["user", "assistant", "system", ""], ["tool"]))
        want[i] = [(draw.choice(roles), draw.choice(("", " \n", "Hello", "Yes.", f"No {k}", f"Well {k}!\t")))
                   for k in range(draw.choice((1, 4, 9, 60)))]
    for i, turns in want.items():  # turns as the operator reads them, without Spark
        rows, seen = [], set()
        for k, (role, text) in enumerate(turns):
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else None if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
            rows.append((i, k, role, text, fault))
        found = list(conversations.edits(iter(rows)))
        _, audit, repaired = cheapest(turns)
        assert "".join(edit for edit, _, _ in found) == audit
        assert [(role, text) for _, role, text in found if role is not None] == repaired
    if settle_turns == 256:
        table = spark.createDataFrame([(i, k, *turn) for i, turns in want.items() for k, turn in enumerate(turns)],
                                      "conv_id long, turn long, role string, text string")
        for r in conversations.audited_conversations(table.repartition(5)).collect():
            cost, audit, repaired = cheapest(want[r.conv_id])
            lines = "\n".join(f"{role}:{text}" for role, text in repaired)
            assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, sha256(lines.encode()).hexdigest())
        turns = conversations.repaired_turns(table).where("conv_id = 7").orderBy("place").collect()
        assert [(r.role, r.text) for r in turns] == cheapest(want[7])[2]


def test_faults_are_counted(spark):
    rows = [(None, "user", "Hi."), (3, "user", "Hi."), (5, "assistant", "So"), (5, "system", " "), (9, "user", "?")]
    table = spark.createDataFrame([(1, *row) for row in rows], "conv_id long, turn long, role string, text string")
    found = conversations.audited_conversations(table).drop("cost", "audit", "repaired_sha256").collect()
    # Neighbours: user user, user assistant, assistant system, system user.
    assert list(map(tuple, found)) == [(1, 4, 1, 1, 1, 2)]
