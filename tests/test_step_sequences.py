"""Common step sequences against plain enumeration.  All rows are made up for this test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from adlens.config import BANK_STUDY
from adlens.operators.sequences import frequent_conversion_sequences
from tests.tables import make_tables, ts


def enumerated(paths: dict[str, list[str]], converters: set[str]) -> dict[str, tuple]:
    have = defaultdict(Counter)
    for user, path in paths.items():
        for labels in {c for n in (2, 3, 4) for c in combinations(path, n)}:
            have[labels][user in converters] += 1
    return {" > ".join(labels): (len(labels), n[True], n[False], n[True] / len(converters), n[True] / n.total())
            for labels, n in have.items() if n[True] >= 2 and n[True] * 20 >= len(converters)}


@pytest.mark.parametrize("seed,users", [(1, 60), (2, 12)])
def test_sequences_equal_plain_enumeration(spark, seed, users):
    draw = random.Random(seed)
    impressions, activities, steps, ends = [], [], defaultdict(list), {}
    for u in map(str, range(1, users + 1)):
        for _ in range(draw.randint(1, 9)):
            partner, day = draw.choice(["A", "B", "C", "D", None]), draw.randint(2, 9)  # many steps at one instant
            site = str(len(impressions))
            row = {"user_id": u, "advertiser_id": BANK_STUDY.advertiser_ids[0], "campaign_id": "1",
                   "placement_id": partner, "site_id": site, "event_time": ts(day)}
            impressions += [row] * draw.choice((1, 1, 3))  # delivered again: counts once
            steps[u].append((day, f"[DImp]Other|p|{partner}" if partner else "[?]"))
        if draw.random() < 0.7:
            days = [1, draw.randint(2, 12)]  # the first is before any step
            activities += [{"user_id": u, "activity_id": "9", "advertiser_id": "x", "event_time": ts(d)} for d in days]
            if days[1] > min(steps[u])[0]:
                ends[u] = days[1]
    t = make_tables(spark, impressions, activities=activities, campaigns=[{"campaign_id": "1", "campaign": "One"}],
                    placements=[{"placement_id": n, "placement": f"a_PRO_t_s_p_p_p_{n}"} for n in "ABCD"],
                    activity_names=[{"activity_id": "9", "activity": "Application Submit"}])
    paths = {u: [label for day, label in sorted(s) if day < ends.get(u, 99)] for u, s in steps.items()}
    found = {r.sequence: tuple(r)[1:] for r in frequent_conversion_sequences(t, BANK_STUDY).collect()}
    assert found == enumerated(paths, set(ends))


def test_sequences_are_counted_where_their_user_is(spark, monkeypatch):
    """Long sequences of users are never dealt out by their labels; only counts are."""
    t, plans = make_tables(spark), []
    frame = type(t.clicks)

    def checkpoint(df, *args, real=frame.checkpoint):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, *args)

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    frequent_conversion_sequences(t, BANK_STUDY)
    assert any("hashpartitioning(user_id" in plan for plan in plans)
    assert not any(re.search(r"hashpartitioning\(user_id#\d+, converted#\d+, [cd]#", plan) for plan in plans)


def test_no_converters_no_sequences(spark):
    assert frequent_conversion_sequences(make_tables(spark), BANK_STUDY).count() == 0
