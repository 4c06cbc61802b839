"""Ordered-sequence helpers against plain Python definitions.

The helpers order a user's events inside one-minute buckets and link the
buckets; these tests build a heavy user whose events fall in one minute, in
many minutes and across days, with ties at one instant and verbatim copies,
and compare with a sort of each user's whole history.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlens.config import BANK_STUDY
from adlens.operators import attribution as at
from adlens.operators import journey as jr

BASE = dt.datetime(2024, 3, 1, 23, 58, 0)


def _events(seed: int) -> list[tuple[str, dt.datetime, str]]:
    rng = random.Random(seed)
    rows = []
    # A heavy user: a burst inside one minute, steps every few seconds across
    # midnight, and sparse steps over two weeks.
    for i in range(300):
        rows.append(("heavy", BASE + dt.timedelta(seconds=rng.randint(0, 59)), rng.choice("abc")))
    for i in range(200):
        rows.append(("heavy", BASE + dt.timedelta(seconds=rng.randint(0, 600)), rng.choice("abcd")))
    for i in range(50):
        rows.append(("heavy", BASE + dt.timedelta(minutes=rng.randint(0, 20_000)), rng.choice("ab")))
    # Light users, some with ties and copies.
    for u in range(20):
        for _ in range(rng.randint(1, 6)):
            t = BASE + dt.timedelta(seconds=rng.randint(0, 200_000))
            rows.append((f"u{u}", t, rng.choice("ab")))
            if rng.random() < 0.3:
                rows.append((f"u{u}", t, rng.choice("ab")))
    return rows


def _moves_by_definition(rows, start):
    by_user: dict[str, list] = {}
    for u, t, label in rows:
        by_user.setdefault(u, []).append((t, label))
    out = Counter()
    for u, steps in by_user.items():
        steps.sort()
        prev = start
        for _, label in steps:
            out[(u, prev, label)] += 1
            prev = label
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_step_moves_follow_each_users_whole_order(spark, seed):
    rows = _events(seed)
    df = spark.createDataFrame(rows, "user_id string, event_time timestamp, label string")
    got = Counter()
    for r in jr.step_moves(df, "label", "(start)").collect():
        got[(r["user_id"], r["from_label"], r["to_label"])] += r["n"]
    assert got == _moves_by_definition(rows, "(start)")


@pytest.mark.parametrize("seed", [3])
def test_latest_touch_before_is_the_as_of_touch(spark, seed):
    rng = random.Random(seed)
    events = _events(seed)
    touches = [(u, t) for u, t, _ in events]
    conversions = sorted({(u, t) for u, t, _ in rng.sample(events, 80)}
                         | {("heavy", BASE - dt.timedelta(days=1)), ("nobody", BASE)})
    conv_df = spark.createDataFrame(conversions, "user_id string, conversion_time timestamp")
    tch_df = spark.createDataFrame(touches, "user_id string, interaction_time timestamp")
    got = {(r["user_id"], r["conversion_time"]): r["touch_time"]
           for r in at.latest_touch_before(conv_df, tch_df).collect()}
    want = {}
    for u, c in conversions:
        earlier = [t for uu, t in touches if uu == u and t < c]
        want[(u, c)] = max(earlier) if earlier else None
    assert got == want


@pytest.mark.parametrize("inclusive", [False, True])
def test_counts_before_counts_each_class(spark, inclusive):
    rng = random.Random(5)
    events = [(u, t, label) for u, t, label in _events(5)]
    probes = sorted({(u, t + dt.timedelta(seconds=rng.choice([0, 0, 1, -1, 3600])))
                     for u, t, _ in rng.sample(events, 100)})
    ev_df = spark.createDataFrame(events, "user_id string, event_time timestamp, cls string")
    pr_df = spark.createDataFrame(probes, "user_id string, probe_time timestamp")
    got = {(r["user_id"], r["probe_time"], r["cls"]): r["n"]
           for r in at.counts_before(ev_df, pr_df, inclusive).collect()}
    want = {}
    classes: dict[str, set] = {}
    for u, _, c in events:
        classes.setdefault(u, set()).add(c)
    for u, p in probes:
        for c in classes.get(u, ()):
            want[(u, p, c)] = sum(1 for uu, t, cc in events
                                  if uu == u and cc == c and (t <= p if inclusive else t < p))
    assert got == want


@pytest.mark.parametrize("earliest", [False, True])
def test_best_touch_in_window_is_the_window_winner(spark, earliest):
    rng = random.Random(7)
    events = _events(7)
    # Touches spread over five weeks so that some fall outside a conversion's window.
    touches = [(u, t + dt.timedelta(days=rng.randint(0, 35)), c) for u, t, c in events]
    conversions = sorted({(u, t + dt.timedelta(seconds=rng.choice([0, 1, 3600, 86_400 * 20])))
                          for u, t, _ in rng.sample(touches, 120)})
    conv_df = spark.createDataFrame(conversions, "user_id string, conversion_time timestamp")
    tch_df = spark.createDataFrame(touches, "user_id string, interaction_time timestamp, interaction_campaign string")
    order = F.unix_micros("interaction_time") if earliest else -F.unix_micros("interaction_time")
    key = F.struct(order.alias("o"), "interaction_campaign", "interaction_time")
    got = {(r["user_id"], r["conversion_time"]): (r["k"]["interaction_time"], r["k"]["interaction_campaign"])
           for r in at.best_touch_per_class(conv_df, tch_df, F.lit(0), key, 14, earliest=earliest).collect()}
    want = {}
    for u, c in conversions:
        eligible = [(t, camp) for uu, t, camp in touches
                    if uu == u and t < c and (c - t) < dt.timedelta(days=15)]
        if eligible:
            pick = (min(eligible, key=lambda x: (x[0], x[1])) if earliest
                    else min(eligible, key=lambda x: (-x[0].timestamp(), x[1])))
            want[(u, c)] = pick
    assert got == want


def _credit_inputs(spark, seed):
    rng = random.Random(seed)
    touches = []
    for u, t, c in _events(seed):
        campaign = None if rng.random() < 0.1 else c
        touch_type = None if rng.random() < 0.1 else rng.choice(["x", "y"])
        touches.append((u, t + dt.timedelta(days=rng.randint(0, 30)), touch_type, campaign))
    conversions = sorted({(u, t + dt.timedelta(seconds=rng.choice([0, 1, 7200, 86_400 * 16])))
                          for u, t, _, _ in rng.sample(touches, 150)})
    conv_df = spark.createDataFrame(conversions, "user_id string, conversion_time timestamp")
    tch_df = spark.createDataFrame(
        touches, "user_id string, interaction_time timestamp, interaction_type string, interaction_campaign string")
    return touches, conversions, conv_df, tch_df


def _windows(touches, conversions):
    for u, c in conversions:
        yield [(t, ty, camp) for uu, t, ty, camp in touches
               if uu == u and t < c and (c - t) < dt.timedelta(days=15)]


def _close(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12), k


def test_linear_credit_matches_its_definition(spark):
    touches, conversions, conv_df, tch_df = _credit_inputs(spark, 11)
    got = {r["campaign"]: r["credit"] for r in at.linear_attribution(conv_df, tch_df, BANK_STUDY).collect()}
    want: dict = {}
    for window in _windows(touches, conversions):
        for _, _, camp in window:
            want[camp] = want.get(camp, 0.0) + 1.0 / len(window)
    _close(got, want)


def test_position_credit_matches_its_definition(spark):
    touches, conversions, conv_df, tch_df = _credit_inputs(spark, 13)
    got = {r["campaign"]: r["credit"]
           for r in at.position_based_attribution(conv_df, tch_df, BANK_STUDY).collect()}
    want: dict = {}
    for window in _windows(touches, conversions):
        if not window:
            continue
        window.sort(key=lambda x: (x[0], x[1] is not None, x[1] or "", x[2] is not None, x[2] or ""))
        k = len(window)
        for i, (_, _, camp) in enumerate(window):
            share = (1.0 if k == 1 else 0.5 if k == 2 else 0.4 if i in (0, k - 1) else 0.2 / (k - 2))
            want[camp] = want.get(camp, 0.0) + share
    _close(got, want)


def _reads(df) -> int:
    """How often a plan goes back to the rows it was given."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")


def test_moves_read_the_journey_once(spark):
    steps = spark.createDataFrame(_events(1), "user_id string, event_time timestamp, activity string")
    assert _reads(jr.path_transition_counts(steps)) == 1


def test_sessions_read_the_journey_once(spark):
    steps = spark.createDataFrame(_events(1), "user_id string, event_time timestamp, activity string")
    assert _reads(jr.journey_sessions(steps)) == 1


@pytest.mark.parametrize("gap", [0, 7, 1800])
def test_sessions_start_after_any_longer_pause(spark, gap):
    rows = _events(2)
    expected, last = Counter(), {}
    for user, time, _ in sorted(rows):
        if user not in last or time - last[user][0] > dt.timedelta(seconds=gap):
            last[user] = (time, last[user][1] + 1 if user in last else 1)
        last[user] = (time, last[user][1])
        expected[user, last[user][1]] += 1
    found = jr.journey_sessions(spark.createDataFrame(rows, "user_id string, event_time timestamp, activity string"), gap)
    assert {(r.user_id, r.session): r.steps for r in found.collect()} == expected


def test_ranks_of_pairs_without_sorting_pairs(spark):
    """Ties in time, null types, copies of touches and of conversions rank as in a sorted list of all pairs."""
    rng = random.Random(3)
    touches = [("u", BASE + dt.timedelta(seconds=rng.choice([0, 1, 70, 4000])), rng.choice([None, "CLICK", "VIEW"]),
                rng.choice(["One", "Two"]), rng.choice([None, "s"]), "p", rng.choice([None, 1]), 0) for _ in range(60)]
    name = f"{BANK_STUDY.credited_marker} X"
    conversions = [("u", BASE + dt.timedelta(seconds=s), kind, name, "s", None)
                   for s, kind in ((1, "A"), (100, "B"), (100, "A"), (100, "A"), (9000, "A"))]
    kinds = ["string", "timestamp", "string", "string", "string", "string", "long", "long"]
    t = spark.createDataFrame(touches, ", ".join(f"{c} {k}" for c, k in zip(at.TOUCH_COLUMNS, kinds)))
    c = spark.createDataFrame(conversions, ", ".join(f"{n} {k}" for n, k in zip(at.CONVERSION_COLUMNS, kinds)))
    ranked = at.ranked_touches(c, t, BANK_STUDY)
    null_first = lambda v: (v is not None, v or 0)
    expected = []
    for at_time in {v[1] for v in conversions}:
        pairs = sorted(((a, b) for a in touches for b in conversions if a[1] < b[1] == at_time), key=lambda p: (
            null_first(p[0][2]), BASE - p[0][1], *map(null_first, p[0][3:]), *map(null_first, p[1][2:])))
        expected += [(a[1], a[2], a[3], at_time, i, len(pairs)) for i, (a, _) in enumerate(pairs, 1)]
    found = [(r.interaction_time, r.interaction_type, r.interaction_campaign, r.conversion_time, r.attribution,
              r.max_interactions) for r in ranked.collect()]
    assert Counter(found) == Counter(expected)
    above_pairs = ranked._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")[0]
    assert "Window" not in above_pairs and "Sort" not in above_pairs


def test_displaced_audit_equals_pairs_and_scans_touches_once(spark):
    """Rows are made up: nulls, copies, and conversions that fall on the expiry of others."""
    rng = random.Random(5)
    day = lambda n: BASE + dt.timedelta(days=n)
    touches = [(rng.choice("uvw"), day(rng.randint(0, 40)), rng.choice(["CLICK", "VIEW", None]), rng.choice(["X", "Y", "ATL", None]),
                rng.choice(["s", None]), rng.choice(["p", "q", None]), rng.choice([0, 1, None]), 1) for _ in range(120)]
    conversions = [(rng.choice("uvwx"), day(rng.choice([5, 20, 35, 50, 70])), rng.choice("ab"), rng.choice(["ATL 1", "ATL 2", "Z", None]),
                    rng.choice(["s", None]), None) for _ in range(40)]
    frame = lambda rows, names, longs: spark.createDataFrame(rows + rows[:9], ", ".join(
        f"{c} {'long' if c in longs else 'timestamp' if c.endswith('_time') else 'string'}" for c in names))
    touch = frame(touches, at.TOUCH_COLUMNS, at.TOUCH_COLUMNS[6:])
    conv = frame(conversions, at.CONVERSION_COLUMNS, ())
    found = at.displaced_attribution_windowed(conv, touch, BANK_STUDY)
    pairs = at.displaced_attribution(at.competing_touches(touch, conv, BANK_STUDY), BANK_STUDY)
    assert found.columns == pairs.columns
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, pairs.collect())) != Counter()
    # Inside a minute, over minutes, and over the classes of a conversion.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 3
