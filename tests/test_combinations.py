"""Partner order and partner combinations against plain counting.  All rows are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from adlens.config import BANK_STUDY
from adlens.operators import combinations as cb
from adlens.plans import jobs
from tests.tables import make_tables, ts


def greedy(users: dict[str, set[str]], converters: set[str]) -> list[tuple]:
    """Partner order from the sets of users themselves."""
    partners = defaultdict(set)
    for user, names in users.items():
        for name in names:
            partners[name].add(user)
    seen, left, found = set(), dict(partners), []
    while left:
        name = min(left, key=lambda p: (-len(left[p] - seen), p.encode()))
        new = left.pop(name) - seen
        seen |= new
        alone = partners[name] - set().union(*(u for p, u in partners.items() if p != name))
        found.append((len(found) + 1, name, len(partners[name]), len(new), len(seen), len(alone), len(new & converters)))
    return found


def test_order_equals_plain_counting(spark):
    draw = random.Random(3)
    names = ["Alpha", "beta", "Échο", "Zeta", "NULL"]
    impressions, activities, users, converters = [], [], defaultdict(dict), defaultdict(set)
    for campaign in ("1", "2"):
        for u in range(60):
            served = draw.sample(names, draw.choice((1, 1, 2, 3)))
            for name in served:
                impressions.append({"user_id": f"u{u}", "advertiser_id": BANK_STUDY.advertiser_ids[0],
                                    "campaign_id": campaign, "placement_id": name,
                                    "event_time": ts(1 if campaign == "1" else 20)})
            if u % 3 == 0 and campaign == "1":  # within 14 days after campaign 1, before campaign 2
                activities.append({"user_id": f"u{u}", "activity_id": "9", "advertiser_id": "x", "event_time": ts(15)})
                converters["1"].add(f"u{u}")
            if known := set(served) - {"NULL"}:
                users[campaign][f"u{u}"] = known
    t = make_tables(spark, impressions, activities=activities,
                    campaigns=[{"campaign_id": "1", "campaign": "One"}],
                    placements=[{"placement_id": n, "placement": f"a_PRO_t_s_x_y_p_{n}"} for n in names],
                    activity_names=[{"activity_id": "9", "activity": "Application Submit"}])
    found = defaultdict(list)
    for r in cb.partner_reach_order(t, BANK_STUDY).orderBy("position").collect():
        assert r.campaign == ("One" if r.campaign_id == "1" else None)
        found[r.campaign_id].append(tuple(r)[2:])
    assert found == {c: greedy(users[c], converters[c]) for c in users}


def test_order_and_combinations_agree(spark, sf0001):
    combinations = jobs.partner_combination_reach(spark, sf0001).collect()
    single = {(r.campaign_id, r.partners): r for r in combinations if r.partner_count == 1}
    reach = defaultdict(int)
    for r in combinations:
        assert r.exact_users <= r.all_users <= r.any_users
        reach[r.campaign_id] += r.exact_users
    last = defaultdict(int)
    for r in jobs.partner_reach_order(spark, sf0001).collect():
        assert r.exclusive_reach <= r.added_reach <= r.reach
        last[r.campaign_id] = max(last[r.campaign_id], r.cumulative_reach)
        if one := single.get((r.campaign_id, r.partner)):
            assert (one.all_users, one.exact_users) == (r.reach, r.exclusive_reach)
    assert last == reach
