"""Credit per partner under all rules, on a hand-worked case.  All rows are made up for this test."""

from __future__ import annotations

import datetime as dt

import pytest

from adlens.config import BANK_STUDY
from adlens.operators import attribution as at
from tests.tables import make_tables, ts


def test_rules_side_by_side(spark):
    def row(day, partner, **more):
        return {"user_id": "u", "advertiser_id": BANK_STUDY.advertiser_ids[0], "campaign_id": "1", "placement_id": partner,
                "event_time": day, "event_sub_type": "X", **more}

    # The same touches and conversion once a century, so weights by age must not depend on the date.
    impressions, clicks, activities = [], [], []
    for years in (0, 100):
        later = lambda day: ts(day).replace(year=2024 + years)
        impressions += [row(later(1), "A"), row(later(8), "B"), row(later(15), "B")]
        clicks.append(row(later(8) + dt.timedelta(hours=1), "C"))
        activities += [row(later(15) + dt.timedelta(hours=1), "D", activity_id="9"),
                       row(later(15) + dt.timedelta(hours=1), "A", activity_id="9")]
    activities.append(row(ts(1, month=6), "D", activity_id="9"))  # no touch in its window: no credit anywhere
    t = make_tables(spark, impressions, clicks, activities, campaigns=[{"campaign_id": "1", "campaign": "One"}],
                    placements=[{"placement_id": n, "placement": f"a_PRO_t_s_x_y_p_{n}"} for n in "ABCD"],
                    activity_names=[{"activity_id": "9", "activity": "Application Submit"}])
    conversions = at.credited_conversions(t, BANK_STUDY)
    found = {r.partner: [v / 2 for v in tuple(r)[1:]] for r in at.partner_credit_models(
        conversions, at.touches_of(t, BANK_STUDY, conversions), BANK_STUDY).collect()}
    hour = 1 / 24
    weight = {"A": 2 ** (-(14 + hour) / 7), "B": 2 ** (-(7 + hour) / 7) + 2 ** (-hour / 7), "C": 0.5}
    decayed = {p: w / sum(weight.values()) for p, w in weight.items()}
    # server, last, first, linear, time decay, position
    assert found == {
        "A": pytest.approx([0.5, 0, 1, 0.25, decayed["A"], 0.4]),
        "B": pytest.approx([0, 0, 0, 0.5, decayed["B"], 0.5]),
        "C": pytest.approx([0, 1, 0, 0.25, decayed["C"], 0.1]),
        "D": pytest.approx([0.5, 0, 0, 0, 0, 0]),
    }


def test_totals_are_computed_once(spark):
    """The server's credit joins the same totals: touches are not scanned again for it."""
    touches = spark.createDataFrame([], ", ".join(f"{c} string" for c in at.TOUCH_COLUMNS if c not in (
        "interaction_time", "measurable_imps", "viewable_imps")) + ", interaction_time timestamp, is_click boolean")
    conversions = spark.createDataFrame([], "user_id string, conversion_time timestamp, conversion_partner string")
    totals = at.window_totals(at.distinct_conversions(conversions), touches, "interaction_partner", {}, 14)
    leaves = lambda df: df._jdf.queryExecution().analyzed().toString().count("LogicalRDD")
    assert leaves(at.partner_credit_models(conversions, touches, BANK_STUDY)) == leaves(totals) + 1
