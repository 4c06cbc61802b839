"""Hand-worked cases with boundaries the generated tables do not reach.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from adlens.config import BANK_STUDY as S
from adlens.config import Tags
from adlens.operators import attribution as at
from adlens.operators import channels as ch
from adlens.operators import journey as jr
from adlens.operators import overlap as ov
from tests.tables import make_tables, ts

ADV = "4410021"
CONV_TAG = ("900", "Application Submit - Card 1")
APPROVAL_TAG = ("901", "Application Approved - Card 1")
LOGIN_TAG = ("902", "Login - Online Banking Web 1")
PAGE_TAG = ("903", "Page View - Card Rates 1")
TAGS = [dict(activity_id=i, activity=n) for i, n in (CONV_TAG, APPROVAL_TAG, LOGIN_TAG, PAGE_TAG)]


def _placement(pid: str, partner: str, audience: str = "PRO") -> dict:
    return dict(placement_id=pid, placement=f"PL_{audience}_T0_300x250_x_x_CARD_{partner}", campaign_id="1")


# --- overlap -------------------------------------------------------------------------

@pytest.fixture(scope="module")
def overlap_tables(spark):
    def imp(u, p, day):
        return dict(user_id=u, advertiser_id=ADV, campaign_id="1", placement_id=p, event_time=ts(day),
                    event_sub_type="VIEW")

    def conv(u, t):
        return dict(user_id=u, activity_id=CONV_TAG[0], advertiser_id=ADV, campaign_id="0", event_time=t,
                    event_sub_type="POSTVIEW")

    return make_tables(
        spark,
        impressions=[
            imp("u1", "X", 1), imp("u1", "X", 2), imp("u1", "Y", 3),
            imp("u2", "X", 1), imp("u2", "Z", 1),
            imp("u3", "Y", 5), imp("u3", "Y", 5), imp("u3", "Y", 5),
            imp("0", "X", 1),
        ],
        activities=[conv("u1", ts(17)), conv("u2", ts(15, second=1)), conv("u3", ts(4)), conv("0", ts(2))],
        campaigns=[dict(campaign_id="1", campaign="FY_Cards", advertiser_id=ADV)],
        placements=[_placement("X", "PX"), _placement("Y", "PY"), _placement("Z", "PZ")],
        activity_names=TAGS,
    )


def test_overlap_report_by_hand(overlap_tables):
    rows = ov.overlap_report(overlap_tables, S).collect()
    got = {(r.a_partner, r.b_partner): (r.reach_overlap, r.sum_impression_overlap, r.sum_a_impressions,
                                         r.sum_b_impressions, r.overlap_frequency, r.overlap_conversions,
                                         r.unique_reach, r.frequency, r.total_impressions, r.overall_convertor)
           for r in rows}
    # u1 converts exactly 14 days after its Y impression (and so counts for X too);
    # u2 converts one second too late; u3 converts before any impression.
    assert got == {
        ("PX", "PX"): (2, 6.0, 3, 3, 3.0, 1, 2, 1.5, 3, 2.0),
        ("PX", "PY"): (1, 3.0, 2, 1, 3.0, 1, 2, 1.5, 3, 2.0),
        ("PX", "PZ"): (1, 2.0, 1, 1, 2.0, None, 2, 1.5, 3, 2.0),
        ("PY", "PX"): (1, 3.0, 1, 2, 3.0, 1, 2, 2.0, 4, 1.0),
        ("PY", "PY"): (2, 8.0, 4, 4, 4.0, 1, 2, 2.0, 4, 1.0),
        ("PZ", "PX"): (1, 2.0, 1, 1, 2.0, None, 1, 1.0, 1, 0.0),
        ("PZ", "PZ"): (1, 2.0, 1, 1, 2.0, None, 1, 1.0, 1, 0.0),
    }


def test_pair_matrix_laws(overlap_tables):
    exposure = ov.user_exposure(ov.enriched_impressions(overlap_tables, S), S)
    conv = ov.post_view_converters(ov.enriched_impressions(overlap_tables, S), overlap_tables.activities,
                                   overlap_tables, S)
    pairs = {(r.a_partner, r.b_partner): r for r in ov.segment_pair_overlap(exposure, conv).collect()}
    totals = ov.reach_frequency(exposure, conv, unique_converters=True)
    converters = exposure.join(conv, "user_id").groupBy("partner").count()
    assert {r.partner: r.unique_converters for r in totals.where("unique_converters > 0").collect()} == dict(converters.collect())
    reach = {r.partner: r.unique_reach for r in totals.collect()}
    for (a, b), r in pairs.items():
        mirror = pairs[(b, a)]
        assert (r.reach_overlap, r.sum_a_impressions, r.sum_b_impressions) == (
            mirror.reach_overlap, mirror.sum_b_impressions, mirror.sum_a_impressions)
        assert (r.overlap_conversions or 0) <= r.reach_overlap
        if a == b:
            assert r.reach_overlap == reach[a]


# --- journey flags and labels ---------------------------------------------------------------

@pytest.fixture(scope="module")
def journey_tables(spark):
    def act(u, tag, t, cv=None):
        return dict(user_id=u, activity_id=tag[0], advertiser_id=ADV, campaign_id="0", event_time=t,
                    custom_var=cv)

    users = {
        "none": [],
        "login": [act("login", LOGIN_TAG, ts(2))],
        "login_then_approval": [act("login_then_approval", LOGIN_TAG, ts(2)),
                                act("login_then_approval", APPROVAL_TAG, ts(2, second=1))],
        "same_second": [act("same_second", LOGIN_TAG, ts(2, micro=100_000)),
                        act("same_second", APPROVAL_TAG, ts(2, micro=900_000))],
        "approval_then_login": [act("approval_then_login", APPROVAL_TAG, ts(2)),
                                act("approval_then_login", LOGIN_TAG, ts(3))],
        "approval_login_approval": [act("approval_login_approval", APPROVAL_TAG, ts(2)),
                                    act("approval_login_approval", LOGIN_TAG, ts(3)),
                                    act("approval_login_approval", APPROVAL_TAG, ts(4))],
    }
    imps = [dict(user_id=u, advertiser_id=ADV, campaign_id="2", placement_id="X", event_time=ts(10),
                 event_sub_type="VIEW") for u in users]
    imps += [
        dict(user_id="labels", advertiser_id=ADV, campaign_id="404", placement_id="X", event_time=ts(11)),
        dict(user_id="labels", advertiser_id=ADV, campaign_id="2", placement_id="SHORT", event_time=ts(12)),
        dict(user_id="searcher", advertiser_id=ADV, campaign_id="1", placement_id="X", event_time=ts(13)),
    ]
    clicks = [
        dict(user_id="labels", advertiser_id=ADV, campaign_id="1", keyword_id="K1", event_time=ts(14)),
        dict(user_id="labels", advertiser_id=ADV, campaign_id="1", keyword_id="K9", event_time=ts(15)),
        dict(user_id="labels", advertiser_id=ADV, campaign_id="3", placement_id="X", event_time=ts(16)),
    ]
    acts = [a for rows in users.values() for a in rows]
    acts += [act("labels", PAGE_TAG, ts(1), "v1"), act("labels", PAGE_TAG, ts(1, hour=1)),
             act("stranger", PAGE_TAG, ts(1), "v1")]
    return make_tables(
        spark,
        impressions=imps, clicks=clicks, activities=acts,
        campaigns=[dict(campaign_id="1", campaign="FY_Search_Cards"),
                   dict(campaign_id="2", campaign="FY_Cards_ATL_Awareness"),
                   dict(campaign_id="3", campaign="FY_Cards_ATL BTL_Mix")],
        placements=[_placement("X", "PX"), dict(placement_id="SHORT", placement="PL_PRO_T0")],
        keywords=[dict(keyword_id="K1", ad_group="Brand - Cards")],
        activity_names=TAGS,
    )


def test_flags_by_hand(journey_tables):
    rows = jr.journey_report(journey_tables, S).collect()
    flags = {r.user_id: (r.ecm, r.convertors) for r in rows}
    assert flags["none"] == (0, 0)
    assert flags["login"] == (1, 0)
    assert flags["login_then_approval"] == (1, 1)
    assert flags["same_second"] == (0, 1)
    assert flags["approval_then_login"] == (0, 1)
    assert flags["approval_login_approval"] == (1, 1)


def test_labels_by_hand(journey_tables):
    rows = jr.journey_report(journey_tables, S).where("user_id = 'labels'").collect()
    labels = sorted((r.event_time.day, r.activity) for r in rows)
    assert labels == [
        (1, "[A]Page View - Card Rates 1 | "),
        (1, "[A]Page View - Card Rates 1 | v1"),
        (11, "[DImp]Other|CARD|PX"),
        (12, None),
        (14, "[S]Brand - Cards"),
        (15, None),
        (16, "[DClk]ATL|CARD|PX"),
    ]
    users = {r.user_id for r in jr.journey_report(journey_tables, S).collect()}
    assert "stranger" not in users          # never exposed
    assert "searcher" not in users          # a search-campaign impression gives no row ...
    assert "searcher" in {r.user_id for r in jr.exposed_users(journey_tables, S).collect()}  # ... but exposes


def test_flags_never_change_row_count(journey_tables):
    steps = jr.journey_steps(journey_tables, S).count()
    assert jr.journey_report(journey_tables, S).count() == steps


# --- displaced attribution ---------------------------------------------------------------

@pytest.fixture(scope="module")
def displaced_tables(spark):
    def touch(u, camp, t, kind="VIEW"):
        return dict(user_id=u, advertiser_id=ADV, campaign_id=camp, placement_id="X", event_time=t,
                    event_sub_type=kind)

    def conv(u):
        return dict(user_id=u, activity_id=CONV_TAG[0], advertiser_id=ADV, campaign_id="9", placement_id="X",
                    event_time=ts(20), event_sub_type="POSTVIEW")

    imps = [
        touch("click_wins", "2", ts(19)), touch("old_click", "2", ts(19)),
        touch("edge", "2", ts(5, second=1)), touch("expired", "2", ts(5)), touch("same_time", "2", ts(20)),
        touch("excluded", "5", ts(19)), touch("excluded", "6", ts(19)), touch("excluded", "404", ts(19)),
        touch("duplicate", "2", ts(19)), touch("tie", "2", ts(19)), touch("tie", "3", ts(19)),
    ]
    clicks = [dict(user_id="click_wins", advertiser_id=ADV, campaign_id="2", placement_id="X", event_time=ts(10),
                   event_sub_type="CLICK"),
              dict(user_id="old_click", advertiser_id=ADV, campaign_id="2", placement_id="X", event_time=ts(2),
                   event_sub_type="CLICK")]
    users = ["click_wins", "old_click", "edge", "expired", "same_time", "excluded", "duplicate", "tie"]
    acts = [conv(u) for u in users] + [conv("duplicate")]
    return make_tables(
        spark, impressions=imps, clicks=clicks, activities=acts,
        campaigns=[dict(campaign_id="9", campaign="FY_Cards_ATL_Credit"), dict(campaign_id="2", campaign="LOWER"),
                   dict(campaign_id="3", campaign="UPPER"), dict(campaign_id="5", campaign="FY_HOUSE_X"),
                   dict(campaign_id="6", campaign="LOWER ATL")],
        placements=[_placement("X", "PX")],
        activity_names=TAGS,
    )


def test_displaced_attribution_by_hand(displaced_tables):
    conv = at.credited_conversions(displaced_tables, S)
    pairs = at.competing_touches(at.converter_interactions(displaced_tables, S, conv), conv, S)
    got = {r.user_id: (r.interaction_type, r.interaction_campaign, r.attribution, r.max_interactions,
                       r.attribution_window, r.last_int)
           for r in at.displaced_attribution(pairs, S).collect()}
    assert got == {
        "click_wins": ("CLICK", "LOWER", 1, 2, 10, 1),    # type outranks recency
        "old_click": ("VIEW", "LOWER", 2, 2, 1, 2),       # the click is 18 days old: rank 2 survives
        "edge": ("VIEW", "LOWER", 1, 1, 14, 1),           # 14 days 23:59:59 is 14 whole days
        "duplicate": ("VIEW", "LOWER", 1, 2, 1, 1),       # two conversion rows share a partition
        "tie": ("VIEW", "LOWER", 1, 2, 1, 1),             # tie broken by campaign name
    }
    assert at.displaced_attribution(pairs, S).count() == 5
    windowed = {r.user_id: (r.interaction_type, r.interaction_campaign, r.attribution, r.max_interactions,
                            r.attribution_window, r.last_int)
                for r in at.displaced_attribution_windowed(conv, at.touches_of(displaced_tables, S, conv), S).collect()}
    assert windowed == got


def test_last_touch_prefers_clicks_by_source(displaced_tables):
    conv = at.credited_conversions(displaced_tables, S)
    touches = at.touches_of(displaced_tables, S, conv)
    got = {r.user_id: (r.touch_type, r.days) for r in at.last_touch_attribution(conv, touches, S).collect()}
    assert got["click_wins"] == ("CLICK", 10)
    assert got["old_click"] == ("VIEW", 1)
    assert got["edge"] == ("VIEW", 14)
    assert "expired" not in got and "same_time" not in got


def test_sessions_and_transitions_across_midnight(spark):
    rows = [  # made-up journey rows of one user around midnight
        ("u", "[DImp]ATL|CARD|PX", ts(1, 23, 50)),
        ("u", "[A]Login | ", ts(2, 0, 10)),        # 20 minutes later, next day: same session
        ("u", "[A]Login | ", ts(2, 0, 10)),        # same instant repeated
        ("u", "[S]Brand", ts(2, 0, 50)),           # 40 minutes later: new session
        ("u", None, ts(4, 9, 0)),                  # days later: new session
        ("v", "[S]Brand", ts(2, 0, 0)),
    ]
    journey = spark.createDataFrame(rows, "user_id string, activity string, event_time timestamp")
    sessions = sorted((r.user_id, r.session, r.steps, r.media_steps, r.activity_steps)
                      for r in jr.journey_sessions(journey).collect())
    assert sessions == [("u", 1, 3, 1, 2), ("u", 2, 1, 1, 0), ("u", 3, 1, 0, 0), ("v", 1, 1, 1, 0)]
    moves = {(r.from_label, r.to_label): (r.transitions, r.users)
             for r in jr.path_transition_counts(journey).collect()}
    assert moves == {
        ("(start)", "[DImp]ATL|CARD|PX"): (1, 1),
        ("[DImp]ATL|CARD|PX", "[A]Login | "): (1, 1),
        ("[A]Login | ", "[A]Login | "): (1, 1),
        ("[A]Login | ", "[S]Brand"): (1, 1),
        ("[S]Brand", "[?]"): (1, 1),
        ("(start)", "[S]Brand"): (1, 1),
    }


def test_conversions_before_the_first_touch_do_not_end_a_path(spark):
    def click(u, day):
        return dict(user_id=u, advertiser_id=ADV, campaign_id="1", placement_id="X", event_time=ts(day), keyword_id=None)

    def conv(u, day):
        return dict(user_id=u, activity_id=CONV_TAG[0], advertiser_id=ADV, campaign_id="0", event_time=ts(day))

    t = make_tables(
        spark, clicks=[click("u1", 2), click("u1", 3), click("u1", 5), click("u2", 2), click("u3", 4), click("u4", 4)],
        activities=[conv("u1", 1), conv("u1", 4), conv("u2", 1), conv("u3", 5)],
        campaigns=[dict(campaign_id="1", campaign="ATL_Cards", advertiser_id=ADV)], placements=[_placement("X", "PX")],
        activity_names=TAGS)
    step = "[DClk]ATL|CARD|PX"
    top = [tuple(r) for r in jr.path_to_conversion_top(t, S).collect()]
    assert top == [(1, step, 1, 0, 0.5), (2, f"{step} > {step}", 1, 0, 0.5)]
    converted = {r.user_id: r.converted for r in ch.conversion_paths(t, S).select("user_id", "converted").distinct().collect()}
    assert converted == {"u1": True, "u2": False, "u3": True, "u4": False}


def test_pair_overlap_is_exact_for_large_segments(spark):
    def segment(partner, step):
        return spark.range(0, 20_000, step).selectExpr(
            "cast(id as string) user_id", "'1' campaign_id", "'C' campaign", f"'{partner}' partner", "'T' tactic",
            "1L impressions")

    exposure = segment("P", 1).unionByName(segment("Q", 1000))
    found = {(r.a_partner, r.b_partner): r.approx_reach_overlap for r in ov.approx_pair_overlap(exposure).collect()}
    assert found == {("P", "P"): 20_000, ("P", "Q"): 20, ("Q", "P"): 20, ("Q", "Q"): 20}


def test_pairs_of_a_user_with_very_many_segments_spread_over_tasks(spark):
    """Every ordered pair appears once, with each side's own impressions, however many segments a user saw."""
    n = 3 * ov.PAIR_CHUNK + 5
    rows = [("heavy", f"p{i:03}", i + 1, 1) for i in range(n)] + [("light", "p000", 7, 0), ("light", None, 2, 0)]
    per_user = spark.createDataFrame(rows, "user_id string, partner string, impressions long, converter int")
    got = {(r.a_partner, r.b_partner): (r.users, r.a_impressions, r.b_impressions, r.converters)
           for r in ov.pair_totals(per_user, ["partner"]).collect()}
    want = {(f"p{i:03}", f"p{j:03}"): (1, i + 1, j + 1, 1) for i in range(n) for j in range(n)}
    want |= {("p000", "p000"): (2, 8, 8, 1), (None, None): (1, 2, 2, None), ("p000", None): (1, 7, 2, None),
             (None, "p000"): (1, 2, 7, None)}
    assert got == want


def test_campaigns_dates_and_tags_of_a_study(spark):
    """Media and each kind of tag follow dates of their own; tags may be named by id, even without a name."""
    def imp(user, campaign, day):
        return dict(user_id=user, advertiser_id=ADV, campaign_id=campaign, placement_id="X", event_time=ts(day))

    def act(user, tag, day):
        return dict(user_id=user, activity_id=tag, advertiser_id=ADV, event_time=ts(day), event_sub_type="POSTVIEW")

    t = make_tables(
        spark,
        impressions=[imp("u1", "1", 9), imp("u2", "2", 9), imp("u3", "1", 1), imp("u4", "1", 10)],
        activities=[act("u1", CONV_TAG[0], 15), act("u2", CONV_TAG[0], 15), act("u3", CONV_TAG[0], 9),
                    act("u4", "77", 12), act("u4", LOGIN_TAG[0], 12), act("u1", PAGE_TAG[0], 6)],
        placements=[_placement("X", "PX")], activity_names=TAGS)
    tenth = dt.date(2024, 1, 10)
    study = replace(S.with_dates(dt.date(2024, 1, 5), tenth), campaign_ids=("1",))
    converters = lambda s: {r.user_id for r in ov.post_view_converters(
        ov.enriched_impressions(t, s), t.activities, t, s).collect()}
    assert converters(study) == set()
    later = replace(study, conversions=Tags(("Application Submit",), dates=(tenth, None)))
    assert converters(later) == {"u1"}
    assert converters(replace(later, conversions=replace(later.conversions, ids=("77",)))) == {"u1", "u4"}
    assert at.credited_conversions(t, study).count() == 1
    assert at.credited_conversions(t, replace(study, targets=later.conversions)).count() == 2
    assert {r.user_id for r in jr.existing_customer_flag(t, study).collect()} == set()
    logins = replace(study, logins=Tags(("Login",), dates=(None, None)))
    assert {r.user_id: r.ecm for r in jr.existing_customer_flag(t, logins).collect()} == {"u4": 1}
    pages = replace(study, steps=Tags(ids=(PAGE_TAG[0],)))
    assert [r.user_id for r in jr.site_activity_steps(t, pages).collect()] == ["u1"]
    assert jr.site_activity_steps(t, replace(pages, steps=Tags(("Login",)))).count() == 0
