"""Streaming jobs pick up new files on each run and never repeat or lose rows.

The impression and activity rows written here are made up for these tests.
"""

from __future__ import annotations

import os

import pytest

from adlens.sources import schemas
from adlens.streaming import jobs as sj
from tests.tables import _frame, ts


def _imp(u, day, camp="1"):
    return dict(user_id=u, advertiser_id="4410021", campaign_id=camp, placement_id="X", event_time=ts(day),
                event_sub_type="VIEW", measurable_imps=1, viewable_imps=1)


def _drop(spark, folder, name, schema, rows, part):
    path = os.path.join(folder, f"{name}.parquet")
    _frame(spark, schema, rows).coalesce(1).write.parquet(os.path.join(path, f"part={part}"))


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "state")


def test_ingest_resumes_without_doubling(spark, landing):
    src, state = landing
    first = [_imp("u1", 1), _imp("u1", 1), _imp("u2", 2)]
    second = [_imp("u3", 3)]
    _drop(spark, src, "ad_impressions", schemas.IMPRESSIONS, first, 1)
    assert sj.streaming_impression_ingest(spark, src, out=state).count() == 3
    assert sj.streaming_impression_ingest(spark, src, out=state).count() == 3
    _drop(spark, src, "ad_impressions", schemas.IMPRESSIONS, second, 2)
    out = sj.streaming_impression_ingest(spark, src, out=state)
    assert out.count() == 4
    assert out.where("user_id = 'u1'").count() == 2


def test_ingest_brings_the_rows_of_a_date_together(spark, landing):
    src, state = landing
    for part in range(8):
        _drop(spark, src, "ad_impressions", schemas.IMPRESSIONS, [_imp(f"u{part}", day) for day in (1, 2, 3)], part)
    out = sj.streaming_impression_ingest(spark, src, out=state)
    assert out.count() == 24
    assert len(out.inputFiles()) == 3


def test_daily_delivery_counts_late_rows_and_distinct_users(spark, landing):
    src, state = landing
    _drop(spark, src, "ad_impressions", schemas.IMPRESSIONS, [_imp("u1", 1), _imp("u2", 1)], 1)
    sj.streaming_daily_delivery(spark, src, out=state)
    # A late file for the same date with a returning and a new user.
    _drop(spark, src, "ad_impressions", schemas.IMPRESSIONS, [_imp("u1", 1), _imp("u3", 1)], 2)
    rows = sj.streaming_daily_delivery(spark, src, out=state).collect()
    assert len(rows) == 1
    assert (rows[0].impressions, rows[0].users) == (4, 3)


def test_redelivery_dedup_keeps_one_copy_across_files(spark, landing):
    src, state = landing
    act = dict(user_id="u1", activity_id="7", advertiser_id="4410021", campaign_id="0", event_time=ts(1),
               event_sub_type=None, custom_var=None)
    _drop(spark, src, "site_activities", schemas.ACTIVITIES, [act, act], 1)
    assert sj.streaming_redelivery_dedup(spark, src, out=state).count() == 1
    _drop(spark, src, "site_activities", schemas.ACTIVITIES, [act, dict(act, custom_var="x")], 2)
    assert sj.streaming_redelivery_dedup(spark, src, out=state).count() == 2


def _late(spark, src, state, job, first, second, **more):
    """The stored result after a first delivery, after a run without one, and after a late second delivery."""
    found = []
    for part, logs in enumerate((first, {}, second)):
        for name, rows in logs.items():
            _drop(spark, src, name, schemas.EVENT_LOGS[name], rows, part)
        found.append(sorted(tuple(r) for r in job(spark, src, out=state, **more).collect()))
    assert found[0] == found[1]
    return found[0], found[2]


def _lookups(spark, src):
    """The lookups, and logs without rows yet."""
    for name, schema in schemas.EVENT_LOGS.items():
        _drop(spark, src, name, schema, [], 9)
    for name, schema, rows in (
            ("campaign_lookup", schemas.CAMPAIGNS, [{"campaign_id": "1", "campaign": "One"}]),
            ("placement_lookup", schemas.PLACEMENTS, [{"placement_id": "X", "placement": "a_PRO_t_s_x_y_p_A"}]),
            ("keyword_lookup", schemas.KEYWORDS, []),
            ("activity_lookup", schemas.ACTIVITY_NAMES, [
                {"activity_id": "1", "activity": "Login"}, {"activity_id": "2", "activity": "Application Approved"},
                {"activity_id": "3", "activity": "Application Submit"}])):
        _frame(spark, schema, rows).write.parquet(os.path.join(src, f"{name}.parquet"))


def _act(u, tag, day):
    return dict(user_id=u, activity_id=tag, advertiser_id="4410021", campaign_id="1", placement_id="X",
                event_time=ts(day), event_sub_type="VIEW")


def test_user_flags_change_back_and_forth(spark, landing):
    src, state = landing
    _lookups(spark, src)
    first, second = _late(
        spark, src, state, sj.streaming_user_flags,
        {"site_activities": [_act("a", "1", 5), _act("b", "1", 5), _act("c", "2", 9), _act(None, "1", 1)]},
        {"site_activities": [_act("a", "2", 3), _act("b", "3", 6), _act("c", "1", 8), _act("d", "9", 1)]})
    assert first == [("a", 1, 0), ("b", 1, 0), ("c", 0, 1)]
    assert second == [("a", 0, 1), ("b", 1, 1), ("c", 1, 1), ("d", 0, 0)]


def test_heavy_cookies_reach_the_threshold_late(spark, landing):
    first, second = _late(
        spark, *landing, sj.streaming_heavy_cookie_alerts,
        {"ad_impressions": [_imp("a", 1), _imp("a", 2), _imp("b", 1), _imp("b", 1)]},
        {"ad_impressions": [_imp("a", 1, "2"), _imp("a", 3), _imp(None, 3), _imp(None, 3)]}, threshold=2)
    day = ts(1).date()
    assert first == [("b", day, 2, 1)]
    assert second == [("a", day, 2, 2), ("b", day, 2, 1)]


def test_late_clicks_count_in_their_hour(spark, landing):
    def click(day, keyword=None):
        return {**_imp("a", day), "keyword_id": keyword}

    first, second = _late(spark, *landing, sj.streaming_hourly_clicks,
                          {"ad_clicks": [click(1), click(2)]}, {"ad_clicks": [click(1, "k"), click(3)]})
    assert [r[1:] for r in first] == [("1", 1, 0)] * 2
    assert [r[1:] for r in second] == [("1", 2, 1), ("1", 1, 0), ("1", 1, 0)]


def test_touches_arrive_after_their_conversion(spark, landing):
    src, state = landing
    _lookups(spark, src)
    first, second = _late(
        spark, src, state, sj.streaming_last_touch_attribution,
        {"site_activities": [_act("a", "3", 9)], "ad_impressions": [_imp("a", 3)]},
        {"ad_impressions": [_imp("a", 5), _imp("a", 10)], "ad_clicks": [_imp("b", 5)]})
    assert [r[-1] for r in first] == [6] and [r[-1] for r in second] == [4]


def test_a_replayed_batch_is_merged_once(spark, landing):
    """A stop after a merge but before the stream's own commit makes the batch come again."""
    src, state = landing
    _drop(spark, src, "ad_impressions", schemas.IMPRESSIONS, [_imp("a", 1)], 1)
    found = sj.streaming_daily_delivery(spark, src, out=state).collect()
    commits = os.path.join(state, "_checkpoints", "current", "commits")
    for name in os.listdir(commits):  # made by this test's own stream
        os.remove(os.path.join(commits, name))
    assert sj.streaming_daily_delivery(spark, src, out=state).collect() == found
