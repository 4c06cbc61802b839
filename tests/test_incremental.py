"""Stored and incremental jobs give the same result when run again over the same input."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from adlens.config import BANK_STUDY, Tags
from adlens.operators import journey
from adlens.plans import incremental, jobs, versions
from adlens.sources import schemas
from tests.tables import make_tables, ts


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_reruns_change_nothing(spark, sf0001, tmp_path):
    for name in ("event_log_load", "impression_dedup_merge", "user_exposure_upsert",
                 "journey_incremental_refresh", "overlap_report"):
        out = str(tmp_path / name)
        first = _bag(getattr(jobs, name)(spark, sf0001, out=out))
        second = _bag(getattr(jobs, name)(spark, sf0001, out=out))
        assert first == second, name


def test_impressions_without_a_date_are_merged_once(spark, sf0001, tmp_path):
    path = str(tmp_path / "ad_impressions.parquet")
    rows = spark.read.parquet(f"{sf0001}/ad_impressions.parquet").limit(50)
    undated = rows.withColumn("event_date", F.lit(None).cast("date"))
    rows.union(undated).union(undated).write.parquet(path)
    found = _bag(jobs.impression_dedup_merge(spark, str(tmp_path), out=str(tmp_path / "merged")))
    assert found == _bag(spark.read.schema(schemas.IMPRESSIONS).parquet(path).distinct())
    assert any(row[schemas.IMPRESSIONS.fieldNames().index("event_date")] is None for row in found)


def test_upsert_equals_whole_input_exposure(spark, sf0001, tmp_path):
    stored = _bag(jobs.user_exposure_upsert(spark, sf0001, out=str(tmp_path / "x"), dates_per_merge=5))
    assert stored == _bag(jobs.user_exposure(spark, sf0001))


def test_incremental_journey_equals_whole_journey(spark, sf0001, tmp_path):
    built = _bag(jobs.journey_incremental_refresh(spark, sf0001, out=str(tmp_path / "j"), dates_per_batch=9))
    whole = _bag(jobs.journey_report(spark, sf0001, out=str(tmp_path / "w")))
    assert built == whole


def test_rows_are_digested_once_for_all_batches(spark, sf0001, tmp_path, monkeypatch):
    calls = []
    for module in (jobs, incremental):
        monkeypatch.setattr(module, "digests", lambda *logs: calls.append(len(logs)) or versions.digests(*logs), raising=False)
    jobs.journey_incremental_refresh(spark, sf0001, out=str(tmp_path / "j"), dates_per_batch=20)
    jobs.user_exposure_upsert(spark, sf0001, out=str(tmp_path / "x"), dates_per_merge=20)
    assert calls == [3, 1]


def test_steps_meet_exposure_and_flags_in_one_join(spark, tmp_path):
    """All rows are made up: an exposure without a campaign counts, users without an ad or an id stay out."""
    media = {"advertiser_id": BANK_STUDY.advertiser_ids[0], "placement_id": "p"}
    act = lambda user, day, tag: {"user_id": user, "activity_id": tag, "advertiser_id": "x", "event_time": ts(day)}
    t = make_tables(
        spark,
        impressions=[media | {"user_id": "late", "event_time": ts(3)}, media | {"user_id": None, "campaign_id": "1", "event_time": ts(1)}],
        clicks=2 * [media | {"user_id": "silent", "campaign_id": "1", "event_time": ts(2)}],
        activities=[act("late", 1, "in"), act("late", 1, "in"), act("late", 4, "none"), act("never", 2, "in"), act(None, 2, "in"), act("0", 2, "in")],
        campaigns=[{"campaign_id": "1", "campaign": "One"}], activity_names=[{"activity_id": "in", "activity": "Login"}])
    root, now = str(tmp_path), versions.digests(t.impressions, t.clicks, t.activities)
    for days in ((1, 2), (3, 4)):
        incremental.refresh_journey(t, BANK_STUDY, [ts(day).date() for day in days], root, now)
    found = incremental.current_journey(spark, root)
    assert _bag(found) == _bag(journey.journey_report(t, BANK_STUDY))
    assert Counter(row.user_id for row in found.collect()) == {"late": 3, "silent": 2}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_dates_delivered_late_and_in_any_order(spark, sf0001, tmp_path):
    """A date that grows after it was merged, and one that comes last, count in full."""
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    for name in ("campaign_lookup", "placement_lookup", "keyword_lookup", "activity_lookup"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    # Rows of every third user come in the second delivery, and so does one whole date.
    late = (F.crc32("user_id") % 3 == 0) | (F.dayofmonth("event_date") == 9)
    late = F.coalesce(late, F.lit(True))
    for delivery in (~late, late):
        for name in schemas.EVENT_LOGS:
            rows = spark.read.parquet(f"{sf0001}/{name}.parquet").where(delivery)
            rows.write.mode("append").parquet(f"{src}/{name}.parquet")
        journey = _bag(jobs.journey_incremental_refresh(spark, src, out=f"{state}/journey", dates_per_batch=60))
        exposure = _bag(jobs.user_exposure_upsert(spark, src, out=f"{state}/exposure", dates_per_merge=60))
        # Made-up rest of a merge that was stopped while it recorded its dates.
        for name in ("journey", "exposure"):
            os.makedirs(f"{state}/{name}/_log/stopped/_temporary/0")
        assert journey == _bag(jobs.journey_report(spark, src, out=f"{state}/whole"))
        assert exposure == _bag(jobs.user_exposure(spark, src))
        for name in ("journey", "exposure"):
            os.rename(f"{state}/{name}/_log/stopped", f"{state}/{name}/_log/stopped-{uuid4().hex}")


def test_studies_do_not_share_what_they_store(spark, sf0001):
    other = replace(BANK_STUDY, conversions=Tags(("Login",)), audience="OTHER")
    first = jobs.overlap_report(spark, sf0001)
    rows = _bag(first)
    exposure = _bag(jobs.user_exposure_upsert(spark, sf0001))
    jobs.overlap_report(spark, sf0001, other).count()
    assert _bag(first) == rows
    assert _bag(jobs.user_exposure_upsert(spark, sf0001, other)) == _bag(jobs.user_exposure(spark, sf0001, other)) != exposure


def test_journey_is_stored_by_reporting_date(spark, sf0001, tmp_path):
    jobs.journey_report(spark, sf0001, out=str(tmp_path / "j"))
    stored = {r.event_date for r in spark.read.parquet(str(tmp_path / "j")).select("event_date").distinct().collect()}
    logs = {r.event_date for name in schemas.EVENT_LOGS
            for r in spark.read.parquet(f"{sf0001}/{name}.parquet").select("event_date").distinct().collect()}
    assert stored <= logs


def test_a_corrected_delivery_replaces_changed_dates_only(spark, sf0001, tmp_path):
    root = str(tmp_path)
    clicks = spark.read.parquet(f"{sf0001}/ad_clicks.parquet").select(*schemas.CLICKS.fieldNames())
    merge = lambda rows: {r.event_date.isoformat(): tuple(r)[2:] for r in incremental.merge_logs({"ad_clicks": rows}, root).collect()}
    stored = lambda: _bag(incremental.stored_log(spark, root, "ad_clicks"))
    first = merge(clicks)
    assert all(n == (0, rows, 0, rows, True) for n in first.values() for rows in [n[1]])
    assert stored() == _bag(clicks)
    before = versions.latest(spark, f"{root}/ad_clicks")
    # Made-up corrections: one date loses all its rows, one has another row in place of one, one repeats a row.
    gone, changed, longer = sorted(first)[5:8]
    on = lambda day: F.col("event_date") == F.lit(day).cast("date")
    one = lambda day: clicks.where(on(day)).limit(1)
    rest = clicks.where(~on(gone) & ~on(changed)).union(one(longer))
    second = rest.union(clicks.where(on(changed)).exceptAll(one(changed))).union(
        one(changed).withColumn("site_id", F.lit("made up")))
    expected = _bag(second)
    found = merge(second)
    n = lambda day: first[day][1]
    assert {day: row for day, row in found.items() if row[4]} == {
        gone: (n(gone), 0, n(gone), 0, True), changed: (n(changed), n(changed), 1, 1, True),
        longer: (n(longer), n(longer) + 1, 0, 1, True)}
    assert stored() == expected
    version, now = versions.latest(spark, f"{root}/ad_clicks")
    assert {day for day in before[1] if now.get(day) != before[1][day]} == {gone, changed, longer}
    assert not any(row[4] for row in merge(second.repartition(3)).values())
    assert versions.latest(spark, f"{root}/ad_clicks")[0] == version


def test_a_stopped_write_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path)
    clicks = spark.read.parquet(f"{sf0001}/ad_clicks.parquet").select(*schemas.CLICKS.fieldNames())
    incremental.merge_logs({"ad_clicks": clicks}, root)
    late = clicks.withColumn("event_date", F.date_add("event_date", 1))
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise KeyboardInterrupt
        stopped.setattr(versions, "latest", lambda *a, real=versions.latest, calls=[]: stop() if calls else calls.append(1) or real(*a))
        with pytest.raises(KeyboardInterrupt):  # all rows are written, but not committed
            incremental.merge_logs({"ad_clicks": late}, root)
    assert _bag(incremental.stored_log(spark, root, "ad_clicks")) == _bag(clicks)
    incremental.merge_logs({"ad_clicks": late}, root)
    assert _bag(incremental.stored_log(spark, root, "ad_clicks")) == _bag(late)


def test_a_date_without_audience_rows_leaves_the_exposure(spark, sf0001, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for name in schemas.ALL_TABLES:
        if name != "ad_impressions":
            spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    rows = spark.read.parquet(f"{sf0001}/ad_impressions.parquet")
    emptied = F.dayofmonth("event_date") == 9
    for delivery in (rows, rows.withColumn("placement_id", F.when(~emptied, F.col("placement_id"))),
                     rows.where(~emptied)):
        delivery.write.mode("overwrite").parquet(f"{src}/ad_impressions.parquet")
        assert _bag(jobs.user_exposure_upsert(spark, src, out=out)) == _bag(jobs.user_exposure(spark, src))


def test_few_files_for_each_date(spark, sf0001, tmp_path):
    jobs.journey_report(spark, sf0001, out=str(tmp_path / "j"))
    files = Counter(os.path.dirname(path) for path in spark.read.parquet(str(tmp_path / "j")).inputFiles())
    assert set(files.values()) == {1}
