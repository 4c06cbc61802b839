"""Plan shape: no cartesian products, nested-loop joins or row-at-a-time Python in the jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from adlens.plans import jobs

# Jobs that store tables or fit models run actions while they are built, so
# their plans are checked through the operators they call.
SKIP = {"abandoned_application_audience", "overlap_report", "journey_report", "displaced_attribution", "event_log_load", "impression_dedup_merge",
        "user_exposure_upsert", "journey_incremental_refresh", "user_segment_clustering",
        "converter_propensity_model"}
NAMES = sorted(n for n, f in vars(jobs).items()
               if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
               and n not in SKIP and n not in {"reduce"})
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_forbidden_operator(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_are_pruned_and_filtered(spark, sf0001):
    plan = _plan(jobs.enriched_impressions(spark, sf0001))
    assert "PushedFilters: [IsNotNull(advertiser_id), EqualTo(advertiser_id,4410021)" in plan
    assert "measurable_imps" not in plan.split("ReadSchema:")[1].split("\n")[0]
