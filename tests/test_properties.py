"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from adlens.config import BANK_STUDY as S
from adlens.operators import attribution as at
from adlens.operators import journey as jr
from adlens.operators import overlap as ov
from adlens.sources.tables import load_tables


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_tables(spark, sf0001)


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_partitioning_does_not_change_results(tables, parts):
    shuffled = replace(
        tables,
        impressions=tables.impressions.repartition(parts).orderBy(F.rand(parts)),
        clicks=tables.clicks.repartition(parts),
        activities=tables.activities.repartition(parts).orderBy(F.rand(parts + 1)),
    )
    for build in (
        lambda t: ov.overlap_report(t, S),
        lambda t: jr.user_paths(jr.journey_report(t, S)),
        lambda t: jr.journey_sessions(jr.journey_report(t, S)),
        lambda t: at.displaced_attribution_windowed(
            at.credited_conversions(t, S), at.touches_of(t, S, at.credited_conversions(t, S)), S),
    ):
        assert _bag(build(shuffled)) == _bag(build(tables))


def test_every_conversion_has_at_most_one_displaced_row(tables):
    conv = at.credited_conversions(tables, S)
    out = at.displaced_attribution_windowed(conv, at.touches_of(tables, S, conv), S)
    assert out.groupBy("user_id", "conversion_time").count().where("count > 1").count() == 0
    assert out.where("attribution > max_interactions or attribution_window > 14").count() == 0


def test_path_frequency_sums_to_journey_users(tables):
    journey = jr.journey_report(tables, S)
    paths = jr.user_paths(journey)
    total = jr.path_frequency(paths).agg(F.sum("users")).first()[0]
    assert total == journey.select("user_id").distinct().count() == paths.count()
