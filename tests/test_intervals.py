"""Lift intervals against resampling user by user.  All users are made up for this test."""

from __future__ import annotations

import numpy as np

from adlens.operators import intervals


def test_limits_equal_those_of_single_users(spark):
    rng = np.random.default_rng(1)
    n = 600
    ads, a, b = rng.integers(1, 5, n), rng.random(n) < 0.4, rng.random(n) < 0.3
    converter = rng.random(n) < np.where(a, 0.3, 0.15)
    rows = [(f"u{i}", "ATL", int(ads[i]), [p for p, has in (("A", a[i]), ("B", b[i])) if has], int(converter[i])) for i in range(n)]
    users = spark.createDataFrame(rows, "user_id string, tier string, ads long, partners array<string>, converter long")
    found = {r.partner: r for r in intervals.lift_intervals(users).collect()}

    def lift(weight: np.ndarray, reached: np.ndarray) -> float:
        converted = expected = 0.0
        for level in range(1, 5):
            inside, outside = weight * (reached & (ads == level)), weight * (~reached & (ads == level))
            if outside.sum():
                converted += (inside * converter).sum()
                expected += inside.sum() * (outside * converter).sum() / outside.sum()
        return converted / expected

    for partner, reached in (("A", a), ("B", b)):
        lifts = np.array([lift(rng.poisson(1, n), reached) for _ in range(4000)])
        r = found[partner]
        assert abs(r.lift - lift(np.ones(n), reached)) < 1e-9
        assert 0.01 < (lifts < r.lift_low).mean() < 0.04 and 0.96 < (lifts < r.lift_high).mean() < 0.99


def test_draws_do_not_grow_with_the_kinds_of_users(spark):
    """Users may share partners in very many ways; a partner's groups hold one row for each number of ads."""
    names = [f"P{i}" for i in range(12)]
    rows = [(f"u{i}", "ATL", 1 + i % 2, [n for k, n in enumerate(names) if i >> k & 1], int(i % 5 == 0)) for i in range(4096)]
    users = spark.createDataFrame(rows, "user_id string, tier string, ads long, partners array<string>, converter long")
    levels = intervals.lift_levels(users)
    assert levels.count() == 2 * len(names) - 1  # users with an even number have one ad, and P0 only odd ones
    found = intervals.lift_intervals(users).collect()
    assert {r.partner for r in found} == set(names)
    for r in found:
        assert (r.lift is None) == (r.lift_low is None) == (r.lift_high is None)
        assert r.lift is None or r.lift_low <= r.lift <= r.lift_high
