"""Checks for the analyses with no fixed output: brute force, exact identities, held-out accuracy."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from adlens.config import BANK_STUDY as S
from adlens.operators import channels as ch
from adlens.operators import overlap as ov
from adlens.sources.tables import load_tables
from tests.tables import ts

# Made-up paths: (user, [(day, channel)], converted).
PATHS = [
    ("a", [(1, "A")], True),
    ("b", [(1, "B")], False),
    ("c", [(1, "A"), (2, "B")], True),
    ("d", [(1, "B"), (2, "A"), (3, "C")], True),
    ("e", [(1, "C")], False),
]


@pytest.fixture(scope="module")
def paths(spark):
    rows = [(u, ts(day), c, conv) for u, steps, conv in PATHS for day, c in steps]
    return spark.createDataFrame(rows, "user_id string, event_time timestamp, channel string, converted boolean")


def _brute_force_probability(edges: dict, removed=None) -> float:
    """Absorption probability by iterating the chain to convergence."""
    states = sorted({s for s, _ in edges} | {t for _, t in edges})
    out = {s: sum(n for (f, _), n in edges.items() if f == s) for s in states}
    value = {s: 0.0 for s in states}
    value[ch.CONVERSION] = 1.0
    for _ in range(2000):
        new = dict(value)
        for s in states:
            if s in (ch.CONVERSION, ch.NULL) or s == removed or not out.get(s):
                continue
            new[s] = sum(n / out[s] * (0.0 if t == removed else value[t])
                         for (f, t), n in edges.items() if f == s)
        value = new
    return value[ch.START]


def test_markov_matches_iterated_chain(spark, paths):
    trans = ch.transition_counts(paths).toPandas()
    edges = {(r.from_state, r.to_state): r.n for r in trans.itertuples()}
    assert edges[(ch.START, "A")] == 2 and edges[("C", ch.CONVERSION)] == 1 and edges[("C", ch.NULL)] == 1
    for removed in (None, "A", "B", "C"):
        assert math.isclose(ch.conversion_probability(trans, removed),
                            _brute_force_probability(edges, removed), rel_tol=1e-9, abs_tol=1e-12)
    result = {r.channel: r for r in ch.markov_from_paths(paths).collect()}
    assert set(result) == {"A", "B", "C"}
    assert math.isclose(sum(r.credit for r in result.values()), 3.0)
    assert math.isclose(sum(r.share for r in result.values()), 1.0)


def _shapley_by_permutations(sets: list[tuple[set, bool]]) -> dict:
    players = sorted(set().union(*[s for s, _ in sets]))

    def v(coalition):
        return sum(1 for s, conv in sets if conv and s <= coalition)

    value = {p: 0.0 for p in players}
    perms = list(itertools.permutations(players))
    for order in perms:
        seen = set()
        for p in order:
            value[p] += v(seen | {p}) - v(seen)
            seen.add(p)
    return {p: x / len(perms) for p, x in value.items()}


def test_shapley_matches_permutation_average(spark, paths):
    sets = [({c for _, c in steps}, conv) for _, steps, conv in PATHS]
    expected = _shapley_by_permutations(sets)
    got = {r.channel: r.shapley_value for r in ch.shapley_from_paths(paths).collect()}
    assert got.keys() == expected.keys()
    for k in got:
        assert math.isclose(got[k], expected[k], rel_tol=1e-9)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.001"))


def test_frequency_quantiles_are_observed_values_at_their_ranks(small):
    exposure = ov.user_exposure(ov.enriched_impressions(small, S), S)
    got = ov.approx_frequency_quantiles(exposure).toPandas()
    exact = exposure.toPandas()
    keys = ov.SEGMENT
    for row in got.itertuples():
        mask = np.ones(len(exact), dtype=bool)
        for k in keys:
            v = getattr(row, k)
            mask &= exact[k].isna().to_numpy() if pd.isna(v) else (exact[k] == v).to_numpy()
        values = np.sort(exact.loc[mask, "impressions"].to_numpy())
        assert row.users == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = getattr(row, col)
            below = np.searchsorted(values, x, side="left") / len(values)
            upto = np.searchsorted(values, x, side="right") / len(values)
            assert x in values
            assert below - 0.01 <= q <= upto + 0.01
