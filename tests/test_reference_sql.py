"""Every query with a DuckDB statement returns exactly what that statement returns."""

from __future__ import annotations

import os

import pytest

from adlens.operators import reference_sql, reference_sql_names
from adlens.plans import jobs
from adlens.streaming import jobs as stream_jobs
from tests.compare import assert_same, duck

NAMES = reference_sql_names()


def job(name: str):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, con_sf001, name):
    df = job(name)(spark, sf001)
    assert_same(df, con_sf001, reference_sql(name))


@pytest.fixture(scope="module")
def odd_dir(data_root):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    return d


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), reference_sql(name))
