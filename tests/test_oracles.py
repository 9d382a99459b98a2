"""Every report with a DuckDB statement returns the same rows as it."""

from __future__ import annotations

import pytest

from leadflow import jobs
from leadflow.oracles import oracle_queries
from tests.compare import assert_same, duck

ORACLES = oracle_queries()


@pytest.fixture(scope="module")
def con(medium_root):
    return duck(medium_root)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_duckdb(spark, medium_root, con, name):
    df = getattr(jobs, name)(spark, medium_root)
    assert_same(df, con, ORACLES[name])


@pytest.fixture(scope="module")
def odd_con(odd_root):
    return duck(odd_root)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_duckdb_on_odd_rows(spark, odd_root, odd_con, name):
    df = getattr(jobs, name)(spark, odd_root)
    assert_same(df, odd_con, ORACLES[name])
