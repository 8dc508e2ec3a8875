"""Every job with a SQL statement of its result matches DuckDB on the small
tables and on the table copy full of nulls, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import diff
from weekcast.plans import forecast, jobs
from weekcast.plans.sql_equivalents import SQL_BY_QUERY


def _job(name):
    return getattr(jobs, name, None) or getattr(forecast, name)


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_matches_sql_small(spark, sf0001, name):
    assert diff(_job(name)(spark, sf0001), sf0001, SQL_BY_QUERY[name]) is None


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_matches_sql_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert diff(_job(name)(spark, odd), odd, SQL_BY_QUERY[name]) is None
