"""Every report that has reference SQL returns the same rows as that SQL.

Runs on the sf0.01 store and, when present, on the small store of odd rows
(nulls, repeated rows and repeated keys) beside it.
"""

from __future__ import annotations

import os

import pytest

from feedwright.plans import queries
from feedwright.plans.oracle import oracle_queries
from tests.compare import diff
from tests.conftest import data_dir

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    problem = diff(df, sf001, SQL[name])
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql_on_odd_rows(spark, name):
    store = os.path.join(data_dir(), "odd")
    if not os.path.isdir(store):
        pytest.skip("no store of odd rows")
    df = getattr(queries, name)(spark, store)
    problem = diff(df, store, SQL[name])
    assert problem is None, f"{name}: {problem}"
