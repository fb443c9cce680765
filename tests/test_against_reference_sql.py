"""Every job that has DuckDB reference SQL against it, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from hitparade.plans import batch, history
from hitparade.plans.history_sql import HISTORY_SQL
from hitparade.plans.reference_sql import REFERENCE_SQL

from helpers import norm, rows, same_rows

SQL = {**REFERENCE_SQL, **HISTORY_SQL}


def _compare(name, spark, folder, duck):
    job = getattr(history if name in HISTORY_SQL else batch, name)
    got_df = job(spark, folder)
    rel = duck.execute(SQL[name])
    expected_cols = [d[0] for d in rel.description]
    expected = [tuple(norm(v) for v in r) for r in rel.fetchall()]
    assert got_df.columns == expected_cols
    got = rows(got_df)
    assert len(got) == len(expected)
    assert same_rows(got, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(name, spark, sf001, duck_sf001):
    _compare(name, spark, sf001, duck_sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    _compare(name, spark, odd_dir, duck_odd)
