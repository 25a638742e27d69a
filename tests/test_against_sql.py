"""Every job that has a plain-SQL statement returns the same rows as DuckDB running it."""

import pytest

import support
from basketlens import plain_sql
from basketlens.plans import jobs


@pytest.fixture(scope="module")
def con(small_dir):
    return support.duck(small_dir)


@pytest.mark.parametrize("name", plain_sql.names())
def test_job_matches_statement(spark, small_dir, con, name):
    df = getattr(jobs, name)(spark, small_dir)
    got = [tuple(r) for r in df.collect()]
    res = con.execute(plain_sql.statement(name))
    expected = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    assert support.same_rows(got, expected), support.diff(got, expected)
