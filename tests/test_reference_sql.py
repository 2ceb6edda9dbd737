"""Every query that has reference SQL returns exactly the rows DuckDB computes from the same extract."""

import pytest

from compare import diff, duck
from ingot import queries
from ingot.oracle import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, small_dir, con, name):
    df = getattr(queries, name)(spark, small_dir)
    assert diff(df, con, SQL[name]) == ""


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_rows_match_reference_sql(spark, odd_dir, odd_con, name):
    df = getattr(queries, name)(spark, odd_dir)
    assert diff(df, odd_con, SQL[name]) == ""
