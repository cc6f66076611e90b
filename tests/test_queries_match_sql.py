"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from lobbyledger.queries import catalog
from tests.comparing import assert_matches_sql, get_reference_sql

QUERIES = catalog()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def assert_query_matches_sql(spark, name, input_dir):
    assert_matches_sql(
        QUERIES[name](spark, input_dir), get_reference_sql(QUERIES[name]), input_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_across_many_partitions(
    spark, awkward_dir, spread_out, name
):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in WITH_SQL:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
