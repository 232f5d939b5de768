"""Check that every query with a SQL definition returns the same rows as that definition."""

import pytest

from tests.support import assert_matches_definition
from wordtide.plans.catalog import discover_queries
from wordtide.plans.definitions import get_sql_definition

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_definition(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_dir, query):
    assert_matches_definition(query(spark, data_dir), query, data_dir)
