"""Check each query that has a ``.sql`` file against the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from quayside.duckdb_sql import statement, list_sql_files
from quayside.queries import named_queries
from tests.support import assert_rows, connect_duckdb

ORDERED_RESULTS = {
    "payment_mix",
    "orders_by_hour",
    "orders_by_month",
    "top_routes",
    "delivery_by_state",
}


@pytest.mark.parametrize("query", list_sql_files())
def test_query_matches_duckdb(spark, data_dir, query):
    result = named_queries()[query](spark, data_dir)
    expected = connect_duckdb(data_dir).execute(statement(query))
    assert result.columns == [column[0] for column in expected.description]
    assert_rows(result, expected.fetchall(), ordered=query in ORDERED_RESULTS)
