"""Check that every query runs on empty tables and returns only its fixed summary rows, if any."""

from __future__ import annotations

import pytest

from quayside.queries import named_queries

EXPECTED_ROW_COUNTS = {
    "avg_installments": 1,
    "delay_score_correlation": 1,
    "revenue_rollup": 1,
    "reports_from_warehouse": 3,
    "validate_loads": 7,
    "build_dimensions": 42,
    "profile_raw_columns": 60,
}


@pytest.mark.parametrize("query", named_queries())
def test_query_runs_on_empty_tables(spark, empty_dir, query):
    rows = named_queries()[query](spark, empty_dir).collect()
    assert len(rows) == EXPECTED_ROW_COUNTS.get(query, 0)
    assert not any(value for row in rows for value in row if not isinstance(value, str))
