"""Cell-level checks: blank values, whitespace padding, cast failures and type drift.

Each check takes one scan. Columns are evaluated in wide format, and only the results are unpivoted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import DATASETS, KEYED_DATASETS, SESSIONS, Dataset, ColumnType
from quayside.functions.cells import is_float, trim_to_null, parse_as_type
from quayside.operators.frames import aggregate, union_all
from quayside.sources.feeds import read_feed
from quayside.sources.tables import Database


def get_max_length(column: str) -> int:
    """Return the character limit for a text column in a relational target."""
    if column.endswith("_zip_code"):
        return 20
    return 100 if column.endswith(("_city", "_state")) else 64


def _add_trimmed_columns(feed: DataFrame, dataset: Dataset) -> DataFrame:
    """Add a ``<column>_text`` column with each trimmed value, or null if the value is blank."""
    return feed.selectExpr(
        "*", *(f"{trim_to_null(name)} AS {name}_text" for name in dataset.columns)
    )


def _cast_failure_predicate(dataset: Dataset, column: str) -> str:
    text_col = f"{column}_text"
    return f"{text_col} IS NOT NULL AND {parse_as_type(text_col, dataset.kinds[column])} IS NULL"


def _unpivot_columns_sql(
    dataset: Dataset, value_fn: Callable[[str], str], aliases: str
) -> str:
    """Build SQL that unpivots each declared column into ``column_name`` and ``value_fn(column)``."""
    stack_args = ", ".join(
        f"'{column}', {value_fn(column)}" for column in dataset.columns
    )
    return f"stack({len(dataset.columns)}, {stack_args}) AS (column_name, {aliases})"


def profile_columns(feed: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each column's total, blank, padded and unparseable counts and maximum length."""

    def build_counts_expr(column: str) -> str:
        return f"""
            struct(count(*) AS cells,
                   count(*) - count({column}_text) AS blank,
                   count_if({column}_text != {column}) AS padded,
                   count_if({_cast_failure_predicate(dataset, column)}) AS unreadable,
                   coalesce(max(length({column}_text)), 0) AS max_length) AS {column}_counts
        """

    return (
        _add_trimmed_columns(feed, dataset)
        .selectExpr(*map(build_counts_expr, dataset.columns))
        .selectExpr(_unpivot_columns_sql(dataset, "{}_counts".format, "counts"))
        .selectExpr(f"'{dataset.name}' AS dataset", "column_name", "counts.*")
    )


def find_invalid_cells(feed: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the raw values that fail to cast (``unreadable``) or are oversized (``too_long``)."""

    def build_violation_expr(column: str) -> str:
        if dataset.kinds[column] is ColumnType.TEXT:
            reason = "too_long"
            is_invalid = f"length({column}_text) > {get_max_length(column)}"
        else:
            reason = "unreadable"
            is_invalid = _cast_failure_predicate(dataset, column)
        violation = (
            f"struct('{column}' AS column_name, '{reason}' AS reason, {column} AS cell)"
        )
        return f"IF({is_invalid}, {violation}, NULL)"

    violations = (
        f"array_compact(array({', '.join(map(build_violation_expr, dataset.columns))}))"
    )
    return _add_trimmed_columns(feed, dataset).selectExpr(
        f"'{dataset.name}' AS dataset", "row_id", f"inline({violations})"
    )


def infer_column_types(feed: DataFrame, dataset: Dataset) -> DataFrame:
    """Infer the narrowest type for each column's non-blank values per load, and flag type drift.

    The types are empty, boolean, integer, double and string. One unparseable value forces string.
    """

    def build_type_rank_expr(column: str) -> str:
        text_col = f"{column}_text"
        return rf"""
            CASE WHEN {text_col} IS NULL THEN NULL
                 WHEN {text_col} RLIKE r'^[+-]?\d++\z' AND try_cast({text_col} AS BIGINT) IS NOT NULL THEN 1
                 WHEN {is_float(text_col)} THEN 2
                 WHEN lower({text_col}) IN ('true', 'false') THEN 0
                 ELSE 3 END AS {column}
        """

    def build_summary_expr(column: str) -> str:
        return f"""
            struct(count({column}) AS filled,
                   CASE WHEN count({column}) = 0 THEN 'empty'
                        WHEN max({column}) = 0 THEN 'boolean'
                        WHEN min({column}) = 0 OR max({column}) = 3 THEN 'string'
                        WHEN max({column}) = 1 THEN 'integer'
                        ELSE 'double' END AS inferred_type) AS {column}_summary
        """

    type_ranks = _add_trimmed_columns(feed, dataset).selectExpr(
        "load_ts", *map(build_type_rank_expr, dataset.columns)
    )
    previous_type = (
        "lag(inferred_type) OVER (PARTITION BY column_name ORDER BY load_ts)"
    )
    return (
        aggregate(type_ranks, ["load_ts"], *map(build_summary_expr, dataset.columns))
        .selectExpr(
            "load_ts", _unpivot_columns_sql(dataset, "{}_summary".format, "summary")
        )
        .selectExpr("load_ts", "column_name", "summary.*")
        .selectExpr(
            "*", f"coalesce(inferred_type != {previous_type}, false) AS drifted"
        )
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 60 columns of the eight feeds, including duplicates and rows without a key."""
    return union_all(
        profile_columns(read_feed(spark, data_dir, dataset), dataset)
        for dataset in DATASETS.values()
    )


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write values that would be lost on load to ``cell_quarantine`` and return that table."""
    invalid_df = union_all(
        find_invalid_cells(read_feed(spark, data_dir, dataset), dataset)
        for dataset in KEYED_DATASETS
    )
    return Database.default(spark).replace("cell_quarantine", invalid_df)


def infer_session_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each load of the sessions feed and flag drift between loads."""
    return infer_column_types(read_feed(spark, data_dir, SESSIONS), SESSIONS)
