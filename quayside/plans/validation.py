"""Validation of stored tables: row counts, duplicate keys, audit columns and previews."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from quayside.datasets import AUDIT_COLUMNS, KEYED_DATASETS, RECORD_ID_COLUMNS, Dataset
from quayside.functions.keys import all_not_null, concat_key, string_array_literal
from quayside.operators.constraints import (
    KeyViolationError,
    find_key_violations,
    repeated_keys,
)
from quayside.operators.frames import aggregate, union_all
from quayside.operators.normalize import add_load_timestamp
from quayside.operators.ranking import deduplicate_keep_first
from quayside.plans.staging import stage_feeds
from quayside.runtime import materialize, run_concurrently
from quayside.sources.feeds import read_keyed_feeds, read_typed
from quayside.sources.layouts import KeyIndex
from quayside.sources.tables import (
    AppendTable,
    Database,
    LayeredTables,
    UnusableTableError,
)

PREVIEW_ROWS = 10
AUDIT_PREVIEW_ROWS = 5
# Maximum number of violations to include in an error message.
_MAX_EXAMPLES = 5


class ValidationResult(NamedTuple):
    """Post-load validation results for manual review."""

    summary: DataFrame
    previews: DataFrame
    audit_previews: DataFrame
    repeated_keys: DataFrame


def _stacked(tables: Mapping[Dataset, DataFrame], *columns: str) -> DataFrame:
    """Union the tables as ``dataset``, ``record_key`` and ``columns`` to check them in one job."""
    return union_all(
        df.selectExpr(
            f"'{dataset.name}' AS dataset",
            f"{concat_key(dataset.key)} AS record_key",
            *columns,
        )
        for dataset, df in tables.items()
    )


def preview(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return each table's first ten rows by key, with row number, audit columns and JSON values."""

    def preview_table(dataset: Dataset, df: DataFrame) -> DataFrame:
        row_struct = (
            f"struct({', '.join([*dataset.key, *dataset.payload, *AUDIT_COLUMNS])})"
        )
        value_struct = f"struct({', '.join(dataset.columns)})"
        return (
            df.orderBy(*dataset.key)
            .limit(PREVIEW_ROWS)
            .selectExpr(
                f"posexplode(sort_array(collect_list({row_struct}))) AS (position, row)"
            )
            .selectExpr("position + 1 AS row_no", "row.*")
            .selectExpr(
                "*",
                f"to_json({value_struct}, map('ignoreNullFields', 'false')) AS record",
            )
        )

    previews = {dataset: preview_table(dataset, df) for dataset, df in tables.items()}
    return _stacked(previews, "row_no", *AUDIT_COLUMNS, "record")


def validate(
    database: Database, loaded_tables: Mapping[Dataset, LayeredTables]
) -> ValidationResult:
    """Validate the stage and archive tables, and write ``stage_previews`` and ``stage_repeats``.

    The summary has one row per dataset. A valid load has no duplicate keys and no rows with a
    missing hash or load timestamp.
    """
    stages = {
        dataset: tables["stage"].read() for dataset, tables in loaded_tables.items()
    }
    archives = {
        dataset: tables["archive"].read() for dataset, tables in loaded_tables.items()
    }
    staged_df = _stacked(stages, f"{all_not_null(AUDIT_COLUMNS)} AS is_audited")
    previews, duplicates = run_concurrently(
        database.spark,
        lambda: database.replace("stage_previews", preview(stages)),
        lambda: database.replace(
            "stage_repeats", repeated_keys(staged_df, ["dataset", "record_key"])
        ),
    )
    audit_previews = previews.filter(f"row_no <= {AUDIT_PREVIEW_ROWS}").drop("record")

    dataset_names = string_array_literal(dataset.name for dataset in loaded_tables)
    check_results = [
        database.spark.sql(f"SELECT explode({dataset_names}) AS dataset"),
        aggregate(
            staged_df,
            ["dataset"],
            "count(*) AS staged",
            "count_if(NOT is_audited) AS unaudited",
        ),
        aggregate(_stacked(archives), ["dataset"], "count(*) AS archived"),
        duplicates,
        audit_previews.selectExpr("dataset", "struct(row_no, md5_hash) AS previewed"),
    ]
    summary = aggregate(
        union_all(check_results),
        ["dataset"],
        "coalesce(sum(staged), 0) AS stage_rows",
        "coalesce(sum(archived), 0) AS archive_rows",
        "count(row_count) AS repeated_keys",
        "coalesce(sum(unaudited), 0) AS missing_audit",
        "sort_array(collect_list(previewed)).md5_hash AS preview_hashes",
    )
    return ValidationResult(summary, previews, audit_previews, duplicates)


def require_valid_keys(tables: Mapping[Dataset, DataFrame]) -> None:
    """Raise ``KeyViolationError`` if any table has null or duplicate keys."""
    key_counts = aggregate(
        _stacked(tables), ["dataset", "record_key"], "count(*) AS row_count"
    )
    violations = key_counts.filter("row_count > 1 OR record_key IS NULL")
    if examples := violations.orderBy("dataset", "record_key").take(_MAX_EXAMPLES):
        raise KeyViolationError(
            f"Null or repeated keys, such as {list(map(tuple, examples))}", violations
        )


def require_equal_counts(
    stage_tables: Mapping[Dataset, DataFrame], final_tables: Mapping[Dataset, DataFrame]
) -> None:
    """Raise ``UnusableTableError`` if any dataset's stage and final row counts differ."""
    weights = union_all(
        df.selectExpr(f"'{dataset.name}' AS dataset", f"{weight} AS weight")
        for tables, weight in ((stage_tables, -1), (final_tables, 1))
        for dataset, df in tables.items()
    )
    count_diffs = aggregate(weights, ["dataset"], "sum(weight) AS surplus").filter(
        "surplus != 0"
    )
    if mismatches := dict(count_diffs.collect()):
        raise UnusableTableError(
            f"Final tables differ from their stage by so many rows: {mismatches}"
        )


def append_strict(
    table: AppendTable, dataset: Dataset, df: DataFrame, label: str | None = None
) -> None:
    """Append normalized rows, or raise ``KeyViolationError`` without modifying the table.

    Keys must be non-null. Keys and hashes must be unique across the batch and the existing rows.
    """
    if label in table.labels:
        return
    indexes = KeyIndex(table, "key", dataset.key), KeyIndex(table, "hash", ["md5_hash"])
    existing_df = union_all(index.matching(df) for index in indexes)
    violations = find_key_violations(df, existing_df, dataset.key).selectExpr(
        *RECORD_ID_COLUMNS, f"{concat_key(dataset.key)} AS record_key", "violation"
    )
    violations = materialize(violations, "violations")
    if not violations.isEmpty():
        raise KeyViolationError(
            f"Some rows would break the key or hash of {table.name}", violations
        )
    table.append(add_load_timestamp(df), label)
    run_concurrently(table.spark, *(index.update for index in indexes))


def validate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the seven keyed feeds, then validate the stored tables."""
    database = Database.default(spark)
    return validate(
        database, stage_feeds(database, read_keyed_feeds(spark, data_dir))
    ).summary


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten staged rows of each keyed feed without writing any tables."""

    def read_preview_rows(dataset: Dataset) -> DataFrame:
        df = read_typed(spark, data_dir, dataset)
        key = list(dataset.key)
        preview_keys = (
            df.select(key).dropna().distinct().orderBy(key).limit(PREVIEW_ROWS)
        )
        return add_load_timestamp(
            deduplicate_keep_first(df.join(broadcast(preview_keys), key), key)
        )

    return preview({dataset: read_preview_rows(dataset) for dataset in KEYED_DATASETS})
