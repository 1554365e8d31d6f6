"""Checks for primary key and unique hash constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.datasets import ARRIVAL_ORDER_COLUMNS, RECORD_ID_COLUMNS
from quayside.functions.keys import all_not_null, concat_key, timestamp_in
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import join_dimension, split_by_batch
from quayside.operators.ranking import deduplicate_keep_first


class KeyViolationError(Exception):
    """Raised on a primary key or unique hash violation; ``rows`` holds all violating rows."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


def find_key_violations(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows that a strict append must reject, with the first applicable ``violation``.

    Violations are ``null_key``, ``stored_key``, ``repeated_key`` (an earlier incoming row has the
    key) and ``repeated_hash`` (an existing or earlier incoming row has the hash). ``existing_df``
    needs only the potentially conflicting keys and hashes, in the same rows or in separate ones.
    """
    # Existing rows get null arrival columns, which sort first.
    constraint_columns = [*key, "md5_hash"]
    combined_df = union_all(
        [
            df.selectExpr(*constraint_columns, *ARRIVAL_ORDER_COLUMNS),
            existing_df.selectExpr(*constraint_columns),
        ]
    )
    first_by_key = deduplicate_keep_first(combined_df, key).selectExpr(
        *key, "row_id AS owner_id", "record_no AS owner_no"
    )
    first_by_hash = deduplicate_keep_first(combined_df, ["md5_hash"]).selectExpr(
        *RECORD_ID_COLUMNS, "true AS owns_hash"
    )
    violation_expr = f"""
        CASE WHEN NOT {all_not_null(key)} THEN 'null_key'
             WHEN owner_id IS NULL THEN 'stored_key'
             WHEN owner_id != row_id OR owner_no != record_no THEN 'repeated_key'
             WHEN owns_hash IS NULL THEN 'repeated_hash' END
    """
    return (
        join_dimension(df, first_by_key, key, "left", fact_key=RECORD_ID_COLUMNS)
        .join(first_by_hash, list(RECORD_ID_COLUMNS), "left")
        .selectExpr(*df.columns, f"{violation_expr} AS violation")
        .filter("violation IS NOT NULL")
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``row_count``."""
    return aggregate(df, key, "count(*) AS row_count").filter("row_count > 1")


def contested_keys(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str], skip_existing: bool
) -> DataFrame:
    """Return the few keys that could cause an atomic run to be rejected, one row per key and load.

    ``copies`` counts the key's records in that load. ``load_ts`` is null for its existing row.
    """
    existing_keys, _ = split_by_batch(existing_df.select(*key), df, key)
    counts_per_load = aggregate(
        union_all([df.select(*key, "load_ts"), existing_keys]),
        [*key, "load_ts"],
        "count(*) AS copies",
    )
    # When existing keys are skipped, only duplicates within a single load can conflict.
    count_expr = f"{'max' if skip_existing else 'sum'}(copies) OVER (PARTITION BY {', '.join(key)})"
    return (
        counts_per_load.selectExpr("*", f"{count_expr} AS most")
        .filter(f"most > 1 OR NOT {all_not_null(key)}")
        .drop("most")
    )


def find_violating_keys(
    conflicts_df: DataFrame,
    key: Sequence[str],
    skip_existing: bool,
    rejected_runs: Collection[datetime],
) -> DataFrame:
    """Return each run's violating keys, assuming that ``rejected_runs`` wrote nothing."""
    preceding_window = (
        f"PARTITION BY {', '.join(key)} ORDER BY load_ts "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    key_exists = f"count_if(load_ts IS NULL OR NOT {timestamp_in('load_ts', rejected_runs)}) OVER ({preceding_window}) > 0"
    violation_expr = f"""
        CASE WHEN NOT {all_not_null(key)} THEN 'null_key'
             WHEN {key_exists} THEN {"NULL" if skip_existing else "'stored_key'"}
             WHEN copies > 1 THEN 'repeated_key' END
    """
    return conflicts_df.selectExpr(
        "load_ts",
        f"{concat_key(key)} AS record_key",
        f"{violation_expr} AS violation",
        "copies",
    ).filter("load_ts IS NOT NULL AND violation IS NOT NULL")


def find_rejected_runs(
    conflicts_df: DataFrame, key: Sequence[str], skip_existing: bool
) -> set[datetime]:
    """Return the load timestamps of runs that must be rejected for violating the primary key.

    Iterates to a fixed point. A run's outcome depends only on the outcomes of earlier runs, so each
    iteration resolves at least one more run, and usually all of them at once.
    """
    rejected_runs: set[datetime] = set()
    while True:
        violating_runs = (
            find_violating_keys(conflicts_df, key, skip_existing, rejected_runs)
            .select("load_ts")
            .distinct()
        )
        next_rejected_runs = {run.load_ts for run in violating_runs.collect()}
        if next_rejected_runs == rejected_runs:
            return rejected_runs
        rejected_runs = next_rejected_runs
