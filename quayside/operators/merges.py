"""Merge incoming rows into a keyed table using insert-only, upsert or SCD Type 2 semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.datasets import ARRIVAL_ORDER_COLUMNS, RECORD_ID_COLUMNS
from quayside.functions.keys import all_not_null
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import split_by_batch, exclude_existing_keys
from quayside.operators.ranking import deduplicate_keep_first, top_n_per_group


def get_rows_to_insert(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key not in ``existing_df``, ignoring conflicts."""
    return exclude_existing_keys(deduplicate_keep_first(df, key), existing_df, key)


def upsert(
    existing_df: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return the table after upserting ``updates_df`` in arrival order.

    New keys are inserted, and existing keys have only ``update_columns`` updated. Rows with a null
    in any key column are skipped.
    """
    preserved_columns = [
        column
        for column in existing_df.columns
        if column not in (*key, *update_columns)
    ]
    updates_df = updates_df.selectExpr(*existing_df.columns, *ARRIVAL_ORDER_COLUMNS)
    affected_df, unaffected_df = split_by_batch(existing_df, updates_df, key)
    # Existing rows get null arrival columns, which sort first.
    arrival_order = f"struct({', '.join(ARRIVAL_ORDER_COLUMNS)})"
    merged_df = aggregate(
        union_all([updates_df, affected_df]),
        key,
        f"min_by(struct({', '.join(preserved_columns)}), {arrival_order}) AS oldest",
        f"max_by(struct({', '.join(update_columns)}), {arrival_order}) AS newest",
        f"bool_or({all_not_null(key)}) AS is_keyed",
    ).filter("is_keyed")
    return unaffected_df.unionByName(merged_df.select(*key, "oldest.*", "newest.*"))


def get_scd2_changes(
    history_df: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the SCD Type 2 versions that ``updates_df`` opens or closes.

    A key's last row in a load opens a new version and closes the previous one if they differ in
    ``tracked_columns``. ``history_df`` must predate all updates and contain the key and tracked
    columns plus ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``. Each window
    partition holds at most one row per load.
    """
    latest_first = [f"{column} DESC" for column in RECORD_ID_COLUMNS]
    latest_per_load = top_n_per_group(
        updates_df.filter(all_not_null(key)), [*key, "load_ts"], latest_first, 1
    )
    latest_per_load = latest_per_load.selectExpr(
        *key, *tracked_columns, "load_ts AS valid_from"
    )
    current_df = history_df.filter("is_current")

    version_window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY valid_from)"
    tracked_struct = f"struct({', '.join(tracked_columns)})"
    return (
        union_all(
            [
                latest_per_load,
                current_df.select(*key, *tracked_columns, "valid_from", "version_no"),
            ]
        )
        .selectExpr(
            "*",
            f"lag({tracked_struct}) {version_window} <=> {tracked_struct} AS unchanged",
        )
        .filter("NOT unchanged")
        .selectExpr(
            *key,
            *tracked_columns,
            f"coalesce(max(version_no) {version_window}, 1) - 1 + row_number() {version_window} AS version_no",
            "valid_from",
            f"lead(valid_from) {version_window} AS valid_to",
            "version_no IS NULL AS is_new",
        )
        .filter("is_new OR valid_to IS NOT NULL")
        .selectExpr("* EXCEPT (is_new)", "valid_to IS NULL AS is_current")
    )
