"""Checks for duplicate keys, key collisions and discarded updates.

The feeds are unioned into a common schema so that a single query plan checks all of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import (
    ARRIVAL_ORDER_COLUMNS,
    AUDIT_SCHEMA,
    RECORD_ID_COLUMNS,
    Dataset,
)
from quayside.functions.cells import typed_values_equal
from quayside.functions.hashes import canonical_hash
from quayside.functions.keys import (
    declared_columns,
    declared_kinds,
    concat_key,
    time_literal,
)
from quayside.operators.constraints import KeyViolationError
from quayside.operators.frames import aggregate, create_empty_df, union_all
from quayside.operators.joins import join_dimension
from quayside.operators.merges import get_rows_to_insert
from quayside.operators.normalize import (
    normalize,
    add_load_timestamp,
    trim_cells,
    typed_key_sql,
)
from quayside.operators.ranking import deduplicate_keep_first
from quayside.operators.routing import add_occurrence_number
from quayside.plans.loads import (
    get_latest_load_ts,
    format_load_label,
    get_pending_loads,
)
from quayside.plans.validation import append_strict
from quayside.runtime import materialize, map_concurrently
from quayside.sources.feeds import read_keyed_feeds
from quayside.sources.layouts import KeyIndex
from quayside.sources.tables import AppendTable, Database

type Feeds = Mapping[Dataset, DataFrame]

_KEY = ["dataset", "record_key"]
_ROW_KEY = ["dataset", *RECORD_ID_COLUMNS]
_ARRIVAL_SORT_KEY = f"struct({', '.join(ARRIVAL_ORDER_COLUMNS)})"


def union_feeds(feeds: Feeds) -> DataFrame:
    """Union all feeds into a common schema.

    The result has ``dataset``, ``record_key``, arrival columns, ``md5_hash`` and trimmed ``cells``.
    ``record_key`` is the typed key concatenated with ``|``, or null if the key is incomplete.
    """
    return union_all(
        trim_cells(feed, dataset).selectExpr(
            f"'{dataset.name}' AS dataset",
            f"{concat_key(typed_key_sql(dataset))} AS record_key",
            *ARRIVAL_ORDER_COLUMNS,
            f"{canonical_hash(dataset.columns)} AS md5_hash",
            f"array({', '.join(dataset.columns)}) AS cells",
        )
        for dataset, feed in feeds.items()
    )


def repeats(feeds: Feeds) -> DataFrame:
    """Return the row count, version count and load time range of each duplicated complete key."""
    versions = aggregate(
        union_feeds(feeds),
        [*_KEY, "md5_hash"],
        "count(record_key) AS copies",
        "min(load_ts) AS first_load_ts",
        "max(load_ts) AS last_load_ts",
    )
    return aggregate(
        versions,
        _KEY,
        "sum(copies) AS row_count",
        "count(*) AS versions",
        "min(first_load_ts) AS first_load_ts",
        "max(last_load_ts) AS last_load_ts",
    ).filter("row_count > 1")


def count_rows_by_destination(feeds: Feeds) -> DataFrame:
    """Count rows received per feed and load, and how many would be staged, archived or dropped."""
    numbered_rows = add_occurrence_number(
        union_feeds(feeds).drop("cells"), _KEY
    ).selectExpr(
        "dataset",
        "load_ts",
        "copy_no",
        "IF(copy_no = 2, md5_hash, NULL) AS repeat_hash",
    )
    # Only one second occurrence per hash is archived, in the earliest load that contains one.
    first_load_sql = "min(load_ts) OVER (PARTITION BY dataset, coalesce(repeat_hash, string(load_ts)))"
    counts = aggregate(
        numbered_rows, numbered_rows.columns, "count(*) AS copies"
    ).selectExpr("*", f"int(copy_no = 2 AND load_ts = {first_load_sql}) AS to_archive")
    return aggregate(
        counts,
        ["dataset", "load_ts"],
        "sum(copies) AS received",
        "sum(IF(copy_no = 1, copies, 0)) AS staged",
        "sum(to_archive) AS archived",
        "sum(IF(copy_no = 0, copies, 0)) AS dropped_keyless",
        "sum(IF(copy_no > 1, copies - to_archive, 0)) AS dropped_repeats",
    )


def find_discarded_changes(feeds: Feeds) -> DataFrame:
    """Return each cell of a later duplicate whose typed value differs from the staged row's."""
    rows = union_feeds(feeds)
    # Compare only rows with duplicate keys, which are a small fraction of a feed.
    duplicated_keys = aggregate(rows, _KEY, "count(record_key) AS copies").filter(
        "copies > 1"
    )
    rows = materialize(
        join_dimension(rows.drop("md5_hash"), duplicated_keys, _KEY, fact_key=_ROW_KEY),
        "repeats",
    )
    staged_rows = deduplicate_keep_first(rows, _KEY).selectExpr(
        *_KEY, "cells AS staged_cells"
    )
    is_unchanged_sql = typed_values_equal("staged_cell", "later_cell", "kind")
    return (
        join_dimension(rows, staged_rows, _KEY, fact_key=_ROW_KEY)
        .filter("cells != staged_cells")
        .selectExpr(
            *_KEY,
            "row_id",
            "staged_cells",
            "posexplode(cells) AS (position, later_cell)",
        )
        .selectExpr(
            "dataset",
            "row_id",
            f"({declared_columns('dataset', feeds)})[position] AS column_name",
            "record_key",
            "staged_cells[position] AS staged_cell",
            "later_cell",
            f"({declared_kinds('dataset', feeds)})[position] AS kind",
        )
        .filter(f"NOT (staged_cell <=> later_cell OR {is_unchanged_sql})")
        .drop("kind")
    )


def find_case_collisions(feeds: Feeds) -> DataFrame:
    """Return staged keys that collide when lowercased, with the earliest key of each group."""
    collision_key = ["dataset", "folded_key"]
    rows = union_feeds(feeds).selectExpr(
        *_KEY, *ARRIVAL_ORDER_COLUMNS, "lower(record_key) AS folded_key"
    )
    # Every collision involves a non-lowercase key. These are usually few, so once their size is
    # known they can be broadcast to select the affected rows without a shuffle.
    candidate_keys = (
        rows.filter("record_key != folded_key").select(*collision_key).distinct()
    )
    candidate_keys = materialize(candidate_keys, "recased-keys")
    keys = materialize(
        deduplicate_keep_first(
            join_dimension(rows, candidate_keys, collision_key, fact_key=_ROW_KEY), _KEY
        ),
        "keys",
    )
    collision_groups = aggregate(
        keys,
        collision_key,
        f"min_by(record_key, {_ARRIVAL_SORT_KEY}) AS kept_key",
        "count(*) AS group_size",
    ).filter("group_size > 1")
    return join_dimension(keys, collision_groups, collision_key, fact_key=_KEY).select(
        *_KEY, "kept_key", "group_size"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key that occurs more than once in a feed."""
    return repeats(read_keyed_feeds(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received, staged, archived and dropped row counts per feed and load."""
    return count_rows_by_destination(read_keyed_feeds(spark, data_dir))


def changed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-level changes lost because deduplication keeps the first row per key."""
    return find_discarded_changes(read_keyed_feeds(spark, data_dir))


def key_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged keys that would collide in a case-insensitive database."""
    return find_case_collisions(read_keyed_feeds(spark, data_dir))


def enforce_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each feed's earlier loads, append its latest in strict mode, and return violations."""
    database = Database.default(spark)
    feeds = read_keyed_feeds(spark, data_dir)
    empty_violations = create_empty_df(
        spark, "dataset string, row_id bigint, record_key string, violation string"
    )

    def load_and_get_violations(dataset: Dataset) -> DataFrame:
        schema = f"{dataset.typed_schema}, {AUDIT_SCHEMA}"
        table = AppendTable(database, f"{dataset.name}_strict", schema)
        latest_load_ts = get_latest_load_ts(feeds[dataset]) or datetime.min
        rows = normalize(feeds[dataset], dataset)
        is_latest_sql = f"load_ts = {time_literal(latest_load_ts)}"
        if earlier_loads := get_pending_loads(
            rows.filter(f"NOT {is_latest_sql}"), table
        ):
            existing_keys = KeyIndex(table, "key", dataset.key).matching(
                earlier_loads.rows
            )
            new_rows = get_rows_to_insert(
                earlier_loads.rows, existing_keys, dataset.key
            )
            table.append(add_load_timestamp(new_rows), earlier_loads.label)
        try:
            append_strict(
                table,
                dataset,
                rows.filter(is_latest_sql),
                format_load_label(latest_load_ts),
            )
        except KeyViolationError as error:
            return error.rows.selectExpr(
                f"'{dataset.name}' AS dataset", "row_id", "record_key", "violation"
            )
        return empty_violations

    return union_all(map_concurrently(spark, load_and_get_violations, feeds).values())
