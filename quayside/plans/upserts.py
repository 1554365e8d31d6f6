"""Incremental jobs that merge later loads into existing tables instead of keeping the first row."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import (
    AUDIT_COLUMNS,
    AUDIT_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    USERS,
    Dataset,
)
from quayside.functions.keys import time_literal
from quayside.operators.frames import union_all
from quayside.operators.merges import get_scd2_changes, upsert
from quayside.operators.normalize import normalize, add_load_timestamp
from quayside.operators.promotion import assign_layer_by_content
from quayside.operators.ranking import deduplicate_keep_first
from quayside.plans.loads import get_pending_loads
from quayside.sources.feeds import read_feed
from quayside.sources.layouts import KeyIndex, MergedTable
from quayside.sources.tables import Database, LayeredTables

logger = logging.getLogger(__name__)

_VERSION_SCHEMA = "version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"


def refresh_audit(database: Database, dataset: Dataset, feed: DataFrame) -> MergedTable:
    """Upsert new loads into ``<dataset>_audited``, updating only the audit columns on a match."""
    schema = f"{dataset.typed_schema}, {AUDIT_SCHEMA}"
    table = MergedTable(database, f"{dataset.name}_audited", schema, dataset.key)
    if pending := get_pending_loads(feed, table):
        df = add_load_timestamp(normalize(pending.rows, dataset))
        table.merge(
            df,
            lambda target: upsert(target, df, dataset.key, AUDIT_COLUMNS),
            pending.label,
        )
    return table


def keep_latest(database: Database, dataset: Dataset, feed: DataFrame) -> MergedTable:
    """Upsert new loads into ``<dataset>_current``, overwriting values on a match (SCD Type 1)."""
    schema = f"{dataset.typed_schema}, {AUDIT_SCHEMA}, first_load_ts timestamp_ntz"
    table = MergedTable(database, f"{dataset.name}_current", schema, dataset.key)
    if pending := get_pending_loads(feed, table):
        df = add_load_timestamp(normalize(pending.rows, dataset))
        df = df.selectExpr("*", "load_ts AS first_load_ts")
        update_cols = [*dataset.payload, *AUDIT_COLUMNS]
        table.merge(
            df,
            lambda target: upsert(target, df, dataset.key, update_cols),
            pending.label,
        )
    return table


def keep_history(database: Database, dataset: Dataset, feed: DataFrame) -> MergedTable:
    """Merge new loads into the SCD Type 2 table ``<dataset>_history`` in a single write."""
    schema = f"{dataset.typed_schema}, {_VERSION_SCHEMA}"
    table = MergedTable(
        database, f"{dataset.name}_history", schema, dataset.key, ["version_no"]
    )
    if pending := get_pending_loads(feed, table):
        df = normalize(pending.rows, dataset)
        key = dataset.key
        tracked_cols = dataset.payload
        table.merge(
            df,
            lambda target: get_scd2_changes(target, df, key, tracked_cols),
            pending.label,
        )
    return table


def promote_new_content(
    database: Database, dataset: Dataset, feed: DataFrame
) -> LayeredTables:
    """Route the first row per key in the new loads by comparing it with the final table.

    Rows with an existing content hash are archived, and rows with a new key go to final. Changed
    rows with an existing key are dropped, so rows in the final table are immutable.
    """
    schema = f"{dataset.typed_schema}, {AUDIT_SCHEMA}, row_id bigint"
    layers = ("final", "archive", "dropped")
    tables = LayeredTables(database, f"{dataset.name}_by_content", schema, layers)
    if pending := get_pending_loads(feed, tables):
        candidates = add_load_timestamp(
            deduplicate_keep_first(normalize(pending.rows, dataset), dataset.key)
        )
        key_matches = KeyIndex(tables["final"], "key", dataset.key).matching(candidates)
        hash_matches = KeyIndex(tables["final"], "hash", ["md5_hash"]).matching(
            candidates
        )
        existing_df = union_all([key_matches, hash_matches])
        tables.append(
            assign_layer_by_content(candidates, existing_df, dataset.key), pending.label
        )
        dropped_count = tables["dropped"].read(pending.label).count()
        logger.info("%s: dropped %d changed rows", dataset.name, dropped_count)
    return tables


def upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its original values and its latest hash and load timestamp."""
    feed = read_feed(spark, data_dir, PAYMENTS)
    return refresh_audit(Database.default(spark), PAYMENTS, feed).read()


def merge_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order, including delivery dates from later loads."""
    return keep_latest(
        Database.default(spark), ORDERS, read_feed(spark, data_dir, ORDERS)
    ).read()


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's address history with validity periods."""
    return keep_history(
        Database.default(spark), USERS, read_feed(spark, data_dir, USERS)
    ).read()


def promote_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the final table with the first order item load and return each later item's layer."""
    database = Database.default(spark)
    feed = read_feed(spark, data_dir, ORDER_ITEMS)
    first_load_ts = time_literal(
        feed.selectExpr("min(load_ts)").first()[0] or datetime.min
    )
    promote_new_content(
        database, ORDER_ITEMS, feed.filter(f"load_ts = {first_load_ts}")
    )
    return (
        promote_new_content(database, ORDER_ITEMS, feed)
        .read()
        .filter(f"dv_load_timestamp > {first_load_ts}")
        .selectExpr("row_id", *ORDER_ITEMS.key, "md5_hash", "layer AS destination")
    )
