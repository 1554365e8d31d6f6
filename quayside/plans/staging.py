"""Load keyed datasets into stage tables, with row hashes and a duplicate archive.

Each dataset has three tables. ``<dataset>_stage`` holds the first row for each key,
``<dataset>_archive`` its first duplicate, and ``<dataset>_dropped`` rows with missing keys and any
further duplicates, so that every received row can be accounted for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import (
    AUDIT_COLUMNS,
    AUDIT_SCHEMA,
    FEEDBACK,
    KEYED_DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    USERS,
    Dataset,
)
from quayside.functions.keys import concat_key
from quayside.operators.frames import union_all
from quayside.operators.normalize import add_load_timestamp
from quayside.operators.routing import normalize_and_number_records, route
from quayside.plans.loads import before_latest_load_predicate, get_pending_loads
from quayside.runtime import cached, run_concurrently, map_concurrently
from quayside.sources.csv_files import extract_csv_records, filter_uploads
from quayside.sources.feeds import read_feed, read_uploads
from quayside.sources.layouts import KeyIndex
from quayside.sources.tables import Database, LayeredTables


def open_stage(database: Database, dataset: Dataset) -> LayeredTables:
    """Open a dataset's three tables, creating them if missing and validating their schema."""
    schema = f"{dataset.typed_schema}, {AUDIT_SCHEMA}, row_id bigint, record_no int"
    return LayeredTables(
        database, dataset.name, schema, ("stage", "archive", "dropped")
    )


@contextmanager
def routed_batch(
    tables: LayeredTables, dataset: Dataset, records: DataFrame
) -> Iterator[DataFrame]:
    """Normalize raw records and yield them with a destination ``layer`` for the caller to append.

    Existing keys and hashes are looked up in bucketed indexes, so only the batch is shuffled.
    """

    def get_key_occurrences(rows: DataFrame) -> DataFrame:
        # A duplicate dropped because of its hash still counts as an occurrence of its key.
        dropped_keys = rows.filter("layer = 'dropped'").select(*dataset.key).distinct()
        return (
            rows.filter("layer != 'dropped'").select(*dataset.key).union(dropped_keys)
        )

    key_index = KeyIndex(tables, "key", dataset.key, get_key_occurrences)
    hash_index = KeyIndex(tables["archive"], "hash", ["md5_hash"])
    lookup_keys, lookup_hashes = (
        (key_index.matching, hash_index.matching) if tables.labels else (None, None)
    )
    with cached(normalize_and_number_records(records, dataset, lookup_keys)) as rows:
        yield add_load_timestamp(route(rows, lookup_hashes))
    run_concurrently(tables.database.spark, key_index.update, hash_index.update)


def stage_feed(database: Database, dataset: Dataset, feed: DataFrame) -> LayeredTables:
    """Stage a feed's pending loads."""
    database.claim(f"{dataset.name}_stage", "feed")
    tables = open_stage(database, dataset)
    if pending := get_pending_loads(feed, tables):
        with routed_batch(tables, dataset, pending.rows) as rows:
            tables.append(rows, pending.label)
    return tables


def stage_feeds(
    database: Database, feeds: Mapping[Dataset, DataFrame]
) -> dict[Dataset, LayeredTables]:
    """Stage multiple feeds concurrently."""
    return map_concurrently(
        database.spark,
        lambda dataset: stage_feed(database, dataset, feeds[dataset]),
        feeds,
    )


def stage_uploads(
    database: Database, uploads: DataFrame, datasets: Iterable[Dataset] = KEYED_DATASETS
) -> dict[Dataset, LayeredTables]:
    """Stage new CSV files for the given datasets (all keyed datasets by default).

    Datasets load concurrently, and a failure in one does not prevent the others from finishing.
    """

    def stage_files(dataset: Dataset) -> LayeredTables:
        database.claim(f"{dataset.name}_stage", "uploads")
        tables = open_stage(database, dataset)
        if pending := get_pending_loads(filter_uploads(uploads, dataset), tables):
            with (
                cached(extract_csv_records(pending.rows, dataset)) as records,
                routed_batch(tables, dataset, records) as rows,
            ):
                tables.append(rows, pending.label)
        return tables

    return map_concurrently(database.spark, stage_files, datasets)


def csv_stage_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all CSV uploads and return each staged or archived row's key, hash and load timestamp."""
    tables_by_dataset = stage_uploads(
        Database.default(spark), read_uploads(spark, data_dir)
    )
    return union_all(
        tables.read("stage", "archive").selectExpr(
            f"'{dataset.name}' AS dataset",
            "layer",
            f"{concat_key(dataset.key)} AS record_key",
            *AUDIT_COLUMNS,
        )
        for dataset, tables in tables_by_dataset.items()
    )


def _stage_and_read_destinations(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    tables = stage_feed(
        Database.default(spark), dataset, read_feed(spark, data_dir, dataset)
    )
    return tables.read().selectExpr(
        "row_id", "layer AS destination", *dataset.columns, *AUDIT_COLUMNS
    )


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order feed and return every row, typed and hashed, with its destination."""
    return _stage_and_read_destinations(spark, data_dir, ORDERS)


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order item feed; item numbers ``1`` and ``1.0`` share a key but hash differently."""
    return _stage_and_read_destinations(spark, data_dir, ORDER_ITEMS)


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the payment feed, keyed by order and sequence number."""
    return _stage_and_read_destinations(spark, data_dir, PAYMENTS)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product feed; products with no category or measurements are still loaded."""
    return _stage_and_read_destinations(spark, data_dir, PRODUCTS)


def stage_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the seller feed; zip codes remain strings to preserve leading zeros."""
    return _stage_and_read_destinations(spark, data_dir, SELLERS)


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the buyer feed; a changed address is archived and never overwrites the staged one."""
    return _stage_and_read_destinations(spark, data_dir, USERS)


def stage_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feedback feed; an id reused for another order counts as a repeat."""
    return _stage_and_read_destinations(spark, data_dir, FEEDBACK)


def stage_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest order items as a daily increment, deduplicating against all earlier loads."""
    database = Database.default(spark)
    feed = read_feed(spark, data_dir, ORDER_ITEMS)
    stage_feed(database, ORDER_ITEMS, feed.filter(before_latest_load_predicate(feed)))
    tables = stage_feed(database, ORDER_ITEMS, feed)
    return tables.read(label=tables.last_label).selectExpr(
        "row_id", "layer AS destination", *ORDER_ITEMS.key, *AUDIT_COLUMNS
    )
