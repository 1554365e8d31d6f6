"""Warehouse loads: one dimension per keyed dataset and a sales fact table at order item grain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import (
    AUDIT_SCHEMA,
    KEYED_DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    USERS,
    Dataset,
)
from quayside.functions.cells import to_canonical_string
from quayside.functions.keys import all_not_null, string_array_literal, time_literal
from quayside.functions.measures import ORDER_MONTH
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import (
    join_dimension,
    join_dimensions,
    split_by_batch,
    exclude_existing_keys,
)
from quayside.operators.normalize import add_load_timestamp
from quayside.operators.sizing import fits_broadcast
from quayside.plans.loads import (
    before_latest_load_predicate,
    labelled_load,
    get_latest_load_ts,
    format_load_label,
)
from quayside.plans.staging import stage_feeds
from quayside.plans.validation import require_valid_keys
from quayside.runtime import materialize, map_concurrently
from quayside.sources.feeds import read_feed, read_staged
from quayside.sources.layouts import KeyIndex, PartitionedTable
from quayside.sources.tables import AppendTable, Database, SnapshotTable

type Tables = Mapping[Dataset, DataFrame]

FACT_SOURCES = (ORDER_ITEMS, ORDERS, USERS, SELLERS, PRODUCTS)

_ITEM_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "shipping_cost",
]
_ORDER_COLUMNS = [
    "user_name",
    "order_status",
    "order_date",
    "delivered_date",
    "estimated_time_delivery",
]
_LOOKUP_COLUMNS = [
    *_ORDER_COLUMNS,
    "order_month",
    "customer_state",
    "seller_state",
    "product_category",
]
_FACT_SCHEMA = (
    "order_id string, order_item_id int, product_id string, seller_id string, price double, "
    "shipping_cost double, user_name string, order_status string, order_date timestamp_ntz, "
    "delivered_date timestamp_ntz, estimated_time_delivery timestamp_ntz, order_month date, "
    "customer_state string, seller_state string, product_category string"
)
# Lookup columns used for sales attribution. Each parent table contributes at least one.
_ATTRIBUTION_COLUMNS = [
    "user_name",
    "order_date",
    "customer_state",
    "seller_state",
    "product_category",
]
_IS_COMPLETE = all_not_null(_ATTRIBUTION_COLUMNS)


def promote_to_final(
    database: Database,
    dataset: Dataset,
    staged_df: DataFrame,
    source: str,
    label: str | None = None,
) -> AppendTable:
    """Append rows staged from ``source`` to ``<dataset>_final``, skipping existing keys."""
    database.claim(f"{dataset.name}_final", source)
    schema = f"{dataset.typed_schema}, {AUDIT_SCHEMA}"
    final_table = AppendTable(database, f"{dataset.name}_final", schema)
    existing_df = KeyIndex(final_table, "key", dataset.key).matching(staged_df)
    final_table.append(
        exclude_existing_keys(staged_df, existing_df, dataset.key), label
    )
    return final_table


def write_dimensions(database: Database, sources: Tables) -> dict[Dataset, DataFrame]:
    """Overwrite the ``dim_<dataset>`` tables concurrently and return them."""

    def write_dimension(dataset: Dataset) -> DataFrame:
        df = sources[dataset].selectExpr(*dataset.columns)
        return database.replace(f"dim_{dataset.name}", df)

    return map_concurrently(database.spark, write_dimension, sources)


def build_sales_fact(items: DataFrame, tables: Tables) -> DataFrame:
    """Left join items to their order, customer, seller and product attributes.

    Payments and feedback are excluded: an order can have several of each, causing join fan-out.
    """
    orders = tables[ORDERS].selectExpr(
        "order_id", *_ORDER_COLUMNS, f"{ORDER_MONTH} AS order_month"
    )
    customers = tables[USERS].select("user_name", "customer_state")
    dimensions = {
        "seller_id": tables[SELLERS].select("seller_id", "seller_state"),
        "product_id": tables[PRODUCTS].select("product_id", "product_category"),
        "order_id": join_dimension(
            orders, customers, ["user_name"], "left", fact_key=ORDERS.key
        ),
    }
    return join_dimensions(items, dimensions, "left", fact_key=ORDER_ITEMS.key)


def open_fact(database: Database) -> PartitionedTable:
    return PartitionedTable(database, "fact_sales", _FACT_SCHEMA, "order_month")


def open_dimension(database: Database, dataset: Dataset) -> SnapshotTable:
    return SnapshotTable(database, f"dim_{dataset.name}", dataset.typed_schema)


def open_warehouse(database: Database) -> tuple[Tables, DataFrame]:
    """Register the last written dimension and fact tables in the session catalog and read them."""
    dimensions = {
        dataset: open_dimension(database, dataset).read() for dataset in KEYED_DATASETS
    }
    return dimensions, open_fact(database).read()


def _get_items_load_label(items: DataFrame) -> str:
    """Return the latest item load's label (empty if unknown), used as the refresh watermark."""
    latest_load_ts = get_latest_load_ts(items) if "load_ts" in items.columns else None
    return format_load_label(latest_load_ts) if latest_load_ts else ""


def write_fact(database: Database, tables: Tables) -> DataFrame:
    """Overwrite all partitions of ``fact_sales`` and return the table."""
    fact = open_fact(database)
    items = tables[ORDER_ITEMS]
    fact.replace(
        build_sales_fact(items.select(*_ITEM_COLUMNS), tables),
        label=_get_items_load_label(items),
    )
    return fact.read()


def write_warehouse(database: Database, sources: Tables) -> tuple[Tables, DataFrame]:
    """Overwrite all dimensions, then the fact table once every dimension write has succeeded."""
    dimensions = write_dimensions(database, sources)
    return dimensions, write_fact(database, dimensions)


def _prune_parent_tables(items: DataFrame, tables: Tables) -> Tables:
    """Filter the parent tables at scan time to the rows referenced by a small batch of items."""
    parents = {
        parent: split_by_batch(tables[parent], items, parent.key)[0]
        for parent in (ORDERS, SELLERS, PRODUCTS)
    }
    orders = parents[ORDERS].select("order_id", *_ORDER_COLUMNS)
    order_ids = items.select("order_id")
    if not fits_broadcast(order_ids):
        # The semi join costs one shuffle, but avoids copying all orders and shuffling them twice.
        orders = orders.join(order_ids.distinct(), "order_id", "left_semi")
    orders = materialize(orders, "orders")
    return parents | {
        ORDERS: orders,
        USERS: split_by_batch(tables[USERS], orders, USERS.key)[0],
    }


def get_fact_changes(
    existing_df: DataFrame, new_items: DataFrame, tables: Tables
) -> DataFrame:
    """Return the fact rows to upsert, with ``change_type`` and ``changed_columns``.

    Staged rows are immutable, so an existing fact row can only change when a missing parent
    arrives. Lookups are therefore limited to incomplete rows and new items.
    """
    incomplete_df = existing_df.filter(f"NOT {_IS_COMPLETE}").selectExpr(
        *_ITEM_COLUMNS, f"struct({', '.join(_LOOKUP_COLUMNS)}) AS old"
    )
    items = materialize(
        union_all([new_items.select(*_ITEM_COLUMNS), incomplete_df]), "open-items"
    )
    diff_exprs = ", ".join(
        f"IF(old.{column} <=> {column}, NULL, '{column}')" for column in _LOOKUP_COLUMNS
    )
    return (
        build_sales_fact(items, _prune_parent_tables(items, tables))
        .filter(f"old IS NULL OR NOT old <=> struct({', '.join(_LOOKUP_COLUMNS)})")
        .selectExpr(
            *_ITEM_COLUMNS,
            *_LOOKUP_COLUMNS,
            "IF(old IS NULL, 'insert', 'update') AS change_type",
            f"array_compact(array({diff_exprs})) AS changed_columns",
        )
    )


def refresh_fact(database: Database, tables: Tables) -> DataFrame:
    """Merge new items and late-arriving dimensions into ``fact_sales`` and return the changes.

    Only the affected month partitions are rewritten. Their complete rows cannot change and are
    copied without a shuffle. The changes are also stored in ``fact_sales_changes`` until the next
    refresh.
    """
    fact = open_fact(database)
    items = tables[ORDER_ITEMS]
    if watermark := labelled_load(fact.last_label):
        new_items = items.filter(f"load_ts > {time_literal(watermark)}")
    else:
        new_items = exclude_existing_keys(items, fact.read(), ORDER_ITEMS.key)
    changes = database.replace(
        "fact_sales_changes", get_fact_changes(fact.read(), new_items, tables)
    )

    # A late-arriving order moves its rows out of the null partition, so rewrite that one too.
    month_changed = (
        "change_type = 'update' AND array_contains(changed_columns, 'order_month')"
    )
    affected_months = changes.selectExpr(
        f"stack(2, order_month, IF({month_changed}, NULL, order_month))"
    )
    if months := [month for (month,) in affected_months.distinct().collect()]:
        existing_df = fact.read(months)
        updates = changes.filter("change_type = 'update'")
        incomplete_df = existing_df.filter(f"NOT {_IS_COMPLETE}")
        unchanged_df = incomplete_df.join(updates, list(ORDER_ITEMS.key), "left_anti")
        merged_df = union_all(
            [
                existing_df.filter(_IS_COMPLETE),
                unchanged_df,
                changes.select(*existing_df.columns),
            ]
        )
        fact.replace(merged_df, months, _get_items_load_label(items))
    return changes


def profile_dimensions(dimensions: Tables) -> DataFrame:
    """Return the row, non-null and exact distinct counts for each dimension column."""

    def unpivot(dataset: Dataset, df: DataFrame) -> DataFrame:
        name_expr = f"'dim_{dataset.name}' AS dimension"
        pairs = ", ".join(
            f"'{c}', {to_canonical_string(c, dtype)}"
            for c, dtype in dataset.kinds.items()
        )
        values = df.selectExpr(
            name_expr,
            f"stack({len(dataset.kinds)}, {pairs}) AS (column_name, value)",
            "1 AS cells",
        )
        # Zero-count placeholder rows keep empty dimensions in the result.
        placeholders = df.sparkSession.sql(
            f"SELECT {name_expr}, explode({string_array_literal(dataset.columns)}) AS column_name, "
            "CAST(NULL AS STRING) AS value, 0 AS cells"
        )
        return values.union(placeholders)

    unpivoted_df = union_all(unpivot(dataset, df) for dataset, df in dimensions.items())
    return aggregate(
        aggregate(
            unpivoted_df, ["dimension", "column_name", "value"], "sum(cells) AS cells"
        ),
        ["dimension", "column_name"],
        "sum(cells) AS row_count",
        "sum(IF(value IS NULL, 0, cells)) AS filled",
        "count(value) AS distinct_values",
    )


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the staged feeds to final tables, rebuild the dimensions and profile them."""
    database = Database.default(spark)

    def promote(dataset: Dataset) -> DataFrame:
        staged_df = add_load_timestamp(read_staged(spark, data_dir, dataset))
        return promote_to_final(database, dataset, staged_df, "feed").read()

    final_tables = map_concurrently(spark, promote, KEYED_DATASETS)
    require_valid_keys(final_tables)
    return profile_dimensions(write_dimensions(database, final_tables))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dimensions from the staged feeds, then write and return the sales fact table."""
    stage_tables = {
        dataset: read_staged(spark, data_dir, dataset) for dataset in KEYED_DATASETS
    }
    _, fact_df = write_warehouse(Database.default(spark), stage_tables)
    return fact_df


def refresh_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage new loads, incrementally refresh the sales fact table and return the changes.

    A missing fact table is first initialized from all loads before the latest. The result contains
    new items and items whose customer, order date, states or category were backfilled.
    """
    database = Database.default(spark)
    feeds = {dataset: read_feed(spark, data_dir, dataset) for dataset in FACT_SOURCES}
    stage_tables = {
        dataset: tables["stage"]
        .read()
        .withColumnRenamed("dv_load_timestamp", "load_ts")
        for dataset, tables in stage_feeds(database, feeds).items()
    }
    if not open_fact(database).labels:
        is_prior_load = before_latest_load_predicate(*feeds.values())
        write_fact(
            database,
            {dataset: df.filter(is_prior_load) for dataset, df in stage_tables.items()},
        )
    attribution_changed = (
        f"arrays_overlap(changed_columns, {string_array_literal(_ATTRIBUTION_COLUMNS)})"
    )
    return (
        refresh_fact(database, stage_tables)
        .filter(f"change_type = 'insert' OR {attribution_changed}")
        .selectExpr(
            *ORDER_ITEMS.key,
            "price",
            "shipping_cost",
            *_ATTRIBUTION_COLUMNS,
            "change_type",
        )
    )
