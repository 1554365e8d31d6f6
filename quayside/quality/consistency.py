"""Consistency checks: referential integrity, source reconciliation and order validity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import (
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
from quayside.functions.measures import to_money, seconds_between, total
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import flag_not_in
from quayside.operators.normalize import normalize
from quayside.operators.ranking import deduplicate_keep_first
from quayside.sources.api_pages import extract_api_records
from quayside.sources.feeds import (
    read_all_staged,
    read_responses,
    read_staged,
    read_typed,
)

# Foreign key columns by dataset. Each has the same name as its parent table's key.
FOREIGN_KEYS = {
    ORDERS: ("user_name",),
    ORDER_ITEMS: ("order_id", "product_id", "seller_id"),
    PAYMENTS: ("order_id",),
    FEEDBACK: ("order_id",),
}
PARENT_DATASETS = (USERS, ORDERS, PRODUCTS, SELLERS)

MILESTONES = ("order_date", "order_approved_date", "pickup_date", "delivered_date")


def _get_foreign_key_values(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return non-null foreign keys as ``dataset``, ``column_name``, ``id`` and ``load_ts``."""

    def unpivot(dataset: Dataset, columns: tuple[str, ...]) -> DataFrame:
        pairs = ", ".join(f"'{column}', {column}" for column in columns)
        return tables[dataset].selectExpr(
            f"'{dataset.name}' AS dataset",
            f"stack({len(columns)}, {pairs}) AS (column_name, id)",
            "load_ts",
        )

    return union_all(unpivot(*entry) for entry in FOREIGN_KEYS.items()).filter(
        "id IS NOT NULL"
    )


def _get_parent_keys(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    return union_all(
        tables[parent].selectExpr(
            f"'{parent.key[0]}' AS column_name",
            f"{parent.key[0]} AS id",
            "load_ts AS parent_ts",
        )
        for parent in PARENT_DATASETS
    )


def find_orphan_keys(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return each orphaned foreign key value with its row count and first load timestamp."""
    reference_counts = aggregate(
        _get_foreign_key_values(tables),
        ["dataset", "column_name", "id"],
        "count(*) AS child_rows",
        "min(load_ts) AS first_load_ts",
    )
    return reference_counts.join(
        _get_parent_keys(tables), ["column_name", "id"], "left_anti"
    ).selectExpr(
        "dataset", "column_name", "id AS missing_id", "child_rows", "first_load_ts"
    )


def summarize_late_arriving_parents(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the rows with on-time, late and missing parents for each foreign key and load.

    ``longest_wait_days`` is the backfill window needed for fact rows to become complete.
    """
    group_cols = ["dataset", "column_name", "load_ts"]
    reference_counts = aggregate(
        _get_foreign_key_values(tables), [*group_cols, "id"], "count(*) AS children"
    )
    return aggregate(
        reference_counts.join(_get_parent_keys(tables), ["column_name", "id"], "left"),
        group_cols,
        "sum(children) AS child_rows",
        "sum(IF(parent_ts <= load_ts, children, 0)) AS parent_on_time",
        "sum(IF(parent_ts > load_ts, children, 0)) AS parent_late",
        "sum(IF(parent_ts IS NULL, children, 0)) AS parent_missing",
        "max(IF(parent_ts > load_ts, datediff(parent_ts, load_ts), 0)) AS longest_wait_days",
    )


def reconcile(csv_df: DataFrame, api_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Label each key ``csv_only``, ``api_only``, ``same`` or ``different``, with column diffs."""
    payload_struct = f"struct({', '.join(dataset.payload)})"
    diff_exprs = ", ".join(
        f"IF(csv.{c} <=> api.{c}, NULL, '{c}')" for c in dataset.payload
    )
    status_expr = """
        CASE WHEN api IS NULL THEN 'csv_only' WHEN csv IS NULL THEN 'api_only'
             WHEN csv = api THEN 'same' ELSE 'different' END
    """
    return (
        csv_df.selectExpr(*dataset.key, f"{payload_struct} AS csv")
        .join(
            api_df.selectExpr(*dataset.key, f"{payload_struct} AS api"),
            list(dataset.key),
            "full",
        )
        .selectExpr(
            *dataset.key,
            f"{status_expr} AS verdict",
            f"IF(csv != api, array_compact(array({diff_exprs})), array()) AS differing_columns",
        )
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return order milestones timestamped earlier than the previous non-null milestone."""

    def build_stack_row(index: int) -> str:
        milestone = MILESTONES[index]
        preceding_cols = MILESTONES[index - 1 :: -1]
        when_clauses = " ".join(
            f"WHEN {column} IS NOT NULL THEN '{column}'" for column in preceding_cols
        )
        seconds_early = seconds_between(
            milestone, f"coalesce({', '.join(preceding_cols)})"
        )
        return f"'{milestone}', CASE {when_clauses} END, {seconds_early}"

    stack_rows = [build_stack_row(index) for index in range(1, len(MILESTONES))]
    return orders.selectExpr(
        "order_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) "
        "AS (milestone, previous_milestone, seconds_early)",
    ).filter("seconds_early > 0")


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders that lack items or payments, or are over- or underpaid by at least a cent."""
    charge_expr = (
        f"coalesce({to_money('price')}, 0) + coalesce({to_money('shipping_cost')}, 0)"
    )
    transactions = union_all(
        [
            items.selectExpr("order_id", f"{charge_expr} AS charge"),
            payments.selectExpr(
                "order_id", f"coalesce({to_money('payment_value')}, 0) AS payment"
            ),
        ]
    )
    mismatch_expr = """
        CASE WHEN count(charge) = 0 THEN 'no_items'
             WHEN count(payment) = 0 THEN 'no_payments'
             WHEN sum(payment) > sum(charge) THEN 'overpaid'
             WHEN sum(payment) < sum(charge) THEN 'underpaid' END
    """
    return (
        aggregate(
            transactions,
            ["order_id"],
            f"{total('charge')} AS billed",
            f"{total('payment')} AS paid",
            f"{mismatch_expr} AS finding",
        )
        .filter("finding IS NOT NULL")
        .selectExpr(
            "order_id",
            "billed",
            "paid",
            "CAST(paid - billed AS DECIMAL(24, 2)) AS difference",
            "finding",
        )
    )


def _read_tables(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    return {
        dataset: read_staged(spark, data_dir, dataset) for dataset in KEYED_DATASETS
    }


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys, whose rows the report joins would silently drop."""
    return find_orphan_keys(_read_tables(spark, data_dir))


def late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per load that arrived before their order, customer, product or seller."""
    return summarize_late_arriving_parents(_read_tables(spark, data_dir))


def null_aware_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate SQL ``NOT IN`` for staged feedback order IDs against staged and received orders.

    The staged IDs are the received IDs without nulls. If a list contains a null, ``NOT IN`` is
    never true.
    """
    feedback = read_staged(spark, data_dir, FEEDBACK).select("feedback_id", "order_id")
    received_ids = read_typed(spark, data_dir, ORDERS).select("order_id")
    ids_by_flag = {
        "not_in_staged": received_ids.dropna(),
        "not_in_received": received_ids,
    }
    for flag, order_ids in ids_by_flag.items():
        feedback = flag_not_in(
            feedback, "order_id", order_ids, flag, row_key=FEEDBACK.key
        )
    return feedback.select("feedback_id", "order_id", *ids_by_flag)


def reconcile_csv_api_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders from the CSV feed with orders from the API, comparing typed values."""
    api_df = normalize(
        extract_api_records(read_responses(spark, data_dir), ORDERS), ORDERS
    )
    csv_df = read_staged(spark, data_dir, ORDERS)
    return reconcile(csv_df, deduplicate_keep_first(api_df, ORDERS.key), ORDERS)


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with out-of-sequence milestones that would distort delivery reports."""
    return find_timeline_violations(read_staged(spark, data_dir, ORDERS))


def order_payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's billed amount with its payments."""
    return find_payment_mismatches(
        *read_all_staged(spark, data_dir, ORDER_ITEMS, PAYMENTS)
    )
