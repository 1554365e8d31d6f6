"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDERS
from quayside.functions.measures import ORDER_MONTH, ROUTE
from quayside.operators.frames import aggregate
from quayside.plans.loads import (
    get_latest_load_ts,
    format_load_label,
    filter_unapplied_rows,
)
from quayside.reports.routes import ROUTE_SOURCES, build_shipments
from quayside.sources.feeds import read_all_staged, read_feed, read_staged
from quayside.sources.tables import Database, SnapshotTable

# 2^14 buckets take at most 16 KB and have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_orders_per_route(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the exact item count and approximate distinct orders per state-to-state route."""
    return aggregate(
        build_shipments(items, sellers, orders, users).selectExpr(
            f"{ROUTE} AS route", "order_id"
        ),
        ["route"],
        "count(*) AS item_count",
        f"hll_sketch_estimate(hll_sketch_agg(order_id, {_HLL_LG_CONFIG_K})) AS approx_orders",
    )


def update_buyer_sketches(
    database: Database, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge orders staged since the last call into ``monthly_buyers`` and return that table.

    The table has one sketch per month. ``as_of`` is the latest load timestamp ``orders`` covers.
    """
    table = SnapshotTable(
        database, "monthly_buyers", "month date, orders bigint, buyers binary"
    )
    new_orders = (
        filter_unapplied_rows(orders, table)
        .selectExpr(f"{ORDER_MONTH} AS month", "user_name")
        .dropna()
    )
    sketches = aggregate(
        new_orders,
        ["month"],
        "count(*) AS orders",
        f"hll_sketch_agg(user_name, {_HLL_LG_CONFIG_K}) AS buyers",
    )
    merged = aggregate(
        sketches.unionByName(table.read()),
        ["month"],
        "sum(orders) AS orders",
        "hll_union_agg(buyers) AS buyers",
    )
    table.replace(merged, format_load_label(as_of))
    return table.read()


def estimate_buyers_per_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into order counts and estimated buyers by month, year and overall."""
    periods = monthly_sketches.selectExpr(
        "stack(3, 'month', month, 'year', trunc(month, 'year'), 'total', CAST(NULL AS DATE)) "
        "AS (grain, period_start)",
        "orders",
        "buyers",
    )
    return aggregate(
        periods,
        ["grain", "period_start"],
        "sum(orders) AS orders",
        "hll_sketch_estimate(hll_union_agg(buyers)) AS approx_buyers",
    )


def approx_route_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders per route."""
    return estimate_orders_per_route(*read_all_staged(spark, data_dir, *ROUTE_SOURCES))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly buyer sketches and roll them up into yearly and all-time estimates."""
    orders = read_staged(spark, data_dir, ORDERS)
    as_of = get_latest_load_ts(read_feed(spark, data_dir, ORDERS)) or datetime.min
    return estimate_buyers_per_period(
        update_buyer_sketches(Database.default(spark), orders, as_of)
    )
