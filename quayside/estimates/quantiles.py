"""Approximate delivery time percentiles using a quantile sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDERS, USERS
from quayside.functions.measures import seconds_between
from quayside.operators.frames import aggregate
from quayside.reports.delivery import add_buyer_attribute
from quayside.sources.feeds import read_all_staged

# A quantile's rank error is at most the group size divided by this value.
_ACCURACY = 2000


def estimate_delivery_quantiles(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Count delivered orders and estimate p50, p90 and p99 delivery seconds per buyer state."""
    delivered_orders = orders.filter(
        "order_date IS NOT NULL AND delivered_date IS NOT NULL"
    )
    delivery_seconds = seconds_between("order_date", "delivered_date")
    return aggregate(
        add_buyer_attribute(delivered_orders, users),
        ["customer_state"],
        "count(*) AS orders",
        f"percentile_approx({delivery_seconds}, array(0.5, 0.9, 0.99), {_ACCURACY}) AS quantiles",
    ).selectExpr(
        "customer_state",
        "orders",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery time for each buyer state."""
    return estimate_delivery_quantiles(*read_all_staged(spark, data_dir, ORDERS, USERS))
