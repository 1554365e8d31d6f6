"""Delivery times and on-time performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from quayside.datasets import ORDERS, USERS
from quayside.functions.measures import (
    DAYS_OVER_ESTIMATE,
    HAS_DELIVERY_DATES,
    IS_LATE,
    ORDER_MONTH,
    SHIP_DAYS,
    rounded_ratio,
    seconds_between,
)
from quayside.operators.frames import aggregate
from quayside.operators.joins import join_dimension
from quayside.sources.feeds import read_all_staged, read_staged

FULFILMENT_LEGS = {
    "approval": ("order_date", "order_approved_date"),
    "handling": ("order_approved_date", "pickup_date"),
    "transit": ("pickup_date", "delivered_date"),
}


def add_buyer_attribute(
    orders: DataFrame,
    users: DataFrame,
    attribute: str = "customer_state",
    how: str = "inner",
) -> DataFrame:
    """Add a buyer attribute to each order. An inner join drops orders with unknown buyers."""
    buyers = users.select("user_name", attribute)
    return join_dimension(orders, buyers, ["user_name"], how, fact_key=ORDERS.key)


def sort_by_delay_desc(report: DataFrame) -> DataFrame:
    return report.orderBy(desc("avg_actual_minus_est_days"), "customer_state")


def per_state(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute mean delivery days, mean days over the estimate and percentage late per buyer state.

    Only orders with all three dates are included. Results are rounded to two decimals.
    """
    report = aggregate(
        add_buyer_attribute(orders.filter(HAS_DELIVERY_DATES), users),
        ["customer_state"],
        f"{rounded_ratio(f'sum({SHIP_DAYS})', 'count(*)')} AS avg_ship_days",
        f"{rounded_ratio(f'sum({DAYS_OVER_ESTIMATE})', 'count(*)')} AS avg_actual_minus_est_days",
        f"{rounded_ratio(f'100 * count_if({IS_LATE})', 'count(*)')} AS pct_late",
    )
    return sort_by_delay_desc(report)


def compute_duration_by_leg(orders: DataFrame) -> DataFrame:
    """Compute order count, mean hours and percentage over a day per order month and fulfilment leg.

    The legs are shop approval, seller handling and carrier transit, so a slow month can be traced
    to one of them. Legs with a missing timestamp or a negative duration are excluded.
    """
    stack_args = ", ".join(
        f"'{leg}', {seconds_between(*timestamp_columns)}"
        for leg, timestamp_columns in FULFILMENT_LEGS.items()
    )
    leg_durations = orders.filter("order_date IS NOT NULL").selectExpr(
        f"{ORDER_MONTH} AS order_month",
        f"stack({len(FULFILMENT_LEGS)}, {stack_args}) AS (leg, seconds)",
    )
    return aggregate(
        leg_durations.filter("seconds >= 0"),
        ["order_month", "leg"],
        "count(*) AS orders",
        "avg(seconds) / 3600 AS avg_hours",
        "100 * count_if(seconds > 86400) / count(*) AS pct_over_a_day",
    )


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly breakdown of order-to-delivery time by fulfilment leg."""
    return compute_duration_by_leg(read_staged(spark, data_dir, ORDERS))


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and late rates per buyer state, sorted by mean delay descending."""
    return per_state(*read_all_staged(spark, data_dir, ORDERS, USERS))
