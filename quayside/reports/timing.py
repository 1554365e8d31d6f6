"""Order counts by hour and month. Timestamps are used without time zone conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDERS
from quayside.operators.frames import aggregate
from quayside.sources.feeds import read_staged


def _count_orders_by_date_part(
    orders: DataFrame, date_part: str, alias: str
) -> DataFrame:
    date_parts_df = orders.filter("order_date IS NOT NULL").selectExpr(
        f"{date_part}(order_date) AS {alias}"
    )
    # There are at most 24 groups, so coalesce to one partition to sort without another shuffle.
    return aggregate(date_parts_df, [alias], "count(*) AS orders").coalesce(1)


def per_hour(orders: DataFrame) -> DataFrame:
    """Count orders by hour of day, sorted by hour. Hours with no orders are omitted."""
    return _count_orders_by_date_part(orders, "hour", "hour_of_day").orderBy(
        "hour_of_day"
    )


def per_month(orders: DataFrame) -> DataFrame:
    """Count orders by calendar month across all years, sorted by month."""
    return (
        _count_orders_by_date_part(orders, "month", "month_num")
        .selectExpr(
            "month_num",
            "monthname(make_date(2000, month_num, 1)) AS month_name",
            "orders",
        )
        .orderBy("month_num")
    )


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged orders by hour of day."""
    return per_hour(read_staged(spark, data_dir, ORDERS))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged orders by calendar month to show seasonality."""
    return per_month(read_staged(spark, data_dir, ORDERS))
