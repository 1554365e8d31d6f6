"""Buyer retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDERS
from quayside.functions.measures import ORDER_MONTH
from quayside.operators.frames import aggregate
from quayside.sources.feeds import read_staged


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active buyers and retention by first-order month and months elapsed.

    Orders are pre-aggregated to one row per buyer and month, so the partitions of both windows are
    bounded by the number of months.
    """
    monthly_activity = aggregate(
        orders.selectExpr("user_name", f"{ORDER_MONTH} AS month").dropna(),
        ["user_name", "month"],
        "count(*) AS orders",
    ).selectExpr("*", "min(month) OVER (PARTITION BY user_name) AS cohort_month")
    cohorts = aggregate(
        monthly_activity.selectExpr(
            "*", "int(months_between(month, cohort_month)) AS months_since"
        ),
        ["cohort_month", "months_since"],
        "count(*) AS buyers",
        "sum(orders) AS orders",
    )
    # Every buyer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size_sql = "max(buyers) OVER (PARTITION BY cohort_month)"
    return cohorts.selectExpr("*", f"100 * buyers / {cohort_size_sql} AS retention_pct")


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each month's new buyers order again in each later month."""
    return compute_cohort_retention(read_staged(spark, data_dir, ORDERS))
