"""Predict delivery time in days from features available when the order is placed."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDER_ITEMS, ORDERS, SELLERS, USERS
from quayside.functions.measures import SHIP_DAYS
from quayside.models.linear import Features, indicator, safe_log1p
from quayside.operators.frames import aggregate
from quayside.operators.joins import join_dimension
from quayside.plans.loads import before_latest_load_predicate
from quayside.reports.delivery import add_buyer_attribute
from quayside.runtime import materialize
from quayside.sources.feeds import read_all_staged, read_feed

FEATURES = Features(
    numeric={
        "log_promised_days": safe_log1p("promised_days"),
        "has_no_promise": indicator("promised_days IS NULL"),
        "log_items": safe_log1p("item_count"),
        "has_no_items": indicator("item_count IS NULL"),
        "is_local": indicator(
            "first_origin = destination AND last_origin = destination"
        ),
        "is_split": indicator("first_origin != last_origin"),
    },
    categorical={
        "to_state": "destination",
        "from_state": "first_origin",
        "season": "order_month",
    },
    hash_buckets=256,
)

# Upper bound on ln(1 + days) between any two dates, used to keep predictions finite.
_MAX_LOG_DAYS = 16


def order_facts(
    orders: DataFrame, users: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return one row per dated order with ``actual_days`` and attributes known at order time."""
    seller_origins = sellers.selectExpr(
        "seller_id", "hash(lower(seller_state)) AS origin"
    )
    item_summary = aggregate(
        join_dimension(
            items, seller_origins, ["seller_id"], "left", fact_key=ORDER_ITEMS.key
        ),
        ["order_id"],
        "count(*) AS item_count",
        "min(origin) AS first_origin",
        "max(origin) AS last_origin",
    )
    return (
        add_buyer_attribute(orders.filter("order_date IS NOT NULL"), users, how="left")
        .selectExpr(
            "order_id",
            "load_ts",
            f"{SHIP_DAYS} AS actual_days",
            "datediff(estimated_time_delivery, order_date) AS promised_days",
            "month(order_date) AS order_month",
            "hash(lower(customer_state)) AS destination",
        )
        .join(item_summary, "order_id", "left")
    )


def predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Return ``predicted_days`` for each ``order_facts`` row, or null if there is no training data.

    Fits a ridge regression on log-transformed days in a single pass. The log transform targets the
    typical delivery time, so a few very slow deliveries do not skew predictions upward.
    """
    label_expr = f"IF(actual_days IS NULL, NULL, {safe_log1p('actual_days')})"
    model = FEATURES.fit(
        LinearRegression(solver="normal", regParam=0.001), train_df, label_expr
    )
    passthrough_cols = "order_id", "actual_days"
    if model is None:
        return scoring_df.selectExpr(
            *passthrough_cols, "double(NULL) AS predicted_days"
        )
    return model.transform(FEATURES.of(scoring_df, *passthrough_cols)).selectExpr(
        *passthrough_cols,
        f"expm1(least(greatest(prediction, 0), {_MAX_LOG_DAYS})) AS predicted_days",
    )


def predict_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on orders staged before the latest load and score the orders in the latest load."""
    tables = read_all_staged(spark, data_dir, ORDERS, USERS, ORDER_ITEMS, SELLERS)
    facts = materialize(order_facts(*tables), "order-facts")
    train_filter = before_latest_load_predicate(read_feed(spark, data_dir, ORDERS))
    return predict(facts.filter(train_filter), facts.filter(f"NOT {train_filter}"))
