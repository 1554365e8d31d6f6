"""Sales reports by product, seller and order. Amounts are exact sums of cents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.datasets import FEEDBACK, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS
from quayside.functions.measures import IS_LATE, ORDER_MONTH, to_money, total
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import join_null_safe, join_dimension
from quayside.operators.ranking import top_n_per_group
from quayside.sources.feeds import read_all_staged
from quayside.sources.tables import Database


def add_product_category(
    items: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the product category to each item. An inner join drops items with unknown products."""
    categories = products.select("product_id", "product_category")
    return join_dimension(
        items, categories, ["product_id"], how, fact_key=ORDER_ITEMS.key
    )


def summarize_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return one row per order with item totals, payment totals and the latest feedback score.

    Each child table is aggregated to one row per order before the join to avoid fan-out.
    """
    seller_totals = aggregate(
        items,
        ["order_id", "seller_id"],
        "count(*) AS item_count",
        f"sum({to_money('price')}) AS goods",
        f"sum({to_money('shipping_cost')}) AS shipping",
    )
    item_totals = aggregate(
        seller_totals,
        ["order_id"],
        "sum(item_count) AS item_count",
        "count(seller_id) AS seller_count",
        f"{total('goods')} AS goods_total",
        f"{total('shipping')} AS shipping_total",
    )
    payment_totals = aggregate(
        payments,
        ["order_id"],
        "count(*) AS payment_count",
        f"{total(to_money('payment_value'))} AS paid_total",
    )
    # A null date sorts first within a struct, so it is treated as the oldest.
    recency_sql = (
        "IF(feedback_score IS NULL, NULL, struct(feedback_answer_date, feedback_id))"
    )
    feedback_summary = aggregate(
        feedback,
        ["order_id"],
        "count(*) AS feedback_count",
        f"max_by(feedback_score, {recency_sql}) AS last_score",
    )
    measure_columns = [
        *item_totals.columns[1:],
        *payment_totals.columns[1:],
        "feedback_count",
    ]
    return (
        orders.select("order_id", "user_name", "order_date")
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(feedback_summary, "order_id", "left")
        .fillna(0, measure_columns)
    )


def rollup(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by month and category, by month, by category and overall.

    ``grain`` identifies the aggregation level. Items are pre-aggregated per order, with and without
    category. Each order belongs to one month, so distinct order counts then become additive.
    """
    order_category_key = ["order_id", "product_category"]
    by_order = (
        add_product_category(items, products, "left")
        .selectExpr(
            *order_category_key,
            f"{to_money('price')} AS revenue",
            f"{to_money('shipping_cost')} AS shipping",
        )
        .groupingSets([order_category_key, ["order_id"]], *order_category_key)
        .agg(
            expr("grouping(product_category) = 0 AS per_category"),
            expr("count(*) AS item_count"),
            expr("sum(revenue) AS revenue"),
            expr("sum(shipping) AS shipping"),
        )
    )
    order_months = orders.selectExpr("order_id", f"{ORDER_MONTH} AS order_month")
    by_month = aggregate(
        by_order.join(order_months, "order_id", "left"),
        ["order_month", "per_category", "product_category"],
        "sum(item_count) AS item_count",
        "count(*) AS orders",
        "sum(revenue) AS revenue",
        "sum(shipping) AS shipping",
    )
    grains = by_month.selectExpr(
        "stack(2, IF(per_category, 'month_category', 'month'), order_month, "
        "IF(per_category, 'category', 'total'), CAST(NULL AS DATE)) AS (grain, order_month)",
        "product_category",
        "item_count",
        "orders",
        "revenue",
        "shipping",
    )
    # Ensure the grand total row exists even when there are no items.
    zero_total = items.sparkSession.sql(
        "SELECT 'total' AS grain, 0L AS item_count, 0L AS orders"
    )
    return aggregate(
        union_all([grains, zero_total]),
        ["grain", "order_month", "product_category"],
        "sum(item_count) AS item_count",
        "sum(orders) AS orders",
        f"{total('revenue')} AS revenue",
        f"{total('shipping')} AS shipping",
    )


def get_top_products_by_category(
    items: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return each category's top products by revenue, along with the category's total revenue."""
    product_sales = aggregate(
        items,
        ["product_id"],
        "count(*) AS units",
        f"{total(to_money('price'))} AS revenue",
    ).join(products.select("product_id", "product_category"), "product_id")
    top_products = top_n_per_group(
        product_sales, ["product_category"], ["revenue DESC", "product_id"], count
    )
    # Referencing `units` gives both uses of `product_sales` the same subplan, so Spark runs it once.
    category_totals = aggregate(
        product_sales.filter("units > 0"),
        ["product_category"],
        f"{total('revenue')} AS category_revenue",
    )
    return join_null_safe(top_products, category_totals, ["product_category"]).select(
        "product_category",
        "rank_no",
        "product_id",
        "units",
        "revenue",
        "category_revenue",
    )


def build_seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return one row per seller with volume, late pickups, late orders and mean feedback score.

    Each feedback record counts once per seller, however many items the seller has in the order.
    """
    # Union orders and feedback instead of joining, so feedback with no matching order still counts.
    order_facts = aggregate(
        union_all(
            [
                orders.selectExpr("order_id", "pickup_date", f"{IS_LATE} AS is_late"),
                feedback.select("order_id", "feedback_score"),
            ]
        ),
        ["order_id"],
        "max(pickup_date) AS pickup_date",
        "bool_or(is_late) AS is_late",
        "sum(feedback_score) AS score_sum",
        "count(feedback_score) AS scores",
    )
    by_order = aggregate(
        join_dimension(
            items, order_facts, ["order_id"], "left", fact_key=ORDER_ITEMS.key
        ),
        ["seller_id", "order_id", "is_late", "score_sum", "scores"],
        "count(*) AS item_count",
        f"sum({to_money('price')}) AS revenue",
        "count_if(pickup_date > pickup_limit_date) AS late_pickups",
    )
    by_seller = aggregate(
        by_order,
        ["seller_id"],
        "sum(item_count) AS item_count",
        "count(*) AS orders",
        f"{total('revenue')} AS revenue",
        "sum(late_pickups) AS late_pickups",
        "count_if(is_late) AS late_orders",
        "try_divide(sum(score_sum), sum(scores)) AS avg_score",
    )
    return (
        sellers.select("seller_id", "seller_state")
        .join(by_seller, "seller_id", "left")
        .fillna(0, ["item_count", "orders", "revenue", "late_pickups", "late_orders"])
    )


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``fact_orders``, which combines items, payments and feedback per order."""
    tables = read_all_staged(spark, data_dir, ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK)
    return Database.default(spark).replace("fact_orders", summarize_orders(*tables))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by month and product category, with subtotals and a grand total."""
    return rollup(*read_all_staged(spark, data_dir, ORDER_ITEMS, ORDERS, PRODUCTS))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return get_top_products_by_category(
        *read_all_staged(spark, data_dir, ORDER_ITEMS, PRODUCTS)
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales volume, on-time performance and buyer feedback for each seller."""
    return build_seller_scorecard(
        *read_all_staged(spark, data_dir, SELLERS, ORDER_ITEMS, ORDERS, FEEDBACK)
    )
