"""Reports on shipping routes from seller location to buyer location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from quayside.datasets import ORDER_ITEMS, ORDERS, SELLERS, USERS
from quayside.functions.measures import HAS_DELIVERY_DATES, IS_LATE, ROUTE, SHIP_DAYS
from quayside.operators.frames import aggregate
from quayside.operators.graphs import page_rank
from quayside.operators.joins import join_dimension, join_dimensions
from quayside.reports.delivery import add_buyer_attribute
from quayside.sources.feeds import read_all_staged

ROUTE_SOURCES = (ORDER_ITEMS, SELLERS, ORDERS, USERS)


def build_shipments(
    items: DataFrame,
    sellers: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    place: str = "state",
    order_facts: Sequence[str] = (),
) -> DataFrame:
    """Return one row per item with a matching seller, order and buyer.

    The result has ``order_id``, ``seller_<place>``, ``customer_<place>`` and the ``order_facts``,
    which are SQL expressions over the order's columns.
    """
    destination_column = f"customer_{place}"
    dimensions = {
        "seller_id": sellers.select("seller_id", f"seller_{place}"),
        "order_id": add_buyer_attribute(orders, users, destination_column).selectExpr(
            "order_id", destination_column, *order_facts
        ),
    }
    item_keys = items.select(*ORDER_ITEMS.key, "seller_id")
    return join_dimensions(item_keys, dimensions, fact_key=ORDER_ITEMS.key).drop(
        "order_item_id", "seller_id"
    )


def busiest(
    items: DataFrame,
    sellers: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    count: int = 15,
) -> DataFrame:
    """Return the top state-to-state routes by distinct orders, breaking ties by route ascending.

    An order with sellers in several states counts once on each of its routes. Items are aggregated
    to one row per order before the shuffle, which is reused for the join with orders.
    """
    item_keys = items.select(*ORDER_ITEMS.key, "seller_id")
    origins = sellers.select("seller_id", "seller_state")
    origins = join_dimension(
        item_keys, origins, ["seller_id"], fact_key=ORDER_ITEMS.key
    )
    origins = aggregate(
        origins, ["order_id"], "collect_set(struct(seller_state)) AS origins"
    )
    destinations = add_buyer_attribute(orders, users).select(
        "order_id", "customer_state"
    )
    route_labels_sql = f"transform(origins.seller_state, seller_state -> {ROUTE})"
    routes = join_dimension(
        origins, destinations, ["order_id"], fact_key=None
    ).selectExpr(f"explode(array_distinct({route_labels_sql})) AS route")
    return (
        aggregate(routes, ["route"], "count(*) AS orders")
        .orderBy(desc("orders"), "route")
        .limit(count)
    )


def compute_route_performance(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute order count, mean, median and p90 ship days, and percentage late per state pair.

    Exact percentiles come from a histogram with one row per ship-day value, so no task has to hold
    all of a route's orders.
    """
    route_columns = ["seller_state", "customer_state"]
    order_facts = [f"{SHIP_DAYS} AS ship_days", f"{IS_LATE} AS is_late"]
    deliveries = (
        build_shipments(
            items,
            sellers,
            orders.filter(HAS_DELIVERY_DATES),
            users,
            order_facts=order_facts,
        )
        .dropna(subset=route_columns)
        .distinct()
    )
    route_window = "PARTITION BY seller_state, customer_state"
    histogram = aggregate(
        deliveries,
        [*route_columns, "ship_days"],
        "count(*) AS on_day",
        "count_if(is_late) AS late",
    ).selectExpr(
        "*",
        f"sum(on_day) OVER ({route_window} ORDER BY ship_days) AS so_far",
        f"sum(on_day) OVER ({route_window}) AS on_route",
    )
    return aggregate(
        histogram,
        route_columns,
        "sum(on_day) AS orders",
        "sum(ship_days * on_day) / sum(on_day) AS avg_ship_days",
        "min(IF(2 * so_far >= on_route, ship_days, NULL)) AS median_ship_days",
        "min(IF(10 * so_far >= 9 * on_route, ship_days, NULL)) AS p90_ship_days",
        "100 * sum(late) / sum(on_day) AS pct_late",
    )


def rank_supplier_hubs(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute each city's orders supplied, orders placed and PageRank as a supplier.

    Edges run from the buyer's city to the seller's and are weighted by distinct order count.
    """
    order_edges = (
        build_shipments(items, sellers, orders, users, place="city")
        .selectExpr("customer_city AS source", "seller_city AS target", "order_id")
        .dropna()
    )
    weighted_edges = aggregate(
        order_edges, ["source", "target"], "count(DISTINCT order_id) AS weight"
    )
    return page_rank(weighted_edges).selectExpr(
        "node AS city",
        "weight_in AS orders_in",
        "weight_out AS orders_out",
        "rank AS hub_rank",
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 routes from seller state to buyer state by order count."""
    return busiest(*read_all_staged(spark, data_dir, *ROUTE_SOURCES))


def route_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median and p90 delivery time and the late rate per state-to-state route."""
    return compute_route_performance(*read_all_staged(spark, data_dir, *ROUTE_SOURCES))


def route_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's PageRank as a supplier in the route graph."""
    return rank_supplier_hubs(*read_all_staged(spark, data_dir, *ROUTE_SOURCES))
