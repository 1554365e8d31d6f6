"""Recommend products that each buyer has not purchased yet.

Most buyers have too few purchases for collaborative filtering, but they tend to buy from the same
categories again. A product's score is the buyer's category affinity times the product's share of
that category's purchases. Affinity is the buyer's purchase count in the category, smoothed with a
prior based on the global category distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import join_dimension, join_dimensions
from quayside.operators.ranking import top_n_per_group
from quayside.operators.sequences import add_sequence_number
from quayside.plans.loads import before_latest_load_predicate
from quayside.runtime import materialize
from quayside.sources.feeds import read_all_staged, read_feed

# Weight of the global prior, as an equivalent number of the buyer's own purchases.
_PRIOR_PURCHASES = 4
# Generate candidates in chunks of this size to spread high-volume buyers across tasks.
_CANDIDATES_PER_PIECE = 10_000

# Each product belongs to the global group '' and, if it has a category, to that category's group.
_CATEGORY_GROUPS_SQL = (
    "explode(IF(product_category IS NULL, array(''), array('', product_category)))"
)
_PURCHASE_KEY = ["user_name", "product_id"]


def get_distinct_purchases(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return distinct (buyer, product) pairs with the product category, if known."""
    dimensions = {
        "order_id": orders.select("order_id", "user_name"),
        "product_id": products.select("product_id", "product_category"),
    }
    joined = join_dimensions(items, dimensions, "left", fact_key=ORDER_ITEMS.key)
    return (
        joined.select(*_PURCHASE_KEY, "product_category")
        .dropna(subset=_PURCHASE_KEY)
        .distinct()
    )


def recommend(purchases: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` highest-scoring products that each buyer has not purchased yet.

    Within a category group (``shelf``), scores follow popularity. If a buyer has purchased n of a
    group's products, only its n + ``top_k`` most popular ones need scoring. The result is exact,
    and the number of candidates scales with purchases rather than buyers times products.
    """
    purchases = materialize(purchases, "purchases")
    group_purchases = purchases.selectExpr(
        *_PURCHASE_KEY, f"{_CATEGORY_GROUPS_SQL} AS shelf"
    )
    popularity = aggregate(
        group_purchases, ["shelf", "product_id"], "count(*) AS buyers"
    )
    ranked = add_sequence_number(
        popularity.selectExpr("*", "-buyers AS rarity"),
        ["shelf", "rarity", "product_id"],
        "slot",
    )
    group_stats = aggregate(
        ranked,
        ["shelf"],
        "min(slot) AS first_slot",
        "max(slot) AS last_slot",
        "sum(buyers) AS shelf_purchases",
    )

    buyer_group_key = ["user_name", "shelf"]
    buyer_group_counts = aggregate(
        group_purchases, buyer_group_key, "count(*) AS owned"
    )
    candidate_ranks = (
        join_dimension(
            buyer_group_counts, group_stats, ["shelf"], fact_key=buyer_group_key
        )
        .selectExpr(
            "user_name",
            "IF(shelf = '', 0, owned / shelf_purchases) AS own_liking",
            f"least(last_slot, first_slot + owned + {top_k - 1}) AS until",
            "first_slot",
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_slot, until, {_CANDIDATES_PER_PIECE})) AS piece",
        )
        .repartition("user_name", "piece")
        .selectExpr(
            "user_name",
            "own_liking",
            f"explode(sequence(piece, least(until, piece + {_CANDIDATES_PER_PIECE - 1}))) AS slot",
        )
    )
    prior_weight = _PRIOR_PURCHASES / max(purchases.count(), 1)
    candidates = join_dimension(
        candidate_ranks, ranked, ["slot"], fact_key=["user_name", "slot"]
    ).selectExpr(*_PURCHASE_KEY, f"buyers * (own_liking + {prior_weight!r}D) AS score")

    purchased = purchases.selectExpr(*_PURCHASE_KEY, "true AS owned")
    unpurchased = aggregate(
        union_all([candidates, purchased]),
        _PURCHASE_KEY,
        "max(score) AS score",
        "max(owned) AS owned",
    ).filter("owned IS NULL")
    top_products = top_n_per_group(
        unpurchased, ["user_name"], ["score DESC", "product_id"], top_k
    )
    return top_products.select("user_name", "rank_no", "product_id")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per buyer based on items staged before the latest load."""
    items, orders, products = read_all_staged(
        spark, data_dir, ORDER_ITEMS, ORDERS, PRODUCTS
    )
    train_filter = before_latest_load_predicate(read_feed(spark, data_dir, ORDER_ITEMS))
    return recommend(
        get_distinct_purchases(items.filter(train_filter), orders, products)
    )
