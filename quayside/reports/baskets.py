"""Market basket analysis of product categories."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDER_ITEMS, PRODUCTS
from quayside.operators.frames import aggregate
from quayside.operators.sizing import parallelism
from quayside.reports.sales import add_product_category
from quayside.runtime import materialize
from quayside.sources.feeds import read_all_staged


def find_frequent_itemsets(
    items: DataFrame,
    products: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Return itemsets of two or more categories that meet ``min_baskets`` and ``min_support``.

    A basket holds the distinct categories of one order, so its size is bounded by the number of
    categories. FP-growth finds itemsets of any size without enumerating a basket's subsets.
    """
    categorized_items = add_product_category(
        items, products.filter("product_category IS NOT NULL")
    )
    baskets = aggregate(
        categorized_items, ["order_id"], "collect_set(product_category) AS items"
    )
    baskets = materialize(baskets.select("items"), "baskets")
    basket_count = baskets.count()
    min_frequency = max(min_baskets, math.ceil(min_support * basket_count))
    if min_frequency > basket_count:
        itemsets = baskets.limit(0).selectExpr("items", "0L AS freq")
    else:
        # FP-growth uses ceil(minSupport * count), so subtract 0.5 to avoid floating-point error.
        fp_growth = FPGrowth(
            minSupport=(min_frequency - 0.5) / basket_count,
            numPartitions=parallelism(items.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter("size(items) > 1").selectExpr(
        "sort_array(items) AS categories",
        "size(items) AS set_size",
        "freq AS baskets",
        f"try_divide(freq, {basket_count}) AS support",
    )


def frequent_category_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category itemsets that occur in at least five orders with at least 0.5% support."""
    return find_frequent_itemsets(
        *read_all_staged(spark, data_dir, ORDER_ITEMS, PRODUCTS)
    )
