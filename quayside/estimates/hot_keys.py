"""Hot key detection using a frequent-items sketch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDER_ITEMS
from quayside.operators.frames import aggregate
from quayside.operators.sizing import parallelism
from quayside.sources.feeds import read_typed

# Tracking this many items keeps the count error below 0.1% of the rows. A 0.75% threshold
# therefore finds every value with a frequency of at least 1%, and none below 0.5%.
_MAX_ITEMS_TRACKED = 3000
_MIN_SHARE = 0.0075
_TOP_K = 200
# The two merge levels are balanced when input splits per core equal the square of this factor.
_GROUPS_FACTOR = 8


def find_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find non-null values with a frequency of about 1% or more in each of the string ``columns``.

    The input is scanned once without repartitioning, and only sketches are shuffled. They are
    merged in two levels so that no single task receives a sketch from every input partition.
    """
    num_groups = math.isqrt(parallelism(df.sparkSession)) * _GROUPS_FACTOR
    partial_sketches = aggregate(
        df.selectExpr(*columns, f"spark_partition_id() % {num_groups} AS split_group"),
        ["split_group"],
        "count(*) AS row_count",
        *(
            f"approx_top_k_accumulate({name}, {_MAX_ITEMS_TRACKED}) AS {name}"
            for name in columns
        ),
    )
    sketches = aggregate(
        partial_sketches.selectExpr("*", "split_group >= 0 AS has_rows"),
        ["has_rows"],
        "sum(row_count) AS total_rows",
        *(
            f"approx_top_k_combine({name}, {_MAX_ITEMS_TRACKED}) AS {name}"
            for name in columns
        ),
    )
    top_k_entries = ", ".join(
        f"'{name}', approx_top_k_estimate({name}, {_TOP_K})" for name in columns
    )
    return (
        sketches.selectExpr(
            "total_rows", f"explode(map({top_k_entries})) AS (column_name, top)"
        )
        .selectExpr(
            "column_name", "inline(top) AS (key_value, approx_rows)", "total_rows"
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {_MIN_SHARE} * total_rows")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot order, product and seller keys in the order items feed, including duplicates."""
    items = read_typed(spark, data_dir, ORDER_ITEMS)
    return find_frequent_values(items, ["order_id", "product_id", "seller_id"])
