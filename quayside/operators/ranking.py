"""Top-N selection per group and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.datasets import ARRIVAL_ORDER_COLUMNS
from quayside.functions.keys import all_not_null


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by the SQL sort expressions ``order_by``, with ``rank_no``.

    Spark plans this rank filter as a ``WindowGroupLimit`` before the shuffle, so each map task
    emits at most ``n`` rows per group regardless of group size.
    """
    window = f"PARTITION BY {', '.join(group_by)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS rank_no").filter(
        f"rank_no <= {n}"
    )


def deduplicate_keep_first(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key in arrival order, dropping rows with a null in any key column."""
    # Spark would push a key-only predicate below the casts, which would cast every key twice.
    has_valid_key = f"rank_no = int({all_not_null(key)})"
    return (
        top_n_per_group(df, key, ARRIVAL_ORDER_COLUMNS, 1)
        .filter(has_valid_key)
        .drop("rank_no")
    )
