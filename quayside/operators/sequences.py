"""Order-dependent operations that avoid moving all rows into a single partition.

Rows are range-partitioned and each partition is processed independently. Only a small summary of
each partition is carried forward to the following ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from quayside.datasets import ARRIVAL_ORDER_COLUMNS
from quayside.operators.frames import aggregate
from quayside.runtime import materialize

# monotonically_increasing_id stores the row position in these low bits and the partition ID above.
_POSITION_BITS = 33


def add_sequence_number(
    df: DataFrame, order_by: Sequence[str], column: str, after: int = 0
) -> DataFrame:
    """Add ``column``, a gapless sequence from ``after + 1``, sorted by the unique key ``order_by``."""
    indexed_df = materialize(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS place"),
        "numbered",
    )
    partition_expr = f"CAST(shiftright(place, {_POSITION_BITS}) AS INT)"
    # Collects only one row per partition.
    partition_sizes = dict(
        indexed_df.selectExpr(f"{partition_expr} AS slice")
        .groupBy("slice")
        .count()
        .collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    sequence_expr = f"{offset_expr} + (place & {2**_POSITION_BITS - 1})"
    return indexed_df.selectExpr("*", f"{sequence_expr} AS {column}").drop("place")


def detect_value_changes(
    df: DataFrame, key: str, value_column: str, previous_state: DataFrame
) -> DataFrame:
    """Return rows whose non-null ``value_column`` differs from the key's previous row by arrival.

    Adds ``previous_value`` (null for a key's first row) and ``change_no`` (starting at 1).
    ``previous_state`` holds each known key's latest value and ``change_no`` before this batch.
    """
    partitioned_df = materialize(
        df.repartitionByRange(key, *ARRIVAL_ORDER_COLUMNS).selectExpr(
            "*", "spark_partition_id() AS slice"
        ),
        "sliced",
    )
    partition_window = (
        f"OVER (PARTITION BY {key}, slice ORDER BY {', '.join(ARRIVAL_ORDER_COLUMNS)})"
    )
    local_changes = (
        partitioned_df.selectExpr(
            "*", f"lag({value_column}) {partition_window} AS value_before"
        )
        .filter(f"NOT value_before <=> {value_column}")
        .selectExpr("*", f"row_number() {partition_window} AS run_no")
    )

    # A key's first value in a partition is not a change if it equals its last in the previous one.
    cross_partition_window = f"OVER (PARTITION BY {key} ORDER BY slice)"
    partition_summaries = aggregate(
        local_changes,
        [key, "slice"],
        "count(*) AS run_count",
        f"min_by({value_column}, run_no) AS opening",
        f"max_by({value_column}, run_no) AS closing",
    )
    boundary_state = (
        partition_summaries.union(
            previous_state.selectExpr(
                key, "-1", "change_no", value_column, value_column
            )
        )
        .selectExpr("*", f"lag(closing) {cross_partition_window} AS carried_value")
        .selectExpr(
            key,
            "slice",
            "carried_value",
            f"sum(run_count - CAST(carried_value <=> opening AS INT)) {cross_partition_window} - run_count"
            " AS changes_before",
        )
    )
    return (
        local_changes.join(boundary_state, [key, "slice"])
        .selectExpr(
            *df.columns,
            "coalesce(value_before, carried_value) AS previous_value",
            "changes_before + run_no AS change_no",
        )
        .filter(f"NOT previous_value <=> {value_column}")
    )
