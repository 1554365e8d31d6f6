"""Decide whether each incoming row is staged, archived as a duplicate, or dropped.

For each non-null key, the first row in arrival order is staged. The second is archived, changed or
not, unless an earlier archived row has the same hash. All other rows are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from quayside.datasets import ARRIVAL_ORDER_COLUMNS, RECORD_ID_COLUMNS, Dataset
from quayside.functions.keys import all_not_null
from quayside.operators.frames import aggregate, union_all
from quayside.operators.normalize import trim_cells, cast_and_hash_cells, typed_key_sql
from quayside.operators.sizing import (
    MIN_SAMPLED_ROWS,
    skew_sample_predicate,
    max_hot_keys,
)

# A lookup that takes column values from a batch and returns the stored values that may match.
type Stored = Callable[[DataFrame], DataFrame]

_ARRIVAL_SQL = ", ".join(ARRIVAL_ORDER_COLUMNS)


def add_occurrence_number(
    df: DataFrame, key: Sequence[str], seen_keys: DataFrame | None = None
) -> DataFrame:
    """Add ``copy_no``: 1 and 2 for a key's first two occurrences, 3 for later ones, 0 for null keys.

    ``seen_keys`` holds the keys from earlier runs, with duplicated keys appearing at least twice.
    Rows are shuffled once, by key. Rows with null keys and known excess duplicates are salted, so
    hot keys do not cause partition skew.
    """
    salted_df = _flag_excess_duplicates(df, key).selectExpr(
        *df.columns,
        f"IF(is_surplus OR NOT {all_not_null(key)}, hash({_ARRIVAL_SQL}), NULL) AS scatter",
    )
    if seen_keys is not None:
        # Rows from earlier runs get null arrival columns, which sort first.
        salted_df = union_all([salted_df, seen_keys])
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)}, scatter ORDER BY {_ARRIVAL_SQL})"
    occurrence_expr = (
        f"IF(scatter IS NULL, least({rank_expr}, 3), IF({all_not_null(key)}, 3, 0))"
    )
    return salted_df.selectExpr(*df.columns, f"{occurrence_expr} AS copy_no").filter(
        "load_ts IS NOT NULL"
    )


def _flag_excess_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``is_surplus``, flagging rows of a hot key that arrived after two of its sampled rows.

    Only about the first hundred rows of a key remain unflagged, regardless of its frequency.
    """
    arrival_order = f"struct({_ARRIVAL_SQL})"
    # Taking the earliest row from each half of the sample guarantees two distinct rows.
    sample_stats = aggregate(
        df.filter(skew_sample_predicate(RECORD_ID_COLUMNS)),
        key,
        "count(*) AS copies",
        f"min({arrival_order}) FILTER (WHERE hash({_ARRIVAL_SQL}) < 0) AS one",
        f"min({arrival_order}) FILTER (WHERE hash({_ARRIVAL_SQL}) >= 0) AS another",
    )
    hot_keys = (
        sample_stats.filter(f"copies >= {MIN_SAMPLED_ROWS}")
        .orderBy(desc("copies"), *key)
        .limit(max_hot_keys(df.sparkSession))
    )
    return df.join(broadcast(hot_keys), list(key), "left").selectExpr(
        *df.columns,
        f"{arrival_order} > one AND {arrival_order} > another AS is_surplus",
    )


def normalize_and_number_records(
    raw_df: DataFrame, dataset: Dataset, lookup_seen_keys: Stored | None = None
) -> DataFrame:
    """Normalize raw records and add ``copy_no``; ``lookup_seen_keys`` finds keys from earlier runs."""
    typed_key = [f"typed_{column}" for column in dataset.key]
    trimmed_df = trim_cells(raw_df, dataset).selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for expr, name in zip(typed_key_sql(dataset), typed_key, strict=True)
        ),
    )
    seen_keys = (
        lookup_seen_keys(trimmed_df.select(*typed_key).toDF(*dataset.key)).toDF(
            *typed_key
        )
        if lookup_seen_keys
        else None
    )
    return cast_and_hash_cells(
        add_occurrence_number(trimmed_df, typed_key, seen_keys),
        dataset,
        keep=["copy_no"],
    )


def route(df: DataFrame, archived: Stored | None = None) -> DataFrame:
    """Assign each row a ``layer`` by its ``copy_no``; ``archived`` looks up already archived hashes.

    The input is scanned twice, and only second occurrences are shuffled.
    """
    second_occurrences = df.filter("copy_no = 2")
    if archived:
        second_occurrences = union_all(
            [second_occurrences, archived(second_occurrences.select("md5_hash"))]
        )
    is_new_hash = (
        f"row_number() OVER (PARTITION BY md5_hash ORDER BY {_ARRIVAL_SQL}) = 1"
    )
    second_occurrences = second_occurrences.selectExpr(
        "*", f"IF({is_new_hash}, 'archive', 'dropped') AS layer"
    )
    other_occurrences = df.selectExpr(
        "*", "IF(copy_no = 1, 'stage', 'dropped') AS layer"
    )
    return (
        other_occurrences.filter("copy_no != 2")
        .union(second_occurrences.filter("copy_no = 2"))
        .drop("copy_no")
    )
