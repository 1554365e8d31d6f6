"""Joins that check sizes before broadcasting and salt hot keys when shuffling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from quayside.operators.sizing import (
    MIN_SAMPLED_ROWS,
    fits_broadcast,
    has_small_inputs,
    skew_sample_predicate,
    max_hot_keys,
    has_generator,
)

type JoinKey = tuple[str, ...]

# Salts hash to arbitrary partitions, so many small buckets balance better than a few large ones.
_SALTS_PER_SPLIT = 8


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    fact_key: Sequence[str] | None,
) -> DataFrame:
    """Join facts to a dimension that has at most one row per ``on``; ``how`` is inner or left.

    The dimension is broadcast if it fits the broadcast threshold. Otherwise both sides are
    shuffled and hot keys (including null) are salted: their facts are spread across tasks and the
    matching dimension row is replicated. ``fact_key`` uniquely identifies a fact row and is hashed
    to produce the salt, keeping partitioning deterministic across task retries. Pass None if ``on``
    is also unique among the facts, since no key can then be hot.
    """
    return _join_dimensions(facts, {tuple(on): dimension}, how, fact_key or ())


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    fact_key: Sequence[str],
) -> DataFrame:
    """Like ``join_dimension``, for multiple dimensions keyed by their foreign key column."""
    return _join_dimensions(
        facts, {(on,): dimension for on, dimension in dimensions.items()}, how, fact_key
    )


def prepare_iterative_join(
    facts: DataFrame, on: Sequence[str], *, fact_key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable inner dimension join for iterative algorithms, detecting hot keys once.

    It never broadcasts: all iterations in a plan reuse one shuffle of the facts, which is cheaper.
    """
    salt_counts = _compute_salt_counts(facts, [tuple(on)], fact_key)[tuple(on)]
    return lambda dimension: _salted_join(
        facts, dimension.hint("shuffle_hash"), on, "inner", fact_key, salt_counts
    )


def _join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[JoinKey, DataFrame],
    how: str,
    fact_key: Sequence[str],
) -> DataFrame:
    shuffle_join_keys = [
        on for on, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    salt_counts = _compute_salt_counts(facts, shuffle_join_keys, fact_key)
    for on, dimension in dimensions.items():
        if on in shuffle_join_keys:
            # Spark's size estimate also ignores generators, so prevent an automatic broadcast.
            shuffle_dimension = (
                dimension.hint("merge") if has_generator(dimension) else dimension
            )
            facts = _salted_join(
                facts, shuffle_dimension, on, how, fact_key, salt_counts[on]
            )
        else:
            facts = facts.join(broadcast(dimension), list(on), how)
    return facts


def _join_key_hash_sql(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    fact_key: Sequence[str],
    salt_counts: Mapping[int, int],
) -> DataFrame:
    if not salt_counts:
        return facts.join(dimension, list(on), how)
    hot_key_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    salt_count_expr = f"IF({_join_key_hash_sql(on)} IN ({hot_key_hashes}), map({map_entries})[{_join_key_hash_sql(on)}], 1)"
    salted_facts = facts.selectExpr(
        "*", f"pmod(hash({', '.join(fact_key)}), {salt_count_expr}) AS salt"
    )
    replicated_dimension = dimension.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS salt"
    )
    return salted_facts.join(replicated_dimension, [*on, "salt"], how).drop("salt")


def _compute_salt_counts(
    facts: DataFrame, join_keys: Sequence[JoinKey], fact_key: Sequence[str]
) -> dict[JoinKey, dict[int, int]]:
    """Map hot key hashes to salt counts for each join, using one sample for all joins."""
    salt_counts: dict[JoinKey, dict[int, int]] = {on: {} for on in join_keys}
    if not join_keys or not fact_key or has_small_inputs(facts):
        return salt_counts
    total_splits = max_hot_keys(facts.sparkSession)
    # The trailing constant in the array counts all sampled rows, so its group sorts first.
    top_counts = (
        facts.filter(skew_sample_predicate(fact_key))
        .selectExpr(
            f"posexplode(array({', '.join(map(_join_key_hash_sql, join_keys))}, 0L)) AS (no, value)"
        )
        .groupBy("no", "value")
        .count()
        .orderBy("count", "no", ascending=False)
        .take(len(join_keys) * total_splits + 1)
    )
    for join_index, key_hash, count in top_counts[1:]:
        key_splits = total_splits * count // top_counts[0]["count"]
        if count >= MIN_SAMPLED_ROWS and key_splits:
            salt_counts[join_keys[join_index]][key_hash] = key_splits * _SALTS_PER_SPLIT
    return salt_counts


def split_by_batch(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into those that a batch may affect and those that it cannot.

    Batch keys that fit the threshold are broadcast, so a large table is scanned but only its few
    affected rows are shuffled. For a larger batch, all existing rows are treated as affected.
    """
    batch_keys = batch_df.select(*key)
    if fits_broadcast(existing_df) or not fits_broadcast(batch_keys):
        return existing_df, existing_df.limit(0)
    batch_keys = broadcast(batch_keys.distinct())
    return existing_df.join(batch_keys, list(key), "left_semi"), existing_df.join(
        batch_keys, list(key), "left_anti"
    )


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join against ``existing_df`` on ``key``. Both sides must have at most a few rows per key."""
    existing_keys, _ = split_by_batch(existing_df.select(*key), df, key)
    return df.join(existing_keys, list(key), "left_anti")


def flag_not_in(
    df: DataFrame,
    column: str,
    lookup_df: DataFrame,
    flag_column: str,
    *,
    row_key: Sequence[str],
) -> DataFrame:
    """Add ``flag_column``, the three-valued result of ``column NOT IN (SELECT column FROM lookup_df)``.

    Spark's built-in ``NOT IN`` broadcasts the subquery regardless of size. Here it is joined as a
    dimension instead, and a scalar subquery checks whether it is empty or contains a null.
    """
    lookup_values = (
        lookup_df.select(column).distinct().selectExpr(column, "true AS is_listed")
    )
    contains_null = lookup_df.selectExpr(f"bool_or({column} IS NULL)").scalar()
    not_in_expr = f"""
        CASE WHEN list_holds_null IS NULL THEN true
             WHEN {column} IS NULL THEN NULL
             WHEN is_listed THEN false
             WHEN NOT list_holds_null THEN true END
    """
    return (
        join_dimension(df, lookup_values, [column], "left", fact_key=row_key)
        .withColumn("list_holds_null", contains_null)
        .withColumn(flag_column, expr(not_in_expr))
        .drop("is_listed", "list_holds_null")
    )


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join on the given columns using null-safe equality."""
    join_key_expr = f"struct({', '.join(on)}) AS join_key"
    right = right.selectExpr("*", join_key_expr).drop(*on)
    return left.selectExpr("*", join_key_expr).join(right, "join_key").drop("join_key")
