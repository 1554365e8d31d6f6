"""A distributed Bloom filter, stored as a DataFrame so it need not fit on one machine.

Each key sets a few bits in one 64-bit word. The filter is built by aggregating on the word index
and probed by joining on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.operators.frames import aggregate

# About 13 bits of storage per key, for a false positive rate just under 1%.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5


def _add_bit_masks(df: DataFrame, key: Sequence[str], word_count: int) -> DataFrame:
    key_sql = ", ".join(key)
    # shiftleft uses only the lowest six bits of the shift amount.
    mask_expr = " | ".join(
        f"shiftleft(1L, shiftright(bit_hash, {6 * i}))" for i in range(_BITS_PER_KEY)
    )
    return df.selectExpr("*", f"hash({key_sql}) AS bit_hash").selectExpr(
        *df.columns,
        f"pmod(xxhash64({key_sql}), {word_count}L) AS word_no",
        f"{mask_expr} AS mask",
    )


def build_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys, with ``word_no``, ``bits`` and a constant ``word_count``."""
    keys_df = df.select(*key)
    distinct_count = keys_df.selectExpr(
        f"approx_count_distinct(xxhash64({', '.join(key)}))"
    ).first()[0]
    word_count = distinct_count // _KEYS_PER_WORD + 1
    return aggregate(
        _add_bit_masks(keys_df, key, word_count),
        ["word_no"],
        "bit_or(mask) AS bits",
        f"{word_count}L AS word_count",
    )


def probe_filter(
    df: DataFrame, key: Sequence[str], bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add a membership flag to rows with distinct keys. False means the key is definitely absent."""
    first_row = bloom_filter.select("word_count").first()
    return (
        _add_bit_masks(df, key, first_row.word_count if first_row else 1)
        .join(bloom_filter, "word_no", "left")
        .selectExpr(*df.columns, f"(coalesce(bits, 0) & mask) = mask AS {flag_column}")
    )
