"""Helpers for building small synthetic corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

_SYLLABLES = "ba do fi gu ke lo mi nu pe ra si tu vé wo zü".split()

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row_id row_hash document spans start end kept details fingerprint leaks p".split()
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid long accidental overlaps."""
    syllable_counts = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra conflicting and dotted columns."""
    docs = create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    conflicting_exprs = (f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    return docs.selectExpr(
        "*", "bigint(length(text)) AS n_chars", *conflicting_exprs, "1 AS `a.b`"
    )


def generate_edge_case_rows(rng: Random) -> list[tuple[int | None, str | None]]:
    """Generate nulls, empty, blank and very long texts, a duplicate row and a duplicate ID."""
    duplicate_text = generate_text(rng, 120)
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (None, None),
        (None, generate_text(rng, 90)),
        (903, duplicate_text),
        (903, duplicate_text),
        (904, generate_text(rng, 80)),
        (904, generate_text(rng, 80)),
        (-905, generate_text(rng, 120_000)),
        (906, "日本語のテキスト😀 İSTANBUL \x00 ▁ " + "x" * 300),
    ]
