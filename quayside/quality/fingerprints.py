"""Compute every row hash variant, so rows can be matched to hashes stored by any loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import FEEDBACK, Dataset
from quayside.functions import hashes
from quayside.functions.cells import trim_to_null
from quayside.sources.feeds import read_feed


def fingerprints(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return ``row_id`` and five hashes for each raw text record. The hashes are never null."""
    columns = dataset.columns
    trimmed_cols = {column: f"trimmed_{column}" for column in columns}
    labelled_exprs = trimmed_cols | {
        "dv_load_timestamp": hashes.format_timestamp("load_ts")
    }
    return df.selectExpr(
        "*",
        *(
            f"{trim_to_null(column)} AS {alias}"
            for column, alias in trimmed_cols.items()
        ),
    ).selectExpr(
        "row_id",
        f"{hashes.canonical_hash(trimmed_cols.values())} AS hash_canonical",
        f"{hashes.raw_hash(columns)} AS hash_raw",
        f"{hashes.salted_hash(columns, 'load_ts')} AS hash_salted",
        f"{hashes.labelled_hash(labelled_exprs)} AS hash_labelled",
        f"{hashes.null_skipping_hash(columns)} AS hash_skip_nulls",
    )


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hashes for each raw feedback row."""
    return fingerprints(read_feed(spark, data_dir, FEEDBACK), FEEDBACK)
