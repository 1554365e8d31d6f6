"""Pre-filter a new load with a Bloom filter of existing keys to reduce exact lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import ORDER_ITEMS, Dataset
from quayside.operators.bloom import build_filter, probe_filter
from quayside.plans.loads import before_latest_load_predicate
from quayside.sources.feeds import read_typed
from quayside.sources.tables import Database


def write_key_bloom_filter(
    database: Database, dataset: Dataset, existing_df: DataFrame
) -> DataFrame:
    """Overwrite ``<dataset>_key_filter`` with a Bloom filter of the existing keys and return it."""
    keys = existing_df.select(*dataset.key).dropna()
    return database.replace(
        f"{dataset.name}_key_filter", build_filter(keys, dataset.key)
    )


def probe_key_bloom_filter(
    incoming_df: DataFrame, dataset: Dataset, bloom_filter: DataFrame
) -> DataFrame:
    """Return the distinct incoming keys with a ``maybe_stored`` flag (no false negatives)."""
    keys = incoming_df.select(*dataset.key).dropna().distinct()
    return probe_filter(keys, dataset.key, bloom_filter, "maybe_stored")


def screen_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest load's item keys against a Bloom filter built from all earlier loads."""
    items = read_typed(spark, data_dir, ORDER_ITEMS)
    is_earlier_load = before_latest_load_predicate(items)
    bloom_filter = write_key_bloom_filter(
        Database.default(spark), ORDER_ITEMS, items.filter(is_earlier_load)
    )
    return probe_key_bloom_filter(
        items.filter(f"NOT {is_earlier_load}"), ORDER_ITEMS, bloom_filter
    )
