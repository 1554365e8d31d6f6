"""Deterministic sampling of staged rows for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import AUDIT_COLUMNS, ORDERS
from quayside.functions.keys import concat_key
from quayside.operators.frames import aggregate
from quayside.operators.joins import join_null_safe
from quayside.operators.normalize import add_load_timestamp
from quayside.operators.ranking import top_n_per_group
from quayside.sources.feeds import read_staged


def stratified_sample(
    df: DataFrame, key: Sequence[str], strata: Sequence[str], sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows per stratum whose keys have the smallest MD5 hashes.

    ``group_rows`` holds the stratum's total row count. Selection depends only on the keys, so it
    is reproducible across runs and clusters.
    """
    sample = top_n_per_group(
        df, strata, [f"md5({concat_key(key)})", *key], sample_size
    ).drop("rank_no")
    return join_null_safe(
        sample, aggregate(df, strata, "count(*) AS group_rows"), strata
    )


def sample_orders_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten staged orders per load and status. Later loads do not change earlier samples."""
    orders = add_load_timestamp(read_staged(spark, data_dir, ORDERS))
    orders = orders.selectExpr(*ORDERS.columns, *AUDIT_COLUMNS)
    return stratified_sample(
        orders, ORDERS.key, ["dv_load_timestamp", "order_status"], 10
    )
