"""Estimate a DataFrame's size and skew before it is computed, to choose an execution strategy."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# With fewer sampled rows than this, a key's frequency estimate is too noisy to use.
MIN_SAMPLED_ROWS = 8

# The minimum file split size that Spark assigns to a scan task.
_MIN_SPLIT_BYTES = 4 * 2**20


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_input_bytes(plan: JavaObject) -> int:
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def has_generator(df: DataFrame) -> bool:
    """Return whether the plan of ``df`` contains a generator such as ``explode`` or ``stack``."""
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return df._jdf.queryExecution().analyzed().containsPattern(patterns.GENERATE())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size of the inputs bounds filters, aggregates and many-to-one joins. It says nothing about
    what a generator makes of them, so such rows never fit unless they are materialized first.
    """
    return has_small_inputs(df) and not has_generator(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Whether all that ``rows`` reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark sizes a join as the product of its sides, so the summed size of the inputs counts too.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    query_execution = df._jdf.queryExecution()
    if _estimate_input_bytes(query_execution.analyzed()) <= threshold:
        return True
    optimized_plan = query_execution.optimizedPlan()
    return (
        min(optimized_plan.stats().sizeInBytes(), _estimate_input_bytes(optimized_plan))
        <= threshold
    )


def repartition_small_input(df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Repartition an input with too few splits to use all cores, before expensive per-row work.

    Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _estimate_input_bytes(df._jdf.queryExecution().analyzed())
        >= num_cores * _MIN_SPLIT_BYTES
    ):
        return df
    return df.repartition(num_cores, *row_key)


def parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even if dynamic allocation has yet to scale up."""
    return max(spark.sparkContext.defaultParallelism, _get_shuffle_partitions(spark))


def skew_sample_predicate(row_key: Sequence[str]) -> str:
    """Return a SQL predicate that samples 1/64 of the rows for hot key detection.

    The sample only guides partitioning; the operator still processes every row. Unlike a random
    sample, the predicate is deterministic across retries and is pushed down below any casts.
    """
    return f"xxhash64('probe', {', '.join(row_key)}) < {-(2**63) + 2**58}"


def max_hot_keys(spark: SparkSession) -> int:
    """Return the maximum number of hot keys, each filling a quarter of an average shuffle partition."""
    return 4 * _get_shuffle_partitions(spark)
