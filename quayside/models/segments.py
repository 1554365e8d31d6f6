"""Cluster shopper sessions into segments by browsing behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.datasets import SESSION_MEASURES, SESSIONS
from quayside.runtime import materialize
from quayside.sources.feeds import read_staged

# Exclude special_day: proximity to a holiday is not a measure of shopper behaviour.
BEHAVIOUR_MEASURES = [
    measure for measure in SESSION_MEASURES if measure != "special_day"
]

_SEEDS = (1, 2, 3, 4)


def standardize_features(sessions: DataFrame) -> tuple[DataFrame, int]:
    """Return ``row_id`` and ``features`` per valid session, and the approximate distinct vector count.

    A session is valid if all its measures are finite and non-negative. Each feature is ln(1 + x) of
    a measure, standardized to mean 0 and variance 1. Constant features are set to 0.
    """
    is_valid = " AND ".join(
        f"{name} >= 0 AND {name} < double('inf')" for name in BEHAVIOUR_MEASURES
    )
    log_df = sessions.filter(is_valid).selectExpr(
        "row_id", *(f"log1p({m}) AS {m}" for m in BEHAVIOUR_MEASURES)
    )
    mean_exprs = [f"avg({name})" for name in BEHAVIOUR_MEASURES]
    stddev_exprs = [
        f"IF(min({name}) < max({name}), stddev_pop({name}), 0D)"
        for name in BEHAVIOUR_MEASURES
    ]
    log_df = materialize(log_df, "points")
    distinct_expr = f"approx_count_distinct(xxhash64({', '.join(BEHAVIOUR_MEASURES)}))"
    distinct_count, *stats = log_df.selectExpr(
        distinct_expr, *mean_exprs, *stddev_exprs
    ).first()
    scaled_exprs = (
        f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, mean, stddev in zip(
            BEHAVIOUR_MEASURES, stats, stats[len(BEHAVIOUR_MEASURES) :], strict=False
        )
    )
    feature_vector = array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    return log_df.select("row_id", feature_vector.alias("features")), distinct_count


def segment(sessions: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return ``row_id`` and its k-means ``segment``, retrying with a new seed if a cluster is empty."""
    features_df, distinct_count = standardize_features(sessions)
    k = min(num_segments, distinct_count)
    if k < 2:
        return features_df.selectExpr("row_id", "0 AS segment")
    for seed in _SEEDS:
        # Each initialization step finds at least one new centroid, even with few points.
        model = KMeans(k=k, initSteps=k - 1, seed=seed, maxIter=100, tol=0.02).fit(
            features_df
        )
        if all(model.summary.clusterSizes):
            break
    return model.transform(features_df).selectExpr("row_id", "prediction AS segment")


def segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster deduplicated sessions into six segments; ``row_id`` identifies the first occurrence."""
    return segment(read_staged(spark, data_dir, SESSIONS))
