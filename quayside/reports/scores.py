"""Reports on the relationship between delivery delay and feedback scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import FEEDBACK, ORDERS
from quayside.functions.measures import DELAY_DAYS
from quayside.operators.frames import aggregate
from quayside.operators.joins import join_dimension
from quayside.sources.feeds import read_all_staged


def get_delay_score_pairs(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return ``delay_days`` and ``score`` for scored feedback on orders with both delivery times."""
    delays = orders.selectExpr("order_id", f"{DELAY_DAYS} AS delay_days").dropna()
    scored_feedback = feedback.filter("feedback_score IS NOT NULL")
    joined_df = join_dimension(
        scored_feedback, delays, ["order_id"], fact_key=FEEDBACK.key
    )
    return joined_df.selectExpr("delay_days", "feedback_score AS score")


def correlation(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return one row with two measures of the correlation between delay and score.

    ``pearson_r`` is the standard Pearson coefficient. ``pearson_corr`` divides the population
    covariance by the sample standard deviations, which scales it by (n - 1) / n. Both are null if
    either variable is constant.
    """
    # Detect constant columns with min and max: rounding errors can make a standard deviation
    # nonzero when it is merged across tasks.
    has_variance = "min(delay_days) < max(delay_days) AND min(score) < max(score)"
    stddev_product = "stddev_samp(delay_days) * stddev_samp(score)"
    return get_delay_score_pairs(orders, feedback).selectExpr(
        f"IF({has_variance}, try_divide(covar_pop(delay_days, score), {stddev_product}), NULL) AS pearson_corr",
        f"IF({has_variance}, try_divide(covar_samp(delay_days, score), {stddev_product}), NULL) AS pearson_r",
    )


def summarize_scores_by_delay(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the score count, mean, standard deviation and cumulative percentage by delay.

    The unpartitioned window sees only one row per day of delay, so the date range bounds its size.
    """
    return aggregate(
        get_delay_score_pairs(orders, feedback),
        ["delay_days"],
        "count(*) AS pairs",
        "avg(score) AS avg_score",
        "IF(count(*) > 1 AND min(score) = max(score), 0D, stddev_samp(score)) AS stddev_score",
    ).selectExpr(
        "*",
        "100 * sum(pairs) OVER (ORDER BY delay_days) / sum(pairs) OVER () AS cumulative_pct",
    )


def delay_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between delivery delay and feedback score from staged data."""
    return correlation(*read_all_staged(spark, data_dir, ORDERS, FEEDBACK))


def score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staged feedback scores by days of delivery delay."""
    return summarize_scores_by_delay(
        *read_all_staged(spark, data_dir, ORDERS, FEEDBACK)
    )
