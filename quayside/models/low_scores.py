"""Predict low feedback scores using only order features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import FEEDBACK, ORDERS
from quayside.functions.measures import DELAY_SECONDS, SHIP_DAYS
from quayside.models.linear import Features, indicator, safe_log1p
from quayside.operators.joins import join_dimension
from quayside.plans.loads import before_latest_load_predicate
from quayside.sources.feeds import read_all_staged, read_feed

label_feedback = Features(
    numeric={
        "is_late": indicator("days_late > 0"),
        "log_days_late": safe_log1p("days_late"),
        "log_days_early": safe_log1p("-days_late"),
        "is_undelivered": indicator("ship_days IS NULL"),
        "log_ship_days": safe_log1p("ship_days"),
    },
    categorical={"status": "order_status"},
)


def labelled_forms(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join rated feedback to order facts and label scores of 2 or less as ``low_score``."""
    order_facts = orders.selectExpr(
        "order_id",
        "order_status",
        f"{SHIP_DAYS} AS ship_days",
        f"{DELAY_SECONDS} / 86400 AS days_late",
    )
    labelled_df = feedback.filter("feedback_score IS NOT NULL").selectExpr(
        "feedback_id", "order_id", "load_ts", "int(feedback_score <= 2) AS low_score"
    )
    return join_dimension(labelled_df, order_facts, ORDERS.key, fact_key=FEEDBACK.key)


def predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Train on ``train_df`` and return the low-score probability for each row of ``scoring_df``."""
    model = label_feedback.fit_classifier(train_df, "low_score")
    return label_feedback.probabilities(model, scoring_df, "feedback_id", "low_score")


def predict_low_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on feedback staged before the latest load and score the feedback in the latest load."""
    labelled_df = labelled_forms(*read_all_staged(spark, data_dir, FEEDBACK, ORDERS))
    train_filter = before_latest_load_predicate(read_feed(spark, data_dir, FEEDBACK))
    return predict(
        labelled_df.filter(train_filter), labelled_df.filter(f"NOT {train_filter}")
    )
