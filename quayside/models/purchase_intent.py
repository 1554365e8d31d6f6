"""Predict whether a shopper session ends in a purchase."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import SESSION_ATTRIBUTES, SESSION_MEASURES, SESSIONS
from quayside.models.linear import Features, indicator, safe_log1p
from quayside.plans.loads import before_latest_load_predicate
from quayside.runtime import publish
from quayside.sources.feeds import read_typed
from quayside.sources.tables import Database

FEATURES = Features(
    numeric={f"log_{measure}": safe_log1p(measure) for measure in SESSION_MEASURES}
    | {"saw_valued_page": indicator("page_values > 0")},
    categorical={f"{attribute}_code": attribute for attribute in SESSION_ATTRIBUTES},
)


def get_model_dir(database: Database) -> str:
    return f"{database.location}/models/purchase_intent"


def train(sessions: DataFrame, model_dir: str) -> bool:
    """Train on labelled sessions and replace the saved model. Return False if there are none."""
    model = FEATURES.fit_classifier(sessions, "revenue")
    if model is not None:
        publish(sessions.sparkSession, model_dir, model.save)
    return model is not None


def score(sessions: DataFrame, model_dir: str | None) -> DataFrame:
    """Return each session's purchase probability using the saved model."""
    model = PipelineModel.load(f"{model_dir}/current") if model_dir else None
    return FEATURES.probabilities(model, sessions, "row_id", "revenue")


def predict_purchase_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all loads except the latest, save the model, and score the latest load."""
    sessions = read_typed(spark, data_dir, SESSIONS)
    train_filter = before_latest_load_predicate(sessions)
    model_dir = get_model_dir(Database.default(spark))
    is_trained = train(sessions.filter(train_filter), model_dir)
    return score(
        sessions.filter(f"NOT {train_filter}"), model_dir if is_trained else None
    )
