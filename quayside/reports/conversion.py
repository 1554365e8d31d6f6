"""Purchase conversion rates for shopper sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import SESSION_ATTRIBUTES, SESSIONS
from quayside.operators.frames import aggregate
from quayside.sources.feeds import read_typed


def compute_conversion_by_attribute(sessions: DataFrame) -> DataFrame:
    """Compute sessions with a known outcome, purchases and conversion rate per attribute value."""
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS STRING)" for name in SESSION_ATTRIBUTES
    )
    attribute_values = sessions.filter("revenue IS NOT NULL").selectExpr(
        f"stack({len(SESSION_ATTRIBUTES)}, {stack_args}) AS (attribute, attribute_value)",
        "revenue",
    )
    return aggregate(
        attribute_values,
        ["attribute", "attribute_value"],
        "count(*) AS sessions",
        "sum(revenue) AS purchases",
        "100 * sum(revenue) / count(*) AS conversion_pct",
    )


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate of distinct sessions by each session dimension attribute."""
    sessions = read_typed(spark, data_dir, SESSIONS).selectExpr(*SESSIONS.columns)
    return compute_conversion_by_attribute(sessions.distinct())
