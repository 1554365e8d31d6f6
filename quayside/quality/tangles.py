"""Cluster feedback ids that are linked by resubmitted forms and reused ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.datasets import FEEDBACK
from quayside.operators.frames import aggregate
from quayside.operators.graphs import connected_components
from quayside.operators.joins import join_dimension
from quayside.runtime import materialize
from quayside.sources.feeds import read_typed


def cluster_feedback_ids(feedback: DataFrame) -> DataFrame:
    """Assign each feedback id to a cluster: its connected component over shared order ids.

    The cluster id is its smallest feedback id. An order's feedback ids are linked only to their
    minimum, never pairwise, and that id represents the order when counting a cluster's orders.
    """
    pair_columns = ["feedback_id", "order_id"]
    pairs = feedback.select(*pair_columns).filter("feedback_id IS NOT NULL").distinct()
    anchors = aggregate(pairs, ["order_id"], "min(feedback_id) AS anchor")
    edges = materialize(
        join_dimension(
            pairs, anchors, ["order_id"], "left", fact_key=pair_columns
        ).select("feedback_id", "anchor"),
        "form-links",
    )
    components = connected_components(edges.toDF("a", "b")).toDF(
        "feedback_id", "component"
    )
    clustered_ids = (
        aggregate(edges, ["feedback_id"], "count_if(anchor = feedback_id) AS orders")
        .join(components, "feedback_id", "left")
        .selectExpr(
            "feedback_id", "coalesce(component, feedback_id) AS cluster_id", "orders"
        )
    )
    cluster_sizes = aggregate(
        clustered_ids,
        ["cluster_id"],
        "count(*) AS cluster_size",
        "sum(orders) AS cluster_orders",
    )
    return join_dimension(
        clustered_ids, cluster_sizes, ["cluster_id"], fact_key=FEEDBACK.key
    ).select("feedback_id", "cluster_id", "cluster_size", "cluster_orders")


def feedback_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all received feedback ids so that related duplicates can be reviewed together."""
    return cluster_feedback_ids(read_typed(spark, data_dir, FEEDBACK))
