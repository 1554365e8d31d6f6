"""Iterative graph algorithms implemented with joins and aggregations.

Each pass is materialized to shared storage to truncate lineage, so losing an executor requires
recomputing only one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import (
    join_dimension,
    join_dimensions,
    prepare_iterative_join,
)
from quayside.runtime import materialize

_ITERATIONS_PER_PASS = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank over distinct, non-null ``source``, ``target`` edges with a ``weight``.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``rank``, with ranks summing to 1. Dangling
    nodes distribute their rank uniformly to all nodes. Iteration stops when the total remaining
    error, estimated from the convergence rate, is below ``tolerance``.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, target, weight, 0 * weight, source, 0 * weight, weight) AS (node, into, out_of)"
    )
    nodes = aggregate(
        endpoints, ["node"], "sum(into) AS weight_in", "sum(out_of) AS weight_out"
    )
    nodes = materialize(nodes, "nodes")
    node_count = nodes.count()
    if not node_count:
        return nodes.selectExpr("*", "0D AS rank")

    transitions = materialize(
        _build_transition_matrix(edges, nodes, node_count), "links"
    )
    join_transitions = prepare_iterative_join(
        transitions, ["source"], fact_key=["source", "target"]
    )
    ranks = aggregate(transitions, ["target"], "sum(even_share) AS rank")
    rank_expr = (
        f"sum({1 - damping!r}D * even_share + {damping!r}D * share * rank) AS rank"
    )
    previous_delta = 0.0
    while True:
        start_ranks = ranks.toDF("target", "start_rank")
        for _ in range(_ITERATIONS_PER_PASS):
            ranks = aggregate(
                join_transitions(ranks.toDF("source", "rank")), ["target"], rank_expr
            )
        ranks = materialize(ranks.join(start_ranks, "target"), "ranks")
        delta = ranks.selectExpr("sum(abs(rank - start_rank))").first()[0]
        ranks = ranks.drop("start_rank")
        # Estimate the remaining error by treating future deltas as a geometric series.
        if delta < tolerance or delta * delta < tolerance * (previous_delta - delta):
            return nodes.join(ranks.select("target.node", "rank"), "node")
        previous_delta = delta


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Return edges with transition (``share``) and teleport (``even_share``) probabilities.

    A virtual node with a null ID holds the total rank of all dangling nodes and links to every
    node (Ipsen and Selee, "PageRank Computation, with Special Attention to Dangling Nodes", 2007).
    Each iteration is then a join and a sum, with no blocking global aggregate.
    """
    endpoint_dimensions = {
        "source": nodes.selectExpr("node AS source", "weight_out AS source_weight"),
        "target": nodes.selectExpr("node AS target", "weight_out = 0 AS is_dead_end"),
    }
    uniform_prob = f"{1 / node_count!r}D"
    transitions = union_all(
        [
            join_dimensions(
                edges, endpoint_dimensions, fact_key=["source", "target"]
            ).selectExpr(
                "source", "target", "is_dead_end", "weight / source_weight AS share"
            ),
            endpoint_dimensions["target"].selectExpr(
                "*", f"{uniform_prob} AS share", f"{uniform_prob} AS even_share"
            ),
            # A zero-weight self-loop retains the virtual node when there are no dangling nodes.
            edges.sparkSession.sql("SELECT 0D AS share"),
        ]
    )
    return transitions.selectExpr(
        "*", "explode(IF(is_dead_end, array(target, NULL), array(target))) AS node"
    ).selectExpr(
        "struct(source AS node) AS source",
        "struct(node) AS target",
        "share",
        "coalesce(even_share, 0) AS even_share",
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``, given undirected edges ``a``, ``b``.

    The smallest node itself is omitted. Uses the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and a path converges in about log(length) passes.
    """
    edge_key = ["high", "low"]
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct().selectExpr("*", "true AS moved"), "links")
    while not edges.filter("moved").isEmpty():
        # Large star: link each node to the smallest neighbour of its smaller neighbour.
        next_hops = aggregate(edges, ["high"], "min(low) AS onward").withColumnRenamed(
            "high", "low"
        )
        edges = join_dimension(
            edges, next_hops, ["low"], "left", fact_key=edge_key
        ).selectExpr(
            "high",
            "coalesce(onward, low) AS low",
            "onward IS NOT NULL AS moved",
            "low AS was",
        )
        # Small star: link a node and all its smaller neighbours to the smallest of them.
        min_neighbours = aggregate(edges, ["high"], "min(low) AS smallest")
        edges = join_dimension(
            edges, min_neighbours, ["high"], fact_key=["high", "was"]
        ).selectExpr(
            "IF(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low != smallest AS moved",
        )
        edges = materialize(
            aggregate(edges, edge_key, "bool_or(moved) AS moved"), "links"
        )
    return edges.selectExpr("high AS node", "low AS component")
