"""Undirected graph algorithms built on joins and aggregations. Adjacency lists are never collected into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``, keeping its other columns."""
    directions = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    ]
    return edges.select(
        F.inline(F.array(*directions)),
        *[name for name in edges.columns if name not in (src, dst)],
    )


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and long chains shrink geometrically.
    """
    oriented_edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    oriented_edges = materialize(
        oriented_edges.filter("high > low").distinct(), "links"
    )
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)), "links")
    return oriented_edges.toDF("node", "component").union(
        oriented_edges.select("low", "low").distinct()
    )


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbour(edges).toDF("low", "lowest"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbour(edges), "high")
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = symmetrize_edges(edges, "high", "low").groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return degrees.filter("degree > 1 AND lowest < node").isEmpty()


def page_rank(
    edges: DataFrame, src: str, dst: str, weight: str, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores: ``node``, ``links``, ``strength`` and ``score``.

    Scores sum to 1. ``edges`` must list each undirected edge once.
    """
    arcs = symmetrize_edges(
        materialize(edges.select(src, dst, weight), "edges"), src, dst
    )
    nodes = arcs.groupBy("node").agg(
        F.count("*").alias("links"), F.sum(weight).alias("strength")
    )
    nodes = materialize(nodes, "nodes")
    transitions = lookup_join(arcs, nodes, "node").select(
        "node", "neighbour", (F.col(weight) / F.col("strength")).alias("share")
    )
    transitions = materialize(transitions, "shares")

    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("node", F.lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
        incoming = lookup_join(transitions, scores, "node").groupBy(
            F.col("neighbour").alias("node")
        )
        scores = incoming.agg(
            (
                (1 - damping) * uniform_score
                + damping * F.sum(F.col("score") * F.col("share"))
            ).alias("score")
        )
    return nodes.join(scores, "node")
