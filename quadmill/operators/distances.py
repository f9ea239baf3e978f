"""Single-source shortest-path distances between resources, treating links as undirected edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from quadmill.operators.traversal import symmetrize_with_self_loops
from quadmill.plans.joins import SkewedTable, null_safe_join, salted_join, union_all
from quadmill.plans.staging import (
    IterationState,
    create_local_df,
    stage,
    stage_with_count,
    stage_measured,
)

# Real graphs rarely exceed this depth except along long chains, which are then contracted instead of traversed.
MAX_BFS_LEVELS = 32


def hop_distances(
    links: DataFrame, start: str, plain_levels: int = MAX_BFS_LEVELS
) -> DataFrame:
    """Return every ``node`` reachable from ``start``, with its shortest-path distance as ``hops``.

    Uses breadth-first search. In an undirected graph, edges only connect nodes in the same or adjacent levels, so new
    nodes are checked against the last two levels instead of the full visited set.
    """
    edges = SkewedTable(stage(symmetrize_with_self_loops(links)), ["source"])
    recent_nodes = create_local_df(
        links.sparkSession, [(start, 0)], "node string, hops int"
    )
    visited, level = [recent_nodes], 0
    while level < plain_levels:
        first_new_level = level + 1
        for _ in range(edges.steps_per_pass(recent_nodes)):
            recent_nodes = _expand_frontier(recent_nodes, edges, level)
            level += 1
        reached, metrics = stage_measured(recent_nodes, deepest=F.max("hops"))
        visited.append(reached.where(col("hops") >= first_new_level))
        if metrics["deepest"] != level:
            return union_all(visited)
        recent_nodes = reached.where(col("hops") >= level - 1)
    interior_nodes = stage(union_all(visited).where(col("hops") < level))
    remaining_edges = _remove_nodes(edges.rows, interior_nodes).withColumn(
        "length", lit(1)
    )
    return interior_nodes.unionByName(
        _distances_by_contraction(
            remaining_edges, recent_nodes.where(col("hops") == level)
        )
    )


def _expand_frontier(
    recent_nodes: DataFrame, edges: SkewedTable, level: int
) -> DataFrame:
    return (
        edges.join(recent_nodes.withColumnRenamed("node", "source"), staged=True)
        .where(f"source = target OR hops = {level}")
        .groupBy(col("target").alias("node"))
        .agg(expr("min(hops + int(source != target))").alias("hops"))
    )


def _remove_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = SkewedTable(edges, [endpoint]).join(
            nodes.selectExpr(f"node AS {endpoint}"), "anti", staged=True
        )
    return edges


def _relax_edges(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Run one round of relaxation over the weighted edges and return the updated distances."""
    outgoing = SkewedTable(edges, ["source"]).join(
        distances.withColumnRenamed("node", "source"), staged=True
    )
    candidates = distances.unionByName(
        outgoing.selectExpr("target AS node", "hops + length AS hops")
    )
    return candidates.groupBy("node").agg(F.min("hops").alias("hops"))


def _distances_by_contraction(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Extend the known ``distances`` to all reachable nodes, in a number of passes logarithmic in the chain length.

    Nodes of degree one or two are contracted into shortcut edges, about a third of each chain per pass. The remaining
    core graph is solved by edge relaxation, and the contracted nodes are then restored in reverse order.
    """
    edge_state = IterationState()
    distance_state = IterationState()
    contractions = []
    while True:
        deduplicated_edges = (
            edges.where("source != target")
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"))
        )
        edges, _ = edge_state.advance(deduplicated_edges)
        contracted, contracted_count = stage_with_count(
            _find_contractible_nodes(edges, distances)
        )
        if not contracted_count:
            break
        contractions.append(contracted)
        endpoints_sql = (
            "stack(2, a.target, b.target, b.target, a.target) AS (source, target)"
        )
        edges = _remove_nodes(edges, contracted).unionByName(
            contracted.selectExpr(endpoints_sql, "a.length + b.length AS length")
        )

    previous_metrics = None
    while True:
        distances, metrics = distance_state.advance(
            _relax_edges(distances, edges), total=F.sum("hops")
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
    for contracted in reversed(contractions):
        incoming_edges = contracted.selectExpr("inline(array(a, b))", "node").toDF(
            "source", "length", "target"
        )
        distances, _ = distance_state.advance(_relax_edges(distances, incoming_edges))
    return distances


def _find_contractible_nodes(edges: DataFrame, excluded_nodes: DataFrame) -> DataFrame:
    """Return an independent set of nodes whose only edges are ``a`` and ``b``, each hashing lower than adjacent candidates."""
    edge = struct("target", "length")
    by_node = edges.groupBy(col("source").alias("node"))
    degrees = by_node.agg(
        count("*").alias("degree"), F.min(edge).alias("a"), F.max(edge).alias("b")
    )
    candidates = stage(
        null_safe_join(
            degrees.where("degree <= 2").drop("degree"),
            excluded_nodes,
            ["node"],
            "anti",
        )
    )
    lower_priority_nodes = (
        candidates.selectExpr(
            "node AS rival", "explode(array(a.target, b.target)) AS node"
        )
        .where("(xxhash64(rival), rival) < (xxhash64(node), node)")
        .select("node")
    )
    return salted_join(candidates, lower_priority_nodes.distinct(), ["node"], "anti")
