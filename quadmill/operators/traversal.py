"""Iterative graph traversal. ``edges`` holds the distinct ``source`` and ``target`` pairs of a directed graph.

Every iteration is staged in the shared checkpoint directory, so losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when, xxhash64

from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import SkewedTable, salted_join
from quadmill.plans.staging import IterationState, stage

# A pointer that has followed a cycle for more steps than this cannot be part of a shortest path.
_MAX_STEPS = 1 << 30
# Number of hops within which a node selects its representative during graph contraction.
_CONTRACTION_HOPS = 4


def propagate_labels(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, including itself, with the shortest distance as ``depth``.

    Each node points to its predecessors and inherits their origin labels. Pointer jumping skips nodes with a single
    predecessor, so a chain of n edges takes log n iterations and the number of pointers never grows.
    """
    spark = edges.sparkSession
    labels = origins.selectExpr("origin AS node", "origin", "0 AS depth").distinct()
    pointers = edges.where("source != target").selectExpr(
        "target AS node", "source AS via", "1 AS steps"
    )
    label_state = IterationState()
    pointer_state = IterationState()
    previous_metrics = None
    while True:
        (labels, label_metrics), (pointers, pointer_metrics) = run_concurrently(
            spark,
            [
                partial(label_state.advance, labels, depths=F.sum("depth")),
                partial(pointer_state.advance, pointers),
            ],
        )
        if label_metrics == previous_metrics or not pointer_metrics["rows"]:
            return labels
        previous_metrics = label_metrics
        propagated = SkewedTable(pointers, ["via"]).join(
            labels.withColumnRenamed("node", "via"), staged=True
        )
        labels = (
            labels.unionByName(
                propagated.selectExpr("node", "origin", "depth + steps AS depth")
            )
            .groupBy("node", "origin")
            .agg(F.min("depth").alias("depth"))
        )
        pointers = _jump_pointers(pointers)


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Run one round of pointer jumping. Drop pointers to nodes that have none, since their labels are final."""
    next_hops = pointers.groupBy(col("node").alias("via")).agg(
        when(count("*") == 1, F.min(struct("via", "steps"))).alias("only")
    )
    return (
        salted_join(pointers, next_hops, ["via"])
        .selectExpr(
            "node",
            "coalesce(only.via, via) AS via",
            "steps + coalesce(only.steps, 0) AS steps",
        )
        .where(f"node != via AND steps < {_MAX_STEPS}")
    )


def symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges in both directions, plus self-loops so that each node keeps its own state through a join."""
    pairs = "source, target, target, source, source, source, target, target"
    return edges.selectExpr(f"stack(4, {pairs}) AS (source, target)").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` in the edge list with its ``component``, identified by an arbitrary member.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the nearby node with the lowest
    hash. Any graph, even a long chain, shrinks by a constant factor per iteration. Merges are then resolved in reverse.
    """
    state = IterationState()
    graph, _ = state.advance(symmetrize_with_self_loops(edges))
    contractions = []
    while True:
        by_target = SkewedTable(graph, ["target"])
        min_by_hash = min_by(
            "component", xxhash64("component", lit(len(contractions)))
        ).alias("component")
        messages = graph.withColumn("component", col("target"))
        for _ in range(_CONTRACTION_HOPS - 1):
            messages = by_target.join(
                messages.groupBy(col("source").alias("target")).agg(min_by_hash),
                staged=True,
            )
        leaders = stage(messages.groupBy(col("source").alias("node")).agg(min_by_hash))
        contractions.append(leaders)

        remapped = (
            by_target.join(leaders.toDF("target", "high"), staged=True)
            .select("source", "high")
            .distinct()
        )
        merged = (
            SkewedTable(remapped, ["source"])
            .join(leaders.toDF("source", "low"), staged=True)
            .where("low < high")
        )
        graph, metrics = state.advance(
            symmetrize_with_self_loops(
                merged.selectExpr("low AS source", "high AS target")
            )
        )
        if not metrics["rows"]:
            break
    components = contractions.pop()
    for leaders in reversed(contractions):
        resolved = salted_join(
            leaders, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components
