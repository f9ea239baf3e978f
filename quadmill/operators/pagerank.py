"""PageRank with a guaranteed per-node error bound."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from quadmill.plans.joins import SkewedTable, union_all
from quadmill.plans.staging import stage, stage_measured

# The pruning threshold decays by this factor at each step, so the total pruning error is bounded.
_ERROR_BUDGET_DECAY = 0.97


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within the relative ``tolerance``. Scores sum to 1.

    Every node starts with rank 1, and each step propagates the damped rank deltas along the links. A score is a node's
    accumulated rank divided by the total; dangling nodes need no correction term, as they only scale that total.
    """
    nodes, edges = _numbered(stage(links.where("source != target")), damping)
    rank_deltas = union_all(
        _iterate_rank_deltas(nodes.selectExpr("id", "1D AS amount"), edges, tolerance)
    )
    ranks, metrics = stage_measured(
        rank_deltas.groupBy("id").agg(F.sum("amount").alias("amount")),
        total=F.sum("amount"),
    )
    return nodes.join(ranks, "id").select(
        "node", (col("amount") / lit(metrics["total"])).alias("score")
    )


def _numbered(links: DataFrame, damping: float) -> tuple[DataFrame, SkewedTable]:
    """Encode IRIs as integer IDs, since edges are read at every step, and add each edge's damped weight (``share``).

    Every node also gets a self-loop with a null ``share``, which carries its running totals to the next step.
    """
    nodes = stage(
        links.selectExpr("stack(2, source, 1, target, 0) AS (node, degree)")
        .groupBy("node")
        .agg(F.sum("degree").alias("degree"))
        .withColumn("id", monotonically_increasing_id())
    )
    sources = nodes.select(
        col("node").alias("source"),
        "id",
        try_divide(lit(damping), "degree").alias("share"),
    )
    weighted_links = SkewedTable(links, ["source"]).join(sources, staged=True)
    encoded_links = SkewedTable(weighted_links, ["target"]).join(
        nodes.selectExpr("node AS target", "id AS next"), staged=True
    )
    edges = union_all(
        [
            encoded_links.select("id", "next", "share"),
            nodes.selectExpr("id", "id AS next"),
        ]
    )
    return nodes, SkewedTable(stage(edges), ["id"])


def _iterate_rank_deltas(
    initial_ranks: DataFrame, edges: SkewedTable, tolerance: float
) -> Iterator[DataFrame]:
    """Yield the rank (``amount``) each node receives per pass. Two error bounds each use just under half the tolerance.

    Pruning: if at most ``e`` per node is never propagated, no total is too low by more than the fraction ``e``. Small
    deltas are therefore dropped, and after a few steps only the neighbourhoods of cycles remain active.
    Convergence: if no node's delta at step ``k`` exceeds the fraction ``e / k`` of what it has propagated so far, all
    later steps add at most about the fraction ``e``, so the iteration stops there.
    """
    error_budget = 0.49 * tolerance
    yield initial_ranks
    active_nodes, step = initial_ranks.withColumn("forwarded", lit(0.0)), 0

    def exceeds_threshold() -> Column:
        return (
            col("amount")
            > error_budget * (1 - _ERROR_BUDGET_DECAY) * _ERROR_BUDGET_DECAY**step
        )

    while True:
        state = active_nodes.withColumn("arrived", lit(0.0))
        for _ in range(edges.steps_per_pass(active_nodes)):
            state = _propagate_rank(
                state.withColumn(
                    "amount", when(exceeds_threshold(), col("amount")).otherwise(0.0)
                ),
                edges,
            )
            step += 1
        is_unconverged = exceeds_threshold() & (
            col("amount") > col("forwarded") * (error_budget / step)
        )
        state, metrics = stage_measured(state, mattering=count_if(is_unconverged))
        yield state.selectExpr("id", "arrived AS amount")
        if not metrics["mattering"]:
            return
        active_nodes = state.where(exceeds_threshold())


def _propagate_rank(state: DataFrame, edges: SkewedTable) -> DataFrame:
    """Propagate ``amount`` one step, accumulating it in the source's ``forwarded`` and the target's ``arrived``."""
    return (
        edges.join(state, staged=True)
        .where("share IS NULL OR amount > 0")
        .groupBy(col("next").alias("id"))
        .agg(
            expr("sum(IF(share IS NULL, 0, amount * share))").alias("amount"),
            expr("sum(IF(share IS NULL, forwarded + amount, 0))").alias("forwarded"),
            expr("sum(IF(share IS NULL, arrived, amount * share))").alias("arrived"),
        )
    )
