"""Canonical labels for blank nodes, derived only from the statements they appear in.

A *structure* is a connected component of blank nodes together with all statements that mention them. Two structures get
the same labels only if they are isomorphic, so storing both deduplicates them without losing information.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    nvl2,
    posexplode,
    size,
    when,
)

from quadmill.functions.terms import BLANK_PREFIX, digest, hash_strings, is_blank
from quadmill.operators.statements import distinct_statements
from quadmill.operators.traversal import connected_components
from quadmill.plans.joins import SkewedTable, salted_join, union_all
from quadmill.plans.ranking import number_rows
from quadmill.plans.staging import stage, stage_measured
from quadmill.schemas import STATEMENT_COLUMNS

_BLANK_NODE_COLUMNS = ("s", "o_value", "g")


def canonicalise(statements: DataFrame) -> DataFrame:
    """Relabel and deduplicate the statements that contain a blank node. ``copies`` counts those merged into each row."""
    statements = stage(distinct_statements(statements.where(size(_blank_nodes()) > 0)))
    link_statements = statements.where(size(_blank_nodes()) > 1)
    edges = link_statements.select(
        _blank_nodes()[0].alias("source"), explode(_blank_nodes()).alias("target")
    )
    nodes = (
        _neighbourhood_fingerprints(statements)
        .join(connected_components(edges.where("source != target")), "node", "left")
        .selectExpr(
            "node", "coalesce(component, node) AS component", "surroundings AS colour"
        )
    )
    colours = _refine_colours(
        _mark_trees(_individualise_twins(stage(nodes), statements), link_statements),
        link_statements,
    )

    node_fingerprints = stage(
        colours.join(
            _neighbourhood_fingerprints(link_statements, colours), "node", "left"
        )
    )
    structures = node_fingerprints.groupBy("component").agg(
        _fingerprint("colour", "surroundings").alias("structure")
    )
    label = concat(lit(f"{BLANK_PREFIX}c"), lower(F.hex(digest("structure", "colour"))))
    labels = stage(
        salted_join(node_fingerprints, structures, ["component"]).select(
            "node", label.alias("colour")
        )
    )
    return (
        _apply_colours(statements, labels)
        .groupBy(*STATEMENT_COLUMNS)
        .agg(count("*").alias("copies"))
    )


def _blank_node_or_null(slot: str) -> Column:
    """Return the value of the ``slot`` column if it is a blank node, otherwise null."""
    return when(
        col("o_kind") == "bnode" if slot == "o_value" else is_blank(col(slot)),
        col(slot),
    )


def _blank_nodes() -> Column:
    return array_compact(array(*map(_blank_node_or_null, _BLANK_NODE_COLUMNS)))


def _fingerprint(*columns: str) -> Column:
    """Return an aggregate hash of a multiset of rows. Summing row hashes avoids sorting or collecting the rows."""
    sums = (
        F.sum(hash_strings(*columns, seed=seed).cast("decimal(28, 0)"))
        for seed in (1, 2)
    )
    return concat_ws(" ", *sums)


def _apply_colours(statements: DataFrame, colours: DataFrame | None) -> DataFrame:
    """Replace each blank node with its colour, keeping the original labels in the ``nodes`` column."""
    statements = statements.withColumn(
        "nodes", array(*map(_blank_node_or_null, _BLANK_NODE_COLUMNS))
    )
    for position, slot in enumerate(_BLANK_NODE_COLUMNS):
        keyed = statements.withColumn("node", col("nodes")[position])
        if colours is None:
            keyed = keyed.withColumn("colour", lit(BLANK_PREFIX))
        else:
            keyed = SkewedTable(keyed, ["node"]).join(
                colours.select("node", "colour"), "left", staged=True
            )
        statements = keyed.withColumn(slot, nvl2("node", "colour", slot)).drop(
            "node", "colour"
        )
    return statements


def _neighbourhood_fingerprints(
    statements: DataFrame, colours: DataFrame | None = None
) -> DataFrame:
    """Compute a fingerprint per blank node from the coloured statements that mention it and its position in each."""
    mentions = _apply_colours(statements, colours).select(
        *STATEMENT_COLUMNS, posexplode("nodes").alias("slot", "node")
    )
    mentions = mentions.where("node IS NOT NULL").withColumn(
        "slot", col("slot").cast("string")
    )
    return mentions.groupBy("node").agg(
        _fingerprint("slot", *STATEMENT_COLUMNS).alias("surroundings")
    )


def _numbered(nodes: DataFrame, *partition_columns: str) -> DataFrame:
    """Assign each ``node`` a row ``number`` that is unique within its group of ``partition_columns``."""
    return number_rows(
        stage(
            nodes.select(*partition_columns, "node").orderBy(*partition_columns, "node")
        ),
        "number",
        partition_columns,
    ).drop(*partition_columns)


def _individualise_twins(nodes: DataFrame, statements: DataFrame) -> DataFrame:
    """Assign distinct colours to twin nodes: nodes in one structure whose statements differ only in the node itself.

    Twins are interchangeable, so any numbering yields the same structure, regardless of how many there are.
    """
    node = col("node")
    masked = [
        when(~_blank_node_or_null(slot).eqNullSafe(node), col(slot)).alias(slot)
        for slot in _BLANK_NODE_COLUMNS
    ]
    mentions = statements.withColumn("node", explode(array_distinct(_blank_nodes())))
    twin_keys = (
        mentions.withColumns(dict(zip(_BLANK_NODE_COLUMNS, masked)))
        .groupBy("node")
        .agg(_fingerprint(*STATEMENT_COLUMNS).alias("kin"))
    )
    numbered = nodes.join(
        _numbered(nodes.join(twin_keys, "node"), "component", "kin"), "node"
    )
    return numbered.select(
        "node", "component", concat_ws(" ", "colour", "number").alias("colour")
    )


def _mark_trees(nodes: DataFrame, link_statements: DataFrame) -> DataFrame:
    """Add ``in_tree``, which is true if the node's structure is acyclic (it has one fewer edge than nodes)."""
    edges = link_statements.withColumn("node", explode(_blank_nodes())).withColumn(
        "other", explode(_blank_nodes())
    )
    edge_counts = edges.where("node < other").distinct().groupBy("node").count()
    nodes = stage(nodes.join(edge_counts, "node", "left").fillna(0, ["count"]))
    tree_flags = nodes.groupBy("component").agg(
        (F.sum("count") == count("*") - 1).alias("in_tree")
    )
    return salted_join(nodes.drop("count"), tree_flags, ["component"])


def _refine_colours(nodes: DataFrame, link_statements: DataFrame) -> DataFrame:
    """Iteratively refine node colours using neighbour colours until they are unique within each structure.

    When an iteration adds no new colour, the remaining ties are symmetries and the smallest tied group is split. In a
    tree, its nodes are roots of isomorphic subtrees and are all numbered at once; otherwise one node is individualised.
    Each structure converges independently, so its colours do not depend on the rest of the data.
    """
    nodes = nodes.withColumn("colours_before", lit(0))
    resolved_dfs = []
    while True:
        nodes = stage(nodes)
        ties = (
            nodes.groupBy("component", "colour")
            .agg(count("*").alias("members"))
            .groupBy("component")
            .agg(
                count("*").alias("colours"),
                expr("min(IF(members > 1, (members, colour), NULL)).colour AS tied"),
            )
        )
        needs_tie_break = expr("colours = colours_before AND colour = tied")
        nodes_with_ties, metrics = stage_measured(
            salted_join(nodes, ties, ["component"]),
            open=count("tied"),
            stuck=count_if(needs_tie_break),
        )
        resolved_dfs.append(
            nodes_with_ties.where("tied IS NULL").select("node", "component", "colour")
        )
        if not metrics["open"]:
            return union_all(resolved_dfs)
        unresolved = nodes_with_ties.where("tied IS NOT NULL")
        refined = unresolved.join(
            _neighbourhood_fingerprints(link_statements, unresolved), "node"
        )
        tie_breaker = lit(None).cast("string")
        if metrics["stuck"]:
            refined = refined.join(
                _numbered(nodes_with_ties.where(needs_tie_break), "component"),
                "node",
                "left",
            )
            tie_breaker = expr("IF(in_tree OR number = 1, string(number), NULL)")
        nodes = refined.select(
            "node",
            "component",
            "in_tree",
            F.hex(digest("colour", "surroundings", tie_breaker)).alias("colour"),
            col("colours").alias("colours_before"),
        )
