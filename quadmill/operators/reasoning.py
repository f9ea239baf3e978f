"""Inference over links between resources: descriptions, identity clusters, types and ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quadmill.operators.statements import distinct_statements, links
from quadmill.operators.traversal import connected_components, propagate_labels
from quadmill.plans.joins import null_safe_join, prefilter, salted_join, union_all
from quadmill.plans.staging import stage
from quadmill.schemas import STATEMENT_COLUMNS


def describe_roots(statements: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the statements about each ``root`` and its reachable blank nodes, with each subject's ``depth``."""
    reachable = propagate_labels(
        links(statements, kinds=["bnode"]), roots.selectExpr("root AS origin")
    )
    subjects = reachable.selectExpr("origin AS root", "node AS s", "depth")
    subject_statements = distinct_statements(prefilter(statements, subjects, ["s"]))
    return salted_join(subject_statements, subjects, ["s"]).select(
        "root", *STATEMENT_COLUMNS, "depth"
    )


def build_identity_clusters(statements: DataFrame, same_as: str) -> DataFrame:
    """Map each ``uri`` with a ``same_as`` link to its cluster's minimum URI (``canonical``) and size (``members``)."""
    components = stage(connected_components(links(statements, [same_as])))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("canonical"), count("*").alias("members")
    )
    return salted_join(components, clusters, ["component"]).selectExpr(
        "node AS uri", "canonical", "members"
    )


def infer_types(statements: DataFrame, type_of: str, subclass_of: str) -> DataFrame:
    """Return each ``uri`` with its asserted classes at ``depth`` 0 and all their superclasses.

    The transitive closure is computed once per class in use, and resources are joined to it only at the end.
    """
    asserted_types = stage(links(statements, [type_of], ["iri"]).toDF("uri", "origin"))
    ancestors = propagate_labels(
        links(statements, [subclass_of], ["iri"]), asserted_types
    )
    return (
        salted_join(asserted_types, ancestors, ["origin"])
        .groupBy("uri", col("node").alias("class_uri"))
        .agg(F.min("depth").alias("depth"))
    )


def find_missing_type_statements(inferred_types: DataFrame, type_of: str) -> DataFrame:
    """Convert the `infer_types` rows that are not already asserted into statements in the default graph."""
    null_col = lit(None).cast("string")
    missing_types = inferred_types.where("depth > 0")
    return missing_types.select(
        "uri", lit(type_of), lit("iri"), "class_uri", null_col, null_col, null_col
    ).toDF(*STATEMENT_COLUMNS)


def find_ultimate_parents(statements: DataFrame, parent_predicate: str) -> DataFrame:
    """Return each owned ``uri`` with every ultimate parent (``root``) and its ``depth``.

    Both are null if the resource's parent links lead only into cycles.
    """
    ownership = stage(
        links(statements, [parent_predicate], ["iri"])
        .where("source != target")
        .toDF("uri", "owner")
    )
    children = ownership.select("uri").distinct()
    roots = null_safe_join(
        ownership.selectExpr("owner AS uri").distinct(), children, ["uri"], "anti"
    )
    reachable = propagate_labels(
        ownership.selectExpr("owner AS source", "uri AS target"), roots.toDF("origin")
    )
    descendants = reachable.where("depth > 0").selectExpr(
        "node AS uri", "origin AS root", "depth"
    )
    return union_all(
        [
            descendants,
            null_safe_join(
                children, descendants.select("uri").distinct(), ["uri"], "anti"
            ),
        ]
    )
