"""Enrich search hits with statements about the matched resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from quadmill.operators.statements import links, literals
from quadmill.plans.joins import skewed_left_join, salted_join


def count_facets(hits: DataFrame, statements: DataFrame, predicate: str) -> DataFrame:
    """Count distinct ``subjects`` per request and ``facet`` (an IRI object of ``predicate``, or null if none)."""
    facets = links(statements, [predicate], ["iri"]).toDF("uri", "facet")
    faceted_hits = skewed_left_join(
        hits.select("request_id", "uri").distinct(), facets, ["uri"]
    )
    return faceted_hits.groupBy("request_id", "facet").agg(count("*").alias("subjects"))


def follow_links(
    hits: DataFrame, statements: DataFrame, predicate: str, label_property: str
) -> DataFrame:
    """Return one row per request, matched resource, ``target`` of ``predicate`` and ``label`` (null if unlabelled)."""
    edges = links(statements, [predicate], ["iri"]).toDF("uri", "target")
    hit_targets = salted_join(
        edges, hits.select("request_id", "uri").distinct(), ["uri"]
    )
    labels = (
        literals(statements, [label_property])
        .selectExpr("s AS target", "o_value AS label")
        .distinct()
    )
    return skewed_left_join(hit_targets, labels, ["target"]).select(
        "request_id", "uri", "target", "label"
    )
