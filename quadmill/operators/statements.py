"""Filters, projections and set operations on tables of statements."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from quadmill.functions.terms import (
    format_iri,
    format_object,
    format_resource,
    is_blank,
)
from quadmill.plans.joins import union_all
from quadmill.plans.partitioning import partition_by_range, distinct_in_order
from quadmill.schemas import OBJECT_COLUMNS, STATEMENT_COLUMNS, TRIPLE_COLUMNS


def distinct_statements(statements: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Deduplicate statements. If a sort on all columns follows, pass its ``order`` so both steps share one sort."""
    if order:
        return distinct_in_order(statements, order).select(*STATEMENT_COLUMNS)
    return statements.select(*STATEMENT_COLUMNS).distinct()


def distinct_triples(statements: DataFrame) -> DataFrame:
    """Return the distinct triples, ignoring the graph column."""
    return statements.select(*TRIPLE_COLUMNS).distinct()


def literals(statements: DataFrame, properties: Iterable[str] = ()) -> DataFrame:
    """Return statements with a literal object, restricted to the predicates in ``properties`` if any are given."""
    filtered = statements.where("o_kind = 'literal'")
    property_list = list(properties)
    return filtered.where(col("p").isin(property_list)) if property_list else filtered


def in_named_graphs(statements: DataFrame) -> DataFrame:
    return statements.where("g IS NOT NULL")


def outside_graphs(statements: DataFrame, graphs: Iterable[str]) -> DataFrame:
    """Filter out statements in the given named graphs. Statements in the default graph are always kept."""
    return statements.where(col("g").isNull() | ~col("g").isin(list(graphs)))


def links(
    statements: DataFrame,
    predicates: Iterable[str] = (),
    kinds: Iterable[str] = ("iri", "bnode"),
) -> DataFrame:
    """Return distinct (``source``, ``target``) edges between resources, restricted to ``predicates`` if non-empty."""
    filtered = statements.where(col("o_kind").isin(*kinds))
    if predicate_list := list(predicates):
        filtered = filtered.where(col("p").isin(predicate_list))
    return filtered.selectExpr("s AS source", "o_value AS target").distinct()


def extract_literal_entries(
    statements: DataFrame, properties: Iterable[str] = ()
) -> DataFrame:
    """Project `literals` onto the search index schema: ``uri``, ``context``, ``property`` and ``literal``."""
    literal_statements = literals(statements, properties)
    return literal_statements.selectExpr(
        "s AS uri", "g AS context", "p AS property", "o_value AS literal"
    )


def drop_blank_nodes(statements: DataFrame) -> DataFrame:
    has_blank_graph = coalesce(is_blank(col("g")), lit(False))
    return statements.where(
        ~is_blank(col("s")) & (col("o_kind") != "bnode") & ~has_blank_graph
    )


def format_statements(statements: DataFrame) -> DataFrame:
    """Format each ``subject``, ``predicate``, ``object`` and ``graph`` as N-Triples text.

    Statements with an unknown object kind are dropped.
    """
    return statements.where(col("o_kind").isin("iri", "bnode", "literal")).select(
        format_resource(col("s")).alias("subject"),
        format_iri(col("p")).alias("predicate"),
        format_object(*map(col, OBJECT_COLUMNS)).alias("object"),
        format_resource(col("g")).alias("graph"),
    )


def diff_statements(
    incoming: DataFrame,
    stored: DataFrame,
    staged: bool = False,
    count: int | None = None,
) -> DataFrame:
    """Return the distinct statements of both inputs, tagged with their ``side``: ``files``, ``store`` or ``both``.

    Inputs that are ``staged`` are cheap to sample, so they are range-partitioned, which co-locates rows by subject.
    ``count`` is then the approximate combined row count; if omitted, the rows are counted.
    """
    tagged = union_all(
        [
            incoming.selectExpr(*STATEMENT_COLUMNS, "1 AS sides"),
            stored.selectExpr(*STATEMENT_COLUMNS, "2 AS sides"),
        ]
    )
    if staged:
        tagged = partition_by_range(
            tagged, STATEMENT_COLUMNS, tagged.count() if count is None else count
        )
    return tagged.groupBy(*STATEMENT_COLUMNS).agg(
        expr("elt(bit_or(sides), 'files', 'store', 'both')").alias("side")
    )


def deduplicate_with_provenance(statements: DataFrame) -> DataFrame:
    """Return one row per distinct statement, with its occurrence count, load count, and first and last load."""
    counts_per_load = statements.groupBy(*STATEMENT_COLUMNS, "load_no").count()
    return counts_per_load.groupBy(*STATEMENT_COLUMNS).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("loads"),
        F.min("load_no").alias("first_load"),
        F.max("load_no").alias("last_load"),
    )
