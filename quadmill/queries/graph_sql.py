"""DuckDB reference queries for `quadmill.queries.graph`, each implemented as a simple breadth-first search."""

from quadmill.queries.common import RESOURCE_NS
from quadmill.queries.common_sql import STATEMENT_COLUMNS, DISTINCT_STATEMENTS, V


def _with_reachability_cte(
    edge_filter: str, origins_query: str, both_ways: bool = False
) -> str:
    """Build a WITH clause defining ``reached``: every ``node`` reachable from each ``origin``, with its ``depth``."""
    reverse_edges = "UNION SELECT target, source FROM links" if both_ways else ""
    return f"""
        WITH RECURSIVE links AS (SELECT DISTINCT s AS source, o_value AS target FROM quads WHERE {edge_filter}),
        edges AS MATERIALIZED (FROM links {reverse_edges}),
        reached(origin, node, depth) USING KEY (origin, node) AS (
            SELECT DISTINCT origin, origin, 0 FROM ({origins_query}) AS origins(origin)
            UNION ALL
            SELECT DISTINCT r.origin, target, r.depth + 1 FROM reached r JOIN edges ON source = r.node
            ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.node = target)"""


DESCRIBE_RESOURCES = f"""
    {_with_reachability_cte("o_kind = 'bnode'", "SELECT uri FROM doc_lookups WHERE uri IS NOT NULL")}
    SELECT origin AS root, {STATEMENT_COLUMNS}, depth FROM reached JOIN {DISTINCT_STATEMENTS} ON s = node"""

_SAME_AS_FILTER = f"p = '{V}sameAs' AND o_kind IN ('iri', 'bnode')"

SAME_AS_CLUSTERS = f"""
    {_with_reachability_cte(_SAME_AS_FILTER, "SELECT source FROM edges", both_ways=True)}
    SELECT origin AS uri, min(node) AS canonical, count(*) AS members FROM reached GROUP BY origin"""

_TYPE_STATEMENTS = f"(FROM quads WHERE p = '{V}type' AND o_kind = 'iri')"
_SUBCLASS_FILTER = f"p = '{V}subClassOf' AND o_kind = 'iri'"

INFER_TYPES = f"""
    {_with_reachability_cte(_SUBCLASS_FILTER, f"SELECT o_value FROM {_TYPE_STATEMENTS}")}
    SELECT s AS uri, node AS class_uri, min(depth) AS depth
    FROM {_TYPE_STATEMENTS} JOIN reached ON origin = o_value GROUP BY ALL"""

_PARENT_FILTER = f"p = '{V}parent' AND o_kind = 'iri' AND s <> o_value"

ULTIMATE_PARENTS = f"""
    {_with_reachability_cte(_PARENT_FILTER, "SELECT source FROM edges")}
    SELECT source AS uri, node AS root, depth FROM (SELECT DISTINCT source FROM edges)
    LEFT JOIN (FROM reached WHERE node NOT IN (SELECT source FROM edges)) ON origin = source"""

_RELATIONSHIP_FILTER = (
    f"p IN ('{V}parent', '{V}director', '{V}knows') AND o_kind = 'iri'"
)
_START_NODE = f"SELECT '{RESOURCE_NS}org/state'"

HOP_DISTANCES = f"{_with_reachability_cte(_RELATIONSHIP_FILTER, _START_NODE, both_ways=True)} SELECT node AS uri, depth AS hops FROM reached"
