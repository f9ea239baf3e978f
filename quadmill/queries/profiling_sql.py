"""DuckDB reference SQL for `quadmill.queries.profiling`."""

from quadmill.queries.common import DATATYPE_NS
from quadmill.queries.common_sql import (
    OBJECT_COLUMNS,
    DISTINCT_STATEMENTS,
    TRIPLE_COLUMNS,
    DISTINCT_TRIPLES,
    V,
)

_LINKS = "(FROM quads WHERE o_kind IN ('iri', 'bnode'))"

GRAPH_PROFILE = f"""
    SELECT g, count(*) AS statements, count(DISTINCT s) AS subjects, count(DISTINCT p) AS predicates,
        count(DISTINCT ({OBJECT_COLUMNS})) AS objects, count(*) FILTER (o_kind = 'literal') AS literals,
        count(*) FILTER (graphs > 1) AS shared
    FROM (SELECT *, count(*) OVER (PARTITION BY {TRIPLE_COLUMNS}) AS graphs FROM {DISTINCT_STATEMENTS}) GROUP BY g"""

PREDICATE_PROFILE = f"""
    SELECT p, count(*) AS triples, count(DISTINCT s) AS subjects, count(DISTINCT ({OBJECT_COLUMNS})) AS objects,
        count(DISTINCT s) FILTER (of_subject > 1) AS multi_valued, max(of_subject) AS max_per_subject,
        first(o_value ORDER BY of_object DESC, o_value) AS top_value, max(of_object) AS top_count
    FROM (
        SELECT *, count(*) OVER (PARTITION BY p, s) AS of_subject, count(*) OVER (PARTITION BY p, {OBJECT_COLUMNS}) AS of_object
        FROM {DISTINCT_TRIPLES})
    GROUP BY p"""

CHARACTERISTIC_SETS = f"""
    SELECT predicate_set, count(*) AS subjects, sum(n)::BIGINT AS triples
    FROM (SELECT string_agg(DISTINCT p, ' ' ORDER BY p) AS predicate_set, count(*) AS n FROM {DISTINCT_TRIPLES} GROUP BY s)
    GROUP BY predicate_set"""

JOIN_CARDINALITIES = f"""
    SELECT a.p AS first_p, b.p AS second_p, count(*) AS paths, count(DISTINCT b.s) AS middles
    FROM {DISTINCT_TRIPLES} a JOIN {DISTINCT_TRIPLES} b ON a.o_value = b.s WHERE a.o_kind IN ('iri', 'bnode') GROUP BY ALL"""

DANGLING_LINKS = f"""
    SELECT o_value AS target, count(*) AS links, count(DISTINCT s) AS sources, min(p) AS first_predicate
    FROM {DISTINCT_STATEMENTS} WHERE o_kind IN ('iri', 'bnode') AND o_value NOT IN (SELECT s FROM quads) GROUP BY o_value"""

CHECK_TYPED_LITERALS = rf"""
    SELECT p, o_datatype, count(*) AS statements, count(*) FILTER (NOT fits) AS invalid,
        min(o_value) FILTER (NOT fits) AS first_invalid
    FROM (
        SELECT *, CASE o_datatype
            WHEN '{DATATYPE_NS}integer' THEN regexp_full_match(o_value, '[+-]?[0-9]+')
            WHEN '{DATATYPE_NS}decimal' THEN regexp_full_match(o_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            WHEN '{DATATYPE_NS}boolean' THEN o_value IN ('true', 'false', '1', '0')
            WHEN '{DATATYPE_NS}date' THEN regexp_full_match(o_value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND o_value >= '0001' AND try_cast(o_value AS DATE) IS NOT NULL END AS fits
        FROM {DISTINCT_STATEMENTS} WHERE o_kind = 'literal')
    WHERE fits IS NOT NULL GROUP BY p, o_datatype"""

ENTITY_TABLE = f"""
    SELECT s AS uri, min(literal) FILTER (p = '{V}regNo') AS reg_no, min(literal) FILTER (p = '{V}name') AS name,
        min(literal) FILTER (p = '{V}status') AS status,
        max(try_cast(literal AS BIGINT))
            FILTER (p = '{V}staff' AND regexp_full_match(literal, '[+-]?[0-9]{{1,18}}')) AS staff,
        min(o_value) FILTER (p = '{V}activity' AND o_kind = 'iri') AS activity,
        count(DISTINCT literal) FILTER (p = '{V}name') AS names
    FROM (SELECT *, IF(o_kind = 'literal', o_value, NULL) AS literal FROM quads) GROUP BY s HAVING reg_no IS NOT NULL"""

REVENUE_BY_TOWN = rf"""
    WITH revenues AS (
        SELECT s, max(try_cast(o_value AS DECIMAL(38, 2))) AS revenue FROM quads
        WHERE p = '{V}revenue' AND o_kind = 'literal'
            AND regexp_full_match(o_value, '[+-]?[0-9]{{1,15}}(\.[0-9]{{1,2}})?')
        GROUP BY s),
    placed AS (
        SELECT DISTINCT f.s, t.o_value AS town, try_cast(y.o_value AS INT) AS filing_year
        FROM {_LINKS} f JOIN {_LINKS} a ON a.s = f.o_value JOIN {_LINKS} t ON t.s = a.o_value JOIN quads y ON y.s = f.s
        WHERE f.p = '{V}filer' AND a.p = '{V}address' AND t.p = '{V}town'
            AND y.p = '{V}year' AND y.o_kind = 'literal' AND regexp_full_match(y.o_value, '[0-9]{{4}}'))
    SELECT town, filing_year, count(*) AS filings, sum(revenue) AS revenue
    FROM placed JOIN revenues USING (s) GROUP BY ALL"""

APPROX_HEAVY_PAIRS = f"""
    SELECT p, {OBJECT_COLUMNS}, count(*) AS estimate FROM quads
    GROUP BY p, {OBJECT_COLUMNS} HAVING count(*) >= 0.002 * (SELECT count(*) FROM quads)"""
