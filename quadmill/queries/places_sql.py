"""DuckDB reference SQL for `quadmill.queries.places`, using brute-force pairwise distances."""

from quadmill.queries.common_sql import (
    STORED_ENTRIES,
    STORED_VALUES,
    V,
    literal_entries,
    same,
    term_frequencies,
    tokens,
)

_EARTH_RADIUS_M = "6371008.7714::DOUBLE"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?"
_POSITION = f" *{_NUMBER} +{_NUMBER} *"
_RING = rf" *\({_POSITION}(?:,{_POSITION})*\) *"
_DISTANCE_RANK = "row_number() OVER (PARTITION BY request_id ORDER BY round(distance_m, 3), uri, context NULLS FIRST)"


def _extract_numbers(text: str) -> str:
    return f"[try_cast(n AS DOUBLE) FOR n IN regexp_extract_all(lower({text}), '{_NUMBER}')]"


def _parse_points(entries: str) -> str:
    return rf"""(
        SELECT *, {_extract_numbers("literal")}[1] AS lon, {_extract_numbers("literal")}[2] AS lat FROM {entries}
        WHERE regexp_full_match(lower(literal), ' *point *\({_POSITION}\) *') AND abs(lon) <= 180 AND abs(lat) <= 90)"""


def _haversine(a: str, b: str) -> str:
    return f"""2 * {_EARTH_RADIUS_M} * asin(least(1, sqrt(sin(radians({a}.lat - {b}.lat) / 2) ^ 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({a}.lon - {b}.lon) / 2) ^ 2)))"""


_VALID_REQUESTS = f"""(
    SELECT *, CASE radius_unit WHEN 'metre' THEN 1 WHEN 'degree' THEN 111319.4908::DOUBLE WHEN 'radian' THEN {_EARTH_RADIUS_M}
        WHEN 'unity' THEN pi() * {_EARTH_RADIUS_M} END AS unit_m
    FROM geo_requests
    WHERE property IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90 AND radius > 0 AND isfinite(radius)
        AND unit_m IS NOT NULL)"""

_DISTANCES = f"""(
    SELECT request_id, uri, d.context, radius, unit_m, max_docs, query_text, min({_haversine("r", "d")}) AS distance_m
    FROM {_VALID_REQUESTS} r JOIN {_parse_points(STORED_ENTRIES)} d USING (property)
    WHERE CASE graph_scope WHEN 'graph' THEN {same("r", "d", "context")} WHEN 'named' THEN d.context IS NOT NULL
        ELSE true END
    GROUP BY ALL)"""

_RADIUS_HITS = f"(SELECT *, distance_m / unit_m AS distance FROM {_DISTANCES} WHERE distance_m <= radius * unit_m)"
_QUAD_POINTS = _parse_points(literal_entries("quads"))
_LOCATIONS = f"(SELECT DISTINCT uri, lon, lat FROM {_QUAD_POINTS} WHERE property = '{V}location')"

EXTRACT_POINTS = f"""
    SELECT DISTINCT uri, context, property, literal AS wkt, lon, lat
    FROM {_QUAD_POINTS} WHERE property IN ('{V}location', '{V}entrance')"""

CONVERT_DISTANCE = f"""
    SELECT request_id, uri, context, distance_m AS metre, metre / 111319.4908 AS degree, metre / {_EARTH_RADIUS_M} AS radian,
        radian / pi() AS unity
    FROM {_RADIUS_HITS}"""

SEARCH_RADIUS = (
    f"SELECT request_id, uri, context, distance, distance_m FROM {_RADIUS_HITS}"
)

RANK_BY_DISTANCE = f"""
    SELECT request_id, {_DISTANCE_RANK} AS rank, uri, context, distance, 1 - 0.5 * distance / radius AS score
    FROM {_RADIUS_HITS} QUALIFY coalesce(max_docs, 0) <= 0 OR rank <= max_docs"""

NEAREST_DOCUMENTS = f"""
    SELECT request_id, {_DISTANCE_RANK} AS rank, uri, context, distance_m FROM {_DISTANCES} QUALIFY rank <= 10"""

SEARCH_TEXT_NEAR = f"""
    SELECT request_id, h.uri, h.context, count(*) AS tokens, distance_m
    FROM (SELECT *, unnest(list_distinct({tokens("query_text")})) AS token FROM {_RADIUS_HITS}) h
    JOIN {term_frequencies(STORED_VALUES)} f ON {same("h", "f", "uri, context, token")}
    WHERE f.property IS NULL GROUP BY ALL"""

COUNT_NEIGHBOURS = f"""
    WITH located AS MATERIALIZED {_LOCATIONS},
    near AS (
        SELECT a.uri, b.uri AS other, {_haversine("a", "b")} AS metres
        FROM located a JOIN located b ON a.uri <> b.uri AND b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
        WHERE metres <= 500)
    SELECT uri, count(DISTINCT other) AS neighbours, min(metres) AS nearest_m
    FROM (SELECT DISTINCT uri FROM located) LEFT JOIN near USING (uri) GROUP BY uri"""

POINTS_IN_AREAS = rf"""
    WITH areas AS MATERIALIZED (
        SELECT DISTINCT s AS area_uri, o_value AS wkt,
            [[{_extract_numbers("corner")} FOR corner IN string_split(ring, ',')]
                FOR ring IN regexp_extract_all(o_value, '\([^()]*\)')] AS rings
        FROM quads WHERE p = '{V}boundary' AND o_kind = 'literal'
            AND regexp_full_match(lower(o_value), ' *polygon *\({_RING}(?:,{_RING})*\) *')),
    edges AS MATERIALIZED (
        SELECT area_uri, wkt, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
        FROM areas, unnest(rings) AS u(ring), range(1, len(ring)) AS corners(i)
        WHERE list_bool_and([len(r) >= 4 AND r[1] = r[-1] FOR r IN rings])
            AND list_bool_and([abs(c[1]) <= 180 AND abs(c[2]) <= 90 FOR c IN flatten(rings)]))
    SELECT DISTINCT area_uri, uri
    FROM edges JOIN {_LOCATIONS} ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY area_uri, wkt, uri, lon, lat
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
        OR bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
            AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))"""
