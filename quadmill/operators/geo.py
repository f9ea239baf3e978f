"""Batch radius and nearest-neighbour search over a table of requests.

A request has a ``request_id``, the ``property`` that holds the points, a centre (``lon``, ``lat``), a ``radius`` in
``radius_unit``, and a ``graph_scope`` with its ``context``. A document's distance is that of its nearest point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    row_number,
    struct,
    when,
)

from quadmill.functions import sphere
from quadmill.functions.wkt import SHAPE_PATTERNS, is_valid_coordinate, parse_point
from quadmill.operators.documents import in_scope
from quadmill.operators.postings import TextIndex
from quadmill.operators.search import HIT_KEY, find_hits
from quadmill.plans.joins import null_safe_join, prefilter, salted_join
from quadmill.plans.ranking import rank_within_group
from quadmill.plans.sizing import is_small
from quadmill.plans.staging import stage
from quadmill.schemas import DOCUMENT_KEY

# Grid cell edge lengths in earth radii, from about 6 m to larger than the globe.
CELL_SIZES = [4.0**level for level in range(-10, 2)]
# Distances are rounded to the millimetre for ranking, so smaller differences can tie.
DISTANCE_DECIMALS = 3
# Pads each circle by a few millimetres when selecting cells, so that floating-point error cannot drop a hit.
_EPSILON = 1e-9


def extract_points(entries: DataFrame) -> DataFrame:
    """Keep the rows whose ``literal`` is a WKT point with valid coordinates, adding ``lon`` and ``lat``."""
    position = parse_point(col("literal"))
    return (
        entries.where(col("literal").rlike(SHAPE_PATTERNS["point"]))
        .withColumns({"lon": position["x"], "lat": position["y"]})
        .where(is_valid_coordinate(col("lon"), col("lat")))
    )


def document_points(documents: DataFrame) -> DataFrame:
    """Extract the points from each document's entries."""
    return extract_points(documents.select(*DOCUMENT_KEY, inline("props"))).drop(
        "literal"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``unit_m`` (metres per unit) and a rejection ``reason``, which is null for valid requests."""
    unit_m = sphere.unit_length_metres(col("radius_unit"))
    checks = {
        "no_property": col("property").isNotNull(),
        "bad_centre": is_valid_coordinate(col("lon"), col("lat")),
        "bad_radius": (col("radius") > 0) & (col("radius") < math.inf),
        "unsupported_unit": unit_m.isNotNull(),
    }
    reason = coalesce(
        *(when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items())
    )
    return requests.withColumns({"unit_m": unit_m, "reason": reason})


def search_radius(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Find in-scope documents within each valid request's radius, with ``distance`` in its unit and ``distance_m``."""
    return _join_within_radius(points, _valid_request_circles(requests))


def rank_by_distance(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Rank `search_radius` hits by distance, up to ``max_docs``. ``score`` falls from 1 to 0.5 at the radius.

    For large inputs, a request with a limit and a wide radius is only searched far enough to return ``max_docs`` hits.
    """
    circles = _valid_request_circles(requests)
    if not is_small(points):
        points, circles = _prune_search_space(points, circles)
    scored = _join_within_radius(points, circles).withColumn(
        "score", 1 - 0.5 * col("distance") / col("radius")
    )
    return rank_within_group(
        scored, "request_id", _distance_sort_key(), DOCUMENT_KEY, cap="max_docs"
    )


def search_text_near(
    index: TextIndex, points: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the `search_radius` hits whose catch-all field contains ``tokens`` from the request's ``query_text``."""
    requests_with_text = requests.where("query_text IS NOT NULL")
    text_queries = requests_with_text.selectExpr(
        "request_id",
        "query_text",
        "string(NULL) AS property",
        "string(NULL) AS subject",
    )
    return null_safe_join(
        find_hits(index, text_queries),
        search_radius(points, requests_with_text),
        HIT_KEY,
    )


def nearest_documents(points: DataFrame, requests: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest in-scope documents for each valid request, with no distance limit.

    Per-cell counts first give each request a radius guaranteed to contain enough documents. Exact distances are then
    computed only for those candidates.
    """
    unbounded = _valid_request_circles(requests).withColumns(
        {"reach_m": lit(math.inf), "max_docs": lit(count)}
    )
    # Filtering the rank by a constant lets Spark keep only each task's top rows per request before the shuffle.
    rank = row_number().over(
        Window.partitionBy("request_id").orderBy(_distance_sort_key(), *DOCUMENT_KEY)
    )
    return (
        _join_within_radius(*_prune_search_space(points, unbounded))
        .withColumn("rank", rank)
        .where(col("rank") <= count)
    )


def _prune_search_space(
    points: DataFrame, circles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter points to the requested properties and shrink each circle to cover its ``max_docs`` nearest documents."""
    points = stage(
        salted_join(points, circles.select("property").distinct(), ["property"], "semi")
    )
    with_radii = circles.join(
        _estimate_search_radii(points, circles.where("max_docs > 0")),
        "request_id",
        "left",
    )
    return points, stage(
        with_radii.withColumn("reach_m", least("reach_m", "sufficient_m"))
    )


def _estimate_search_radii(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute a radius ``sufficient_m`` per request that is guaranteed to contain ``max_docs`` in-scope documents.

    Documents are counted per cell at every grid resolution. If the cells around a centre contain enough documents, the
    distance to the farthest corner of their bounding boxes is such a radius. Requests with too few are omitted.
    """
    sizes = explode(lit(CELL_SIZES))
    size = col("size")
    nearby_cells = sphere.explode_nearby_cells(
        centres.withColumn("size", sizes), col("centre"), size / 2, size
    )
    indexed_points = (
        points.groupBy(*DOCUMENT_KEY, "property")
        .agg(F.min(struct("lon", "lat")).alias("first"))
        .select(
            "property",
            "context",
            sphere.unit_vector("first.lon", "first.lat").alias("place"),
        )
        .withColumn("size", sizes)
        .withColumn("cell", sphere.grid_cell_id(col("place"), size))
    )
    cell_stats = (
        prefilter(indexed_points, nearby_cells, ["cell"])
        .groupBy("property", "context", "cell")
        .agg(F.count("*").alias("documents"), *sphere.bounding_box("place"))
    )
    return (
        salted_join(cell_stats, nearby_cells, ["property", "cell"])
        .where(in_scope(col("graph_scope"), col("wanted_context")))
        .groupBy("request_id", "max_docs", "size")
        .agg(
            F.sum("documents").alias("found"),
            F.max(sphere.chord_bounds_to_box(col("centre"))[1]).alias("far"),
        )
        .where("found >= max_docs")
        .groupBy("request_id")
        .agg(sphere.chord_to_metres(F.min("far") + _EPSILON).alias("sufficient_m"))
    )


def _distance_sort_key() -> Column:
    return F.round("distance_m", DISTANCE_DECIMALS)


def _valid_request_circles(requests: DataFrame) -> DataFrame:
    """Convert valid requests to search circles with a ``centre`` and a radius in metres, ``reach_m``."""
    valid = (
        validate_requests(requests)
        .where("reason IS NULL")
        .withColumnRenamed("context", "wanted_context")
    )
    circles = valid.withColumns(
        {"centre": sphere.unit_vector("lon", "lat"), "reach_m": expr("radius * unit_m")}
    )
    return circles.drop("lon", "lat", "reason", "query_text")


def _join_within_radius(points: DataFrame, circles: DataFrame) -> DataFrame:
    """Join each circle to the in-scope documents with a point inside it, keeping the distance to the nearest point.

    Each circle uses the finest grid in which it spans at most three cells per axis, and each point is assigned a cell
    in every grid in use. This turns the spatial join into an equi-join on the cell.
    """
    chord_radius = sphere.metres_to_chord(col("reach_m")) + _EPSILON
    size = greatest(F.pow(4, ceil(log(4.0, chord_radius))), lit(CELL_SIZES[0]))
    circles = circles.withColumns({"reach": chord_radius, "size": size})
    grids = circles.groupBy("property").agg(collect_set("size").alias("sizes"))
    indexed_points = (
        salted_join(points, grids, ["property"])
        .select(
            *DOCUMENT_KEY,
            "property",
            sphere.unit_vector("lon", "lat").alias("place"),
            "sizes",
        )
        .withColumn("size", explode("sizes"))
        .select(
            *DOCUMENT_KEY,
            "property",
            "place",
            sphere.grid_cell_id(col("place"), col("size")).alias("cell"),
        )
    )
    nearby_cells = sphere.explode_nearby_cells(
        circles, col("centre"), col("reach"), col("size")
    )
    return (
        salted_join(indexed_points, nearby_cells, ["property", "cell"])
        .where(in_scope(col("graph_scope"), col("wanted_context")))
        .withColumn(
            "distance_m", sphere.great_circle_distance(col("place"), col("centre"))
        )
        .where("distance_m <= reach_m")
        .groupBy(*HIT_KEY, "radius", "unit_m", "max_docs")
        .agg(F.min("distance_m").alias("distance_m"))
        .withColumn("distance", expr("distance_m / unit_m"))
        .drop("unit_m")
    )
