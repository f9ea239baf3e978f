"""Spatial joins of points, lines and polygons. Coordinates are planar and do not wrap at the date line.

Candidate pairs are found by joining bounding boxes on grid cells. A second equi-join matches their edges: each shape is
split into horizontal *strips* of a few edges each, and a point or edge is compared only with the strips it intersects.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from quadmill.functions import planar
from quadmill.functions.fields import aggregate_array_by_key
from quadmill.functions.wkt import is_well_formed, shape_kind, parse_shape_paths
from quadmill.operators.documents import in_scope
from quadmill.plans.expressions import pushdown_barrier
from quadmill.plans.joins import null_safe_join, salted_join, union_all
from quadmill.plans.sizing import ensure_parallelism
from quadmill.plans.staging import stage, stage_measured
from quadmill.schemas import DOCUMENT_KEY

RELATIONS = ("intersects", "disjoint", "within")
EDGES_PER_STRIP = 8

# Cell size is 4 ** level degrees: about 7 m at this finest level, and 256 degrees at the coarsest level in use.
_MIN_GRID_LEVEL = -7
_CELL_KEY = ["level", "column", "row"]
# Edges are also assigned to strips within this tolerance, so rounding errors cannot cause missed matches.
_STRIP_MARGIN = 1e-11


class _ShapeIndex(NamedTuple):
    """Spatial index: ``boxes`` holds each ``shape`` and its grid ``level``; ``strips`` holds the edges per strip."""

    boxes: DataFrame
    strips: DataFrame
    levels: list[int]


def find_points_in_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return (``area_uri``, ``uri``) pairs where a polygon (``uri``, ``literal``) covers a point (``lon``, ``lat``)."""
    area_index = _build_shape_index(areas, "polygon")
    x, y = col("lon"), col("lat")
    points_by_level = points.withColumn("level", explode(_int_array(area_index.levels)))
    candidates = (
        salted_join(
            points_by_level.withColumns(
                {"column": _grid_index(x), "row": _grid_index(y)}
            ),
            _explode_grid_cells(area_index.boxes),
            _CELL_KEY,
        )
        .where(
            "lon BETWEEN shape.x_min AND shape.x_max AND lat BETWEEN shape.y_min AND shape.y_max"
        )
        .select(
            "uri", x, y, "shape.shape_id", _strip_at(col("shape"), y).alias("strip")
        )
    )
    covered = salted_join(candidates, area_index.strips, ["shape_id", "strip"]).where(
        planar.covers_point(col("edges"), x, y)
    )
    return (
        _join_shape_owners(covered.select("uri", "shape_id"), areas, "area_uri")
        .select("area_uri", "uri")
        .distinct()
    )


def relate_shapes(shapes: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the spatial relations between each resource's shapes and the polygons of other resources.

    Both inputs have ``uri`` and ``literal`` columns. ``relation`` is ``within`` if an area of ``area_uri`` fully covers
    a shape of ``uri``, and otherwise ``intersects`` if they share a point. Omitted pairs are disjoint. A resource that
    intersects no area gets a single ``disjoint`` row with a null ``area_uri``.
    """
    shape_index = _build_shape_index(shapes, "point", "line", "polygon")
    intersections = _find_intersections(
        shape_index, _build_shape_index(areas, "polygon")
    )
    resource_intersections = _join_shape_owners(
        intersections, shapes, "uri"
    ).withColumnRenamed("area_id", "shape_id")
    intersecting = stage(
        _join_shape_owners(resource_intersections, areas, "area_uri")
        .where("uri != area_uri")
        .groupBy("uri", "area_uri")
        .agg(expr("IF(bool_or(within), 'within', 'intersects')").alias("relation"))
    )
    resources = _join_shape_owners(
        shape_index.boxes.select("shape.shape_id"), shapes, "uri"
    ).distinct()
    disjoint = null_safe_join(
        resources, intersecting.select("uri").distinct(), ["uri"], "anti"
    )
    return union_all([intersecting, disjoint.withColumn("relation", lit("disjoint"))])


def validate_shape_requests(requests: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each shape request's validation error, or null if the request is valid."""
    kind = shape_kind(col("wkt"))
    has_valid_shape = when(
        kind.isin("point", "polygon"),
        is_well_formed(kind, parse_shape_paths(col("wkt"))),
    )
    reason = (
        when(col("property").isNull(), "no_property")
        .when(~has_valid_shape.eqNullSafe(True), "bad_shape")
        .when(
            ~col("relation").isin(*RELATIONS).eqNullSafe(True), "unsupported_relation"
        )
    )
    return requests.withColumn("reason", reason)


def search_by_shape(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the documents in each valid request's scope that satisfy its spatial relation.

    The points and polygons of the requested ``property`` are compared with ``wkt``. A document ``intersects`` it if any
    of them does, is ``disjoint`` if none does, and is ``within`` it if all of them are.
    """
    valid_requests = stage(
        validate_shape_requests(requests)
        .where("reason IS NULL")
        .withColumnRenamed("wkt", "literal")
    )
    entries = documents.select(*DOCUMENT_KEY, inline("props"))
    entries = stage(
        salted_join(
            entries, valid_requests.select("property").distinct(), ["property"], "semi"
        )
    )
    shape_index = _build_shape_index(entries, "point", "polygon")
    document_shapes = entries.select(*DOCUMENT_KEY, "property", _shape_id()).distinct()
    document_shapes = stage(
        salted_join(
            document_shapes,
            shape_index.boxes.select("shape.shape_id"),
            ["shape_id"],
            "semi",
        )
    )
    shape_counts = document_shapes.groupBy(*DOCUMENT_KEY, "property").agg(
        count("*").alias("shapes")
    )

    queries = valid_requests.select(
        "request_id",
        "property",
        "relation",
        "graph_scope",
        col("context").alias("wanted"),
        _shape_id("area_id"),
    )
    intersections = salted_join(
        _find_intersections(
            shape_index, _build_shape_index(valid_requests, "point", "polygon")
        ),
        queries,
        ["area_id"],
    )
    intersecting_docs = (
        salted_join(document_shapes, intersections, ["shape_id", "property"])
        .groupBy(*queries.columns, *DOCUMENT_KEY)
        .agg(count_if("within").alias("inside"))
    )
    intersecting_hits = null_safe_join(
        intersecting_docs, shape_counts, [*DOCUMENT_KEY, "property"]
    ).where("relation = 'intersects' OR (relation = 'within' AND inside = shapes)")
    disjoint_candidates = salted_join(
        shape_counts, queries.where("relation = 'disjoint'"), ["property"]
    )
    hits = union_all(
        [
            intersecting_hits,
            null_safe_join(
                disjoint_candidates,
                intersecting_docs,
                ["request_id", *DOCUMENT_KEY],
                "anti",
            ),
        ]
    )
    return hits.where(in_scope(col("graph_scope"), col("wanted"))).select(
        "request_id", *DOCUMENT_KEY, "shapes"
    )


def _shape_id(alias: str = "shape_id") -> Column:
    return unhex(sha2("literal", 256)).alias(alias)


def _build_shape_index(entries: DataFrame, *kinds: str) -> _ShapeIndex:
    """Build a spatial index of the distinct, well-formed shapes of the given kinds.

    Strip height is at least the mean edge height, so edges span few strips on average.
    """
    edges = col("edges")
    bbox = {
        f"{axis}_{name}": bound_fn(flatten("paths")[axis])
        for axis in "xy"
        for name, bound_fn in (("min", array_min), ("max", array_max))
    }
    total_edge_height = aggregate(
        edges, lit(0.0), lambda acc, edge: acc + F.abs(edge["y2"] - edge["y1"])
    )
    strip_height = (
        greatest(total_edge_height, EDGES_PER_STRIP * (bbox["y_max"] - bbox["y_min"]))
        / size(edges)
        + 100 * _STRIP_MARGIN
    )
    interior_point = when(col("kind") == "polygon", planar.interior_point(edges))
    shape_fields = [
        value.alias(name)
        for name, value in {
            **bbox,
            "strip_height": strip_height,
            "inner": interior_point,
        }.items()
    ]
    extent = "greatest(shape.x_max - shape.x_min, shape.y_max - shape.y_min)"
    shapes, metrics = stage_measured(
        ensure_parallelism(entries.select("literal").distinct())
        .withColumn("kind", shape_kind(col("literal")))
        .where(col("kind").isin(*kinds))
        .withColumn("paths", pushdown_barrier(parse_shape_paths(col("literal"))))
        .where(is_well_formed(col("kind"), col("paths")))
        .withColumn("edges", pushdown_barrier(planar.paths_to_edges(col("paths"))))
        .select(struct(_shape_id(), "kind", *shape_fields).alias("shape"), edges)
        .withColumn(
            "level",
            expr(f"int(greatest(ceil(log(4, {extent} / 2)), {_MIN_GRID_LEVEL}))"),
        ),
        levels=collect_set("level"),
    )

    def assign_to_strips(edge: Column) -> Column:
        strips = _strips_between(col("shape"), edge["y1"], edge["y2"])
        return transform(
            strips, lambda strip: struct(strip.alias("strip"), edge.alias("edge"))
        )

    def collect_strip_edges(first: Column, group: Column) -> Column:
        return struct(first["strip"].alias("strip"), group["edge"].alias("edges"))

    strips = aggregate_array_by_key(
        flatten(transform(edges, assign_to_strips)),
        lambda item: item["strip"],
        collect_strip_edges,
    )
    return _ShapeIndex(
        shapes.drop("edges"),
        stage(shapes.select("shape.shape_id", inline(strips))),
        metrics["levels"],
    )


def _strip_at(shape: Column, y: Column) -> Column:
    """Return the index of the strip containing ``y``, clamped to the shape's vertical bounds."""
    return floor(
        (least(greatest(y, shape["y_min"]), shape["y_max"]) - shape["y_min"])
        / shape["strip_height"]
    )


def _strips_between(shape: Column, y1: Column, y2: Column) -> Column:
    return sequence(
        _strip_at(shape, least(y1, y2) - _STRIP_MARGIN),
        _strip_at(shape, greatest(y1, y2) + _STRIP_MARGIN),
    )


def _join_shape_owners(df: DataFrame, entries: DataFrame, uri_alias: str) -> DataFrame:
    """Replace ``shape_id`` with the URI of each resource that has the shape."""
    owners = entries.select(_shape_id(), col("uri").alias(uri_alias)).distinct()
    return salted_join(df, owners, ["shape_id"]).drop("shape_id")


def _int_array(values: list[int]) -> Column:
    return array(*map(lit, sorted(set(values)))).cast("array<int>")


def _grid_index(coordinate: Column) -> Column:
    """Return a coordinate's grid column or row index at the record's ``level``."""
    return floor(coordinate / F.pow(4, "level"))


def _explode_grid_cells(shapes: DataFrame) -> DataFrame:
    for name, axis in (("column", "x"), ("row", "y")):
        cell_range = sequence(
            _grid_index(col(f"shape.{axis}_min")), _grid_index(col(f"shape.{axis}_max"))
        )
        shapes = shapes.withColumn(name, explode(cell_range))
    return shapes


def _join_overlapping_boxes(
    shapes: DataFrame, areas: DataFrame, levels: list[int]
) -> DataFrame:
    """Return each ``shape`` and ``area`` pair with overlapping bounding boxes exactly once.

    A pair is joined at the larger box's grid level and kept only in the cell with the overlap's lower-left corner.
    """

    def explode_levels(df: DataFrame, min_offset: int) -> DataFrame:
        target_levels = F.filter(
            _int_array(levels), lambda level: level >= col("level") + min_offset
        )
        return df.select("shape", explode(target_levels).alias("level"))

    def join_on_cells(left: DataFrame, right: DataFrame) -> DataFrame:
        return salted_join(
            _explode_grid_cells(left),
            _explode_grid_cells(right).withColumnRenamed("shape", "area"),
            _CELL_KEY,
        )

    pairs = join_on_cells(explode_levels(shapes, 0), areas).unionByName(
        join_on_cells(shapes, explode_levels(areas, 1))
    )
    for name, axis in (("column", "x"), ("row", "y")):
        overlap_min = greatest(f"shape.{axis}_min", f"area.{axis}_min")
        pairs = pairs.where(
            (overlap_min <= least(f"shape.{axis}_max", f"area.{axis}_max"))
            & (_grid_index(overlap_min) == col(name))
        )
    return pairs


def _find_intersections(shape_index: _ShapeIndex, area_index: _ShapeIndex) -> DataFrame:
    """Return intersecting ``shape_id`` and ``area_id`` pairs, flagging whether the shape is ``within`` the area.

    A shape is within an area if the area covers its boundary and an interior point, and no ring of the area crosses the
    shape's interior.
    """
    pairs = stage(
        _join_overlapping_boxes(
            shape_index.boxes, area_index.boxes, shape_index.levels + area_index.levels
        ).select("shape", "area")
    )
    point_as_edge = expr(
        "struct(shape.inner.x AS x1, shape.inner.y AS y1, shape.inner.x AS x2, shape.inner.y AS y2) AS edge"
    )
    interior_points = pairs.where("shape.inner.x IS NOT NULL").select(
        "*", point_as_edge
    )
    shape_edges = _join_candidate_edges(
        pairs, "shape", shape_index, "area"
    ).unionByName(interior_points)
    area_edges = _join_candidate_edges(
        pairs.where("shape.kind = 'polygon'"), "area", area_index, "shape"
    )

    def is_covered(point: Column) -> Column:
        return planar.covers_point(col("edges"), point["x"], point["y"])

    def is_strictly_inside(point: Column) -> Column:
        return is_covered(point) & ~planar.on_boundary(
            col("edges"), point["x"], point["y"]
        )

    is_within_bbox = expr(
        " AND ".join(
            f"shape.{axis}_min >= area.{axis}_min AND shape.{axis}_max <= area.{axis}_max"
            for axis in "xy"
        )
    )
    pair_key = col("shape.shape_id"), col("area.shape_id").alias("area_id")
    coverage_checks = _build_witness_points(shape_edges, "area", area_index).select(
        *pair_key,
        exists("points", is_covered).alias("touches"),
        (is_within_bbox & forall("points", is_covered)).alias("within"),
    )
    crossings = _build_witness_points(area_edges, "shape", shape_index).where(
        exists("points", is_strictly_inside)
    )
    edge_checks = coverage_checks.unionByName(
        crossings.select(
            *pair_key, lit(True).alias("touches"), lit(False).alias("within")
        )
    )
    relations = edge_checks.groupBy("shape_id", "area_id").agg(
        F.max("touches").alias("touches"), F.min("within").alias("within")
    )
    return stage(relations.where("touches").drop("touches"))


def _join_candidate_edges(
    pairs: DataFrame, side: str, index: _ShapeIndex, other_side: str
) -> DataFrame:
    """Join each pair to every ``edge`` of ``side`` whose bounding box overlaps that of ``other_side``."""
    strips = _strips_between(
        col(side), col(f"{other_side}.y_min"), col(f"{other_side}.y_max")
    )
    pair_strips = pairs.select("*", f"{side}.shape_id", explode(strips).alias("strip"))
    overlaps_bbox = " AND ".join(
        f"greatest(edge.{axis}1, edge.{axis}2) >= {other_side}.{axis}_min AND least(edge.{axis}1, edge.{axis}2) <= {other_side}.{axis}_max"
        for axis in "xy"
    )
    joined = salted_join(
        ensure_parallelism(pair_strips), index.strips, ["shape_id", "strip"]
    )
    return joined.select(*pairs.columns, explode("edges").alias("edge")).where(
        overlaps_bbox
    )


def _build_witness_points(
    edges: DataFrame, other_side: str, index: _ShapeIndex
) -> DataFrame:
    """Join each edge to the ``other_side`` strips it spans, adding their ``edges`` and its witness ``points``."""
    shape, edge = col(other_side), col("edge")
    edge_strips = edges.select(
        "*",
        f"{other_side}.shape_id",
        explode(_strips_between(shape, edge["y1"], edge["y2"])).alias("strip"),
    )
    strip_y_min = shape["y_min"] + col("strip") * shape["strip_height"]
    points = planar.edge_sample_points(
        edge,
        col("edges"),
        strip_y_min,
        strip_y_min + shape["strip_height"],
        _STRIP_MARGIN / 2,
    )
    return salted_join(edge_strips, index.strips, ["shape_id", "strip"]).withColumn(
        "points", pushdown_barrier(points)
    )
