"""Planar geometry on shapes represented as arrays of edges, each from (``x1``, ``y1``) to (``x2``, ``y2``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

# Point-on-edge tolerance in degrees. Accounts for the rounding error of parsing decimals as doubles.
TOLERANCE = 2e-13


def paths_to_edges(paths: Column) -> Column:
    """Convert arrays of vertices to a flat array of edges. A single-vertex path yields one zero-length edge."""

    def build_path_edges(path: Column) -> Column:
        def build_edge(start: Column, index: Column) -> Column:
            end = coalesce(get(path, index + 1), start)
            return struct(
                start["x"].alias("x1"),
                start["y"].alias("y1"),
                end["x"].alias("x2"),
                end["y"].alias("y2"),
            )

        return transform(F.slice(path, 1, greatest(size(path) - 1, lit(1))), build_edge)

    return flatten(transform(paths, build_path_edges))


def on_boundary(edges: Column, x: Column, y: Column) -> Column:
    def is_on_edge(edge: Column) -> Column:
        length = F.abs(edge["x2"] - edge["x1"]) + F.abs(edge["y2"] - edge["y1"])
        is_collinear = F.abs(_orientation(edge, x, y)) <= TOLERANCE * length
        return (
            _is_between(edge["y1"], edge["y2"], y)
            & _is_between(edge["x1"], edge["x2"], x)
            & is_collinear
        )

    return exists(edges, is_on_edge)


def covers_point(edges: Column, x: Column, y: Column) -> Column:
    """Check whether a point is on a polygon's boundary or inside it, using ray casting (even-odd rule).

    Only edges whose y-range includes the point affect the result.
    """
    ray_crossings = F.filter(
        edges,
        lambda edge: _straddles(edge, y)
        & ((_orientation(edge, x, y) > 0) == (edge["y2"] > y)),
    )
    return (size(ray_crossings) % 2 == 1) | on_boundary(edges, x, y)


def edge_sample_points(
    edge: Column, other_edges: Column, y_min: Column, y_max: Column, margin: float
) -> Column:
    """Split an edge at its intersections with ``other_edges`` and sample each segment's endpoints and midpoint.

    Only points between ``y_min`` and ``y_max``, padded by ``margin``, are returned.
    """

    def find_split_fraction(other: Column) -> Column:
        start = _orientation(other, edge["x1"], edge["y1"])
        end = _orientation(other, edge["x2"], edge["y2"])
        intersects_line = (
            _orientation(edge, other["x1"], other["y1"])
            * _orientation(edge, other["x2"], other["y2"])
            <= TOLERANCE
        )
        # For a parallel or zero-length edge, split at the projection of its start point.
        dx = edge["x2"] - edge["x1"]
        dy = edge["y2"] - edge["y1"]
        projection = try_divide(
            (other["x1"] - edge["x1"]) * dx + (other["y1"] - edge["y1"]) * dy,
            dx * dx + dy * dy,
        )
        return when(
            intersects_line, coalesce(try_divide(start, start - end), projection)
        )

    def interpolate(fraction: Column) -> Column:
        x, y = (
            edge[f"{axis}1"] + fraction * (edge[f"{axis}2"] - edge[f"{axis}1"])
            for axis in "xy"
        )
        return struct(x.alias("x"), y.alias("y"))

    def sample_segments(fractions: Column) -> Column:
        midpoints = transform(
            F.slice(fractions, 2, size(fractions)),
            lambda end, i: (get(fractions, i) + end) / 2,
        )
        return transform(concat(fractions, midpoints), interpolate)

    bound_fractions = array(
        *(try_divide(y - edge["y1"], edge["y2"] - edge["y1"]) for y in (y_min, y_max))
    )
    split_fractions = F.filter(
        concat(transform(other_edges, find_split_fraction), bound_fractions),
        lambda fraction: fraction.between(0, 1),
    )
    points = flatten(
        transform(
            array(sort_array(array_union(split_fractions, lit([0.0, 1.0])))),
            sample_segments,
        )
    )
    return F.filter(
        points, lambda point: point["y"].between(y_min - margin, y_max + margin)
    )


def interior_point(edges: Column) -> Column:
    """Return a point strictly inside a polygon.

    Uses the midpoint of the first two intersections with a scanline just above the lowest vertex.
    """

    def find_scanline_midpoint(y: Column) -> Column:
        def find_intersection_x(edge: Column) -> Column:
            return edge["x1"] + (y - edge["y1"]) * (edge["x2"] - edge["x1"]) / (
                edge["y2"] - edge["y1"]
            )

        xs = sort_array(
            transform(
                F.filter(edges, lambda edge: _straddles(edge, y)), find_intersection_x
            )
        )
        return struct(((get(xs, 0) + get(xs, 1)) / 2).alias("x"), y.alias("y"))

    vertex_ys = sort_array(array_distinct(edges["y1"]))
    return transform(
        array((get(vertex_ys, 0) + get(vertex_ys, 1)) / 2), find_scanline_midpoint
    )[0]


def _orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return the cross product: positive if the point is left of the edge, negative if right, zero if collinear."""
    return (edge["x2"] - edge["x1"]) * (y - edge["y1"]) - (edge["y2"] - edge["y1"]) * (
        x - edge["x1"]
    )


def _straddles(edge: Column, y: Column) -> Column:
    return (edge["y1"] > y) != (edge["y2"] > y)


def _is_between(a: Column, b: Column, value: Column) -> Column:
    return value.between(least(a, b) - TOLERANCE, greatest(a, b) + TOLERANCE)
