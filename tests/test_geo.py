from __future__ import annotations

import math
import random

import pytest

from quadmill.functions.sphere import EARTH_RADIUS_M
from quadmill.operators import geo, shapes
from quadmill.operators.neighbours import count_neighbours
from quadmill.operators.shapes import (
    validate_shape_requests,
    find_points_in_areas,
    relate_shapes,
    search_by_shape,
)
from quadmill.schemas import TABLE_SCHEMAS
from tests.support import document, documents, rows, count_shuffled_rows, table

POINT_SCHEMA = "uri string, lon double, lat double, context string, property string"
SHAPE_SCHEMA = "uri string, literal string"


def haversine_metres(a, b) -> float:
    (lon1, lat1), (lon2, lat2) = map(math.radians, a), map(math.radians, b)
    h = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


def test_rank_by_distance_converts_units_and_computes_scores(spark):
    coordinates = {
        "a": (0.0, 0.0),
        "b": (1.0, 0.0),
        "c": (1.0, 1.0),
        "d": (0.0, 2.0),
        "e": (-179.5, 0.0),
    }
    points = table(
        spark,
        [(uri, *lon_lat, None, "p") for uri, lon_lat in coordinates.items()],
        POINT_SCHEMA,
    )
    requests = table(
        spark,
        [
            (1, "p", 0.0, 0.0, 200_000.0, "metre"),
            (2, "p", 179.5, 0.0, 1.0, "degree"),
            (3, "p", 0.0, 0.0, 1.0, "mile"),
        ],
        TABLE_SCHEMAS["geo_requests"],
    )
    ranked = rows(
        geo.rank_by_distance(points, requests),
        "request_id",
        "rank",
        "uri",
        "distance",
        "score",
    )
    assert [row[:3] for row in ranked] == [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 3, "c"),
        (2, 1, "e"),
    ]
    assert [row[3] for row in ranked] == pytest.approx(
        [0.0, 111_195.08, 157_249.60, 0.998882], rel=1e-6
    )
    assert [row[4] for row in ranked] == pytest.approx(
        [1.0, 0.722012, 0.606876, 0.500559], rel=1e-6
    )
    assert rows(geo.validate_requests(requests), "reason") == [
        (None,),
        (None,),
        ("unsupported_unit",),
    ]


def test_neighbours_in_dense_areas_match_brute_force(spark):
    rng = random.Random(1)
    coordinates = [
        ((180 + rng.gauss(0, 0.004) + 180) % 360 - 180, rng.gauss(0, 0.004))
        for _ in range(300)
    ]
    coordinates += [
        (rng.uniform(-180, 180), 90 - abs(rng.gauss(0, 0.004))) for _ in range(60)
    ]
    coordinates += [(180.0, 0.0), (-180.0, 0.0), (10.0, 90.0), (20.0, 90.0)] * 8
    points = [
        ("chain" if n % 9 == 0 else f"r{rng.randrange(500)}", *lon_lat)
        for n, lon_lat in enumerate(coordinates)
    ]
    points += [("alone", 50 + n * 1e-4, 50.0) for n in range(20)] + [("far", 0.0, 0.0)]

    distances = {uri: {} for uri, _, _ in points}
    for uri, *a in points:
        for other_uri, *b in points:
            if uri != other_uri and (distance := haversine_metres(a, b)) <= 500:
                distances[uri][other_uri] = min(
                    distance, distances[uri].get(other_uri, math.inf)
                )
    actual = rows(count_neighbours(table(spark, points, POINT_SCHEMA), 500, crowded=4))
    assert {uri: count for uri, count, _ in actual} == {
        uri: len(neighbours) for uri, neighbours in distances.items()
    }
    expected_nearest = {
        uri: min(neighbours.values())
        for uri, neighbours in distances.items()
        if neighbours
    }
    assert {
        uri: min_distance for uri, _, min_distance in actual if min_distance is not None
    } == pytest.approx(expected_nearest, abs=1e-6)


def test_shuffle_scales_linearly_for_resources_in_two_dense_clusters(spark):
    def measure_shuffle(num_resources: int) -> int:
        # Each resource has points in two of three distant clusters, so all are neighbours but their anchors differ.
        points = [
            (f"r{n}", (n + step) % 3 + n * 1e-7, 0.5)
            for n in range(num_resources)
            for step in (0, 1)
        ]
        neighbour_counts = count_neighbours(table(spark, points, POINT_SCHEMA), 500)
        assert set(rows(neighbour_counts, "neighbours")) == {(num_resources - 1,)}
        return count_shuffled_rows(neighbour_counts)

    assert measure_shuffle(600) <= 2.5 * measure_shuffle(300)


def test_polygon_covers_point_on_diagonal_edge(spark):
    area = table(
        spark,
        [("area", "POLYGON((100.1 0.1, 100.7 0.3, 100.1 0.9, 100.1 0.1))")],
        SHAPE_SCHEMA,
    )
    points = table(
        spark,
        [("low", 100.4, 0.2), ("high", 100.4, 0.6), ("outside", 100.4, 0.199999999)],
        POINT_SCHEMA,
    )
    assert rows(find_points_in_areas(points, area), "uri") == [("high",), ("low",)]


def make_box_ring(x1, y1, x2, y2) -> str:
    return f"({x1} {y1}, {x2} {y1}, {x2} {y2}, {x1} {y2}, {x1} {y1})"


def test_classifies_spatial_relations(either_session):
    concave_ring = "(0 0, 10 0, 10 10, 6 10, 5 8, 4 10, 0 10, 0 0)"
    areas = [("area", f"POLYGON({concave_ring}, {make_box_ring(2, 2, 4, 4)})")]
    cases = {
        "POINT(1 1)": "within",
        "POINT(10 5)": "within",
        "POINT(3 3)": "disjoint",
        "LINESTRING(0 0, 10 0, 9 9)": "within",
        "LINESTRING(1 9, 9 9)": "intersects",
        "LINESTRING(-1 5, 11 5)": "intersects",
        "LINESTRING(4 10, 6 10)": "intersects",
        "LINESTRING(9 12, 12 9)": "disjoint",
        f"POLYGON({make_box_ring(6, 1, 9, 3)})": "within",
        f"POLYGON({make_box_ring(1, 1, 5, 5)}, {make_box_ring(1.5, 1.5, 4.5, 4.5)})": "within",
        f"POLYGON({make_box_ring(1, 1, 5, 5)})": "intersects",
        f"POLYGON({make_box_ring(2, 2, 4, 4)})": "intersects",
        f"POLYGON({make_box_ring(10, 10, 12, 12)})": "intersects",
        f"POLYGON({make_box_ring(-90, -80, 90, 80)})": "intersects",
        f"POLYGON({make_box_ring(2.5, 2.5, 3.5, 3.5)})": "disjoint",
        areas[0][1]: "within",
    }
    shape_rows = [
        (wkt, wkt) for wkt in [*cases, "POLYGON((0 0, 1 1, 0 0))", "POINT(1 95)"]
    ]
    relations = relate_shapes(
        table(either_session, shape_rows, SHAPE_SCHEMA),
        table(either_session, areas, SHAPE_SCHEMA),
    )
    assert rows(relations, "uri", "relation") == sorted(cases.items())


def make_circle_wkt(radius: float, num_vertices: int, centre_x: float = 0.0) -> str:
    angles = [
        2 * math.pi * (vertex % num_vertices) / num_vertices
        for vertex in range(num_vertices + 1)
    ]
    return f"POLYGON(({', '.join(f'{centre_x + radius * math.cos(a)} {radius * math.sin(a)}' for a in angles)}))"


def test_large_polygons_are_compared_in_strips_with_few_edges(spark):
    area = table(spark, [("area", make_circle_wkt(10, 4000))], SHAPE_SCHEMA)
    circles = [
        ("inside", make_circle_wkt(9.999, 3000)),
        ("shifted", make_circle_wkt(9.999, 3000, 0.002)),
        ("around", make_circle_wkt(11, 3000)),
    ]
    relations = relate_shapes(
        table(spark, [*circles, ("corner", "POINT(9 9)")], SHAPE_SCHEMA), area
    )
    expected = {
        "inside": "within",
        "shifted": "intersects",
        "around": "intersects",
        "corner": "disjoint",
    }
    assert dict(rows(relations, "uri", "relation")) == expected
    strip_sizes = [
        len(edges)
        for edges, in rows(shapes._build_shape_index(area, "polygon").strips, "edges")
    ]
    assert sum(size * size for size in strip_sizes) < 0.01 * 4000**2


def test_searches_by_shape(spark):
    stored = [
        document(
            "in",
            [
                ("p", "POINT(1 1)"),
                ("p", f"POLYGON({make_box_ring(0, 0, 2, 2)})"),
                ("p", "broken"),
            ],
        ),
        document("half", [("p", "POINT(1 3)"), ("p", "POINT(9 9)")], "g"),
        document("out", [("p", "POINT(9 9)"), ("q", "POINT(1 1)")]),
        document("none", [("p", "POINT(1 99)")]),
    ]
    square = f"POLYGON({make_box_ring(0, 0, 4, 4)})"
    request_rows = [
        ("p", relation, square)
        for relation in ("within", "intersects", "disjoint", "touches")
    ]
    request_rows += [
        ("p", "intersects", square, "named"),
        (None, "within", square),
        ("p", "within", "POLYGON((0 0))"),
    ]
    request_rows += [
        ("p", "intersects", f"POINT({lon_lat})")
        for lon_lat in ("0.3 2", "0.3 0.4", "9 9", "3 3")
    ] + [("p", "within", "POINT(9 9)")]
    requests = table(
        spark,
        [(n, *request) for n, request in enumerate(request_rows)],
        TABLE_SCHEMAS["shape_requests"],
    )
    assert rows(
        search_by_shape(documents(spark, stored), requests), "request_id", "uri"
    ) == [
        *[(0, "in"), (1, "half"), (1, "in"), (2, "out"), (4, "half")],
        *[(7, "in"), (8, "in"), (9, "half"), (9, "out"), (11, "out")],
    ]
    invalid = rows(
        validate_shape_requests(requests).where("reason IS NOT NULL"),
        "request_id",
        "reason",
    )
    assert invalid == [
        (3, "unsupported_relation"),
        (5, "no_property"),
        (6, "bad_shape"),
    ]
