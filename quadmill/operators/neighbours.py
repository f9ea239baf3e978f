"""Radius search around every resource with coordinates, without materialising all pairs in dense areas."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quadmill.functions import sphere
from quadmill.plans.joins import SkewedTable, salted_join, union_all
from quadmill.plans.sizing import ensure_parallelism
from quadmill.plans.staging import stage, stage_with_count

# A cell with more distinct locations than this is aggregated or subdivided before computing point-to-point distances.
DENSE_CELL_THRESHOLD = 64
# Cells are not subdivided below this size, which is less than a tenth of a millimetre.
_MIN_CELL_SIZE = 1e-11
# Each probe joins to many locations, so a task gets far fewer probes than it would ordinary rows.
_PROBES_PER_TASK = 5000
# A resource with up to this many points stores them all as an array in each of its rows.
MAX_INLINE_POINTS = 8
_PROBE_COLUMNS = ["probe_id", "probe", "probe_owner"]


def count_neighbours(
    points: DataFrame, radius_m: float, crowded: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """For each ``uri``, count other resources within the radius (``neighbours``) and find the distance ``nearest_m``.

    The distance between two resources is that of their closest points. Each resource is represented by its *anchor*,
    the point in its densest cell. Anchors are counted from per-cell totals, and only neighbours found through
    non-anchor points are compared pairwise.
    """
    chord_radius = 2 * math.sin(
        min(radius_m / (2 * sphere.EARTH_RADIUS_M), math.pi / 2)
    )
    anchored_points = stage(_with_anchors(points, 2 * chord_radius))
    locations = stage(
        anchored_points.groupBy("place")
        .agg(
            count_if(col("place") == col("anchor")).alias("anchors"),
            when(count("*") == 1, F.min(xxhash64("uri"))).alias("owner"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    location_stats = _aggregate_by_probe(
        union_all(_search_grid(locations, chord_radius, crowded))
    ).join(locations.selectExpr("id AS probe_id", "place"), "probe_id")
    point_stats = salted_join(anchored_points, location_stats, ["place"]).selectExpr(
        "uri", "IF(place = anchor, anchors - 1, 0) AS neighbours", "gap"
    )
    return (
        union_all(
            [
                point_stats,
                _count_non_anchor_neighbours(anchored_points, chord_radius),
                _count_large_resource_neighbours(anchored_points, chord_radius),
            ]
        )
        .groupBy("uri")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            sphere.chord_to_metres(F.min("gap")).alias("nearest_m"),
        )
    )


def _with_grid_cell(df: DataFrame, cell_size: float) -> DataFrame:
    return df.withColumn("cell", sphere.grid_cell_id(col("place"), lit(cell_size)))


def _with_anchors(points: DataFrame, cell_size: float) -> DataFrame:
    lon = (
        when(F.abs("lat") == 90, 0.0)
        .when(col("lon") == -180, 180.0)
        .otherwise(col("lon"))
    )
    grid_points = _with_grid_cell(
        stage(
            points.select(
                "uri", sphere.unit_vector(lon, "lat").alias("place")
            ).distinct()
        ),
        cell_size,
    )
    anchors = (
        salted_join(grid_points, grid_points.groupBy("cell").count(), ["cell"])
        .groupBy("uri")
        .agg(
            F.max(struct("count", "place"))["place"].alias("anchor"),
            count("*").alias("points"),
        )
    )
    return salted_join(grid_points, anchors, ["uri"])


def _search_grid(
    locations: DataFrame, chord_radius: float, crowded: int
) -> Iterator[DataFrame]:
    """Yield partial results per probe: ``anchors`` within the radius and the distance (``gap``) to another resource.

    Locations in sparse cells are compared with the probe individually. A dense cell entirely within the radius
    contributes its total. The search descends into smaller cells only along the boundary of the search circle and
    where the nearest neighbour may be.
    """
    cell_size = 2 * chord_radius
    probes = ensure_parallelism(locations).selectExpr(
        "id AS probe_id", "place AS probe", "owner AS probe_owner", "true AS counting"
    )
    frontier = sphere.explode_nearby_cells(
        probes, col("probe"), lit(chord_radius * (1 + 1e-9)), lit(cell_size)
    )
    locations = _with_grid_cell(locations, cell_size)
    while cell_size > _MIN_CELL_SIZE:
        dense_cells, dense_cell_count = stage_with_count(
            _summarise_cells(locations).where(col("places") > crowded)
        )
        if not dense_cell_count:
            break
        yield _aggregate_distances(
            frontier,
            salted_join(locations, dense_cells.select("cell"), ["cell"], "anti"),
            chord_radius,
        )
        classified_cells = stage(_classify_cells(frontier, dense_cells, chord_radius))
        yield classified_cells.where("counting AND inside").select(
            "probe_id", "anchors"
        )
        cell_size /= 4
        dense_locations = salted_join(
            locations, dense_cells.select("cell"), ["cell"], "semi"
        ).withColumn("parent", col("cell"))
        locations = stage(_with_grid_cell(dense_locations, cell_size))
        cells_to_split = classified_cells.where("open").selectExpr(
            *_PROBE_COLUMNS, "counting AND NOT inside AS counting", "cell AS parent"
        )
        frontier = salted_join(
            cells_to_split, locations.select("parent", "cell").distinct(), ["parent"]
        ).drop("parent")
    yield _aggregate_distances(frontier, locations, chord_radius)


def _has_other_owner() -> Column:
    """Check whether a location or cell has a resource other than the probe's. ``owner`` is null if it is shared."""
    return expr("coalesce(owner != probe_owner, true)")


def _aggregate_by_probe(partial_results: DataFrame) -> DataFrame:
    return partial_results.groupBy("probe_id").agg(
        F.sum("anchors").alias("anchors"), F.min("gap").alias("gap")
    )


def _aggregate_distances(
    frontier: DataFrame, locations: DataFrame, chord_radius: float
) -> DataFrame:
    """Aggregate directly after the join, so that Spark fuses the two operators and never materialises the pairs."""
    distance = sphere.chord_distance(col("probe"), col("place"))
    pairs = (
        SkewedTable(frontier, ["cell"], _PROBES_PER_TASK)
        .join(locations)
        .where(distance <= chord_radius)
    )
    metric_columns = {
        "anchors": expr("IF(counting, anchors, 0)"),
        "gap": when(_has_other_owner(), distance),
    }
    return _aggregate_by_probe(pairs.withColumns(metric_columns))


def _summarise_cells(locations: DataFrame) -> DataFrame:
    return locations.groupBy("cell").agg(
        count("*").alias("places"),
        F.sum("anchors").alias("anchors"),
        expr(
            "IF(count(owner) = count(*) AND min(owner) = max(owner), min(owner), NULL)"
        ).alias("owner"),
        *sphere.bounding_box("place"),
    )


def _classify_cells(
    frontier: DataFrame, cells: DataFrame, chord_radius: float
) -> DataFrame:
    """Use bounding boxes to flag cells that are fully ``inside`` a probe's radius or need subdividing (``open``)."""
    min_distance, max_distance = sphere.chord_bounds_to_box(col("probe"))
    candidate_cells = (
        salted_join(frontier, cells, ["cell"])
        .withColumns(
            {"near": min_distance, "far": max_distance, "other": _has_other_owner()}
        )
        .where(col("near") <= chord_radius)
        .withColumn("inside", col("far") <= chord_radius)
        .withColumn(
            "bound",
            F.min(when(col("other"), col("far"))).over(Window.partitionBy("probe_id")),
        )
    )
    return candidate_cells.selectExpr(
        *_PROBE_COLUMNS,
        "counting",
        "cell",
        "anchors",
        "inside",
        "(counting AND NOT inside AND anchors > 0) OR (other AND near <= bound) AS open",
    )


def _count_non_anchor_neighbours(
    anchored_points: DataFrame, chord_radius: float
) -> DataFrame:
    """Count ``neighbours`` whose anchors are farther apart than the radius, among resources with few points.

    Resources with identical points are processed as one group. A pair of groups is counted only at its first pair of
    points within the radius, so the aggregation directly follows the join and the pairs are never shuffled.
    """
    members = (
        anchored_points.where(col("points") <= MAX_INLINE_POINTS)
        .groupBy("uri", "anchor")
        .agg(sort_array(collect_list("place")).alias("places"))
    )
    groups = members.groupBy("anchor", "places").agg(count("*").alias("members"))
    groups = stage(groups.withColumn("group", monotonically_increasing_id()))
    points = _with_grid_cell(
        groups.select("*", posexplode("places").alias("number", "place")),
        2 * chord_radius,
    )

    def has_earlier_match(probe: Column, probe_index: Column) -> Column:
        def is_earlier_match(point: Column, point_index: Column) -> Column:
            pair_rank = probe_index * MAX_INLINE_POINTS + point_index
            current_rank = col("probe_number") * MAX_INLINE_POINTS + col("number")
            return (pair_rank < current_rank) & (
                sphere.chord_distance(point, probe) <= chord_radius
            )

        return array_max(transform("places", is_earlier_match))

    counts = (
        _join_non_anchor_pairs(points, points, chord_radius)
        .where(~array_max(transform("probe_places", has_earlier_match)))
        .groupBy(col("probe_group").alias("group"))
        .agg(F.sum("members").alias("neighbours"))
    )
    return salted_join(
        members, groups.join(counts, "group"), ["anchor", "places"]
    ).select("uri", "neighbours")


def _count_large_resource_neighbours(
    anchored_points: DataFrame, chord_radius: float
) -> DataFrame:
    """Count non-anchor neighbours where either resource has many points. Only these pairs are materialised."""
    return (
        _join_non_anchor_pairs(
            anchored_points.where(col("points") > MAX_INLINE_POINTS),
            anchored_points,
            chord_radius,
        )
        .selectExpr("stack(2, uri, probe_uri, probe_uri, uri) AS (uri, other)")
        .distinct()
        .selectExpr("uri", "1L AS neighbours")
    )


def _join_non_anchor_pairs(
    probes: DataFrame, points: DataFrame, chord_radius: float
) -> DataFrame:
    """Return point pairs within the radius whose anchors are not. Two anchors cannot qualify and are never joined."""
    is_anchor = col("place") == col("anchor")
    probes = ensure_parallelism(probes).withColumn(
        "meets_anchor", explode(array_distinct(array(lit(False), ~is_anchor)))
    )
    probes = probes.toDF(
        *(f"probe_{name}" for name in probes.columns[:-1]), "is_anchor"
    )
    probes = sphere.explode_nearby_cells(
        probes,
        col("probe_place"),
        lit(chord_radius * (1 + 1e-9)),
        lit(2 * chord_radius),
    )
    return (
        SkewedTable(probes, ["cell", "is_anchor"], _PROBES_PER_TASK)
        .join(points.withColumn("is_anchor", is_anchor))
        .where(sphere.chord_distance(col("place"), col("probe_place")) <= chord_radius)
        .where(sphere.chord_distance(col("anchor"), col("probe_anchor")) > chord_radius)
    )
