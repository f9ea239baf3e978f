"""Geospatial queries over points, areas and saved radius searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quadmill.functions.sphere import distance_unit_columns
from quadmill.operators import geo, neighbours, shapes
from quadmill.operators.postings import DocumentScan
from quadmill.operators.search import HIT_KEY
from quadmill.operators.statements import extract_literal_entries
from quadmill.plans.staging import write_table
from quadmill.queries.common import (
    resolve_output_dir,
    read_documents,
    read_quads,
    terms,
)
from quadmill.schemas import DOCUMENT_KEY
from quadmill.sources.tables import read_table

POINT_PROPERTIES = tuple(terms("location", "entrance"))


def extract_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    properties: Sequence[str] = POINT_PROPERTIES,
) -> DataFrame:
    """Extract valid WKT points from the given properties' literals and write them to a table of coordinates."""
    points_df = geo.extract_points(
        extract_literal_entries(read_quads(spark, data_dir), properties).distinct()
    )
    return write_table(
        points_df.withColumnRenamed("literal", "wkt"),
        f"{resolve_output_dir(spark, output)}/points",
    )


def convert_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance of each radius search hit in metres, degrees, radians and unity units."""
    hits_df = geo.search_radius(
        _read_document_points(spark, data_dir), _requests(spark, data_dir)
    )
    return hits_df.select(*HIT_KEY, *distance_unit_columns(hits_df.distance_m))


def search_radius(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return documents within each request's radius, and write invalid requests to a table with the reason."""
    requests_df = _requests(spark, data_dir)
    invalid_df = (
        geo.validate_requests(requests_df).where("reason IS NOT NULL").drop("unit_m")
    )
    write_table(invalid_df, f"{resolve_output_dir(spark, output)}/invalid_requests")
    return geo.search_radius(
        _read_document_points(spark, data_dir), requests_df
    ).select(*HIT_KEY, "distance", "distance_m")


def rank_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and score documents within each request's radius by distance, nearest first, up to its result limit."""
    ranked_df = geo.rank_by_distance(
        _read_document_points(spark, data_dir), _requests(spark, data_dir)
    )
    return ranked_df.select("request_id", "rank", *DOCUMENT_KEY, "distance", "score")


def nearest_documents(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` nearest documents for each request, with no distance limit."""
    nearest_df = geo.nearest_documents(
        _read_document_points(spark, data_dir), _requests(spark, data_dir), count
    )
    return nearest_df.selectExpr(
        "request_id", "bigint(rank) AS rank", *DOCUMENT_KEY, "distance_m"
    )


def search_text_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents within each request's radius that match at least one of its query terms."""
    index = DocumentScan(read_documents(spark, data_dir))
    hits_df = geo.search_text_near(
        index, _read_document_points(spark, data_dir), _requests(spark, data_dir)
    )
    return hits_df.select(*HIT_KEY, "tokens", "distance_m")


def count_neighbours(
    spark: SparkSession, data_dir: str, radius_m: float = 500.0
) -> DataFrame:
    """Return each geolocated resource's neighbour count within ``radius_m`` and the distance to the nearest one."""
    return neighbours.count_neighbours(_read_locations(spark, data_dir), radius_m)


def points_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas that cover each resource's location (point-in-polygon join)."""
    return shapes.find_points_in_areas(
        _read_locations(spark, data_dir), _read_literals(spark, data_dir, "boundary")
    )


def search_shape_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the areas each resource's shape lies within or intersects, or one row if it is disjoint from all."""
    candidates_df = _read_literals(spark, data_dir, "location", "entrance", "boundary")
    return shapes.relate_shapes(
        candidates_df, _read_literals(spark, data_dir, "boundary")
    )


def search_by_shape(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match documents to each request's shape (intersects, disjoint or within); write invalid requests to a table."""
    requests_df = read_table(spark, data_dir, "shape_requests")
    invalid_df = shapes.validate_shape_requests(requests_df).where("reason IS NOT NULL")
    write_table(invalid_df, f"{resolve_output_dir(spark, output)}/invalid_requests")
    return shapes.search_by_shape(read_documents(spark, data_dir), requests_df)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_requests")


def _read_document_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.document_points(read_documents(spark, data_dir))


def _read_literals(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return extract_literal_entries(read_quads(spark, data_dir), terms(*names)).select(
        "uri", "literal"
    )


def _read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        geo.extract_points(_read_literals(spark, data_dir, "location"))
        .select("uri", "lon", "lat")
        .distinct()
    )
