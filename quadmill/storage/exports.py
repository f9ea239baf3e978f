"""Text exports for downstream systems: N-Quads for RDF stores and JSON Lines for search servers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    lit,
    map_from_entries,
    nvl,
    size,
    struct,
    to_json,
    to_variant_object,
    transform,
    when,
)

from quadmill.functions.fields import (
    DEFAULT_CONTEXT,
    POINT_PREFIX,
    SHAPE_PREFIX,
    count_entries,
    document_id,
    entry,
    field_name,
    group_entries,
)
from quadmill.functions.wkt import is_well_formed, shape_kind, parse_shape_paths
from quadmill.operators.statements import format_statements
from quadmill.plans.sizing import ensure_parallelism

DOCUMENT_TYPE = "resource"


def write_nquads(statements: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated statements to a new directory as N-Quads, and return the output as a ``line_text`` DataFrame.

    Without named graphs, the files are also valid N-Triples.
    """
    terms_df = format_statements(ensure_parallelism(statements))
    terms_df.select(concat_ws(" ", *terms_df.columns, lit("."))).distinct().write.text(
        output_dir
    )
    return statements.sparkSession.read.text(output_dir, lineSep="\n").toDF("line_text")


def write_json_documents(
    documents: DataFrame,
    output_dir: str,
    documents_per_file: int = 1000,
    wkt_properties: Sequence[str] = (),
) -> DataFrame:
    """Write one JSON object per document to a new directory, and return the output as a ``json_text`` DataFrame.

    Each of the ``wkt_properties`` also gets a point field if it has valid points and a shape field if it has valid
    polygons. Values are deduplicated and sorted by WKT text, with points written as ``lon`` and ``lat`` and polygons
    as GeoJSON.
    """
    if documents_per_file < 1:
        raise ValueError("documents_per_file must be positive")
    lines_df = ensure_parallelism(documents).select(
        _document_to_json(wkt_properties).alias("value"),
        lit(DOCUMENT_TYPE).alias("type"),
    )
    # Use a partitioned write to avoid empty files: it only opens a file once it has a row to write.
    lines_df.write.partitionBy("type").option(
        "maxRecordsPerFile", documents_per_file
    ).text(output_dir)
    return documents.sparkSession.read.text(
        output_dir, lineSep="\n", recursiveFileLookup=True
    ).toDF("json_text")


def _build_geo_fields(wkt_properties: Sequence[str]) -> Column:
    def to_geo_entry(item: Column) -> Column:
        kind = shape_kind(item["literal"])
        name = when(kind == "point", field_name(item["property"], POINT_PREFIX))
        name = name.when(kind == "polygon", field_name(item["property"], SHAPE_PREFIX))
        return entry(
            when(is_well_formed(kind, parse_shape_paths(item["literal"])), name),
            item["literal"],
        )

    def parse_point(wkt: Column) -> Column:
        return parse_shape_paths(wkt)[0][0].cast("struct<lon: double, lat: double>")

    def parse_polygon(wkt: Column) -> Column:
        rings = transform(
            parse_shape_paths(wkt),
            lambda ring: transform(
                ring, lambda vertex: array(vertex["x"], vertex["y"])
            ),
        )
        return struct(lit("Polygon").alias("type"), rings.alias("coordinates"))

    def to_json_field(field: Column) -> Column:
        points, polygons = (
            to_variant_object(transform(field["values"], parser))
            for parser in (parse_point, parse_polygon)
        )
        return _build_json_field(
            field["property"],
            when(field["property"].startswith(POINT_PREFIX), points).otherwise(
                polygons
            ),
        )

    wkt_entries = F.filter("props", lambda item: item["property"].isin(*wkt_properties))
    valid_entries = F.filter(
        transform(count_entries(wkt_entries), to_geo_entry),
        lambda item: item["property"].isNotNull(),
    )
    return transform(group_entries(valid_entries), to_json_field)


def _build_json_field(name: Column, value: Column) -> Column:
    return struct(name.alias("name"), value.alias("value"))


def _document_to_json(wkt_properties: Sequence[str]) -> Column:
    def to_json_field(field: Column) -> Column:
        values = field["values"]
        string_or_list = when(size(values) == 1, values[0].cast("variant")).otherwise(
            values.cast("variant")
        )
        return _build_json_field(field["property"], string_or_list)

    entries = concat(
        array(
            entry(lit("uri"), col("uri")),
            entry(lit("context"), nvl("context", lit(DEFAULT_CONTEXT))),
        ),
        transform("text_values", lambda literal: entry(lit("text"), literal)),
        transform(
            "props", lambda item: entry(field_name(item["property"]), item["literal"])
        ),
    )
    source_fields = transform(group_entries(entries), to_json_field)
    if wkt_properties:
        source_fields = concat(source_fields, _build_geo_fields(wkt_properties))
    envelope = struct(
        document_id("uri", "context").alias("_id"),
        lit(DOCUMENT_TYPE).alias("_type"),
        col("doc_version").alias("_version"),
        map_from_entries(source_fields).alias("_source"),
    )
    return to_json(envelope)
