"""Read JSON search documents: objects with a ``_version`` and a ``_source`` whose fields are strings or arrays."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    map_entries,
    map_filter,
    max_by,
    md5,
    nullif,
    parse_json,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from quadmill.functions.fields import (
    DEFAULT_CONTEXT,
    POINT_PREFIX,
    SHAPE_PREFIX,
    entry,
    property_from_field_name,
)
from quadmill.plans.expressions import pushdown_barrier
from quadmill.plans.sizing import ensure_parallelism
from quadmill.plans.staging import stage
from quadmill.schemas import DOCUMENT_KEY


class RestoreResult(NamedTuple):
    documents: DataFrame
    unusable: DataFrame


def extract_exported_values(lines: DataFrame) -> DataFrame:
    """Count ``copies`` per ``doc_id``, ``field_name`` and ``field_value`` in an export. Fail on malformed JSON."""
    values = expr("coalesce(try_cast(value AS array<string>), array(string(value)))")
    return (
        ensure_parallelism(lines)
        .withColumn("json", pushdown_barrier(parse_json("json_text")))
        .select(
            variant_get("json", "$._id", "string").alias("doc_id"),
            variant_get("json", "$._source.uri", "string").alias("uri"),
            variant_get("json", "$._source", "map<string, variant>").alias("fields"),
        )
        .select("doc_id", "uri", explode_outer("fields").alias("field_name", "value"))
        .withColumn("field_value", explode(values))
        .groupBy("doc_id", "uri", "field_name", "field_value")
        .agg(count("*").alias("copies"))
        .drop("uri")
    )


def extract_exported_positions(lines: DataFrame) -> DataFrame:
    """Explode exported point and shape fields to one row per position, with 1-based shape, ring and position indexes."""
    rings_expr = """coalesce(
        try_variant_get(shape, '$.coordinates', 'array<array<array<double>>>'),
        array(array(array(variant_get(shape, '$.lon', 'double'), variant_get(shape, '$.lat', 'double')))))"""
    return (
        ensure_parallelism(lines)
        .withColumn("json", pushdown_barrier(parse_json("json_text")))
        .withColumn("uri", variant_get("json", "$._source.uri", "string"))
        .selectExpr(
            "uri",
            # Only the ID distinguishes the default graph from a named graph that uses the default graph's name.
            "IF(variant_get(json, '$._id', 'string') = uri, NULL, variant_get(json, '$._source.context', 'string'))"
            " AS context",
            "explode(variant_get(json, '$._source', 'map<string, variant>')) AS (field_name, shapes)",
        )
        .where(
            col("field_name").startswith(POINT_PREFIX)
            | col("field_name").startswith(SHAPE_PREFIX)
        )
        .selectExpr(
            "*", "posexplode(try_cast(shapes AS array<variant>)) AS (shape_no, shape)"
        )
        .selectExpr("*", f"posexplode({rings_expr}) AS (ring_no, ring)")
        .selectExpr("*", "posexplode(ring) AS (position_no, position)")
        .selectExpr(
            *DOCUMENT_KEY,
            "field_name",
            *(
                f"{index_col} + 1 AS {index_col}"
                for index_col in ("shape_no", "ring_no", "position_no")
            ),
            "position[0] AS lon",
            "position[1] AS lat",
        )
    )


def restore_documents(dump: DataFrame) -> RestoreResult:
    """Restore the latest version of each document from a backup (``dump_id``, ``json_text``).

    Ties are broken by the highest ``dump_id``.
    """

    def field_to_entries(field: Column) -> Column:
        return transform(
            field["value"],
            lambda literal: entry(property_from_field_name(field["key"]), literal),
        )

    property_fields = map_filter(
        "fields", lambda name, _: property_from_field_name(name).isNotNull()
    )
    parsed = stage(
        _parse_documents(ensure_parallelism(dump)).select(
            "dump_id",
            *DOCUMENT_KEY,
            "doc_version",
            coalesce(
                try_element_at("fields", lit("text")), array().cast("array<string>")
            ).alias("text_values"),
            flatten(transform(map_entries(property_fields), field_to_entries)).alias(
                "props"
            ),
            "reason",
            when(col("reason").isNotNull(), col("json_text")).alias("json_text"),
        )
    )
    latest_record = max_by(
        struct("doc_version", "text_values", "props"), struct("doc_version", "dump_id")
    )
    latest_docs = (
        parsed.where("reason IS NULL")
        .groupBy(*DOCUMENT_KEY)
        .agg(latest_record.alias("newest"))
    )
    return RestoreResult(
        latest_docs.select(*DOCUMENT_KEY, "newest.*"),
        parsed.where("reason IS NOT NULL").select("dump_id", "reason", "json_text"),
    )


def _parse_documents(df: DataFrame) -> DataFrame:
    """Add the document key, ``doc_version``, ``fields`` as a map of arrays, and a ``reason`` for invalid rows."""
    # Spark's parser ignores trailing content after the first JSON value. To detect it, wrap the text in an array
    # with its own hash as a sentinel, then check that the sentinel is the second element.
    sentinel = md5("json_text")
    wrapped = try_parse_json(
        concat(lit("["), "json_text", lit(',"'), sentinel, lit('"]'))
    )
    parsed = df.withColumn("_json", pushdown_barrier(wrapped))

    def get_typed_value(path: str, data_type: str) -> Column:
        return _cast_if_type(data_type, try_variant_get("_json", path, "variant"))

    source = try_variant_get("_json", "$[0]._source", "map<string, variant>")
    extracted = parsed.withColumns(
        {
            "_sealed": get_typed_value("$[1]", "STRING").eqNullSafe(sentinel)
            & sentinel.isNotNull(),
            "uri": get_typed_value("$[0]._source.uri", "STRING"),
            "context": nullif(
                get_typed_value("$[0]._source.context", "STRING"), lit(DEFAULT_CONTEXT)
            ),
            "doc_version": get_typed_value("$[0]._version", "BIGINT"),
            "fields": transform_values(
                source, lambda _, value: _extract_strings(value)
            ),
        }
    )
    reason = expr(
        "CASE WHEN NOT _sealed THEN 'bad_json' WHEN doc_version IS NULL THEN 'no_version'"
        " WHEN uri IS NULL THEN 'no_uri' END"
    )
    return extracted.withColumn("reason", reason).drop("_json", "_sealed")


def _cast_if_type(data_type: str, value: Column) -> Column:
    """Cast a variant only if its type matches exactly; a plain cast would coerce the number 1 to the string "1"."""
    return when(schema_of_variant(value) == data_type, value.try_cast(data_type))


def _extract_strings(value: Column) -> Column:
    items = coalesce(value.try_cast("array<variant>"), array(value))
    return array_compact(transform(items, lambda item: _cast_if_type("STRING", item)))
