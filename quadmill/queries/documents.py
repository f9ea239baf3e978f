"""Queries that build, update, read, export and audit search index documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from quadmill.functions import fields
from quadmill.operators import changes, documents
from quadmill.operators.documents import VERSIONED_KEY, count_values
from quadmill.operators.statements import extract_literal_entries
from quadmill.plans.staging import insert_if_absent
from quadmill.queries.common import (
    GRAPH_NS,
    resolve_output_dir,
    read_documents,
    read_quads,
    terms,
)
from quadmill.schemas import DOCUMENT_KEY, VALUE_COLUMNS
from quadmill.sources.json_documents import (
    extract_exported_positions,
    extract_exported_values,
    restore_documents,
)
from quadmill.sources.tables import read_table
from quadmill.storage.exports import write_json_documents
from quadmill.storage.search_index import SearchIndex

CLEARED_CONTEXTS = (GRAPH_NS + "profiles", GRAPH_NS + "filings/2019", None)
WKT_PROPERTIES = tuple(terms("location", "entrance", "boundary"))


def build_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index one document per subject in the store, merging all graphs, and return the document values."""
    index = SearchIndex(spark, resolve_output_dir(spark, output))
    index.overwrite(documents.build_subject_documents(read_quads(spark, data_dir)))
    return count_values(index.documents()).select("uri", *VALUE_COLUMNS, "copies")


def build_context_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index one document per subject and graph in the store, and return the document values."""
    index = SearchIndex(spark, resolve_output_dir(spark, output))
    index.overwrite(documents.build_context_documents(read_quads(spark, data_dir)))
    return documents.flatten(index.documents()).drop("doc_version")


def merge_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the store's literals into the index and return all document values."""
    index = _open_search_index(spark, data_dir, output)
    index.merge(extract_literal_entries(read_quads(spark, data_dir)))
    return count_values(index.documents())


def replace_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the latest ``replace`` request per key to the index and return all document values."""
    index = _open_search_index(spark, data_dir, output)
    index.replace(
        changes.replacement_entries(read_table(spark, data_dir, "doc_changes"))
    )
    return count_values(index.documents())


def insert_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply ``insert`` requests to the index, record conflicts, and return each request's outcome."""
    return _apply_and_get_outcomes(spark, data_dir, output, changes.insert_documents)


def update_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply ``update`` requests to the index, record rejections, and return each request's outcome."""
    return _apply_and_get_outcomes(spark, data_dir, output, changes.update_documents)


def delete_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply ``delete`` requests to the index, record rejections, and return each request's outcome."""
    return _apply_and_get_outcomes(spark, data_dir, output, changes.delete_documents)


def apply_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all write requests to the index, record rejections, and return all document values."""
    index = _open_search_index(spark, data_dir, output)
    index.record(
        changes.apply_changes(
            index.documents(), read_table(spark, data_dir, "doc_changes")
        )
    )
    return count_values(index.documents())


def clear_contexts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    contexts: Sequence[str | None] | None = CLEARED_CONTEXTS,
) -> DataFrame:
    """Delete the given graphs from the index (all if ``contexts`` is None) and summarise the remaining documents."""
    index = _open_search_index(spark, data_dir, output)
    if contexts is None:
        index.clear()
    else:
        index.clear_contexts(contexts)
    return documents.summarise_documents(index.documents()).select(
        *VERSIONED_KEY, "entries"
    )


def filter_context(
    spark: SparkSession, data_dir: str, scope: str = "named", context: str | None = None
) -> DataFrame:
    """Return documents and their entry counts for one ``graph``, all ``named`` graphs or ``all`` graphs."""
    scoped_df = read_documents(spark, data_dir).where(
        documents.in_scope(lit(scope), lit(context))
    )
    return documents.summarise_documents(scoped_df).select(*VERSIONED_KEY, "entries")


def get_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of the document matching each lookup's subject and graph."""
    matched_df = documents.fetch_by_key(
        read_documents(spark, data_dir), _read_lookups(spark, data_dir, DOCUMENT_KEY)
    )
    return matched_df.select("lookup_id", "doc_version", *VALUE_COLUMNS, "copies")


def get_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents matching each lookup's subject across all graphs."""
    matched_df = documents.fetch_by_subject(
        read_documents(spark, data_dir), _read_lookups(spark, data_dir, ["uri"])
    )
    return matched_df.select("lookup_id", *VERSIONED_KEY, "entries", "properties")


def list_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics for each indexed property."""
    return documents.property_usage(read_documents(spark, data_dir))


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export ID of each document."""
    return read_documents(spark, data_dir).select(
        *DOCUMENT_KEY, fields.document_id(*DOCUMENT_KEY).alias("doc_id")
    )


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each property to its exported text, point and shape field names, and decode the text field name back."""
    properties_df = (
        read_documents(spark, data_dir)
        .select(explode("props.property").alias("property"))
        .distinct()
    )
    return properties_df.select(
        "property",
        fields.field_name("property").alias("field_name"),
        fields.field_name("property", fields.POINT_PREFIX).alias("point_field_name"),
        fields.field_name("property", fields.SHAPE_PREFIX).alias("shape_field_name"),
        fields.property_from_field_name(fields.field_name("property")).alias(
            "decoded_property"
        ),
    )


def export_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the index as JSON files of at most 1000 documents each, and return the exported values."""
    json_lines_df = write_json_documents(
        read_documents(spark, data_dir), f"{resolve_output_dir(spark, output)}/json"
    )
    return extract_exported_values(json_lines_df)


def export_geo_fields(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    properties: Sequence[str] = WKT_PROPERTIES,
) -> DataFrame:
    """Export the index as JSON files with point and shape fields, and return the exported coordinates."""
    json_dir = f"{resolve_output_dir(spark, output)}/json"
    return extract_exported_positions(
        write_json_documents(
            read_documents(spark, data_dir), json_dir, wkt_properties=properties
        )
    )


def import_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore an index from the JSON backup, quarantine invalid rows, and return the restored entries."""
    restored = restore_documents(read_table(spark, data_dir, "doc_dump"))
    index = SearchIndex(spark, resolve_output_dir(spark, output))
    insert_if_absent(
        restored.unusable, f"{index.location}/quarantine", restored.unusable.columns
    )
    index.overwrite(restored.documents)
    return count_values(index.documents(), with_text=False).where("copies > 0")


def audit_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the index with the store and return missing, orphaned and stale documents."""
    return documents.audit_documents(
        read_documents(spark, data_dir), read_quads(spark, data_dir)
    )


def _open_search_index(
    spark: SparkSession, data_dir: str, output: str | None
) -> SearchIndex:
    return SearchIndex(
        spark, resolve_output_dir(spark, output), seed=read_documents(spark, data_dir)
    )


def _apply_and_get_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    apply: Callable[[DataFrame, DataFrame], changes.ChangeResult],
) -> DataFrame:
    index = _open_search_index(spark, data_dir, output)
    change_result = apply(index.documents(), read_table(spark, data_dir, "doc_changes"))
    index.record(change_result)
    return change_result.outcomes.drop("op")


def _read_lookups(spark: SparkSession, data_dir: str, key: list[str]) -> DataFrame:
    return (
        read_table(spark, data_dir, "doc_lookups")
        .where("uri IS NOT NULL")
        .select("lookup_id", *key)
    )
