"""Queries that maintain the text index and run saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadmill.operators import (
    linked_search,
    names,
    postings,
    query_string,
    search,
    term_patterns,
)
from quadmill.operators.changes import replacement_entries
from quadmill.operators.documents import replace_entries, select_documents
from quadmill.operators.postings import POSTING_KEY, DocumentScan
from quadmill.operators.search import HIT_KEY
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.staging import stage, write_table
from quadmill.queries.common import (
    VOCABULARY_NS,
    resolve_output_dir,
    read_documents,
    read_quads,
)
from quadmill.schemas import DOCUMENT_KEY
from quadmill.sources.tables import read_table
from quadmill.storage.postings_table import PostingsTable


def build_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the positional text index for all fields and return its term and document frequencies."""
    table = PostingsTable(spark, resolve_output_dir(spark, output))
    table.rebuild(read_documents(spark, data_dir))
    frequencies = postings.with_document_frequency(table.rows())
    return frequencies.select(*POSTING_KEY, "tf", "field_len", "df")


def update_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the text index, incrementally update it for replaced documents, and return the changed frequencies."""
    documents = read_documents(spark, data_dir)
    table = PostingsTable(spark, resolve_output_dir(spark, output))
    updated_docs = replace_entries(
        documents, replacement_entries(read_table(spark, data_dir, "doc_changes"))
    )
    _, updated_docs = run_concurrently(
        spark, [lambda: table.rebuild(documents), lambda: stage(updated_docs)]
    )
    old_postings = select_documents(table.rows(), updated_docs)
    table.update(updated_docs, updated_docs)
    return postings.diff_postings(
        old_postings, select_documents(table.rows(), updated_docs)
    )


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored hits for searches on the catch-all field."""
    return _score_searches(spark, data_dir, "property IS NULL AND subject IS NULL")


def search_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored hits for searches restricted to one property."""
    return _score_searches(spark, data_dir, "property IS NOT NULL AND subject IS NULL")


def search_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits for searches restricted to one subject, scored against the full index."""
    return _score_searches(spark, data_dir, "subject IS NOT NULL")


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored hits for boolean searches with required, optional and excluded terms."""
    return search.search_boolean(
        _build_document_scan(spark, data_dir), _requests(spark, data_dir, "boolean")
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain each saved phrase, with occurrence counts."""
    return search.search_phrase(
        _build_document_scan(spark, data_dir), _requests(spark, data_dir, "phrase")
    )


def search_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits for prefix, wildcard, regex and range searches."""
    return term_patterns.search_pattern(
        _build_document_scan(spark, data_dir),
        read_table(spark, data_dir, "search_requests"),
    )


def search_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a token within edit distance 2 of each query term."""
    return term_patterns.search_fuzzy(
        _build_document_scan(spark, data_dir), _requests(spark, data_dir, "fuzzy")
    )


def search_query_string(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return scored hits for query string searches, and write malformed queries to a table with the reason."""
    documents = read_documents(spark, data_dir)
    requests = _requests(spark, data_dir, "query_string")
    result = query_string.search_query_string(
        DocumentScan(documents), documents, requests
    )
    write_table(result.malformed, f"{resolve_output_dir(spark, output)}/malformed")
    return result.hits


def search_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top-ranked hits per query string, with versions and highlights. Write malformed queries to a table."""
    documents = read_documents(spark, data_dir)
    requests = read_table(spark, data_dir, "query_requests")
    result = query_string.search_documents(DocumentScan(documents), documents, requests)
    write_table(result.malformed, f"{resolve_output_dir(spark, output)}/malformed")
    return result.hits


def highlight_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's matching values in full, with the matched terms highlighted."""
    documents = read_documents(spark, data_dir)
    return search.highlight_hits(
        DocumentScan(documents), documents, _requests(spark, data_dir, "terms")
    )


def top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each search, ranked by descending score, up to its result limit."""
    ranked = search.get_top_hits(
        _build_document_scan(spark, data_dir), _requests(spark, data_dir, "terms")
    )
    return ranked.select("request_id", "rank", *DOCUMENT_KEY, "score")


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching documents and distinct subjects for each search."""
    return search.count_hits(
        _build_document_scan(spark, data_dir), _requests(spark, data_dir, "terms")
    )


def match_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name lookup, return the highest-scoring document whose name contains all query terms."""
    lookups = read_table(spark, data_dir, "doc_lookups").where("name_text IS NOT NULL")
    return names.match_names(
        _build_document_scan(spark, data_dir), lookups, VOCABULARY_NS + "name"
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching resources for each search, grouped by their classes in the store."""
    facets = linked_search.count_facets(
        _find_term_hits(spark, data_dir),
        read_quads(spark, data_dir),
        VOCABULARY_NS + "type",
    )
    return facets.withColumnRenamed("facet", "class_uri")


def search_linked_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IRI and name of each director of the organisations that match each search."""
    quads = read_quads(spark, data_dir)
    linked = linked_search.follow_links(
        _find_term_hits(spark, data_dir),
        quads,
        VOCABULARY_NS + "director",
        VOCABULARY_NS + "name",
    )
    return linked.withColumnsRenamed({"target": "director", "label": "director_name"})


def _build_document_scan(spark: SparkSession, data_dir: str) -> DocumentScan:
    """Create a single-pass document scan, which is cheaper than building all postings for one batch of searches."""
    return DocumentScan(read_documents(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests").where(f"kind = '{kind}'")


def _score_searches(spark: SparkSession, data_dir: str, condition: str) -> DataFrame:
    requests = _requests(spark, data_dir, "terms").where(condition)
    return search.score_hits(_build_document_scan(spark, data_dir), requests).select(
        *HIT_KEY, "score"
    )


def _find_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.find_hits(
        _build_document_scan(spark, data_dir), _requests(spark, data_dir, "terms")
    )
