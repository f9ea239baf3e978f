"""Build, merge, replace and read search documents.

Each document is a single row regardless of size: its key, ``doc_version``, the catch-all array ``text_values`` and the
entries in ``props``. Duplicate values are aggregated into counts before any array is built.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    countDistinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from quadmill.functions.fields import (
    clean_entries,
    clean_values,
    count_entries,
    entry,
    field_name,
    group_entries,
)
from quadmill.operators.statements import (
    distinct_triples,
    extract_literal_entries,
    literals,
)
from quadmill.plans.expressions import hash_prefixed_keys
from quadmill.plans.joins import prefilter, salted_join, union_all, filtered_semi_join
from quadmill.plans.key_ranges import filter_by_key_ranges
from quadmill.plans.partitioning import partition_by_key
from quadmill.plans.sizing import is_small
from quadmill.plans.staging import stage
from quadmill.schemas import DOCUMENT_KEY, VALUE_COLUMNS

VERSIONED_KEY = [*DOCUMENT_KEY, "doc_version"]


def normalise_documents(df: DataFrame) -> DataFrame:
    """Normalise a table with one row per document to the format all operators expect: arrays without nulls."""
    return df.select(
        *VERSIONED_KEY,
        clean_values("text_values").alias("text_values"),
        clean_entries("props").alias("props"),
    )


def subject_entries(statements: DataFrame, properties: Iterable[str] = ()) -> DataFrame:
    """Return one entry per distinct literal triple, merging each subject's graphs into the default context."""
    triples = distinct_triples(literals(statements, properties))
    return extract_literal_entries(triples.withColumn("g", lit(None).cast("string")))


def build_subject_documents(
    statements: DataFrame, properties: Iterable[str] = ()
) -> DataFrame:
    """Build one document per subject. Every triple contributes to ``text_values``, so it may contain duplicates."""
    documents = _build_new_documents(subject_entries(statements, properties))
    return documents.withColumn("text_values", sort_array("props.literal"))


def build_context_documents(
    statements: DataFrame, properties: Iterable[str] = ()
) -> DataFrame:
    """Build one document per subject and graph, deduplicating the values in every field."""
    documents = _build_new_documents(
        extract_literal_entries(statements, properties).distinct()
    )
    return documents.withColumn(
        "text_values", sort_array(array_distinct("props.literal"))
    )


def merge_entries(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Add missing entries to their documents and, independently, missing literals to ``text_values``.

    Returns only the changed or newly created documents. Nothing is removed, so the merge is order-independent and
    idempotent.
    """
    return _build_changed_documents(
        _compare_value_counts(documents, entries).withColumn(
            "copies", greatest("stored", lit(1))
        )
    )


def merge_in_sequence(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge like `merge_entries`, for requests ordered by ``seq`` that may each increment the version.

    A request increments the version if it is the first to add a missing value, or the first for a document that does
    not exist yet. An entry with a null literal represents a request with no entries.
    """
    value_counts = stage(
        _compare_value_counts(documents, entries, F.min("seq").alias("seq"))
    )
    insert_seq = when(expr("stored = 0 AND literal IS NOT NULL"), col("seq"))
    created_empty = ~F.min("seq").eqNullSafe(F.min(insert_seq))
    version = coalesce(
        F.max("doc_version"), created_empty.cast("long")
    ) + countDistinct(insert_seq)
    versions = value_counts.groupBy(*DOCUMENT_KEY).agg(version.alias("doc_version"))
    values = salted_join(value_counts.drop("doc_version"), versions, DOCUMENT_KEY)
    return assemble_documents(values.withColumn("copies", greatest("stored", lit(1))))


def replace_entries(
    documents: DataFrame,
    entries: DataFrame,
    distinct: bool = False,
    keys: DataFrame | None = None,
    count: int | None = None,
) -> DataFrame:
    """Overwrite the content of each referenced document with the given entries, writing one text value per entry.

    Returns only the changed or newly created documents. An entry with a null literal represents an empty document.
    With ``distinct``, values are deduplicated within each field. To scan the entries only once, pass both ``keys``
    (exactly the document keys they reference) and ``count`` (their approximate row count).
    """
    copies = least("supplied", lit(1)) if distinct else col("supplied")
    matched_documents = select_documents(documents, entries if keys is None else keys)
    return _build_changed_documents(
        _compare_value_counts_by_document(matched_documents, entries, count).withColumn(
            "copies", copies
        )
    )


def select_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key appears in ``keys``."""
    return filtered_semi_join(
        filter_by_key_ranges(documents, keys, "uri"), keys, DOCUMENT_KEY
    )


def in_scope(scope: Column, requested_context: Column) -> Column:
    """Check whether ``context`` is in scope: one ``graph`` (null for the default), any ``named`` graph, or all."""
    context = col("context")
    return (
        when(scope == "graph", context.eqNullSafe(requested_context))
        .when(scope == "named", context.isNotNull())
        .otherwise(True)
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per value occurrence. An empty document yields one row with a null literal."""
    return documents.select(*VERSIONED_KEY, inline_outer(_all_values()))


def count_values(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """Count the ``copies`` of each distinct value per document. A document with no values yields one row with 0."""
    values = _all_values() if with_text else col("props")
    return documents.select(*VERSIONED_KEY, inline_outer(count_entries(values))).fillna(
        0, ["copies"]
    )


def assemble_documents(values: DataFrame) -> DataFrame:
    """Build documents from value counts. This is the inverse of `count_values`."""
    return _aggregate_documents(values.withColumn("changed", lit(False))).drop(
        "changed"
    )


def summarise_documents(documents: DataFrame) -> DataFrame:
    """Return each document's entry, property and text value counts, and its minimum and maximum literal."""
    return documents.selectExpr(
        *VERSIONED_KEY,
        "bigint(size(props)) AS entries",
        "bigint(size(array_distinct(props.property))) AS properties",
        "bigint(size(text_values)) AS text_count",
        "array_min(props.literal) AS first_literal",
        "array_max(props.literal) AS last_literal",
    )


def fetch_by_key(documents: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each lookup on ``uri`` and ``context`` to the `count_values` rows for that document's entries."""
    value_counts = count_values(
        prefilter(documents, lookups, DOCUMENT_KEY), with_text=False
    )
    return salted_join(lookups, value_counts, DOCUMENT_KEY)


def fetch_by_subject(documents: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each lookup on ``uri`` to the `summarise_documents` rows for that subject across all contexts."""
    return salted_join(
        lookups, summarise_documents(prefilter(documents, lookups, ["uri"])), ["uri"]
    )


def property_usage(documents: DataFrame) -> DataFrame:
    """Return each property's field name, document, entry and distinct literal counts, and max entries per document."""
    fields = documents.select(inline(group_entries(col("props"))))
    entry_counts = fields.selectExpr("property", "bigint(size(values)) AS width")
    usage = entry_counts.groupBy("property").agg(
        F.count("*").alias("documents"),
        F.sum("width").alias("entries"),
        F.max("width").alias("widest"),
    )
    cardinality = (
        documents.select(inline("props"))
        .groupBy("property")
        .agg(countDistinct("literal").alias("literals"))
    )
    return usage.join(cardinality, "property").select(
        "property",
        field_name("property").alias("field_name"),
        "documents",
        "entries",
        "literals",
        "widest",
    )


def audit_documents(documents: DataFrame, statements: DataFrame) -> DataFrame:
    """Reconcile documents with the statements' literals, returning the ``missing``, ``orphan`` and ``stale`` keys."""
    stored = documents.select(
        *DOCUMENT_KEY, inline_outer("props"), lit(True).alias("stored")
    )
    expected = extract_literal_entries(statements).withColumn("stored", lit(False))
    status = expr(
        "CASE WHEN NOT stored THEN 'missing' WHEN NOT expected THEN 'orphan'"
        " WHEN absent_entries + extra_entries > 0 THEN 'stale' END"
    )
    return (
        stored.unionByName(expected)
        .groupBy(*DOCUMENT_KEY, *VALUE_COLUMNS)
        .agg(F.max("stored").alias("stored"), F.max(~col("stored")).alias("expected"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("count_if(NOT stored)").alias("absent_entries"),
            expr("count_if(NOT expected AND literal IS NOT NULL)").alias(
                "extra_entries"
            ),
            F.max("stored").alias("stored"),
            F.max("expected").alias("expected"),
        )
        .select(
            *DOCUMENT_KEY, status.alias("status"), "absent_entries", "extra_entries"
        )
        .where("status IS NOT NULL")
    )


def _all_values() -> Column:
    return concat(
        transform("text_values", lambda literal: entry(None, literal)), "props"
    )


def _compare_value_counts(
    documents: DataFrame, entries: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count the ``stored`` and ``supplied`` occurrences of each value in the documents the entries reference."""
    stored = flatten(select_documents(documents, entries))
    supplied = entries.withColumn(
        "property", explode(array("property", lit(None).cast("string")))
    )
    return _count_stored_and_supplied(union_all([stored, supplied]), *extra_aggs)


def _compare_value_counts_by_document(
    matched_documents: DataFrame, entries: DataFrame, count: int | None
) -> DataFrame:
    """Count like `_compare_value_counts`, for entries that are all written to their document's row.

    Partitioning by document key lets counting and document assembly share one shuffle.
    """
    combined = union_all(
        [matched_documents, entries.select(*DOCUMENT_KEY, *VALUE_COLUMNS)]
    )
    if is_small(combined):
        combined = combined.repartition(*DOCUMENT_KEY)
    else:
        # Estimate 4 rows per entry: the new entry and the one it replaces, each in its own and the catch-all field.
        combined = partition_by_key(
            combined, DOCUMENT_KEY, 4 * (entries.count() if count is None else count)
        )
    supplied = array(struct(*VALUE_COLUMNS), entry(None, col("literal")))
    values = when(col("doc_version").isNull(), supplied).otherwise(_all_values())
    return _count_stored_and_supplied(
        combined.select(*VERSIONED_KEY, inline_outer(values))
    )


def _count_stored_and_supplied(values: DataFrame, *extra_aggs: Column) -> DataFrame:
    return values.groupBy(*DOCUMENT_KEY, *VALUE_COLUMNS).agg(
        F.max("doc_version").alias("doc_version"),
        F.count("doc_version").alias("stored"),
        count_if(col("doc_version").isNull()).alias("supplied"),
        *extra_aggs,
    )


def _build_new_documents(entries: DataFrame) -> DataFrame:
    return assemble_documents(
        entries.selectExpr("*", "1L AS copies", "1L AS doc_version")
    )


def _build_changed_documents(value_counts: DataFrame) -> DataFrame:
    return (
        _aggregate_documents(
            value_counts.withColumn("changed", col("copies") != col("stored"))
        )
        .where("changed")
        .drop("changed")
    )


def _aggregate_documents(values: DataFrame) -> DataFrame:
    """Aggregate values into documents, repeating each value ``copies`` times.

    The version is 1 if none of a document's values has a ``doc_version``. Otherwise it is incremented if any value is
    flagged as ``changed``.
    """
    values = values.withColumn("changed", col("changed") & col("literal").isNotNull())
    is_text = col("property").isNull()

    def collect_sorted(condition: Column, item: Column) -> Column:
        copies = array_repeat(item, col("copies").cast("int"))
        return sort_array(
            F.flatten(
                collect_list(when(condition & col("literal").isNotNull(), copies))
            )
        )

    return (
        values.groupBy(*hash_prefixed_keys(*DOCUMENT_KEY))
        .agg(
            expr("coalesce(max(doc_version) + bigint(max(changed)), 1)").alias(
                "doc_version"
            ),
            collect_sorted(is_text, col("literal")).alias("text_values"),
            collect_sorted(~is_text, struct(*VALUE_COLUMNS)).alias("props"),
            expr("max(changed) OR max(doc_version) IS NULL").alias("changed"),
        )
        .drop("_hash")
    )
