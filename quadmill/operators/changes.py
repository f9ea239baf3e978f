"""Apply batches of write requests to the search index in ``seq`` order, with optimistic concurrency control.

``insert`` creates a missing document, ``replace`` creates or overwrites one, ``merge`` adds missing values, ``update``
overwrites the supplied properties and ``delete`` removes the document. The last two require ``expected_version`` to be
null or match the current version. A rejected request changes nothing and does not block other requests.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    inline_outer,
    max_by,
    min_by,
    sort_array,
    when,
)

from quadmill.functions.fields import clean_entries, entries_except
from quadmill.operators.documents import (
    VERSIONED_KEY,
    merge_in_sequence,
    select_documents,
    summarise_documents,
)
from quadmill.operators.histories import walk_histories, replay_hot_key_histories
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import (
    null_safe_join,
    salted_join,
    union_all,
    filtered_anti_join,
)
from quadmill.plans.sizing import REQUESTS_PER_TASK
from quadmill.plans.staging import stage, stage_with_count, stage_measured
from quadmill.schemas import DOCUMENT_KEY

REJECTED_OUTCOMES = ("conflict", "missing", "unknown_op")
_OUTCOME_COLUMNS = ["seq", *DOCUMENT_KEY, "op", "outcome", "doc_version"]


class ChangeResult(NamedTuple):
    """Result of a batch: ``documents`` replace the stored documents matching ``keys``; ``outcomes`` are per request."""

    documents: DataFrame
    keys: DataFrame
    outcomes: DataFrame


def refused(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(col("outcome").isin(*REJECTED_OUTCOMES)).selectExpr(
        "seq", *DOCUMENT_KEY, "op", "outcome AS reason"
    )


def replacement_entries(changes: DataFrame) -> DataFrame:
    """Return the entries of the latest ``replace`` request per key, or one row with a null literal if it has none."""
    latest = (
        changes.where("op = 'replace'")
        .groupBy(*DOCUMENT_KEY)
        .agg(max_by("props", "seq").alias("props"))
    )
    return latest.select(*DOCUMENT_KEY, inline_outer(clean_entries("props")))


def insert_documents(documents: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply the ``insert`` requests. Only the earliest request for a new key succeeds, so an aggregation is enough."""
    inserts = changes.where("op = 'insert'")
    stored = summarise_documents(select_documents(documents, inserts)).select(
        *VERSIONED_KEY, "entries"
    )
    earliest_inserts = inserts.groupBy(*DOCUMENT_KEY).agg(
        F.min("seq").alias("creator"),
        clean_entries(min_by("props", "seq")).alias("props"),
    )
    created = stage(
        null_safe_join(earliest_inserts, stored, DOCUMENT_KEY, "anti").selectExpr(
            *DOCUMENT_KEY,
            "1L AS doc_version",
            "sort_array(props.literal) AS text_values",
            "sort_array(props) AS props",
            "creator",
        )
    )
    final_summaries = union_all(
        [
            stored,
            created.selectExpr(
                *VERSIONED_KEY, "bigint(size(props)) AS entries", "creator"
            ),
        ]
    )
    outcomes = salted_join(
        inserts.select("seq", "op", *DOCUMENT_KEY).distinct(),
        final_summaries,
        DOCUMENT_KEY,
    ).withColumn("outcome", expr("IF(seq = creator, 'created', 'conflict')"))
    return ChangeResult(
        created.drop("creator"), created, outcomes.select(*_OUTCOME_COLUMNS, "entries")
    )


def delete_documents(documents: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply the ``delete`` requests. ``doc_version`` is the document's version at the time of the request.

    Deletes never increment a version, so the earliest request matching the stored version succeeds and an aggregation
    is enough.
    """
    deletes = changes.where("op = 'delete'").select(
        "seq", "op", *DOCUMENT_KEY, "expected_version"
    )
    earliest_deletes = deletes.groupBy(*DOCUMENT_KEY, "expected_version").agg(
        F.min("seq").alias("seq")
    )
    matched = stage(
        salted_join(
            earliest_deletes,
            select_documents(documents, deletes).select(*VERSIONED_KEY).distinct(),
            DOCUMENT_KEY,
        )
        .groupBy(*VERSIONED_KEY)
        .agg(
            expr(
                "min(seq) FILTER (WHERE coalesce(expected_version = doc_version, true))"
            ).alias("deleter")
        )
    )
    outcome = expr(
        "CASE WHEN doc_version IS NULL OR seq > deleter THEN 'missing'"
        " WHEN seq = deleter THEN 'deleted' ELSE 'conflict' END"
    )
    outcomes = (
        salted_join(deletes.distinct(), matched, DOCUMENT_KEY, "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "doc_version", when(col("outcome") != "missing", col("doc_version"))
        )
    )
    return ChangeResult(
        documents.limit(0),
        matched.where("deleter IS NOT NULL"),
        outcomes.select(*_OUTCOME_COLUMNS),
    )


def update_documents(documents: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply the ``update`` requests."""
    return apply_changes(documents, changes.where("op = 'update'"))


def apply_changes(documents: DataFrame, changes: DataFrame) -> ChangeResult:
    """Apply any mix of requests. ``doc_version`` and ``entries`` describe the document after each request.

    Merges cannot be rejected and produce no outcome row. Documents with a single request are handled by a join; only
    those with multiple requests are replayed in Python.
    """
    spark = changes.sparkSession
    replay_route = when(F.count("*") > REQUESTS_PER_TASK.of(spark), "hot").otherwise(
        "plain"
    )
    key_stats = changes.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("requests"),
        expr("max(seq) FILTER (WHERE op != 'merge')").alias("last_other"),
        when(F.min("seq") == F.max("seq"), "single")
        .otherwise(replay_route)
        .alias("route"),
    )
    key_stats, metrics = stage_measured(key_stats, routes=collect_set("route"))

    def process_route(route: str) -> tuple[DataFrame, DataFrame]:
        keys = key_stats.where(col("route") == route)
        handler = {
            "single": _apply_single_requests,
            "plain": walk_histories,
            "hot": partial(_apply_hot_key_requests, hot=keys),
        }[route]
        return handler(
            select_documents(documents, keys),
            salted_join(changes, keys, DOCUMENT_KEY, "semi"),
        )

    results = run_concurrently(
        spark,
        [partial(process_route, route) for route in metrics["routes"] or ["single"]],
    )
    final_documents, outcomes = map(union_all, zip(*results))
    return ChangeResult(
        final_documents,
        key_stats.select(*DOCUMENT_KEY),
        outcomes.where("op != 'merge'").select(*_OUTCOME_COLUMNS, "entries"),
    )


def _apply_single_requests(
    stored: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the final documents and the outcomes, assuming at most one distinct request per key."""
    supplied = clean_entries("props").alias("supplied")
    requests = changes.select(
        *DOCUMENT_KEY, "seq", "op", "expected_version", supplied
    ).distinct()
    joined = null_safe_join(requests, stored, DOCUMENT_KEY, "left").withColumns(
        {name: coalesce(name, array()) for name in ("props", "text_values")}
    )
    op = col("op")
    retained_props = expr(
        "filter(props, entry -> NOT array_contains(overwritten, entry.property))"
    )
    new_props = (
        when(
            op == "merge",
            concat("props", entries_except(col("supplied"), col("props"))),
        )
        .when(op == "update", concat(retained_props, "supplied"))
        .otherwise(col("supplied"))
    )
    text_sql = "IF(op = 'merge', concat(text_values, array_except(supplied.literal, text_values)), new_props.literal)"
    outcome_sql = """CASE
        WHEN op NOT IN ('insert', 'replace', 'merge', 'update', 'delete') THEN 'unknown_op'
        WHEN doc_version IS NULL THEN IF(op IN ('update', 'delete'), 'missing', 'created')
        WHEN op = 'insert' OR (op IN ('update', 'delete') AND expected_version != doc_version) THEN 'conflict'
        WHEN op = 'delete' THEN 'deleted'
        WHEN new_props = sort_array(props) AND new_text = sort_array(text_values) THEN 'unchanged'
        ELSE 'updated' END"""
    is_changed = "outcome IN ('created', 'updated')"
    results = stage(
        joined.withColumn(
            "overwritten", explode(array(array_distinct("supplied.property")))
        )
        .withColumn("new_props", sort_array(new_props))
        .withColumn("new_text", sort_array(expr(text_sql)))
        .withColumn("outcome", expr(outcome_sql))
        .selectExpr(
            "seq",
            *DOCUMENT_KEY,
            "op",
            "outcome",
            f"IF({is_changed}, coalesce(doc_version, 0) + 1, IF(outcome = 'deleted', NULL, doc_version)) AS doc_version",
            f"IF({is_changed}, new_text, text_values) AS text_values",
            f"IF({is_changed}, new_props, props) AS props",
        )
    )
    documents = results.where("doc_version IS NOT NULL").select(
        *VERSIONED_KEY, "text_values", "props"
    )
    return documents, results.selectExpr(
        *_OUTCOME_COLUMNS, "nvl2(doc_version, bigint(size(props)), NULL) AS entries"
    )


def _apply_hot_key_requests(
    stored: DataFrame, changes: DataFrame, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replay requests for hot keys. Trailing merges affect no other request's outcome, so they are aggregated instead."""
    hot_changes = salted_join(changes, hot, DOCUMENT_KEY)
    replayed, outcomes = replay_hot_key_histories(
        stored, hot_changes.where("seq <= last_other").select(*changes.columns), hot
    )
    return (
        _apply_merges(
            stage(replayed), hot_changes.where("coalesce(seq > last_other, true)")
        ),
        outcomes,
    )


def _apply_merges(documents: DataFrame, merges: DataFrame) -> DataFrame:
    entries, count = stage_with_count(
        merges.select(*DOCUMENT_KEY, "seq", inline_outer(clean_entries("props")))
    )
    if not count:
        return documents
    return filtered_anti_join(documents, entries, DOCUMENT_KEY).unionByName(
        merge_in_sequence(documents, entries)
    )
