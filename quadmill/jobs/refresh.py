"""Synchronise a quad store and a search index with a full snapshot of a set of resources."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from quadmill.operators.documents import (
    replace_entries,
    select_documents,
    summarise_documents,
)
from quadmill.operators.statements import diff_statements, extract_literal_entries
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import null_safe_join, filtered_semi_join
from quadmill.plans.key_ranges import filter_by_key_ranges
from quadmill.plans.staging import (
    HIGH_COMPRESSION_CODEC,
    stage,
    stage_with_count,
    stage_measured,
)
from quadmill.schemas import DOCUMENT_KEY
from quadmill.storage.quad_store import QuadStore
from quadmill.storage.search_index import SearchIndex


def refresh_resources(
    store: QuadStore, index: SearchIndex, incoming: DataFrame
) -> DataFrame:
    """Replace the stored statements of each (subject, graph) pair in ``incoming`` with its incoming statements.

    Each pair's search document is overwritten with its distinct literals, or deleted if there are none. Other resources
    are unchanged. Returns, per ``uri`` and ``context``, the number of statements ``added``, ``removed`` and ``kept``,
    and the document's version and entry count. The store and the index are each updated atomically and only if they
    differ from the input, so an interrupted run is safe to retry.
    """
    resource_keys, incoming_metrics = stage_measured(
        incoming.groupBy("s", "g").count(), statements=F.sum("count")
    )
    candidates = filter_by_key_ranges(store.statements(), incoming, "s")
    stored, stored_count = stage_with_count(
        filtered_semi_join(candidates, resource_keys, ["s", "g"]),
        HIGH_COMPRESSION_CODEC,
    )
    side = col("side")
    is_entry = (side != "store") & (col("o_kind") == "literal")
    diff, diff_metrics = stage_measured(
        diff_statements(
            incoming,
            stored,
            staged=True,
            count=stored_count + (incoming_metrics["statements"] or 0),
        ),
        HIGH_COMPRESSION_CODEC,
        entries=count_if(is_entry),
    )
    resources = stage(
        diff.groupBy(col("s").alias("uri"), col("g").alias("context")).agg(
            count_if(side == "files").alias("added"),
            count_if(side == "store").alias("removed"),
            count_if(side == "both").alias("kept"),
            bool_or(is_entry).alias("has_literals"),
        )
    )
    existing_docs = index.documents()
    entries = extract_literal_entries(diff.where(side != "store"))
    upsert_keys = resources.where("has_literals")
    replaced = replace_entries(
        existing_docs,
        entries,
        distinct=True,
        keys=upsert_keys,
        count=diff_metrics["entries"],
    )
    deleted = select_documents(existing_docs, resources.where("NOT has_literals"))
    update_store = partial(
        store.revise, diff.where(side == "files"), diff.where(side == "store")
    )
    run_concurrently(
        store.spark, [update_store, partial(index.revise, replaced, deleted)]
    )

    doc_summaries = summarise_documents(index.documents()).select(
        *DOCUMENT_KEY, "doc_version", "entries"
    )
    return null_safe_join(
        resources.drop("has_literals"),
        select_documents(doc_summaries, resources),
        DOCUMENT_KEY,
        "left",
    )
