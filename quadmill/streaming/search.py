"""Streaming jobs that update the search index and match saved searches against incoming literals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, lit
from pyspark.sql.streaming import StreamingQuery

from quadmill.functions.text import distinct_tokens
from quadmill.operators.changes import apply_changes
from quadmill.operators.documents import select_documents
from quadmill.operators.histories import IS_RESET
from quadmill.operators.search import HIT_KEY
from quadmill.operators.statements import extract_literal_entries
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import null_safe_join, salted_join
from quadmill.plans.staging import stage
from quadmill.schemas import DOCUMENT_KEY
from quadmill.storage.append_log import AppendLog
from quadmill.storage.layers import Batch
from quadmill.storage.search_index import SearchIndex
from quadmill.streaming.feeds import FileStreamSource, deduplicate_stream

ALERT_SCHEMA = "request_id bigint, uri string, context string"


def merge_literals(feed: FileStreamSource, index: SearchIndex) -> StreamingQuery:
    """Merge literals from incoming statements into their documents."""
    return feed.each_batch(extract_literal_entries(feed.stream()), index.merge)


def follow_changes(
    feed: FileStreamSource, index: SearchIndex, original: DataFrame
) -> StreamingQuery:
    """Apply write requests to the index in sequence order, handling late and duplicate requests.

    Every request is logged, sorted by key so each batch reads only the relevant part of the log. If all new requests
    for a document follow its logged requests, they are applied to its current state. Otherwise, the document is rebuilt
    by replaying its log from the ``original`` document or from the last unconditional delete before the new requests.
    """
    log = AppendLog(
        feed.spark,
        f"{index.location}/requests",
        f"{feed.schema}, batch bigint",
        order=DOCUMENT_KEY,
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if index.snapshot().includes(batch):
            return
        history_df = stage(
            select_documents(
                log.rows().where(col("batch") < batch.number).drop("batch"), batch_df
            )
        )
        append_to_log = partial(
            log.append,
            batch_df.withColumn("batch", lit(batch.number).cast("long")),
            batch,
        )
        _, replay_keys = run_concurrently(
            feed.spark,
            [
                append_to_log,
                lambda: stage(_find_out_of_order_keys(batch_df, history_df)),
            ],
        )
        current_docs = null_safe_join(
            select_documents(index.documents(), batch_df),
            replay_keys,
            DOCUMENT_KEY,
            "anti",
        )
        base_docs = stage(
            current_docs.unionByName(select_documents(original, replay_keys))
        )
        replay_df = salted_join(history_df, replay_keys, DOCUMENT_KEY).where(
            "coalesce(seq >= last_reset, true)"
        )
        index.record(
            apply_changes(
                base_docs, batch_df.unionByName(replay_df.drop("last_reset"))
            ),
            batch,
        )

    return feed.each_batch(feed.stream(), process_batch)


def _find_out_of_order_keys(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return keys with an incoming request that is not newer than all logged ones, plus the prior ``last_reset``."""
    min_seq_df = batch_df.groupBy(*DOCUMENT_KEY).agg(F.min("seq").alias("first_new"))
    return (
        salted_join(history_df, min_seq_df, DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("bool_or(seq >= first_new)").alias("overtaken"),
            expr(f"max(seq) FILTER (WHERE {IS_RESET} AND seq < first_new)").alias(
                "last_reset"
            ),
        )
        .where("overtaken")
        .drop("overtaken")
    )


def raise_alerts(
    feed: FileStreamSource, requests: DataFrame, alerts: AppendLog
) -> StreamingQuery:
    """Append a row to ``alerts`` the first time a document receives a literal containing all tokens of a request.

    Each request's longest token is the join key, so a literal is checked only against candidate requests.
    """
    saved_searches = requests.select(
        "request_id",
        col("property").alias("searched"),
        "subject",
        distinct_tokens("query_text").alias("wanted"),
    ).withColumn(
        "token",
        expr("array_max(transform(wanted, t -> struct(length(t), t AS token))).token"),
    )
    matches = (
        extract_literal_entries(feed.stream())
        .select(*DOCUMENT_KEY, "property", distinct_tokens("literal").alias("present"))
        .withColumn("token", explode_outer("present"))
        .join(saved_searches, "token")
        .where("coalesce(searched = property, true) AND coalesce(subject = uri, true)")
        .where("size(array_intersect(present, wanted)) = size(wanted)")
    )
    return feed.each_batch(
        deduplicate_stream(matches.select(*HIT_KEY)), alerts.append, mode="update"
    )
