"""Streaming jobs that consume raw dump lines or parsed statements.

None of them uses a watermark: a statement may be redelivered or arrive months late, and must still count exactly once.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date
from pyspark.sql.streaming import StreamingQuery

from quadmill.operators.counters import count_statements
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.staging import stage
from quadmill.schemas import STATEMENT_COLUMNS
from quadmill.sources.delivery import RdfSource, select_statements
from quadmill.storage.append_log import AppendLog
from quadmill.storage.counter_table import CounterTable
from quadmill.storage.keyed_table import KeyedTable
from quadmill.storage.layers import Batch
from quadmill.storage.quad_store import QuadStore
from quadmill.streaming.feeds import FileStreamSource, deduplicate_stream

# Limit read amplification: every batch adds a layer to the store, and every lookup reads all layers.
MAX_STORE_LAYERS = 32
BAD_LINE_SCHEMA = (
    "file_id bigint, file_path string, line_no bigint, reason string, raw_text string"
)
VOLUME_KEY = ["issue_day", "g"]
VOLUME_SCHEMA = "issue_day date, g string, statements bigint, literals bigint, first_load int, last_load int"


def bad_lines(store: QuadStore) -> AppendLog:
    """Return the quarantine log for lines rejected by `load_lines`."""
    return AppendLog(store.spark, f"{store.location}/bad_lines", BAD_LINE_SCHEMA)


def load_lines(
    feed: FileStreamSource, delivery: RdfSource, store: QuadStore
) -> StreamingQuery:
    """Parse incoming lines from the RDF source files, store new statements and quarantine invalid lines."""

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        records = stage(replace(delivery, lines=lines).line_records())
        quarantine_rejects = partial(
            bad_lines(store).append, delivery.rejects(records), batch
        )
        run_concurrently(
            feed.spark,
            [quarantine_rejects, partial(store.add, select_statements(records))],
        )
        store.compact(MAX_STORE_LAYERS)

    return feed.each_batch(feed.stream(), process_batch)


def count_new_statements(
    feed: FileStreamSource, counters: CounterTable
) -> StreamingQuery:
    """Increment the counters on the first occurrence of each statement."""
    deduped_df = deduplicate_stream(feed.stream().select(*STATEMENT_COLUMNS)).drop("s")
    return feed.each_batch(
        deduped_df,
        lambda df, batch: counters.add(count_statements(df), batch),
        mode="update",
    )


def track_daily_volume(feed: FileStreamSource, volume: KeyedTable) -> StreamingQuery:
    """Maintain totals per issue date and graph. Each batch upserts only the changed rows, regardless of their age."""
    totals = (
        feed.stream()
        .groupBy(to_date("issued_at").alias("issue_day"), "g")
        .agg(
            count("*").alias("statements"),
            count_if(col("o_kind") == "literal").alias("literals"),
            F.min("load_no").alias("first_load"),
            F.max("load_no").alias("last_load"),
        )
    )
    return feed.each_batch(
        totals, lambda df, batch: volume.upsert(df, df, batch), mode="update"
    )
