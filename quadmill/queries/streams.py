"""Streaming jobs, each backfilled from a full table in three batches, with a query restart between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.streaming import StreamingQuery

from quadmill.operators.documents import count_values, summarise_documents
from quadmill.plans.sizing import get_input_bytes
from quadmill.queries.common import resolve_output_dir, read_delivery, read_documents
from quadmill.schemas import TABLE_SCHEMAS
from quadmill.sources.tables import read_table
from quadmill.storage.append_log import AppendLog
from quadmill.storage.counter_table import CounterTable
from quadmill.storage.keyed_table import KeyedTable
from quadmill.storage.quad_store import QuadStore
from quadmill.storage.search_index import SearchIndex
from quadmill.streaming import search, statements
from quadmill.streaming.feeds import FileStreamSource, backfill

INPUT_BYTES_PER_STATE_PARTITION = 256 << 20


def stream_bulk_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream dump lines into a store, and return its statements. Blank nodes are scoped by file ID."""
    output_dir = resolve_output_dir(spark, output)
    store = QuadStore(spark, f"{output_dir}/store")
    delivery = read_delivery(spark, data_dir, scope=concat(lit("f"), "file_id"))
    _backfill(
        spark,
        data_dir,
        "rdf_lines",
        output_dir,
        partial(statements.load_lines, delivery=delivery, store=store),
    )
    return store.statements()


def stream_cardinalities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the counters from a deduplicated statement stream, and return them."""
    output_dir = resolve_output_dir(spark, output)
    counter_table = CounterTable(spark, f"{output_dir}/counters")
    _backfill(
        spark,
        data_dir,
        "quads",
        output_dir,
        partial(statements.count_new_statements, counters=counter_table),
    )
    return counter_table.counters()


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate volume by issue date and graph, including late-arriving rows, and return the totals."""
    output_dir = resolve_output_dir(spark, output)
    volume = KeyedTable(
        spark, f"{output_dir}/volume", statements.VOLUME_SCHEMA, statements.VOLUME_KEY
    )
    _backfill(
        spark,
        data_dir,
        "quads",
        output_dir,
        partial(statements.track_daily_volume, volume=volume),
    )
    return volume.rows()


def stream_fulltext_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge incoming literals into the search index, and return the value counts for all documents."""
    output_dir = resolve_output_dir(spark, output)
    index = SearchIndex(
        spark, f"{output_dir}/documents", seed=read_documents(spark, data_dir)
    )
    _backfill(
        spark,
        data_dir,
        "quads",
        output_dir,
        partial(search.merge_literals, index=index),
    )
    return count_values(index.documents())


def stream_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply incoming write requests, handling late arrivals and duplicates, and summarise each final document."""
    output_dir = resolve_output_dir(spark, output)
    initial_documents = read_documents(spark, data_dir)
    index = SearchIndex(spark, f"{output_dir}/documents", seed=initial_documents)
    _backfill(
        spark,
        data_dir,
        "doc_changes",
        output_dir,
        partial(search.follow_changes, index=index, original=initial_documents),
    )
    return summarise_documents(index.documents()).drop("properties")


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match incoming literals against saved searches, emit one alert per search and document, and return the alerts."""
    output_dir = resolve_output_dir(spark, output)
    alerts = AppendLog(spark, f"{output_dir}/alerts", search.ALERT_SCHEMA)
    requests = read_table(spark, data_dir, "search_requests").where("kind = 'terms'")
    _backfill(
        spark,
        data_dir,
        "quads",
        output_dir,
        partial(search.raise_alerts, requests=requests, alerts=alerts),
    )
    return alerts.rows()


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    job: Callable[[FileStreamSource], StreamingQuery],
) -> None:
    df = read_table(spark, data_dir, table)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_input_bytes(df) // INPUT_BYTES_PER_STATE_PARTITION,
    )
    source = FileStreamSource(
        spark,
        f"{folder}/inbox",
        TABLE_SCHEMAS[table],
        f"{folder}/checkpoint",
        state_partitions=num_partitions,
    )
    backfill(df, source, job)
