"""End-to-end load jobs. Each returns its output, read back from the store or the index."""

from __future__ import annotations

from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.functions.paths import MATCH_ALL_GLOB
from quadmill.functions.terms import BLANK_PREFIX
from quadmill.jobs import loads, refresh
from quadmill.jobs.load_series import finished_loads, run_loads
from quadmill.jobs.options import FullTextOptions, LoadOptions
from quadmill.operators.counters import diff_counters
from quadmill.operators.documents import count_values, flatten
from quadmill.operators.search import score_hits
from quadmill.plans.joins import union_all
from quadmill.queries.common import (
    mask_blank_node_labels,
    resolve_output_dir,
    read_delivery,
    read_documents,
    read_quads,
    terms,
)
from quadmill.sources.tables import read_table
from quadmill.storage.encoded_store import EncodedStore
from quadmill.storage.quad_store import QuadStore

SELECTED_SOURCE = "/upload/register/*, /upload/models/*.ttl,/upload/register/*.nt"
SELECTED_PROPERTIES = tuple(terms("name", "label", "altName", "description"))


class SimulatedFailure(Exception):
    """Raised to abort the first run of a failure recovery simulation."""


def bulk_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = MATCH_ALL_GLOB,
    strict: bool = False,
) -> DataFrame:
    """Load the source files into a new store, and return its counters and the size of each index."""
    options = LoadOptions(source, resolve_output_dir(spark, output), strict)
    store = loads.bulk_load(spark, options, read_delivery(spark, data_dir))
    return mask_blank_node_labels(union_all([store.counters(), store.index_sizes()]))


def bulk_load_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = MATCH_ALL_GLOB,
) -> DataFrame:
    """Append the source files to a store seeded with the previous loads, and return the counters that increased."""
    options = LoadOptions(source, resolve_output_dir(spark, output))
    store = QuadStore(spark, options.location)
    store.add(read_quads(spark, data_dir))
    initial_counters_df = store.counters()
    initial_layers = store.snapshot().layers
    loads.bulk_load(spark, options, read_delivery(spark, data_dir))
    return mask_blank_node_labels(
        diff_counters(
            initial_counters_df, store.counters(since=initial_layers), increments=True
        )
    )


def bulk_load_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the weekly loads, inject a failure partway through the middle one, resume, and return the load history."""
    quads_df = read_quads(spark, data_dir)
    store = QuadStore(spark, resolve_output_dir(spark, output))
    fail_at_version = quads_df.select("load_no").distinct().count() // 2
    write_counter = count()

    def fail_after_two_tables(_: str) -> None:
        if store.snapshot().version >= fail_at_version and next(write_counter) >= 2:
            raise SimulatedFailure

    with suppress(SimulatedFailure):
        run_loads(store, quads_df, fail_after_two_tables)
    reopened_store = QuadStore(spark, store.location)
    run_loads(reopened_store, quads_df)
    return finished_loads(reopened_store)


def bulk_load_encoded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load existing quads, then source files, into a dictionary-encoded store; return the dictionary after each."""
    store = EncodedStore(spark, resolve_output_dir(spark, output))
    store.load(read_quads(spark, data_dir))
    initial_contents = store.contents()
    store.load(read_delivery(spark, data_dir).read(f"{store.location}/quarantine"))
    return store.term_uses(initial_contents).selectExpr(
        "kind",
        f"IF(kind = 'bnode', '{BLANK_PREFIX}', term_value) AS term_value",
        "datatype",
        "lang",
        "IF(known_before, term_id, NULL) AS id_before",
        "term_id AS id_after",
        "uses_before",
        "uses AS uses_after",
    )


def refresh_resources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite each incoming resource in the store and index, and return change counts per resource."""
    store, index, _ = loads.Warehouse.at(spark, resolve_output_dir(spark, output))
    if not store.exists():
        store.add(read_quads(spark, data_dir))
    if not index.exists():
        index.overwrite(read_documents(spark, data_dir))
    incoming_df = read_delivery(spark, data_dir).read(f"{store.location}/quarantine")
    return mask_blank_node_labels(refresh.refresh_resources(store, index, incoming_df))


def fulltext_initial_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = MATCH_ALL_GLOB,
) -> DataFrame:
    """Insert or replace one document per subject in the source files, and return all document values."""
    return _load_into_existing_index(
        spark,
        data_dir,
        FullTextOptions(source, resolve_output_dir(spark, output), mode="initial"),
    )


def fulltext_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = MATCH_ALL_GLOB,
) -> DataFrame:
    """Merge literals from the source files into the index and return all document values."""
    return _load_into_existing_index(
        spark, data_dir, FullTextOptions(source, resolve_output_dir(spark, output))
    )


def fulltext_selected_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = SELECTED_SOURCE,
    properties: tuple[str, ...] | str = SELECTED_PROPERTIES,
) -> DataFrame:
    """Build an index from the selected files and properties, and return its values."""
    options = FullTextOptions(
        source, resolve_output_dir(spark, output), properties=properties
    )
    index = loads.fulltext_load(spark, options, read_delivery(spark, data_dir))
    return mask_blank_node_labels(flatten(index.documents()).drop("doc_version"))


def load_then_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = MATCH_ALL_GLOB,
) -> DataFrame:
    """Load and index the source files, then return the hit count and best score of each unfiltered term search."""
    options = FullTextOptions(source, resolve_output_dir(spark, output))
    warehouse = loads.load_warehouse(spark, options, read_delivery(spark, data_dir))
    requests_df = read_table(spark, data_dir, "search_requests").where(
        "kind = 'terms' AND property IS NULL AND subject IS NULL"
    )
    hit_stats_df = (
        score_hits(warehouse.postings, requests_df)
        .groupBy("request_id")
        .agg(F.count("*").alias("hits"), F.max("score").alias("best_score"))
    )
    return (
        requests_df.select("request_id")
        .join(hit_stats_df, "request_id", "left")
        .fillna(0, ["hits"])
    )


def _load_into_existing_index(
    spark: SparkSession, data_dir: str, options: FullTextOptions
) -> DataFrame:
    index = loads.fulltext_load(
        spark,
        options,
        read_delivery(spark, data_dir),
        seed=read_documents(spark, data_dir),
    )
    return mask_blank_node_labels(count_values(index.documents()))
