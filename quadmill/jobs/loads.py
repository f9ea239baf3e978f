"""Load RDF files into a quad store, a search index, or both. All loads are idempotent."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quadmill.jobs.options import FullTextOptions, LoadOptions
from quadmill.operators.documents import subject_entries
from quadmill.operators.statements import extract_literal_entries
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.staging import scratch_scope
from quadmill.sources.delivery import RdfSource
from quadmill.storage.postings_table import PostingsTable
from quadmill.storage.quad_store import QuadStore
from quadmill.storage.search_index import SearchIndex

log = logging.getLogger(__name__)


class Warehouse(NamedTuple):
    """A quad store, its search documents and their inverted index, stored under one root location."""

    store: QuadStore
    index: SearchIndex
    postings: PostingsTable

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Warehouse:
        return cls(
            QuadStore(spark, f"{location}/store"),
            SearchIndex(spark, f"{location}/documents"),
            PostingsTable(spark, f"{location}/postings"),
        )


def bulk_load(
    spark: SparkSession, options: LoadOptions, rdf_source: RdfSource | None = None
) -> QuadStore:
    """Load RDF files into the store, creating it if needed. Rejected records go to its ``quarantine`` directory."""
    store = QuadStore(spark, options.location)
    quarantine_path = f"{store.location}/quarantine"
    with scratch_scope(spark):
        added_count = store.add(
            options.find_files(spark, rdf_source).read(quarantine_path, options.strict)
        )
    log.info("Added %d statements to %s", added_count, store.location)
    return store


def fulltext_load(
    spark: SparkSession,
    options: FullTextOptions,
    rdf_source: RdfSource | None = None,
    seed: DataFrame | None = None,
) -> SearchIndex:
    """Index the literals in RDF files. A missing index is created, starting from the ``seed`` documents if given.

    The ``incremental`` mode merges values into one document per subject and graph. The ``initial`` mode overwrites one
    document per subject, with all its graphs merged.
    """
    index = SearchIndex(spark, options.location, seed)
    quarantine_path = f"{index.location}/quarantine"
    with scratch_scope(spark):
        _index_literals(
            index,
            options.find_files(spark, rdf_source).read(quarantine_path, options.strict),
            options,
        )
    log.info("Indexed the literals in %s", index.location)
    return index


def load_warehouse(
    spark: SparkSession, options: FullTextOptions, rdf_source: RdfSource | None = None
) -> Warehouse:
    """Run the bulk and full-text loads from a single read of the files, and keep the inverted index in sync."""
    warehouse = Warehouse.at(spark, options.location)
    quarantine_path = f"{warehouse.store.location}/quarantine"
    with scratch_scope(spark):
        statements = options.find_files(spark, rdf_source).read(
            quarantine_path, options.strict
        )
        add_to_store = partial(warehouse.store.add, statements)
        added_count, _ = run_concurrently(
            spark,
            [
                add_to_store,
                partial(_update_search_indexes, warehouse, statements, options),
            ],
        )
    log.info("Added %d statements to %s", added_count, options.location)
    return warehouse


def _update_search_indexes(
    warehouse: Warehouse, statements: DataFrame, options: FullTextOptions
) -> None:
    _index_literals(warehouse.index, statements, options)
    warehouse.postings.follow(warehouse.index)


def _index_literals(
    index: SearchIndex, statements: DataFrame, options: FullTextOptions
) -> None:
    if options.mode == "initial":
        index.replace(subject_entries(statements, options.properties))
    else:
        index.merge(extract_literal_entries(statements, options.properties))
