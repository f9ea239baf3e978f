"""The persisted inverted index for full-text search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmill.operators.documents import select_documents
from quadmill.operators.postings import (
    POSTING_KEY,
    POSTINGS_SCHEMA,
    TOTALS_SCHEMA,
    Postings,
    build_postings,
    compute_field_totals,
)
from quadmill.plans.joins import union_all
from quadmill.plans.partitioning import partition_by_range
from quadmill.plans.staging import scratch_scope, stage_with_count, write_table
from quadmill.schemas import DOCUMENT_KEY
from quadmill.storage.keyed_table import KeyedTable
from quadmill.storage.layers import Snapshot
from quadmill.storage.search_index import SearchIndex

_INDEXED_LAYERS_KEY = "document_layers"


class PostingsTable(KeyedTable):
    """A Parquet-backed `TextIndex`, sorted by field and token so a search reads only the row groups for its terms.

    The latest layer also stores the per-field totals used for scoring.
    """

    def __init__(self, spark: SparkSession, location: str, max_layers: int = 8):
        super().__init__(
            spark, location, POSTINGS_SCHEMA, DOCUMENT_KEY, max_layers=max_layers
        )

    def rebuild(self, documents: DataFrame) -> None:
        self.overwrite(build_postings(documents))

    def update(self, documents: DataFrame, keys: DataFrame) -> None:
        """Incrementally index ``documents``, replacing the existing postings for ``keys``."""
        self.upsert(build_postings(documents), keys)

    def follow(self, index: SearchIndex) -> None:
        """Sync with a search index: incrementally if its changed keys are still available, otherwise by a rebuild."""
        indexed_layers = self.snapshot().notes.get(_INDEXED_LAYERS_KEY, [])
        notes = {_INDEXED_LAYERS_KEY: list(index.snapshot().layers)}
        if indexed_layers == notes[_INDEXED_LAYERS_KEY]:
            return
        keys = index.changed_keys(since=indexed_layers)
        if keys is None:
            self.overwrite(build_postings(index.documents()), notes)
        else:
            self.upsert(
                build_postings(select_documents(index.documents(), keys)),
                keys,
                notes=notes,
            )

    def totals(self) -> DataFrame:
        return self._read(self.snapshot().layers[-1:], "totals", TOTALS_SCHEMA)

    def frequencies(self, terms: DataFrame) -> DataFrame:
        return self._current().frequencies(terms)

    def weights(self, terms: DataFrame) -> DataFrame:
        return self._current().weights(terms)

    def occurrences(self, terms: DataFrame) -> DataFrame:
        return self._current().occurrences(terms)

    def postings(self, fields: DataFrame) -> Postings:
        return self._current().postings(fields)

    def _current(self) -> Postings:
        return Postings(self.rows(), self.totals())

    def _write_rows(
        self, layer: str, df: DataFrame, *additional_totals: DataFrame
    ) -> DataFrame:
        with scratch_scope(self.spark):
            # Stage the postings first: a sort scans its input twice, which would repeat the tokenisation.
            staged_df, row_count = stage_with_count(df)
            sorted_df = partition_by_range(
                staged_df, POSTING_KEY, row_count
            ).sortWithinPartitions(*POSTING_KEY)
            written_df = write_table(sorted_df, self._path(layer, "rows"))
        grouped_totals = union_all(
            [compute_field_totals(written_df), *additional_totals]
        ).groupBy("property")
        totals_df = grouped_totals.agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
        )
        write_table(totals_df.where("documents > 0"), self._path(layer, "totals"))
        return written_df

    def _write_change(
        self, base: Snapshot, layer: str, df: DataFrame, keys: DataFrame
    ) -> None:
        replaced_totals_df = compute_field_totals(
            select_documents(self._rows_at(base), keys)
        )
        decrements_df = replaced_totals_df.selectExpr(
            "property", "-documents AS documents", "-tokens AS tokens"
        )
        self._write_rows(layer, df, self.totals(), decrements_df)
