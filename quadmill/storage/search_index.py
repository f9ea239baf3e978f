"""Search index backed by a keyed table of documents."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quadmill.operators.changes import ChangeResult, refused
from quadmill.operators.documents import merge_entries, replace_entries
from quadmill.plans.expressions import null_safe_isin
from quadmill.plans.joins import union_all
from quadmill.plans.staging import (
    HIGH_COMPRESSION_CODEC,
    scratch_scope,
    stage_with_count,
    write_table,
)
from quadmill.schemas import DOCUMENT_KEY, DOCUMENT_SCHEMA
from quadmill.storage.keyed_table import KeyedTable
from quadmill.storage.layers import Batch


class SearchIndex(KeyedTable):
    """Documents keyed by subject and graph. The first write creates the index, initialised from ``seed`` if given."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seed: DataFrame | None = None,
        max_layers: int = 8,
    ):
        super().__init__(
            spark, location, DOCUMENT_SCHEMA, DOCUMENT_KEY, seed, max_layers
        )

    def documents(self) -> DataFrame:
        return self.rows()

    def merge(self, entries: DataFrame, batch: Batch | None = None) -> None:
        """Merge entries into their documents, skipping those already present."""
        with scratch_scope(self.spark):
            self.revise(merge_entries(self.documents(), entries), batch=batch)

    def replace(self, entries: DataFrame) -> None:
        """Replace the entire content of each referenced document with the given entries."""
        with scratch_scope(self.spark):
            self.revise(replace_entries(self.documents(), entries))

    def revise(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Apply document upserts and deletes. Skip the write if there are none and the index already exists."""
        changes = (
            upserts
            if deletes is None
            else union_all([upserts, deletes.select(*DOCUMENT_KEY)])
        )
        staged_df, row_count = stage_with_count(changes, HIGH_COMPRESSION_CODEC)
        if row_count or not self.exists():
            self.upsert(staged_df.where("doc_version IS NOT NULL"), staged_df, batch)

    def record(
        self,
        result: ChangeResult,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Persist the result of write requests and write the rejected requests to a new table under ``refused``."""
        write_rejected = partial(
            write_table, refused(result.outcomes), self.side_table("refused")
        )
        self.upsert(
            result.documents, result.keys, batch, notes, alongside=[write_rejected]
        )

    def clear_contexts(self, contexts: Iterable[str | None]) -> None:
        """Delete all documents in the given graphs. ``None`` denotes the default graph."""
        self.overwrite(self.documents().where(~null_safe_isin("context", contexts)))

    def clear(self) -> None:
        """Delete all documents, preserving the index and its schema."""
        self.overwrite(self.documents().limit(0))
