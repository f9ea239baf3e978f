"""A dictionary-encoded statement store. Indexes and counters hold binary ids, and each load extends the dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quadmill.operators.dictionary import (
    TERM_COLUMNS,
    build_dictionary,
    decode_statements,
    encode_statements,
)
from quadmill.plans.joins import union_all
from quadmill.plans.staging import (
    HIGH_COMPRESSION_CODEC,
    insert_if_absent,
    create_empty_df,
)
from quadmill.schemas import string_schema
from quadmill.storage.quad_store import COUNTERS, QuadStore

DICTIONARY_SCHEMA = f"{string_schema(TERM_COLUMNS)}, term_id binary"


class StoreManifest(NamedTuple):
    """The names of a store's layers and dictionary files at a point in time. Loads only append to both."""

    layers: Sequence[str]
    dictionary_files: Sequence[str]


class EncodedStore(QuadStore):
    """A store whose ``s``, ``p``, ``o`` and ``g`` are term ids. Ids are hashes, so encoding needs no lookup."""

    object_columns = ("o",)
    column_type = "binary"

    def load(self, statements: DataFrame) -> int:
        """Encode and insert statements, and return the number of new ones.

        New terms are written first, so every stored id can be decoded even if the load is interrupted.
        """
        insert_if_absent(
            build_dictionary(statements).drop("uses"),
            self._dictionary_path(),
            ["term_id"],
            HIGH_COMPRESSION_CODEC,
        )
        return self.add(encode_statements(statements).toDF(*self.columns))

    def dictionary(self) -> DataFrame:
        if not self._files.exists(self._dictionary_path()):
            return create_empty_df(self.spark, DICTIONARY_SCHEMA)
        return self.spark.read.schema(DICTIONARY_SCHEMA).parquet(
            self._dictionary_path()
        )

    def contents(self) -> StoreManifest:
        return StoreManifest(
            self.snapshot().layers,
            [path.rpartition("/")[2] for path in self.dictionary().inputFiles()],
        )

    def term_uses(self, baseline: StoreManifest | None = None) -> DataFrame:
        """Return the dictionary with each term's occurrence count across all statement slots (``uses``).

        Given a ``baseline`` manifest from an earlier `contents` call, also include each term's ``known_before`` flag
        and ``uses_before`` count. Layers common to both versions are read only once.
        """
        current_layers = self.snapshot().layers
        baseline_layers = baseline.layers if baseline else []
        shared_df = self._slot_counts(
            [layer for layer in current_layers if layer in baseline_layers]
        )
        added_df = self._slot_counts(
            [layer for layer in current_layers if layer not in baseline_layers]
        )
        replaced_df = self._slot_counts(
            [layer for layer in baseline_layers if layer not in current_layers]
        )
        slot_counts_df = union_all(
            [
                shared_df.withColumn("n_before", col("n")),
                added_df,
                replaced_df.withColumnRenamed("n", "n_before"),
            ]
        )
        usage_df = slot_counts_df.groupBy("term_id").agg(
            F.sum("n").alias("uses"), F.sum("n_before").alias("uses_before")
        )
        baseline_files = baseline.dictionary_files if baseline else []
        in_baseline = (
            col("_metadata.file_name").isin(*baseline_files)
            if baseline_files
            else lit(False)
        )
        terms_df = self.dictionary().withColumn("known_before", in_baseline)
        term_counts_df = terms_df.join(usage_df, "term_id", "left").fillna(
            0, ["uses", "uses_before"]
        )
        return (
            term_counts_df
            if baseline
            else term_counts_df.drop("known_before", "uses_before")
        )

    def decoded(self, index: str = "SPOC") -> DataFrame:
        """Return the statements in an index with their term ids decoded."""
        return decode_statements(
            self.index(index).toDF(*(f"{slot}_id" for slot in self.columns)),
            self.dictionary(),
        )

    def _slot_counts(self, layers: Sequence[str]) -> DataFrame:
        """Return partial counts (``n``) per ``term_id``. Subjects have no counters, so they are read from SPOC."""
        subjects_df = self._in_small_splits(layers, "SPOC").selectExpr(
            "s AS term_id", "1L AS n"
        )
        term_id_expr = "CASE stat WHEN 'C' THEN g WHEN 'P' THEN p ELSE o END AS term_id"
        return subjects_df.union(
            self._in_small_splits(layers, COUNTERS).selectExpr(term_id_expr, "n")
        )

    def _dictionary_path(self) -> str:
        return f"{self.location}/dictionary"
