"""The statement store: six sorted indexes and their counters, committed together so they stay consistent."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from quadmill.operators.counters import (
    add_counters,
    count_statements,
    subtract_counters,
)
from quadmill.operators.indexes import (
    GRAPH_INDEXES,
    INDEXES,
    in_index_order,
    select_index,
    sample_indexes,
    get_sort_key,
)
from quadmill.operators.statements import outside_graphs
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import KeyPrefilter, null_safe_join, prefilter, union_all
from quadmill.plans.key_ranges import filter_by_key_ranges
from quadmill.plans.partitioning import (
    partition_by_key,
    partition_by_range,
    distinct_in_order,
    create_small_split_session,
)
from quadmill.plans.sizing import is_small
from quadmill.plans.staging import (
    HIGH_COMPRESSION_CODEC,
    stage_with_count,
    stage_measured,
    write_measured,
    write_table,
)
from quadmill.schemas import OBJECT_COLUMNS
from quadmill.storage.layers import LayeredTables, Snapshot

COUNTERS = "counters"
# The tables derived from each index.
_DOWNSTREAM_TABLES = {
    "SPOC": ("POSC", "OSPC", "CSPO"),
    "POSC": ("CPOS", COUNTERS),
    "OSPC": ("COSP",),
}
# Called with the name of each table before it is written. Raising aborts the load and leaves the store unchanged.
WriteHook = Callable[[str], None]


class QuadStore(LayeredTables):
    """A quad store where each load appends one layer of new statements and counts without rewriting existing data."""

    object_columns: Sequence[str] = OBJECT_COLUMNS
    column_type = "string"

    @property
    def columns(self) -> list[str]:
        return ["s", "p", *self.object_columns, "g"]

    def index(self, name: str) -> DataFrame:
        return self._table(self.snapshot().layers, name)

    def statements(self) -> DataFrame:
        return self.index("SPOC")

    def size(self) -> int:
        return self.statements().count() if self.snapshot().layers else 0

    def counters(self, since: Sequence[str] = ()) -> DataFrame:
        """Return one row per counter. If ``since`` lists layers, count only what was loaded after them."""
        current_layers = self.snapshot().layers
        if not set(since) <= set(current_layers):
            raise ValueError(
                f"layers of {self.location} were rewritten in the meantime"
            )
        layers = [layer for layer in current_layers if layer not in since]
        df = self._table(layers, COUNTERS)
        if len(layers) < 2:
            return df
        return add_counters(
            df
            if is_small(df)
            else partition_by_key(df, df.drop("n").columns, df.count())
        )

    def index_sizes(self) -> DataFrame:
        """Return the row count (``n``) of each index (``stat``)."""
        layers = self.snapshot().layers
        return union_all(
            self._table(layers, name).selectExpr(f"'{name}' AS stat", "count(*) AS n")
            for name in INDEXES
        )

    def match(
        self,
        s: str | None = None,
        p: str | None = None,
        o: Sequence[str | None] | None = None,
        g: str | None = None,
    ) -> DataFrame:
        """Return the statements matching the given terms, using the best index for Parquet row group skipping.

        ``o`` is the object's (kind, value, datatype, language).
        """
        bound_slots = "".join(
            slot for slot, term in zip("SPOC", (s, p, o, g)) if term is not None
        )
        filters = {
            column: term
            for column, term in {"s": s, "p": p, "g": g}.items()
            if term is not None
        }
        if o is not None:
            filters.update(zip(self.object_columns, o, strict=True))
        df = self.index(select_index(bound_slots))
        for column, value in filters.items():
            df = df.where(col(column).eqNullSafe(value))
        return df

    def absent(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return the distinct statements in ``df`` that are not yet stored, with ``aggregates`` over their duplicates.

        Stored statements that cannot match are filtered out before the shuffle. ``df`` should be cheap to scan.
        """
        stored_df = prefilter(
            filter_by_key_ranges(self.statements(), df, "s"), df, self.columns
        )
        combined_df = partition_by_range(
            union_all([df, stored_df.withColumn("_stored", lit(True))]),
            self.columns,
            df.count(),
        )
        grouped_df = combined_df.groupBy(*self.columns).agg(
            count("_stored").alias("_stored"), *aggregates
        )
        return grouped_df.where("_stored = 0").drop("_stored")

    def add(self, statements: DataFrame) -> int:
        """Deduplicate and insert the statements that are not yet stored, and return the number inserted."""
        statements = statements.select(*self.columns)
        if not self.exists():
            return self.append(statements)
        new_df, new_count = stage_with_count(self.absent(statements))
        return self.append(new_df) if new_count else 0

    def append(
        self,
        new_df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        before_write: WriteHook | None = None,
    ) -> int:
        """Deduplicate and append statements known to be `absent`. ``notes`` are committed in the same snapshot."""
        base = self.snapshot()
        layers, row_count = self._write_layer(base, new_df, before_write)
        if layers or notes or not base.version:
            self._publish(base, [*base.layers, *layers], notes)
        return row_count

    def revise(self, new_df: DataFrame, deletes_df: DataFrame) -> None:
        """Atomically insert `absent` statements and delete stored ones. Layers without deletes are not rewritten.

        To avoid a global sort, affected layers are copied without the candidate matches of a `KeyPrefilter`.
        False positives are then written to an additional layer along with the new statements.
        """
        base = self.snapshot()
        deletes_df, metrics = stage_measured(
            deletes_df.select(*self.columns), HIGH_COMPRESSION_CODEC, keyed=count("s")
        )
        key_filter = KeyPrefilter(deletes_df, self.columns, metrics["rows"])
        layers = []
        insert_dfs = [new_df.select(*self.columns)]
        for layer in base.layers:
            stored_df = self._table([layer], "SPOC")
            # Null subjects fall outside every key range, so only prune when there are none.
            pruned_df = (
                filter_by_key_ranges(stored_df, deletes_df, "s")
                if metrics["keyed"] == metrics["rows"]
                else stored_df
            )
            if key_filter.suspects(pruned_df).isEmpty():
                layers.append(layer)
                continue
            candidates_df, candidate_count = stage_with_count(
                key_filter.suspects(stored_df)
            )
            false_positives_df, false_positive_count = stage_with_count(
                null_safe_join(candidates_df, deletes_df, self.columns, "anti")
            )
            if false_positive_count == candidate_count:
                layers.append(layer)
                continue
            insert_dfs.append(false_positives_df)
            if not key_filter.others(stored_df).isEmpty():
                layers.append(
                    self._filtered_layer(base, layer, key_filter.others, candidates_df)
                )
        if layers == list(base.layers) and new_df.isEmpty():
            return
        new_layers, _ = self._write_layer(base, union_all(insert_dfs))
        self._publish(base, [*layers, *new_layers])

    def compact(self, max_layers: int = 1) -> None:
        """Compact layers if there are more than ``max_layers``. By default, each index becomes a single sorted run."""
        base = self.snapshot()
        if len(base.layers) > max_layers:
            retained_layers = self._layers_to_keep(base, max_layers)
            compacted_layers, _ = self._write_layer(
                base, self._table(base.layers[len(retained_layers) :], "SPOC")
            )
            self._publish(base, [*retained_layers, *compacted_layers])

    def drop_graphs(self, graphs: Sequence[str]) -> None:
        """Delete the given named graphs, rewriting only the layers that contain them."""
        base = self.snapshot()
        layers = [
            self._layer_without_graphs(base, layer, list(graphs))
            for layer in base.layers
        ]
        if layers != list(base.layers):
            self._publish(base, layers)

    def _table(self, layers: Sequence[str], name: str) -> DataFrame:
        term_columns = (
            ["g", "p", *self.object_columns] if name == COUNTERS else self.columns
        )
        schema = ", ".join(f"{column} {self.column_type}" for column in term_columns)
        return self._read(
            layers,
            name,
            f"stat string, {schema}, n bigint" if name == COUNTERS else schema,
        )

    def _in_small_splits(self, layers: Sequence[str], name: str) -> DataFrame:
        """Read a table with small input splits, for stages that sort or aggregate each task's input."""
        df = self._table(layers, name)
        if is_small(df):
            return df
        session = create_small_split_session(self.spark)
        # Each file holds enough rows for one task, so never pack two into a split, however well they compress.
        session.conf.set(
            "spark.sql.files.openCostInBytes",
            session.conf.get("spark.sql.files.maxPartitionBytes"),
        )
        return LayeredTables(session, self.location)._read(
            layers, name, df.schema.toDDL()
        )

    def _write_layer(
        self,
        base: Snapshot,
        statements: DataFrame,
        before_write: WriteHook | None = None,
    ) -> tuple[list[str], int]:
        """Write a new layer and return ``([layer], row_count)``, or ``([], 0)`` if there are no statements.

        SPOC is written first so that the statements are computed only once. Every other table is derived from the
        index with the closest sort order, whose rows compress or pre-aggregate best in the shuffle. A single sample
        of the statements determines the range partition boundaries for all six indexes.
        """
        write_hook = before_write or (lambda table: None)
        layer = self._new_layer(base)
        write_hook("SPOC")
        statements = statements.select(*self.columns)
        samples = sample_indexes(statements)
        sorted_df = in_index_order(
            statements, "SPOC", collapse=distinct_in_order, sample=samples.get("SPOC")
        )
        _, metrics = write_measured(
            sorted_df,
            self._path(layer, "SPOC"),
            HIGH_COMPRESSION_CODEC,
            named=count("g"),
        )
        if not metrics["rows"]:
            return [], 0

        def write_derived_table(table: str, source_df: DataFrame) -> None:
            write_hook(table)
            if table == COUNTERS:
                df = count_statements(source_df, self.object_columns)
            else:
                row_count = metrics["named" if table in GRAPH_INDEXES else "rows"]
                df = in_index_order(
                    source_df, table, row_count, sample=samples.get(table)
                )
            df.write.parquet(
                self._path(layer, table), compression=HIGH_COMPRESSION_CODEC
            )
            if table in _DOWNSTREAM_TABLES:
                write_downstream_tables(table)

        def write_downstream_tables(index: str) -> None:
            source_df = self._in_small_splits([layer], index)
            run_concurrently(
                self.spark,
                [
                    partial(write_derived_table, table, source_df)
                    for table in _DOWNSTREAM_TABLES[index]
                ],
            )

        write_downstream_tables("SPOC")
        return [layer], metrics["rows"]

    def _layer_without_graphs(
        self, base: Snapshot, layer: str, graphs: list[str]
    ) -> str:
        removed_df = self._in_small_splits([layer], "CSPO").where(col("g").isin(graphs))
        if removed_df.isEmpty():
            return layer
        return self._filtered_layer(
            base, layer, partial(outside_graphs, graphs=graphs), removed_df
        )

    def _filtered_layer(
        self,
        base: Snapshot,
        layer: str,
        filter_fn: Callable[[DataFrame], DataFrame],
        removed_df: DataFrame,
    ) -> str:
        """Copy a layer with ``filter_fn`` applied and return its new name. ``removed_df`` holds the excluded rows."""
        new_layer = self._new_layer(base)

        def write_filtered_index(name: str) -> None:
            # Partition the output by source file to preserve each file's key range without a shuffle.
            index_df = self._in_small_splits([layer], name).withColumn(
                "file", xxhash64("_metadata.file_path")
            )
            sorted_df = filter_fn(index_df).sortWithinPartitions(
                "file", *get_sort_key(name, "o" in self.columns)
            )
            sorted_df.write.partitionBy("file").parquet(
                self._path(new_layer, name), compression=HIGH_COMPRESSION_CODEC
            )

        counters_df = self._in_small_splits([layer], COUNTERS)
        updated_counters_df = subtract_counters(
            counters_df, count_statements(removed_df, self.object_columns)
        )
        write_counters = partial(
            write_table,
            updated_counters_df,
            self._path(new_layer, COUNTERS),
            HIGH_COMPRESSION_CODEC,
        )
        run_concurrently(
            self.spark,
            [
                write_counters,
                *(partial(write_filtered_index, name) for name in INDEXES),
            ],
        )
        return new_layer
