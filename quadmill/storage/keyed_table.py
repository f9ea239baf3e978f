"""A table that supports upserts by key without rewriting or shuffling unchanged rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import union_all, filtered_anti_join
from quadmill.plans.staging import HIGH_COMPRESSION_CODEC, create_empty_df, write_table
from quadmill.storage.layers import Batch, LayeredTables, Snapshot


class KeyedTable(LayeredTables):
    """A merge-on-read table. Each layer stores its ``rows``, sorted by key so that key filters can skip files, and
    the ``replaced`` keys, which act as tombstones for earlier layers.

    An upsert that would exceed ``max_layers`` is compacted with the newer layers, or with all layers if they are
    similar in size. ``seed`` provides the initial rows until the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        seed: DataFrame | None = None,
        max_layers: int = 8,
    ):
        super().__init__(spark, location)
        self._schema = schema
        self._key = list(key)
        self._seed = create_empty_df(spark, schema) if seed is None else seed
        self._max_layers = max_layers

    def rows(self) -> DataFrame:
        return self._rows_at(self.snapshot())

    def changed_keys(self, since: Sequence[str]) -> DataFrame | None:
        """Return a superset of the keys changed after the layers in ``since``, or None after a full rewrite."""
        layers = self.snapshot().layers
        new_layers = [layer for layer in layers if layer not in since]
        return (
            self._replaced_keys(new_layers) if len(new_layers) < len(layers) else None
        )

    def overwrite(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Replace the entire table with ``df``."""
        base = self.snapshot()
        layer = self._new_layer(base)
        self._write_rows(layer, df)
        self._publish(base, [layer], notes)

    def upsert(
        self,
        df: DataFrame,
        keys: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
        alongside: Sequence[Callable] = (),
    ) -> None:
        """Replace the rows matching ``keys`` with ``df``. Keys with no row in ``df`` are deleted.

        The actions in ``alongside`` run concurrently with the write, which is committed only if they also succeed.
        """
        base = self.snapshot()
        if base.includes(batch):
            return
        layer = self._new_layer(base)
        retained_layers = self._layers_to_keep(base, self._max_layers)
        keys = keys.select(*self._key)
        df = filtered_anti_join(
            self._rows_at(base, skip=len(retained_layers)), keys, self._key
        ).unionByName(df)
        if retained_layers:
            keys = keys.unionByName(
                self._replaced_keys(base.layers[len(retained_layers) :])
            ).distinct()
            write_keys = partial(write_table, keys, self._path(layer, "replaced"))
            writes = [partial(self._write_change, base, layer, df, keys), write_keys]
        else:
            writes = [partial(self._write_rows, layer, df)]
        run_concurrently(self.spark, [*writes, *alongside])
        self._publish(base, [*retained_layers, layer], notes, batch)

    def _write_rows(self, layer: str, df: DataFrame) -> DataFrame:
        return write_table(
            df.orderBy(*self._key), self._path(layer, "rows"), HIGH_COMPRESSION_CODEC
        )

    def _write_change(
        self, base: Snapshot, layer: str, df: DataFrame, keys: DataFrame
    ) -> None:
        """Write a delta layer on top of ``base``. Subclasses that maintain totals also subtract the replaced rows."""
        self._write_rows(layer, df)

    def _replaced_keys(self, layers: Sequence[str]) -> DataFrame:
        return self._read(
            layers, "replaced", self._seed.select(*self._key).schema.toDDL()
        )

    def _rows_at(self, snapshot: Snapshot, skip: int = 0) -> DataFrame:
        """Return the live rows of a snapshot, excluding those in its first ``skip`` layers."""
        if not snapshot.layers:
            return self._seed
        live_dfs = [create_empty_df(self.spark, self._schema)]
        for position, layer in enumerate(snapshot.layers[skip:], skip):
            layer_df = self._read([layer], "rows", self._schema)
            if newer_layers := snapshot.layers[position + 1 :]:
                layer_df = filtered_anti_join(
                    layer_df, self._replaced_keys(newer_layers), self._key
                )
            live_dfs.append(layer_df)
        return union_all(live_dfs)
