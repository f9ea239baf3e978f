"""A standalone counter table for feeds whose statements are stored elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadmill.operators.counters import add_counters
from quadmill.schemas import COUNTER_SCHEMA
from quadmill.storage.layers import Batch, LayeredTables, Snapshot


class CounterTable(LayeredTables):
    """Counters stored as one layer of increments per batch. At ``max_layers``, the newer layers are summed into one.

    ``seed`` provides the initial counters until the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seed: DataFrame | None = None,
        max_layers: int = 8,
    ):
        super().__init__(spark, location)
        self._seed = seed
        self._max_layers = max_layers

    def counters(self) -> DataFrame:
        """Return the current totals, one row per counter."""
        snapshot = self.snapshot()
        increments_df = self._increments(snapshot)
        return (
            increments_df if len(snapshot.layers) == 1 else add_counters(increments_df)
        )

    def add(self, counts: DataFrame, batch: Batch) -> None:
        """Increment or create the counters in ``counts``, unless this batch has already been committed."""
        base = self.snapshot()
        if base.includes(batch):
            return
        layer = self._new_layer(base)
        retained_layers = self._layers_to_keep(base, self._max_layers)
        merged_df = add_counters(
            self._increments(base, skip=len(retained_layers)), counts
        )
        merged_df.write.parquet(self._path(layer, "counters"))
        self._publish(base, [*retained_layers, layer], batch=batch)

    def _increments(self, snapshot: Snapshot, skip: int = 0) -> DataFrame:
        if not snapshot.version and self._seed is not None:
            return self._seed
        return self._read(snapshot.layers[skip:], "counters", COUNTER_SCHEMA)
