"""An append-only table that writes one layer per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quadmill.storage.layers import Batch, LayeredTables


class AppendLog(LayeredTables):
    """Append-only table that compacts its newer layers at ``max_layers``. Layers are sorted by ``order``, if given."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        max_layers: int = 32,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, location)
        self._schema = schema
        self._max_layers = max_layers
        self._order = order

    def rows(self) -> DataFrame:
        return self._read(self.snapshot().layers, "rows", self._schema)

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append ``df``, unless this batch has already been committed."""
        base = self.snapshot()
        if not base.includes(batch):
            layer = self._new_layer(base)
            retained_layers = self._layers_to_keep(base, self._max_layers)
            merged_df = self._read(
                base.layers[len(retained_layers) :], "rows", self._schema
            ).unionByName(df)
            (
                merged_df.orderBy(*self._order) if self._order else merged_df
            ).write.parquet(self._path(layer, "rows"))
            self._publish(base, [*retained_layers, layer], batch=batch)
