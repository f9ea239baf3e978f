"""Versioned Parquet tables built from immutable layers.

A job writes a new *layer* (a directory of Parquet tables), then commits a small numbered *snapshot* file that lists
the active layers. Readers use the latest snapshot, so they never see partial output from a failed or interrupted job.
Each location supports one writer at a time. On object stores, where renames are not atomic, callers must enforce this.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quadmill.filesystem import FileSystem
from quadmill.plans.staging import create_empty_df


class Batch(NamedTuple):
    """A numbered batch of a feed. Snapshots record each feed's last committed batch to make writes idempotent."""

    feed: str
    number: int

    @classmethod
    def of_files(cls, files: Sequence[str]) -> Batch:
        """Identify a set of files as a single batch. Paths must be fully qualified, as in ``DataFrame.inputFiles``."""
        return cls(
            hashlib.sha256("\0".join(sorted(files)).encode()).hexdigest()[:32], 0
        )


@dataclass(frozen=True)
class Snapshot:
    version: int = 0
    layers: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and batch.feed in self.notes
            and self.notes[batch.feed] >= batch.number
        )


class LayeredTables:
    """Base class that manages the layers and snapshots at a storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = FileSystem(spark)

    def exists(self) -> bool:
        return self._files.exists(self._snapshot_path(1))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Uses binary search because streaming jobs create too many snapshots to list."""
        upper_bound = 1
        while self._files.exists(self._snapshot_path(upper_bound)):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda v: not self._files.exists(self._snapshot_path(v)),
        )
        return (
            Snapshot(**json.loads(self._files.read_text(self._snapshot_path(version))))
            if version
            else Snapshot()
        )

    def unused_layers(self) -> list[str]:
        """List superseded and uncommitted layer directories. They can be deleted once no job reads or writes them."""
        active_layers = set(self.snapshot().layers)
        layer_paths = (
            entry.path for entry in self._files.glob(f"{self.location}/layers/*")
        )
        return sorted(
            path for path in layer_paths if path.rpartition("/")[2] not in active_layers
        )

    def side_table(self, kind: str) -> str:
        """Return a unique path under the location for a job's side output, such as rejected requests."""
        return f"{self.location}/{kind}/{uuid.uuid4().hex}"

    def _snapshot_path(self, version: int) -> str:
        return f"{self.location}/snapshots/{version:010d}.json"

    def _new_layer(self, base: Snapshot) -> str:
        return f"{base.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _layers_to_keep(self, base: Snapshot, max_layers: int) -> list[str]:
        """Return the oldest layers to retain, fewer than ``max_layers``. The rest must be merged into the next layer.

        Once compaction is needed, it also includes each older layer that is at most twice the combined size of those
        already selected. Layer sizes therefore decrease geometrically, which keeps write amplification logarithmic.
        """
        retained_layers = list(base.layers)
        if len(retained_layers) < max_layers:
            return retained_layers
        sizes = [
            self._files.size(f"{self.location}/layers/{layer}")
            for layer in retained_layers
        ]
        while retained_layers and (
            len(retained_layers) >= max_layers
            or sizes[len(retained_layers) - 1] <= 2 * sum(sizes[len(retained_layers) :])
        ):
            retained_layers.pop()
        return retained_layers

    def _path(self, layer: str, table: str) -> str:
        return f"{self.location}/layers/{layer}/{table.lower()}"

    def _read(self, layers: Sequence[str], table: str, schema: str) -> DataFrame:
        if not layers:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(self._path(layer, table) for layer in layers))

    def _publish(
        self,
        base: Snapshot,
        layers: Sequence[str],
        notes: Mapping[str, Any] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Commit a new snapshot containing ``layers``. Fails if another writer committed after ``base`` was read."""
        progress = {batch.feed: batch.number} if batch else {}
        snapshot = Snapshot(
            base.version + 1, list(layers), {**base.notes, **(notes or {}), **progress}
        )
        self._files.create_text(
            self._snapshot_path(snapshot.version),
            json.dumps(asdict(snapshot), indent=1),
        )
