"""Checkpointed streaming sources that read Parquet files as they arrive in a directory."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import StreamingQuery

from quadmill.filesystem import FileSystem
from quadmill.plans.sizing import ensure_parallelism
from quadmill.plans.staging import new_scratch_path, scratch_scope
from quadmill.storage.layers import Batch

# Use RocksDB because unbounded state does not fit on the heap. Session settings override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """Streaming source for files in ``inbox`` with the given ``schema``. Restarted queries resume from ``checkpoint``.

    Without a trigger ``interval``, a query processes all available data and stops; with one, it keeps running.
    ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first run.
    """

    spark: SparkSession
    inbox: str
    schema: str
    checkpoint: str
    interval: str | None = None
    bytes_per_batch: int = 64 << 30
    state_partitions: int | None = None

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame in a cloned session, so state store settings do not affect other queries."""
        session = self.spark.newSession()
        settings = {**STATE_SETTINGS, **self.spark.conf.getAll}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        for name, value in settings.items() - session.conf.getAll.items():
            # Application-level settings can appear in the session config but cannot be set per session.
            with suppress(AnalysisException):
                session.conf.set(name, value)
        reader = session.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        return reader.option("recursiveFileLookup", True).parquet(self.inbox)

    def each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Batch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` per micro-batch. The last batch may be replayed after a failure.

        Each batch is staged first, so it is computed only once regardless of how often ``process_batch`` reads it.
        """

        def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                path = new_scratch_path(self.spark, "batch")
                batch_df.write.parquet(path)
                process_batch(
                    self.spark.read.schema(batch_df.schema).parquet(path),
                    Batch(self._query_id(), batch_id),
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(stage_and_process)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def _query_id(self) -> str:
        """Return the query ID. It survives restarts but changes with a new checkpoint, which resets batch IDs to 0."""
        return json.loads(
            FileSystem(self.spark).read_text(f"{self.checkpoint}/metadata")
        )["id"]


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. Spark assigns one timestamp per batch, so a row is new if all its occurrences share a timestamp.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new.alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def backfill(
    df: DataFrame,
    feed: FileStreamSource,
    start_query: Callable[[FileStreamSource], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay a table through a streaming source in storage order, in ``num_chunks`` chunks of roughly equal size.

    The query is started once per chunk and stops when it has caught up, as it would under a scheduler.
    """
    fs = FileSystem(feed.spark)
    run_id = uuid.uuid4().hex
    # Stage next to the input directory so each chunk can be published with a single rename.
    staging_dir = f"{feed.inbox.rstrip('/')}-pending/{run_id}"
    indexed_df = df.withColumn("_arrival", monotonically_increasing_id())
    boundaries = indexed_df.approxQuantile(
        "_arrival", [i / num_chunks for i in range(1, num_chunks)], 0.01
    )
    chunk_col = sum(
        ((col("_arrival") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    ensure_parallelism(
        indexed_df.withColumn("delivery", chunk_col).drop("_arrival")
    ).write.partitionBy("delivery").parquet(staging_dir)

    fs.make_folder(feed.inbox)
    for chunk_id in range(num_chunks):
        if fs.exists(f"{staging_dir}/delivery={chunk_id}"):
            fs.move(
                f"{staging_dir}/delivery={chunk_id}",
                f"{feed.inbox}/{run_id}-{chunk_id}",
            )
        start_query(feed).awaitTermination()
