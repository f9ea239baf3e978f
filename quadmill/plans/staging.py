"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A staged table is computed once, truncates the lineage, survives executor loss, and gives Spark accurate size
statistics, so that the next join broadcasts it only if it is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadmill.filesystem import FileSystem, TemporaryDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# For large statement or document tables. Uses more CPU than Spark's default codec but about a third less storage.
HIGH_COMPRESSION_CODEC = "zstd"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quadmill-"))
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    return (
        _scratch_scope.get()
        or f"{get_shared_dir(spark)}/quadmill/{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Stage into a temporary directory that is deleted on exit. Tables staged in the block must not be read after it."""
    temp_dir = TemporaryDirectory(spark, _get_scratch_root(spark))
    token = _scratch_scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        temp_dir.remove()


def write_table(frame: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if the path exists."""
    frame.write.parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_measured(
    frame: DataFrame, path: str, codec: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `write_table`, but also collect the row count (``rows``) and other aggregate metrics during the write."""
    observation = Observation()
    aggregates = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    return (
        write_table(frame.observe(observation, *aggregates), path, codec),
        observation.get,
    )


def stage(frame: DataFrame, codec: str | None = None) -> DataFrame:
    return write_table(frame, new_scratch_path(frame.sparkSession, "stage"), codec)


def stage_measured(
    frame: DataFrame, codec: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    return write_measured(
        frame, new_scratch_path(frame.sparkSession, "stage"), codec, **metrics
    )


def stage_with_count(
    frame: DataFrame, codec: str | None = None
) -> tuple[DataFrame, int]:
    staged, metrics = stage_measured(frame, codec)
    return staged, metrics["rows"]


def insert_if_absent(
    frame: DataFrame, path: str, key: Sequence[str], codec: str | None = None
) -> None:
    """Append rows with new keys to a Parquet table, creating it if needed. Skip the append if there are no such rows."""
    spark = frame.sparkSession
    if not FileSystem(spark).exists(path):
        frame.write.parquet(path, compression=codec)
        return
    target = spark.read.schema(frame.schema).parquet(path)
    new_rows, count = stage_with_count(
        frame.join(
            target, [frame[name].eqNullSafe(target[name]) for name in key], "anti"
        )
    )
    if count:
        new_rows.write.mode("append").parquet(path, compression=codec)


class IterationState:
    """Checkpoints a DataFrame between iterations, retaining only the two most recent checkpoints."""

    def __init__(self) -> None:
        self._folders: list[TemporaryDirectory] = []

    def advance(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        self._folders.append(
            TemporaryDirectory(
                frame.sparkSession, _get_scratch_root(frame.sparkSession)
            )
        )
        staged = write_measured(frame, self._folders[-1].path, **metrics)
        if len(self._folders) > 2:
            self._folders.pop(0).remove()
        return staged


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Convert Python rows to a DataFrame that has known size statistics and can be read without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return create_local_df(spark, [], schema)
