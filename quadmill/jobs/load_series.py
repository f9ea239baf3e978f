"""Run a numbered series of loads into one store. The series can be interrupted at any point and resumed."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quadmill.plans.staging import new_scratch_path, scratch_scope, create_local_df
from quadmill.schemas import STATEMENT_COLUMNS
from quadmill.storage.quad_store import QuadStore, WriteHook

log = logging.getLogger(__name__)

_LOAD_HISTORY_TABLE = "finished_loads"
_LOAD_HISTORY_SCHEMA = (
    "load_no int, rows_read bigint, added bigint, added_named bigint, stored bigint"
)


class FinishedLoad(NamedTuple):
    """Metrics of a completed load: rows read, statements added (overall and in named graphs) and total stored."""

    load_no: int
    rows_read: int
    added: int
    added_named: int
    stored: int


def run_loads(
    store: QuadStore, input_df: DataFrame, before_write: WriteHook | None = None
) -> None:
    """Append the statements of each pending ``load_no`` in ascending order, with one commit per load.

    A load's metrics are committed in the same snapshot as its data, so they stay consistent after an interruption. The
    input is read and deduplicated against the store once for all loads.
    """
    rows_read = dict(input_df.groupBy("load_no").count().collect())
    history = list(store.snapshot().notes.get(_LOAD_HISTORY_TABLE, []))
    pending_loads = sorted(set(rows_read) - {entry["load_no"] for entry in history})
    total_stored = store.size()
    with scratch_scope(store.spark):
        new_df = _stage_new_statements(
            store, input_df.where(col("load_no").isin(pending_loads))
        )
        counts = {
            row[0]: row[1:]
            for row in new_df.groupBy("load_no").agg(count("*"), count("g")).collect()
        }
        for load_no in pending_loads:
            added, added_named = counts.get(load_no, (0, 0))
            total_stored += added
            history.append(
                FinishedLoad(
                    load_no, rows_read[load_no], added, added_named, total_stored
                )._asdict()
            )
            store.append(
                new_df.where(col("load_no") == load_no),
                {_LOAD_HISTORY_TABLE: history},
                before_write,
            )
            log.info(
                "Finished load %d; the store holds %d statements", load_no, total_stored
            )


def finished_loads(store: QuadStore) -> DataFrame:
    """Return the store's load history, with one row per `FinishedLoad`."""
    history = [
        FinishedLoad(**entry)
        for entry in store.snapshot().notes.get(_LOAD_HISTORY_TABLE, [])
    ]
    return create_local_df(store.spark, history, _LOAD_HISTORY_SCHEMA)


def _stage_new_statements(store: QuadStore, df: DataFrame) -> DataFrame:
    """Stage the statements not yet in the store, partitioned by the earliest ``load_no`` that contains each."""
    first_seen_df = store.absent(
        df.select(*STATEMENT_COLUMNS, "load_no"), F.min("load_no").alias("load_no")
    )
    path = new_scratch_path(store.spark, "loads")
    first_seen_df.write.partitionBy("load_no").parquet(path)
    return store.spark.read.schema(first_seen_df.schema).parquet(path)
