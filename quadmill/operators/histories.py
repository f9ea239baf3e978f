"""Replay each document's write requests in order, in a single pass.

Whether a versioned request applies depends on all earlier requests, so replay is inherently sequential. To reduce skew,
a hot key's history is split after unconditional deletes into segments (the ``stretch`` column) that run in parallel.
Its literals are replaced with hashes during replay and joined back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    pmod,
    transform,
    xxhash64,
)

from quadmill.functions.fields import clean_entries
from quadmill.functions.terms import digest
from quadmill.operators.change_rules import replay
from quadmill.operators.documents import count_values, assemble_documents
from quadmill.plans.joins import null_safe_join, salted_join, union_all
from quadmill.plans.python_tasks import map_rows
from quadmill.plans.sizing import REQUESTS_PER_TASK, is_small
from quadmill.plans.staging import stage
from quadmill.schemas import DOCUMENT_KEY, ENTRIES_TYPE

# An unconditional delete, which removes the document regardless of earlier requests.
IS_RESET = "(op = 'delete' AND expected_version IS NULL)"
# Limits the number of split points that each request for a hot key is compared against.
MAX_CUTS = 1024

_STRETCH = [*DOCUMENT_KEY, "stretch"]
_WALK_SCHEMA = (
    "uri string, context string, "
    "request struct<seq: bigint, op: string, outcome: string, doc_version: bigint, entries: bigint>, "
    f"document struct<doc_version: bigint, text_values: array<string>, props: {ENTRIES_TYPE}>"
)


def walk_histories(
    stored: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replay the changes and return the final documents and the outcome of each distinct request."""
    return _walk(_to_events(stored, changes).withColumn("stretch", lit(0)))


def replay_hot_key_histories(
    stored: DataFrame, changes: DataFrame, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replay like `walk_histories` for the hot keys in ``hot``, which also holds each key's ``requests`` count."""
    events = salted_join(
        _to_events(stored, changes),
        _choose_split_points(changes, hot),
        DOCUMENT_KEY,
        "left",
    )
    replay_columns = {
        "stretch": expr("coalesce(array_size(filter(cuts, cut -> cut < seq)), 0)"),
        "props": transform(
            "props",
            lambda item: item.withField("literal", _hash_literal(item["literal"])),
        ),
        "text_values": transform("text_values", _hash_literal),
    }
    documents, outcomes = _walk(
        events.withColumns(replay_columns).drop("cuts").distinct()
    )

    literals = explode(concat("props.literal", coalesce("text_values", array())))
    payloads = (
        events.select(literals.alias("payload"))
        .distinct()
        .withColumn("literal", _hash_literal(col("payload")))
    )
    values = null_safe_join(count_values(documents), payloads, ["literal"], "left")
    return assemble_documents(values.withColumn("literal", col("payload"))), outcomes


def _hash_literal(literal: Column) -> Column:
    return base64(digest(literal))


def _to_events(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Union stored documents and requests into one event table, where document rows have a null ``seq``."""
    version = col("expected_version").alias("doc_version")
    entries = clean_entries("props").alias("props")
    return union_all(
        [stored, changes.select(*DOCUMENT_KEY, "seq", "op", version, entries)]
    )


def _walk(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Co-locate documents and requests with one shuffle and sort, then replay them one document at a time."""
    # Set the partition count for small inputs: Spark would coalesce a few MB into one task, overloading its Python worker.
    partition_args = (
        [steps.sparkSession.sparkContext.defaultParallelism] if is_small(steps) else []
    )
    sorted_events = (
        steps.select(
            *_STRETCH,
            "seq",
            "op",
            "doc_version",
            "props.property",
            "props.literal",
            "text_values",
        )
        .repartition(*partition_args, *_STRETCH)
        .sortWithinPartitions(*_STRETCH, "seq")
    )
    replayed = stage(map_rows(sorted_events, replay, _WALK_SCHEMA))
    documents = replayed.where("document IS NOT NULL").select(
        *DOCUMENT_KEY, "document.*"
    )
    return documents, replayed.where("request IS NOT NULL").select(
        *DOCUMENT_KEY, "request.*"
    )


def _choose_split_points(changes: DataFrame, hot: DataFrame) -> DataFrame:
    """Sample unconditional deletes by hash as each document's split points (``cuts``). A segment starts after each."""
    num_splits = least(
        floor(col("requests") / REQUESTS_PER_TASK.of(changes.sparkSession)),
        lit(MAX_CUTS),
    )
    return stage(
        salted_join(
            changes.where(IS_RESET).select(*DOCUMENT_KEY, "seq"), hot, DOCUMENT_KEY
        )
        .groupBy(*DOCUMENT_KEY, pmod(F.hash("seq"), num_splits))
        .agg(max_by("seq", xxhash64("seq")).alias("cut"))
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("cut").alias("cuts"))
    )
