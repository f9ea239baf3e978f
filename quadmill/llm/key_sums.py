"""Count keys extracted from texts, such as words or byte n-grams, and sum a lookup table's values over each text's keys.

The lookup table grows with the corpus and is never broadcast in full. At most ``max_frequent`` keys can each account
for ``1 / max_frequent`` or more of all occurrences; these are broadcast and cover most of any text. The remaining keys
are looked up with a join, which the frequent keys would have skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
)

from quadmill.llm.batches import (
    RaggedArray,
    map_text_batches,
    iter_text_batches,
    struct_array,
)
from quadmill.plans.joins import null_safe_join
from quadmill.plans.staging import stage

MAX_FREQUENT_KEYS = 1 << 22
# A task flushes its partial counts once it has buffered this many distinct keys.
_KEYS_PER_TASK = 1 << 20
_BATCH_BYTES = 2 << 20


class KeyExtractor(NamedTuple):
    """A function that extracts the keys of each text, and the SQL type of those keys."""

    of: Callable[[pa.StringArray], pa.ListArray]
    sql_type: str


def count_keys(docs: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Return each ``key`` with its ``count`` across all texts. Counts are pre-aggregated per task before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.select(["key", "count_sum"]).rename_columns(["key", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_text_batches(batch["text"], _BATCH_BYTES)
        ):
            buffer.append(
                pa.table(
                    pc.value_counts(extractor.of(texts).flatten()).flatten(),
                    ["key", "count"],
                )
            )
            if sum(map(len, buffer)) > 2 * _KEYS_PER_TASK:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _KEYS_PER_TASK:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    texts = docs.select(make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, f"key {extractor.sql_type}, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_key_values(
    docs: DataFrame,
    extractor: KeyExtractor,
    frequent: DataFrame,
    lookup_rare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each row's ``doc_id``, key count (``n_keys``), count of keys with a value (``n_valued``) and their ``total``.

    ``frequent`` is a lookup table of ``key`` and ``value``, which the caller must keep small enough to broadcast.
    ``lookup_rare`` takes a DataFrame of the remaining distinct keys and returns a table with the same two columns.
    """
    frequent_table = frequent.select("key", "value").toArrow()
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (frequent_table["key"].combine_chunks(), frequent_table["value"].to_numpy())
    )

    def lookup_frequent(texts: pa.StringArray) -> pa.StructArray:
        frequent_keys, values = broadcast_lookup.value
        key_lists = extractor.of(texts)
        flat_keys = key_lists.flatten()
        sizes = np.asarray(pc.list_value_length(key_lists), np.int64)
        indices = RaggedArray.of_sizes(
            np.asarray(pc.index_in(flat_keys, frequent_keys).fill_null(-1)), sizes
        )
        is_rare = indices.values < 0
        rare_keys = pa.ListArray.from_arrays(
            pa.array(indices.where(is_rare).offsets, pa.int32()),
            flat_keys.filter(is_rare),
        )
        total = RaggedArray(
            np.append(values, 0.0).take(indices.values), indices.offsets
        ).reduce(np.add)
        return struct_array(n_keys=sizes, total=total, rare=rare_keys)

    lookup_result = map_text_batches(
        lookup_frequent,
        f"n_keys bigint, total double, rare array<{extractor.sql_type}>",
        _BATCH_BYTES,
    )
    partial_sums = stage(
        docs.select("doc_id", lookup_result.alias("found")).select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            "found.*",
            size("found.rare").alias("n_rare"),
        )
    )
    rare_keys = partial_sums.select("row_id", explode("rare").alias("key"))
    rare_sums = (
        null_safe_join(
            rare_keys,
            lookup_rare(rare_keys.select("key").distinct()).select("key", "value"),
            ["key"],
        )
        .groupBy("row_id")
        .agg(count("*").alias("n_joined"), F.sum("value").alias("joined"))
    )
    return partial_sums.join(rare_sums, "row_id", "left").selectExpr(
        "doc_id",
        "n_keys",
        "n_keys - n_rare + coalesce(n_joined, 0) AS n_valued",
        "total + coalesce(joined, 0) AS total",
    )
