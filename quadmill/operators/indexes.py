"""The six sort orders in which statements are stored, so that every lookup is a single key range scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadmill.operators.statements import in_named_graphs
from quadmill.plans.partitioning import (
    RANGE,
    Sample,
    partition_by_range,
    partition_by_weighted_range,
    draw_sample,
    deduplicate_hot_rows,
)
from quadmill.plans.sizing import is_small

TRIPLE_INDEXES = ("SPOC", "POSC", "OSPC")
GRAPH_INDEXES = ("CSPO", "CPOS", "COSP")
INDEXES = (*TRIPLE_INDEXES, *GRAPH_INDEXES)
# Maps each letter of an index name to its columns, in sort order.
SLOT_COLUMNS = {
    "S": ["s"],
    "P": ["p"],
    "O": ["o_value", "o_kind", "o_datatype", "o_lang"],
    "C": ["g"],
}
# Maps each set of bound slots to the subject/predicate/object order that has them as a prefix.
_INDEX_BY_BOUND_SLOTS = {"P": "POS", "PO": "POS", "O": "OSP", "SO": "OSP"}
# A function that deduplicates statements, given their sort key.
DeduplicateFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def get_sort_key(index: str, encoded: bool = False) -> list[str]:
    slots = {**SLOT_COLUMNS, "O": ["o"]} if encoded else SLOT_COLUMNS
    return [column for slot in index for column in slots[slot]]


def sample_indexes(statements: DataFrame) -> dict[str, Sample]:
    """Return a sample per index for `in_index_order`, all drawn in one scan. Small tables are not sampled."""
    if is_small(statements):
        return {}
    sample, metrics = draw_sample(statements, named=F.count("g"))
    named_graph_sample = Sample(
        in_named_graphs(sample.rows), sample.size, metrics["named"]
    )
    return {
        index: named_graph_sample if index in GRAPH_INDEXES else sample
        for index in INDEXES
    }


def in_index_order(
    statements: DataFrame,
    index: str,
    count: int | None = None,
    collapse: DeduplicateFn | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Range-partition and sort statements for an index. Graph-first indexes exclude the default graph.

    Range boundaries use the full sort key, so a skewed subject or predicate is spread over many files, as is a run of
    long literals. In encoded statements, the object is the single column ``o``. ``count`` is the approximate row
    count, computed if needed when omitted. ``collapse`` optionally deduplicates within each range, reusing the sort's
    shuffle; heavily duplicated statements are then deduplicated beforehand. A large table is sampled unless given a
    ``sample`` from `sample_indexes`, which may have been drawn before deduplication.
    """
    df = in_named_graphs(statements) if index in GRAPH_INDEXES else statements
    sort_key = get_sort_key(index, "o" in df.columns)
    if sample is None and not is_small(df):
        sample, _ = draw_sample(df)
    if collapse:
        df = deduplicate_hot_rows(df, sample)
    if sample is None:
        partitioned = partition_by_range(
            df, sort_key, df.count() if count is None else count
        )
        dedup_key = sort_key
    else:
        partitioned = partition_by_weighted_range(df, sort_key, sample)
        dedup_key = [*sort_key, RANGE]
    return (
        (collapse(partitioned, dedup_key) if collapse else partitioned)
        .drop(RANGE)
        .sortWithinPartitions(*sort_key)
    )


def select_index(bound_slots: str) -> str:
    """Return the index whose key starts with the given slots, such as ``CPOS`` for ``"PC"``."""
    order = _INDEX_BY_BOUND_SLOTS.get(
        "".join(slot for slot in "SPO" if slot in bound_slots), "SPO"
    )
    return f"C{order}" if "C" in bound_slots else f"{order}C"
