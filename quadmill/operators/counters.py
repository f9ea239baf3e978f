"""Store statistics: statement counts per graph (``C``), per predicate (``P``) and per predicate and object (``PO``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from quadmill.plans.joins import prefilter, union_all
from quadmill.plans.partitioning import partition_by_key
from quadmill.plans.sizing import is_small
from quadmill.plans.staging import stage
from quadmill.schemas import COUNTER_KEY, OBJECT_COLUMNS, PREDICATE_OBJECT_COLUMNS

STAT_KEYS = {"C": ["g"], "P": ["p"], "PO": PREDICATE_OBJECT_COLUMNS}


def count_by(statements: DataFrame, stat: str) -> DataFrame:
    """Count statements for one counter type, returning its key columns and ``n``."""
    return statements.groupBy(*STAT_KEYS[stat]).agg(count("*").alias("n"))


def count_statements(
    statements: DataFrame, object_columns: Sequence[str] = OBJECT_COLUMNS
) -> DataFrame:
    """Compute all three counter types in one scan and one shuffle. Duplicate rows are counted."""
    # A null graph is either the default graph or not in the grouping set; only the grouping flag distinguishes them.
    stat = (
        when(grouping("g") == 0, "C")
        .when(grouping(object_columns[0]) == 0, "PO")
        .otherwise("P")
    )
    po_columns = ["p", *object_columns]
    grouped = statements.groupingSets([["g"], ["p"], po_columns], "g", *po_columns)
    return grouped.agg(stat.alias("stat"), count("*").alias("n")).select(
        "stat", "g", *po_columns, "n"
    )


def add_counters(*dfs: DataFrame) -> DataFrame:
    """Sum ``n`` across all inputs, returning one row per counter."""
    combined = union_all(dfs)
    return combined.groupBy(*combined.drop("n").columns).agg(F.sum("n").alias("n"))


def subtract_counters(counters: DataFrame, removed: DataFrame) -> DataFrame:
    """Subtract the ``removed`` counts and drop counters that reach zero."""
    return add_counters(counters, removed.withColumn("n", -col("n"))).where("n != 0")


def diff_counters(
    before: DataFrame, after: DataFrame, increments: bool = False
) -> DataFrame:
    """Return the counters whose totals differ, with ``n_before`` and ``n_after``. Missing counters are treated as zero.

    With ``increments``, ``after`` holds only the deltas added to ``before``, and most unaffected counters skip the shuffle.
    """
    use_prefilter = increments and not is_small(before)
    if use_prefilter:
        before = prefilter(before, after, COUNTER_KEY)
    combined = union_all(
        [
            before.selectExpr(
                *COUNTER_KEY,
                "n AS n_before",
                "n AS n_after" if increments else "0L AS n_after",
            ),
            after.selectExpr(*COUNTER_KEY, "0L AS n_before", "n AS n_after"),
        ]
    )
    if not is_small(combined):
        combined = partition_by_key(
            combined,
            COUNTER_KEY,
            2 * after.count() if use_prefilter else combined.count(),
        )
    totals = combined.groupBy(*COUNTER_KEY).agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    )
    return totals.where("n_before != n_after")


def diff_counters_after_removal(remaining: DataFrame, removed: DataFrame) -> DataFrame:
    """Compute `diff_counters` for a removal, given the remaining counters and the removed counts."""
    removed = stage(removed)
    affected = stage(prefilter(remaining, removed, COUNTER_KEY))
    return diff_counters(union_all([affected, removed]), affected)
