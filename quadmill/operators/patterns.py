"""Batch evaluation of statement patterns. ``s``, ``p`` and ``g`` are bound if non-null, the object if it has a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    countDistinct,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)

from quadmill.operators.counters import STAT_KEYS
from quadmill.operators.indexes import SLOT_COLUMNS, select_index
from quadmill.plans.joins import prefilter, salted_join
from quadmill.schemas import COUNTER_KEY, STATEMENT_COLUMNS

# A pattern's shape is the bitmask of its bound slots.
SLOT_BITS = {"S": 1, "P": 2, "O": 4, "C": 8}
SHAPES = range(16)
_PATTERN_KEY = ["shape", *STATEMENT_COLUMNS]
# Counters that give an upper bound for a pattern, named after the slots they require. Earlier entries win ties.
_ESTIMATE_BASES = ("PO", "P", "C")


def _shape_bitmask() -> Column:
    return sum(
        col(SLOT_COLUMNS[slot][0]).isNotNull().cast("int") * bit
        for slot, bit in SLOT_BITS.items()
    )


def _mask_unbound_columns() -> list[str]:
    """Return SQL expressions for the statement columns, nulling those that are unbound in the row's ``shape``."""
    return [
        f"IF(shape & {bit} > 0, {column}, NULL) AS {column}"
        for slot, bit in SLOT_BITS.items()
        for column in SLOT_COLUMNS[slot]
    ]


def _mask_counter_key() -> list[Column]:
    """Return the counter key columns, nulling those that the row's ``stat`` does not use."""
    key_columns = [col("stat")]
    for column in COUNTER_KEY[1:]:
        stats_using_column = [
            stat for stat, columns in STAT_KEYS.items() if column in columns
        ]
        key_columns.append(
            when(col("stat").isin(stats_using_column), col(column)).alias(column)
        )
    return key_columns


def count_matches(statements: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the index that serves each pattern, with counts of the matching statements and their distinct subjects.

    Each statement is exploded into the sixteen patterns it matches, and unrequested ones are filtered out before the
    shuffle. Aggregation precedes the join, so match-all or frequently repeated patterns add no extra cost.
    """
    requested_patterns = patterns.withColumn("shape", _shape_bitmask()).selectExpr(
        "pattern_id", "shape", *_mask_unbound_columns()
    )
    statement_patterns = statements.withColumn(
        "shape", explode(lit(list(SHAPES)))
    ).selectExpr("s AS subject", "shape", *_mask_unbound_columns())
    counts = (
        prefilter(statement_patterns, requested_patterns, _PATTERN_KEY)
        .groupBy(*_PATTERN_KEY)
        .agg(count("*").alias("matches"), countDistinct("subject").alias("subjects"))
    )
    index_names = [
        select_index("".join(slot for slot, bit in SLOT_BITS.items() if shape & bit))
        for shape in SHAPES
    ]
    return (
        salted_join(requested_patterns, counts, _PATTERN_KEY, "left")
        .select(
            "pattern_id",
            lit(index_names)[col("shape")].alias("index_name"),
            "matches",
            "subjects",
        )
        .fillna(0, ["matches", "subjects"])
    )


def estimate_cardinalities(counters: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the tightest upper bound on each pattern's matches (``estimate``) and the counter type used (``basis``).

    A pattern with no applicable counter falls back to the basis ``ALL`` and the size of the whole store.
    """
    required_bits = {
        stat: sum(SLOT_BITS[slot] for slot in stat) for stat in _ESTIMATE_BASES
    }
    applicable_stats = array(
        *(
            when(_shape_bitmask().bitwiseAND(bits) == bits, stat)
            for stat, bits in required_bits.items()
        )
    )
    lookup_keys = (
        patterns.select(
            "*",
            posexplode_outer(array_compact(applicable_stats)).alias(
                "precedence", "stat"
            ),
        )
        .fillna("ALL", ["stat"])
        .select("pattern_id", "precedence", *_mask_counter_key())
    )
    rollup_stats = when(col("stat") == "C", lit(["C", "ALL"])).otherwise(array("stat"))
    expanded_counters = counters.where(col("stat").isin(*STAT_KEYS)).withColumn(
        "stat", explode(rollup_stats)
    )
    totals = (
        prefilter(
            expanded_counters.select(*_mask_counter_key(), "n"),
            lookup_keys,
            COUNTER_KEY,
        )
        .groupBy(*COUNTER_KEY)
        .agg(F.sum("n").alias("estimate"))
    )
    return (
        salted_join(lookup_keys, totals, COUNTER_KEY, "left")
        .fillna(0, ["estimate"])
        .groupBy("pattern_id")
        .agg(F.min(struct("estimate", "precedence", "stat")).alias("best"))
        .selectExpr("pattern_id", "best.stat AS basis", "best.estimate")
    )
