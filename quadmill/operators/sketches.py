"""Statistics from bounded-size sketches and samples, for stores whose exact counters are too large to query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from quadmill.functions.terms import hash_strings
from quadmill.operators.indexes import get_sort_key
from quadmill.plans.joins import union_all
from quadmill.plans.staging import stage_with_count, stage_measured
from quadmill.schemas import OBJECT_COLUMNS, PREDICATE_OBJECT_COLUMNS, STATEMENT_COLUMNS

# 2 ** 14 registers give a standard error of 0.8% in about 8 kB.
HLL_PRECISION = 14
# With these dimensions, a count-min sketch (Cormode and Muthukrishnan, 2005) overestimates by more than 0.01% of the
# total row count with probability below 1e-4. It has at most 327,680 cells, which bounds its broadcast size.
SKETCH_DEPTH = 5
SKETCH_WIDTH = 1 << 16
# At this sample size, the probability that any split point is off by 1% of the store is below 1e-5.
SPLIT_SAMPLE_SIZE = 65_536


def build_predicate_sketches(statements: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of subjects and objects for each load and predicate."""
    hashed = statements.select(
        "load_no",
        "p",
        xxhash64("s").alias("subjects"),
        hash_strings(*OBJECT_COLUMNS).alias("objects"),
    )
    sketches = (
        hll_sketch_agg(name, HLL_PRECISION).alias(name)
        for name in ("subjects", "objects")
    )
    return hashed.groupBy("load_no", "p").agg(count("*").alias("statements"), *sketches)


def merge_predicate_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches across loads into each predicate's row count and approximate distinct subjects and objects."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("subjects", "objects")
    )
    return sketches.groupBy("p").agg(
        F.sum("statements").alias("statements"), *estimates
    )


def build_pair_sketch(statements: DataFrame) -> DataFrame:
    """Build a count-min sketch of predicate-object pairs, as rows of ``cell`` and ``n``.

    Sketches can be merged by summing the counts per cell.
    """
    hashed = statements.select(
        hash_strings(*PREDICATE_OBJECT_COLUMNS).alias("pair_hash")
    )
    return (
        hashed.select(explode(array(*_sketch_cells())).alias("cell"))
        .groupBy("cell")
        .agg(count("*").alias("n"))
    )


def estimate_pair_counts(sketch: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add an upper-bound ``estimate`` of each pair's count. The sketch is broadcast to avoid a shuffle."""
    df = pairs.withColumn("pair_hash", hash_strings(*PREDICATE_OBJECT_COLUMNS))
    count_cols = [f"n{depth}" for depth in range(SKETCH_DEPTH)]
    for cell, count_col in zip(_sketch_cells(), count_cols):
        df = df.join(
            broadcast(sketch.withColumnRenamed("n", count_col)),
            cell == col("cell"),
            "left",
        ).drop("cell")
    return df.fillna(0, count_cols).select(
        *pairs.columns, least(*count_cols).alias("estimate")
    )


def find_heavy_hitters(statements: DataFrame, min_fraction: float) -> DataFrame:
    """Return the predicate-object pairs in at least ``min_fraction`` of all rows, with their exact count ``n``.

    The first pass builds a sketch. The second counts only candidate pairs whose cells all meet the threshold, which
    include very few false positives.
    """
    sketch, metrics = stage_measured(
        build_pair_sketch(statements), total=coalesce(F.sum("n"), lit(0))
    )
    threshold = min_fraction * metrics["total"] / SKETCH_DEPTH
    candidates = estimate_pair_counts(
        sketch.where(col("n") >= threshold),
        statements.select(*PREDICATE_OBJECT_COLUMNS),
    ).where("estimate > 0")
    return (
        candidates.groupBy(*PREDICATE_OBJECT_COLUMNS)
        .agg(count("*").alias("n"))
        .where(col("n") >= threshold)
    )


def compute_index_splits(
    statements: DataFrame, index_names: Sequence[str], num_ranges: int
) -> DataFrame:
    """Return the statements that split each index into ``num_ranges`` ranges of nearly equal size.

    Split points are keyed by ``index_name`` and ``split_no`` and are the quantiles of a bounded-size sample. Sampling
    is hash-based, so duplicates do not bias it, and only the sample needs to be deduplicated and sorted.
    """
    row_hash = hash_strings(*STATEMENT_COLUMNS)
    distinct_count = (
        statements.select(row_hash.alias("draw"))
        .select(approx_count_distinct("draw"))
        .first()[0]
    )
    sampled_rows = statements.select(*STATEMENT_COLUMNS).where(
        F.abs(row_hash / 2.0**63) <= SPLIT_SAMPLE_SIZE / max(distinct_count, 1)
    )
    sample, sample_size = stage_with_count(sampled_rows.distinct())
    positions = lit(
        [
            max(1, round(split * sample_size / num_ranges))
            for split in range(1, num_ranges)
        ]
    )

    def get_split_points(index_name: str) -> DataFrame:
        position = row_number().over(Window.orderBy(*get_sort_key(index_name)))
        return (
            sample.withColumn("position", position)
            .where(array_contains(positions, col("position")))
            .select("*", posexplode(positions).alias("split", "wanted"))
            .where("position = wanted")
            .selectExpr(
                f"'{index_name}' AS index_name",
                "split + 1 AS split_no",
                *STATEMENT_COLUMNS,
            )
        )

    return union_all(map(get_split_points, index_names))


def _sketch_cells() -> list[Column]:
    """Return the cell index of ``pair_hash`` for each row of the sketch."""
    return [
        pmod(xxhash64(lit(depth), "pair_hash"), lit(SKETCH_WIDTH))
        + depth * SKETCH_WIDTH
        for depth in range(SKETCH_DEPTH)
    ]
