"""Repartitioning that derives the partition count from the row count instead of the session's shuffle partitions.

This keeps memory per task constant as a table grows, along with the fraction that Spark samples to find range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    rand,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from quadmill.plans.sizing import BYTES_PER_SORT, ROWS_PER_SORT, is_small
from quadmill.plans.staging import stage, stage_measured

# The range ID column added by `partition_by_weighted_range`.
RANGE = "_range"
# To keep all cores busy, a small table is split into partitions up to this many times smaller than the target size.
_FINEST_CUT = 10
# Sorted statements take a few bytes each on disk but a few hundred in memory.
_SPLIT_BYTES = 8 << 20
# A row is hot if its duplicates alone would exceed this fraction of a task's capacity.
_HOT_SHARE = 0.2
# Minimum number of sampled rows per full range, which gives a size estimation error of about 10%.
_SAMPLED_PER_RANGE = 100
# A large sample is split at random keys. The partitions are uneven, so they are sized to average this many per full task.
_PARTS_PER_TASK = 3
# A prefix of this many characters is nearly always enough to compare a row with a range bound.
_HEAD_LENGTH = 1024


class Sample(NamedTuple):
    """Staged sample ``rows``, holding at most ``size`` bytes of values, drawn from a table of ``total`` rows."""

    rows: DataFrame
    size: int
    total: int


def get_task_count(spark: SparkSession, count: int) -> int:
    """Return the number of tasks to use for ``count`` rows."""
    full_tasks = count / ROWS_PER_SORT.of(spark)
    return max(
        1,
        ceil(full_tasks),
        min(spark.sparkContext.defaultParallelism, ceil(_FINEST_CUT * full_tasks)),
    )


def partition_by_range(rows: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Range-partition about ``count`` rows by ascending key. Grouping by that key then needs no further shuffle."""
    # Hide constants behind a generator. Spark would otherwise drop them from grouping keys and reshuffle out of order.
    opaque_rows = rows.select(inline(array(struct(*rows.columns))))
    return opaque_rows.repartitionByRange(
        get_task_count(rows.sparkSession, count), *key
    )


def draw_sample(rows: DataFrame, **metrics: Column) -> tuple[Sample, dict[str, Any]]:
    """Count and sample a table in a single scan, also computing the aggregate ``metrics`` over all rows.

    Sampling probability is proportional to row weight, so rare, very large rows are not missed. The sample holds whole
    rows, each with its inverse sampling probability in ``_stands_for``, so it can be reused for any sort order.
    """
    spark = rows.sparkSession
    sample_interval = BYTES_PER_SORT.of(spark) / _SAMPLED_PER_RANGE
    probability = least(
        _weight(spark, rows.columns, _HOT_SHARE * ROWS_PER_SORT.of(spark))
        / sample_interval,
        lit(1.0),
    )
    observation = Observation()
    observed = rows.observe(
        observation,
        *(
            metric.alias(name)
            for name, metric in {"rows": F.count("*"), **metrics}.items()
        ),
    )
    sampled = observed.where(rand(0) < probability).withColumn(
        "_stands_for", 1 / probability
    )
    staged, sample_metrics = stage_measured(sampled, size=F.sum(_size(rows.columns)))
    return (
        Sample(staged, sample_metrics["size"] or 0, observation.get["rows"]),
        observation.get,
    )


def partition_by_weighted_range(
    rows: DataFrame, key: Sequence[str], sample: Sample
) -> DataFrame:
    """Like `partition_by_range` for string or binary columns of any length: ranges with larger rows get fewer rows.

    Adds the column `RANGE`. Grouping by the key and that column needs no further shuffle.
    """
    bounds, num_bounds = _estimate_range_bounds(rows, key, sample)
    return _with_range_id(rows, key, bounds, num_bounds).repartitionById(
        num_bounds + 1, RANGE
    )


def partition_by_key(rows: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Hash-partition by key, avoiding a sampling pass. All rows of a key go to one task without map-side combining."""
    return rows.repartition(get_task_count(rows.sparkSession, count), *key)


def distinct_in_order(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows by sorting on ``key``, which must list all columns.

    Use this when the rows need that sort order anyway. A task then holds them once, whereas grouping would also keep
    them in two hash tables. The sort still holds every duplicate, so apply `deduplicate_hot_rows` first.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return rows.withColumn("_copy", row_number).where("_copy = 1").drop("_copy")


def deduplicate_hot_rows(rows: DataFrame, sample: Sample | None) -> DataFrame:
    """Deduplicate only the rows that repeat often enough to overload a task.

    Partitioning by key cannot separate identical rows. Hot rows are detected from the sample, which is optional for
    small tables, and deduplicated map-side. The larger a row, the fewer duplicates it takes to make it hot.
    """
    if sample is None:
        return rows
    spark = rows.sparkSession
    row_hash = xxhash64(*rows.columns)
    weight = col("_stands_for") * _weight(spark, rows.columns, ROWS_PER_SORT.of(spark))
    is_frequent = (F.count("*") > 1) & (
        F.sum(weight) > _HOT_SHARE * BYTES_PER_SORT.of(spark)
    )
    flagged_hashes = sample.rows.groupBy(row_hash.alias("digest")).agg(
        is_frequent.alias("frequent")
    )
    hot_hashes = [row.digest for row in flagged_hashes.where("frequent").collect()]
    if not hot_hashes:
        return rows
    is_hot = row_hash.isin(hot_hashes)
    return rows.where(~is_hot).union(rows.where(is_hot).distinct())


def create_small_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings, but with file splits small enough to sort or group in memory."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for setting, value in spark.conf.getAll.items():
        if inherited_conf.get(setting) != value:
            session.conf.set(setting, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", str(_SPLIT_BYTES))
    return session


def _size(columns: Sequence[str]) -> Column:
    return sum(
        coalesce(octet_length(column), lit(0)).cast("bigint") for column in columns
    )


def _weight(
    spark: SparkSession, columns: Sequence[str], rows_per_task: float
) -> Column:
    """Return a row's size in bytes, with a lower bound chosen so that ``rows_per_task`` rows fill a task."""
    return greatest(_size(columns), lit(ceil(BYTES_PER_SORT.of(spark) / rows_per_task)))


def _estimate_range_bounds(
    rows: DataFrame, key: Sequence[str], sample: Sample
) -> tuple[DataFrame, int]:
    """Estimate the bounds of task-sized ranges from the sample, in the format returned by `_stage_range_bounds`."""
    spark = rows.sparkSession
    target_bytes = BYTES_PER_SORT.of(spark)
    rows_per_task = max(1, ceil(sample.total / get_task_count(spark, sample.total)))
    weight = F.ceil(col("_stands_for") * _weight(spark, rows.columns, rows_per_task))
    weighted = sample.rows.select(*key, weight.alias("_weight"))
    if sample.size <= target_bytes:
        cumulative = weighted.coalesce(1).withColumn(
            "_so_far", _running_weight(Window.orderBy(*key))
        )
    else:
        cumulative = _with_cumulative_weight(
            stage(_truncate_sample_keys(weighted, key, target_bytes)), key, target_bytes
        )
    return _stage_range_bounds(
        cumulative.where(col("_so_far") % target_bytes < col("_weight")), key
    )


def _truncate_sample_keys(
    sample: DataFrame, key: Sequence[str], target_bytes: int
) -> DataFrame:
    """Truncate each sampled key after a prefix of its first long value, since every task holds all range bounds.

    A key is left intact if so many rows share its prefix that a range bound may have to fall between them.
    """
    prefixes, is_intact = {}, lit(True)
    for column in key:
        prefix = substring(column, 1, _HEAD_LENGTH)
        prefixes[column] = when(is_intact, prefix)
        is_intact &= ~length(prefix).eqNullSafe(_HEAD_LENGTH)
    hashed = sample.withColumn("_head", xxhash64(*prefixes.values()))
    is_hot = (F.count("*") > 1) & (F.sum("_weight") > _HOT_SHARE * target_bytes)
    hot_prefixes = (
        hashed.groupBy("_head").agg(is_hot.alias("_crowded")).where("_crowded")
    )
    key_cols = [
        when(col("_crowded"), col(column)).otherwise(expr).alias(column)
        for column, expr in prefixes.items()
    ]
    return hashed.join(broadcast(hot_prefixes), "_head", "left").select(
        *key_cols, "_weight"
    )


def _with_cumulative_weight(
    sample: DataFrame, key: Sequence[str], target_bytes: int
) -> DataFrame:
    """Add ``_so_far``, the cumulative weight in key order, to a sample that is too large to sort in one task."""
    # Spark adds the partition index to the seed, so a small seed would repeat the random values used to draw the sample.
    bounds, num_bounds = _stage_range_bounds(
        sample.where(rand(1 << 32) * target_bytes < _PARTS_PER_TASK * _size(key)), key
    )
    bucketed = _with_range_id(sample, key, bounds, num_bounds)
    totals = bucketed.groupBy(RANGE).agg(F.sum("_weight").alias("_weight"))
    offsets = totals.select(
        RANGE,
        (_running_weight(Window.orderBy(RANGE)) - col("_weight")).alias("_earlier"),
    )
    shuffled = bucketed.join(broadcast(offsets), RANGE, "left").repartitionById(
        num_bounds + 1, RANGE
    )
    return shuffled.withColumn(
        "_so_far",
        col("_earlier") + _running_weight(Window.partitionBy(RANGE).orderBy(*key)),
    )


def _running_weight(order: WindowSpec) -> Column:
    return F.sum("_weight").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _stage_range_bounds(
    boundary_rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the boundary keys as one sorted array, and their count. Staging ensures all tasks see the same bounds."""
    bounds = boundary_rows.agg(sort_array(collect_list(struct(*key))).alias("ends"))
    staged, metrics = stage_measured(bounds, cuts=F.max(F.size("ends")))
    return staged, metrics["cuts"]


def _with_range_id(
    rows: DataFrame, key: Sequence[str], bounds: DataFrame, cuts: int
) -> DataFrame:
    """Add `RANGE`, the number of range bounds below the row's key, using binary search."""
    bucketed = rows.withColumns({"_key": struct(*key), RANGE: lit(0)})
    for bit in reversed(range(cuts.bit_length())):
        candidate_id = col(RANGE) + (1 << bit)
        exceeds_bound = get(bounds.scalar(), candidate_id - 1) < col("_key")
        bucketed = bucketed.withColumn(
            RANGE, when(exceeds_bound, candidate_id).otherwise(col(RANGE))
        )
    return bucketed.drop("_key")
