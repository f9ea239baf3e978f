"""Key-range filters that enable data skipping when looking up a small batch in a table sorted by key."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, spark_partition_id

from quadmill.plans.sizing import get_input_bytes, is_small

# Maximum number of ranges covering the batch's keys. Limits both the filter size and the rows collected to the driver.
MAX_RANGES = 64
# Above this many distinct keys, separate ranges prune too little data to be worth evaluating on every row.
MAX_SEPARATE_KEYS = 8 * MAX_RANGES


def filter_by_key_ranges(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Return a superset of the rows in ``table`` whose non-null ``column`` value occurs in ``batch``.

    The filter is pushed down to the Parquet scan, which reads only the files, row groups and pages that overlap a range.
    """
    if is_small(table) or get_input_bytes(batch) > get_input_bytes(table):
        return table
    min_key, max_key, num_keys = batch.agg(
        F.min(column), F.max(column), approx_count_distinct(column)
    ).first()
    if num_keys > MAX_SEPARATE_KEYS:
        return table.where(col(column).between(min_key, max_key))
    partitioned_keys = (
        batch.select(column).distinct().repartitionByRange(MAX_RANGES, column)
    )
    ranges = (
        partitioned_keys.groupBy(spark_partition_id())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return table.where(
        reduce(
            or_, (col(column).between(low, high) for _, low, high in ranges), lit(False)
        )
    )
