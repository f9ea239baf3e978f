"""Distributed row numbering for groups of any size. A window would sort each group, or the whole table, in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from quadmill.plans.joins import salted_join
from quadmill.plans.staging import stage


def number_rows(table: DataFrame, name: str, within: Sequence[str] = ()) -> DataFrame:
    """Add 1-based row numbers to a table that was written in sorted order, restarting for each ``within`` group.

    A row number is the position in the file plus the row count of earlier files, so the window sees one row per file.
    """
    rows = table.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    group_keys = [*within, "_file"]
    # File names contain the task's partition ID, followed by a counter if the task wrote several files.
    file_order = [
        expr("bigint(split_part(_file, '-', 2))"),
        length("_file"),
        col("_file"),
    ]
    file_window = Window.partitionBy(*within).orderBy(*file_order)
    offsets = (
        rows.groupBy(*group_keys)
        .agg(count("*").alias("_rows"), F.max("_row").alias("_last"))
        .select(
            *group_keys,
            (F.sum("_rows").over(file_window) - col("_last")).alias("_shift"),
        )
    )
    return salted_join(rows, offsets, group_keys).select(
        *table.columns, expr("_row + _shift").alias(name)
    )


def rank_within_group(
    df: DataFrame, group_col: str, order: Column, key: Sequence[str], cap: str
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, sorting by ``order`` and breaking ties with the unique ``key``.

    Where the column ``cap`` is positive, only that many rows are kept. Large groups are sorted across multiple tasks.
    """
    within_cap = f"coalesce({cap}, 0) <= 0 OR rank <= {cap}"
    # A group's top N rows are also in the top N of their hash buckets, so most excess rows never reach the global sort.
    num_buckets = df.sparkSession.sparkContext.defaultParallelism
    bucket_window = Window.partitionBy(
        group_col, pmod(xxhash64(*key), lit(num_buckets))
    ).orderBy(order, *key)
    candidates = (
        df.withColumn("rank", row_number().over(bucket_window))
        .where(within_cap)
        .drop("rank")
    )
    return number_rows(
        stage(candidates.orderBy(group_col, order, *key)), "rank", [group_col]
    ).where(within_cap)
