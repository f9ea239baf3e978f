"""Size checks for choosing between a simple plan and a skew-resistant one. They never affect query results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ConfigurableLimit(NamedTuple):
    """A size limit that a Spark setting can override."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Inputs up to this size are too small for any key to overload a task.
SMALL_INPUT_BYTES = ConfigurableLimit("spark.quadmill.smallInputBytes", 8 << 20)
# A key with more rows than this is hot, and is spread over several tasks.
ROWS_PER_TASK = ConfigurableLimit("spark.quadmill.rowsPerTask", 250_000)
# Target number of rows per task when sorting or grouping a whole table.
ROWS_PER_SORT = ConfigurableLimit("spark.quadmill.rowsPerSort", 500_000)
# Target bytes per task when sorting an index. A task gets fewer rows if their values would exceed this.
BYTES_PER_SORT = ConfigurableLimit("spark.quadmill.bytesPerSort", 64 << 20)
# A document with more write requests than this is hot, and its history is replayed using digests.
REQUESTS_PER_TASK = ConfigurableLimit("spark.quadmill.requestsPerTask", 20_000)
# Maximum number of distinct values to push down as a scan filter; larger sets use a join.
MAX_FILTER_VALUES = ConfigurableLimit("spark.quadmill.filterValues", 2000)

# Spark creates at most one scan task per this many input bytes.
_BYTES_PER_SPLIT = 4 << 20


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the tables that a DataFrame reads, counting each table once."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(table.stats().sizeInBytes()) for table in tables.values())


def is_small(df: DataFrame, cost: int = 1) -> bool:
    """Return whether the input is small enough to skip skew handling. ``cost`` is the per-row cost relative to a join."""
    return cost * get_input_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a DataFrame is under the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with too few file splits across all cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if get_input_bytes(df) > num_cores * _BYTES_PER_SPLIT:
        return df
    return df.repartition(num_cores)


def collect_if_small(df: DataFrame) -> list | None:
    """Collect the distinct rows of a DataFrame if there are few enough for a scan filter, otherwise return None."""
    limit = MAX_FILTER_VALUES.of(df.sparkSession)
    rows = df.distinct().take(limit + 1)
    return rows if len(rows) <= limit else None
