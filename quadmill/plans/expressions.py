"""Column expressions that improve query planning and execution performance."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer, xxhash64


def pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters do not recompute it.

    Predicate pushdown inlines projected expressions into a filter, but cannot push the filter below a generator.
    """
    return explode_outer(array(expr))


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prepend a hash to the grouping keys of an array or string aggregation, adding ``_hash`` to its output.

    These aggregations sort their input using an eight-byte sort prefix, which is identical for nearly all IRIs.
    """
    return [xxhash64(*keys).alias("_hash"), *keys]


def null_safe_isin(column: str, values: Iterable[str | None]) -> Column:
    """Build a string ``isin`` predicate in which None matches null. All values are sent to the JVM in a single call."""
    unique_values = set(values)
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in sorted(unique_values - {None})
    )
    condition = (
        f"`{column}` IS NOT NULL AND `{column}` IN ({literals})"
        if literals
        else "false"
    )
    return F.expr(
        f"{condition} OR `{column}` IS NULL" if None in unique_values else condition
    )
