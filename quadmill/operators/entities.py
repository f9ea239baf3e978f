"""Convert statements to relational tables by pivoting on subject or following multi-hop paths."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quadmill.operators.profiles import is_full_match
from quadmill.operators.statements import links
from quadmill.plans.joins import salted_join


class Attribute(NamedTuple):
    """A pivot column that aggregates a subject's distinct objects of one predicate and kind using ``summary``.

    If ``pattern`` is set, only objects that fully match it are included. Values are cast to ``sql_type``.
    """

    predicate: str
    summary: Callable[[Column], Column] = F.min
    kind: str = "literal"
    pattern: str | None = None
    sql_type: str = "string"

    def column(self) -> Column:
        value = col("o_value")
        condition = (col("p") == self.predicate) & (col("o_kind") == self.kind)
        if self.pattern:
            condition &= is_full_match(value, self.pattern)
        return self.summary(when(condition, value.try_cast(self.sql_type)))


def pivot_subjects(
    statements: DataFrame, attributes: Mapping[str, Attribute]
) -> DataFrame:
    """Pivot to one row per ``uri`` with any of the predicates and one column per attribute, in one scan and no join."""
    predicates = sorted({attribute.predicate for attribute in attributes.values()})
    values = (
        statements.where(col("p").isin(predicates))
        .select("s", "p", "o_kind", "o_value")
        .distinct()
    )
    columns = [attribute.column().alias(name) for name, attribute in attributes.items()]
    return values.groupBy(col("s").alias("uri")).agg(*columns)


def follow_path(statements: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Return the distinct ``source`` and ``target`` pairs connected by following the predicates in order."""
    *preceding, last = predicates
    path = links(statements, [last])
    for predicate in reversed(preceding):
        hop = links(statements, [predicate]).withColumnRenamed("target", "via")
        path = (
            salted_join(hop, path.withColumnRenamed("source", "via"), ["via"])
            .select("source", "target")
            .distinct()
        )
    return path
