"""Apply a Python function to the rows of each partition, for the few transformations that SQL cannot express."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 2000


def register_pickle_by_value() -> None:
    """Register this package to be pickled by value, so that it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples. Both input and output are transferred in Arrow batches."""
    register_pickle_by_value()
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while rows := list(islice(results, ROWS_PER_BATCH)):
            yield from pa.table(
                dict(zip(arrow_schema.names, zip(*rows))), schema=arrow_schema
            ).to_batches()

    return df.mapInArrow(map_batches, output_schema)
