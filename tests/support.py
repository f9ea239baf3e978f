"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from quadmill.operators.documents import normalise_documents
from quadmill.plans.staging import create_local_df
from quadmill.schemas import STATEMENT_SCHEMA, TABLE_SCHEMAS, TRIPLE_COLUMNS
from quadmill.sources.turtle_syntax import parse_files


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a connection with a view per table in ``data_dir`` and the parsed Turtle files as ``turtle_triples``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    files = connection.sql(
        "SELECT file_id, file_bytes FROM rdf_files"
        " WHERE NOT is_directory AND (file_path ILIKE '%.ttl' OR file_path ILIKE '%.n3')"
    ).fetchall()
    string_fields = [(name, pa.string()) for name in TRIPLE_COLUMNS]
    schema = pa.schema(
        [
            ("file_id", pa.int64()),
            *string_fields,
            ("blank_nodes", pa.int64()),
            ("reason", pa.string()),
        ]
    )
    triples = [dict(zip(schema.names, row)) for row in parse_files(files)]
    connection.register("turtle_triples", pa.Table.from_pylist(triples, schema))
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def to_comparable_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(table[name].to_pylist() for name in exact_columns + float_columns))
        return (
            sorted(rows, key=lambda row: [(value is not None, value) for value in row])
            if float_columns
            else list(rows)
        )

    actual_rows = to_comparable_rows(actual)
    expected_rows = to_comparable_rows(expected)
    actual_keys, expected_keys = (
        Counter(row[: len(exact_columns)] for row in side)
        for side in (actual_rows, expected_rows)
    )
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(
            actual_row[len(exact_columns) :], expected_row[len(exact_columns) :]
        ):
            is_close = None not in (a, b) and math.isclose(
                a, b, rel_tol=1e-9, abs_tol=1e-7
            )
            assert a == b or is_close, (actual_row, expected_row)


def rows(frame, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    collected = (frame.select(*columns) if columns else frame).collect()
    return sort_rows(map(tuple, collected))


def list_files(directory) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def count_scanned_rows(frame) -> int:
    """Execute a DataFrame and count the output rows of its file scans."""
    return _sum_plan_metric(frame, "FileSourceScanExec", "numOutputRows")


def rows_read(spark, action) -> int:
    """Call ``action`` and count the rows that all its Spark jobs read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def count_shuffled_rows(frame) -> int:
    """Execute a DataFrame and count the shuffle records written."""
    return _sum_plan_metric(frame, "ShuffleExchangeExec", "shuffleRecordsWritten")


def measure_peak_memory(frame) -> int:
    """Execute a DataFrame and sum the peak memory of sorts and hash aggregates in the tasks after its last shuffle."""
    operators = ("SortExec", "HashAggregateExec")
    return sum(
        _sum_plan_metric(
            frame.select("*"), name, "peakMemory", until="ShuffleQueryStageExec"
        )
        for name in operators
    )


def measure_sort_input_bytes(frame) -> list[int]:
    """Execute a DataFrame and return the size in bytes of each shuffle partition that feeds a sort."""

    def collect_partition_sizes(node, feeds_sort: bool) -> list[int]:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return collect_partition_sizes(node.executedPlan(), False)
        if name.endswith("QueryStageExec"):
            is_sort_input = feeds_sort and name == "ShuffleQueryStageExec"
            return [
                *(node.mapStats().get().bytesByPartitionId() if is_sort_input else []),
                *collect_partition_sizes(node.plan(), False),
            ]
        children = map(node.children().apply, range(node.children().size()))
        return [
            size
            for child in children
            for size in collect_partition_sizes(child, feeds_sort or name == "SortExec")
        ]

    frame.collect()
    return collect_partition_sizes(frame._jdf.queryExecution().executedPlan(), False)


def _sum_plan_metric(
    frame, operator: str, metric: str, until: str | None = None
) -> int:
    def sum_subtree(node) -> int:
        name = node.getClass().getSimpleName()
        if name == until:
            return 0
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return sum_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlanExec" else node.plan()
            )
        node_value = node.metrics().apply(metric).value() if name == operator else 0
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    frame.collect()
    return sum_subtree(frame._jdf.queryExecution().executedPlan())


def sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def table(spark, data: list[tuple], schema: str):
    """Create a small DataFrame. Trailing columns omitted from a row are filled with nulls."""
    return create_local_df(spark, data, schema)


def link(s: str, p: str, o: str, g: str | None = None) -> tuple:
    return s, p, "bnode" if o.startswith("_:") else "iri", o, None, None, g


def literal(
    s: str,
    p: str,
    value: str,
    g: str | None = None,
    lang: str | None = None,
    datatype: str | None = None,
):
    return s, p, "literal", value, datatype, lang, g


def statements(spark, data: list[tuple]):
    return table(spark, data, STATEMENT_SCHEMA)


def document(
    uri: str,
    entries: list[tuple],
    context: str | None = None,
    version: int = 1,
    text: list | None = None,
):
    return (
        uri,
        context,
        version,
        [value for _, value in entries] if text is None else text,
        entries,
    )


def documents(spark, data: list[tuple]):
    return normalise_documents(table(spark, data, TABLE_SCHEMAS["search_docs"]))
