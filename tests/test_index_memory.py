"""Index write tasks buffer their rows only once, regardless of row size or duplicate count."""

from __future__ import annotations

from threading import current_thread, main_thread

import pytest
from pyspark.sql.functions import concat_ws, octet_length, spark_partition_id

from quadmill.operators.indexes import (
    GRAPH_INDEXES,
    TRIPLE_INDEXES,
    in_index_order,
    get_sort_key,
)
from quadmill.plans import partitioning
from quadmill.plans.staging import stage_measured, write_table
from quadmill.queries import store as store_jobs
from quadmill.schemas import STATEMENT_COLUMNS
from quadmill.storage.quad_store import QuadStore
from tests.support import (
    measure_peak_memory,
    sort_rows,
    link,
    literal,
    rows,
    count_shuffled_rows,
    measure_sort_input_bytes,
    statements,
)
from tests.test_growth import DATA, largest_task, make_loaded_quads_df
from tests.test_store import assert_store_contents

BYTES_PER_SORT = 100_000
# Synthetic text sized so that ten copies fill one sort partition.
LONG_TEXT = "word " * 2000


@pytest.fixture
def session(spark):
    """Return a session that treats a few hundred rows as a large table."""
    session = spark.newSession()
    session.conf.set("spark.quadmill.smallInputBytes", "0")
    session.conf.set("spark.quadmill.rowsPerSort", "100")
    return session


@pytest.fixture
def run(session, tmp_path, monkeypatch):
    """Run a job on statements; return its result and the DataFrames that it wrote."""
    written_dfs = []

    def write_table_spy(df, path):
        # Jobs for other tests may be running in background threads.
        if path.startswith(str(tmp_path)):
            written_dfs.append(df)
        return write_table(df, path)

    def run_job(job, data):
        make_loaded_quads_df(session, data).write.parquet(f"{tmp_path}/quads.parquet")
        return job(session, str(tmp_path), f"{tmp_path}/out"), written_dfs

    monkeypatch.setattr(store_jobs, "write_table", write_table_spy)
    return run_job


def assert_positions(result_df, data, index: str) -> None:
    sort_key = get_sort_key(index)
    indexed_quads = {
        quad for quad in data if index not in GRAPH_INDEXES or quad[-1] is not None
    }
    sorted_quads = sort_rows(
        tuple(quad[STATEMENT_COLUMNS.index(column)] for column in sort_key)
        for quad in indexed_quads
    )
    assert rows(result_df, f"{index.lower()}_pos", *sort_key) == [
        (n, *quad) for n, quad in enumerate(sorted_quads, 1)
    ]


def assert_single_sort_memory(df, data, index: str) -> None:
    assert (
        0
        < measure_peak_memory(df)
        <= measure_peak_memory(in_index_order(statements(df.sparkSession, data), index))
    )


def test_deduplication_uses_no_memory_beyond_sort(run):
    result_df, [written_df] = run(store_jobs.write_cspo, DATA * 2)
    assert_positions(result_df, DATA, "CSPO")
    assert_single_sort_memory(written_df, DATA * 2, "CSPO")


def test_hot_statement_is_deduplicated_before_shuffle(run):
    result_df, [written_df] = run(store_jobs.write_cspo, DATA + DATA[:1] * 1000)
    assert_positions(result_df, DATA, "CSPO")
    assert count_shuffled_rows(written_df) <= len(DATA) + 10


def test_store_deduplicates_hot_statements(session, tmp_path):
    store = QuadStore(session, str(tmp_path))
    assert store.add(statements(session, DATA + DATA[:2] * 100)) == len(DATA)
    assert_store_contents(store, DATA)


def test_long_literals_with_same_predicate_are_buffered_once(run):
    data = (
        DATA + [literal(f"a:{n}", "a:text", f"word{n} " * 2000) for n in range(100)] * 2
    )
    result_df, [written_df] = run(store_jobs.write_posc, data)
    assert_positions(result_df, data, "POSC")
    assert_single_sort_memory(written_df, data, "POSC")


def test_objects_with_same_value_stay_distinct_and_are_buffered_once(run):
    tags = [{}, {"lang": ""}, {"lang": "en"}, {"datatype": "en"}]
    same_value_quads = [
        link("a:s", "a:p", "a:o", "a:g"),
        *(literal("a:s", "a:p", "a:o", "a:g", **tag) for tag in tags),
    ]
    data = DATA + same_value_quads * 30
    result_df, [written_df] = run(store_jobs.write_cosp, data)
    assert_positions(result_df, data, "COSP")
    assert_single_sort_memory(written_df, data, "COSP")


def test_graph_index_buffers_long_literals_once_and_excludes_default_graph(run):
    data = DATA + [
        literal(f"a:{n}", "a:text", f"word{n} " * 2000, g)
        for n in range(100)
        for g in ("a:g", "a:g", None)
    ]
    result_df, [written_df] = run(store_jobs.write_cpos, data)
    assert_positions(result_df, data, "CPOS")
    assert_single_sort_memory(written_df, data, "CPOS")


def test_hot_subject_statements_are_buffered_once(run):
    data = DATA + [link("a:hub", "a:lists", f"a:{n}") for n in range(300)] * 2
    result_df, [written_df] = run(store_jobs.write_spoc, data)
    assert_positions(result_df, data, "SPOC")
    assert_single_sort_memory(written_df, data, "SPOC")


def test_each_triple_index_buffers_rows_once(run):
    data = DATA * 2 + [literal("a:s", "a:p", "word")] * 100
    result_df, written_dfs = run(store_jobs.write_triple_indexes, data)
    for df, index in zip(written_dfs, TRIPLE_INDEXES, strict=True):
        assert_positions(result_df, data, index)
        assert_single_sort_memory(df, data, index)


def test_derived_indexes_read_source_index_in_small_splits(run, tmp_path, monkeypatch):
    source_dfs = []

    def in_index_order_spy(source_df, index, collapse):
        if any(str(tmp_path) in path for path in source_df.inputFiles()):
            source_dfs.append(source_df)
        return in_index_order(source_df, index, collapse=collapse)

    monkeypatch.setattr(partitioning, "_SPLIT_BYTES", 1 << 20)
    monkeypatch.setattr(store_jobs, "in_index_order", in_index_order_spy)
    run(
        store_jobs.write_triple_indexes,
        [link(f"a:{n}", "a:p", "a:o") for n in range(1000)],
    )
    assert max(map(largest_task, source_dfs[1:])) <= 200


@pytest.fixture
def run_in_little_memory(session, run):
    session.conf.set("spark.quadmill.bytesPerSort", str(BYTES_PER_SORT))
    return run


def assert_bounded_bytes(df) -> None:
    row_sizes_df = df.select(
        spark_partition_id().alias("task"),
        octet_length(concat_ws("", *STATEMENT_COLUMNS)).alias("n"),
    )
    assert (
        max(size for _, size in row_sizes_df.groupBy("task").sum("n").collect())
        <= 1.5 * BYTES_PER_SORT
    )


def test_partition_size_is_bounded_for_long_literals_with_same_predicate(
    run_in_little_memory,
):
    data = DATA + [literal(f"a:{n}", "a:text", f"{n} {LONG_TEXT}") for n in range(100)]
    result_df, [written_df] = run_in_little_memory(store_jobs.write_posc, data)
    assert_positions(result_df, data, "POSC")
    assert_bounded_bytes(written_df)


def test_partition_size_is_bounded_for_long_object_with_many_subjects(
    run_in_little_memory,
):
    tags = [
        {},
        {"lang": ""},
        {"lang": "ｅn"},
        {"lang": "\U0001d41en"},
        {"datatype": "en"},
    ]
    data = DATA + [
        literal(f"a:{n}", "a:text", LONG_TEXT, "a:g", **tag)
        for n in range(20)
        for tag in tags
    ]
    result_df, [written_df] = run_in_little_memory(store_jobs.write_cosp, data)
    assert_positions(result_df, data, "COSP")
    assert_bounded_bytes(written_df)


def test_long_statement_with_few_duplicates_is_deduplicated_before_shuffle(
    run_in_little_memory,
):
    data = (
        DATA + [literal("a:s", "a:text", LONG_TEXT * 3, g) for g in ("a:g", None)] * 15
    )
    result_df, [written_df] = run_in_little_memory(store_jobs.write_cpos, data)
    assert_positions(result_df, data, "CPOS")
    assert_bounded_bytes(written_df)
    assert count_shuffled_rows(written_df) <= len(DATA) + 10


def test_partition_size_is_bounded_for_long_literals_with_same_subject(
    run_in_little_memory,
):
    data = DATA + [
        literal("a:hub", "a:text", f"{LONG_TEXT}{n}", g)
        for n in range(50)
        for g in ("a:g", None)
    ]
    result_df, [written_df] = run_in_little_memory(store_jobs.write_spoc, data)
    assert_positions(result_df, data, "SPOC")
    assert_bounded_bytes(written_df)


def test_statements_exceeding_partition_size_are_indexed_without_truncation(
    run_in_little_memory,
):
    data = (
        DATA + [literal(s, "a:text", LONG_TEXT * 25) for s in ("a:", "a:5", "a:z")] * 2
    )
    result_df, _ = run_in_little_memory(store_jobs.write_spoc, data)
    assert_positions(result_df, data, "SPOC")


@pytest.fixture
def staged(monkeypatch):
    """Capture the DataFrames staged while computing an index's partition boundaries."""
    staged_dfs = []

    def stage_measured_spy(df, **metrics):
        # Jobs for other tests may be running in background threads.
        if current_thread() is main_thread():
            staged_dfs.append(df)
        return stage_measured(df, **metrics)

    monkeypatch.setattr(partitioning, "stage_measured", stage_measured_spy)
    return staged_dfs


def test_long_object_sample_is_sorted_across_tasks(run_in_little_memory, staged):
    data = DATA + [
        literal(f"a:{n}", "a:text", LONG_TEXT, "a:g", lang)
        for n in range(150)
        for lang in (None, "en")
    ]
    result_df, [written_df] = run_in_little_memory(store_jobs.write_cosp, data)
    assert_positions(result_df, data, "COSP")
    assert_bounded_bytes(written_df)
    bytes_per_task = [size for df in staged for size in measure_sort_input_bytes(df)]
    assert max(bytes_per_task) <= sum(bytes_per_task) / 5


def test_partition_boundaries_truncate_long_literals(run_in_little_memory, staged):
    data = DATA + [
        literal(s, "a:text", f"{n} {LONG_TEXT}")
        for n in range(50)
        for s in ("a:hub", f"a:{n}")
    ]
    result_df, [written_df] = run_in_little_memory(store_jobs.write_spoc, data)
    assert_positions(result_df, data, "SPOC")
    assert_bounded_bytes(written_df)
    assert (
        max(len(boundary.o_value) for boundary in staged[-1].first().ends)
        <= len(LONG_TEXT) / 5
    )


def test_truncated_boundaries_keep_common_prefix_values_sorted_and_deduplicated(
    run_in_little_memory,
):
    # Synthetic values that diverge just before, at and after the boundary truncation length.
    values = [
        "é" * n + suffix
        for n in (1022, 1023, 1024, 1025)
        for suffix in ("", "ｅ", "\U0001d41e", LONG_TEXT)
    ]
    data = [
        literal(s, "a:text", value, g)
        for value in values
        for s in ("a:hub", value)
        for g in ("a:g", None)
    ] * 2
    result_df, _ = run_in_little_memory(store_jobs.write_spoc, data)
    assert_positions(result_df, data, "SPOC")
