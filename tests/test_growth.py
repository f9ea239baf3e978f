"""Test that partition sizes and shuffle volume depend on the data, not on the session's shuffle partition count."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, size, spark_partition_id, udf

from quadmill.jobs.load_series import run_loads
from quadmill.operators.counters import diff_counters
from quadmill.operators.documents import replace_entries
from quadmill.operators.indexes import get_sort_key
from quadmill.operators.link_prediction import build_feature_matrix
from quadmill.operators.postings import build_postings
from quadmill.plans import joins
from quadmill.plans.key_ranges import filter_by_key_ranges
from quadmill.queries import store as store_jobs
from quadmill.schemas import STATEMENT_SCHEMA
from quadmill.storage.postings_table import PostingsTable
from quadmill.storage.quad_store import QuadStore
from tests.support import (
    document,
    documents,
    literal,
    rows,
    count_shuffled_rows,
    statements,
    table,
)
from tests.test_store import assert_store_contents

ROWS_PER_SORT = 50
DATA = [
    literal(f"a:{n % 97}", f"a:p{n % 3}", f"word{n}", f"a:g{n % 2}") for n in range(300)
]


@pytest.fixture
def narrow(spark):
    """Return a session with one shuffle partition, so by default a single task processes the whole table."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.quadmill.smallInputBytes", "0")
    session.conf.set("spark.quadmill.rowsPerSort", str(ROWS_PER_SORT))
    return session


def make_loaded_quads_df(spark, data):
    return table(
        spark, [(*quad, 1) for quad in data], f"{STATEMENT_SCHEMA}, load_no int"
    )


def get_file_row_counts(directory) -> list[int]:
    return [
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    ]


def test_small_load_is_not_sampled_for_every_shuffle_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = QuadStore(session, str(tmp_path))
    run_loads(store, make_loaded_quads_df(session, DATA))
    assert get_file_row_counts(
        tmp_path / "layers" / store.snapshot().layers[0] / "posc"
    ) == [len(DATA)]
    assert_store_contents(store, DATA)


def test_retraction_does_not_sort_remaining_statements_again(narrow, tmp_path):
    store = QuadStore(narrow, str(tmp_path))
    store.add(statements(narrow, DATA[:-1]))
    store.revise(statements(narrow, DATA[-1:]), statements(narrow, DATA[:5]))
    assert [
        sum(get_file_row_counts(tmp_path / "layers" / layer / "ospc"))
        for layer in store.snapshot().layers
    ] == [294, 1]
    assert_store_contents(store, DATA[5:])


def test_retraction_keeps_bloom_filter_false_positives(narrow, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    store = QuadStore(narrow, str(tmp_path))
    store.add(statements(narrow, DATA))
    store.revise(statements(narrow, []), statements(narrow, DATA[:30]))
    assert len(store.snapshot().layers) == 2
    assert_store_contents(store, DATA[30:])


def test_statements_with_constant_column_are_deduplicated_and_sorted(narrow, tmp_path):
    narrow.conf.set("spark.sql.shuffle.partitions", "3")
    narrow.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    statements(narrow, DATA * 2).write.parquet(f"{tmp_path}/input")
    store = QuadStore(narrow, f"{tmp_path}/store")
    store.add(narrow.read.parquet(f"{tmp_path}/input").withColumn("g", lit("a:g")))
    assert_store_contents(store, [(*quad[:-1], "a:g") for quad in DATA])


def test_replacing_documents_shuffles_each_entry_once(spark):
    values = [("a:p", f"word{n:03d}") for n in range(100)]
    schema = "uri string, context string, property string, literal string"
    entries = table(spark, [("a:s", None, *value) for value in values], schema)
    replaced = replace_entries(
        documents(spark, [document("a:s", values[:50])]), entries
    )
    assert count_shuffled_rows(replaced) < 110
    assert rows(replaced.select("doc_version", size("props"), size("text_values"))) == [
        (2, 100, 100)
    ]


def test_large_key_batch_uses_single_range_filter(narrow):
    filtered = filter_by_key_ranges(
        narrow.range(10_000), narrow.range(100, 5000, 2), "id"
    )
    assert filtered._jdf.queryExecution().optimizedPlan().toString().count(">=") == 1
    assert sorted(row.id for row in filtered.collect()) == list(range(100, 4999))


def test_sort_does_not_recompute_postings(narrow, tmp_path):
    call_count = narrow.sparkContext.accumulator(0)
    counting_udf = udf(lambda token: call_count.add(1) or token, "string")
    postings = build_postings(
        documents(
            narrow, [document(f"a:{n}", [("a:p", f"word{n}")]) for n in range(100)]
        )
    )
    narrow.conf.set("spark.sql.shuffle.partitions", "2")
    index = PostingsTable(narrow, str(tmp_path))
    index.overwrite(postings.withColumn("token", counting_udf("token")))
    assert call_count.value == index.rows().count() == 200


def assert_consecutive_positions(index_rows, index: str) -> None:
    sorted_rows = sorted(
        index_rows,
        key=lambda row: [row[column] or "" for column in get_sort_key(index.upper())],
    )
    assert [row[f"{index}_pos"] for row in sorted_rows] == list(range(1, len(DATA) + 1))


@pytest.mark.parametrize("index", ["ospc", "cspo", "posc", "cosp", "cpos", "spoc"])
def test_index_sort_has_bounded_partition_size(narrow, tmp_path, index):
    make_loaded_quads_df(narrow, DATA * 2).write.parquet(f"{tmp_path}/quads.parquet")
    positions = getattr(store_jobs, f"write_{index}")(
        narrow, str(tmp_path), f"{tmp_path}/out"
    )
    assert max(get_file_row_counts(tmp_path / "out" / index)) <= 2 * ROWS_PER_SORT
    assert_consecutive_positions(positions.collect(), index)


def largest_task(frame) -> int:
    return max(
        Counter(
            row[0] for row in frame.select(spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.parametrize(
    "job", [store_jobs.write_graph_indexes, store_jobs.write_triple_indexes]
)
def test_combining_three_index_positions_has_bounded_partition_size(
    narrow, tmp_path, job
):
    make_loaded_quads_df(narrow, DATA * 2).write.parquet(f"{tmp_path}/quads.parquet")
    positions = job(narrow, str(tmp_path))
    assert largest_task(positions) <= ROWS_PER_SORT
    index_rows = positions.collect()
    for column in positions.columns[-3:]:
        assert_consecutive_positions(index_rows, column.removesuffix("_pos"))


def test_new_statements_are_found_in_one_shuffle(narrow, tmp_path):
    narrow.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    narrow.conf.set("spark.sql.shuffle.partitions", "2")
    store = QuadStore(narrow, str(tmp_path))
    store.add(statements(narrow, DATA[:20]))
    new_statements = store.absent(statements(narrow, DATA))
    # Each incoming statement is shuffled once as a row and once as a Bloom filter word.
    assert count_shuffled_rows(new_statements) <= 2 * len(DATA) + 20
    assert sorted(map(tuple, new_statements.collect())) == sorted(DATA[20:])


def test_counter_aggregation_and_diff_have_bounded_partition_size(narrow, tmp_path):
    store = QuadStore(narrow, str(tmp_path))
    store.add(statements(narrow, DATA[:100]))
    counters_before = store.counters()
    store.add(statements(narrow, DATA))
    counter_diff = diff_counters(counters_before, store.counters())
    assert (
        max(largest_task(store.counters()), largest_task(counter_diff))
        <= 2 * ROWS_PER_SORT
    )
    assert rows(counter_diff.groupBy("stat").agg(expr("sum(n_after - n_before)"))) == [
        ("C", 200),
        ("P", 200),
        ("PO", 200),
    ]


def test_drop_graphs_has_bounded_partition_size(narrow, tmp_path):
    make_loaded_quads_df(narrow, DATA).write.parquet(f"{tmp_path}/quads.parquet")
    counter_diff = store_jobs.drop_graphs(
        narrow, str(tmp_path), f"{tmp_path}/store", ["a:g0"]
    )
    store = QuadStore(narrow, f"{tmp_path}/store")
    index_dir = tmp_path / "store" / "layers" / store.snapshot().layers[0] / "cosp"
    assert (
        max(largest_task(counter_diff), *get_file_row_counts(index_dir))
        <= 2 * ROWS_PER_SORT
    )
    assert rows(counter_diff.where("stat = 'C'"), "g", "n_before", "n_after") == [
        ("a:g0", 150, 0)
    ]
    assert_store_contents(store, DATA[1::2])


def test_aggregation_by_resource_shuffles_about_one_row_per_resource(narrow):
    narrow.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    feature_matrix = build_feature_matrix(statements(narrow, DATA))
    assert sorted(map(tuple, feature_matrix.collect())) == sorted(
        {(s, p, None) for s, p, *_ in DATA}
    )
    assert count_shuffled_rows(feature_matrix.groupBy("s").count()) < len(
        {s for s, *_ in DATA}
    ) + len(feature_matrix.inputFiles())
