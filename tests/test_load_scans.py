"""Loads avoid redundant table scans and return correct results for edge-case rows."""

from __future__ import annotations

import pytest

from quadmill.jobs.loads import Warehouse
from quadmill.jobs.refresh import refresh_resources
from quadmill.operators.counters import diff_counters
from quadmill.plans import joins
from quadmill.plans.staging import stage
from quadmill.storage.encoded_store import EncodedStore
from quadmill.storage.quad_store import QuadStore
from tests.support import (
    document,
    documents,
    sort_rows,
    link,
    literal,
    rows,
    rows_read,
    count_scanned_rows,
    count_shuffled_rows,
    statements,
)
from tests.test_growth import get_file_row_counts, largest_task
from tests.test_store import assert_store_contents

ROWS_PER_SORT = 5000


@pytest.fixture
def session(spark):
    """Return a session that uses the large-input plan for every table."""
    session = spark.newSession()
    session.conf.set("spark.quadmill.smallInputBytes", "0")
    session.conf.set("spark.quadmill.rowsPerSort", str(ROWS_PER_SORT))
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "100")
    return session


def make_statements(count: int) -> list[tuple]:
    return [
        literal(f"a:{n // 10:04d}", f"a:p{n % 3}", f"word{n}", "a:g" if n % 2 else None)
        for n in range(count)
    ]


def test_all_six_indexes_are_partitioned_from_one_sample(session, tmp_path):
    data = make_statements(12_000)
    store = QuadStore(session, str(tmp_path))
    source_df = stage(statements(session, data))
    # One scan for the sample, one for each index and one for the counters.
    assert (
        7 * len(data)
        <= rows_read(session, lambda: store.add(source_df))
        < 9 * len(data)
    )
    layer_dir = tmp_path / "layers" / store.snapshot().layers[0]
    assert (
        max(
            get_file_row_counts(layer_dir / "ospc")
            + get_file_row_counts(layer_dir / "cpos")
        )
        <= 1.2 * ROWS_PER_SORT
    )
    assert largest_task(store._in_small_splits([layer_dir.name], "OSPC")) == max(
        get_file_row_counts(layer_dir / "ospc")
    )
    assert_store_contents(store, data)


def test_retraction_scans_layer_for_candidates_once(session, tmp_path):
    data = make_statements(3000)
    store = QuadStore(session, str(tmp_path))
    store.add(statements(session, data))
    empty_df = statements(session, [])
    retracted_df = statements(session, [data[0], data[-1]])
    # One scan to find deletion candidates, five to rewrite the indexes and one for the counters.
    assert rows_read(session, lambda: store.revise(empty_df, retracted_df)) < 7.5 * len(
        data
    )
    assert_store_contents(store, data[1:-1])


def test_layer_with_only_false_positives_is_not_rewritten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    data = make_statements(200)
    store = QuadStore(spark, str(tmp_path))
    store.add(statements(spark, data[::2]))
    snapshot_before = store.snapshot()
    store.revise(statements(spark, []), statements(spark, data[1::2]))
    assert store.snapshot() == snapshot_before


def test_refresh_handles_nulls_duplicates_and_empty_input(session, tmp_path):
    unchanged = literal("a:1", "a:p", "kept")
    added = literal("a:1", "a:p", "")
    null_literal = literal("a:3", "a:p", None)
    unrelated = literal(None, "a:p", "other", "a:g")
    store, index, _ = Warehouse.at(session, str(tmp_path))
    outdated = [literal("a:1", None, None), literal("a:2", "a:p", "x", "a:g")]
    store.add(statements(session, [unchanged, unchanged, unrelated, *outdated]))
    index.overwrite(
        documents(
            session,
            [
                document("a:1", [("a:p", "kept")]),
                document("a:2", [("a:p", "x")], "a:g"),
            ],
        )
    )
    incoming = [unchanged, added, added, null_literal, link("a:2", "a:p", "a:1", "a:g")]
    assert rows(refresh_resources(store, index, statements(session, incoming))) == [
        ("a:1", None, 1, 1, 1, 2, 2),
        ("a:2", "a:g", 1, 1, 0, None, None),
        ("a:3", None, 1, 0, 0, 1, 0),
    ]
    assert rows(store.statements()) == sort_rows({*incoming, unrelated})
    snapshots_before = store.snapshot(), index.snapshot()
    assert refresh_resources(store, index, statements(session, [])).isEmpty()
    assert (store.snapshot(), index.snapshot()) == snapshots_before


def test_term_uses_computes_before_and_after_counts_in_one_scan(spark, tmp_path):
    first_batch = [
        link("a:s", "a:p", "a:s", "a:s"),
        literal("a:s", None, ""),
        literal(None, "a:p", None),
    ] * 2
    store = EncodedStore(spark, str(tmp_path))
    assert store.term_uses(store.contents()).isEmpty()
    store.load(statements(spark, first_batch))
    contents_before = store.contents()
    store.load(statements(spark, [*first_batch, literal("_:b", "a:p", "", "a:g")]))
    columns = "term_value", "known_before", "uses_before", "uses"
    expected = [
        ("", True, 1, 2),
        ("_:b", False, 0, 1),
        ("a:g", False, 0, 1),
        ("a:p", True, 2, 3),
        ("a:s", True, 4, 4),
    ]
    assert rows(store.term_uses(contents_before), *columns) == expected
    counter_row_count = sum(
        sum(get_file_row_counts(counters_dir))
        for counters_dir in tmp_path.glob("layers/*/counters")
    )
    assert count_scanned_rows(
        store.term_uses(contents_before)
    ) <= store.size() + counter_row_count + len(expected)

    store.compact()
    assert rows(store.term_uses(contents_before), *columns) == expected
    assert rows(store.term_uses(), "term_value", "uses") == [
        (term, uses) for term, *_, uses in expected
    ]


def test_unchanged_counters_are_not_shuffled(session, tmp_path):
    edge_cases = [literal("a:s", None, None), literal("a:s", "a:p0", "", "a:g")]
    store = QuadStore(session, str(tmp_path))
    store.add(statements(session, make_statements(1000) + edge_cases))
    before_df = store.counters()
    layers = store.snapshot().layers
    assert diff_counters(
        before_df, store.counters(since=layers), increments=True
    ).isEmpty()

    store.add(
        statements(
            session,
            [*edge_cases, literal("a:t", None, None), literal(None, "a:p0", "", "a:h")]
            * 2,
        )
    )
    diff_df = diff_counters(before_df, store.counters(since=layers), increments=True)
    assert count_shuffled_rows(diff_df) < 50
    assert rows(diff_df) == rows(diff_counters(before_df, store.counters()))
    assert rows(diff_df.where("stat = 'C'"), "g", "n_before", "n_after") == [
        (None, 501, 502),
        ("a:h", 0, 1),
    ]
    with pytest.raises(ValueError):
        store.counters(since=["merged-away"])
