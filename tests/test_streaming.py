"""Tests for streaming jobs with late data, duplicate data and mid-batch failures."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from quadmill.schemas import TABLE_SCHEMAS
from quadmill.sources.delivery import RdfSource
from quadmill.storage.counter_table import CounterTable
from quadmill.storage.quad_store import QuadStore
from quadmill.storage.search_index import SearchIndex
from quadmill.streaming import search, statements
from quadmill.streaming.feeds import STATE_SETTINGS, FileStreamSource
from tests.support import document, documents, link, rows, table


def make_stream_source(spark, base_dir, table_name: str) -> FileStreamSource:
    return FileStreamSource(
        spark, f"{base_dir}/inbox", TABLE_SCHEMAS[table_name], f"{base_dir}/checkpoint"
    )


def append_to_inbox(source: FileStreamSource, records: list[tuple]) -> None:
    table(source.spark, records, source.schema).write.mode("append").parquet(
        source.inbox
    )


class FailsAfterWriting(CounterTable):
    def add(self, counts, batch):
        super().add(counts, batch)
        raise OSError("made-up failure")


def test_batch_replayed_after_failure_is_counted_exactly_once(spark, tmp_path):
    source = make_stream_source(spark, tmp_path, "quads")
    append_to_inbox(
        source, [link("a", "p", "o"), link("a", "p", "o"), link("b", "p", "o")]
    )
    with pytest.raises(StreamingQueryException):
        statements.count_new_statements(
            source, FailsAfterWriting(spark, f"{tmp_path}/counters")
        ).awaitTermination()

    append_to_inbox(source, [link("a", "p", "o"), link("c", "p", "o")])
    counter_table = CounterTable(spark, f"{tmp_path}/counters")
    query = statements.count_new_statements(source, counter_table)
    query.awaitTermination()
    assert rows(counter_table.counters(), "stat", "n") == [
        ("C", 3),
        ("P", 3),
        ("PO", 3),
    ]
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_late_request_reapplies_subsequent_changes(spark, tmp_path):
    source = make_stream_source(spark, tmp_path, "doc_changes")
    seed_df = documents(
        spark, [document("a", [("name", "A")]), document("b", [("name", "B")])]
    )
    index = SearchIndex(spark, f"{tmp_path}/index", seed=seed_df)

    def apply_requests(*requests: tuple) -> list[tuple]:
        append_to_inbox(source, list(requests))
        search.follow_changes(source, index, seed_df).awaitTermination()
        return rows(index.documents(), "uri", "doc_version", "text_values")

    replace_request = (4, "replace", "b", None, None, [("name", "B2")])
    assert apply_requests((3, "delete", "a", None, 1), replace_request) == [
        ("b", 2, ["B2"])
    ]
    late_request = (1, "merge", "a", None, None, [("name", "late")])
    in_order_request = (5, "replace", "b", None, None, [("name", "B3")])
    assert apply_requests(late_request, in_order_request) == [
        ("a", 2, ["A", "late"]),
        ("b", 3, ["B3"]),
    ]
    assert apply_requests(replace_request) == [
        ("a", 2, ["A", "late"]),
        ("b", 3, ["B3"]),
    ]


def test_stream_quarantines_malformed_lines(spark, tmp_path):
    source = make_stream_source(spark, tmp_path, "rdf_lines")
    files_df = table(spark, [(1, "/a.nt", False)], TABLE_SCHEMAS["rdf_files"])
    store = QuadStore(spark, f"{tmp_path}/store")
    # The malformed line is synthetic test data.
    append_to_inbox(
        source,
        [(1, 1, "<a:s> <a:p> <a:o> ."), (1, 2, "broken"), (2, 1, "of no listed file")],
    )
    statements.load_lines(
        source, RdfSource.from_tables(files_df, table(spark, [], source.schema)), store
    ).awaitTermination()
    assert rows(store.statements()) == [link("a:s", "a:p", "a:o")]
    assert rows(statements.bad_lines(store).rows()) == [
        (1, "/a.nt", 2, "bad_syntax", "broken")
    ]
