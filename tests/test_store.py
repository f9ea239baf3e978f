"""Tests for the on-disk contents and failure recovery of the quad store and counter table."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quadmill.jobs.load_series import finished_loads, run_loads
from quadmill.operators.counters import count_statements
from quadmill.operators.documents import select_documents
from quadmill.operators.indexes import GRAPH_INDEXES, INDEXES, get_sort_key
from quadmill.schemas import STATEMENT_COLUMNS, STATEMENT_SCHEMA
from quadmill.storage.append_log import AppendLog
from quadmill.storage.counter_table import CounterTable
from quadmill.storage.encoded_store import EncodedStore
from quadmill.storage.keyed_table import KeyedTable
from quadmill.storage.layers import Batch
from quadmill.storage.quad_store import QuadStore
from tests.support import (
    list_files,
    sort_rows,
    link,
    literal,
    rows,
    count_scanned_rows,
    statements,
    table,
)

DATA = [
    *(link("a:hub", "a:lists", f"a:{n}", "a:g1") for n in range(40)),
    *(
        literal(f"a:{n}", f"a:p{n % 3}", str(n % 5), [None, "a:g1", "a:g2"][n % 3])
        for n in range(40)
    ),
    literal("a:0", "a:p0", "0", lang="en"),
]


def expected_counters(quads) -> list[tuple]:
    counts = Counter()
    for _, p, *term, g in quads:
        counts.update(
            [("C", g, *[None] * 5), ("P", None, p, *[None] * 4), ("PO", None, p, *term)]
        )
    return sort_rows((*key, n) for key, n in counts.items())


def assert_store_contents(store: QuadStore, expected) -> None:
    """Assert that each index holds exactly the expected quads in sorted, non-overlapping files and counters match."""
    for index in INDEXES:
        actual = []
        for layer in store.snapshot().layers:
            paths = Path(store.location, "layers", layer, index.lower()).rglob(
                "*.parquet"
            )
            files = [
                records
                for path in paths
                if (records := pq.ParquetFile(path).read().to_pylist())
            ]
            runs = sorted(
                [
                    [(row[c] is not None, row[c]) for c in get_sort_key(index)]
                    for row in file
                ]
                for file in files
            )
            keys = [key for run in runs for key in run]
            assert keys == sorted(keys)
            actual += [
                tuple(row[column] for column in STATEMENT_COLUMNS)
                for file in files
                for row in file
            ]
        assert sort_rows(actual) == sort_rows(
            {quad for quad in expected if quad[-1] or index not in GRAPH_INDEXES}
        )
    assert rows(store.counters()) == expected_counters(set(expected))


def test_tables_stay_consistent_after_overlapping_loads_drops_and_compaction(
    cramped, tmp_path
):
    store = QuadStore(cramped, str(tmp_path))
    assert store.add(statements(cramped, DATA[:30] * 2)) == 30
    assert store.add(statements(cramped, DATA[20:])) == len(DATA) - 30
    assert_store_contents(store, DATA)

    loaded_snapshot = store.snapshot()
    assert store.add(statements(cramped, DATA)) == 0
    assert store.snapshot() == loaded_snapshot

    store.drop_graphs(["a:g2", "a:absent"])
    remaining_quads = [quad for quad in DATA if quad[-1] != "a:g2"]
    assert_store_contents(store, remaining_quads)
    assert store.snapshot().layers[0] == loaded_snapshot.layers[0]

    store.compact()
    assert len(store.snapshot().layers) == 1
    assert_store_contents(store, remaining_quads)
    assert {path.rpartition("/")[2] for path in store.unused_layers()} >= set(
        loaded_snapshot.layers
    )

    store.drop_graphs(["a:g1"])
    assert_store_contents(store, [quad for quad in DATA if quad[-1] is None])
    assert store.index("CSPO").isEmpty()


def test_partial_compaction_skips_large_layer(spark, tmp_path):
    large_batch = [literal("a:s", "a:p", str(7**n)) for n in range(300)]
    store = QuadStore(spark, str(tmp_path))
    for batch in (large_batch, DATA[:1], DATA[1:2]):
        store.add(statements(spark, batch))
    layers_before = store.snapshot().layers
    store.compact(max_layers=2)
    layers_after = store.snapshot().layers
    assert len(layers_after) == 2 and set(layers_before) & set(layers_after) == {
        layers_before[0]
    }
    assert_store_contents(store, large_batch + DATA[:2])


def test_lookup_uses_index_with_matching_key_prefix(spark, tmp_path):
    store = QuadStore(spark, str(tmp_path))
    store.add(statements(spark, DATA))
    matched_df = store.match(p="a:p0", o=("literal", "0", None, None))
    assert rows(matched_df, "s") == [("a:0",), ("a:15",), ("a:30",)]
    assert all("/posc/" in path for path in matched_df.inputFiles())
    assert all(
        "/cosp/" in path
        for path in store.match(o=("iri", "a:1", None, None), g="a:g1").inputFiles()
    )


def test_load_series_resumes_after_mid_load_failure(spark, tmp_path):
    batches = {2: DATA[:50], 5: DATA[30:], 9: DATA[:3]}
    schema = f"{STATEMENT_SCHEMA}, load_no int"
    loads_df = table(
        spark,
        [(*quad, load_no) for load_no, batch in batches.items() for quad in batch],
        schema,
    )
    store = QuadStore(spark, str(tmp_path))
    written_tables = []

    def fail_in_second_load(table_name: str) -> None:
        if store.exists() and table_name == "CPOS":
            raise OSError("made-up failure")

    with pytest.raises(OSError):
        run_loads(store, loads_df, before_write=fail_in_second_load)
    assert_store_contents(store, DATA[:50])
    assert len(store.unused_layers()) == 1

    run_loads(store, loads_df, before_write=written_tables.append)
    assert written_tables.count("CPOS") == 1
    assert_store_contents(store, DATA)
    assert rows(finished_loads(store)) == [
        (2, 50, 50, 46, 50),
        (5, 51, 31, 20, 81),
        (9, 3, 0, 0, 81),
    ]


def test_encoded_store_adds_only_new_terms_and_decodes_ids(spark, tmp_path):
    store = EncodedStore(spark, str(tmp_path))
    assert store.load(statements(spark, DATA[:30] * 2)) == 30
    old_terms = rows(store.dictionary())
    assert store.load(statements(spark, DATA[20:])) == len(DATA) - 30
    terms = rows(store.dictionary())
    files_before = list_files(tmp_path)
    assert (
        len(old_terms) == 33
        and set(old_terms) < set(terms)
        and len({row[-1] for row in terms}) == len(terms) == 53
    )
    assert rows(store.decoded("OSPC")) == sort_rows(DATA)
    assert rows(store.decoded("CPOS")) == sort_rows(quad for quad in DATA if quad[-1])
    assert rows(store.counters(), "stat", "n") == sorted(
        (row[0], row[-1]) for row in expected_counters(DATA)
    )
    assert (
        store.load(statements(spark, DATA)) == 0
        and list_files(tmp_path) == files_before
    )


def test_small_batch_lookup_prunes_files_by_key(cramped, tmp_path):
    target = KeyedTable(
        cramped, str(tmp_path), "uri string, context string", ["uri", "context"]
    )
    target.overwrite(
        cramped.range(3000).selectExpr(
            "lpad(string(id * 7 % 3000), 4, '0') AS uri", "'g' AS context"
        )
    )
    df = select_documents(
        target.rows(),
        table(cramped, [("0003", "g"), ("0100", "g")], "uri string, context string"),
    )
    assert count_scanned_rows(df) < 1500 and rows(df) == [("0003", "g"), ("0100", "g")]


def test_counter_updates_are_idempotent_per_batch(spark, tmp_path):
    counts_df = count_statements(statements(spark, DATA))
    counter_table = CounterTable(spark, str(tmp_path), seed=counts_df, max_layers=2)
    for batch_id in (0, 1, 1, 0):
        counter_table.add(counts_df, Batch("feed", batch_id))
    assert rows(counter_table.counters()) == expected_counters(DATA * 3)
    counter_table.add(counts_df, Batch("other feed", 0))
    assert len(counter_table.snapshot().layers) == 1
    assert rows(counter_table.counters()) == expected_counters(DATA * 4)


def test_append_log_is_idempotent_across_compaction(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint", max_layers=2)
    for batch_id in (0, 1, 2, 2, 3):
        log.append(spark.range(batch_id, batch_id + 1), Batch("feed", batch_id))
    assert (
        rows(log.rows()) == [(0,), (1,), (2,), (3,)] and len(log.snapshot().layers) <= 2
    )


def test_keyed_table_returns_latest_row_per_key_across_layers(spark, tmp_path):
    schema = "key string, value int"
    target = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        seed=table(spark, [("seed", 0)], schema),
        max_layers=3,
    )
    expected = {"seed": 0}
    for changes in (
        {"a": 1, None: 1},
        {None: 2, "b": 2},
        {"a": None, "b": 3},
        {"a": 4, "seed": None},
    ):
        changes_df = table(spark, list(changes.items()), schema)
        target.upsert(changes_df.where("value IS NOT NULL"), changes_df)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert rows(target.rows()) == sort_rows(expected.items())
    assert len(target.snapshot().layers) == 1


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    target = KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], max_layers=2
    )
    target.overwrite(spark.range(5000).selectExpr("id", "xxhash64(id) AS value"))
    base_layers = target.snapshot().layers
    for key in range(3):
        target.upsert(
            table(spark, [(key, 0)] if key else [], "id bigint, value bigint"),
            spark.range(key, key + 1),
        )
    assert target.snapshot().layers[:-1] == base_layers
    assert target.rows().count() == 4999 and rows(target.rows().where("id < 3")) == [
        (1, 0),
        (2, 0),
    ]
    assert rows(target.changed_keys(since=base_layers)) == [(0,), (1,), (2,)]


def test_concurrent_write_conflict_raises_and_preserves_first_commit(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), "key string", ["key"])
    slow_df, fast_df = (
        table(spark, [(name,)], "key string") for name in ("slow", "fast")
    )
    with pytest.raises(FileExistsError):
        target.upsert(slow_df, slow_df, alongside=[lambda: target.overwrite(fast_df)])
    assert rows(target.rows()) == [("fast",)]
