"""Test ingestion of files on disk and the CLI commands built on it."""

from __future__ import annotations

import gzip
import os

import pytest

from quadmill.cli import main
from quadmill.jobs.loads import Warehouse
from quadmill.jobs.options import FullTextOptions, LoadOptions
from quadmill.operators.documents import count_values
from quadmill.schemas import TABLE_SCHEMAS
from quadmill.sources.folders import FolderDelivery
from quadmill.storage.quad_store import QuadStore
from quadmill.storage.search_index import SearchIndex
from tests.support import list_files, rows, table


@pytest.fixture
def upload(tmp_path):
    """Create an input directory of mixed-format files, some deliberately malformed."""
    files = {
        "a.nt": b'# head\r\n<a:a> <a:name> "red widget" .\r\n\r\nbroken\r\n_:x <a:name> "one" .\r\n',
        "b [1]+%41.NQ.GZ": gzip.compress(
            b'<a:b> <a:name> "red red bolt" <a:g> .\n_:x <a:name> "one" .\n'
        ),
        "c {x}.ttl": b"<a:c> <a:note> 'green gear' ; <a:knows> [] .",
        "cut.ttl": b"<a:c> <a:note>",
        "empty.ttl": b"",
        "notes.md": b"hello",
        "_hidden.nt": b'<a:h> <a:name> "hidden" .\nalso broken',
        "_SUCCESS": b"",
        "year=2024/deep/d.nt": b"<a:d> <a:knows> <a:a> .\n",
    }
    for name, content in files.items():
        path = tmp_path / "upload" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return tmp_path / "upload"


def test_reads_each_file_once_using_its_detected_format(spark, upload, tmp_path):
    source = FolderDelivery.find(
        spark, f"{upload}/* , {upload}/a.n?,,{upload}/absent/*"
    )
    actual = rows(source.read(f"{tmp_path}/quarantine"), "s", "o_value", "g")
    assert [row for row in actual if "_:" not in row[0] + row[1]] == [
        ("a:a", "red widget", None),
        ("a:b", "red red bolt", "a:g"),
        ("a:c", "green gear", None),
        ("a:h", "hidden", None),
    ]
    assert len({s for s, value, _ in actual if value == "one"}) == 2
    rejects = rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        "file_path",
        "line_no",
        "reason",
        "raw_text",
    )
    assert [(path.rpartition("/")[2], *rest) for path, *rest in rejects] == [
        ("_SUCCESS", None, "unknown_format", None),
        ("_hidden.nt", 2, "bad_syntax", "also broken"),
        ("a.nt", 4, "bad_syntax", "broken"),
        ("cut.ttl", None, "bad_syntax", None),
        ("notes.md", None, "unknown_format", None),
        ("year=2024", None, "directory", None),
    ]


def test_supports_shared_blank_node_labels_and_custom_base_iri(spark, tmp_path):
    for name in ("a.ttl", "b.ttl"):
        (tmp_path / name).write_text("_:x <knows> [] .")
    options = LoadOptions(
        f"{tmp_path}/*", "/unused", shared_labels=True, base_iri="http://h/v/"
    )
    actual = rows(options.find_files(spark).statements(), "s", "p", "o_value")
    assert {row[:2] for row in actual} == {("_:x", "http://h/v/knows")} and len(
        set(actual)
    ) == 2


def test_double_star_glob_matches_recursively(spark, upload):
    subjects = {
        s
        for (s,) in rows(
            FolderDelivery.find(spark, f"{upload}/**.nt").statements(), "s"
        )
    }
    assert {s for s in subjects if s.startswith("a:")} == {"a:a", "a:d", "a:h"}


def test_listing_large_directory_tree_avoids_per_file_py4j_calls(
    spark, tmp_path, monkeypatch
):
    for file_no in range(4000):
        path = tmp_path / f"{file_no % 2}/{file_no % 8}/{file_no}.nt"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"<a:{file_no}> <a:p> <a:o> .")
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def send_and_record(command, *args, **kwargs):
        response = original_send(command, *args, **kwargs)
        if tmp_path.name in f"{command}{response}":
            calls.append(command)
        return response

    monkeypatch.setattr(client, "send_command", send_and_record)
    source = FolderDelivery.find(spark, f"{tmp_path}/**")
    assert 0 < len(calls) < 100
    assert source.statements().select("s").distinct().count() == 4000


def test_new_change_files_in_same_directory_are_applied_exactly_once(spark, tmp_path):
    for batch_no, path_suffix in ((1, ""), (None, "/"), (2, "/."), (None, "")):
        if batch_no:
            requests = [
                (10 * batch_no + step, "replace", "a", None, None, [("p", str(step))])
                for step in (1, 2)
            ]
            table(spark, requests, TABLE_SCHEMAS["doc_changes"]).write.mode(
                "append"
            ).parquet(f"{tmp_path}/my changes")
        changes_dir = f"{tmp_path}/my changes{path_suffix}"
        assert (
            main(
                [
                    "apply-changes",
                    "--changes",
                    changes_dir,
                    "--location",
                    f"{tmp_path}/i",
                ]
            )
            == 0
        )
    assert rows(SearchIndex(spark, f"{tmp_path}/i").documents(), "doc_version") == [
        (4,)
    ]


def test_rejects_line_with_invalid_utf8(spark, tmp_path):
    (tmp_path / "latin.nt").write_bytes('<a:s> <a:p> "caf\xe9" .'.encode("latin-1"))
    assert rows(
        FolderDelivery.find(spark, f"{tmp_path}/*").rejects(), "line_no", "reason"
    ) == [(1, "bad_syntax")]


def test_source_without_files_is_empty(spark, tmp_path):
    assert (
        FolderDelivery.find(spark, f"{tmp_path}/absent/*")
        .read(f"{tmp_path}/quarantine")
        .isEmpty()
    )


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines = [
        f"bad {n}" if n % 97 == 0 else "" if n % 5 == 0 else f'<a:s> <a:p> "{n}" .'
        for n in range(1, 1501)
    ]
    (tmp_path / "large.nt").write_text("\n".join(lines))
    source = FolderDelivery.find(session, f"{tmp_path}/large.nt")
    assert source.lines.select("split_start").distinct().count() > 5
    assert rows(source.rejects(), "line_no", "raw_text") == [
        (n, f"bad {n}") for n in range(97, 1501, 97)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"source": " , ", "location": "/x"},
        {"source": "*", "location": ""},
        {"source": "*", "location": "/x/*"},
        {"source": "*", "location": "/x", "mode": "fast"},
        {"source": "*", "location": "/x", "base_iri": "relative/"},
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        FullTextOptions(**options)


def test_options_drop_blank_properties_and_default_to_incremental_non_strict():
    assert FullTextOptions("*", "/x", properties=" ,a:p , ,a:q").properties == (
        "a:p",
        "a:q",
    )
    assert FullTextOptions("*", "/x", properties=["", " "]) == FullTextOptions(
        "*", "/x", mode="incremental"
    )
    assert not LoadOptions("*", "/x").strict


def test_strict_load_stores_nothing_on_syntax_errors(spark, upload, tmp_path, capsys):
    assert (
        main(
            [
                "bulk-load",
                "--source",
                f"{upload}/*",
                "--location",
                f"{tmp_path}/store",
                "--strict",
            ]
        )
        == 1
    )
    assert "3 lines or files have bad syntax" in capsys.readouterr().err
    assert not QuadStore(spark, f"{tmp_path}/store").exists()


def test_reload_is_idempotent_and_search_reflects_changes(
    spark, upload, tmp_path, capsys
):
    location = f"{tmp_path}/warehouse"
    warehouse = Warehouse.at(spark, location)

    def collect_state() -> list:
        tables = (
            warehouse.store.counters(),
            count_values(warehouse.index.documents()),
            warehouse.postings.totals(),
        )
        return list(map(rows, tables))

    assert main(["load", "--source", f"{upload}/a.nt", "--location", location]) == 0
    assert main(["load", "--source", f"{upload}/*", "--location", location]) == 0
    state_before = collect_state()
    files_before = list_files(location)
    for path in upload.iterdir():
        os.utime(path, (0, 0))
    assert (
        main(["load", "--source", f"file://{upload}/.//*", "--location", location]) == 0
    )
    assert collect_state() == state_before and list_files(location) == files_before
    assert warehouse.store.size() == 7

    def search() -> list:
        assert main(["search", "red -gear", "--location", location]) == 0
        return [line.split("\t")[1:] for line in capsys.readouterr().out.splitlines()]

    assert search() == [["a:b", "a:g"], ["a:a", ""]]

    changes = [
        (1, "delete", "a:a"),
        (2, "insert", "a:n", None, None, [("a:name", "red")]),
    ]
    table(spark, changes, TABLE_SCHEMAS["doc_changes"]).write.parquet(
        f"{tmp_path}/changes"
    )
    assert (
        main(
            [
                "apply-changes",
                "--changes",
                f"{tmp_path}/changes",
                "--location",
                warehouse.index.location,
            ]
        )
        == 0
    )
    assert main(["refresh", "--location", location]) == 0
    assert sorted(search()) == [["a:b", "a:g"], ["a:n", ""]]
    assert len(warehouse.postings.snapshot().layers) > 1

    assert main(["clear-contexts", "", "--location", warehouse.index.location]) == 0
    assert main(["refresh", "--location", location]) == 0
    assert set(rows(warehouse.postings.rows(), "uri")) == {("a:b",)}


def test_nquads_export_and_load_round_trip(spark, upload, tmp_path):
    original_dir, reloaded_dir, export_dir = (
        f"{tmp_path}/{name}" for name in ("first", "second", "export")
    )
    assert (
        main(["bulk-load", "--source", f"{upload}/**", "--location", original_dir]) == 0
    )
    assert (
        main(["export-nquads", "--location", original_dir, "--output", export_dir]) == 0
    )
    reload_args = ["--default-format", "nquads", "--shared-labels"]
    assert (
        main(
            [
                "bulk-load",
                "--source",
                f"{export_dir}/*",
                "--location",
                reloaded_dir,
                *reload_args,
            ]
        )
        == 0
    )
    original_rows = rows(QuadStore(spark, original_dir).statements())
    assert (
        len(original_rows) == 8
        and rows(QuadStore(spark, reloaded_dir).statements()) == original_rows
    )


def test_cli_lists_and_runs_builtin_jobs(spark, small_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "cardinalities" in capsys.readouterr().out
    assert (
        main(["run", "entity_table", "--data", small_dir, "--output", str(tmp_path)])
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == rows(
        spark.read.parquet(f"{tmp_path}/organisations")
    )
    assert main(["compact", "--location", f"{tmp_path}/absent"]) == 1
