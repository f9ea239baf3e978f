from __future__ import annotations

import json

from pyspark.sql.functions import lit

from quadmill.operators import changes, dictionary
from quadmill.operators import documents as operators
from quadmill.operators.documents import count_values
from quadmill.schemas import TABLE_SCHEMAS
from quadmill.sources.json_documents import (
    extract_exported_positions,
    restore_documents,
)
from quadmill.storage.exports import write_json_documents
from quadmill.storage.search_index import SearchIndex
from tests.support import document, documents, link, literal, rows, statements, table

ENTRY_SCHEMA = "uri string, context string, property string, literal string"
LARGE_DOCUMENT_ENTRIES = [(f"p{n % 2}", f"red value {n}") for n in range(120)]


def test_builds_documents_by_subject_and_by_context(spark):
    quads = statements(
        spark,
        [
            literal("a", "name", "Alice"),
            literal("a", "name", "Alice", "g1"),
            literal("a", "name", "Alicia", lang="es"),
            literal("a", "nick", "Alice"),
            link("b", "knows", "a"),
        ],
    )
    by_subject = operators.build_subject_documents(quads)
    by_context = operators.build_context_documents(quads)
    columns = "uri", "context", "doc_version", "text_values"
    assert rows(by_subject, *columns) == [("a", None, 1, ["Alice", "Alice", "Alicia"])]
    assert rows(by_context, *columns) == [
        ("a", None, 1, ["Alice", "Alicia"]),
        ("a", "g1", 1, ["Alice"]),
    ]


def test_merge_adds_only_new_entries_and_is_idempotent(spark, tmp_path):
    stored = documents(
        spark, [document(uri, [("name", "A"), ("name", "A")]) for uri in "abc"]
    )
    entries = [
        ("a", None, "name", "A"),
        ("b", None, "nick", "A"),
        ("c", None, "name", "B"),
        ("c", "g", "name", "B"),
    ]
    index = SearchIndex(spark, str(tmp_path), seed=stored)
    for _ in range(2):
        index.merge(table(spark, entries * 2, ENTRY_SCHEMA))
        assert rows(
            index.documents(),
            "uri",
            "context",
            "doc_version",
            "text_values",
            "props.property",
        ) == [
            ("a", None, 1, ["A", "A"], ["name", "name"]),
            ("b", None, 2, ["A", "A"], ["name", "name", "nick"]),
            ("c", None, 2, ["A", "A", "B"], ["name", "name", "name"]),
            ("c", "g", 1, ["B"], ["name"]),
        ]


def test_clear_empties_index_and_preserves_schema(spark, tmp_path):
    index = SearchIndex(
        spark, str(tmp_path), seed=documents(spark, [document("a", [])])
    )
    index.clear()
    written = spark.read.parquet(f"{tmp_path}/layers/*/rows")
    assert written.isEmpty() and index.documents().isEmpty()
    assert written.dtypes == index.documents().dtypes


def test_20mb_document_is_stored_as_one_row_and_exported_as_one_json_object(
    cramped, tmp_path
):
    entries = cramped.range(20_000).selectExpr(
        "'large' AS uri",
        "string(NULL) AS context",
        "'p' AS property",
        "rpad(string(id), 1000, ' x') AS literal",
    )
    index = SearchIndex(cramped, f"{tmp_path}/index")
    index.merge(entries)
    assert rows(
        operators.summarise_documents(index.documents()), "uri", "entries", "text_count"
    ) == [("large", 20_000, 20_000)]
    (line,) = write_json_documents(index.documents(), f"{tmp_path}/json").collect()
    assert len(json.loads(line.json_text)["_source"]["p_p"]) == 20_000


def test_restore_keeps_latest_backup_row_on_version_tie(spark):
    def make_dump_row(dump_id: int, version: int, value: str, **extra) -> tuple:
        return dump_id, json.dumps(
            {"_version": version, "_source": {"uri": "a", "p_n": value}, **extra}
        )

    dump = table(
        spark,
        [
            make_dump_row(1, 2, "tied", _part=1),
            make_dump_row(2, 2, "later"),
            make_dump_row(3, 1, "old"),
        ],
        TABLE_SCHEMAS["doc_dump"],
    )
    assert rows(restore_documents(dump).documents, "doc_version", "props.literal") == [
        (2, ["later"])
    ]


def test_json_export_and_restore_round_trip(spark, tmp_path):
    entries = [("http://e.org/a.b", 'line\n"two" \xe9\U0001f600'), ("n", "1")]
    original = documents(
        spark,
        [
            document("large", LARGE_DOCUMENT_ENTRIES),
            document("q", entries * 2, "g", 7),
            document("e", []),
        ],
    )
    lines = write_json_documents(original, f"{tmp_path}/json")
    restored = restore_documents(
        lines.selectExpr("xxhash64(json_text) AS dump_id", "json_text")
    )
    assert restored.unusable.isEmpty()
    assert rows(count_values(restored.documents)) == rows(count_values(original))


def test_applies_only_first_insert_and_first_matching_delete(spark):
    stored = documents(spark, [document("a", [("p", "1")], version=4)])
    requests = [
        (3, "insert", "b", None, None, LARGE_DOCUMENT_ENTRIES),
        (2, "insert", "b", None, None, LARGE_DOCUMENT_ENTRIES[:2]),
        (1, "insert", "a"),
    ]
    requests += [
        (4, "delete", "a", None, 3),
        (5, "delete", "a", None, 4),
        (6, "delete", "a"),
        (7, "delete", "a", "g"),
    ]
    requests = table(spark, requests * 2, TABLE_SCHEMAS["doc_changes"])
    inserted = changes.insert_documents(stored, requests)
    deleted = changes.delete_documents(stored, requests)
    columns = "seq", "outcome", "doc_version"
    assert rows(inserted.outcomes, *columns, "entries") == [
        (1, "conflict", 4, 1),
        (2, "created", 1, 2),
        (3, "conflict", 1, 2),
    ]
    assert rows(inserted.documents, "uri", "text_values") == [
        ("b", ["red value 0", "red value 1"])
    ]
    assert rows(deleted.outcomes, *columns) == [
        (4, "conflict", 4),
        (5, "deleted", 4),
        (6, "missing", None),
        (7, "missing", None),
    ]


def test_lookups_and_scopes_distinguish_default_and_named_graphs(spark):
    stored = documents(
        spark,
        [
            document("a", [("p", "1"), ("p", "1"), ("q", "2")]),
            document("a", [], "g", 5),
        ],
    )
    lookups = table(
        spark,
        [(1, "a"), (2, "a", "g"), (3, "a", ""), (4, "A")],
        "lookup_id bigint, uri string, context string",
    )
    assert rows(
        operators.fetch_by_key(stored, lookups),
        "lookup_id",
        "doc_version",
        "literal",
        "copies",
    ) == [
        (1, 1, "1", 2),
        (1, 1, "2", 1),
        (2, 5, None, 0),
    ]
    by_subject = operators.fetch_by_subject(
        stored, lookups.where("lookup_id > 2").drop("context")
    )
    assert rows(by_subject, "lookup_id", "context", "entries", "properties") == [
        (3, None, 3, 2),
        (3, "g", 0, 0),
    ]
    scopes = {("graph", None): [None], ("graph", "g"): ["g"], ("graph", "h"): []}
    scopes |= {("named", "h"): ["g"], ("all", "g"): [None, "g"]}
    for (scope, context), expected in scopes.items():
        assert rows(
            stored.where(operators.in_scope(lit(scope), lit(context))), "context"
        ) == list(zip(expected))


def test_same_text_with_different_kinds_gets_distinct_term_ids(spark):
    quads = statements(
        spark,
        [
            link("a", "a", "a", "_:a"),
            literal("_:a", "a", "a"),
            literal("a", "a", "a", lang="en"),
        ],
    )
    terms = rows(dictionary.build_dictionary(quads), "kind", "lang", "uses", "term_id")
    assert [term[:3] for term in terms] == [
        ("bnode", None, 2),
        ("iri", None, 6),
        ("literal", None, 1),
        ("literal", "en", 1),
    ]
    assert len({term[3] for term in terms}) == 4


def test_valid_points_and_polygons_populate_geo_fields(spark, tmp_path):
    values = [
        "POINT(2 1e-1)",
        "point (1.5 -3)",
        "POINT(2 1e-1)",
        "POINT(0 91)",
        "POINT(1",
        "LINESTRING(0 0, 1 1)",
    ]
    values += ["POLYGON((0 0, 1 0, 0 1, 0 0))", "POLYGON((0 0, 1 0, 0 1, 1 1))"]
    entries = [("a.b", value) for value in values] + [("other", "POINT(1 1)")]
    stored = documents(
        spark,
        [document("d", entries), document("d", entries[:1], "null"), document("e", [])],
    )
    lines = write_json_documents(stored, f"{tmp_path}/json", wkt_properties=["a.b"])
    source = {
        record["_id"]: record["_source"]
        for record in (json.loads(line) for line, in lines.collect())
    }["d"]
    assert {
        name: field for name, field in source.items() if name.startswith("_geo")
    } == {
        "_geopoint_a^b": [{"lon": 2, "lat": 0.1}, {"lon": 1.5, "lat": -3}],
        "_geoshape_a^b": [
            {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 1], [0, 0]]]}
        ],
    }
    assert rows(extract_exported_positions(lines).drop("uri", "field_name")) == [
        *[
            (None, 1, 1, 1, 0, 0),
            (None, 1, 1, 1, 2, 0.1),
            (None, 1, 1, 2, 1, 0),
            (None, 1, 1, 3, 0, 1),
        ],
        *[(None, 1, 1, 4, 0, 0), (None, 2, 1, 1, 1.5, -3), ("null", 1, 1, 1, 2, 0.1)],
    ]


def test_json_export_limits_documents_per_file_and_writes_no_empty_files(
    spark, tmp_path
):
    document_rows = [
        document(
            f"a:{n}", [("http://e.org/p", "x"), ("q", "y"), ("q", "y")], text=["x"]
        )
        for n in range(7)
    ]
    write_json_documents(
        documents(spark, document_rows), f"{tmp_path}/some", documents_per_file=2
    )
    files = [
        path.read_text().splitlines() for path in (tmp_path / "some").rglob("part-*")
    ]
    assert sum(map(len, files)) == 7 and all(1 <= len(lines) <= 2 for lines in files)
    assert json.loads(min(line for lines in files for line in lines)) == {
        "_id": "a:0",
        "_type": "resource",
        "_version": 1,
        "_source": {
            "uri": "a:0",
            "context": "null",
            "text": "x",
            "p_http://e^org/p": "x",
            "p_q": ["y", "y"],
        },
    }
    assert write_json_documents(documents(spark, []), f"{tmp_path}/none").isEmpty()
    assert not list((tmp_path / "none").rglob("part-*"))
