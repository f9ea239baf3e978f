"""The smallest test dataset, extended with edge-case rows.

All added rows, including the corrupt lines and backups, are synthetic.
"""

from __future__ import annotations

import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quadmill.queries.common import DATATYPE_NS, GRAPH_NS, RESOURCE_NS, VOCABULARY_NS
from quadmill.schemas import TABLE_SCHEMAS
from tests.support import link, literal

V = VOCABULARY_NS
A = RESOURCE_NS + "odd/a"
B = RESOURCE_NS + "odd/b"
C = RESOURCE_NS + "odd/c"
NAME = V + "name"
NOTE = V + "note"
LOCATION = V + "location"
CLEF = "\N{MUSICAL SYMBOL G CLEF}"
BOLD_A = "\N{MATHEMATICAL BOLD SMALL A}"


def _make_typed_literals(predicate: str, datatype: str, *values: str) -> list[tuple]:
    return [
        literal(A, V + predicate, value, datatype=DATATYPE_NS + datatype)
        for value in values
    ]


QUADS = [
    *(
        literal(A, NAME, value)
        for value in (
            "",
            " ",
            "_:x",
            B,
            'say "hi"\\\r\n\t',
            CLEF,
            "\N{HALFWIDTH BLACK SQUARE}",
        )
    ),
    literal(A, NAME, "same", lang="en"),
    literal(A, NAME, "same", datatype="en"),
    literal(A, NAME, "same", lang="en", datatype="en"),
    literal(A, NOTE, "same", g=""),
    literal("_:odd", NOTE, "Timber & stone", g="_:graph"),
    literal(A + " <spaced>^", NOTE, "timber", g=GRAPH_NS + "staging"),
    (A, NOTE, "mystery", "?", None, None, None),
    *_make_typed_literals(
        "founded",
        "date",
        "2023-02-29",
        "2024-02-29",
        "0000-01-01",
        "1582-10-10",
        "1900-02-29",
        "2020-01-01\n",
    ),
    *_make_typed_literals("staff", "integer", "+007", "9" * 18, "9" * 19, " 1", "1\n"),
    *_make_typed_literals(
        "revenue", "decimal", ".", "1.", ".5", "-12.50", "1.234", "9" * 15 + ".99"
    ),
    *_make_typed_literals("year", "integer", "0099", "2020", "20201"),
    literal(A, V + "regNo", "1"),
    link(B, V + "regNo", A),
    link(A, V + "filer", B),
    link(B, V + "address", "_:o1"),
    link(B, V + "address", "_:o2"),
    link("_:o1", V + "town", C),
    link("_:o2", V + "town", C),
    link("_:o1", V + "previous", "_:o2"),
    link("_:o2", V + "previous", "_:o1"),
    *(
        link(s, V + p, o)
        for p in ("parent", "sameAs", "subClassOf")
        for s, o in ((A, B), (B, C), (C, A), (A, A))
    ),
    link(A + "/alone", V + "sameAs", A + "/alone"),
    link(A, V + "type", B),
    link(A, V + "knows", RESOURCE_NS + "org/state"),
    *(
        literal(A, LOCATION, f"POINT({xy})")
        for xy in ("180 0", "10 90", "1 1", ".5e1 5.")
    ),
    *(literal(A, LOCATION, f"POINT({xy})") for xy in ("1e999 0", "1\t1", "180.1 0")),
    *(
        literal(B, LOCATION, f"point ( {xy} )")
        for xy in ("-180 0", "-170 90", "2 2", "0 2")
    ),
    literal(C, LOCATION, "POINT(-179.999 0.001)"),
    literal(C, LOCATION, "POINT(2.5 2.5)\n"),
    literal(
        C,
        V + "boundary",
        "polygon ( (0 0 , 4 0,4 4, 0 4, 0.0 -0) , (1.5 1.5, 3 1.5, 3 3, 1.5 3, 1.5 1.5) )",
    ),
    literal(B, V + "boundary", "POLYGON((0 0, 9 0, 9 9, 0 9, 0 0), (1 1, 2 2, 1 1))"),
    literal(
        A, V + "boundary", "POLYGON((-180 -90, 180 -90, 180 90, -180 90, -180 -90))"
    ),
]

LINES = [
    r'<a:s><a:p>"tight"@EN-gb.',
    r'<a:s> <a:p> "" .',
    r'<a:s> <a:p> "x"^^<http://www.w3.org/2001/XMLSchema#string> <a:g> .',
    r"_:b.1 <a:p> _:b.1.",
    r'<a:s> <a:p> "\\U0001F600 \U0001F600 \U0000FEFF \b\f\'" . # "comment" .',
    r"<\U00000061:s> <a:p> <a:\U00000020> .",
    r'<a:s> <a:p> "\U0000D800" .',
    r'<a:s> <a:p> "\U00110000" .',
    r'<a:s> <a:p> "x"^^<relative> .',
    r'<a:s> <a:p> <a:o> "graph" .',
    r"<a:s> <a:p> <a:o> . <a:s> <a:p> <a:o> .",
    "\t # only a comment",
]

DUMPS = [
    json.dumps(
        {
            "_version": 2,
            "_source": {
                "uri": A,
                "context": 7,
                "p_a^b": ["x", 1, None, ["y"], "x"],
                "p_n": 5,
            },
        }
    ),
    json.dumps(
        {
            "_version": 2,
            "_source": {"uri": A, "context": "null", "p_": "tie", "p_o": {"k": "v"}},
        }
    ),
    json.dumps(
        {
            "_version": 1,
            "_source": {
                "uri": B,
                "context": {},
                "p_a^b": ["x", 1, None, ["y"], "x"],
                "p_t": True,
            },
        }
    ),
    json.dumps({"_version": "9", "_source": {"uri": A, "p_a": "quoted version"}}),
    json.dumps({"_version": 9.5, "_source": {"uri": A, "p_a": "fraction"}}),
    json.dumps({"_version": 9, "_source": {"uri": 5, "p_a": "numeric uri"}}),
    json.dumps({"_version": 9, "_source": {"uri": A, "p_a": "trailing"}}) + ' , "x"',
    json.dumps([{"_version": 9, "_source": {"uri": A, "p_a": "in a list"}}]),
    json.dumps({"_version": 9, "_source": "text"}),
]

SEARCHES = [
    ("terms", f"ODD {BOLD_A}odd $1", None, None, 2),
    ("terms", "odd", NAME, A, None),
    ("phrase", "odd odd", None, None, None),
    ("phrase", "end start", NAME, None, None),
    ("fuzzy", f"{BOLD_A}{BOLD_A}odd", None, None, None),
    ("fuzzy", "two words", None, None, None),
    ("prefix", "o_d", None, None, None),
    ("prefix", "\\", None, None, None),
    ("wildcard", "?odd", None, None, None),
    ("wildcard", "*", NOTE, None, None),
    ("regex", "odd|end", None, None, None),
    ("regex", "o)(dd", None, None, None),
    ("range", " TO 1", None, None, None),
    ("range", "a to b to c", None, None, None),
    ("range", "n TO p", NAME, None, None),
]
CLAUSES = [
    None,
    [("must_not", None, "odd", None)],
    [
        None,
        ("must", None, "two words", 1.0),
        ("MUST", None, "x", 1.0),
        ("should", NAME, "Odd!", -2.0),
    ],
    [
        ("must", None, "odd", None),
        ("must", None, "odd", 0.0),
        ("should", None, None, 1.0),
    ],
]


def _build_edge_case_rows() -> dict[str, list[tuple]]:
    edge_case_text = f"odd odd odd, {BOLD_A}odd ODD{CLEF}odd the end"
    wide_entries = [
        (f"{V}wide{index % 7}", f"value {index % 40} odd") for index in range(90)
    ]
    changes = [
        (
            "merge",
            A,
            None,
            None,
            [(NAME, "start"), (NOTE, "new"), (NOTE, "new"), (None, "x"), None],
        ),
        ("update", A, None, 4, None),
        ("upsert", A, None, None, [(NAME, "ignored")]),
        ("insert", C, "", None, None),
        ("replace", C, None, None, []),
        ("replace", B, None, None, None),
        ("replace", B, "wide", None, wide_entries[:80]),
        ("merge", B, "wide", None, [(NOTE, "one more")]),
        ("delete", C, "", 2, None),
    ]
    return {
        "quads": [(*quad, load_no, None) for quad in QUADS for load_no in (3, 40)],
        "rdf_files": [
            (1, "/odd/a.Nt.GZ", False, None, None),
            (2, "/upload/register/dump-odd.nq", False, None, None),
            (3, "/upload/register/dump-odd.nq", False, None, None),
            (4, "/odd/folder.nq", True, None, None),
            (
                5,
                "/upload/models/odd.TTL",
                False,
                None,
                b"<a:s> <a:p> [ <a:q> (1 2.0) ], 'x', \"x\" .",
            ),
            (6, "/odd/unreadable.ttl", False, None, None),
            (7, "/odd/cut.n3", False, None, b"<a:s> <a:p> <a:o> . <a:s> <a:p>"),
            (8, "/odd/notes.nt\n", False, None, b""),
            (9, "/odd/empty.nt", False, None, None),
        ],
        "rdf_lines": [
            (file_id, line_no, line)
            for file_id in (1, 2, 3, 4, 99)
            for line_no, line in enumerate(LINES, 1)
        ],
        "stored_counts": [
            ("C", "", NAME, None, None, None, None, 5),
            ("P", "stray", NAME, "iri", None, None, None, -3),
            ("X", None, None, None, None, None, None, 0),
        ],
        "quad_patterns": [
            (1, None, None, "literal", None, "unbound", None, None),
            (2, None, NAME, "literal", "same", None, "en", None),
            (3, None, NAME, None, "same", None, None, None),
            (4, A, None, None, None, None, None, ""),
        ],
        "search_docs": [
            (
                A,
                None,
                3,
                [edge_case_text, None, edge_case_text],
                [(NAME, edge_case_text), (NAME, "start"), None, (NAME, None)],
            ),
            (
                C,
                "null",
                1,
                [],
                [("same.name", "x"), ("same^name", '["x"]'), (None, "x")],
            ),
            (f"{C} null", None, 1, [], [("same.name", "x")]),
            (A, "", 0, None, [(LOCATION, "POINT(180 0)"), (LOCATION, "POINT(0 90)")]),
            (B, None, 1, [None], None),
            (B, "wide", 2, [value for _, value in wide_entries], wide_entries),
        ],
        "doc_dump": list(enumerate(DUMPS)),
        "doc_changes": [(seq, *change, None) for seq, change in enumerate(changes)] * 2,
        "doc_lookups": [
            (1, A, None, "END odd"),
            (2, A, "", "odd"),
            (3, B, None, " "),
            (4, "_:o1", None, "odd nobody"),
        ],
        "search_requests": [(i, *search, None) for i, search in enumerate(SEARCHES)]
        + [
            (100 + i, "boolean", None, None, None, None, clauses)
            for i, clauses in enumerate(CLAUSES)
        ],
        "query_requests": [
            (1, "odd~ context:null uri:*", None, None, 3, True),
            (2, "", NAME, A, None, None),
        ],
        "shape_requests": [
            (1, LOCATION, "within", "POINT(180 0)", "graph", ""),
            (2, LOCATION, "within", None, None, None),
        ],
        "geo_requests": [
            (1, LOCATION, -180.0, 0.0, 1.0, "metre", "graph", "", None, None),
            (2, LOCATION, 77.0, 90.0, 1e-3, "metre", "named", None, 1, None),
            (3, LOCATION, 0.0, 1.0, 1e300, "unity", "other", None, -5, "odd"),
            (4, LOCATION, math.nan, 0.0, 1.0, "unity", None, None, None, None),
            (5, LOCATION, 0.0, 0.0, math.nan, "unity", None, None, None, None),
            (6, LOCATION, 0.0, 0.0, math.inf, "unity", None, None, None, None),
        ],
    }


def write_awkward_tables(base: str, output_dir: Path) -> None:
    for name, extra_rows in _build_edge_case_rows().items():
        base_table = pq.read_table(f"{base}/{name}.parquet")
        extra_table = pa.Table.from_pylist(
            [
                dict(zip(base_table.column_names, row, strict=True))
                for row in extra_rows
            ],
            base_table.schema,
        )
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), output_dir / f"{name}.parquet"
        )


def write_empty_tables(base: str, output_dir: Path) -> None:
    """Write a dataset in which all tables except the saved searches are empty."""
    for name in TABLE_SCHEMAS:
        base_table = pq.read_table(f"{base}/{name}.parquet")
        pq.write_table(
            base_table if name.endswith("_requests") else base_table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
