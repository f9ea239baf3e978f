"""Column groups and table schemas.

A statement has seven string columns. IRIs have no angle brackets, blank nodes use the form ``_:label``, ``o_kind`` is
``iri``, ``bnode`` or ``literal``, and a null ``g`` is the default graph. A search document holds the literals of one
subject (``uri``) in one graph (``context``). All keys are compared with null-safe equality.
"""

OBJECT_COLUMNS = ["o_kind", "o_value", "o_datatype", "o_lang"]
PREDICATE_OBJECT_COLUMNS = ["p", *OBJECT_COLUMNS]
TRIPLE_COLUMNS = ["s", *PREDICATE_OBJECT_COLUMNS]
STATEMENT_COLUMNS = [*TRIPLE_COLUMNS, "g"]
COUNTER_KEY = ["stat", "g", *PREDICATE_OBJECT_COLUMNS]
DOCUMENT_KEY = ["uri", "context"]
# A document field value. A null property denotes the catch-all field, text_values.
VALUE_COLUMNS = ["property", "literal"]
# A term is identified by its field and token.
TERM_KEY = ["property", "token"]


def string_schema(columns: list[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


ENTRIES_TYPE = "array<struct<property: string, literal: string>>"
STATEMENT_SCHEMA = string_schema(STATEMENT_COLUMNS)
COUNTER_SCHEMA = f"{string_schema(COUNTER_KEY)}, n bigint"
DOCUMENT_SCHEMA = f"uri string, context string, doc_version bigint, text_values array<string>, props {ENTRIES_TYPE}"

TABLE_SCHEMAS = {
    "rdf_files": "file_id bigint, file_path string, is_directory boolean, modified_at timestamp_ntz, file_bytes binary",
    "rdf_lines": "file_id bigint, line_no bigint, line_text string",
    "quads": f"{STATEMENT_SCHEMA}, load_no int, issued_at timestamp_ntz",
    "stored_counts": COUNTER_SCHEMA,
    "quad_patterns": f"pattern_id bigint, {STATEMENT_SCHEMA}",
    "search_docs": DOCUMENT_SCHEMA,
    "doc_dump": "dump_id bigint, json_text string",
    "doc_changes": (
        "seq bigint, op string, uri string, context string, expected_version bigint, "
        f"props {ENTRIES_TYPE}, sent_at timestamp_ntz"
    ),
    "doc_lookups": "lookup_id bigint, uri string, context string, name_text string",
    "search_requests": (
        "request_id bigint, kind string, query_text string, property string, subject string, max_docs int, "
        "clauses array<struct<occur: string, property: string, term: string, boost: double>>"
    ),
    "geo_requests": (
        "request_id bigint, property string, lon double, lat double, radius double, radius_unit string, "
        "graph_scope string, context string, max_docs int, query_text string"
    ),
    "query_requests": (
        "request_id bigint, query_text string, property string, subject string, max_docs int, highlight boolean"
    ),
    "shape_requests": (
        "request_id bigint, property string, relation string, wkt string, graph_scope string, context string"
    ),
}
