"""DuckDB reference queries for `quadmill.queries.loading`. See `reading_sql` for the ``turtle_triples`` table."""

from quadmill.queries.common_sql import (
    STATEMENT_COLUMNS,
    DISTINCT_STATEMENTS,
    STORED_VALUES,
    TRIPLE_COLUMNS,
    V,
    counter_changes,
    counters,
    hidden,
    versioned_index,
    literal_entries,
    merged_index,
    replaced_values,
    same,
    scored_hits,
    with_text_values,
)
from quadmill.queries.reading_sql import WITH_SOURCES

_DISTINCT_SOURCES = f"(SELECT DISTINCT {STATEMENT_COLUMNS} FROM sources)"

BULK_LOAD = WITH_SOURCES + hidden(
    f"""FROM {counters(_DISTINCT_SOURCES)}
        UNION ALL BY NAME SELECT unnest(['SPOC', 'POSC', 'OSPC']) AS stat, count(*) AS n FROM {_DISTINCT_SOURCES}
        UNION ALL BY NAME SELECT unnest(['CSPO', 'CPOS', 'COSP']) AS stat, count(g) AS n FROM {_DISTINCT_SOURCES}""",
    "g",
    "o_value",
)

_MERGED_STATEMENTS = f"(FROM {DISTINCT_STATEMENTS} UNION FROM {_DISTINCT_SOURCES})"

BULK_LOAD_APPEND = WITH_SOURCES + hidden(
    counter_changes(counters(DISTINCT_STATEMENTS), counters(_MERGED_STATEMENTS)),
    "g",
    "o_value",
)

_TERM_USAGE_BY_SLOT = " UNION ALL ".join(
    f"""SELECT {term}, count(*) FILTER (first) AS uses_before, count(*) AS uses_after FROM loaded GROUP BY ALL"""
    for term in (
        "o_kind AS kind, o_value AS term_value, o_datatype AS datatype, o_lang AS lang",
        "'iri', p, NULL, NULL",
        *(
            f"IF({column} ^@ '_:', 'bnode', 'iri'), {column}, NULL, NULL"
            for column in "sg"
        ),
    )
)

# Term IDs are arbitrary, so the reference query leaves them null.
BULK_LOAD_ENCODED = f"""{WITH_SOURCES},
    loaded AS (
        SELECT {STATEMENT_COLUMNS}, bool_or(first) AS first
        FROM (SELECT *, true AS first FROM {DISTINCT_STATEMENTS} UNION ALL SELECT *, false FROM {_DISTINCT_SOURCES})
        GROUP BY ALL)
    SELECT kind, IF(kind = 'bnode', '_:', t.term_value) AS term_value, datatype, lang, NULL AS id_before,
        NULL AS id_after, sum(uses_before)::BIGINT AS uses_before, sum(uses_after)::BIGINT AS uses_after
    FROM ({_TERM_USAGE_BY_SLOT}) t WHERE t.term_value IS NOT NULL GROUP BY kind, t.term_value, datatype, lang"""

REFRESH_RESOURCES = f"""{WITH_SOURCES},
    sides AS (
        SELECT {STATEMENT_COLUMNS}, bool_or(new) AS delivered, bool_or(NOT new) AS stored
        FROM (SELECT *, false AS new FROM {DISTINCT_STATEMENTS} UNION ALL SELECT *, true FROM {_DISTINCT_SOURCES}) GROUP BY ALL),
    resources AS (
        SELECT s AS uri, g AS context, count(*) FILTER (NOT stored) AS added,
            count(*) FILTER (NOT delivered) AS removed, count(*) FILTER (stored AND delivered) AS kept
        FROM sides GROUP BY ALL HAVING bool_or(delivered)),
    copies AS (
        SELECT uri, context, property, literal, sum(sign) AS gain, max(sign) > 0 AS wanted
        FROM (SELECT DISTINCT uri, context, property, literal, 1 AS sign
            FROM {with_text_values(literal_entries("sources"))}
            UNION ALL SELECT uri, context, property, literal, -1 FROM {STORED_VALUES}) GROUP BY ALL),
    contents AS (
        SELECT uri, context, bool_or(gain <> 0) AS changed, count(property) FILTER (wanted) AS entries
        FROM copies GROUP BY ALL HAVING entries > 0)
    """ + hidden(
    f"""SELECT r.*, IF(entries > 0, coalesce(doc_version + changed::INT, 1), NULL) AS doc_version, entries
        FROM resources r LEFT JOIN contents c ON {same("r", "c")} LEFT JOIN search_docs d ON {same("r", "d")}""",
    "uri",
    "context",
)

BULK_LOAD_RESUME = f"""
    SELECT load_no, rows_read, count(s) AS added, count(g) AS added_named,
        (sum(count(s)) OVER (ORDER BY load_no))::BIGINT AS stored
    FROM (SELECT load_no, count(*) AS rows_read FROM quads GROUP BY load_no)
    LEFT JOIN (SELECT {STATEMENT_COLUMNS}, min(load_no) AS load_no FROM quads GROUP BY ALL) USING (load_no)
    GROUP BY load_no, rows_read"""

_SUBJECT_ENTRIES = literal_entries(
    f"(SELECT DISTINCT {TRIPLE_COLUMNS}, NULL::VARCHAR AS g FROM sources)"
)

FULLTEXT_INITIAL_LOAD = WITH_SOURCES + hidden(
    versioned_index(
        replaced_values(_SUBJECT_ENTRIES, _SUBJECT_ENTRIES), _SUBJECT_ENTRIES
    ),
    "uri",
    "context",
)

FULLTEXT_INCREMENTAL_LOAD = WITH_SOURCES + hidden(
    merged_index(literal_entries("sources")), "uri", "context"
)

_SELECTED_SOURCES = rf"""(
    FROM sources JOIN rdf_files USING (file_id)
    WHERE regexp_full_match(file_path, '/upload/register/[^/]*|/upload/models/[^/]*\.ttl')
        AND p IN ('{V}name', '{V}label', '{V}altName', '{V}description'))"""

FULLTEXT_SELECTED_LOAD = WITH_SOURCES + hidden(
    f"SELECT DISTINCT * FROM {with_text_values(literal_entries(_SELECTED_SOURCES))}",
    "uri",
    "context",
)

_PLAIN_SEARCH_FILTER = "property IS NULL AND subject IS NULL"
_TEXT_VALUES = f"(SELECT DISTINCT uri, context, NULL::VARCHAR AS property, literal FROM {literal_entries('sources')})"

LOAD_THEN_SEARCH = f"""{WITH_SOURCES}
    SELECT request_id, count(uri) AS hits, max(score) AS best_score
    FROM search_requests LEFT JOIN {scored_hits(_PLAIN_SEARCH_FILTER, _TEXT_VALUES)} USING (request_id)
    WHERE kind = 'terms' AND {_PLAIN_SEARCH_FILTER} GROUP BY request_id"""
