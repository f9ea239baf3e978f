"""DuckDB reference queries for `quadmill.queries.documents`."""

from quadmill.queries.common import GRAPH_NS
from quadmill.queries.common_sql import (
    LATEST_REPLACEMENTS,
    STORED_ENTRIES,
    STORED_VALUES,
    DISTINCT_TRIPLES,
    VALUES_AFTER_REPLACEMENTS,
    versioned_index,
    literal_entries,
    merged_index,
    same,
    value_counts,
    unnest_values,
    non_null_entries,
    with_text_values,
)

_ENTRIES = non_null_entries("props")
_QUAD_ENTRIES = literal_entries("quads")

BUILD_DOCUMENTS = f"""
    SELECT uri, property, literal, count(*) AS copies
    FROM {with_text_values(literal_entries(f"(SELECT *, NULL AS g FROM {DISTINCT_TRIPLES})"))} GROUP BY ALL"""

BUILD_CONTEXT_DOCUMENTS = f"SELECT DISTINCT * FROM {with_text_values(_QUAD_ENTRIES)}"

MERGE_VALUES = merged_index(_QUAD_ENTRIES)

REPLACE_DOCUMENTS = versioned_index(VALUES_AFTER_REPLACEMENTS, LATEST_REPLACEMENTS)


def with_history_cte(condition: str) -> str:
    """Build a WITH clause defining ``history`` (document state after each request) and ``final`` (resulting index)."""
    return f"""
        WITH RECURSIVE requests AS MATERIALIZED (
            SELECT seq, op, uri, context, expected_version, {_ENTRIES} AS supplied,
                row_number() OVER (PARTITION BY uri, context ORDER BY seq) AS step
            FROM (SELECT DISTINCT ON (seq) * FROM doc_changes WHERE {condition})),
        history AS (
            SELECT k.uri, k.context, 0::BIGINT AS step, NULL::BIGINT AS seq, NULL::VARCHAR AS outcome,
                doc_version AS found_version, doc_version, list_sort({_ENTRIES}) AS props,
                list_sort(coalesce(list_filter(text_values, lambda v: v IS NOT NULL), [])) AS text_values
            FROM (SELECT uri, context FROM search_docs UNION SELECT uri, context FROM requests) k
            LEFT JOIN search_docs d ON {same("k", "d")}
            UNION ALL
            SELECT uri, context, step, seq,
                CASE WHEN refused THEN IF(version IS NULL, 'missing', 'conflict') WHEN op = 'delete' THEN 'deleted'
                    WHEN version IS NULL THEN 'created' WHEN altered THEN 'updated' ELSE 'unchanged' END,
                version,
                CASE WHEN refused THEN version WHEN op <> 'delete' THEN coalesce(version + altered::INT, 1) END,
                new_props, new_text
            FROM (
                SELECT r.*, h.doc_version AS version,
                    CASE WHEN op = 'insert' THEN version IS NOT NULL
                        WHEN op IN ('update', 'delete')
                            THEN version IS NULL OR coalesce(expected_version <> version, false)
                        ELSE op NOT IN ('replace', 'merge') END AS refused,
                    list_sort(CASE WHEN refused THEN props WHEN op = 'delete' THEN []
                        WHEN op = 'merge'
                            THEN props || [e FOR e IN list_distinct(supplied) IF NOT list_contains(props, e)]
                        WHEN op = 'update' THEN supplied
                            || [e FOR e IN props IF NOT list_contains([x.property FOR x IN supplied], e.property)]
                        ELSE supplied END) AS new_props,
                    list_sort(CASE WHEN refused THEN text_values
                        WHEN op = 'merge' THEN text_values || [v FOR v IN list_distinct([e.literal FOR e IN supplied])
                            IF NOT list_contains(text_values, v)]
                        ELSE [e.literal FOR e IN new_props] END) AS new_text,
                    new_props <> props OR new_text <> text_values AS altered
                FROM history h JOIN requests r ON {same("h", "r")} AND r.step = h.step + 1)),
        final AS MATERIALIZED (
            FROM history QUALIFY step = max(step) OVER (PARTITION BY uri, context) AND doc_version IS NOT NULL)"""


_SELECT_OUTCOMES = """
    SELECT seq, uri, context, outcome, doc_version, IF(doc_version IS NULL, NULL, len(props)) AS entries
    FROM history WHERE step > 0"""

INSERT_DOCUMENTS = with_history_cte("op = 'insert'") + _SELECT_OUTCOMES

UPDATE_DOCUMENTS = with_history_cte("op = 'update'") + _SELECT_OUTCOMES

DELETE_DOCUMENTS = (
    with_history_cte("op = 'delete'")
    + " SELECT seq, uri, context, outcome, found_version AS doc_version FROM history WHERE step > 0"
)

APPLY_CHANGES = with_history_cte("true") + value_counts("final", unnest_values("final"))

_DOCUMENT_SUMMARIES = (
    f"SELECT uri, context, doc_version, len({_ENTRIES}) AS entries FROM search_docs"
)

CLEAR_CONTEXTS = f"{_DOCUMENT_SUMMARIES} WHERE context NOT IN ('{GRAPH_NS}profiles', '{GRAPH_NS}filings/2019')"

FILTER_CONTEXT = f"{_DOCUMENT_SUMMARIES} WHERE context IS NOT NULL"

GET_DOCUMENT = f"""
    SELECT lookup_id, doc_version, property, literal, copies
    FROM doc_lookups l JOIN ({value_counts("search_docs", STORED_ENTRIES)}) d ON {same("l", "d")}"""

GET_DOCUMENTS = f"""
    SELECT lookup_id, uri, d.context, doc_version, len({_ENTRIES}) AS entries,
        len(list_distinct([x.property FOR x IN {_ENTRIES}])) AS properties
    FROM doc_lookups JOIN search_docs d USING (uri)"""

LIST_PROPERTIES = f"""
    SELECT property, 'p_' || replace(property, '.', '^') AS field_name, count(DISTINCT (uri, context)) AS documents,
        count(*) AS entries, count(DISTINCT literal) AS literals, max(width) AS widest
    FROM (SELECT *, count(*) OVER (PARTITION BY uri, context, property) AS width FROM {STORED_ENTRIES})
    GROUP BY property"""

DOCUMENT_IDS = (
    "SELECT uri, context, concat_ws(' ', uri, context) AS doc_id FROM search_docs"
)

RENAME_FIELDS = f"""
    SELECT property, 'p_' || encoded AS field_name, '_geopoint_' || encoded AS point_field_name,
        '_geoshape_' || encoded AS shape_field_name, replace(encoded, '^', '.') AS decoded_property
    FROM (SELECT DISTINCT property, replace(property, '.', '^') AS encoded FROM {STORED_ENTRIES})"""

EXPORT_DOCUMENTS = f"""
    SELECT concat_ws(' ', uri, context) AS doc_id, field_name, field_value, count(*) AS copies
    FROM (
        SELECT uri, context, coalesce('p_' || replace(property, '.', '^'), 'text') AS field_name, literal AS field_value
        FROM {STORED_VALUES}
        UNION ALL SELECT uri, context, 'uri', uri FROM search_docs
        UNION ALL SELECT uri, context, 'context', coalesce(context, 'null') FROM search_docs)
    GROUP BY uri, context, field_name, field_value"""

IMPORT_DOCUMENTS = """
    WITH parsed AS MATERIALIZED (SELECT dump_id, json_text AS j FROM doc_dump WHERE json_valid(json_text)),
    newest AS MATERIALIZED (
        SELECT json_extract_string(j, '$._source.uri') AS uri,
            IF(json_type(j, '$._source.context') = 'VARCHAR',
                nullif(json_extract_string(j, '$._source.context'), 'null'), NULL) AS context,
            try_cast(json_extract_string(j, '$._version') AS BIGINT) AS doc_version,
            json_extract(j, '$._source') AS source
        FROM parsed
        WHERE json_type(j, '$._version') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$._source.uri') = 'VARCHAR'
        QUALIFY row_number() OVER (PARTITION BY uri, context ORDER BY doc_version DESC, dump_id DESC) = 1),
    items AS (
        SELECT uri, context, doc_version, f.key,
            unnest(IF(json_type(f.value) = 'ARRAY', json_extract(f.value, '$[*]'), [f.value])) AS item
        FROM newest, json_each(source) f WHERE starts_with(f.key, 'p_'))
    SELECT uri, context, doc_version, replace(key[3:], '^', '.') AS property, json_extract_string(item, '$') AS literal,
        count(*) AS copies
    FROM items WHERE json_type(item) = 'VARCHAR' GROUP BY ALL"""

AUDIT_SEARCH_INDEX = f"""
    WITH expected AS (
        SELECT uri, context, list(DISTINCT {{'property': property, 'literal': literal}}) AS wanted
        FROM {_QUAD_ENTRIES} GROUP BY ALL),
    compared AS (
        SELECT coalesce(e.uri, d.uri) AS uri, coalesce(e.context, d.context) AS context,
            CASE WHEN d.uri IS NULL THEN 'missing' WHEN e.uri IS NULL THEN 'orphan' ELSE 'stale' END AS status,
            len([x FOR x IN coalesce(wanted, []) IF NOT list_contains(coalesce(held, []), x)]) AS absent_entries,
            len([x FOR x IN coalesce(held, []) IF NOT list_contains(coalesce(wanted, []), x)]) AS extra_entries
        FROM expected e
        FULL JOIN (SELECT uri, context, list_distinct({_ENTRIES}) AS held FROM search_docs) d ON {same("e", "d")})
    SELECT * FROM compared WHERE status <> 'stale' OR absent_entries + extra_entries > 0"""
