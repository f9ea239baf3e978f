"""DuckDB reference SQL for `quadmill.queries.store`."""

from quadmill.queries.common import GRAPH_NS
from quadmill.queries.common_sql import (
    COUNTER_KEY,
    OBJECT_COLUMNS,
    STATEMENT_COLUMNS,
    DISTINCT_STATEMENTS,
    V,
    counter_changes,
    counters,
    literal_entries,
    same,
)

FILTER_LITERALS = f"SELECT {STATEMENT_COLUMNS} FROM quads WHERE o_kind = 'literal'"

FILTER_PROPERTIES = f"{FILTER_LITERALS} AND p IN ('{V}name', '{V}label', '{V}altName', '{V}description')"

FILTER_NAMED_GRAPHS = f"SELECT {STATEMENT_COLUMNS} FROM quads WHERE g IS NOT NULL"

KEY_BY_SUBJECT = f"SELECT * FROM {literal_entries('quads')}"

DISTINCT_QUADS = f"SELECT * FROM {DISTINCT_STATEMENTS}"


def _format_iri(column: str) -> str:
    return rf"""'<' || array_to_string(list_transform(regexp_extract_all({column}, '(?s).'), lambda c:
        IF(unicode(c) <= 32 OR contains('<>"{{}}|^`\', c), '\' || printf('u%04X', unicode(c)), c)), '') || '>'"""


FORMAT_TERMS = rf"""
    SELECT IF(starts_with(s, '_:'), s, {_format_iri("s")}) AS subject, {_format_iri("p")} AS predicate,
        CASE o_kind WHEN 'bnode' THEN o_value WHEN 'iri' THEN {_format_iri("o_value")} ELSE
            '"' || replace(replace(replace(replace(o_value, '\', '\\'), '"', '\"'),
                chr(10), '\n'), chr(13), '\r') || '"'
            || coalesce('@' || o_lang, '^^' || {_format_iri("o_datatype")}, '') END AS object,
        IF(starts_with(g, '_:'), g, {_format_iri("g")}) AS graph
    FROM quads WHERE o_kind IN ('iri', 'bnode', 'literal')"""

EXPORT_NQUADS = f"""
    SELECT DISTINCT concat_ws(' ', subject, predicate, object, graph, '.') AS line_text FROM ({FORMAT_TERMS})"""


def _index_positions_sql(*indexes: str) -> str:
    slot_columns = {
        "s": ["s"],
        "p": ["p"],
        "o": ["o_value", "o_kind", "o_datatype", "o_lang"],
        "c": ["g"],
    }
    sort_orders = {
        index: ", ".join(
            f"{name} NULLS FIRST" for slot in index for name in slot_columns[slot]
        )
        for index in indexes
    }
    positions = ", ".join(
        f"row_number() OVER (ORDER BY {order}) AS {index}_pos"
        for index, order in sort_orders.items()
    )
    return f"SELECT *, {positions} FROM {DISTINCT_STATEMENTS}" + (
        " WHERE g IS NOT NULL" if indexes[0][0] == "c" else ""
    )


WRITE_TRIPLE_INDEXES = _index_positions_sql("spoc", "posc", "ospc")
WRITE_GRAPH_INDEXES = _index_positions_sql("cspo", "cpos", "cosp")
WRITE_SPOC = _index_positions_sql("spoc")
WRITE_POSC = _index_positions_sql("posc")
WRITE_OSPC = _index_positions_sql("ospc")
WRITE_CSPO = _index_positions_sql("cspo")
WRITE_CPOS = _index_positions_sql("cpos")
WRITE_COSP = _index_positions_sql("cosp")

COMPACT_STORE = f"""
    SELECT {STATEMENT_COLUMNS}, count(*) AS copies, count(DISTINCT load_no) AS loads,
        min(load_no) AS first_load, max(load_no) AS last_load
    FROM quads GROUP BY ALL"""

ENCODE_TERMS = f"""
    SELECT kind, term_value, datatype, lang,
        unhex(sha256(concat_ws(' ', strlen(kind), strlen(term_value), coalesce(strlen(datatype), -1),
            coalesce(strlen(lang), -1), kind, term_value, datatype, lang))[:32]) AS term_id,
        count(*) AS uses
    FROM (
        SELECT {OBJECT_COLUMNS} FROM {DISTINCT_STATEMENTS}
        UNION ALL SELECT 'iri', p, NULL, NULL FROM {DISTINCT_STATEMENTS}
        UNION ALL SELECT IF(starts_with(node, '_:'), 'bnode', 'iri'), node, NULL, NULL
        FROM {DISTINCT_STATEMENTS}, unnest([s, g]) AS u(node) WHERE node IS NOT NULL) AS slots(kind, term_value, datatype, lang)
    GROUP BY ALL"""

DECODE_TERMS = DISTINCT_QUADS

COUNT_BY_CONTEXT = "SELECT g, count(*) AS n FROM quads GROUP BY g"

COUNT_BY_PREDICATE = "SELECT p, count(*) AS n FROM quads GROUP BY p"

COUNT_BY_PREDICATE_OBJECT = (
    f"SELECT p, {OBJECT_COLUMNS}, count(*) AS n FROM quads GROUP BY ALL"
)

CARDINALITIES = f"SELECT * FROM {counters('quads')}"

MERGE_CARDINALITIES = f"""
    SELECT {COUNTER_KEY}, sum(n)::BIGINT AS n
    FROM (FROM {counters("quads")} UNION ALL BY NAME FROM stored_counts) GROUP BY ALL"""

REPAIR_COUNTERS = f"""
    SELECT {COUNTER_KEY}, n_before AS n_stored, n_after AS n_true, n_after - n_before AS correction
    FROM {counter_changes("stored_counts", counters(DISTINCT_STATEMENTS))}"""

_REMAINING_STATEMENTS = f"(FROM {DISTINCT_STATEMENTS} WHERE g IS NULL OR g NOT IN ('{GRAPH_NS}staging', '{GRAPH_NS}filings/2019'))"

DROP_GRAPHS = f"SELECT * FROM {counter_changes(counters(DISTINCT_STATEMENTS), counters(_REMAINING_STATEMENTS))}"

MATCH_QUAD_PATTERNS = f"""
    WITH matched AS (
        SELECT pattern_id, count(*) AS matches, count(DISTINCT q.s) AS subjects
        FROM quad_patterns t JOIN {DISTINCT_STATEMENTS} q
            ON (t.s IS NULL OR t.s = q.s) AND (t.p IS NULL OR t.p = q.p) AND (t.g IS NULL OR t.g = q.g)
            AND (t.o_value IS NULL OR ({same("t", "q", OBJECT_COLUMNS)}))
        GROUP BY pattern_id),
    ordered AS (
        SELECT pattern_id, g, CASE WHEN s IS NULL AND p IS NOT NULL THEN 'POS'
            WHEN p IS NULL AND o_value IS NOT NULL THEN 'OSP' ELSE 'SPO' END AS slots
        FROM quad_patterns)
    SELECT pattern_id, IF(g IS NULL, slots || 'C', 'C' || slots) AS index_name,
        coalesce(matches, 0) AS matches, coalesce(subjects, 0) AS subjects
    FROM ordered LEFT JOIN matched USING (pattern_id)"""


def _counter_total_sql(stat: str, condition: str) -> str:
    return f"(SELECT coalesce(sum(n), 0)::BIGINT FROM stored_counts c WHERE stat = '{stat}' AND {condition})"


ESTIMATE_PATTERN_SIZES = f"""
    SELECT pattern_id,
        CASE least(pair, predicate, graph) WHEN pair THEN 'PO' WHEN predicate THEN 'P' WHEN graph THEN 'C'
            ELSE 'ALL' END AS basis,
        coalesce(least(pair, predicate, graph), {_counter_total_sql("C", "true")}) AS estimate
    FROM (
        SELECT pattern_id,
            IF(p IS NULL OR o_value IS NULL, NULL, {_counter_total_sql("PO", same("c", "t", "p, " + OBJECT_COLUMNS))}) AS pair,
            IF(p IS NULL, NULL, {_counter_total_sql("P", "c.p = t.p")}) AS predicate,
            IF(g IS NULL, NULL, {_counter_total_sql("C", "c.g = t.g")}) AS graph
        FROM quad_patterns t)"""
