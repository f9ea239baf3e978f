"""DuckDB SQL for the expected final results of `quadmill.queries.streams`, computed as one batch over the full table."""

from quadmill.queries.common_sql import (
    STATEMENT_COLUMNS,
    DISTINCT_STATEMENTS,
    counters,
    literal_entries,
    tokens,
)
from quadmill.queries.documents_sql import with_history_cte
from quadmill.queries.reading_sql import LINE_STATEMENTS, scope_blank_nodes

STREAM_BULK_LOAD = (
    f"SELECT DISTINCT {STATEMENT_COLUMNS} FROM {scope_blank_nodes(LINE_STATEMENTS)}"
)

STREAM_CARDINALITIES = f"SELECT * FROM {counters(DISTINCT_STATEMENTS)}"

STREAM_DAILY_VOLUME = """
    SELECT issued_at::DATE AS issue_day, g, count(*) AS statements, count(*) FILTER (o_kind = 'literal') AS literals,
        min(load_no) AS first_load, max(load_no) AS last_load
    FROM quads GROUP BY ALL"""

STREAM_CHANGES = f"""
    {with_history_cte("true")}
    SELECT uri, context, doc_version, len(props) AS entries, len(text_values) AS text_count,
        list_min([e.literal FOR e IN props]) AS first_literal, list_max([e.literal FOR e IN props]) AS last_literal
    FROM final"""

STREAM_SEARCH_ALERTS = f"""
    WITH arrived AS MATERIALIZED (SELECT *, {tokens("literal")} AS present FROM {literal_entries("quads")}),
    saved AS MATERIALIZED (SELECT *, {tokens("query_text")} AS wanted FROM search_requests WHERE kind = 'terms')
    SELECT DISTINCT request_id, uri, context
    FROM saved r JOIN arrived a ON list_contains(present, wanted[1])
    WHERE list_has_all(present, wanted) AND coalesce(r.property = a.property, true) AND coalesce(subject = uri, true)"""
