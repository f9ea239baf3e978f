"""Shared DuckDB SQL fragments for the reference queries. They favour readability over performance."""

from quadmill.queries.common import VOCABULARY_NS

V = VOCABULARY_NS
OBJECT_COLUMNS = "o_kind, o_value, o_datatype, o_lang"
TRIPLE_COLUMNS = f"s, p, {OBJECT_COLUMNS}"
STATEMENT_COLUMNS = f"{TRIPLE_COLUMNS}, g"
COUNTER_KEY = f"stat, g, p, {OBJECT_COLUMNS}"
DISTINCT_STATEMENTS = f"(SELECT DISTINCT {STATEMENT_COLUMNS} FROM quads)"
DISTINCT_TRIPLES = f"(SELECT DISTINCT {TRIPLE_COLUMNS} FROM quads)"


def same(left: str, right: str, columns: str = "uri, context") -> str:
    """Build a null-safe equality join condition on the given columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def tokens(text: str) -> str:
    return rf"list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+'), lambda word: lower(word))"


def non_null_entries(entries: str) -> str:
    return f"coalesce(list_filter({entries}, lambda e: e.property IS NOT NULL AND e.literal IS NOT NULL), [])"


def counters(statements: str) -> str:
    return f"""(
        SELECT {COUNTER_KEY}, n FROM (
            SELECT 'C' AS stat, g, count(*) AS n FROM {statements} GROUP BY g
            UNION ALL BY NAME SELECT 'P' AS stat, p, count(*) AS n FROM {statements} GROUP BY p
            UNION ALL BY NAME SELECT 'PO' AS stat, p, {OBJECT_COLUMNS}, count(*) AS n
            FROM {statements} GROUP BY p, {OBJECT_COLUMNS}))"""


def counter_changes(before: str, after: str) -> str:
    return f"""(
        SELECT {COUNTER_KEY}, sum(old)::BIGINT AS n_before, sum(new)::BIGINT AS n_after
        FROM (SELECT *, n AS old, 0 AS new FROM {before} UNION ALL BY NAME SELECT *, 0 AS old, n AS new FROM {after})
        GROUP BY {COUNTER_KEY} HAVING sum(old) <> sum(new))"""


def literal_entries(statements: str) -> str:
    return f"""(
        SELECT s AS uri, g AS context, p AS property, o_value AS literal FROM {statements} WHERE o_kind = 'literal')"""


def with_text_values(entries: str) -> str:
    """Build SQL that returns the entries plus a copy of each for the catch-all text field (null property)."""
    return f"""(
        SELECT uri, context, property, literal FROM {entries}
        UNION ALL SELECT uri, context, NULL, literal FROM {entries})"""


def unnest_entries(documents: str) -> str:
    return f"(SELECT uri, context, e.property, e.literal FROM {documents}, unnest({non_null_entries('props')}) AS u(e))"


def unnest_values(documents: str) -> str:
    return f"""(
        FROM {unnest_entries(documents)} UNION ALL
        SELECT uri, context, NULL, literal
        FROM {documents}, unnest(text_values) AS u(literal) WHERE literal IS NOT NULL)"""


STORED_ENTRIES = unnest_entries("search_docs")
STORED_VALUES = unnest_values("search_docs")


def value_counts(documents: str, values: str) -> str:
    return f"""
        SELECT h.uri, h.context, h.doc_version, v.property, v.literal, count(v.literal) AS copies
        FROM {documents} h LEFT JOIN {values} v ON {same("h", "v")} GROUP BY ALL"""


def versioned_index(values: str, keys: str) -> str:
    """Build SQL for an index of ``values``. Versions start at 1 for new ``keys`` and increment on change."""
    return f"""
        WITH old AS {STORED_VALUES}, new AS {values},
        changed AS (
            SELECT DISTINCT uri, context FROM ((FROM old EXCEPT ALL FROM new) UNION (FROM new EXCEPT ALL FROM old))),
        heads AS (
            SELECT k.uri, k.context, coalesce(d.doc_version + (c.uri IS NOT NULL)::INT, 1) AS doc_version
            FROM (SELECT uri, context FROM search_docs UNION SELECT uri, context FROM {keys}) k
            LEFT JOIN search_docs d ON {same("k", "d")} LEFT JOIN changed c ON {same("k", "c")})
        {value_counts("heads", "new")}"""


def merged_index(entries: str) -> str:
    new_values = f"(FROM {with_text_values(entries)} EXCEPT FROM {STORED_VALUES})"
    return versioned_index(
        f"(FROM {STORED_VALUES} UNION ALL FROM {new_values})", entries
    )


def replaced_values(entries: str, keys: str) -> str:
    return f"(FROM {STORED_VALUES} v ANTI JOIN {keys} k ON {same('v', 'k')} UNION ALL FROM {with_text_values(entries)})"


LATEST_REPLACEMENTS = """(
    FROM doc_changes WHERE op = 'replace'
    QUALIFY row_number() OVER (PARTITION BY uri, context ORDER BY seq DESC) = 1)"""
VALUES_AFTER_REPLACEMENTS = replaced_values(
    unnest_entries(LATEST_REPLACEMENTS), LATEST_REPLACEMENTS
)


def term_frequencies(values: str) -> str:
    return f"""(
        SELECT property, token, uri, context, count(*) AS tf
        FROM (SELECT *, unnest({tokens("literal")}) AS token FROM {values}) GROUP BY ALL)"""


def postings(values: str) -> str:
    """Build SQL for postings with term frequencies, field lengths, document frequencies and BM25 weights."""
    return f"""(
        SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5))
            * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * field_len / (total / n))) AS weight
        FROM (
            SELECT *,
                (sum(tf) OVER (PARTITION BY property, uri, context))::BIGINT AS field_len,
                count(*) OVER (PARTITION BY property, token) AS df,
                count(DISTINCT (uri, context)) OVER (PARTITION BY property) AS n,
                sum(tf) OVER (PARTITION BY property) AS total
            FROM {term_frequencies(values)}))"""


def scored_hits(condition: str = "true", values: str = STORED_VALUES) -> str:
    """Build SQL for the BM25-scored hits of the term search requests that match ``condition``."""
    return f"""(
        SELECT request_id, uri, context, sum(weight) AS score
        FROM (
            SELECT *, unnest(list_distinct({tokens("query_text")})) AS token
            FROM search_requests WHERE kind = 'terms' AND {condition}) r
        JOIN {postings(values)} p ON {same("r", "p", "property, token")}
        WHERE subject IS NULL OR subject = uri GROUP BY ALL)"""


def hidden(query: str, *columns: str) -> str:
    """Wrap ``query`` to mask blank node labels in the given columns."""
    bnode_conditions = {
        name: "o_kind = 'bnode'" if name == "o_value" else f"starts_with({name}, '_:')"
        for name in columns
    }
    replacements = ", ".join(
        f"IF({condition}, '_:', {name}) AS {name}"
        for name, condition in bnode_conditions.items()
    )
    return f"SELECT * REPLACE ({replacements}) FROM ({query})"
