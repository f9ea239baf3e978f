"""DuckDB SQL for the expected results of `quadmill.queries.text_search`."""

from quadmill.queries.common_sql import (
    STORED_ENTRIES,
    STORED_VALUES,
    VALUES_AFTER_REPLACEMENTS,
    V,
    postings,
    same,
    scored_hits,
    term_frequencies,
    tokens,
)

_POSTINGS = postings(STORED_VALUES)
_FREQUENCIES = term_frequencies(STORED_VALUES)
_ORDER_BY_SCORE = "ORDER BY round(score, 6) DESC, uri, context NULLS FIRST"
_MATCHED_RESOURCES = f"(SELECT DISTINCT request_id, uri FROM {scored_hits()})"

BUILD_POSTINGS = (
    f"SELECT property, token, uri, context, tf, field_len, df FROM {_POSTINGS}"
)

UPDATE_POSTINGS = f"""
    SELECT property, token, uri, context, sum(old)::BIGINT AS tf_before, sum(new)::BIGINT AS tf_after
    FROM (
        SELECT *, tf AS old, 0 AS new FROM {_FREQUENCIES}
        UNION ALL SELECT *, 0, tf FROM {term_frequencies(VALUES_AFTER_REPLACEMENTS)})
    GROUP BY property, token, uri, context HAVING sum(old) <> sum(new)"""

SEARCH_TEXT = f"SELECT * FROM {scored_hits('property IS NULL AND subject IS NULL')}"

SEARCH_PROPERTY = (
    f"SELECT * FROM {scored_hits('property IS NOT NULL AND subject IS NULL')}"
)

SEARCH_SUBJECT = f"SELECT * FROM {scored_hits('subject IS NOT NULL')}"

SEARCH_BOOLEAN = f"""
    WITH clauses AS (
        SELECT request_id, c.occur, c.property, {tokens("c.term")}[1] AS token, coalesce(c.boost, 1) AS boost,
            count(*) FILTER (c.occur = 'must') OVER (PARTITION BY request_id) AS musts
        FROM search_requests, unnest(clauses) AS u(c)
        WHERE kind = 'boolean' AND c.occur IN ('must', 'should', 'must_not') AND len({tokens("c.term")}) = 1)
    SELECT request_id, uri, context, sum(boost * weight) AS score
    FROM clauses c JOIN {_POSTINGS} p ON {same("c", "p", "property, token")}
    GROUP BY request_id, uri, context, musts
    HAVING count(*) FILTER (occur = 'must') = musts AND NOT bool_or(occur = 'must_not')"""

SEARCH_PHRASE = f"""
    WITH phrases AS (
        SELECT request_id, property, {tokens("query_text")} AS phrase FROM search_requests WHERE kind = 'phrase'),
    texts AS MATERIALIZED (
        SELECT *, {tokens("literal")} AS words, row_number() OVER () AS text_id FROM {STORED_VALUES}),
    starts AS MATERIALIZED (
        SELECT uri, context, property, word, list(word) OVER (
            PARTITION BY text_id ORDER BY place
            ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(phrase)), 0) FROM phrases) FOLLOWING) AS ahead
        FROM (SELECT uri, context, property, text_id, unnest(words) AS word,
            unnest(range(len(words))) AS place FROM texts))
    SELECT request_id, uri, context, count(*) AS occurrences
    FROM phrases r JOIN starts t ON {same("r", "t", "property")} AND word = phrase[1]
    WHERE ahead[:len(phrase)] = phrase GROUP BY ALL"""

SEARCH_PATTERN = rf"""
    WITH frequencies AS MATERIALIZED {_FREQUENCIES},
    patterns AS MATERIALIZED (
        SELECT request_id, property, kind, query_text, string_split(lower(query_text), ' to ') AS bounds,
            translate(regexp_replace(lower(query_text), '[%_\\]', '\\\0', 'g'), '*?', '%_') AS mask
        FROM search_requests
        WHERE query_text <> '' AND (kind IN ('prefix', 'wildcard', 'range')
            OR (kind = 'regex' AND try(regexp_full_match('', query_text)) IS NOT NULL))),
    selected AS (
        SELECT request_id, v.* FROM patterns r JOIN (SELECT DISTINCT property, token FROM frequencies) v
            ON {same("r", "v", "property")}
        WHERE CASE kind
            WHEN 'prefix' THEN starts_with(token, lower(query_text))
            WHEN 'wildcard' THEN token LIKE mask ESCAPE '\'
            WHEN 'range' THEN len(bounds) = 2 AND token BETWEEN bounds[1] AND bounds[2]
            ELSE regexp_full_match(token, query_text) END)
    SELECT request_id, uri, context, count(*) AS tokens, sum(tf)::BIGINT AS occurrences
    FROM selected t JOIN frequencies f ON {same("t", "f", "property, token")} GROUP BY ALL"""

SEARCH_FUZZY = f"""
    WITH frequencies AS MATERIALIZED {_FREQUENCIES},
    compared AS MATERIALIZED (
        SELECT request_id, v.*, word,
            array_to_string(list_distinct(regexp_extract_all(word || token, '.')), '') AS letters
        FROM (
            SELECT request_id, property, {tokens("query_text")}[1] AS word
            FROM search_requests WHERE kind = 'fuzzy' AND len({tokens("query_text")}) = 1) r
        JOIN (SELECT DISTINCT property, token FROM frequencies) v
            ON {same("r", "v", "property")} AND abs(length(token) - length(word)) <= 2),
    -- DuckDB counts edits in bytes, so the letters of each pair are first mapped to one byte each.
    measured AS (
        SELECT *, levenshtein(translate(word, letters, bytes), translate(token, letters, bytes))::INT AS edits
        FROM compared, (SELECT string_agg(chr(code::INT), '') AS bytes FROM range(1, 128) AS codes(code)))
    SELECT request_id, uri, context, t.token, edits
    FROM measured t JOIN frequencies f ON {same("t", "f", "property, token")} WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY request_id, uri, context ORDER BY edits, t.token) = 1"""

HIGHLIGHT_HITS = rf"""
    SELECT request_id, h.uri, h.context, e.property, literal,
        array_to_string(list_transform(regexp_extract_all(literal, '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+'),
            lambda piece: IF(list_contains(wanted, lower(piece)), '<B>' || piece || '</B>', piece)), '') AS highlighted
    FROM {scored_hits()} h
    JOIN (SELECT request_id, property, {tokens("query_text")} AS wanted FROM search_requests) r USING (request_id)
    JOIN (SELECT DISTINCT * FROM {STORED_ENTRIES}) e ON {same("h", "e")}
    WHERE (r.property IS NULL OR r.property = e.property) AND highlighted <> literal"""

TOP_HITS = f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id {_ORDER_BY_SCORE}) AS rank, uri, context, score
    FROM {scored_hits()} JOIN search_requests USING (request_id)
    QUALIFY coalesce(max_docs, 0) <= 0 OR rank <= max_docs"""

COUNT_HITS = f"""
    SELECT request_id, count(uri) AS hits, count(DISTINCT uri) AS subjects
    FROM search_requests LEFT JOIN {scored_hits()} USING (request_id) WHERE kind = 'terms' GROUP BY request_id"""

MATCH_NAMES = f"""
    WITH names AS (
        SELECT lookup_id, list_distinct({tokens("name_text")}) AS wanted FROM doc_lookups WHERE name_text IS NOT NULL),
    candidates AS (
        SELECT lookup_id, uri, context, sum(weight) AS score
        FROM (SELECT lookup_id, len(wanted) AS size, unnest(wanted) AS token FROM names) JOIN {_POSTINGS} USING (token)
        WHERE property = '{V}name' GROUP BY lookup_id, size, uri, context HAVING count(*) = size)
    SELECT lookup_id, count(uri) OVER (PARTITION BY lookup_id) AS candidates, uri, context, score
    FROM names LEFT JOIN candidates USING (lookup_id)
    QUALIFY row_number() OVER (PARTITION BY lookup_id {_ORDER_BY_SCORE}) = 1"""

SEARCH_FACETS = f"""
    SELECT request_id, o_value AS class_uri, count(DISTINCT uri) AS subjects
    FROM {_MATCHED_RESOURCES} LEFT JOIN (FROM quads WHERE p = '{V}type' AND o_kind = 'iri') ON s = uri GROUP BY ALL"""

SEARCH_LINKED_RESOURCES = f"""
    SELECT DISTINCT request_id, uri, d.o_value AS director, n.o_value AS director_name
    FROM {_MATCHED_RESOURCES} JOIN (FROM quads WHERE p = '{V}director' AND o_kind = 'iri') d ON d.s = uri
    LEFT JOIN (FROM quads WHERE p = '{V}name' AND o_kind = 'literal') n ON n.s = d.o_value"""
