"""DuckDB SQL equivalents of the `quadmill.llm.queries` jobs, limited to columns that do not require a model."""

from quadmill.llm.queries import URL_RULES

_WORD = r"[^\x20\x09-\x0D]+"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower(text: str) -> str:
    return f"translate({text}, '{_LETTERS}', '{_LETTERS.lower()}')"


def _words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{_WORD}')"


TEXT_COUNTS = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, {_words("text")} AS words,
            [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{_WORD}')] AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    runs AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        SELECT doc_id, count(DISTINCT place + step) AS covered
        FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) r(step)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN repeated USING (doc_id)"""

URL_VERDICTS = f"""
    WITH rules(suffix, start, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
    urls AS (SELECT page_id, {_lower("part.host")} AS host, part.path AS path FROM parts)
    SELECT page_id, host, path, arg_max(suffix || start, length(suffix || start)) AS rule,
        coalesce(arg_max(rules.verdict, length(suffix || start)), 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, start)
    GROUP BY page_id, host, path"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_words(_lower("text"))} AS words FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
            FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 75 * (x.n + y.n - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""

ARCHIVED_PAGES = f"""
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
            min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string(
            [substr('{_LETTERS}234567', ('0b' || substr(bits, i, 5))::INT + 1, 1) FOR i IN range(1, 160, 5)], ''
        ) AS payload_digest,
        IF(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
    FROM payloads"""
