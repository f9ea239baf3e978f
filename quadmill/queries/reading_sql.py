"""DuckDB reference SQL for `quadmill.queries.reading`.

SQL cannot parse Turtle, so queries that need it read a caller-provided ``turtle_triples`` table. It has a
``file_id`` and a triple per row, plus one row with a ``reason`` instead of a triple for each rejected file.
"""

from quadmill.queries.common_sql import STATEMENT_COLUMNS, TRIPLE_COLUMNS, hidden

_FILES = r"""(
    SELECT file_id, file_path, CASE
        WHEN is_directory THEN 'directory'
        WHEN regexp_matches(lower(file_path), '\.nt(\.gz)?$') THEN 'ntriples'
        WHEN regexp_matches(lower(file_path), '\.nq(\.gz)?$') THEN 'nquads'
        WHEN regexp_matches(lower(file_path), '\.(ttl|n3)$') THEN 'turtle'
        ELSE 'unknown' END AS format
    FROM rdf_files)"""

_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_IRI = rf'<(?:[^\x00-\x20<>"{{}}|^`\\]|{_UCHAR})*>'
_NAME_START = r"0-9A-Za-z_:\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{3001}-\x{D7FF}"
_NAME_CHARS = _NAME_START + r"\-\x{B7}\x{300}-\x{36F}"
_BLANK_NODE = f"_:[{_NAME_START}](?:[{_NAME_CHARS}.]*[{_NAME_CHARS}])?"
_STRING = rf'''"(?:[^"\\\n\r]|\\[tbnrf"''\\]|{_UCHAR})*"'''
_WHITESPACE = r"[ \t]*"
_COMMENT = rf"{_WHITESPACE}(?:#[^\n\r]*)?"
_LINE = (
    f"^{_WHITESPACE}({_IRI}|{_BLANK_NODE}){_WHITESPACE}({_IRI}){_WHITESPACE}"
    rf"(?:({_IRI}|{_BLANK_NODE})|({_STRING}){_WHITESPACE}(?:\^\^{_WHITESPACE}({_IRI})|@([A-Za-z]+(?:-[A-Za-z0-9]+)*))?)"
    rf"{_WHITESPACE}({_IRI}|{_BLANK_NODE})?{_WHITESPACE}\.{_COMMENT}$"
)
_TERM_GROUPS = ("s", "p", "node", "string", "datatype", "g")


def _decode_term(term: str) -> str:
    """Build SQL that strips a term's brackets or quotes and unescapes it, yielding null for an invalid term."""
    segments = rf"""list_transform(regexp_extract_all({term}[2:-2], '{_UCHAR}|\\.|[^\\]+'), lambda piece: CASE
        WHEN piece[1] <> '\' THEN piece
        WHEN length(piece) = 2 THEN translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12))
        WHEN ('0x' || piece[3:])::BIGINT < 55296 OR ('0x' || piece[3:])::BIGINT BETWEEN 57344 AND 1114111
            THEN chr(('0x' || piece[3:])::INT) END)"""
    decoded = f"list_reduce({segments}, lambda a, b: a || b, '')"
    return f"""CASE WHEN {term}[1] NOT IN ('<', '"') THEN {term}
        WHEN {term}[1] = '"' OR regexp_matches({decoded}, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN {decoded} END"""


PARSED_LINES = f"""(
    SELECT file_id, file_path, format, line_no, line_text, s, p,
        CASE t.node[1] WHEN '<' THEN 'iri' WHEN '_' THEN 'bnode' ELSE 'literal' END AS o_kind,
        node || string AS o_value,
        nullif(nullif(datatype, ''), 'http://www.w3.org/2001/XMLSchema#string') AS o_datatype,
        nullif(lower(t.lang), '') AS o_lang,
        nullif(g, '') AS g,
        t.p <> '' AND (t.g = '' OR format = 'nquads') AND {" || ".join(_TERM_GROUPS)} IS NOT NULL AS valid,
        NOT valid AND NOT regexp_full_match(line_text, '{_COMMENT}') AS bad
    FROM (
        SELECT *, {", ".join(f"{_decode_term('t.' + name)} AS {name}" for name in _TERM_GROUPS)}
        FROM (
            SELECT *, regexp_extract(line_text, '{_LINE}', ['s', 'p', 'node', 'string', 'datatype', 'lang', 'g']) AS t
            FROM rdf_lines JOIN {_FILES} USING (file_id) WHERE format IN ('ntriples', 'nquads'))))"""


def scope_blank_nodes(statements: str) -> str:
    """Build SQL that prefixes each blank node label with its file ID."""
    return f"""(
        SELECT * REPLACE (
            regexp_replace(s, '^_:', '_:f' || file_id || '_') AS s,
            regexp_replace(g, '^_:', '_:f' || file_id || '_') AS g,
            IF(o_kind = 'bnode', '_:f' || file_id || '_' || o_value[3:], o_value) AS o_value)
        FROM {statements})"""


LINE_STATEMENTS = (
    f"(SELECT file_id, {STATEMENT_COLUMNS} FROM {PARSED_LINES} WHERE valid)"
)
_ALL_STATEMENTS = f"""(
    FROM {LINE_STATEMENTS} UNION ALL SELECT file_id, {TRIPLE_COLUMNS}, NULL FROM turtle_triples WHERE reason IS NULL)"""
# Query prefix that defines a ``sources`` CTE with the delivery's statements.
WITH_SOURCES = f"WITH sources AS MATERIALIZED {scope_blank_nodes(_ALL_STATEMENTS)}"

LIST_SOURCES = rf"""
    SELECT *, len(list_filter(
        ['/upload/register/[^/]*\.nt', '/upload/filings-202[^/]/[^/]*', '/upload/register/dump-[^/]*',
         '/upload/models/[^/]*', '/upload/[^/]*/DUMP-[^/]*', '/upload/absent/[^/]*'],
        lambda pattern: regexp_full_match(file_path, pattern)))::INT AS globs
    FROM {_FILES} WHERE globs > 0"""

READ_NTRIPLES = f"SELECT file_id, line_no, {TRIPLE_COLUMNS} FROM {PARSED_LINES} WHERE valid AND format = 'ntriples'"

READ_NQUADS = f"SELECT file_id, line_no, {STATEMENT_COLUMNS} FROM {PARSED_LINES} WHERE valid AND format = 'nquads'"

READ_RDF = WITH_SOURCES + hidden("FROM sources", "s", "o_value", "g")

READ_TURTLE = hidden(
    f"""SELECT file_id, {TRIPLE_COLUMNS}, (
            SELECT count(DISTINCT node) FROM turtle_triples, unnest([s, IF(o_kind = 'bnode', o_value, '')]) AS u(node)
            WHERE file_id = t.file_id AND starts_with(node, '_:')) AS blank_nodes
        FROM turtle_triples t WHERE reason IS NULL""",
    "s",
    "o_value",
)

READ_REJECTS = f"""
    SELECT file_id, file_path, line_no, 'bad_syntax' AS reason, line_text AS raw_text FROM {PARSED_LINES} WHERE bad
    UNION ALL SELECT file_id, file_path, NULL, IF(format = 'directory', format, 'unknown_format'), NULL
    FROM {_FILES} WHERE format IN ('directory', 'unknown')
    UNION ALL SELECT file_id, file_path, NULL, reason, NULL
    FROM turtle_triples JOIN rdf_files USING (file_id) WHERE reason IS NOT NULL"""

VALIDATE_SOURCES = f"""
    SELECT file_id, format, count(*) FILTER (valid) AS statements, count(*) FILTER (bad) AS errors,
        min(line_no) FILTER (bad) AS first_bad_line, errors = 0 AS passed
    FROM {_FILES} LEFT JOIN (
        SELECT file_id, line_no, valid, bad FROM {PARSED_LINES}
        UNION ALL SELECT file_id, NULL, reason IS NULL, reason IS NOT NULL FROM turtle_triples) USING (file_id)
    WHERE format IN ('ntriples', 'nquads', 'turtle') GROUP BY file_id, format"""

UNION_QUADS = WITH_SOURCES + hidden(
    f"SELECT {STATEMENT_COLUMNS} FROM sources UNION ALL SELECT {STATEMENT_COLUMNS} FROM quads",
    "s",
    "o_value",
    "g",
)

DIFF_DUMP_AND_STORE = f"""{WITH_SOURCES}
    SELECT g, p, count(*) FILTER (side = 1) AS only_files, count(*) FILTER (side = 2) AS only_store,
        count(*) FILTER (side = 3) AS in_both
    FROM (
        SELECT {STATEMENT_COLUMNS}, sum(side) AS side
        FROM (SELECT {STATEMENT_COLUMNS}, 1 AS side FROM sources UNION SELECT {STATEMENT_COLUMNS}, 2 FROM quads) GROUP BY ALL)
    WHERE o_kind <> 'bnode' AND NOT starts_with(s, '_:') AND NOT starts_with(coalesce(g, ''), '_:') GROUP BY g, p"""
