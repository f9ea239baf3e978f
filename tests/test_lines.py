"""Tests for N-Triples and N-Quads parsing and write/read round trips."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from quadmill.schemas import STATEMENT_COLUMNS
from quadmill.sources.lines import parse_lines
from quadmill.storage.exports import write_nquads
from tests.support import sort_rows, link, literal, rows, statements, table

SHORT_UNICODE_ESCAPE = "\\u"
VALID_LINES = {
    '<a:s> <a:p> "Alice" .': literal("a:s", "a:p", "Alice"),
    '\t<a:s><a:p>""@EN-gb. # see "x" <y> .': literal("a:s", "a:p", "", lang="en-gb"),
    '<a:s> <a:p> "01"^^<a:int> <a:g> .': literal(
        "a:s", "a:p", "01", "a:g", datatype="a:int"
    ),
    '<a:s> <a:p> "x"^^<http://www.w3.org/2001/XMLSchema#string> .': literal(
        "a:s", "a:p", "x"
    ),
    r'_:x <a:p> "one\ntwo \"q\" \\n # \U0001F600" .': literal(
        "_:x", "a:p", 'one\ntwo "q" \\n # \U0001f600'
    ),
    f'<a:s> <a:p> "{SHORT_UNICODE_ESCAPE}FEFF{SHORT_UNICODE_ESCAPE}0000\\{SHORT_UNICODE_ESCAPE}0041" .': literal(
        "a:s", "a:p", f"{chr(0xFEFF)}\0{SHORT_UNICODE_ESCAPE}0041"
    ),
    f"<a:{SHORT_UNICODE_ESCAPE}00e9> <a:p> <a:o#f> .": link("a:\xe9", "a:p", "a:o#f"),
    "_:1.a-b <a:p> _:\xe9 _:g.1.": link("_:1.a-b", "a:p", "_:\xe9", "_:g.1"),
    '<a:s> <a:p> "$1 \x85 _:x" .': literal("a:s", "a:p", "$1 \x85 _:x"),
}
# Synthetic, deliberately malformed lines.
INVALID_LINES = [
    '<a:s> <a:p> "no dot"',
    '<a:s> <a:p> "never closed .',
    '"literal" <a:p> <a:o> .',
    "<a:s> _:p <a:o> .",
    "<relative> <a:p> <a:o> .",
    "<a:s> <a:p> <a:with space> .",
    "<a:s> <a:p> 42 .",
    r'<a:s> <a:p> "bad \q" .',
    f'<a:s> <a:p> "{SHORT_UNICODE_ESCAPE}12" .',
    f'<a:s> <a:p> "{SHORT_UNICODE_ESCAPE}D83D{SHORT_UNICODE_ESCAPE}DE00" .',
    r'<a:s> <a:p> "\U00110000" .',
    '<a:s> <a:p> "x"@ .',
    '<a:s> <a:p> "x"@en^^<a:t> .',
    '<a:s> <a:p> <a:o> "graph" .',
    "<a:s> <a:p> _:x..",
    "<a:s> <a:p> <a:o> .\n",
    '<a:s> <a:p> "raw\nbreak" .',
]
BLANK_LINES = ["", " \t ", "# <a:s> <a:p> <a:o> ."]


def parse(spark, lines, line_format="nquads"):
    lines_df = table(
        spark,
        [(line, line_format) for line in lines],
        "line_text string, format string",
    )
    return {row.line_text: row for row in parse_lines(lines_df).collect()}


def test_classifies_lines_as_valid_bad_or_blank(spark):
    parsed = parse(spark, [*VALID_LINES, *INVALID_LINES, *BLANK_LINES])
    expected_statuses = (
        dict.fromkeys(VALID_LINES, "valid")
        | dict.fromkeys(INVALID_LINES, "bad")
        | dict.fromkeys(BLANK_LINES, "blank")
    )
    assert {line: row.status for line, row in parsed.items()} == expected_statuses
    assert {
        line: tuple(parsed[line][column] for column in STATEMENT_COLUMNS)
        for line in VALID_LINES
    } == VALID_LINES


def test_ntriples_rejects_graph_label(spark):
    parsed = parse(
        spark, ["<a:s> <a:p> <a:o> <a:g> .", "<a:s> <a:p> <a:o> ."], "ntriples"
    )
    assert [row.status for row in parsed.values()] == ["bad", "valid"]


def test_parses_long_escaped_literal_without_truncation(spark):
    line = '<a:s> <a:p> "' + r"word\n\\" * 100_000 + '" .'
    assert parse(spark, [line])[line].o_value == "word\n\\" * 100_000


_iris = st.text(max_size=8).map(lambda text: f"a:{text}")
_resources = _iris | st.from_regex(r"_:[a-z0-9]{1,3}", fullmatch=True)
_graphs = st.none() | _resources
_statements = st.one_of(
    st.builds(link, _resources, _iris, _resources, _graphs),
    st.builds(
        literal,
        _resources,
        _iris,
        st.text(),
        _graphs,
        lang=st.sampled_from([None, "en", "de-ch"]),
    ),
    st.builds(
        literal, _resources, _iris, st.text('\\"nu0\r\n'), _graphs, datatype=_iris
    ),
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.lists(_statements, min_size=40, max_size=80))
def test_nquads_round_trip_preserves_statements(spark, tmp_path_factory, data):
    lines_df = write_nquads(
        statements(spark, data), f"{tmp_path_factory.mktemp('export')}/nquads"
    )
    assert rows(
        parse_lines(lines_df.withColumn("format", lit("nquads"))), *STATEMENT_COLUMNS
    ) == sort_rows(set(data))
