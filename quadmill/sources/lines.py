"""Parse N-Triples and N-Quads in the JVM, applying a single regular expression to each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    lower,
    regexp_replace,
    split,
    when,
)

from quadmill.functions.terms import IRI_FORBIDDEN, unescape
from quadmill.plans.expressions import pushdown_barrier

XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"

# Terminals of the RDF 1.1 N-Quads grammar. Quantifiers are possessive because Java's matcher would otherwise recurse
# once per repetition and overflow the stack on a long literal.
_HEX = "[0-9A-Fa-f]"
_NO_SURROGATE = "(?![Dd][89A-Fa-f])"
_UCHAR = (
    rf"\\(?:u{_NO_SURROGATE}|U(?:0000{_NO_SURROGATE}|000[1-9A-Fa-f]|0010)){_HEX}{{4}}"
)
_ASCII_ESCAPE = r"\\(?:u|U0000)00"
_LETTER = rf"[A-Za-z]|{_ASCII_ESCAPE}(?:[46][1-9A-Fa-f]|[57][0-9Aa])"
_SCHEME = rf"(?:{_LETTER})(?:[A-Za-z0-9+.-]++|{_LETTER}|{_ASCII_ESCAPE}(?:3[0-9]|2[BDEbde]))*+"
_IRI = rf"<({_SCHEME}(?::|{_ASCII_ESCAPE}3[Aa])(?:[^{IRI_FORBIDDEN}]++|{_UCHAR})*+)>"
_NAME_START = (
    r"A-Za-z0-9_:\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D\u2070-\u218F"
    r"\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
_BLANK_NODE = (
    rf"(_:[{_NAME_START}](?:\.*+[{_NAME_START}\-\u00B7\u0300-\u036F\u203F-\u2040]++)*+)"
)
_WHITESPACE = r"[ \t]*+"
_STRING = rf'"((?:[^"\\\n\r]++|\\[tbnrf"\'\\]|{_UCHAR})*+)"'
_LITERAL = rf"{_STRING}(?:{_WHITESPACE}(?:\^\^{_WHITESPACE}{_IRI}|@([A-Za-z]++(?:-[A-Za-z0-9]++)*+)))?+"
_RESOURCE = f"(?:{_IRI}|{_BLANK_NODE})"
_COMMENT = rf"{_WHITESPACE}(?:#[^\n\r]*+)?+\z"
_STATEMENT = rf"{_WHITESPACE}{_RESOURCE}{_WHITESPACE}{_IRI}{_WHITESPACE}(?:{_RESOURCE}|{_LITERAL}){_WHITESPACE}{_RESOURCE}?+{_WHITESPACE}\.{_COMMENT}"

# A single regexp_replace joins all captured terms with newlines, which is safe because no term can contain a raw
# line break. Malformed lines match the second alternative, which leaves every capture group empty.
_LINE = rf"(?s)\A(?:{_STATEMENT}|.*+)"
_CAPTURE_GROUPS = {
    "s": "$1$2",
    "p": "$3",
    "iri": "$4",
    "bnode": "$5",
    "literal": "$6",
    "datatype": "$7",
    "lang": "$8",
    "g": "$9$10",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` as ``ntriples`` or ``nquads``, according to the ``format`` column.

    Adds ``status``, which is ``valid``, ``bad`` or ``blank`` (only whitespace or a comment), and the statement columns,
    which are meaningful only for valid lines. Blank node labels are left unchanged.
    """
    captured = split(
        regexp_replace("line_text", _LINE, "\n".join(_CAPTURE_GROUPS.values())), "\n"
    )
    matched = lines.withColumn("_terms", pushdown_barrier(captured))
    terms = {name: col("_terms")[index] for index, name in enumerate(_CAPTURE_GROUPS)}
    status = (
        when(~is_valid_utf8("line_text"), "bad")
        .when(
            (terms["p"] != "") & ((terms["g"] == "") | (col("format") == "nquads")),
            "valid",
        )
        .when(col("line_text").rlike(rf"\A{_COMMENT}"), "blank")
        .otherwise("bad")
    )
    decoded = matched.withColumns(
        {
            "s": unescape(terms["s"]),
            "p": unescape(terms["p"]),
            "o_kind": when(terms["iri"] != "", "iri")
            .when(terms["bnode"] != "", "bnode")
            .otherwise("literal"),
            "o_value": unescape(concat(terms["iri"], terms["bnode"], terms["literal"])),
            "o_datatype": unescape(terms["datatype"]),
            "o_lang": when(terms["lang"] != "", lower(terms["lang"])),
            "g": when(terms["g"] != "", unescape(terms["g"])),
            "status": status,
        }
    )
    datatype = col("o_datatype")
    return decoded.withColumn(
        "o_datatype", when(~datatype.isin("", XSD_STRING), datatype)
    ).drop("_terms")
