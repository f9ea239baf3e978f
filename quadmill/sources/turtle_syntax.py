"""Parse an RDF 1.1 Turtle file into triples.

Prefixes, the base IRI and open brackets carry over from one statement to the next, so a Turtle file cannot be split
by line or parsed with column expressions. Each task runs `parse_files` over its partition of the files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"

# The terminals of the Turtle grammar.
_PN_CHARS_BASE = (
    r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D\u2070-\u218F"
    r"\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\U00010000-\U000EFFFF"
)
_PN_CHARS = rf"{_PN_CHARS_BASE}_0-9\-\u00B7\u0300-\u036F\u203F-\u2040"
_UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
_ESCAPE = rf"""(?:\\[tbnrf"'\\]|{_UCHAR})"""
_PLX = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_IRI_RUN = r'[^\x00-\x20<>"{}|^`\\]*'
_TERMINALS = {
    "space": r"[ \t\r\n]+|#[^\r\n]*",
    "iri": rf"<{_IRI_RUN}(?:(?:{_UCHAR}){_IRI_RUN})*>",
    "name": rf"(?:[{_PN_CHARS_BASE}](?:\.*[{_PN_CHARS}])*)?:(?:(?:[{_PN_CHARS_BASE}_:0-9]|{_PLX})(?:\.*(?:[{_PN_CHARS}:]|{_PLX}))*)?",
    "long_string": "|".join(
        rf"{q * 3}(?:{q}{{0,2}}(?:[^{q}\\]|{_ESCAPE}))*{q * 3}" for q in "\"'"
    ),
    "string": "|".join(
        rf"{q}[^{q}\\\r\n]*(?:{_ESCAPE}[^{q}\\\r\n]*)*{q}" for q in "\"'"
    ),
    "label": rf"_:[{_PN_CHARS_BASE}_0-9](?:\.*[{_PN_CHARS}])*",
    "tag": r"@[A-Za-z]+(?:-[A-Za-z0-9]+)*",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]*\.[0-9]+",
    "integer": r"[+-]?[0-9]+",
    "boolean": "true|false",
    "keyword": "(?ai:prefix|base)",
    "mark": r"[a.,;()\[\]]|\^\^",
    "junk": r"[\s\S]",
}
_TOKEN = "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _TERMINALS.items())
_CONTROL_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}
_IRI_PARTS = r"(?s)([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"

# An RDF term: (kind, value, datatype, language).
Term = tuple[str, str, str | None, str | None]


class TurtleError(ValueError):
    """Raised when a file is not valid Turtle."""


def parse_files(files: Iterator[tuple], base: str | None = None) -> Iterator[tuple]:
    """Parse each file's content (the last column) and yield one row per triple.

    The content is replaced by the triple, the file's blank node count and a skip reason. An unreadable or invalid
    file yields a single row with the skip reason set.
    """
    null_fields = (None,) * 7
    for *file_metadata, content in files:
        if content is None:
            yield *file_metadata, *null_fields, "unreadable"
            continue
        try:
            triples = parse_turtle(content, base)
        except TurtleError:
            yield *file_metadata, *null_fields, "bad_syntax"
            continue
        blank_nodes = {subject for subject, *_ in triples if subject.startswith("_:")}
        blank_nodes.update(
            value for _, _, kind, value, _, _ in triples if kind == "bnode"
        )
        for triple in triples:
            yield *file_metadata, *triple, len(blank_nodes), None


def parse_turtle(content: bytes, base: str | None = None) -> list[tuple]:
    """Return the distinct triples in a Turtle file.

    Anonymous blank nodes are labelled ``_:-1``, ``_:-2``, etc., which cannot collide with a valid Turtle label.
    """
    try:
        return _Parser(content.decode("utf-8-sig"), base).parse()
    except UnicodeDecodeError as error:
        raise TurtleError("the file is not UTF-8") from error


def resolve_iri(iri: str, base: str | None) -> str:
    """Resolve a relative IRI against ``base`` per RFC 3986. Absolute IRIs are returned unchanged."""
    scheme, host, path, query, fragment = re.fullmatch(_IRI_PARTS, iri).groups("")
    if scheme:
        return iri
    if base is None:
        raise TurtleError(f"relative IRI <{iri}> without a base")
    scheme, base_host, base_path, base_query, _ = re.fullmatch(_IRI_PARTS, base).groups(
        ""
    )
    if not host and not path:
        return scheme + base_host + base_path + (query or base_query) + fragment
    if not host and not path.startswith("/"):
        path = (
            base_path[: base_path.rfind("/") + 1] or ("/" if base_host else "")
        ) + path
    root = "/" if path.startswith("/") else ""
    segments: list[str] = []
    for segment in path[len(root) :].split("/"):
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    if path.rpartition("/")[2] in (".", ".."):
        segments.append("")
    return scheme + (host or base_host) + root + "/".join(segments) + query + fragment


def _decode_escape(match: re.Match) -> str:
    escape = match.group()
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1], escape[1])
    code_point = int(escape[2:], 16)
    if code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF:
        raise TurtleError(f"{escape} is not a Unicode scalar value")
    return chr(code_point)


def _unescape(text: str) -> str:
    return re.sub(rf"{_UCHAR}|\\.", _decode_escape, text) if "\\" in text else text


class _Parser:
    """Turtle parser. Nested grammar rules run as generators on an explicit stack to avoid the recursion limit."""

    def __init__(self, text: str, base: str | None):
        self.tokens = (
            match for match in re.finditer(_TOKEN, text) if match.lastgroup != "space"
        )
        self.kind = self.text = ""
        self.base = base
        self.prefixes: dict[str, str] = {}
        self.unlabelled = 0
        self.triples: dict[tuple, None] = {}
        self.take()

    def parse(self) -> list[tuple]:
        rule_stack = [self.statements()]
        while rule_stack:
            if subrule := next(rule_stack[-1], None):
                rule_stack.append(subrule)
            else:
                rule_stack.pop()
        return list(self.triples)

    def take(self, expected: str | None = None) -> str:
        """Consume the current token and return its text. Punctuation tokens use their text as their kind."""
        if expected and self.kind != expected:
            raise TurtleError(f"expected {expected}, found {self.text!r}")
        consumed = self.text
        match = next(self.tokens, None)
        self.text = match.group() if match else ""
        self.kind = (
            "end"
            if not match
            else self.text if match.lastgroup == "mark" else match.lastgroup
        )
        return consumed

    def skip(self, kind: str) -> bool:
        return self.kind == kind and bool(self.take())

    def statements(self) -> Iterator:
        while self.kind != "end":
            if self.kind == "keyword" or self.text in ("@prefix", "@base"):
                self.directive()
                continue
            is_bracketed = self.kind == "["
            (kind, subject, _, _), subrule = self.term()
            if kind == "literal":
                raise TurtleError("a literal cannot be a subject")
            if subrule:
                yield subrule
            if not (is_bracketed and subrule and self.kind == "."):
                yield self.properties(subject, ".")
            else:
                self.take()

    def directive(self) -> None:
        keyword = self.take()
        if keyword.lower().endswith("base"):
            self.base = self.written_iri()
        else:
            prefix, _, local = self.take("name").partition(":")
            if local:
                raise TurtleError(f"{prefix}:{local} is not a prefix")
            self.prefixes[prefix] = self.written_iri()
        if keyword.startswith("@"):
            self.take(".")

    def properties(self, subject: str, terminator: str) -> Iterator:
        more_predicates = True
        while more_predicates:
            predicate = RDF + "type" if self.skip("a") else self.iri()
            yield from self.link(subject, predicate)
            while self.skip(","):
                yield from self.link(subject, predicate)
            more_predicates = False
            while self.skip(";"):
                more_predicates = self.kind != terminator
        self.take(terminator)

    def collection(self, list_node: str) -> Iterator:
        while list_node != RDF + "nil":
            yield from self.link(list_node, RDF + "first")
            rest = self.list_cell()
            self.triples[(list_node, RDF + "rest", *rest)] = None
            list_node = rest[1]

    def link(self, subject: str, predicate: str) -> Iterator:
        object_term, subrule = self.term()
        self.triples[(subject, predicate, *object_term)] = None
        if subrule:
            yield subrule

    def term(self) -> tuple[Term, Iterator | None]:
        """Return the next term and, if it opens a bracket, the subrule that parses up to the closing bracket."""
        kind = self.kind
        if self.skip("["):
            node = self.new_node()
            return node, None if self.skip("]") else self.properties(node[1], "]")
        if self.skip("("):
            node = self.list_cell()
            return node, self.collection(node[1])
        if kind == "label":
            return ("bnode", self.take(), None, None), None
        if kind in ("integer", "decimal", "double", "boolean"):
            return ("literal", self.take(), XSD + kind, None), None
        if kind in ("string", "long_string"):
            return self.literal(quotes=1 if kind == "string" else 3), None
        return ("iri", self.iri(), None, None), None

    def literal(self, quotes: int) -> Term:
        value = _unescape(self.take()[quotes:-quotes])
        if self.kind == "tag":
            return "literal", value, None, self.take()[1:].lower()
        datatype = self.iri() if self.skip("^^") else None
        return "literal", value, None if datatype == XSD + "string" else datatype, None

    def iri(self) -> str:
        if self.kind != "name":
            return self.written_iri()
        prefix, _, local = self.take().partition(":")
        if prefix not in self.prefixes:
            raise TurtleError(f"undeclared prefix {prefix}:")
        return self.prefixes[prefix] + _unescape(local)

    def written_iri(self) -> str:
        return resolve_iri(_unescape(self.take("iri")[1:-1]), self.base)

    def list_cell(self) -> Term:
        return ("iri", RDF + "nil", None, None) if self.skip(")") else self.new_node()

    def new_node(self) -> Term:
        self.unlabelled += 1
        return "bnode", f"_:-{self.unlabelled}", None, None
