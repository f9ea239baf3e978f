"""Parse query strings into clause rows that Spark evaluates with joins and aggregations."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from quadmill.operators.regex_matching import is_valid_regex

DEFAULT_EDIT_DISTANCE = 2
# Fields whose entire value is indexed as a single case-sensitive token.
EXACT_FIELDS = ("uri", "context")
# Maximum string length. A larger edit distance or phrase slop cannot produce additional matches.
_MAX_TEXT_LENGTH = 2**31 - 1

_WHITESPACE = r"[ \t\n\r]"
_TERM_CHAR = r'(?:\\.|[^ \t\n\r()\[\]{}"/:^~\\])'
_WORD = rf"(?![+-]|(?:AND|OR|NOT)(?!{_TERM_CHAR})){_TERM_CHAR}+(?!{_TERM_CHAR})"
_BOOST = r"(?:\^(?P<boost>[0-9]+(?:\.[0-9]+)?))?"
_CLAUSE = rf"""(?xs){_WHITESPACE}* (?P<sign>[+-]|NOT{_WHITESPACE}+)? (?:(?P<field>{_WORD}):)?
    (?: (?P<open>\()
      | (?: (?P<word>{_WORD}) (?:~(?P<edits>[0-9]*))?
          | "(?P<phrase>(?:\\.|[^"\\])*)" (?:~(?P<slop>[0-9]+))?
          | /(?P<regex>(?:\\.|[^/\\])*)/
          | (?P<start>[\[{{]) (?P<low>{_WORD}) {_WHITESPACE}+ TO {_WHITESPACE}+ (?P<high>{_WORD}) (?P<end>[\]}}])
        ) {_BOOST} )"""
_GROUP_END = rf"{_WHITESPACE}*\){_BOOST}"
_QUERY_END = rf"{_WHITESPACE}*\Z"
_CLAUSE_SEPARATOR = rf"{_WHITESPACE}+(?:(?P<operator>AND|OR){_WHITESPACE}+)?"


class QuerySyntaxError(ValueError):
    """The query string is malformed."""


@dataclass
class Clause:
    """An atomic clause or a parenthesized group of clauses.

    ``source`` specifies which fields to look up ``property`` in: ``analysed``, ``exact`` or ``nowhere``.
    A range spans ``text`` (inclusive) to ``high`` (exclusive). ``leeway`` is the maximum edit distance or phrase slop.
    """

    occur: str
    source: str
    property: str | None
    excluded: bool = False
    kind: str = "group"
    text: str | None = None
    high: str | None = None
    leeway: int = 0
    boost: float = 1.0
    members: list[int] = field(default_factory=list)


def clause_rows(requests: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each request's ID with either its parsed clauses or a syntax error message."""
    for request_id, default_property, query_text in requests:
        try:
            yield request_id, list(
                map(vars, parse_query(query_text or "", default_property))
            ), None
        except QuerySyntaxError as error:
            yield request_id, None, str(error)


def parse_query(query_text: str, default_property: str | None = None) -> list[Clause]:
    """Parse a query into clauses in post-order: each group follows its members, and the root group comes last.

    A clause is optional unless ``+`` or an adjacent ``AND`` requires it, or ``-`` or ``NOT`` excludes it.
    """
    position = 0

    def consume(pattern: str) -> re.Match | None:
        nonlocal position
        match = re.compile(pattern).match(query_text, position)
        position = match.end() if match else position
        return match

    def append_clause(clause: Clause, boost: str | None) -> None:
        clause.boost = float(boost or 1)
        group_stack[-1].members.append(len(clauses))
        clauses.append(clause)

    clauses: list[Clause] = []
    group_stack = [Clause("must", "analysed", default_property)]
    after_and = False
    while clause_match := consume(_CLAUSE):
        clause = _build_clause(clause_match, group_stack[-1], after_and)
        after_and = False
        if clause_match["open"]:
            group_stack.append(clause)
            continue
        append_clause(clause, clause_match["boost"])
        while len(group_stack) > 1 and (group_end := consume(_GROUP_END)):
            append_clause(group_stack.pop(), group_end["boost"])
        if len(group_stack) == 1 and consume(_QUERY_END):
            return clauses + group_stack
        if not (separator := consume(_CLAUSE_SEPARATOR)):
            break
        after_and = separator["operator"] == "AND"
        if after_and and clauses[-1].occur == "should":
            clauses[-1].occur = "must"
    message = (
        "the query ends too early"
        if consume(_QUERY_END)
        else f"cannot read the query from character {position + 1}"
    )
    raise QuerySyntaxError(message)


def _build_clause(match: re.Match, parent: Clause, after_and: bool) -> Clause:
    occur = {None: "must" if after_and else "should", "+": "must"}.get(
        match["sign"], "must_not"
    )
    source, name = (
        _resolve_field(_unescape(match["field"]))
        if match["field"]
        else (parent.source, parent.property)
    )
    atom = {} if match["open"] else _parse_atom(match, exact=source == "exact")
    return Clause(occur, source, name, parent.excluded or occur == "must_not", **atom)


def _resolve_field(name: str) -> tuple[str, str | None]:
    if name.startswith("p_"):
        return "analysed", name[2:].replace("^", ".")
    if name in EXACT_FIELDS:
        return "exact", name
    return "analysed" if name == "text" else "nowhere", None


def _parse_atom(match: re.Match, exact: bool) -> dict:
    normalize = str if exact else str.lower
    if match["regex"] is not None:
        regex = re.sub(
            r"(?s)\\(.)", lambda escape: _escape_regex_char(escape[1]), match["regex"]
        )
        if not is_valid_regex(regex):
            raise QuerySyntaxError(f"/{match['regex']}/ is not a regular expression")
        return {"kind": "regex", "text": regex}
    if match["start"]:
        # Appending a NUL character gives the next string in lexicographic order.
        low = (
            ""
            if match["low"] == "*"
            else normalize(_unescape(match["low"])) + "\0" * (match["start"] == "{")
        )
        high = (
            None
            if match["high"] == "*"
            else normalize(_unescape(match["high"])) + "\0" * (match["end"] == "]")
        )
        return {"kind": "range", "text": low, "high": high}
    if match["phrase"] is not None:
        return {
            "kind": "token" if exact else "phrase",
            "text": _unescape(match["phrase"]),
            "leeway": _count(match["slop"], 0),
        }
    word = match["word"]
    if match["edits"] is not None:
        return {
            "kind": "fuzzy",
            "text": normalize(_unescape(word)),
            "leeway": _count(match["edits"], DEFAULT_EDIT_DISTANCE),
        }
    chars = re.findall(r"(?s)\\.|.", normalize(word))
    wildcards = [char for char in chars if char in ("*", "?")]
    if not wildcards:
        return {"kind": "token" if exact else "words", "text": _unescape(word)}
    if wildcards == chars[-1:] == ["*"]:
        return {"kind": "prefix", "text": normalize(_unescape(word))[:-1]}
    return {
        "kind": "regex",
        "text": "".join(
            {"*": ".*", "?": "."}.get(char) or _escape_regex_char(char[-1])
            for char in chars
        ),
    }


def _count(digits: str | None, default: int) -> int:
    return int(min(float(digits), _MAX_TEXT_LENGTH)) if digits else default


def _escape_regex_char(char: str) -> str:
    return rf"\x{{{ord(char):x}}}"


def _unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)
