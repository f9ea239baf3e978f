from __future__ import annotations

import pytest

from quadmill.sources.turtle_syntax import (
    RDF,
    XSD,
    TurtleError,
    parse_files,
    parse_turtle,
    resolve_iri,
)

PREFIX = "@prefix : <a:> . "


def parse(text: str) -> list[tuple]:
    return parse_turtle((PREFIX + text).encode())


def test_expands_abbreviations():
    triples = parse(
        ':d a :Person ; :name "Dana", "Dani"@ES ;; :address [ :city "Paris" ] ; :likes ( :a () ) ; .'
    )
    assert {triple[:2] + triple[3:] for triple in triples} == {
        ("a:d", RDF + "type", "a:Person", None, None),
        ("a:d", "a:name", "Dana", None, None),
        ("a:d", "a:name", "Dani", None, "es"),
        ("a:d", "a:address", "_:-1", None, None),
        ("_:-1", "a:city", "Paris", None, None),
        ("a:d", "a:likes", "_:-2", None, None),
        ("_:-2", RDF + "first", "a:a", None, None),
        ("_:-2", RDF + "rest", "_:-3", None, None),
        ("_:-3", RDF + "first", RDF + "nil", None, None),
        ("_:-3", RDF + "rest", RDF + "nil", None, None),
    }


@pytest.mark.parametrize(
    ("written", "kind", "value", "datatype"),
    [
        ("+030", "literal", "+030", XSD + "integer"),
        ("-.50", "literal", "-.50", XSD + "decimal"),
        ("1.E3", "literal", "1.E3", XSD + "double"),
        ("true", "literal", "true", XSD + "boolean"),
        (f"'x'^^<{XSD}string>", "literal", "x", None),
        ("'it\\'s # kept'^^:t", "literal", "it's # kept", "a:t"),
        (
            '"""two\n""lines\\t\\U0001F600"""',
            "literal",
            'two\n""lines\t\U0001f600',
            None,
        ),
        ("''''''", "literal", "", None),
        (r":x\/5.1%20:y", "iri", "a:x/5.1%20:y", None),
        (":", "iri", "a:", None),
        ("_:b.1", "bnode", "_:b.1", None),
        ("[ # nothing\n ]", "bnode", "_:-1", None),
    ],
)
def test_parses_object_terms(written, kind, value, datatype):
    assert parse(f":s :p {written}.") == [("a:s", "a:p", kind, value, datatype, None)]


def test_directives_apply_only_to_subsequent_statements():
    text = "base <http://h/a/b> PrEfIx p: <c/> <x> p:q <../y> . @base <z/> . @prefix p: <#> . <x> p:q <> ."
    assert [triple[:2] + triple[3:4] for triple in parse(text)] == [
        ("http://h/a/x", "http://h/a/c/q", "http://h/y"),
        ("http://h/a/z/x", "http://h/a/z/#q", "http://h/a/z/"),
    ]


def test_accepts_blank_node_and_collection_subjects_and_deduplicates_triples():
    assert len(parse("[ :p 1 ] . [] :p 1 . ( 1 ) :p 1 . :s :p 1, 1 .")) == 6


def test_nesting_has_no_depth_limit():
    assert len(parse(":s :p " + "[ :p " * 5000 + "1" + " ]" * 5000 + " .")) == 5001


# Synthetic documents with intentionally invalid syntax.
@pytest.mark.parametrize(
    "text",
    [
        ":s :p :o",
        ":s :p .",
        ":s :p zz:o .",
        ":s :p <relative> .",
        "{ :s :p :o } => { :s :q :o } .",
        '"s" :p :o .',
        ":s _:p :o .",
        "a :p :o .",
        "[] .",
        "( 1 ) .",
        ":s :p ( 1 .",
        ':s :p "\\U0000D800" .',
        ':s :p "two\nlines" .',
        ":s :p TRUE .",
        "PREFIX p: <a:> .",
        "@prefix p:x <a:> .",
    ],
)
def test_malformed_document_raises_turtle_error(text):
    with pytest.raises(TurtleError):
        parse(text)


def test_parse_files_returns_all_triples_or_error_reason_per_file():
    files = [
        (1, b"_:a <a:p> [], _:a ."),
        (2, None),
        (3, b"<a:s> <a:p> '\xff' ."),
        (4, b""),
    ]
    assert [(row[0], *row[-2:]) for row in parse_files(files)] == [
        (1, 2, None),
        (1, 2, None),
        (2, None, "unreadable"),
        (3, None, "bad_syntax"),
    ]


@pytest.mark.parametrize(
    ("relative", "resolved"),
    [
        ("g:h", "g:h"),
        ("./g/", "http://a/b/c/g/"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#", "http://a/b/c/d;p?q#"),
        ("", "http://a/b/c/d;p?q"),
        ("..", "http://a/b/"),
        ("../../../g", "http://a/g"),
        ("/./g", "http://a/g"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
    ],
)
def test_resolves_relative_iris_per_rfc_3986(relative, resolved):
    assert resolve_iri(relative, "http://a/b/c/d;p?q") == resolved
