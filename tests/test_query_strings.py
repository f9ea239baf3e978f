"""Check end-to-end query string search against hand-computed results and a brute-force reference implementation."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadmill.operators.phrase_fitting import fits
from quadmill.operators.postings import DocumentScan
from quadmill.operators.query_string import search_documents
from quadmill.operators.query_syntax import Clause, QuerySyntaxError, parse_query
from quadmill.queries import text_search
from quadmill.queries.common import read_documents
from quadmill.schemas import TABLE_SCHEMAS
from quadmill.sources.tables import read_table
from tests.support import document, documents, sort_rows, rows, table

WORD_PATTERN = r"[^\W_]+"


def tokens_of(text: str) -> list[str]:
    return [word.lower() for word in re.findall(WORD_PATTERN, text)]


def phrase_matches_with_slop(phrase, tokens, slop: int) -> bool:
    for positions in itertools.product(
        *([n for n, token in enumerate(tokens) if token == word] for word in phrase)
    ):
        shifts = [position - offset for offset, position in enumerate(positions)]
        if (
            shifts
            and len(set(positions)) == len(positions)
            and max(shifts) - min(shifts) <= slop
        ):
            return True
    return False


@settings(max_examples=1000, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=4),
    st.text("abcx", max_size=10),
    st.integers(0, 6),
)
def test_phrase_slop_matching_agrees_with_brute_force(phrase, value, slop):
    positions = {
        word: [n for n, token in enumerate(value) if token == word] for word in phrase
    }
    assert fits(phrase, positions, slop) == phrase_matches_with_slop(
        phrase, value, slop
    )


def test_search_ranking_limits_versions_and_highlights(either_session):
    documents_df = documents(
        either_session,
        [
            document(
                "a:1",
                [
                    ("name", "Red bolt"),
                    ("note", "a RED, reddish nut"),
                    ("name", "Red bolt"),
                ],
                version=7,
            ),
            document("a:1", [("name", "blue bolt")], "a:g", version=2),
            document("a:2", [("name", "green nut")], version=3),
        ],
    )
    requests = [
        (1, "red* -(blue AND nut)", None, None, None, True),
        (2, "bolt p_note:nut", "name", None, 1, True),
        (3, r'uri:"a:1" uri:a\:?^2 -context:null', None, None, 0, True),
        (4, "+context:null elsewhere:nut", None, "a:2", -1, True),
        (5, "/.*/", None, None, 2, None),
        (6, 'uri:"A:1"', None, None, None, True),
        (7, None, None, None, None, True),
    ]
    result = search_documents(
        DocumentScan(documents_df),
        documents_df,
        table(either_session, requests, TABLE_SCHEMAS["query_requests"]),
    )
    assert rows(
        result.hits,
        "request_id",
        "rank",
        "uri",
        "context",
        "doc_version",
        "highlighted",
    ) == [
        (1, 1, "a:1", None, 7, "<B>Red</B> bolt"),
        (1, 1, "a:1", None, 7, "a <B>RED</B>, <B>reddish</B> nut"),
        (2, 1, "a:1", None, 7, "Red <B>bolt</B>"),
        (3, 1, "a:1", "a:g", 2, None),
        (4, 1, "a:2", None, 3, "green <B>nut</B>"),
        (5, 1, "a:1", None, 7, None),
        (5, 2, "a:1", "a:g", 2, None),
    ]
    assert rows(result.hits.where("request_id IN (3, 4)"), "request_id", "score") == [
        (3, 3.0),
        (4, 1.0),
    ]
    assert rows(result.malformed) == [(7, "the query ends too early")]


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, left in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, right in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (left != right),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def atom_matches_token(atom: Clause, token: str) -> bool:
    if atom.kind in ("words", "phrase"):
        return token in tokens_of(atom.text)
    if atom.kind == "regex":
        pattern = re.sub(
            r"\\x\{(\w+)\}", lambda match: re.escape(chr(int(match[1], 16))), atom.text
        )
        return bool(re.fullmatch(pattern, token))
    if atom.kind == "fuzzy":
        return (
            abs(len(token) - len(atom.text)) <= atom.leeway
            and edit_distance(token, atom.text) <= atom.leeway
        )
    if atom.kind == "range":
        return atom.text <= token and (atom.high is None or token < atom.high)
    return token.startswith(atom.text) if atom.kind == "prefix" else token == atom.text


def reference_atom_scores(
    atom: Clause, docs: list, fields: list[dict]
) -> dict[int, float]:
    if atom.source != "analysed":
        keys = [] if atom.source == "nowhere" else [row[atom.property] for row in docs]
        return {
            n: 1.0
            for n, key in enumerate(keys)
            if atom_matches_token(atom, "null" if key is None else key)
        }
    term_freqs = {
        n: Counter(itertools.chain(*doc_fields.get(atom.property, [])))
        for n, doc_fields in enumerate(fields)
    }
    term_freqs = {n: tf for n, tf in term_freqs.items() if tf}
    doc_freqs = Counter(token for tf in term_freqs.values() for token in tf)
    matched_tokens = {token for token in doc_freqs if atom_matches_token(atom, token)}
    matched_doc_ids = [n for n, tf in term_freqs.items() if matched_tokens & tf.keys()]
    if atom.kind not in ("words", "phrase"):
        return dict.fromkeys(matched_doc_ids, 1.0)
    if atom.kind == "phrase":
        phrase = tokens_of(atom.text)
        matched_doc_ids = [
            n
            for n in matched_doc_ids
            if any(
                phrase_matches_with_slop(phrase, value, atom.leeway)
                for value in fields[n][atom.property]
            )
        ]
    total_tokens = sum(tf.total() for tf in term_freqs.values())

    def compute_bm25(tf: Counter, token: str) -> float:
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[token] + 0.5) / (doc_freqs[token] + 0.5)
        )
        return (
            idf
            * 2.2
            * tf[token]
            / (
                tf[token]
                + 1.2 * (0.25 + 0.75 * tf.total() * len(term_freqs) / total_tokens)
            )
        )

    return {
        n: sum(compute_bm25(term_freqs[n], token) for token in matched_tokens)
        for n in matched_doc_ids
    }


def reference_search(request, docs: list, fields: list[dict]) -> list[tuple]:
    try:
        clauses = parse_query(request.query_text or "", request.property)
    except QuerySyntaxError:
        return []

    def score_clause(clause: Clause) -> dict[int, float]:
        if clause.kind != "group":
            return {
                n: score * clause.boost
                for n, score in reference_atom_scores(clause, docs, fields).items()
            }
        members = [
            (clauses[member].occur, score_clause(clauses[member]))
            for member in clause.members
        ]
        return {
            n: clause.boost * sum(scores.get(n, 0) for _, scores in members)
            for n in set().union(*(scores for _, scores in members))
            if all(
                occur == "should" or (n in scores) == (occur == "must")
                for occur, scores in members
            )
        }

    hits = [
        (docs[n], score)
        for n, score in score_clause(clauses[-1]).items()
        if request.subject in (None, docs[n].uri)
    ]
    hits.sort(
        key=lambda hit: (
            -round(hit[1], 6),
            hit[0].uri,
            hit[0].context is not None,
            hit[0].context,
        )
    )
    atoms = [
        c
        for c in clauses
        if c.kind != "group"
        and c.source != "exact"
        and not c.excluded
        and request.highlight
    ]
    atoms = [atom for atom in atoms if request.property in (None, atom.property)]

    def highlight_token(match: re.Match) -> str:
        return (
            f"<B>{match[0]}</B>"
            if any(atom_matches_token(atom, match[0].lower()) for atom in atoms)
            else match[0]
        )

    results = []
    for rank, (row, score) in enumerate(
        hits[: request.max_docs] if (request.max_docs or 0) > 0 else hits, 1
    ):
        entries = {
            (*entry, re.sub(WORD_PATTERN, highlight_token, entry[1]))
            for entry in row.props
            if request.property in (None, entry[0])
        }
        for entry in [entry for entry in entries if entry[1] != entry[2]] or [
            (None, None, None)
        ]:
            results.append(
                (
                    request.request_id,
                    rank,
                    row.uri,
                    row.context,
                    row.doc_version,
                    *entry,
                    score,
                )
            )
    return results


def test_saved_query_results_match_reference_implementation(spark, small_dir):
    docs = read_documents(spark, small_dir).collect()
    fields = [{None: list(map(tokens_of, row.text_values))} for row in docs]
    for doc_fields, row in zip(fields, docs):
        for name, value in row.props:
            doc_fields.setdefault(name, []).append(tokens_of(value))
    requests = read_table(spark, small_dir, "query_requests").collect()
    expected = sort_rows(
        row for request in requests for row in reference_search(request, docs, fields)
    )

    hits_df = text_search.search_documents(spark, small_dir)
    actual = rows(hits_df, *hits_df.drop("score").columns, "score")
    assert len(expected) > 100 and [row[:-1] for row in actual] == [
        row[:-1] for row in expected
    ]
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])
