from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from quadmill.functions.text import tokens
from quadmill.operators import names, postings, search, term_patterns
from quadmill.operators.postings import DocumentScan
from quadmill.operators.query_string import search_query_string
from quadmill.operators.query_syntax import QuerySyntaxError, parse_query
from quadmill.schemas import TABLE_SCHEMAS
from quadmill.storage.postings_table import PostingsTable
from tests.support import document, documents, rows, table

NAMES = {
    "d1": "red widget",
    "d2": "red red bolt",
    "d3": "blue widget with red trim",
    "d4": "green gear",
}
# Computed by hand from the BM25 formula, with four documents of mean length three.
RED = {"d1": 0.412992, "d2": 0.490428, "d3": 0.280245}
WIDGET_SCORES = {"d1": 0.802591, "d3": 0.544616}
BOLT_SCORE = 1.203973
RED_WIDGET_SCORES = {uri: RED[uri] + WIDGET_SCORES[uri] for uri in WIDGET_SCORES}


def corpus(spark, names_by_uri=NAMES):
    return documents(
        spark,
        [document(uri, [("a:na.me", name)]) for uri, name in names_by_uri.items()],
    )


def make_text_requests_df(spark, query_texts):
    requests = [
        (request_id, "terms", text) for request_id, text in enumerate(query_texts)
    ]
    return table(spark, requests, TABLE_SCHEMAS["search_requests"])


def scores_by_text(hits_df, query_texts) -> dict[str, dict]:
    hits = hits_df.collect()
    return {
        text: {hit.uri: hit.score for hit in hits if hit.request_id == n}
        for n, text in enumerate(query_texts)
    }


@pytest.fixture(scope="module", params=["scanned", "stored"])
def index(request, spark, tmp_path_factory):
    if request.param == "scanned":
        return DocumentScan(corpus(spark))
    postings_table = PostingsTable(spark, str(tmp_path_factory.mktemp("postings")))
    postings_table.rebuild(corpus(spark))
    return postings_table


def test_text_is_tokenised_before_lowercasing(spark):
    dotted_i_word = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}zmir"
    actual = (
        spark.range(1).select(tokens(lit(f"{dotted_i_word}, CAF\xc9_4x4"))).first()[0]
    )
    assert actual == [dotted_i_word.lower(), "caf\xe9", "4x4"]


def test_scores_follow_bm25(spark, index):
    expected = {
        "red": RED,
        "Widget, RED widget": RED | RED_WIDGET_SCORES,
        "?!": {},
        "absent": {},
    }
    for text, scores in scores_by_text(
        search.score_hits(index, make_text_requests_df(spark, expected)), expected
    ).items():
        assert scores == pytest.approx(expected[text], abs=2e-6), text


def test_query_strings(spark, index):
    expected = {
        "red widget": RED | RED_WIDGET_SCORES,
        "red AND widget": RED_WIDGET_SCORES,
        "+red -widget": {"d2": RED["d2"]},
        "red NOT (bolt OR trim)": {"d1": RED["d1"]},
        "((widget^2)^1.5)": {uri: 3 * score for uri, score in WIDGET_SCORES.items()},
        '"red widget"': {"d1": RED_WIDGET_SCORES["d1"]},
        '"widget red"': {},
        '"widget red"~1': {"d3": RED_WIDGET_SCORES["d3"]},
        '"widget red"~2': RED_WIDGET_SCORES,
        "g*": {"d4": 1},
        "/b.+/^4": {"d2": 4, "d3": 4},
        "[bolt TO gear}": {"d2": 1},
        "{widget TO *]": {"d3": 1},
        "widgets~1": {"d1": 1, "d3": 1},
        "wixxxt~3": {"d1": 1, "d3": 1},
        "x~99999999999": dict.fromkeys(NAMES, 1),
        '"red red bolt"~2': {"d2": RED["d2"] + BOLT_SCORE},
        '"red bolt bolt"~9': {},
        r"w\*d*": {},
        "(" * 200 + "red" + " -bolt)" * 200: {"d1": RED["d1"], "d3": RED["d3"]},
        "uri:d4 context:nul?^2": {"d1": 2, "d2": 2, "d3": 2, "d4": 3},
        "wigdet~1": {},
        r"p_a\:na\^me:red": RED,
        r"p_a\:na\^me:(widget AND r?d)": {
            uri: score + 1 for uri, score in WIDGET_SCORES.items()
        },
        "other:red": {},
        "-red": {},
        "red AND (": {},
    }
    result = search_query_string(
        index, corpus(spark), make_text_requests_df(spark, expected)
    )
    for text, scores in scores_by_text(result.hits, expected).items():
        assert scores == pytest.approx(expected[text], abs=5e-6), text
    assert rows(result.malformed, "request_id") == [(len(expected) - 1,)]


@pytest.mark.parametrize(
    "text",
    [
        *[
            '"open',
            "(a",
            "a)",
            "()",
            "AND a",
            "a OR",
            "a AND OR b",
            "[a TO",
            "f:",
            "",
            "a^",
            "a\\",
            "/(/",
            "/a)(b/",
        ],
        *[
            "(a)(b)",
            "+ a",
            "+-a",
            "NOT",
            "NOT NOT a",
            '"a"~',
            "(a)~1",
            "a:b:c",
            "[ a TO b]",
            "a^1.",
        ],
    ],
)
def test_malformed_query_strings(text):
    with pytest.raises(QuerySyntaxError):
        parse_query(text)


def make_search_requests_df(spark, *requests: tuple):
    return table(
        spark,
        [(request_id, *request) for request_id, request in enumerate(requests)],
        TABLE_SCHEMAS["search_requests"],
    )


def test_boolean_clauses(spark, index):
    queries = [
        [
            ("must", None, "red", 2.0),
            ("should", None, "Widget", None),
            ("must_not", "a:na.me", "trim", None),
        ],
        [("must", None, "red", None), ("must", None, "gear", None)],
        [("must_not", None, "red", None)],
    ]
    hits_df = search.search_boolean(
        index,
        make_search_requests_df(
            spark,
            *(("boolean", None, None, None, None, clauses) for clauses in queries),
        ),
    )
    expected_scores = 2 * RED["d1"] + WIDGET_SCORES["d1"], 2 * RED["d2"]
    assert rows(hits_df, "request_id", "uri") == [(0, "d1"), (0, "d2")]
    assert [score for _, score in rows(hits_df, "uri", "score")] == pytest.approx(
        expected_scores, abs=5e-6
    )


def test_pattern_search(spark, index):
    requests = [
        ("prefix", "WI"),
        ("wildcard", "*E?"),
        ("regex", "b(olt|lue)"),
        ("range", "Gear TO green"),
    ]
    requests += [
        ("regex", "(open"),
        ("regex", "RED"),
        ("wildcard", "r.d"),
        ("range", "a to b to c"),
        ("terms", "red"),
    ]
    assert rows(
        term_patterns.search_pattern(
            index, make_search_requests_df(spark, *requests)
        ).drop("context")
    ) == [
        *[(0, "d1", 1, 1), (0, "d3", 2, 2)],
        *[(1, "d1", 2, 2), (1, "d2", 1, 2), (1, "d3", 2, 2), (1, "d4", 1, 1)],
        *[(2, "d2", 1, 1), (2, "d3", 1, 1)],
        (3, "d4", 2, 2),
    ]


def test_pattern_search_does_not_hang_or_overflow_on_long_token(spark):
    index = DocumentScan(corpus(spark, {"d": "ab" * 50_000}))
    requests_df = make_search_requests_df(
        spark,
        ("regex", "(a|b)+"),
        ("regex", "((a|b)*)*c"),
        ("wildcard", "*a" * 20 + "*c"),
        ("wildcard", "*b"),
    )
    assert rows(term_patterns.search_pattern(index, requests_df), "request_id") == [
        (0,),
        (3,),
    ]


def test_query_string_search_tokenises_documents_once(spark, monkeypatch):
    documents_df = corpus(spark)
    scanned_dfs = []
    original_fields = postings._fields
    monkeypatch.setattr(
        postings,
        "_fields",
        lambda df, requested_fields: scanned_dfs.append(df)
        or original_fields(df, requested_fields),
    )
    result = search_query_string(
        DocumentScan(documents_df),
        documents_df,
        make_text_requests_df(spark, ['red "red bolt" w* gaer~']),
    )
    assert (
        result.hits.count() == 4 and sum(df is documents_df for df in scanned_dfs) == 1
    )


def test_fuzzy_search_returns_closest_token(spark, index):
    hits_df = term_patterns.search_fuzzy(
        index,
        make_search_requests_df(
            spark, ("fuzzy", "Bold"), ("fuzzy", "greer"), ("fuzzy", "two words")
        ),
    )
    assert rows(hits_df.drop("context")) == [
        (0, "d2", "bolt", 1),
        (1, "d4", "green", 1),
    ]


def test_top_hits_and_hit_counts(spark, index):
    requests_df = make_search_requests_df(
        spark,
        ("terms", "red", None, None, 2),
        ("terms", "red", None, "d3", 0),
        ("terms", "absent"),
    )
    ranked_df = search.get_top_hits(index, requests_df)
    assert rows(ranked_df, "request_id", "rank", "uri") == [
        (0, 1, "d2"),
        (0, 2, "d1"),
        (1, 1, "d3"),
    ]
    assert rows(search.count_hits(index, requests_df)) == [
        (0, 3, 3),
        (1, 1, 1),
        (2, 0, 0),
    ]


def test_match_names_returns_best_document_containing_all_tokens(spark, index):
    lookups_df = table(
        spark,
        [(1, "WIDGET, red"), (2, "trim widget"), (3, "red gear")],
        "lookup_id bigint, name_text string",
    )
    matched_df = names.match_names(index, lookups_df, "a:na.me").where(
        "uri IS NOT NULL"
    )
    assert rows(matched_df, "lookup_id", "uri") == [(1, "d1"), (2, "d3")]


def test_highlighting_inserts_tags_and_preserves_text(spark):
    non_bmp_char = "\N{MATHEMATICAL BOLD SMALL A}"
    documents_df = corpus(
        spark,
        {
            "a": f"Red,red\nRED <reddish> {non_bmp_char}red red{non_bmp_char} $1 \U0001f600red"
        },
    )
    highlighted_df = search.highlight_hits(
        DocumentScan(documents_df),
        documents_df,
        make_text_requests_df(spark, ["red"]),
        tags=("$[", "\\]"),
    )
    assert rows(highlighted_df, "highlighted") == [
        (
            f"$[Red\\],$[red\\]\n$[RED\\] <reddish> {non_bmp_char}red red{non_bmp_char} $1 \U0001f600$[red\\]",
        )
    ]


def test_incremental_postings_update_matches_full_rebuild(spark, tmp_path):
    updated = PostingsTable(spark, f"{tmp_path}/updated")
    rebuilt = PostingsTable(spark, f"{tmp_path}/rebuilt")
    upserts = {"d1": "widget red", "d5": "new red thing"}
    updated.rebuild(corpus(spark))
    updated.update(corpus(spark, upserts), corpus(spark, upserts | {"d4": "deleted"}))
    rebuilt.rebuild(
        corpus(
            spark, {uri: name for uri, name in (NAMES | upserts).items() if uri != "d4"}
        )
    )
    assert rows(updated.rows()) == rows(rebuilt.rows())
    assert (
        rows(updated.totals())
        == rows(rebuilt.totals())
        == [(None, 4, 13), ("a:na.me", 4, 13)]
    )
    assert rows(
        updated.rows().where("uri = 'd2' AND token = 'red' AND property IS NULL"),
        "positions",
    ) == [([(0, 0), (0, 1)],)]


def test_compacting_newer_postings_layers_preserves_totals(spark, tmp_path):
    postings_table = PostingsTable(spark, str(tmp_path), max_layers=2)
    postings_table.rebuild(
        corpus(
            spark,
            {"large": " ".join(str(7**n) for n in range(300)), "d1": "red widget"},
        )
    )
    base_layer = postings_table.snapshot().layers[0]
    for upserts in ({"d1": "one", "d2": "two words"}, {"d2": "now three words"}):
        postings_table.update(corpus(spark, upserts), corpus(spark, upserts))
    assert postings_table.snapshot().layers[:-1] == [base_layer]
    assert rows(postings_table.totals()) == [(None, 3, 304), ("a:na.me", 3, 304)]
    assert postings_table.rows().count() == 2 * 304
