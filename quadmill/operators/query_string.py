"""Free-form query strings such as ``+timber -stone (roof* OR "steel beam"~2)^3 context:null [a TO c} /st.ne/``.

The *atoms* (leaf clauses: words, phrases and patterns) of all requests are matched in one batch, against postings that
are read or built once. A single aggregation then collects each document's matched atoms into one row, where nested
groups of any depth are evaluated.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from quadmill.functions.fields import DEFAULT_CONTEXT, count_entries
from quadmill.functions.text import HIGHLIGHT_TAGS, distinct_tokens, highlight, tokens
from quadmill.operators.documents import VERSIONED_KEY, select_documents
from quadmill.operators.phrase_fitting import fitting_values
from quadmill.operators.postings import Postings, TextIndex
from quadmill.operators.query_syntax import clause_rows
from quadmill.operators.search import HIT_KEY, score_desc
from quadmill.operators.term_patterns import select_tokens
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import null_safe_join, salted_join, union_all
from quadmill.plans.python_tasks import map_rows
from quadmill.plans.ranking import rank_within_group
from quadmill.plans.staging import stage, stage_measured
from quadmill.schemas import DOCUMENT_KEY, TERM_KEY, VALUE_COLUMNS

_PARSED_SCHEMA = """request_id bigint,
    clauses array<struct<occur: string, source: string, property: string, excluded: boolean, kind: string,
        text: string, high: string, leeway: int, boost: double, members: array<int>>>,
    reason string"""
_MATCH_KEY = ["selector", *DOCUMENT_KEY]

# Folds over the clauses in order, appending each one's boosted score, or null if it does not match.
_QUERY_SCORE_EXPR = """element_at(aggregate(clauses, CAST(array() AS array<double>), (scores, clause) -> array_append(
    scores,
    clause.boost * CASE
        WHEN clause.kind != 'group' THEN try_element_at(matched, size(scores))
        WHEN forall(clause.members, m -> clauses[m].occur != IF(scores[m] IS NULL, 'must', 'must_not'))
        THEN aggregate(clause.members, double(NULL), (total, m) -> coalesce(total + scores[m], total, scores[m]))
    END)), -1)"""


class SearchResult(NamedTuple):
    hits: DataFrame
    malformed: DataFrame


class _ParsedQueries(NamedTuple):
    """``queries`` holds the clauses of each request. ``atoms`` holds the leaf clauses, identified by ``selector``."""

    queries: DataFrame
    atoms: DataFrame
    has_exact_fields: bool

    @classmethod
    def of(cls, requests: DataFrame) -> _ParsedQueries:
        queries = stage(
            map_rows(
                requests.select("request_id", "property", "query_text"),
                clause_rows,
                _PARSED_SCHEMA,
            )
        )
        atoms, metrics = stage_measured(
            queries.select("request_id", posexplode("clauses").alias("node", "clause"))
            .where("clause.kind != 'group'")
            .select(
                monotonically_increasing_id().alias("selector"),
                "request_id",
                "node",
                "clause.*",
            ),
            exact=count_if(col("source") == "exact"),
        )
        return cls(queries, atoms, bool(metrics["exact"]))

    def answered_by(self, hits: DataFrame) -> SearchResult:
        return SearchResult(
            hits,
            self.queries.where("reason IS NOT NULL").select("request_id", "reason"),
        )


def search_query_string(
    index: TextIndex, documents: DataFrame, requests: DataFrame
) -> SearchResult:
    """Return the scored hits for each request's ``query_text``, and the malformed requests with a ``reason``.

    A request's ``property`` is its default field, and an optional ``subject`` restricts its hits to that URI.
    """
    parsed = _ParsedQueries.of(requests)
    return parsed.answered_by(_score_queries(index, documents, requests, parsed))


def search_documents(
    index: TextIndex,
    documents: DataFrame,
    requests: DataFrame,
    tags: tuple[str, str] = HIGHLIGHT_TAGS,
) -> SearchResult:
    """Return the hits of `search_query_string` with ``rank`` and ``doc_version``, up to ``max_docs`` per request.

    If a request sets ``highlight``, a hit has one row per distinct entry containing a token matched by one of the
    query's atoms, with the full entry text in ``highlighted``. Excluded atoms and atoms on exact fields are not
    highlighted, and a default field restricts highlighting to its own atoms and entries. Any other hit has a single
    row without an entry.
    """
    parsed = _ParsedQueries.of(requests)
    options = requests.selectExpr(
        "request_id", "max_docs", "highlight", "property AS searched"
    )
    scored_hits = salted_join(
        _score_queries(index, documents, requests, parsed), options, ["request_id"]
    )
    ranked_hits = stage(
        rank_within_group(
            scored_hits, "request_id", score_desc(), DOCUMENT_KEY, cap="max_docs"
        )
    )
    hit_documents = select_documents(documents, ranked_hits)
    highlight_atoms = salted_join(parsed.atoms, options, ["request_id"]).where(
        "highlight AND NOT excluded AND source != 'exact' AND (searched IS NULL OR searched = property)"
    )
    highlights = _highlight(
        ranked_hits.where("highlight"), hit_documents, highlight_atoms, tags
    )
    hits = null_safe_join(
        salted_join(ranked_hits, hit_documents.select(*VERSIONED_KEY), DOCUMENT_KEY),
        highlights,
        ["request_id", "rank"],
        "left",
    )
    return parsed.answered_by(
        hits.select(
            "request_id", "rank", *VERSIONED_KEY, "score", *VALUE_COLUMNS, "highlighted"
        )
    )


def _score_queries(
    index: TextIndex, documents: DataFrame, requests: DataFrame, parsed: _ParsedQueries
) -> DataFrame:
    atoms = parsed.atoms
    searches = [partial(_match_analysed, index, atoms.where("source = 'analysed'"))]
    if parsed.has_exact_fields:
        searches.append(
            partial(_match_exact, documents, atoms.where("source = 'exact'"))
        )
    atom_requests = salted_join(
        atoms, requests.select("request_id", "subject"), ["request_id"]
    )
    atom_requests = stage(
        atom_requests.select("selector", "request_id", "node", "subject")
    )
    candidates = (
        salted_join(
            union_all(run_concurrently(atoms.sparkSession, searches)),
            atom_requests,
            ["selector"],
        )
        .where("subject IS NULL OR subject = uri")
        .groupBy(*HIT_KEY)
        .agg(map_from_entries(collect_list(struct("node", "score"))).alias("matched"))
    )
    return (
        salted_join(candidates, parsed.queries, ["request_id"])
        .selectExpr(*HIT_KEY, f"explode(array({_QUERY_SCORE_EXPR})) AS score")
        .where("score IS NOT NULL")
    )


def _atoms_to_selectors(atoms: DataFrame) -> DataFrame:
    """Expand word and phrase atoms into one selector per distinct token. Other atoms pass through unchanged."""
    is_text = col("kind").isin("words", "phrase")
    token_selectors = (
        atoms.where(is_text)
        .withColumn("text", explode(distinct_tokens("text")))
        .withColumn("kind", lit("token"))
    )
    return atoms.where(~is_text).unionByName(token_selectors)


def _match_analysed(index: TextIndex, atoms: DataFrame) -> DataFrame:
    """Score each atom's matching documents: the sum of BM25 weights for words and phrases, and 1 otherwise."""
    postings = index.postings(atoms)
    terms = select_tokens(postings.vocabulary(), _atoms_to_selectors(atoms))
    terms = stage(salted_join(terms, atoms.select("selector", "kind"), ["selector"]))
    phrase_matches = _match_phrases(
        postings, atoms.where("kind = 'phrase'")
    ).withColumn("fits", lit(True))
    return (
        union_all(
            [salted_join(postings.weights(terms), terms, TERM_KEY), phrase_matches]
        )
        .groupBy(*_MATCH_KEY)
        .agg(
            expr(
                "coalesce(sum(weight) FILTER (WHERE kind IN ('words', 'phrase')), 1)"
            ).alias("score"),
            expr("count(fits) > 0 OR count_if(kind = 'phrase') = 0").alias("accepted"),
        )
        .where("accepted")
    )


def _match_phrases(postings: Postings, phrases: DataFrame) -> DataFrame:
    """Return one row per value that matches a phrase. Only values containing all of its tokens are sent to Python."""
    phrases = phrases.select(
        "selector", "property", tokens("text").alias("phrase"), "leeway"
    )
    terms = phrases.select(
        "selector", "property", explode(array_distinct("phrase")).alias("token")
    )
    occurrences_by_value = (
        salted_join(postings.occurrences(terms), terms, TERM_KEY)
        .groupBy(*_MATCH_KEY, "value_no")
        .agg(collect_list(struct("token", "position")).alias("found"))
    )
    candidates = salted_join(occurrences_by_value, phrases, ["selector"]).where(
        "size(array_except(phrase, found.token)) = 0"
    )
    rows = candidates.select(
        *_MATCH_KEY, "phrase", "leeway", "found.token", "found.position"
    )
    return map_rows(rows, fitting_values, "selector bigint, uri string, context string")


def _match_exact(documents: DataFrame, atoms: DataFrame) -> DataFrame:
    """Match atoms on exact fields. The document keys serve as the postings, so only two columns are read."""
    unpivot_expr = f"stack(2, 'uri', uri, 'context', coalesce(context, '{DEFAULT_CONTEXT}')) AS (property, token)"
    key_postings = documents.selectExpr(*DOCUMENT_KEY, unpivot_expr)
    terms = stage(
        select_tokens(stage(key_postings.select(*TERM_KEY).distinct()), atoms)
    )
    return salted_join(key_postings, terms, TERM_KEY).select(
        *_MATCH_KEY, lit(1.0).alias("score")
    )


def _highlight(
    hits: DataFrame, documents: DataFrame, atoms: DataFrame, tags: tuple[str, str]
) -> DataFrame:
    """Return the highlighted entries of the hits. Each request acts as a field, so its atoms match only its own hits."""
    request_field = col("request_id").cast("string").alias("property")
    entry_key = ["request_id", "rank", "entry_no"]
    entries = documents.select(
        *DOCUMENT_KEY,
        posexplode(count_entries(col("props"))).alias("entry_no", "entry"),
    )
    entries = stage(
        salted_join(entries, hits, DOCUMENT_KEY)
        .where("searched IS NULL OR searched = entry.property")
        .select(
            *entry_key,
            "entry.property",
            "entry.literal",
            distinct_tokens("entry.literal").alias("tokens"),
        )
    )
    entry_tokens = entries.select(
        *entry_key, request_field, explode("tokens").alias("token")
    )
    matched_terms = select_tokens(
        stage(entry_tokens.select(*TERM_KEY).distinct()),
        _atoms_to_selectors(atoms).withColumn("property", request_field),
    )
    tokens_to_highlight = (
        salted_join(entry_tokens, matched_terms, TERM_KEY, "semi")
        .groupBy(*entry_key)
        .agg(collect_list("token").alias("marked"))
    )
    highlighted = highlight("literal", col("marked"), tags).alias("highlighted")
    return entries.join(tokens_to_highlight, entry_key).select(
        "request_id", "rank", *VALUE_COLUMNS, highlighted
    )
