"""Batch full-text search for a DataFrame of requests.

A request has a ``request_id``, the ``property`` to search (null for the catch-all field) and, depending on the search
type, a ``query_text``, a ``subject`` filter, or ``clauses``. All requests share a single scan of the index.
A hit is a row with ``request_id``, ``uri`` and ``context``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    countDistinct,
    explode,
    expr,
    get,
    inline,
    posexplode,
    size,
)

from quadmill.functions.fields import count_entries
from quadmill.functions.text import HIGHLIGHT_TAGS, distinct_tokens, highlight, tokens
from quadmill.operators.postings import TextIndex
from quadmill.plans.joins import prefilter, salted_join
from quadmill.plans.ranking import rank_within_group
from quadmill.plans.sizing import ensure_parallelism
from quadmill.plans.staging import stage
from quadmill.schemas import DOCUMENT_KEY, TERM_KEY, VALUE_COLUMNS

HIT_KEY = ["request_id", *DOCUMENT_KEY]
# Round scores to this many decimals when ranking, so floating-point summation order cannot reorder hits.
SCORE_DECIMALS = 6


def score_desc() -> Column:
    return F.round("score", SCORE_DECIMALS).desc()


def explode_query_terms(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct ``token`` in its ``query_text``."""
    return requests.withColumn("token", explode(distinct_tokens("query_text"))).drop(
        "query_text"
    )


def score_hits(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Return documents containing any query token, with their BM25 ``score`` and the request's ``max_docs``.

    A ``subject`` filters the hits without affecting their scores.
    """
    terms = explode_query_terms(
        requests.select("request_id", "property", "query_text", "subject", "max_docs")
    )
    return (
        _join_postings(index.weights(terms), terms)
        .groupBy(*HIT_KEY, "max_docs")
        .agg(F.sum("weight").alias("score"))
    )


def find_hits(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Return the same hits as `score_hits` with their number of matched ``tokens``, skipping the cost of scoring."""
    terms = explode_query_terms(
        requests.select("request_id", "property", "query_text", "subject")
    )
    return (
        _join_postings(index.frequencies(terms), terms)
        .groupBy(*HIT_KEY)
        .agg(count("*").alias("tokens"))
    )


def get_top_hits(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Add a ``rank`` to the results of `score_hits`, limiting each request to ``max_docs`` if it is positive."""
    return rank_within_group(
        score_hits(index, requests),
        "request_id",
        score_desc(),
        DOCUMENT_KEY,
        cap="max_docs",
    )


def count_hits(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Count the ``hits`` and their distinct ``subjects`` for each request."""
    counts = (
        find_hits(index, requests)
        .groupBy("request_id")
        .agg(count("*").alias("hits"), countDistinct("uri").alias("subjects"))
    )
    return (
        requests.select("request_id")
        .join(counts, "request_id", "left")
        .fillna(0, ["hits", "subjects"])
    )


def search_boolean(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Return documents that match every ``must`` clause, no ``must_not`` and at least one ``must`` or ``should``.

    Each clause has its own field and boost. A clause is ignored unless it has exactly one token and a known ``occur``.
    """
    valid_clauses = F.filter(
        "clauses",
        lambda c: c["occur"].isin("must", "should", "must_not")
        & (array_size(tokens(c["term"])) == 1),
    )
    clauses = (
        requests.select("request_id", valid_clauses.alias("clauses"))
        .selectExpr(
            "request_id",
            "size(filter(clauses, c -> c.occur = 'must')) AS musts",
            "inline(clauses)",
        )
        .withColumn("token", get(tokens("term"), 0))
    )
    return (
        salted_join(index.weights(clauses), clauses, TERM_KEY)
        .groupBy(*HIT_KEY)
        .agg(
            expr("sum(coalesce(boost, 1) * weight)").alias("score"),
            expr(
                "count_if(occur = 'must') = max(musts) AND count_if(occur = 'must_not') = 0"
            ).alias("accepted"),
        )
        .where("accepted")
        .drop("accepted")
    )


def search_phrase(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Return documents containing the query tokens consecutively in one value, with the number of ``occurrences``.

    Token occurrences are grouped by the phrase start position they imply (position minus offset). A group containing
    every token is a match, so a phrase of any length needs only one join and one aggregation to match.
    """
    terms = requests.withColumn("phrase", tokens("query_text")).select(
        "request_id",
        "property",
        size("phrase").alias("length"),
        posexplode("phrase").alias("offset", "token"),
    )
    return (
        salted_join(index.occurrences(terms), terms, TERM_KEY)
        .groupBy(*HIT_KEY, "value_no", col("position") - col("offset"), "length")
        .agg(count("*").alias("voters"))
        .where("voters = length")
        .groupBy(*HIT_KEY)
        .agg(count("*").alias("occurrences"))
    )


def highlight_hits(
    index: TextIndex,
    documents: DataFrame,
    requests: DataFrame,
    tags: tuple[str, str] = HIGHLIGHT_TAGS,
) -> DataFrame:
    """Return each hit's distinct entries that contain a query token, with the full tagged text in ``highlighted``.

    A request for one property highlights only that property's entries; a catch-all request highlights all properties.
    """
    queries = requests.select(
        "request_id",
        col("property").alias("searched"),
        distinct_tokens("query_text").alias("wanted"),
    )
    hits = stage(
        salted_join(
            find_hits(index, requests).select(*HIT_KEY), queries, ["request_id"]
        )
    )
    entries = (
        ensure_parallelism(prefilter(documents, hits, DOCUMENT_KEY))
        .select(*DOCUMENT_KEY, inline(count_entries(col("props"))))
        .withColumn("present", distinct_tokens("literal"))
    )
    return (
        salted_join(entries, hits, DOCUMENT_KEY)
        .where(
            "(searched IS NULL OR searched = property) AND arrays_overlap(present, wanted)"
        )
        .select(
            *HIT_KEY,
            *VALUE_COLUMNS,
            highlight("literal", col("wanted"), tags).alias("highlighted"),
        )
    )


def _join_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return salted_join(postings, terms, TERM_KEY).where(
        "subject IS NULL OR subject = uri"
    )
