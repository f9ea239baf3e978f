"""Resolve free-text names to documents. Unlike saved searches, the list of names may be as large as the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from quadmill.functions.terms import digest
from quadmill.functions.text import distinct_tokens
from quadmill.operators.postings import TextIndex
from quadmill.operators.search import SCORE_DECIMALS
from quadmill.plans.joins import salted_join
from quadmill.plans.staging import stage
from quadmill.schemas import DOCUMENT_KEY

# Fields with up to this many tokens also get a blocking key per token pair; longer fields only get single-token keys.
MAX_SHORT_FIELD_TOKENS = 8


def match_names(index: TextIndex, lookups: DataFrame, name_property: str) -> DataFrame:
    """Count the ``candidates`` containing every ``name_text`` token per lookup, and return the best with its ``score``.

    Lookups with the same token set are matched only once. Candidates are blocked on each name's two rarest tokens, so
    a very common token, such as one shared by a third of all names, does not skew the join.
    """
    tokenised_lookups = lookups.select(
        "lookup_id", sort_array(distinct_tokens("name_text")).alias("tokens")
    ).withColumn("name", digest(array_join("tokens", " ")))
    names = tokenised_lookups.select("name", "tokens").distinct()
    terms = names.select(
        "name", size("tokens").alias("size"), explode("tokens").alias("token")
    )
    query_terms = terms.withColumn("property", lit(name_property))
    weights = stage(
        index.weights(query_terms)
        .where(col("property") == name_property)
        .drop("property")
    )

    name_blocking_keys = (
        salted_join(
            terms, weights.groupBy("token").agg(count("*").alias("df")), ["token"]
        )
        .groupBy("name", "size")
        .agg(sort_array(collect_list(struct("df", "token")))["token"].alias("tokens"))
        .where("size(tokens) = size")
        .withColumn("rarest_two", array_join(sort_array(F.slice("tokens", 1, 2)), " "))
        .withColumn("key", expr("explode(array(rarest_two, '* ' || tokens[0]))"))
    )
    candidate_tokens = salted_join(
        _build_blocking_keys(weights), name_blocking_keys, ["key"]
    ).select("name", "size", *DOCUMENT_KEY, explode("tokens").alias("token"))
    sort_key = struct(-F.round("score", SCORE_DECIMALS), *DOCUMENT_KEY, "score")
    best_matches = (
        salted_join(candidate_tokens, weights, ["token", *DOCUMENT_KEY])
        .groupBy("name", "size", *DOCUMENT_KEY)
        .agg(count("*").alias("found"), F.sum("weight").alias("score"))
        .where("found = size")
        .groupBy("name")
        .agg(count("*").alias("candidates"), F.min(sort_key).alias("best"))
    )
    return salted_join(
        tokenised_lookups.select("lookup_id", "name"), best_matches, ["name"], "left"
    ).selectExpr(
        "lookup_id",
        "coalesce(candidates, 0) AS candidates",
        "best.uri",
        "best.context",
        "best.score",
    )


def _build_blocking_keys(postings: DataFrame) -> DataFrame:
    """Build each document's blocking keys: ``a`` and ``a b`` for a short field, ``* a`` for a long one."""
    token_pairs = "flatten(transform(tokens, (a, i) -> transform(slice(tokens, i + 2, size(tokens)), b -> a || ' ' || b)))"
    short_field_keys = (
        postings.where(col("field_len") <= MAX_SHORT_FIELD_TOKENS)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .selectExpr(*DOCUMENT_KEY, f"explode(concat(tokens, {token_pairs})) AS key")
    )
    long_field_keys = postings.where(
        col("field_len") > MAX_SHORT_FIELD_TOKENS
    ).selectExpr(*DOCUMENT_KEY, "'* ' || token AS key")
    return short_field_keys.unionByName(long_field_keys)
