"""Searches that first expand a query into vocabulary tokens: prefix, wildcard, regex, range and fuzzy.

Patterns are evaluated once per distinct token, never per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, levenshtein, lit, struct

from quadmill.functions.text import tokens
from quadmill.operators.postings import TextIndex
from quadmill.operators.regex_matching import tokens_by_regex
from quadmill.operators.search import HIT_KEY
from quadmill.plans.joins import salted_join, union_all
from quadmill.plans.python_tasks import register_pickle_by_value
from quadmill.plans.sizing import get_input_bytes
from quadmill.plans.staging import stage
from quadmill.schemas import TERM_KEY

MAX_EDITS = 2
# Above this edit distance, a fuzzy term is compared with all tokens in its field instead of joined on token length.
_MAX_ENUMERATED_LENGTHS = 16
# Approximate on-disk size of each vocabulary bucket used for regex matching.
_TOKEN_GROUP_BYTES = 16 << 20


def search_pattern(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Return documents with a token matching ``query_text``, with counts of distinct ``tokens`` and ``occurrences``.

    A ``prefix`` is matched literally. In a ``wildcard``, ``*`` matches any sequence of characters and ``?`` exactly
    one. A ``regex`` must match the whole token. A ``range`` has the form ``low TO high`` with inclusive bounds. Only
    regexes are case-sensitive. Empty or malformed patterns, and any other ``kind``, match nothing.
    """
    escaped_expr = r"regexp_replace(lowered, r'[\p{Punct}&&[^*?]]', r'\\$0')"
    selectors = (
        requests.where("query_text != ''")
        .selectExpr(
            "*",
            "lower(query_text) AS lowered",
            "split(lower(query_text), ' to ') AS bounds",
        )
        .where(
            "kind IN ('prefix', 'wildcard', 'regex') OR (kind = 'range' AND size(bounds) = 2)"
        )
        .selectExpr(
            "request_id AS selector",
            "property",
            "IF(kind = 'wildcard', 'regex', kind) AS kind",
            f"CASE kind WHEN 'wildcard' THEN replace(replace({escaped_expr}, '?', '.'), '*', '.*')"
            " WHEN 'regex' THEN query_text WHEN 'range' THEN bounds[0] ELSE lowered END AS text",
            "get(bounds, 1) || char(0) AS high",
        )
    )
    matches = _match_selectors(index, selectors, _select_by_range, _select_by_regex)
    return matches.groupBy(*HIT_KEY).agg(
        count("*").alias("tokens"), F.sum("tf").alias("occurrences")
    )


def search_fuzzy(
    index: TextIndex, requests: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return documents that fuzzy-match a single-word query, with the closest ``token`` and its ``edits``."""
    selectors = (
        requests.withColumn("words", tokens("query_text"))
        .where("array_size(words) = 1")
        .selectExpr(
            "request_id AS selector",
            "property",
            "'fuzzy' AS kind",
            "get(words, 0) AS text",
        )
        .withColumn("leeway", lit(max_edits))
    )
    return (
        _match_selectors(index, selectors, _select_by_edit_distance)
        .groupBy(*HIT_KEY)
        .agg(F.min(struct("edits", "token")).alias("closest"))
        .select(*HIT_KEY, "closest.token", "closest.edits")
    )


def select_tokens(vocabulary: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return the terms of a staged vocabulary that match each ``selector`` by ``property``, ``kind`` and ``text``.

    Supported kinds are an exact ``token``, a ``prefix``, a ``range`` with exclusive upper bound ``high``, a ``regex``,
    and a ``fuzzy`` term with maximum edit distance ``leeway``.
    """
    exact_selectors = selectors.where("kind = 'token'").selectExpr(
        "selector", "property", "text AS token"
    )
    pattern_matches = [
        matcher(vocabulary, selectors)
        for matcher in (_select_by_range, _select_by_regex, _select_by_edit_distance)
    ]
    return union_all(
        [salted_join(vocabulary, exact_selectors, TERM_KEY), *pattern_matches]
    ).select("selector", *TERM_KEY)


def _match_selectors(index: TextIndex, selectors: DataFrame, *matchers) -> DataFrame:
    postings = index.postings(selectors)
    vocabulary = postings.vocabulary()
    terms = stage(
        union_all(
            matcher(vocabulary, selectors) for matcher in matchers
        ).withColumnRenamed("selector", "request_id")
    )
    return salted_join(postings.frequencies(terms), terms, TERM_KEY)


def _select_by_range(vocabulary: DataFrame, selectors: DataFrame) -> DataFrame:
    """Match prefix and range selectors, joining on the first character where possible to limit comparisons."""
    first_char_expr = "IF(kind = 'prefix' OR left(text, 1) = left(high, 1), left(text, 1), '') AS initial"
    range_selectors = selectors.where("kind IN ('prefix', 'range')").selectExpr(
        "selector", "property", "kind", "text", "high", first_char_expr
    )
    keyed_tokens = vocabulary.selectExpr(
        "*", "explode(array_distinct(array(left(token, 1), ''))) AS initial"
    )
    return (
        salted_join(keyed_tokens, range_selectors, ["property", "initial"])
        .where(
            "IF(kind = 'prefix', startswith(token, text), token >= text AND coalesce(token < high, true))"
        )
        .select("selector", *TERM_KEY)
    )


def _select_by_regex(vocabulary: DataFrame, selectors: DataFrame) -> DataFrame:
    """Match regex selectors, compiling each pattern once per hash bucket of its field's tokens."""
    num_buckets = get_input_bytes(vocabulary) // _TOKEN_GROUP_BYTES + 1
    regex_selectors = selectors.where("kind = 'regex'").select(
        "selector", "property", "text"
    )
    candidate_tokens = salted_join(
        vocabulary, regex_selectors.select("property").distinct(), ["property"], "semi"
    )
    bucketed_tokens = candidate_tokens.selectExpr(
        *TERM_KEY, f"pmod(hash(token), {num_buckets}) AS share"
    )
    replicated_selectors = regex_selectors.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS share"
    )
    register_pickle_by_value()
    cogrouped = bucketed_tokens.groupBy("property", "share").cogroup(
        replicated_selectors.groupBy("property", "share")
    )
    return cogrouped.applyInArrow(
        tokens_by_regex, "selector bigint, property string, token string"
    )


def _select_by_edit_distance(vocabulary: DataFrame, selectors: DataFrame) -> DataFrame:
    """Match fuzzy selectors by Levenshtein distance (``edits``), joining on token length to limit comparisons."""
    lengths_expr = f"IF(leeway > {_MAX_ENUMERATED_LENGTHS}, array(NULL), sequence(length(text) - leeway, length(text) + leeway))"
    fuzzy_selectors = selectors.where("kind = 'fuzzy'").select(
        "selector", "property", "text", "leeway"
    )
    keyed_tokens = vocabulary.selectExpr(
        "*", "explode(array(length(token), NULL)) AS length"
    )
    return (
        salted_join(
            keyed_tokens,
            fuzzy_selectors.withColumn("length", explode(expr(lengths_expr))),
            ["property", "length"],
        )
        .withColumn("edits", levenshtein("token", "text"))
        .where("edits <= leeway")
        .select("selector", *TERM_KEY, "edits")
    )
