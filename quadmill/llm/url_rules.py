"""Match URLs against allow and block rules using short hash prefixes.

Each URL is expanded into candidates that pair a host suffix with a path prefix. Candidates are equi-joined to the rules
on a prefix of their SHA-256 digests, so the cost does not grow with the number of rules. Comparing the full digests
then removes false positives caused by prefix collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from quadmill.llm.columns import ascii_lower
from quadmill.plans.joins import salted_join

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and its ``verdict`` for each ``url`` in ``pages``.

    ``rules`` follows `RULE_SCHEMA`. A rule matches its host and all subdomains if the URL path starts with the rule's
    path. The longest rule takes precedence; ties prefer block over allow, then the longer host. Unmatched URLs get the
    ``default`` verdict. Rules with a null host or an unknown verdict are ignored; a null rule path is treated as empty.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path follows
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Rows are deduplicated on page id, host
    and path, and other columns are ignored.
    """
    rules = rules.where(
        col("host").isNotNull() & col("verdict").isin(*VERDICTS)
    ).select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    # Only host depths and path lengths that occur in a rule can match, which limits the fan-out of very long URLs.
    host_depths, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()

    rule = concat("host", "path")
    priority = struct(
        F.length(rule).alias("length"),
        "verdict",
        F.length("host").alias("depth"),
        rule.alias("rule"),
    )
    lookup_df = rules.select(
        _hash_host_path(col("host"), col("path")).alias("listed"),
        priority.alias("choice"),
    )

    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host_suffixes = transform(
        _sorted_int_array(host_depths),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    path_prefixes = transform(
        _sorted_int_array(path_lengths), lambda length: left("path", length)
    )
    candidates_df = (
        pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))
        .withColumn("suffix", explode_outer(array_distinct(host_suffixes)))
        .withColumn("start", explode_outer(array_distinct(path_prefixes)))
        .select(
            "page_id",
            "host",
            "path",
            _hash_host_path(col("suffix"), col("start")).alias("digest"),
        )
    )
    joined_df = salted_join(
        candidates_df.withColumn("prefix", substring("digest", 1, prefix_bytes)),
        lookup_df.withColumn("prefix", substring("listed", 1, prefix_bytes)),
        ["prefix"],
        "left",
    )
    return (
        joined_df.groupBy("page_id", "host", "path")
        .agg(F.max(when(col("digest") == col("listed"), col("choice"))).alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def _hash_host_path(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of a host and path. The ``#`` delimiter is unambiguous, as no URL host contains it."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _sorted_int_array(values: list[int]) -> Column:
    return array(*map(lit, sorted(values))).cast("array<int>")
