"""Quality filtering by the likelihood ratio of two hashed n-gram models, using only native Spark expressions.

One multinomial over hashed unigrams and bigrams models trusted text, another the raw corpus (Xie et al., 2023). A
document's score is its mean log-likelihood ratio per n-gram, which normalises for length. Documents are then filtered
deterministically by a fixed threshold, with no random sampling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from quadmill.llm.columns import (
    WORD_PATTERN,
    sample_labelled_documents,
    evaluate_once,
    matches,
    with_struct_fields,
)

# Matches alphanumeric runs and runs of other non-whitespace. Case is preserved because all caps is a quality signal.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Weights are quantised to integer multiples of this value (in nats), so sums do not depend on summation order.
WEIGHT_UNIT = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of trusted to raw probability, in units of `WEIGHT_UNIT`."""

    weights: tuple[int, ...]

    def log_ratio(self, text: Column) -> Column:
        """Return the mean weight of a text's n-grams in nats, or zero if it has none."""
        weights = split(lit(",".join(map(str, self.weights))), ",").cast(
            "array<bigint>"
        )

        def mean_weight(tokens: Column) -> Column:
            def token_weight(token: Column, index: Column) -> Column:
                unigram, bigram = ngram_buckets(tokens, token, index, len(self.weights))
                return weights[unigram] + coalesce(weights[bigram], lit(0))

            total = aggregate(
                transform(tokens, token_weight),
                lit(0).cast("bigint"),
                lambda acc, x: acc + x,
            )
            return total * WEIGHT_UNIT / greatest(2.0 * size(tokens) - 1, lit(1))

        return evaluate_once(matches(text, TOKEN_PATTERN), mean_weight)

    def judge(
        self,
        docs: DataFrame,
        threshold: float = -0.15,
        min_words: int = 50,
        max_repeat_percent: int = 50,
    ) -> DataFrame:
        """Add the `with_text_stats` columns plus ``base_failed``, ``kept`` and ``log_ratio``.

        ``base_failed`` flags documents that are too short or too repetitive. The rest are kept if their ``log_ratio``
        is at least the threshold. A threshold of zero means "at least as likely under the trusted model as under the
        raw one"; the default is lower to allow for noise in the scores of short texts.

        Requires no shuffle and preserves all rows, including duplicates. Null or empty texts have no words and fail.
        Existing columns with the same name as an output column are overwritten.
        """
        stats_df = with_text_stats(docs)
        n_words = col("n_words")
        base_failed = (n_words < min_words) | (
            100 * col("n_repeat_words") > max_repeat_percent * n_words
        )

        def build_result(score: Column) -> Column:
            is_kept = ~base_failed & (score >= threshold)
            return struct(
                base_failed.alias("base_failed"),
                is_kept.alias("kept"),
                score.alias("log_ratio"),
            )

        return with_struct_fields(
            stats_df, evaluate_once(self.log_ratio(col("text")), build_result)
        )


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 10_000,
    max_trusted: int = 30_000,
    raw_share: float = 0.01,
) -> QualityModel:
    """Fit a model from the n-gram counts of all ``docs`` and of up to ``max_trusted`` with a ``doc_id`` in ``trusted``.

    The trusted multinomial is smoothed towards the raw one with a pseudo-count per bucket, then interpolated with it
    using weight ``raw_share``. Weights are therefore bounded below by ``log(raw_share)``, and are all zero if there is
    no trusted text. Counts are pre-aggregated per task, and the model holds one value per bucket at any corpus size.
    """
    target_df = sample_labelled_documents(
        docs, trusted.select("doc_id", lit(1).alias("label")), max_trusted
    )
    counts = (
        explode_ngrams(
            docs.select("text", lit(0).alias("label")).unionByName(target_df), buckets
        )
        .groupBy("bucket")
        .agg(F.sum(1 - col("label")).alias("raw"), F.sum("label").alias("target"))
        .collect()
    )
    raw_total = sum(row.raw for row in counts)
    target_total = sum(row.target for row in counts)
    weights = [0] * buckets
    for row in counts:
        raw_prob = row.raw / raw_total
        smoothed_prob = (row.target + buckets * raw_prob) / (target_total + buckets)
        weights[row.bucket] = round(
            math.log((1 - raw_share) * smoothed_prob / raw_prob + raw_share)
            / WEIGHT_UNIT
        )
    return QualityModel(tuple(weights))


def ngram_buckets(
    tokens: Column, token: Column, index: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the hash buckets of the unigram and bigram ending at ``index``. The first token's bigram is null."""
    hashes = F.hash(token), when(index > 0, F.hash(tokens[index - 1], token))
    return tuple(pmod(value, lit(buckets)) for value in hashes)


def explode_ngrams(df: DataFrame, buckets: int) -> DataFrame:
    """Explode ``text`` into one ``bucket`` row per n-gram. Avoids higher-order functions so that codegen applies."""
    # Use an outer explode: for an inner one, Spark infers an array size filter that tokenises every text again.
    tokens_df = df.withColumn("tokens", matches(col("text"), TOKEN_PATTERN))
    exploded_df = tokens_df.select(
        "*", posexplode_outer("tokens").alias("place", "token")
    ).where("token IS NOT NULL")
    bucket_ids = array(
        *ngram_buckets(col("tokens"), col("token"), col("place"), buckets)
    )
    return exploded_df.select(
        *df.drop("text").columns, explode(bucket_ids).alias("bucket")
    ).where("bucket IS NOT NULL")


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add ``n_words`` and four other text statistics. Words are delimited by ASCII whitespace; a null text has none.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters matching `SYMBOL_PATTERN`.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by
    a trigram that occurs more than once.
    """
    text = coalesce("text", lit(""))
    words = col("words")
    sorted_trigrams = col("ordered")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    trigram_starts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    trigrams = transform(
        trigram_starts, lambda word, i: xxhash64(word, words[i + 1], words[i + 2])
    )
    stats = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": octet_length(text)
        - octet_length(regexp_replace(text, f"{SYMBOL_PATTERN}+", "")),
        "n_dup_lines": evaluate_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _words_in_repeated_trigrams(col("runs"), col("unique")),
    }
    repeated_trigrams = F.filter(
        sorted_trigrams, lambda trigram, i: trigram == get(sorted_trigrams, i + 1)
    )
    # Compute the sort and the set difference as separate columns so they use codegen on primitive values.
    stats_df = (
        docs.select(
            struct("*").alias("document"),
            "text",
            matches(text, WORD_PATTERN).alias("words"),
        )
        .withColumn("runs", trigrams)
        .withColumn("ordered", sort_array("runs"))
        .withColumn("unique", array_except("runs", repeated_trigrams))
        .select(
            "document",
            inline(
                array(
                    struct(*(n.cast("bigint").alias(name) for name, n in stats.items()))
                )
            ),
        )
    )
    return stats_df.select(
        *(col("document")[name].alias(name) for name in docs.drop(*stats).columns),
        *stats,
    )


def _words_in_repeated_trigrams(trigrams: Column, unique: Column) -> Column:
    """Count the words covered by a trigram that is not in ``unique``. Both arrays must be in text order."""

    def make_state(
        n_unique: Column | int, overlap: Column | int, covered: Column | int
    ) -> Column:
        """Build the accumulator: unique trigrams seen, words of the next trigram already counted, and the total."""
        return struct(
            lit(n_unique).alias("passed"),
            lit(overlap).alias("ahead"),
            lit(covered).alias("covered"),
        )

    def update_state(acc: Column, trigram: Column) -> Column:
        if_unique = make_state(
            acc["passed"] + 1, greatest(acc["ahead"] - 1, lit(0)), acc["covered"]
        )
        if_repeated = make_state(acc["passed"], 2, acc["covered"] + 3 - acc["ahead"])
        return when(trigram == get(unique, acc["passed"]), if_unique).otherwise(
            if_repeated
        )

    return when(size(unique) == size(trigrams), 0).otherwise(
        aggregate(trigrams, make_state(0, 0, 0), update_state)["covered"]
    )
