from __future__ import annotations

import math
from collections import Counter

import pytest

from quadmill.llm import queries
from quadmill.llm.quality import explode_ngrams, fit_quality, with_text_stats
from quadmill.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, corpus, prose, words


def reference_quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def junk(seed: int) -> str:
    return prose(seed).replace(" ", "$$$ ")


def test_text_stats_match_reference_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "a a a a",
        "a b",
        "x\n\nx\n \n \nx\r\nx",
        "<#> a|b",
        "A b c a b c",
        prose(1, 3000),
    ]
    stats_rows = with_text_stats(corpus(spark, texts, "words", "document")).collect()
    assert [row[4:] for row in stats_rows] == [
        reference_quality_counts(text) for text in texts
    ]


def test_score_is_mean_log_ratio_of_target_and_raw_multinomials(spark):
    docs = corpus(spark, [prose(1), prose(2), junk(3), "a, b"])
    buckets_by_id = dict(
        explode_ngrams(docs, 50)
        .groupBy("doc_id")
        .agg({"bucket": "collect_list"})
        .collect()
    )
    assert len(buckets_by_id[3]) == 3 + 2
    raw_counts = Counter(sum(buckets_by_id.values(), []))
    target_counts = Counter(buckets_by_id[0] + buckets_by_id[1])

    def compute_log_ratio(bucket: int) -> float:
        raw_prob = raw_counts[bucket] / raw_counts.total()
        return math.log(
            0.99
            * (target_counts[bucket] + 50 * raw_prob)
            / (target_counts.total() + 50)
            / raw_prob
            + 0.01
        )

    scored_by_id = collect_by_id(
        fit_quality(docs, docs.where("doc_id < 2"), buckets=50).judge(docs)
    )
    for doc_id, buckets in buckets_by_id.items():
        assert scored_by_id[doc_id].log_ratio == pytest.approx(
            sum(map(compute_log_ratio, buckets)) / len(buckets), abs=1e-4
        )


def test_rejects_low_quality_text_and_keeps_untrusted_prose_without_udfs_or_shuffles(
    spark,
):
    texts = [
        *map(prose, range(200)),
        *map(junk, range(200, 230)),
        *EDGE_CASE_TEXTS,
        (7, prose(7)),
    ]
    docs = corpus(spark, texts, "kept", "n_words", "label", "bucket")
    scored_df = fit_quality(docs, docs.where("doc_id < 100")).judge(docs)
    assert sorted(row.doc_id for row in scored_df.where("kept").collect()) == sorted(
        [*range(200), 7]
    )
    assert scored_df.count() == len(texts)
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_only_base_rules_apply_without_trusted_text(spark):
    docs = corpus(spark, [prose(1), junk(2), "short"])
    empty_df = corpus(spark, [])
    assert [row.kept for row in fit_quality(docs, empty_df).judge(docs).collect()] == [
        True,
        True,
        False,
    ]
    assert fit_quality(empty_df, empty_df).judge(empty_df).count() == 0


def test_quality_predictions_match_corpus_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored_df = queries.quality_verdicts(spark, data_dir).where("NOT base_failed")
    labelled_rows = scored_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert sum(row.kept != bool(row.quality) for row in labelled_rows) <= 0.01 * len(
        labelled_rows
    )
