from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from quadmill.llm.language_model import PartialMatchModel, UnigramModel
from tests.llm.support import EDGE_CASE_TEXTS, corpus, lowercase_words, prose
from tests.support import rows

TRAINING_TEXTS = [*map(prose, range(8)), "Abra  cadabra\n", "abra cadabra", None]
SCORING_TEXTS = [*TRAINING_TEXTS[:2], prose(99), "ABRA cad qq", *EDGE_CASE_TEXTS]


def steps(text: str | None, order: int):
    data = (
        b"\xff" * order
        + "".join(f"{word} " for word in lowercase_words(text)).encode()
        + b"\xff"
    )
    return ((data[end - order : end], data[end]) for end in range(order, len(data)))


def build_reference_coder(training_texts: list, order: int):
    """Build a reference PPM model that backs off one context at a time, with an explicit set of excluded bytes."""
    context_counts = defaultdict(Counter)
    for text in training_texts:
        for context, byte in steps(text, order):
            for offset in range(order + 1):
                context_counts[context[offset:]][byte] += 1

    def probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for offset in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in context_counts[context[offset:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return probability


@pytest.mark.parametrize(
    "order, max_frequent", [(0, 1000), (2, 1), (4, 1_000_000), (6, 500)]
)
def test_ppm_scores_match_reference_for_any_broadcast_size(spark, order, max_frequent):
    probability = build_reference_coder(TRAINING_TEXTS, order)
    assert sum(
        probability(b"cadabr"[6 - order :], byte) for byte in range(256)
    ) == pytest.approx(1)
    expected = [
        sum(
            count * math.log10(probability(*ngram))
            for ngram, count in Counter(steps(text, order)).items()
        )
        for text in SCORING_TEXTS
    ]
    model = PartialMatchModel.fit(corpus(spark, TRAINING_TEXTS, "key"), order)
    actual = rows(
        model.score(corpus(spark, SCORING_TEXTS, "score", "row_id"), max_frequent)
    )
    assert [score for _, score, _ in actual] == pytest.approx(expected)


@pytest.mark.parametrize("max_frequent", [1, 200, 1_000_000])
def test_unigram_scores_match_reference(either_session, max_frequent):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [*enumerate(SCORING_TEXTS), (len(SCORING_TEXTS) - 1, SCORING_TEXTS[-1])]
    actual = rows(
        UnigramModel.fit(corpus(either_session, TRAINING_TEXTS)).score(
            corpus(either_session, texts), max_frequent
        )
    )
    assert len(actual) == len(texts)
    for (doc_id, text), row in zip(texts, actual):
        token_counts = [counts[token] for token in [*lowercase_words(text), None]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        assert row == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(score),
        )


def test_empty_tables(spark):
    empty_df = corpus(spark, [])
    docs = corpus(spark, ["ab"])
    model = PartialMatchModel.fit(empty_df)
    assert rows(model.score(docs)) == [
        (0, pytest.approx(-4 * math.log10(256)), pytest.approx(8))
    ]
    assert rows(UnigramModel.fit(empty_df).score(docs)) == [(0, 2, 0, 0.0)]
    assert model.score(empty_df).count() == 0
