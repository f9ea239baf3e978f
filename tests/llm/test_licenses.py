from __future__ import annotations

import random
from collections import Counter

import pytest

from quadmill.llm.license_templates import LicenseTemplate, common_templates
from quadmill.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, corpus, prose


def test_uniquely_identifies_each_template_embedded_in_text(spark):
    templates = common_templates()
    actual = scan_licenses(
        corpus(
            spark, [f"{prose(1)} {text.upper()} {prose(2)}" for _, text in templates]
        )
    ).collect()
    assert [(row.license, row.dice, len(row.findings)) for row in actual] == [
        (name, 1.0, 1) for name, _ in templates
    ]
    assert {row.findings[0].first_word for row in actual} == {120}


def test_detects_reworded_and_multiple_notices_but_ignores_fragments(spark):
    reworded = (
        common_templates()[0]
        .text.replace("Software", "Library", 2)
        .replace("AUTHORS", "MAKERS")
    )
    texts = [
        prose(1, 40_000) + "\n * " + reworded.replace("\n", "\n * "),
        "Released under the MIT licence. Pictures: licensed under CC BY-NC 4.0.",
        f"released under {prose(1, 9)} under the {prose(2, 9)} the MIT {prose(3, 9)} MIT license",
    ]
    actual = collect_by_id(scan_licenses(corpus(spark, texts)))
    assert actual[0].license == "MIT" and 0.9 < actual[0].dice < 1
    assert [finding.license for finding in actual[1].findings] == [
        "CC-BY-NC-4.0",
        "MIT",
    ]
    assert actual[2].findings == []


def test_length_pruning_matches_brute_force_search(spark):
    rng = random.Random(0)
    template = "a b c a b d e".split()
    texts = [rng.choices("abcde", [3, 3, 1, 1, 1], k=25) for _ in range(300)]

    def compute_max_dice(words: list[str]) -> float:
        template_bigrams = Counter(zip(template, template[1:]))
        bigrams = list(zip(words, words[1:]))
        spans = [
            bigrams[start:end]
            for end in range(len(bigrams) + 1)
            for start in range(end)
        ]
        return max(
            2
            * (Counter(span) & template_bigrams).total()
            / (len(span) + template_bigrams.total())
            for span in spans
        )

    actual = scan_licenses(
        corpus(spark, map(" ".join, texts)),
        [LicenseTemplate("T", " ".join(template))],
        0.7,
    ).collect()
    expected = [compute_max_dice(words) >= 0.7 for words in texts]
    assert [row.license == "T" for row in actual] == expected and 10 < sum(
        expected
    ) < 290


@pytest.mark.parametrize("templates", [None, []])
def test_no_findings_for_edge_cases_duplicates_and_conflicting_columns(
    spark, templates
):
    actual = scan_licenses(
        corpus(spark, [*EDGE_CASE_TEXTS, (3, "one")], "license", "findings"), templates
    ).collect()
    assert [(row.license, row.dice, row.findings) for row in actual] == [
        (None, None, [])
    ] * (len(EDGE_CASE_TEXTS) + 1)
    assert scan_licenses(corpus(spark, []), templates).count() == 0
