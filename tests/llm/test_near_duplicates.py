from __future__ import annotations

import itertools
import random

import pytest

from quadmill.llm import near_duplicates, queries
from quadmill.llm.components import find_connected_components
from quadmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, corpus, lowercase_words, prose
from tests.support import rows, table


def reference_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(texts: dict) -> list[tuple]:
    words_by_id = {key: lowercase_words(text) for key, text in texts.items()}
    shingles = {
        key: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for key, words in words_by_id.items()
    }
    pairs = itertools.combinations([key for key in shingles if shingles[key]], 2)
    roots = reference_component_roots(
        shingles,
        [
            (a, b)
            for a, b in pairs
            if 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ],
    )
    return [
        (key, len(shingles[key]), roots[key], roots[key] == key)
        for key in sorted(shingles)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_texts() -> list:
    """Build edge cases for near-duplicate detection.

    Covers copies connected only through their original, many documents with shared boilerplate, a chain of
    overlapping documents, and pairs on both sides of the 75% Jaccard similarity threshold.
    """
    original = prose(1, 140)
    boilerplate = prose(2, 60)
    long_text_words = prose(3, 400).split()
    return [
        *(apply_random_edits(original, 3 + n % 4, n) for n in range(200)),
        original,
        *(f"{boilerplate} {prose(100 + n, 8 + n % 40)}" for n in range(120)),
        *(
            " ".join(long_text_words[start : start + 100])
            for start in range(0, 300, 10)
        ),
        *(
            prose(seed, length)
            for seed, length in [(4, 79), (4, 104), (5, 78), (5, 104)]
        ),
        *["Same  short\ttext", "same short text", "É", "é"] * 3,
        *EDGE_CASE_TEXTS * 2,
    ]


def test_groups_match_all_pairs_comparison(either_session):
    texts = make_edge_case_texts()
    groups_df = near_duplicate_groups(
        corpus(either_session, texts, "node", "kept", "sketch")
    )
    assert rows(groups_df) == brute_force_deduplicate(dict(enumerate(texts)))


def test_exact_pass_alone_finds_all_near_duplicates_with_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "FIRST_PARTNERS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    texts = make_edge_case_texts()
    assert rows(
        near_duplicate_groups(corpus(session, texts))
    ) == brute_force_deduplicate(dict(enumerate(texts)))


def test_corpus_groups_match_brute_force(spark, small_dir):
    texts = dict(
        queries.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    assert rows(queries.near_duplicates(spark, small_dir)) == brute_force_deduplicate(
        texts
    )


def test_drops_near_duplicates_but_keeps_repeated_rows_and_null_ids(spark):
    docs = corpus(
        spark,
        [(1, prose(1)), (1, prose(1)), (2, prose(1) + " more"), (None, prose(1))],
        "document",
    )
    assert rows(drop_near_duplicates(docs)) == rows(docs.where("NOT doc_id <=> 2"))


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("shuffled", [False, True])
def test_finds_connected_components_of_long_chains_and_large_star_graphs(
    cramped, shuffled
):
    chain = (
        random.Random(0).sample(range(-200, 200), 400)
        if shuffled
        else list(range(-200, 200))
    )
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
        (8001, 8000),
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        rows(find_connected_components(table(cramped, edges, "a bigint, b bigint")))
        == expected
    )
