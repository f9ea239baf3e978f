"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from quadmill.llm import queries
from quadmill.llm.batches import RaggedArray
from quadmill.llm.block_max import BlockMaxIndex
from quadmill.llm.decontamination import decontaminate, find_leaks, split_last_sentence
from quadmill.llm.tables import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, corpus, prose
from tests.support import rows, table

BENCHMARK_ITEMS = [
    (n, prose(1000 + n, 12 + 9 * n), prose(2000 + n, 1 + n % 6)) for n in range(30)
]


def items(spark, data):
    return table(
        spark, data, "item_id bigint, question string, answer string, text string"
    )


def as_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray.of_sizes(np.nonzero(matrix)[1], np.count_nonzero(matrix, axis=1))


@pytest.mark.parametrize("block_size", [1, 3, 8, 500])
def test_block_max_wand_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(0)
    weights = rng.random((100, 60)) * (rng.random((100, 60)) < 0.2)
    query_terms = rng.random((4000, 60)) < rng.random((4000, 1)) * 0.3
    scores = query_terms @ weights.T
    hits = BlockMaxIndex.build(
        as_ragged(weights), weights[weights > 0], block_size
    ).search(as_ragged(query_terms), 3.0)
    assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= 3.0))) and hits
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= 3.0])


@pytest.mark.parametrize("shard_words", [2000, 1_000_000])
def test_detects_leaks_at_any_offset_without_false_positives(spark, shard_words):
    contaminated = [
        f"{prose(n, 17 * n)} {question.upper()}?\n{answer}. {prose(-n, n % 3 * 90)}"
        for n, question, answer in BENCHMARK_ITEMS
    ]
    shuffled = [
        " ".join(sorted(question.split())) for _, question, _ in BENCHMARK_ITEMS
    ]
    docs = corpus(
        spark,
        [*contaminated, *shuffled, *map(prose, range(50)), *EDGE_CASE_TEXTS],
        "item_id",
        "score",
    )
    leaks_df = find_leaks(
        docs,
        items(spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (50, None, "?")]),
        shard_words=shard_words,
    )
    expected = [(n, n, 1.0, 1.0) for n in range(30)]
    assert (
        rows(leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap")
        == expected
    )
    assert [score for score, in rows(leaks_df, "score")] == pytest.approx([1.0] * 30)


def test_question_and_answer_overlap_are_computed_separately(spark):
    _, question, answer = BENCHMARK_ITEMS[5]
    edited_words = question.split()
    edited_words[20] = "changed"
    docs = corpus(
        spark,
        [
            prose(1, 30_000) + " " + question,
            " ".join([*edited_words, answer]),
            answer,
            "alone at last",
        ],
    )
    leaks_df = find_leaks(
        docs, items(spark, [*BENCHMARK_ITEMS, (99, "Alone at last", None)])
    )
    expected = [
        (0, 1.0, 0.0),
        (1, 1 - 3 / (len(edited_words) - 2), 1.0),
        (3, 1.0, None),
    ]
    assert rows(leaks_df, "doc_id", "question_overlap", "answer_overlap") == expected


def test_removes_only_contaminated_documents(either_session):
    docs = corpus(
        either_session,
        [BENCHMARK_ITEMS[3][1], prose(1), None, (1, prose(1))],
        "document",
    )
    assert rows(decontaminate(docs, items(either_session, BENCHMARK_ITEMS))) == rows(
        docs.where("doc_id > 0")
    )


def test_empty_tables(spark):
    assert decontaminate(corpus(spark, ["a"]), items(spark, [])).count() == 1
    assert decontaminate(corpus(spark, []), items(spark, BENCHMARK_ITEMS)).count() == 0


def test_extracts_last_sentence_as_answer(spark):
    texts = table(
        spark,
        [(1, "A b. C?\nD e. "), (2, "Only one."), (3, None)],
        "item_id bigint, text string",
    )
    assert rows(split_last_sentence(texts)) == [
        (1, "A b. C?\n", "D e. "),
        (2, "", "Only one."),
        (3, None, None),
    ]


def test_contamination_job_flags_all_substring_matches(spark, small_dir):
    passages = [
        row.text.lower()
        for row in read_corpus_table(spark, small_dir, "benchmark").collect()
    ]
    docs = queries.read_documents(spark, small_dir).collect()
    expected = {
        row.doc_id
        for row in docs
        if any(passage in row.text.lower() for passage in passages)
    }
    flagged = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, small_dir).collect()
        if row.contaminated
    }
    assert expected and expected <= flagged and len(flagged) <= len(expected) + 1
