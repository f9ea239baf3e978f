from __future__ import annotations

import numpy as np
import pytest

from quadmill.llm import queries
from quadmill.llm.batches import RaggedArray
from quadmill.llm.logistic import fit_logistic
from quadmill.llm.tables import read_corpus_table
from quadmill.llm.toxicity import fit_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, corpus, prose
from tests.support import table

# Synthetic insults.
INSULTS = ["grobnik", "snarfwit", "plonkhead"]


def text_of(number: int) -> str:
    insult = f" {INSULTS[number % 3]} " if number % 5 == 0 else " "
    return prose(number, 30) + insult + prose(-number - 1, 30)


def labels(spark, label_rows):
    return table(spark, list(label_rows), "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(number, int(number % 5 == 0)) for number in range(300)] + [
        (300, 0),
        (301, None),
        (5, 1),
        (999, 1),
    ]
    return fit_toxicity(
        corpus(spark, [*map(text_of, range(300)), None, ""], "label"),
        labels(spark, label_rows),
    )


def test_logistic_regression_converges_to_near_zero_gradient():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((500, 20)) < 0.2
    feature_values = rng.normal(0, 2, 20)
    targets = rng.random(500) < 1 / (1 + np.exp(1 - feature_mask @ feature_values))
    weights, intercept = fit_logistic(
        RaggedArray.of_sizes(np.nonzero(feature_mask)[1], feature_mask.sum(axis=1)),
        feature_values,
        targets,
        2.0,
    )
    errors = (
        1 / (1 + np.exp(-intercept - feature_mask @ (feature_values * weights)))
        - targets
    )
    assert (
        np.abs(
            [errors.sum(), *(errors @ (feature_mask * feature_values) + 2.0 * weights)]
        ).max()
        < 0.1
    )


def test_classifies_unseen_documents_without_truncating_long_text(spark, model):
    long_text = prose(1, 50_000)
    texts = [
        *((n, text_of(n)) for n in range(1000, 1100)),
        (1, long_text),
        (5, long_text + "\nGROBNIK"),
    ]
    scored_by_id = collect_by_id(model.classify(corpus(spark, texts)))
    assert {doc_id for doc_id, row in scored_by_id.items() if row.predicted} == {
        doc_id for doc_id in scored_by_id if doc_id % 5 == 0
    }


def test_scoring_handles_edge_cases_duplicate_rows_and_column_name_collisions(
    spark, model
):
    scored_df = model.classify(
        corpus(spark, [*EDGE_CASE_TEXTS, (3, "one")], "score", "predicted")
    )
    assert scored_df.columns == ["doc_id", "text", "score", "predicted"]
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row.score < 0.3 and not row.predicted for row in scored_rows
    )
    assert (
        scored_rows[0].score
        == scored_rows[1].score
        == pytest.approx(1 / (1 + np.exp(-model.intercept)))
    )
    assert model.classify(corpus(spark, [])).count() == 0


def test_score_is_independent_of_other_texts_in_batch(spark, model):
    isolated_score = model.classify(corpus(spark, ["nik"])).first().score
    assert (
        collect_by_id(
            model.classify(corpus(spark, ["grob", "nik", "grobnik"]).coalesce(1))
        )[1].score
        == isolated_score
    )


@pytest.mark.parametrize(
    "marks, predicted", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, predicted):
    docs = corpus(spark, ["a b", "c d"])
    assert {
        row.predicted
        for row in fit_toxicity(docs, labels(spark, marks)).classify(docs).collect()
    } == {predicted}


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labelled_df = queries.toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_rows = labelled_df.where("held_out").collect()
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) <= 0.03
