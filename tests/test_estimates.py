"""Validate sketch estimates against exact counts and model predictions against held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quadmill.operators import link_prediction, sketches, type_prediction
from quadmill.operators.indexes import TRIPLE_INDEXES
from quadmill.plans.staging import stage
from quadmill.queries import graph, profiling, store_sql
from quadmill.queries.common import read_quads
from quadmill.queries.common_sql import OBJECT_COLUMNS, STATEMENT_COLUMNS, same
from tests.support import connect_duckdb, link, literal, rows, statements


@pytest.fixture(scope="module")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def test_distinct_estimates_are_within_five_percent(spark, medium_dir):
    estimates = {
        row.p: row
        for row in profiling.approx_predicate_profile(spark, medium_dir).collect()
    }
    exact = connect_duckdb(medium_dir).sql(
        f"SELECT p, count(*), count(DISTINCT s), count(DISTINCT ({OBJECT_COLUMNS})) FROM quads GROUP BY p"
    )
    for predicate, count, subjects, objects in exact.fetchall():
        row = estimates.pop(predicate)
        assert row.statements == count
        assert (row.subjects, row.objects) == pytest.approx(
            (subjects, objects), rel=0.05, abs=2
        )
    assert not estimates


def test_pair_estimates_never_undercount_and_rarely_exceed_error_bound(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    estimates = dict(rows(profiling.approx_pair_counts(spark, data_dir)))
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT pattern_id, count(q.p), (SELECT count(*) FROM quads)
        FROM quad_patterns t LEFT JOIN quads q ON {same("t", "q", "p, " + OBJECT_COLUMNS)}
        WHERE t.p IS NOT NULL AND t.o_value IS NOT NULL GROUP BY pattern_id""")
    scaled_errors = [
        (estimates[pattern] - count) / math.ceil(total / 10_000)
        for pattern, count, total in exact.fetchall()
    ]
    assert len(scaled_errors) == len(estimates) and min(scaled_errors) >= 0
    assert np.quantile(scaled_errors, 0.99) <= 1


def test_split_points_partition_each_index_evenly(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    connection = connect_duckdb(data_dir)
    connection.register(
        "splits", profiling.approx_index_splits(spark, data_dir).toArrow()
    )
    errors = connection.sql(f"""
        SELECT abs(CASE index_name WHEN 'SPOC' THEN spoc_pos WHEN 'POSC' THEN posc_pos ELSE ospc_pos END / total
            - split_no / 16)
        FROM splits t JOIN (SELECT *, count(*) OVER () AS total FROM ({store_sql.WRITE_TRIPLE_INDEXES})) q
            ON {same("t", "q", STATEMENT_COLUMNS)}""").fetchall()
    assert len(errors) == 45 and max(errors)[0] <= 0.01


def test_split_points_ignore_duplicates_in_small_store(spark):
    data = [link("a", "p", "o")] * 50 + [link("b", "p", "o"), link("c", "p", "o")]
    splits = sketches.compute_index_splits(
        statements(spark, data), TRIPLE_INDEXES[:1], 6
    )
    assert rows(splits, "split_no", "s") == [
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, "b"),
        (5, "b"),
    ]


def test_type_prediction_outperforms_majority_class_baseline(
    spark, medium_dir, tmp_path
):
    predictions = graph.predict_types(spark, medium_dir, str(tmp_path)).collect()
    labels = [row.known_class for row in predictions if row.known_class]
    accuracy = sum(row.known_class == row.predicted_class for row in predictions) / len(
        labels
    )
    assert len(labels) >= 500
    assert accuracy >= max(map(labels.count, set(labels))) / len(labels) + 0.25
    assert all(
        row.predicted_class in graph.ORGANISATION_CLASSES and 0 <= row.confidence <= 1
        for row in predictions
    )
    reported = (
        spark.read.parquet(f"{tmp_path}/accuracy").where("known_class IS NULL").first()
    )
    assert reported.accuracy == pytest.approx(accuracy)


def test_subject_label_does_not_leak_into_its_prediction(spark):
    classes = ["Farm", "Bank"]
    data = [
        literal(f"o{n}", "name", f"{['Grain', 'Loan'][n % 2]} unique{n}")
        for n in range(30)
    ]
    data += [link(f"o{n}", "type", classes[n % 2]) for n in range(1, 28)]

    def predict(label: str) -> dict:
        quads = statements(spark, [*data, link("o0", "type", label)])
        labelled = type_prediction.label_subjects(
            quads, quads.selectExpr("s AS uri"), "type", classes
        )
        features = stage(type_prediction.extract_features(quads, labelled, "type"))
        predictions = type_prediction.predict(
            stage(type_prediction.train(features, classes)), features, classes
        )
        return {
            row.uri: (row.predicted_class, row.confidence)
            for row in predictions.collect()
        }

    with_farm_label = predict("Farm")
    with_bank_label = predict("Bank")
    assert with_farm_label["o0"] == with_bank_label["o0"]
    assert [with_farm_label[uri][0] for uri in ("o0", "o28", "o29")] == [
        "Farm",
        "Farm",
        "Bank",
    ]


def test_predicts_held_out_links_and_candidates_cover_all_high_scores(spark):
    rng = random.Random(5)
    all_links = [
        link(f"o{n}", predicate, f"{predicate}{n % 4}")
        for n in range(200)
        for predicate in "pqrs"
    ]
    held_out = {all_links[4 * n + rng.randrange(4)] for n in range(0, 200, 7)}
    train_rows = [quad for quad in all_links if quad not in held_out] + [
        link("o1", "rare", "x"),
        literal("o1", "name", ""),
    ]
    quads = statements(spark, train_rows)
    model = link_prediction.train_link_model(quads, rank=4)
    predictions = {
        row[:3]: row.score
        for row in link_prediction.predict_missing_links(model, quads, 0.2).collect()
    }
    assert set(predictions) == {(s, p, o) for s, p, _, o, *_ in held_out}

    features = [feature for feature in model.traits.collect() if feature.o_value]
    exact_scores = {
        (resource.s, feature.p, feature.o_value): np.dot(
            resource.vector, feature.vector
        )
        for resource in model.resources.collect()
        for feature in features
    }
    candidates = link_prediction.generate_candidate_links(model, 0.005).where(
        "score >= 0.005"
    )
    candidate_scores = {row[:3]: row.score for row in candidates.collect()}
    assert candidate_scores == pytest.approx(
        {key: score for key, score in exact_scores.items() if score >= 0.005}
    )


def test_candidate_link_count_scales_linearly_with_graph_size(spark):
    def count_candidates(size: int) -> int:
        quads = statements(
            spark,
            [
                link(f"o{n}", p, f"{p}{n // group_size}")
                for n in range(size)
                for p, group_size in zip("pq", (4, 40))
            ],
        )
        return link_prediction.generate_candidate_links(
            link_prediction.train_link_model(quads, rank=4), 0.1
        ).count()

    assert count_candidates(2000) <= 2.5 * count_candidates(1000)


def test_candidate_links_have_high_recall_on_register_dataset(spark, medium_dir):
    quads = read_quads(spark, medium_dir)
    model = link_prediction.train_link_model(quads)
    resources = model.resources.collect()
    features = model.traits.where("o_value IS NOT NULL").collect()
    scores = (
        np.array([row.vector for row in resources])
        @ np.array([row.vector for row in features]).T
    )
    high_score_links = {
        (resources[i].s, features[j].p, features[j].o_value)
        for i, j in zip(*np.nonzero(scores >= 0.1))
    }
    candidates = rows(
        link_prediction.generate_candidate_links(model, 0.1), "s", "p", "o_value"
    )
    assert (
        len(high_score_links & set(candidates)) >= 0.9 * len(high_score_links)
        and len(candidates) <= 0.05 * scores.size
    )


def test_held_out_type_recall_outperforms_popularity_baseline_on_register_dataset(
    spark, medium_dir
):
    quads = read_quads(spark, medium_dir)
    is_held_out = (col("p") == graph.TYPE) & (pmod(xxhash64("s"), lit(10)) == 0)
    held_out = set(rows(quads.where(is_held_out), "s", "o_value"))
    train_quads = quads.where(~is_held_out)
    predictions = link_prediction.predict_missing_links(
        link_prediction.train_link_model(train_quads), train_quads
    )
    true_positives = held_out & set(
        rows(predictions.where(col("p") == graph.TYPE), "s", "o_value")
    )
    majority_class_count = Counter(name for _, name in held_out).most_common(1)[0][1]
    assert len(true_positives) >= 1.5 * majority_class_count
