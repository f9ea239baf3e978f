"""Predict a resource's class from its tokens and links, using a naive Bayes model built from a table of counts.

Labelled subjects are split into cross-validation folds. Model ``k`` is trained without fold ``k`` and predicts it, so
every labelled subject gets an out-of-fold prediction. A final model, trained on all folds, predicts unlabelled subjects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    lit,
    lower,
    pmod,
    when,
    xxhash64,
)

from quadmill.functions.text import words
from quadmill.operators.statements import links
from quadmill.plans.joins import salted_join
from quadmill.plans.sizing import ensure_parallelism

NUM_FOLDS = 5
# Pseudo-count added to each feature, distributed across the classes in proportion to their priors.
SMOOTHING = 4.0
# Fixed-point scale. Weights are stored as integers so that their sums do not depend on row order.
WEIGHT_SCALE = 1_000_000
# Feature added to every subject; its weights encode the class priors.
_BIAS_FEATURE = ""


def label_subjects(
    statements: DataFrame,
    subjects: DataFrame,
    type_predicate: str,
    classes: Sequence[str],
) -> DataFrame:
    """Return each ``uri`` with its assigned ``model`` and, if it has exactly one of the classes, its ``known_class``."""
    type_edges = links(statements, [type_predicate], ["iri"]).where(
        col("target").isin(*classes)
    )
    labels = type_edges.groupBy(col("source").alias("uri")).agg(
        when(count("*") == 1, F.min("target")).alias("known_class")
    )
    model = when(col("known_class").isNull(), NUM_FOLDS).otherwise(
        pmod(xxhash64("uri"), lit(NUM_FOLDS))
    )
    return (
        subjects.select("uri")
        .distinct()
        .join(labels, "uri", "left")
        .withColumn("model", model.cast("int"))
    )


def extract_features(
    statements: DataFrame, labelled: DataFrame, type_predicate: str
) -> DataFrame:
    """Return one row per subject and distinct ``feature``: a predicate paired with a token or a linked resource."""
    is_literal = col("o_kind") == "literal"
    triples = ensure_parallelism(
        statements.where(col("p") != type_predicate).selectExpr(
            "s AS uri", "p", "o_kind", "o_value"
        )
    )
    return (
        salted_join(triples, labelled, ["uri"])
        .withColumn(
            "item",
            explode(when(is_literal, words("o_value")).otherwise(array("o_value"))),
        )
        .withColumn(
            "feature",
            concat_ws(" ", "p", when(is_literal, lower("item")).otherwise(col("item"))),
        )
        .select(*labelled.columns, "feature")
        .distinct()
        .unionByName(labelled.withColumn("feature", lit(_BIAS_FEATURE)))
    )


def train(features: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute the log-scale ``weights`` for each ``model`` and ``feature``, in the order of ``classes``."""
    class_counts = array(*(count_if(col("known_class") == name) for name in classes))
    counts = (
        features.where("known_class IS NOT NULL")
        .withColumn(
            "model",
            explode(array_remove(lit(list(range(NUM_FOLDS + 1))), col("model"))),
        )
        .groupBy("model", "feature")
        .agg(class_counts.alias("seen"), count("*").alias("n"))
    )
    priors = counts.where(col("feature") == _BIAS_FEATURE).selectExpr(
        "model",
        f"transform(seen, count -> (count + 1) / (n + {len(classes)})) AS priors",
    )
    lift = f"IF(feature = '{_BIAS_FEATURE}', prior, (count / prior + {SMOOTHING}D) / (n + {SMOOTHING}D))"
    return counts.join(broadcast(priors), "model").selectExpr(
        "model",
        "feature",
        f"zip_with(seen, priors, (count, prior) -> bigint(ln({lift}) * {WEIGHT_SCALE})) AS weights",
    )


def predict(
    models: DataFrame, features: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return each subject's ``known_class``, plus ``predicted_class`` and ``confidence`` (null if there is no model)."""
    totals = array(
        *(
            coalesce(F.sum(col("weights")[index]), lit(0))
            for index in range(len(classes))
        )
    )
    weighted = salted_join(features, models, ["model", "feature"], "left")
    scored = weighted.groupBy("uri", "known_class").agg(totals.alias("totals"))
    best_class = element_at(
        lit(list(classes)), expr("int(array_position(totals, array_max(totals)))")
    )
    confidence = expr(
        f"1 / aggregate(totals, 0D, (sum, t) -> sum + exp((t - array_max(totals)) / {WEIGHT_SCALE}))"
    )
    is_trained = lit(not models.isEmpty())
    predictions = {
        "predicted_class": when(is_trained, best_class),
        "confidence": when(is_trained, confidence),
    }
    return scored.withColumns(predictions).drop("totals")


def build_accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return the out-of-fold ``accuracy`` per known class. The row with a null class holds the overall accuracy."""
    return (
        predictions.where("known_class IS NOT NULL")
        .withColumn("right", expr("int(predicted_class = known_class)"))
        .rollup("known_class")
        .agg(count("*").alias("subjects"), avg("right").alias("accuracy"))
    )
