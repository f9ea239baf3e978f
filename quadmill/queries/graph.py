"""Graph queries over the register: reachability, entity resolution, PageRank, and type and link prediction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quadmill.operators import distances, link_prediction, reasoning, type_prediction
from quadmill.operators.pagerank import pagerank
from quadmill.operators.statements import links
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.staging import stage, write_table
from quadmill.queries.common import (
    RESOURCE_NS,
    VOCABULARY_NS,
    resolve_output_dir,
    read_quads,
    terms,
)
from quadmill.sources.tables import read_table

TYPE = VOCABULARY_NS + "type"
ORGANISATION_CLASSES = tuple(
    terms("Trader", "Builder", "Carrier", "Maker", "Farm", "Lender", "Clinic", "School")
)


def describe_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements about each requested resource and the blank nodes reachable from it."""
    roots_df = (
        read_table(spark, data_dir, "doc_lookups")
        .where("uri IS NOT NULL")
        .selectExpr("uri AS root")
    )
    return reasoning.describe_roots(read_quads(spark, data_dir), roots_df)


def same_as_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mapping from each identifier to the canonical (smallest) identifier in its ``sameAs`` cluster."""
    clusters_df = reasoning.build_identity_clusters(
        read_quads(spark, data_dir), VOCABULARY_NS + "sameAs"
    )
    return write_table(clusters_df, f"{resolve_output_dir(spark, output)}/mapping")


def infer_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each resource's direct and inherited classes, and write the type statements missing from the store."""
    inferred_df = stage(
        reasoning.infer_types(
            read_quads(spark, data_dir), TYPE, VOCABULARY_NS + "subClassOf"
        )
    )
    write_table(
        reasoning.find_missing_type_statements(inferred_df, TYPE),
        f"{resolve_output_dir(spark, output)}/statements",
    )
    return inferred_df


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ultimate parents of each organisation that has a parent."""
    return reasoning.find_ultimate_parents(
        read_quads(spark, data_dir), VOCABULARY_NS + "parent"
    )


def hop_distances(
    spark: SparkSession, data_dir: str, start: str = RESOURCE_NS + "org/state"
) -> DataFrame:
    """Return shortest-path hop counts from ``start`` over ``parent``, ``director`` and ``knows`` edges."""
    edges_df = links(
        read_quads(spark, data_dir), terms("parent", "director", "knows"), ["iri"]
    )
    return distances.hop_distances(edges_df, start).withColumnRenamed("node", "uri")


def rank_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each linked resource to within a thousandth of its exact value."""
    return pagerank(links(read_quads(spark, data_dir))).withColumnRenamed("node", "uri")


def predict_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the class of each registered organisation, and write the model, predictions and accuracy report."""
    output_dir = resolve_output_dir(spark, output)
    quads_df = read_quads(spark, data_dir)
    registered_df = quads_df.where(col("p") == VOCABULARY_NS + "regNo").selectExpr(
        "s AS uri"
    )
    labelled_df = stage(
        type_prediction.label_subjects(
            quads_df, registered_df, TYPE, ORGANISATION_CLASSES
        )
    )
    features_df = stage(type_prediction.extract_features(quads_df, labelled_df, TYPE))
    models_df = write_table(
        type_prediction.train(features_df, ORGANISATION_CLASSES), f"{output_dir}/model"
    )
    predictions_df = write_table(
        type_prediction.predict(models_df, features_df, ORGANISATION_CLASSES),
        f"{output_dir}/predictions",
    )
    write_table(
        type_prediction.build_accuracy_report(predictions_df), f"{output_dir}/accuracy"
    )
    return predictions_df


def predict_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and write resource and predicate embeddings, and return the predicted missing links."""
    output_dir = resolve_output_dir(spark, output)
    quads_df = read_quads(spark, data_dir)
    model = link_prediction.train_link_model(quads_df)
    tables = {"resource_vectors": model.resources, "predicate_vectors": model.traits}
    saved_dfs = run_concurrently(
        spark,
        [
            partial(write_table, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ],
    )
    return link_prediction.predict_missing_links(
        link_prediction.LinkModel(*saved_dfs, model.rank), quads_df
    )
