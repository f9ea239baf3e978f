"""Predict missing links with a low-rank model of the graph (PureSVD: Cremonesi, Koren and Turrin, 2010).

The graph is treated as a matrix of resources by features (``traits``). A feature is a predicate and its target IRI or,
with a null ``o_value``, just the presence of the predicate. Resources and features get embeddings whose dot product is
near 1 if the resource has the feature and near 0 otherwise, so a missing link with a high score is a prediction.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    countDistinct,
    expr,
    floor,
    from_json,
    isnull,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quadmill.plans.joins import SkewedTable, salted_join, union_all
from quadmill.plans.partitioning import partition_by_range
from quadmill.plans.python_tasks import map_rows
from quadmill.plans.staging import stage, stage_with_count

FEATURE_COLUMNS = ["p", "o_value"]
# Minimum number of resources per feature. Rarer features carry no information about other resources.
MIN_SUPPORT = 2
# A predicate that averages fewer links per subject than this is treated as single-valued.
SINGLE_VALUED_THRESHOLD = 1.5
# Resources are bucketed by this many random hyperplanes (LSH) and by norm in steps of this ratio, so buckets are few.
HASH_BITS = 12
NORM_BUCKET_RATIO = 1.25


class LinkModel(NamedTuple):
    """Embeddings for ``resources`` (``s``) and ``traits`` (``p``, ``o_value``), each a ``vector`` of size ``rank``."""

    resources: DataFrame
    traits: DataFrame
    rank: int


def build_feature_matrix(statements: DataFrame) -> DataFrame:
    """Build the sparse matrix of resources and the features that meet ``MIN_SUPPORT``, staged in resource order.

    This order lets per-resource sums aggregate almost entirely map-side, while a hub resource still spans many tasks.
    """
    feature_expr = "explode(array_distinct(array(IF(o_kind = 'iri', o_value, NULL), NULL))) AS o_value"
    resource_features, count = stage_with_count(
        statements.selectExpr("s", "p", feature_expr).distinct()
    )
    frequent_features = (
        resource_features.groupBy(*FEATURE_COLUMNS)
        .count()
        .where(col("count") >= MIN_SUPPORT)
        .select(*FEATURE_COLUMNS)
    )
    key = ["s", *FEATURE_COLUMNS]
    return stage(
        partition_by_range(
            salted_join(resource_features, frequent_features, FEATURE_COLUMNS, "semi"),
            key,
            count,
        ).sortWithinPartitions(*key)
    )


def train_link_model(
    statements: DataFrame, rank: int = 24, iterations: int = 2
) -> LinkModel:
    """Find the leading singular vectors by subspace iteration.

    Initial vectors are derived from hashes, and each iteration runs two joins and two aggregations.
    """
    # The sorted matrix compresses so well on disk that Spark might broadcast millions of rows without the hint.
    matrix = build_feature_matrix(statements).hint("merge")
    by_feature = SkewedTable(matrix, FEATURE_COLUMNS)
    by_resource = SkewedTable(matrix, ["s"])
    vector_sum = _build_vector("sum(vector[{k}])", rank)

    initial_vector = _build_vector("xxhash64(p, o_value, {k}) / 9.2e18", rank)
    resources = stage(matrix.select("s", initial_vector).groupBy("s").agg(vector_sum))
    for _ in range(iterations):
        features = _orthonormalize(
            by_resource.join(resources, staged=True)
            .groupBy(*FEATURE_COLUMNS)
            .agg(vector_sum),
            rank,
        )
        resources = by_feature.join(features, staged=True).groupBy("s").agg(vector_sum)
    return LinkModel(resources, features, rank)


def predict_missing_links(
    model: LinkModel, statements: DataFrame, min_score: float = 0.1
) -> DataFrame:
    """Return the missing links (``s``, ``p``, ``o_value``) whose ``score`` is at least ``min_score``.

    For a single-valued predicate, only the top-scoring link per resource is returned, and none if it already has one.
    """
    existing_links = stage(
        statements.where("o_kind = 'iri'").select("s", *FEATURE_COLUMNS).distinct()
    )
    is_single_valued = F.count("*") < SINGLE_VALUED_THRESHOLD * countDistinct("s")
    predicates = existing_links.groupBy("p").agg(is_single_valued.alias("single"))
    candidates = (
        generate_candidate_links(model, min_score)
        .where(col("score") >= min_score)
        .where("s != o_value")
    )
    all_links = stage(union_all([existing_links, candidates]))
    return (
        salted_join(all_links, predicates, ["p"])
        .groupBy("s", "p", when(~col("single"), col("o_value")))
        .agg(
            F.max(struct("score", "o_value")).alias("best"),
            bool_or(isnull("score")).alias("filled"),
        )
        .where("NOT filled")
        .select("s", "p", "best.o_value", "best.score")
    )


def _build_vector(template: str, rank: int) -> Column:
    return expr(f"array({', '.join(template.format(k=k) for k in range(rank))})").alias(
        "vector"
    )


def _orthonormalize(traits: DataFrame, rank: int) -> DataFrame:
    """Rotate and scale the vectors to orthonormal dimensions. Only the rank-by-rank Gram matrix is collected."""
    traits = stage(traits)
    gram = np.zeros((rank, rank))
    weighted = traits.select("vector", posexplode("vector").alias("row", "weight"))
    for row, products in (
        weighted.groupBy("row")
        .agg(_build_vector("sum(weight * vector[{k}])", rank))
        .collect()
    ):
        gram[row] = products
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > 1e-12 * max(eigenvalues.max(), 1.0)
    whitening = eigenvectors * np.where(
        is_significant, np.maximum(eigenvalues, 1e-300) ** -0.5, 0.0
    )
    axes = from_json(lit(json.dumps(whitening.T.tolist())), "array<array<double>>")
    return stage(
        traits.withColumn("vector", transform(axes, lambda axis: _dot("vector", axis)))
    )


def _dot(a: Column | str, b: Column | str) -> Column:
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, product: acc + product
    )


def generate_candidate_links(model: LinkModel, min_score: float) -> DataFrame:
    """Return resource-link pairs with their ``score``, as a superset of the pairs that reach ``min_score``.

    Resources whose vectors have a similar direction and norm share a hash bucket. A link is assigned only to buckets
    whose bounding box could yield that score, and is joined only to the resources in those buckets.
    """
    planes = np.random.default_rng(0).choice([-1, 1], (HASH_BITS, model.rank))
    # Centre the hyperplanes on the mean, or the component all resources share would put them on the same side.
    centroid = (
        model.resources.agg(_build_vector("coalesce(avg(vector[{k}]), 0)", model.rank))
        .first()
        .vector
    )
    hash_bit_exprs = (
        " + ".join(f"{sign} * vector[{k}]" for k, sign in enumerate(plane))
        + f" > {plane @ centroid:e}"
        for plane in planes
    )
    norm = sqrt(_dot("vector", "vector"))
    bucket = xxhash64(
        *map(expr, hash_bit_exprs), floor(log(NORM_BUCKET_RATIO, norm))
    ).alias("bucket")
    # Feature dimensions are orthonormal, so feature norms are at most 1 and a resource's norm bounds its scores.
    resources = model.resources.where(norm >= min_score).select("s", "vector", bucket)
    corners = (
        _build_vector(f"{bound}(vector[{{k}}])", model.rank).alias(bound)
        for bound in ("min", "max")
    )
    bounding_boxes = resources.groupBy("bucket").agg(*corners).toArrow()
    low, high = (
        np.array(bounding_boxes[bound].to_pylist()).reshape(-1, model.rank)
        for bound in ("min", "max")
    )

    features = model.traits.where("o_value IS NOT NULL").select(
        *FEATURE_COLUMNS, "vector"
    )
    schema = "bucket bigint, p string, o_value string, other array<double>"
    bucketed_features = stage(
        map_rows(
            features,
            partial(
                _assign_features_to_buckets,
                bounding_boxes["bucket"].to_numpy(),
                low,
                high,
                min_score,
            ),
            schema,
        )
    )
    score = " + ".join(f"vector[{k}] * other[{k}]" for k in range(model.rank))
    return (
        SkewedTable(resources, ["bucket"])
        .join(bucketed_features, staged=True)
        .selectExpr("s", *FEATURE_COLUMNS, f"{score} AS score")
    )


def _assign_features_to_buckets(
    buckets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    min_score: float,
    traits: Iterable[tuple],
) -> Iterator[tuple]:
    threshold = min_score - 1e-9
    max_norm = np.linalg.norm(np.maximum(-low, high), axis=1).max(initial=0)
    for feature in traits:
        vector = np.array(feature[-1])
        if max_norm * np.linalg.norm(vector) >= threshold:
            upper_bounds = high @ np.maximum(vector, 0) + low @ np.minimum(vector, 0)
            yield from (
                (bucket, *feature)
                for bucket in buckets[upper_bounds >= threshold].tolist()
            )
