"""A linear toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

The model follows Wang and Manning (2012). Features are binary indicators of hashed n-grams, so an insult has the same
weight regardless of text length. Each feature is scaled by the log ratio of its frequencies in toxic and non-toxic
documents, so the logistic regression applies weaker regularisation to n-grams that naive Bayes finds informative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    log,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from quadmill.llm.batches import (
    RaggedArray,
    map_text_batches,
    run_start_mask,
    iter_text_batches,
    utf8_bytes,
)
from quadmill.llm.columns import (
    sample_labelled_documents,
    evaluate_once,
    with_struct_fields,
)
from quadmill.llm.logistic import fit_logistic
from quadmill.plans.sizing import ensure_parallelism
from quadmill.plans.staging import scratch_scope, stage_measured

NGRAM_LENGTHS = range(3, 8)
BUCKET_BITS = 24
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _ngram_buckets(
    texts: pa.StringArray, mask: np.ndarray | None = None
) -> RaggedArray:
    """Return the distinct n-gram hash buckets of each space-padded text, optionally filtered by a bucket ``mask``."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts), " " * max(NGRAM_LENGTHS), ""
    )
    ends = np.cumsum(np.asarray(pc.utf8_length(padded)))
    code_points = np.frombuffer(
        utf8_bytes(padded).values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    # Normalise newlines, tabs and other control characters to spaces.
    code_points = np.maximum(code_points, ord(" "))
    key_arrays = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets = hashes >> (32 - BUCKET_BITS)
            positions = (
                np.arange(len(buckets))
                if mask is None
                else np.flatnonzero(mask.take(buckets))
            )
            row_ids = np.repeat(
                np.arange(len(texts)),
                np.diff(np.searchsorted(positions, ends), prepend=0),
            )
            in_bounds = positions + length + max(NGRAM_LENGTHS) - 1 <= ends[row_ids]
            key_arrays.append((row_ids << BUCKET_BITS | buckets[positions])[in_bounds])
    keys = np.sort(np.concatenate(key_arrays))
    keys = keys[run_start_mask(keys)]
    return RaggedArray(
        keys & ((1 << BUCKET_BITS) - 1),
        np.searchsorted(keys >> BUCKET_BITS, np.arange(len(texts) + 1)),
    )


@dataclass(frozen=True)
class _FeatureIndex:
    """Maps texts to feature indices, which are positions in the model's sorted array of hash buckets."""

    buckets: np.ndarray

    @cached_property
    def _wanted(self) -> np.ndarray:
        mask = np.zeros(1 << BUCKET_BITS, bool)
        mask[self.buckets] = True
        return mask

    def of(self, texts: pa.StringArray) -> RaggedArray:
        text_buckets = _ngram_buckets(texts, self._wanted)
        return RaggedArray(
            np.searchsorted(self.buckets, text_buckets.values), text_buckets.offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram buckets, their weights (scaled by the log-count ratios) and the intercept in log odds."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def classify(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the document's toxicity probability, and ``predicted``, which is 1 at or above the threshold.

        Requires no shuffle and preserves all rows, including duplicates. Null and empty texts are scored from the
        intercept alone. Existing columns with the same name as an output column are overwritten.
        """
        feature_index = _FeatureIndex(self.buckets)
        weights = self.weights
        intercept = self.intercept

        def predict_proba(texts: pa.StringArray) -> pa.Array:
            features = feature_index.of(texts)
            margins = intercept + RaggedArray(
                weights[features.values], features.offsets
            ).reduce(np.add)
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        def build_result(score: Column) -> Column:
            return struct(
                score.alias("score"),
                (score >= threshold).cast("int").alias("predicted"),
            )

        return with_struct_fields(
            docs, evaluate_once(map_text_batches(predict_proba, "double"), build_result)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_features: int = 50_000,
    max_entries: int = 5_000_000,
    min_significance: float = 10.83,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a classifier on a sample of up to ``max_rows`` documents that have a ``label`` of 0 or 1 in ``labels``.

    Candidate features are n-grams whose G statistic against the label is at least ``min_significance`` (p = 0.001 by
    default). They are selected in descending order of significance, up to ``max_features`` features, which bounds the
    model size, or ``max_entries`` occurrences in the sample, which bounds the sparse matrix collected to the driver.
    ``l2_penalty`` is the regularisation strength relative to the summed loss.

    Training examples are deduplicated. If a class is missing or no n-gram is significant, the result is an
    intercept-only model that predicts the smoothed fraction of toxic labels.
    """
    with scratch_scope(docs.sparkSession):
        train_df = sample_labelled_documents(docs, labels, max_rows).distinct()
        train_df, counts = stage_measured(train_df, toxic=count_if(col("label") == 1))
        n_toxic = counts["toxic"]
        n_clean = counts["rows"] - counts["toxic"]
        prior_model = ToxicityModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            math.log((n_toxic + 0.1) / (n_clean + 0.9)),
        )
        if not n_toxic or not n_clean:
            return prior_model

        doc_freqs = (
            ensure_parallelism(train_df)
            .select(make_valid_utf8("text").alias("text"), "label")
            .mapInArrow(_count_documents, "bucket bigint, clean bigint, toxic bigint")
            .groupBy("bucket")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .withColumn("significance", _g_statistic(n_toxic, n_clean))
            .where(col("significance") >= min_significance)
            .orderBy(desc("significance"), "bucket")
            .limit(max_features)
            .toArrow()
        )
        cumulative_entries = np.cumsum(
            doc_freqs["clean"].to_numpy() + doc_freqs["toxic"].to_numpy()
        )
        doc_freqs = doc_freqs[
            : np.searchsorted(cumulative_entries, max_entries, side="right")
        ].sort_by("bucket")
        if not len(doc_freqs):
            return prior_model
        buckets, clean_freqs, toxic_freqs = (
            doc_freqs[name].to_numpy() for name in ("bucket", "clean", "toxic")
        )
        toxic_rate = n_toxic / (n_toxic + n_clean)
        log_ratios = np.log((toxic_freqs + toxic_rate) / n_toxic) - np.log(
            (clean_freqs + 1 - toxic_rate) / n_clean
        )

        feature_index = _FeatureIndex(buckets)
        features = map_text_batches(
            lambda texts: feature_index.of(texts).to_arrow(), "array<bigint>"
        ).cast("array<int>")
        # Sort rows deterministically so that floating-point rounding does not depend on partitioning.
        matrix = ensure_parallelism(train_df).select(
            xxhash64("text", "label").alias("order"), "label", features.alias("present")
        )
        matrix = matrix.toArrow().sort_by("order")
    is_toxic = matrix["label"].to_numpy() == 1
    weights, intercept = fit_logistic(
        RaggedArray.of_lists(matrix["present"]), log_ratios, is_toxic, l2_penalty
    )
    return ToxicityModel(buckets, weights * log_ratios, intercept)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency in the clean and toxic classes within one partition."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        is_toxic = pc.equal(batch["label"], 1)
        for label, label_mask in enumerate((pc.invert(is_toxic), is_toxic)):
            for texts in iter_text_batches(batch["text"].filter(label_mask), 1 << 18):
                buckets, doc_freqs = np.unique(
                    _ngram_buckets(texts).values, return_counts=True
                )
                counts[label, buckets] += doc_freqs
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen_buckets, *counts[:, seen_buckets].astype(np.int64)],
        ["bucket", "clean", "toxic"],
    )


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    """Return the G-test statistic of independence for the 2x2 contingency table of bucket presence and label."""
    presence_rate = (col("toxic") + col("clean")) / (n_toxic + n_clean)
    terms = [
        when(observed > 0, observed * log(observed / (class_size * rate))).otherwise(
            0.0
        )
        for name, class_size in (("toxic", n_toxic), ("clean", n_clean))
        for observed, rate in (
            (col(name), presence_rate),
            (class_size - col(name), 1 - presence_rate),
        )
    ]
    return 2 * sum(terms)
