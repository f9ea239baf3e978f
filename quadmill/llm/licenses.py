"""Detect licence texts and notices anywhere in a document, using the Dice coefficient over word bigrams.

A passage with ``a`` bigrams that shares ``c`` of them with a template of ``b`` bigrams scores ``2c / (a + b)``.
Reaching a threshold ``t`` requires ``b * t / (2 - t) <= c`` and ``a <= b * (2 - t) / t``. These size bounds prune
nearly all document-template pairs before any passage is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, struct

from quadmill.llm.batches import (
    RaggedArray,
    map_text_batches,
    hash_normalised_tokens,
    concat_ranges,
    shingles,
)
from quadmill.llm.columns import evaluate_once, with_struct_fields
from quadmill.llm.license_templates import LicenseTemplate, common_templates

_FINDING_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_FINDINGS_SQL_TYPE = (
    "array<struct<license: string, dice: double, first_word: bigint, n_words: bigint>>"
)
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``findings``, sorted best first, and the best finding's ``license`` and ``dice`` (null if there is none).

    A finding is a passage that meets the threshold, with fields ``license``, ``dice``, ``first_word`` and ``n_words``.
    When passages overlap, only the one that shares the most bigrams with its template, weighted by the Dice
    coefficient, is reported; ties are broken by licence name. Matching ignores case, punctuation and whitespace, and
    treats "licence" as "license".

    Requires no shuffle and preserves every row, including duplicates. Null or empty text has no findings. Existing
    columns with the same name as an output column are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    matcher = _TemplateMatcher(
        common_templates() if templates is None else templates, threshold
    )

    def build_result(findings: Column) -> Column:
        best = get(findings, 0)
        return struct(
            best["license"].alias("license"),
            best["dice"].alias("dice"),
            findings.alias("findings"),
        )

    return with_struct_fields(
        docs,
        evaluate_once(map_text_batches(matcher.scan, _FINDINGS_SQL_TYPE), build_result),
    )


def _bigrams(texts: pa.StringArray) -> RaggedArray:
    return shingles(
        hash_normalised_tokens(
            pc.replace_substring(pc.ascii_lower(texts), "licence", "license")
        ),
        2,
    )


class _TemplateMatcher:
    """Match texts against licence templates using an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self.licenses = [template.license for template in templates]
        self.threshold = threshold
        bigrams = _bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        vocabulary, bigram_ids = np.unique(bigrams.values, return_inverse=True)
        self.vocabulary = pa.array(vocabulary)
        self.templates = RaggedArray(bigram_ids, bigrams.offsets)
        postings, self.times = np.unique(
            np.array([bigram_ids, bigrams.owners()]), axis=1, return_counts=True
        )
        self.holders = RaggedArray(
            postings[1], np.searchsorted(postings[0], np.arange(len(vocabulary) + 1))
        )
        self.least_common = np.maximum(
            np.ceil(bigrams.sizes() * threshold / (2 - threshold) - _EPSILON), 1
        )
        self.longest = (
            bigrams.sizes() * (2 - threshold) / threshold + _EPSILON
        ).astype(np.int64)

    def scan(self, texts: pa.StringArray) -> pa.ListArray:
        bigrams = _bigrams(texts)
        bigram_ids = RaggedArray(
            np.asarray(pc.index_in(bigrams.values, self.vocabulary).fill_null(-1)),
            bigrams.offsets,
        )
        passages: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, template_id in self._candidates(
            bigram_ids.where(bigram_ids.values >= 0)
        ):
            passages[row] += self._passages(bigram_ids.row(row), template_id)
        return pa.array(
            [_select_non_overlapping(row_passages) for row_passages in passages],
            pa.list_(_FINDING_ARROW_TYPE),
        )

    def _candidates(self, known_ids: RaggedArray) -> Iterator[tuple[int, int]]:
        """Return the (row, template) index pairs that meet the minimum bigram overlap, ignoring bigram positions."""
        keys, counts = np.unique(
            known_ids.owners() << 32 | known_ids.values, return_counts=True
        )
        rows, bigram_ids = keys >> 32, keys & 0xFFFFFFFF
        sizes = self.holders.sizes()[bigram_ids]
        posting_indices = concat_ranges(self.holders.offsets[bigram_ids], sizes)
        pairs, pair_indices = np.unique(
            np.repeat(rows, sizes) << 32 | self.holders.values[posting_indices],
            return_inverse=True,
        )
        overlaps = np.bincount(
            pair_indices,
            np.minimum(np.repeat(counts, sizes), self.times[posting_indices]),
        )
        pairs = pairs[overlaps >= self.least_common[pairs & 0xFFFFFFFF]]
        return zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())

    def _passages(self, bigram_ids: np.ndarray, template_id: int) -> Iterator[tuple]:
        """Yield the highest-scoring passage starting at each shared bigram, if it meets the threshold."""
        template_bigrams, template_counts = np.unique(
            self.templates.row(template_id), return_counts=True
        )
        positions = np.flatnonzero(np.isin(bigram_ids, template_bigrams, kind="table"))
        shared_ids = bigram_ids[positions]
        # Clip each bigram to its template count k: an occurrence counts only if fewer than k precede it in the passage.
        sort_order = np.argsort(shared_ids, kind="stable")
        lag_ranks = (
            np.arange(len(sort_order))
            - template_counts[np.searchsorted(template_bigrams, shared_ids[sort_order])]
        )
        kth_previous = np.empty_like(sort_order)
        lag_indices = sort_order[np.maximum(lag_ranks, 0)]
        kth_previous[sort_order] = np.where(
            (lag_ranks >= 0) & (shared_ids[lag_indices] == shared_ids[sort_order]),
            lag_indices,
            -1,
        )

        ends = np.searchsorted(positions, positions + self.longest[template_id])
        for start in np.flatnonzero(
            ends - np.arange(len(positions)) >= self.least_common[template_id]
        ).tolist():
            overlaps = np.cumsum(kth_previous[start : ends[start]] < start)
            lengths = positions[start : ends[start]] - positions[start] + 1
            dice = 2 * overlaps / (lengths + template_counts.sum())
            best = dice.argmax()
            if dice[best] >= self.threshold - _EPSILON:
                weighted_overlap = overlaps[best] * dice[best] ** 2
                yield -weighted_overlap, self.licenses[template_id], int(
                    positions[start]
                ), int(lengths[best]) + 1, float(dice[best])


def _select_non_overlapping(passages: list[tuple]) -> list[tuple]:
    findings, covered = [], set()
    for _, license_id, first_word, n_words, dice in sorted(passages):
        bigram_positions = range(first_word, first_word + n_words - 1)
        if covered.isdisjoint(bigram_positions):
            covered.update(bigram_positions)
            findings.append((license_id, dice, first_word, n_words))
    return findings
