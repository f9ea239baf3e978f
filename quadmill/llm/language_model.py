"""Score documents with a prediction by partial matching (PPM) model, or with a unigram model as a baseline.

Both models split text on ASCII whitespace, lowercase A to Z and append an end-of-text marker. Null text is treated as
empty, so it consists of the marker alone. Rows are not deduplicated: every input row produces a result row, and
duplicate training rows are counted each time. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log10,
    map_from_entries,
    octet_length,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from quadmill.llm.batches import RaggedArray, concat_ranges, utf8_bytes
from quadmill.llm.key_sums import (
    MAX_FREQUENT_KEYS,
    KeyExtractor,
    count_keys,
    sum_key_values,
)
from quadmill.plans.joins import null_safe_join
from quadmill.plans.staging import stage, stage_measured

ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It marks the end of each text and pads the context before the first byte.
END = 0xFF
MAX_ORDER = 6
# Longer words are never broadcast, so the limit on the number of frequent words also bounds the broadcast size.
_FREQUENT_WORD_BYTES = 32


def _normalise_texts(texts: pa.StringArray) -> RaggedArray:
    """Return the lowercased UTF-8 bytes of each text, with exactly one space after each word."""
    encoded = utf8_bytes(pc.binary_join_element_wise(pc.ascii_lower(texts), " ", ""))
    is_whitespace = (encoded.values == 0x20) | (encoded.values - 0x09 <= 0x0D - 0x09)
    # Every text now ends in a space, so the leading whitespace of the next text is dropped too.
    drop_indices = np.flatnonzero(is_whitespace & np.roll(is_whitespace, 1))
    values = np.delete(
        np.where(is_whitespace, np.uint8(0x20), encoded.values), drop_indices
    )
    return RaggedArray(
        values, encoded.offsets - np.searchsorted(drop_indices, encoded.offsets)
    )


def _words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into words, followed by an empty string as the end-of-text marker."""
    normalised = _normalise_texts(texts)
    buffers = pa.py_buffer(normalised.offsets.astype(np.int32)), pa.py_buffer(
        normalised.values
    )
    return pc.split_pattern(pa.StringArray.from_buffers(len(texts), *buffers), " ")


def _byte_ngrams(order: int, texts: pa.StringArray) -> pa.ListArray:
    """Pack each byte and the ``order`` bytes before it into an integer, with the last byte least significant."""
    normalised = _normalise_texts(texts)
    # Insert eight END bytes at every text boundary, to terminate the previous text and keep it out of the next context.
    padded = np.insert(normalised.values, np.repeat(normalised.offsets, 8), END)
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    sizes = normalised.sizes() + 1
    indices = concat_ranges(
        normalised.offsets[:-1] + 8 * np.arange(len(texts)) + 1, sizes
    )
    return RaggedArray.of_sizes(
        windows[indices].astype(np.int64) & (ALPHABET_SIZE ** (order + 1) - 1), sizes
    ).to_arrow()


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model: the ``count`` of each word ``key``, plus the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        counts, metrics = stage_measured(
            count_keys(docs, KeyExtractor(_words, "string")), tokens=F.sum("count")
        )
        return cls(counts, metrics["tokens"] or 0, metrics["rows"])

    def score(
        self, docs: DataFrame, max_frequent: int = MAX_FREQUENT_KEYS
    ) -> DataFrame:
        """Return each document's total and in-vocabulary token counts and its log10 probability (add-0.5 smoothing)."""
        log_ratios = self.counts.withColumn("value", log10(2 * col("count") + 1))
        is_frequent = (col("count") >= self.tokens / max_frequent) & (
            octet_length("key") <= _FREQUENT_WORD_BYTES
        )
        oov_log_prob = math.log10(0.5 / (self.tokens + 0.5 * (self.distinct + 1)))
        return sum_key_values(
            docs,
            KeyExtractor(_words, "string"),
            log_ratios.where(is_frequent),
            lambda _: log_ratios,
        ).select(
            "doc_id",
            col("n_keys").alias("n_tokens"),
            col("n_valued").alias("n_known"),
            (col("total") + col("n_keys") * oov_log_prob).alias("score"),
        )


@dataclass(frozen=True)
class PartialMatchModel:
    """A pretrained PPM model with escape method D (Howard, 1993) and symbol exclusion (Cleary and Witten, 1984).

    ``trie`` has one row per ``context`` of up to ``order`` bytes seen in training. ``counts`` maps each following byte
    to its count, and ``total`` is their sum. ``excludes`` is the total count of the same bytes in the next shorter
    context, which is excluded there after an escape. ``grams`` holds the counts of the highest-order n-grams (context
    plus next byte), and ``symbols`` is the sum of those counts.
    """

    order: int
    trie: DataFrame
    grams: DataFrame
    symbols: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4) -> PartialMatchModel:
        """Count every context in the corpus, without pruning. An empty corpus gives a uniform byte distribution."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}")
        ngrams, metrics = stage_measured(
            count_keys(docs, KeyExtractor(partial(_byte_ngrams, order), "bigint")),
            symbols=F.sum("count"),
        )
        edges = stage(
            _explode_contexts(ngrams, order)
            .groupBy("depth", "context", "symbol")
            .agg(F.sum("count").alias("count"))
        )
        lower_order_edges = edges.selectExpr(
            "context AS shorter", "symbol", "count AS shorter_count"
        )
        suffix_key = when(
            col("depth") > 0, _context_key(col("context"), col("depth") - 1)
        )
        trie = (
            edges.withColumn("shorter", suffix_key)
            .join(lower_order_edges, ["shorter", "symbol"], "left")
            .groupBy("context")
            .agg(
                map_from_entries(collect_list(struct("symbol", "count"))).alias(
                    "counts"
                ),
                F.sum("count").alias("total"),
                coalesce(F.sum("shorter_count"), lit(0)).alias("excludes"),
            )
        )
        return cls(order, stage(trie), ngrams, metrics["symbols"] or 0)

    def score(
        self, docs: DataFrame, max_frequent: int = MAX_FREQUENT_KEYS
    ) -> DataFrame:
        """Return each document's log10 probability (``score``) and code length (``bits_per_byte``)."""
        frequent_log_probs = self._log_probabilities(
            self.grams.where(col("count") >= self.symbols / max_frequent)
        )
        totals = sum_key_values(
            docs,
            KeyExtractor(partial(_byte_ngrams, self.order), "bigint"),
            frequent_log_probs,
            self._log_probabilities,
        )
        bits_per_byte = -col("total") / math.log10(2) / col("n_keys")
        return totals.select(
            "doc_id", col("total").alias("score"), bits_per_byte.alias("bits_per_byte")
        )

    def _log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """For each distinct ``key``, return the log10 probability of its last byte given its context, as ``value``."""
        symbol_count = try_element_at("counts", col("symbol"))
        step = struct(
            "depth",
            symbol_count.alias("hits"),
            "total",
            size("counts").alias("kinds"),
            "excludes",
        )
        return (
            null_safe_join(
                _explode_contexts(ngrams.select("key"), self.order),
                self.trie,
                ["context"],
                "left",
            )
            .groupBy("key")
            .agg(
                sort_array(collect_list(when(col("total") > 0, step)), asc=False).alias(
                    "steps"
                )
            )
            .select("key", _apply_backoff(col("steps")).alias("value"))
        )


def _context_key(history: Column, depth: Column) -> Column:
    """Encode the last ``depth`` bytes of ``history``, with a leading 1 bit to distinguish context lengths."""
    sentinel_bit = call_function("shiftleft", lit(1).cast("bigint"), 8 * depth)
    return sentinel_bit + history.bitwiseAND(sentinel_bit - 1)


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``depth``, with that length's ``context`` and the last byte as ``symbol``."""
    return ngrams.withColumn(
        "depth", explode(sequence(lit(0), lit(order)))
    ).withColumns(
        {
            "context": _context_key(shiftright("key", 8), col("depth")),
            "symbol": col("key") % ALPHABET_SIZE,
        }
    )


def _apply_backoff(steps: Column) -> Column:
    """Back off from the longest known context until the byte is found, excluding the symbols of longer contexts."""

    def make_state(
        probability: Column,
        found: Column,
        excluded_count: Column,
        n_excluded_symbols: Column,
    ) -> Column:
        return struct(
            probability.alias("probability"),
            found.alias("found"),
            excluded_count.alias("mass"),
            n_excluded_symbols.alias("kinds"),
        )

    def merge(acc: Column, step: Column) -> Column:
        total = step["total"] - acc["mass"]
        n_distinct = step["kinds"] - acc["kinds"]
        found = step["hits"].isNotNull()
        step_prob = (
            when(found, (step["hits"] - 0.5) / total)
            .when(n_distinct > 0, 0.5 * n_distinct / total)
            .otherwise(1.0)
        )
        next_state = make_state(
            acc["probability"] * step_prob, found, step["excludes"], step["kinds"]
        )
        return when(acc["found"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        return log10(
            acc["probability"]
            / when(acc["found"], 1).otherwise(ALPHABET_SIZE - acc["kinds"])
        )

    return aggregate(
        steps,
        make_state(lit(1.0), lit(False), lit(0).cast("bigint"), lit(0)),
        merge,
        finish,
    )
