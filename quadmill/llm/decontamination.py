"""Detect benchmark items in training documents using BM25 retrieval followed by an n-gram overlap check.

The items are the indexed collection and every passage of every document is a query. An item's BM25 weights are
normalised by its self-score, so one threshold works for both short and long items. Passages overlap by half and are at
least twice as long as the items they are matched against, so a copied item always fits within a single passage.
"""

from __future__ import annotations

import math
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline_outer,
    length,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    size,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from quadmill.llm.batches import (
    RaggedArray,
    map_text_batches,
    hash_normalised_tokens,
    concat_ranges,
    run_start_mask,
)
from quadmill.llm.block_max import BlockMaxIndex
from quadmill.llm.columns import exclude_documents
from quadmill.plans.joins import null_safe_join, union_all
from quadmill.plans.staging import stage, stage_measured

# Standard BM25 parameters.
K1, B = 1.2, 0.75
MIN_STRIDE = 64
OVERLAP_WORDS = 3

_SCORE_COLUMNS = ["score", "overlap", "question_overlap", "answer_overlap"]
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        **dict.fromkeys(_SCORE_COLUMNS, pa.float64()),
    }
)
_LEAKS_SQL_TYPE = f"array<struct<item_id: bigint, first_word: bigint, {', '.join(f'{name}: double' for name in _SCORE_COLUMNS)}>>"


def split_last_sentence(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a completion task: the last sentence is the ``answer``, the rest the ``question``."""
    question = regexp_extract("text", r"(?s)\A(.*[.!?]\s)\s*\S", 1)
    return items.select(
        "item_id",
        question.alias("question"),
        substr("text", length(question) + 1).alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.35,
    min_overlap: float = 0.5,
    shard_words: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``question``, ``answer``) leaked in it.

    All items with a ``score`` of at least ``min_score`` for a passage are retrieved. ``question_overlap`` and
    ``answer_overlap`` are the fractions of each part's word trigrams found in the passage, or null for a part without
    words; a part with fewer than three words is a single n-gram. An item has leaked if ``overlap``, the fraction over
    both parts, is at least ``min_overlap``. The row describes the passage with the highest overlap (the first on a
    tie), which starts at ``first_word``.

    Case and punctuation are ignored. Null and empty texts, and items without words, match nothing. Duplicate items are
    indexed once, duplicate documents are reported each time, and other columns are ignored. Documents are not shuffled:
    the index is broadcast in shards of about ``shard_words`` words, each of which requires one scan of the documents.
    """
    if min_score <= 0:
        raise ValueError("min_score must be positive")
    weighted_items, total_words = _compute_item_weights(items)
    num_shards = max(math.ceil(total_words / shard_words), 1)
    shard_results = []
    for shard_id in range(num_shards):
        shard = weighted_items.where(
            pmod(xxhash64("question", "answer", "item_id"), lit(num_shards)) == shard_id
        ).toArrow()
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
        leaks = map_text_batches(
            _BenchmarkShard(broadcast_shard, min_score, min_overlap).search,
            _LEAKS_SQL_TYPE,
        )
        shard_results.append(
            stage(
                docs.select("doc_id", inline_outer(leaks)).where(
                    "first_word IS NOT NULL"
                )
            )
        )
        broadcast_shard.destroy()
    return union_all(shard_results)


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Remove the rows of ``docs`` whose ``doc_id`` is flagged by `find_leaks`."""
    return exclude_documents(docs, find_leaks(docs, items, **options))


def _compute_item_weights(items: DataFrame) -> tuple[DataFrame, int]:
    """Return each item's word hashes, distinct ``terms`` and BM25 ``weights``, and the total word count of all items."""
    items = items.select(col("item_id").cast("bigint"), "question", "answer").distinct()
    for column in ("question", "answer"):
        word_hashes = map_text_batches(
            lambda texts: hash_normalised_tokens(texts).to_arrow(), "array<bigint>"
        )
        items = (
            items.withColumn("text", col(column))
            .withColumn(column, word_hashes)
            .drop("text")
        )
    items = items.withColumns(
        {
            "row_id": monotonically_increasing_id(),
            "length": size("question") + size("answer"),
        }
    )
    items, metrics = stage_measured(
        items, words=F.sum("length"), filled=count_if(col("length") > 0)
    )
    item_count = metrics["filled"]
    total_words = metrics["words"] or 0

    postings = (
        items.select(
            "row_id", "length", explode(concat("question", "answer")).alias("term")
        )
        .groupBy("row_id", "length", "term")
        .agg(count("*").alias("tf"))
    )
    doc_freq, term_freq = col("df"), col("tf")
    idf = log(1 + (item_count - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * term_freq
        * (K1 + 1)
        / (
            term_freq
            + K1 * (1 - B + B * col("length") * item_count / max(total_words, 1))
        )
    )
    term_weights = (
        null_safe_join(
            postings, postings.groupBy("term").agg(count("*").alias("df")), ["term"]
        )
        .groupBy("row_id")
        .agg(
            sort_array(collect_list(struct("term", weight.alias("weight")))).alias(
                "postings"
            )
        )
        .selectExpr("row_id", "postings.term AS terms", "postings.weight AS weights")
    )
    stride = greatest(F.pow(2, ceil(log2("length"))).cast("bigint"), lit(MIN_STRIDE))
    return (
        stage(items.join(term_weights, "row_id").withColumn("stride", stride)),
        total_words,
    )


class _SizeBucket(NamedTuple):
    """The items of a shard that have at most ``stride`` words and do not fit in a smaller bucket."""

    stride: int
    index: BlockMaxIndex
    ids: list[int]
    questions: RaggedArray
    answers: RaggedArray

    @classmethod
    def build(cls, stride: int, items: pa.Table) -> _SizeBucket:
        # Sort by self-score so that items with similar weights share blocks.
        items = items.take(
            np.argsort(
                RaggedArray.of_lists(items["weights"]).reduce(np.add), kind="stable"
            )
        )
        terms, weights, *parts = (
            RaggedArray.of_lists(items[name])
            for name in ("terms", "weights", "question", "answer")
        )
        index = BlockMaxIndex.build(
            terms, weights.values / weights.reduce(np.add)[weights.owners()]
        )
        return cls(stride, index, items["item_id"].to_pylist(), *parts)

    def passages(
        self, words: RaggedArray
    ) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return each passage's distinct indexed terms, the row index of its text, and its word offset in that text."""
        passage_counts = np.maximum((words.sizes() - 1) // self.stride, 1)
        rows = np.repeat(np.arange(len(passage_counts)), passage_counts)
        word_offsets = self.stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        term_ids = np.asarray(
            pc.index_in(words.values, pa.array(self.index.terms)).fill_null(-1)
        )
        positions = np.flatnonzero(term_ids >= 0)
        starts = words.offsets[rows] + word_offsets
        ends = np.minimum(starts + 2 * self.stride, words.offsets[rows + 1])
        low = np.searchsorted(positions, starts)
        high = np.searchsorted(positions, ends)
        keys = np.sort(
            np.repeat(np.arange(len(rows)) << 32, high - low)
            | term_ids[positions][concat_ranges(low, high - low)]
        )
        keys = keys[run_start_mask(keys)]
        return (
            RaggedArray(
                keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(rows) + 1) << 32)
            ),
            rows,
            word_offsets,
        )


class _BenchmarkShard:
    """A broadcast shard of the benchmark items. Each task builds its inverted indexes once."""

    def __init__(self, items: Broadcast, min_score: float, min_overlap: float):
        self.items = items
        self.min_score = min_score
        self.min_overlap = min_overlap

    @cached_property
    def _classes(self) -> list[_SizeBucket]:
        items = self.items.value
        strides = sorted(set(items["stride"].to_pylist()))
        return [
            _SizeBucket.build(stride, items.filter(pc.equal(items["stride"], stride)))
            for stride in strides
        ]

    def search(self, texts: pa.StringArray) -> pa.ListArray:
        words = hash_normalised_tokens(texts)
        words = RaggedArray(words.values.view(np.int64), words.offsets)
        leaks: list[dict] = [{} for _ in range(len(texts))]
        for bucket in self._classes:
            queries, rows, word_offsets = bucket.passages(words)
            for query, item, score in bucket.index.search(queries, self.min_score):
                row = rows[query]
                first_word = int(word_offsets[query])
                item_id = bucket.ids[item]
                passage = words.row(row)[
                    first_word : first_word + 2 * bucket.stride
                ].tolist()
                overlaps = _overlap_ratios(
                    passage,
                    bucket.questions.row(item).tolist(),
                    bucket.answers.row(item).tolist(),
                )
                if overlaps[0] >= self.min_overlap and overlaps[0] > leaks[row].get(
                    item_id, {}
                ).get("overlap", -1):
                    leaks[row][item_id] = dict(
                        zip(
                            _LEAK_ARROW_TYPE.names,
                            (item_id, first_word, score, *overlaps),
                        )
                    )
        return pa.array(
            [list(doc_leaks.values()) for doc_leaks in leaks],
            pa.list_(_LEAK_ARROW_TYPE),
        )


def _overlap_ratios(passage: list[int], *parts: list[int]) -> list[float | None]:
    """Return the fraction of the parts' word n-grams found in the passage: first overall, then for each part."""

    def ngrams(words: list[int], width: int) -> list[tuple]:
        return list(zip(*(words[offset:] for offset in range(width))))

    match_flags = []
    for part in parts:
        width = min(OVERLAP_WORDS, len(part))
        passage_ngrams = set(ngrams(passage, width))
        match_flags.append([ngram in passage_ngrams for ngram in ngrams(part, width)])
    return [
        sum(flags) / len(flags) if flags else None
        for flags in (sum(match_flags, []), *match_flags)
    ]
