"""Null-safe equi-joins, with salting for skewed keys and Bloom filters to reduce shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quadmill.plans.sizing import ROWS_PER_TASK, is_broadcastable, is_small
from quadmill.plans.staging import stage, stage_with_count

# Caps the broadcast list of hot keys. Any key cut from the list has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096
CHAINED_JOINS = 5
# Expected number of sampled rows for a key at the hot-key threshold.
SAMPLED_PER_TASK = 200
# Maximum size of the broadcast Bloom filter in 64-bit words. The false positive rate is 3% at 30 million keys.
FILTER_WORDS = 1 << 22


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. ``how`` is inner, left, semi or anti.

    Each side of a null-safe join gets its own shuffle, so adaptive query execution can split skewed partitions.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class SkewedTable:
    """The large side of one or more joins whose join keys may be skewed.

    Rows with a hot key are spread across several salts, and matching rows are replicated once per salt. The salt is
    a hash of the row, so task retries are deterministic. Identical rows get the same salt, so deduplicate them first.
    For joins with high fan-out, pass a ``rows_per_task`` below the session setting.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
    ):
        self.rows = rows
        self._rows_per_task = rows_per_task
        self.keys = list(keys)

    @cached_property
    def _is_small(self) -> bool:
        return is_small(self.rows)

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        """The hash and salt count of each hot key, estimated from a sample, or None if there are no hot keys."""
        rows_per_task = self._rows_per_task or ROWS_PER_TASK.of(self.rows.sparkSession)
        fraction = min(1.0, SAMPLED_PER_TASK / rows_per_task)
        num_salts = least(
            ceil(F.count("*") / (fraction * rows_per_task)), lit(MAX_SALTS)
        )
        hot_keys, count = stage_with_count(
            self.rows.select(xxhash64(*self.keys).alias("_key"))
            .sample(fraction, seed=0)
            .groupBy("_key")
            .agg(num_salts.alias("_salts"))
            .where("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )
        return hot_keys if count else None

    def _salted(self, side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.withColumn("_key", xxhash64(*self.keys))
            .join(broadcast(self._hot_keys), "_key", "left")
            .fillna(1, ["_salts"])
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    def join(
        self, other: DataFrame, how: str = "inner", staged: bool = False
    ) -> DataFrame:
        """Run `null_safe_join` with this table on the left. Unless ``staged``, may stage ``other`` to get its size."""
        if is_broadcastable(other):
            # Spark's size estimates ignore rows added by explode, so without a hint it might broadcast the large side.
            return null_safe_join(self.rows, broadcast(other), self.keys, how)
        if self._is_small:
            return null_safe_join(self.rows, other, self.keys, how)
        if not staged:
            return self.join(stage(other), how, staged=True)
        if self._hot_keys is None:
            return null_safe_join(self.rows, other, self.keys, how)
        left = self._salted(self.rows, pmod(xxhash64(*self.rows.columns), "_salts"))
        right = self._salted(other, explode(sequence(lit(0), col("_salts") - 1)))
        return null_safe_join(left, right, [*self.keys, "_salt"], how).drop("_salt")

    def steps_per_pass(self, frontier: DataFrame) -> int:
        """Return the number of joins with this table that a loop should chain before staging its state again.

        Chained joins reuse one shuffle of the table. However, a broadcastable frontier needs no shuffle at all, and
        Spark only knows whether the next frontier is still broadcastable once it has been staged.
        """
        return CHAINED_JOINS if self._is_small or not is_broadcastable(frontier) else 1


def salted_join(
    skewed: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` with a skewed left side. Broadcast ``other`` if it is small, otherwise salt the hot keys."""
    return SkewedTable(skewed, keys).join(other, how)


def skewed_left_join(
    rows: DataFrame, skewed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a skewed right side via inner and anti joins, as Spark cannot split that side of a left join."""
    rows = stage(rows)
    unmatched = salted_join(rows, skewed.select(*keys).distinct(), keys, "anti")
    return union_all([salted_join(skewed, rows, keys), unmatched])


def prefilter(large: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bloom-filter ``large`` by the keys in ``lookup`` without shuffling it. Keeps all matches and few other rows."""
    return (
        _apply_bloom_filter(large, lookup, keys)
        .where("_suspect")
        .select(*large.columns)
    )


def filtered_semi_join(
    large: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``lookup``, shuffling very few non-matching rows."""
    distinct_keys = lookup.select(*keys).distinct()
    if not (is_small(large) or is_broadcastable(distinct_keys)):
        large = prefilter(large, lookup, keys)
    return null_safe_join(large, distinct_keys, keys, "semi")


def filtered_anti_join(
    large: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``excluded``. Definite non-matches bypass the join and its shuffle."""
    distinct_keys = excluded.select(*keys).distinct()
    if is_small(large) or is_broadcastable(distinct_keys):
        return null_safe_join(large, distinct_keys, keys, "anti")
    unmatched = (
        _apply_bloom_filter(large, excluded, keys)
        .where("NOT _suspect")
        .select(*large.columns)
    )
    return unmatched.unionByName(
        null_safe_join(prefilter(large, excluded, keys), distinct_keys, keys, "anti")
    )


class KeyPrefilter:
    """A reusable Bloom filter that splits any table into possible matches and definite non-matches without a shuffle.

    The result depends only on the key, so it is consistent across tables. The false positive rate is a few percent,
    and rises once the filter reaches its maximum size. ``count`` is the number of rows in ``lookup``.
    """

    def __init__(self, lookup: DataFrame, keys: Sequence[str], count: int):
        self._keys = list(keys)
        self._size = min(FILTER_WORDS, max(1 << 12, 1 << (count // 8).bit_length()))
        self._words = stage(_build_bloom_words(lookup, keys, self._size))

    def suspects(self, rows: DataFrame) -> DataFrame:
        return (
            _probe_bloom_words(rows, self._words, self._keys, self._size)
            .where("_suspect")
            .select(*rows.columns)
        )

    def others(self, rows: DataFrame) -> DataFrame:
        return (
            _probe_bloom_words(rows, self._words, self._keys, self._size)
            .where("NOT _suspect")
            .select(*rows.columns)
        )


def _apply_bloom_filter(
    large: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag possible matches as ``_suspect``, using a Bloom filter in which each lookup key sets four bits of a word."""
    return _probe_bloom_words(
        large, _build_bloom_words(lookup, keys, FILTER_WORDS), keys, FILTER_WORDS
    )


def _build_bloom_words(lookup: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    return (
        _with_bloom_position(lookup.select(*keys), keys, size)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )


def _probe_bloom_words(
    large: DataFrame, words: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    probed = _with_bloom_position(large, keys, size).join(
        broadcast(words), "_word", "left"
    )
    return probed.withColumn("_suspect", expr("(_set & _bits) <=> _bits"))


def _with_bloom_position(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    return hashed.selectExpr("*", f"_hash & {size - 1} AS _word", f"{bitmask} AS _bits")
