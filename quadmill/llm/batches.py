"""NumPy views of text batches, so that Python tasks can use vectorised operations instead of looping over words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Texts are processed in batches of about this size to bound memory use per task.
BATCH_BYTES = 1 << 20

_ALL_BYTES = [bytes([value]) for value in range(256)]
_IS_NOT_SPACE = np.array([not byte.isspace() for byte in _ALL_BYTES])
_IS_ALNUM_OR_NON_ASCII = np.array(
    [byte.isalnum() or not byte.isascii() for byte in _ALL_BYTES]
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return cls.of_sizes(
            np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Reduce each row to a single value. Empty rows reduce to zero."""
        result = np.zeros(
            (len(self.offsets) - 1, *self.values.shape[1:]), self.values.dtype
        )
        non_empty_rows = np.flatnonzero(self.sizes())
        result[non_empty_rows] = operation.reduceat(
            self.values, self.offsets[non_empty_rows]
        )
        return result

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values)
        is_first[self.offsets[:-1][self.sizes() > 0]] = True
        return RaggedArray(values, self.offsets).where(is_first)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every (start, size) pair."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive batches of about ``batch_bytes``, without splitting any text. Nulls become empty strings."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(np.asarray(pc.binary_length(texts)) + 1, dtype=np.int64)
    boundaries = [
        *np.flatnonzero(run_start_mask(ends // batch_bytes)).tolist(),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def map_text_batches(
    func: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in batches as an Arrow UDF. It must return one value per text."""

    def apply(texts):
        return pa.concat_arrays(
            [func(batch) for batch in iter_text_batches(texts, batch_bytes)]
        )

    return arrow_udf(apply, result_type)(make_valid_utf8("text"))


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def utf8_bytes(texts: pa.StringArray) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_whitespace_tokens(texts: pa.StringArray) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    return _hash_byte_runs(utf8_bytes(pc.ascii_lower(texts)), _IS_NOT_SPACE)


def hash_normalised_tokens(texts: pa.StringArray) -> RaggedArray:
    """Hash each lowercased alphanumeric token, ignoring punctuation and whitespace."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " "
    )
    return _hash_byte_runs(utf8_bytes(normalised), _IS_ALNUM_OR_NON_ASCII)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return one hash per word. Words must be non-empty."""
    return _hash_byte_runs(utf8_bytes(words), np.ones(256, bool)).values


def _hash_byte_runs(text_bytes: RaggedArray, is_token_byte: np.ndarray) -> RaggedArray:
    in_token = is_token_byte.take(text_bytes.values)
    continues_token = np.zeros(len(in_token) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[text_bytes.offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    lengths = np.flatnonzero(in_token & ~continues_token[1:]) + 1 - starts

    padded = np.concatenate([text_bytes.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(text_bytes.values), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix_hash64(
            mix_hash64(
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_tokens = np.flatnonzero(lengths > 8)
    tail_blocks = (lengths[long_tokens] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_blocks), tail_blocks)
    tail_hashes = hash_blocks(
        np.repeat(starts[long_tokens], tail_blocks) + tail_offsets,
        np.repeat(lengths[long_tokens], tail_blocks) - tail_offsets,
    )
    hashes[long_tokens] += RaggedArray.of_sizes(tail_hashes, tail_blocks).reduce(np.add)
    return RaggedArray(hashes, np.searchsorted(starts, text_bytes.offsets))


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every n-gram of ``width`` words, in order. A non-empty row with fewer words yields a single shingle."""
    sizes = words.sizes()
    positions = concat_ranges(
        words.offsets[:-1] + (width - 1) * np.arange(len(sizes)), sizes
    )
    padded = np.zeros(len(words.values) + (width - 1) * (len(sizes) + 1), np.uint64)
    padded[positions] = words.values
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return RaggedArray.of_sizes(
        mix_hash64(hashes[positions[concat_ranges(words.offsets[:-1], counts)]]), counts
    )
