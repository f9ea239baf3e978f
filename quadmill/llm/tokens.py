"""Byte-level BPE tokenisation with a per-task cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quadmill.llm.batches import RaggedArray, concat_ranges, utf8_bytes, hash_words

# A task clears its word cache once the cached words exceed this size.
MEMO_BYTES = 24 << 20
_MEMO_SLOTS = 1 << 22
_WORDS_PER_CALL = 256

_UNKNOWN, _SPACE, _VISIBLE, _PUNCTUATION, _ALPHANUMERIC = range(5)
_KINDS = np.full(256, _UNKNOWN, np.uint8)
_KINDS[list(b" \n")] = _SPACE
_KINDS[list(string.punctuation.encode())] = _PUNCTUATION
_KINDS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC


class BytePairEncoder:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``. Treats special tokens as plain text.

    A byte-level token never spans the boundary from a visible character to whitespace, or from a letter to
    punctuation. Texts can therefore be split at those boundaries, and the cached ids of each word concatenated.
    """

    def __init__(self, tokenizer_json: str):
        """Create an encoder from the contents of a tokenizer JSON file."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not is_supported
            or not all(t["special"] for t in config["added_tokens"])
        ):
            raise ValueError(
                "the tokenizer must be byte-level, without a normaliser, a prefix space or added words"
            )
        self._definition = tokenizer_json
        self._tokenizer: Tokenizer | None = None
        self.vocabulary_size = 1 + max(
            [
                *config["model"]["vocab"].values(),
                *(t["id"] for t in config["added_tokens"]),
            ]
        )

    def _start(self) -> None:
        # Each task has one core, so the library's worker threads would only add a heap per thread.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # The vocabulary represents each byte as one character, so string length equals byte length.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memo = _WordCache()

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        if self._tokenizer is None:
            self._start()
        if self._memo.nbytes > MEMO_BYTES:
            self._memo = _WordCache()
        words, text_offsets = _split_words(utf8_bytes(texts))
        dict_encoded = pc.dictionary_encode(words)
        distinct_word_ids = self._memo.ids_of(
            dict_encoded.dictionary, self._encode_words
        )
        word_ids = _take_rows(distinct_word_ids, np.asarray(dict_encoded.indices))
        return RaggedArray(word_ids.values, word_ids.offsets[text_offsets])

    def _encode_words(self, words: pa.StringArray) -> RaggedArray:
        """Encode words in chunks, concatenating adjacent words only where the tokenizer would split them again."""
        word_bytes = utf8_bytes(words)
        is_chunk_boundary = ~_word_boundary_mask(word_bytes.values)[word_bytes.offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = _to_string_array(
            word_bytes.values, word_bytes.offsets[is_chunk_boundary]
        ).to_pylist()
        # An encoding uses about 100 bytes per token, so generate them lazily to limit memory usage.
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.uint32) for encoding in encodings]
        )
        return RaggedArray(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), word_bytes.offsets, side="right"
            ),
        )


class _WordCache:
    """Direct-mapped cache from words to token ids. The cost of a batch lookup is independent of the cache size.

    Each word hashes to a slot that points to the last word inserted there. Lookups compare the full word, so a hash
    collision only causes a cache miss. Unused slots point to the empty string.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(_MEMO_SLOTS, np.int32)
        self._words = RaggedArray(np.zeros(0, np.uint8), np.zeros(2, np.int32))
        self._ids = RaggedArray(np.zeros(0, np.uint32), np.zeros(2, np.int32))
        self._count = 1

    @property
    def nbytes(self) -> int:
        return (
            int(self._words.offsets[self._count])
            + self._words.offsets.itemsize * self._count
        )

    def ids_of(
        self, words: pa.StringArray, encode: Callable[[pa.StringArray], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids for an array of distinct words, calling ``encode`` only on cache misses."""
        slots = hash_words(words).view(np.int64) & (len(self._slots) - 1)
        indices = self._slots[slots]
        cached_words = _to_string_array(
            self._words.values, self._words.offsets[: self._count + 1]
        )
        misses = np.flatnonzero(
            np.asarray(pc.not_equal(cached_words.take(indices), words))
        )
        if len(misses):
            uncached_words = words.take(misses)
            self._words = _append_rows(
                self._words, self._count, utf8_bytes(uncached_words)
            )
            self._ids = _append_rows(self._ids, self._count, encode(uncached_words))
            self._slots[slots[misses]] = indices[misses] = self._count + np.arange(
                len(misses)
            )
            self._count += len(misses)
        return _take_rows(self._ids, indices)


def _take_rows(rows: RaggedArray, indices: np.ndarray) -> RaggedArray:
    starts = rows.offsets.take(indices)
    sizes = rows.offsets[1:].take(indices) - starts
    return RaggedArray.of_sizes(rows.values.take(concat_ranges(starts, sizes)), sizes)


def _append_rows(rows: RaggedArray, n_rows: int, new_rows: RaggedArray) -> RaggedArray:
    """Append ``new_rows`` after the first ``n_rows`` rows. Buffers are over-allocated to amortise copying."""

    def write_at(buffer: np.ndarray, start: int, items: np.ndarray) -> np.ndarray:
        end = start + len(items)
        if end > len(buffer):
            buffer, existing = np.empty(2 * end, buffer.dtype), buffer[:start]
            buffer[:start] = existing
        buffer[start:end] = items
        return buffer

    size = int(rows.offsets[n_rows])
    return RaggedArray(
        write_at(rows.values, size, new_rows.values),
        write_at(rows.offsets, n_rows + 1, size + new_rows.offsets[1:]),
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark byte offsets where whitespace follows a visible character, or punctuation follows a letter or digit.

    Detection is conservative and looks back at most two bytes. A missed boundary costs time but never changes the ids.
    """
    char_classes = _KINDS.take(data)
    # Two-byte characters from U+00C0 up are never whitespace; up to U+00FF all are letters except U+00D7 and U+00F7.
    trail_idx = np.flatnonzero((data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)) + 1
    is_letter = (
        (data[trail_idx - 1] == 0xC3)
        & (data[trail_idx] != 0x97)
        & (data[trail_idx] != 0xB7)
    )
    char_classes[trail_idx] = np.where(is_letter, _ALPHANUMERIC, _VISIBLE)
    before = char_classes[:-1]
    after = char_classes[1:]
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((before >= _VISIBLE) & (after == _SPACE)) | (
        (before == _ALPHANUMERIC) & (after == _PUNCTUATION)
    )
    return mask


def _split_words(text: RaggedArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words, including their leading whitespace, and the word offset at which each text starts."""
    is_boundary = _word_boundary_mask(text.values)
    is_boundary[text.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _to_string_array(text.values, word_offsets), np.searchsorted(
        word_offsets, text.offsets
    )


def _to_string_array(data: np.ndarray, cuts: np.ndarray) -> pa.StringArray:
    offsets = cuts.astype(np.int32, copy=False)
    return pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
