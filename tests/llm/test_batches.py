from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quadmill.llm.batches import (
    hash_normalised_tokens,
    shingles,
    iter_text_batches,
    hash_whitespace_tokens,
)
from tests.llm.support import lowercase_words

TEXTS = st.lists(
    st.text(alphabet="aAbé \n\t\x00\u00a0", max_size=60), min_size=1, max_size=6
)


def assert_one_to_one(hashes: list, values: list) -> None:
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@settings(deadline=None)
@given(TEXTS)
def test_token_and_shingle_hashes_map_one_to_one_to_values(texts):
    hashes = hash_whitespace_tokens(pa.array(["cut off", *texts])[1:])
    expected = [lowercase_words(text) for text in texts]
    assert hashes.sizes().tolist() == [len(tokens) for tokens in expected]
    assert_one_to_one(hashes.values.tolist(), sum(expected, []))

    expected_shingles = [
        [tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))]
        for tokens in expected
    ]
    assert_one_to_one(shingles(hashes, 3).values.tolist(), sum(expected_shingles, []))
    assert shingles(hashes, 3).distinct().sizes().tolist() == [
        len(set(ngrams)) for ngrams in expected_shingles
    ]


def test_long_token_hash_depends_on_block_order():
    hashes = hash_whitespace_tokens(
        pa.array(["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb"])
    ).values
    assert hashes[0] != hashes[1]


def test_normalised_tokens_ignore_unicode_case_and_punctuation():
    hashes = hash_normalised_tokens(pa.array(["“Élan”—vital, 2.0!", "élan vital 2 0"]))
    assert np.array_equal(hashes.row(0), hashes.row(1)) and len(hashes.row(0)) == 4


def test_batching_preserves_whole_texts_and_order():
    texts = [None, "a" * 50, "", "b" * 7, "c" * 7, "d"]
    batches = [batch.to_pylist() for batch in iter_text_batches(pa.array(texts), 10)]
    assert len(batches) > 2 and sum(batches, []) == [text or "" for text in texts]
