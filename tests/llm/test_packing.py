from __future__ import annotations

import itertools
import os
import tracemalloc
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadmill.llm import queries, tokens
from quadmill.llm.packing import SequencePacker, hilbert_keys
from quadmill.llm.tokens import BytePairEncoder
from tests.llm.support import EDGE_CASE_TEXTS, corpus, prose

TEXT_FRAGMENTS = [
    "a",
    "The",
    "12",
    "é",
    "ß",
    "中",
    "'s",
    "'",
    "!",
    "×",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [" ", "  ", "\n", "\t", " ", " ", "\x85"]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return BytePairEncoder(definition)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == list(
        map(plain_ids, texts)
    )


def test_cache_eviction_does_not_change_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 100)
    for text in (prose(1, 2000), prose(2, 2000)):
        assert encoder.encode(pa.array([text])).values.tolist() == plain_ids(text)


def test_cache_slot_collisions_do_not_change_token_ids(
    definition, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_MEMO_SLOTS", 4)
    encoder = BytePairEncoder(definition)
    for text in (prose(1, 500), prose(2, 500), prose(1, 500)):
        assert encoder.encode(pa.array([text])).values.tolist() == plain_ids(text)


def test_encoding_short_text_with_large_cache_uses_bounded_memory(definition):
    encoder = BytePairEncoder(definition)
    encoder.encode(pa.array([" ".join(map(str, range(100_000)))]))
    tracemalloc.start()
    try:
        encoder.encode(pa.array(["a few new words"]))
        assert tracemalloc.get_traced_memory()[1] < 100_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_exactly_once_without_gaps(either_session, plain_ids):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, 40 * n) for n in range(20)), *[prose(3)] * 5]
    docs = corpus(either_session, texts, "position", "row_id")
    pieces = queries.pack_documents(docs).orderBy("sequence_id", "offset").collect()
    token_ids_by_doc, position = defaultdict(list), 0
    for piece in pieces:
        token_ids = np.frombuffer(piece.packed_ids, "<u2")
        assert (
            divmod(position, 1024) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 1024
        )
        assert (piece.start, piece.length) == (
            len(token_ids_by_doc[piece.doc_id]),
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids.astype("<u4").tobytes())
        token_ids_by_doc[piece.doc_id] += token_ids.tolist()
        position += piece.length
    assert token_ids_by_doc == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert all(
        piece.doc_tokens == len(token_ids_by_doc[piece.doc_id]) for piece in pieces
    )
    sort_keys = [(piece.curve_key, piece.doc_id) for piece in pieces]
    assert sort_keys == sorted(sort_keys)


def test_same_topic_documents_are_packed_together(spark, definition):
    topics = [
        "river bank water fish boat reed",
        "stock bond price trade fund loan",
        "oven flour bread salt yeast crust",
    ]
    texts = [
        f"{topics[n % 3]} {topics[n % 3].upper()} {topics[n % 3].title()} {n}"
        for n in range(90)
    ]
    pieces = (
        SequencePacker(BytePairEncoder(definition))
        .pieces(corpus(spark, texts))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert len(list(itertools.groupby(piece.doc_id % 3 for piece in pieces))) <= 12


def test_pads_sequences_and_preserves_duplicate_rows(spark, definition, plain_ids):
    packer = SequencePacker(
        BytePairEncoder(definition), length=4, end_id=50256, pad_id=70_000
    )
    sequences = (
        packer.sequences(packer.pieces(corpus(spark, [(1, "a b"), (1, "a b")])))
        .orderBy("sequence_id")
        .collect()
    )
    a, b = plain_ids("a b")
    assert list(map(tuple, sequences)) == [
        (0, [a, b, 50256, a], 4, [1, 1], [0, 3]),
        (1, [b, 50256, 70_000, 70_000], 2, [1], [0]),
    ]
    assert packer.sequences(packer.pieces(corpus(spark, []))).count() == 0
