"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed tokens are randomly projected to a few dimensions. A Hilbert curve through that space provides a
locality-preserving sort key. The documents are concatenated in that order and split every ``length`` tokens, so only
the last sequence needs padding.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    inline_outer,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from quadmill.llm.batches import (
    RaggedArray,
    map_text_batches,
    mix_hash64,
    struct_array,
    utf8_bytes,
)
from quadmill.llm.tokens import BytePairEncoder
from quadmill.plans.joins import salted_join
from quadmill.plans.staging import stage

DIMENSIONS = 4
BITS_PER_DIMENSION = 15
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class SequencePacker:
    """Build sequences of ``length`` token ids. ``end_id`` follows each document; ``pad_id`` pads the last sequence."""

    encoder: BytePairEncoder
    length: int = 1024
    end_id: int = 0
    pad_id: int = 0

    @property
    def id_type(self) -> np.dtype:
        """The dtype of serialised token ids: 16-bit if all ids fit, which halves the shuffle size, otherwise 32-bit."""
        return np.dtype(
            "<u2"
            if max(self.encoder.vocabulary_size - 1, self.end_id, self.pad_id) < 1 << 16
            else "<u4"
        )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Split documents at sequence boundaries and return one row per piece.

        A piece holds ``length`` token ids, serialised in ``packed_ids``, from index ``start`` of a document with
        ``doc_tokens`` tokens. It is placed at ``offset`` in sequence ``sequence_id``. Documents are ordered by
        ``curve_key``, their Hilbert index, with ties broken by ``doc_id``.

        Null or empty text yields only the end id, long documents span multiple sequences, and duplicate rows are each
        packed. Other columns are ignored. Only the keys are sorted, and the token ids are shuffled once.
        """
        encode = partial(_encode, self.encoder, self.end_id, self.id_type)
        encoded = map_text_batches(
            encode,
            "doc_tokens bigint, curve_key bigint, packed_ids binary",
            _BATCH_BYTES,
        )
        encoded = stage(
            docs.select("doc_id", encoded.alias("encoded")).select(
                monotonically_increasing_id().alias("row_id"), "doc_id", "encoded.*"
            )
        )
        seq_len = self.length
        id_bytes = self.id_type.itemsize
        # Every reference to a binary column copies it, so bind the ids to a lambda variable and slice them there.
        piece_array = expr(f"""
            transform(array(packed_ids), ids -> transform(
                transform(sequence(position DIV {seq_len}, (position + doc_tokens - 1) DIV {seq_len}), id -> struct(
                    id,
                    greatest(id * {seq_len} - position, 0) AS start,
                    least((id + 1) * {seq_len} - position, doc_tokens) AS stop)),
                span -> struct(
                    span.start AS start,
                    span.stop - span.start AS length,
                    span.id AS sequence_id,
                    (position + span.start) % {seq_len} AS offset,
                    substring(ids, int(span.start * {id_bytes} + 1), int((span.stop - span.start) * {id_bytes}))
                        AS packed_ids)))[0]""")
        return (
            encoded.join(_compute_token_offsets(encoded).hint("shuffle_hash"), "row_id")
            .select("doc_id", "doc_tokens", "curve_key", inline_outer(piece_array))
            .select(
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
                "curve_key",
                "packed_ids",
            )
        )

    def sequences(self, pieces: DataFrame) -> DataFrame:
        """Return one row per ``sequence_id``, with its padded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
        padding = np.array([self.pad_id], self.id_type).tobytes()
        concatenated = aggregate(
            "parts.packed_ids", lit(b""), lambda acc, x: concat(acc, x)
        )
        padded = rpad(concatenated, lit(self.length * len(padding)), lit(padding))
        return (
            pieces.groupBy("sequence_id")
            .agg(
                sort_array(
                    collect_list(struct("offset", "doc_id", "packed_ids"))
                ).alias("parts"),
                F.sum("length").alias("n_tokens"),
            )
            .select(
                "sequence_id",
                self.unpack(padded).alias("ids"),
                "n_tokens",
                col("parts.doc_id").alias("doc_ids"),
                col("parts.offset").alias("offsets"),
            )
        )

    def unpack(self, packed: Column) -> Column:
        """Deserialise packed token ids into an array of integers."""
        id_type = self.id_type
        return arrow_udf(
            lambda values: _deserialise_ids(values, id_type).to_arrow(), "array<int>"
        )(packed)

    def widen(self, packed: Column) -> Column:
        """Re-encode packed token ids as little-endian 32-bit integers, regardless of vocabulary size."""
        id_type = self.id_type
        return arrow_udf(
            lambda values: _serialise_ids(
                _deserialise_ids(values, id_type), np.dtype("<u4")
            ),
            "binary",
        )(packed)


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Return each row's ``position``: the number of tokens that precede it in Hilbert order.

    The keys are range-partitioned, sorted and staged to files. A row's position is the running total within its file
    plus the total of all earlier files, so the only unpartitioned window processes one row per file.
    """
    sorted_df = stage(
        encoded.orderBy("curve_key", "doc_id", "row_id").select("row_id", "doc_tokens")
    )
    with_metadata = sorted_df.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS place"
    )
    # File names contain the task number, followed by a counter that orders multiple files from the same task.
    file_window = Window.orderBy(
        expr("bigint(split_part(file, '-', 2))"), F.length("file"), "file"
    )
    file_offsets = (
        with_metadata.groupBy("file")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select(
            "file", (F.sum("tokens").over(file_window) - col("tokens")).alias("before")
        )
    )
    offset_in_file = F.sum("doc_tokens").over(
        Window.partitionBy("file").orderBy("place")
    ) - col("doc_tokens")
    with_offsets = salted_join(
        with_metadata.select("row_id", "file", offset_in_file.alias("in_file")),
        file_offsets,
        ["file"],
    )
    return with_offsets.selectExpr("row_id", "before + in_file AS position")


def _encode(
    encoder: BytePairEncoder, end_id: int, id_type: np.dtype, texts: pa.StringArray
) -> pa.StructArray:
    ids = encoder.encode(texts)
    terminated_ids = RaggedArray.of_sizes(
        np.insert(ids.values, ids.offsets[1:], end_id), ids.sizes() + 1
    )
    cells = np.rint(
        (random_projection(ids) + 1) / 2 * ((1 << BITS_PER_DIMENSION) - 1)
    ).astype(np.int64)
    keys = hilbert_keys(cells, BITS_PER_DIMENSION)
    return struct_array(
        doc_tokens=terminated_ids.sizes(),
        curve_key=keys,
        packed_ids=_serialise_ids(terminated_ids, id_type),
    )


def random_projection(ids: RaggedArray) -> np.ndarray:
    """Return a unit vector per document: the normalised sum of one pseudo-random vector per distinct token."""
    tokens = ids.distinct()
    token_vectors = (
        mix_hash64(tokens.values.astype(np.uint64))
        .view(np.int16)
        .reshape(-1, DIMENSIONS)
    )
    sums = np.column_stack(
        [
            RaggedArray(axis.astype(np.int64), tokens.offsets).reduce(np.add)
            for axis in token_vectors.T
        ]
    )
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell in a grid with side length ``2 ** bits`` (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(reflect, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are a Gray code: each bit of the key is the parity of all bits so far.
            keys = keys << 1 | ((keys ^ axis >> level) & 1)
    return keys


def _serialise_ids(ids: RaggedArray, id_type: np.dtype) -> pa.BinaryArray:
    buffers = (ids.offsets * id_type.itemsize).astype(np.int32), ids.values.astype(
        id_type
    )
    return pa.Array.from_buffers(
        pa.binary(), len(ids.offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _deserialise_ids(packed: pa.BinaryArray, id_type: np.dtype) -> RaggedArray:
    raw_bytes = utf8_bytes(packed.cast(pa.binary()))
    return RaggedArray(
        raw_bytes.values.view(id_type).astype(np.int32),
        raw_bytes.offsets // id_type.itemsize,
    )
