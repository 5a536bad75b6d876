"""Pack documents into training sequences, placing similar documents next to each other.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions and
mapped to a Hilbert curve index. Documents are range-sorted by that index and concatenated into one
token stream, which is split into sequences. Only keys and lengths are sorted, not the tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from postyard.llm.corpus import select_documents
from postyard.llm.tokens import encoder_for
from postyard.operators.ordered import sort_with_position, with_running_aggregates
from postyard.operators.skew import TwoPhaseAggregate, LookupTable
from postyard.session import write_with_metrics
from postyard.workers import Batches, map_batches, map_rows, rebatch, use_small_batches

_TOKENISED_SCHEMA = (
    "doc_id long, content_hash long, curve_key long, doc_tokens long, ids binary"
)
_TEXT_BATCH_BYTES = 3 << 20
_HASH_BUCKETS = 1024
_DIMENSIONS, _BITS = 4, 15


@dataclass(frozen=True)
class Packing:
    """The assignment of document tokens to training sequences.

    ``pieces`` has one row per document segment within a sequence: ``doc_id``, ``copy`` (the index
    among duplicate rows), ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, ``curve_key`` and the token ``ids`` as ``id_type`` bytes.
    """

    pieces: DataFrame
    id_type: np.dtype

    def sequences(self) -> DataFrame:
        """Return one row per sequence with ``input_ids`` and per-piece ``doc_ids`` and ``offsets``."""
        id_type = self.id_type

        def assemble_sequences(rows: Iterator[tuple]) -> Iterator[tuple]:
            for sequence_id, ids, doc_ids, offsets in rows:
                tokens = np.frombuffer(b"".join(ids), id_type).astype(np.int32)
                yield sequence_id, tokens, doc_ids, offsets

        grouped_pieces = self.pieces.groupBy("sequence_id").agg(
            expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces")
        )
        return map_rows(
            grouped_pieces.select(
                "sequence_id", "pieces.ids", "pieces.doc_id", "pieces.offset"
            ),
            assemble_sequences,
            "sequence_id long, input_ids array<int>, doc_ids array<long>, offsets array<long>",
        )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 2048
) -> Packing:
    """Tokenise the documents, append ``end_id`` to each, and pack them without padding.

    All sequences have ``sequence_length`` tokens, except that the final remainder is split into
    shorter sequences with power-of-two lengths. A null or empty text produces only ``end_id``, and
    a long text spans as many sequences as needed. Duplicate rows are all packed, with each copy in
    a separate pass along the curve to avoid placing a document next to its own duplicate. The
    layout is independent of input partitioning.

    ``tokenizer_file`` is read once on the driver and sent to the executors.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "Packing needs a positive sequence length and an end id of at least 0."
        )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(encoder_for(definition).vocabulary_size - 1, end_id)
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    tokenise = partial(_tokenise, definition, end_id, id_type)
    tokenised = map_batches(select_documents(docs), tokenise, _TOKENISED_SCHEMA)
    with_row_ids = tokenised.withColumn("row_no", monotonically_increasing_id())
    with use_small_batches(docs.sparkSession):
        tokenised, metrics = write_with_metrics(
            with_row_ids, tokens="ifnull(sum(doc_tokens), 0)"
        )
    docs_with_offsets = tokenised.join(
        _compute_token_offsets(tokenised.drop("ids")).hinted(), "row_no"
    )
    return Packing(
        _split_into_sequences(
            docs_with_offsets, metrics["tokens"], sequence_length, id_type.itemsize
        ),
        id_type,
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of grid coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level) & 1 == 1
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the key's Gray code. Decode it with a prefix XOR.
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def _tokenise(
    definition: str, end_id: int, id_type: np.dtype, batches: Batches
) -> Batches:
    # Spark allocates one core per task, so the tokenizer must not start its own threads.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = encoder_for(definition)
    rng = np.random.RandomState(0)
    token_buckets = rng.randint(_HASH_BUCKETS, size=encoder.vocabulary_size)
    projection = rng.standard_normal((_HASH_BUCKETS, _DIMENSIONS))

    def embed_tokens(ids: np.ndarray) -> np.ndarray:
        counts = np.bincount(token_buckets.take(ids), minlength=_HASH_BUCKETS)
        return np.sqrt(counts / max(len(ids), 1)) @ projection

    end_id_bytes = np.array([end_id], id_type).tobytes()
    for table in rebatch(batches, _TEXT_BATCH_BYTES):
        doc_id, content_hash, texts = (
            column.combine_chunks() for column in table.columns
        )
        encoded = encoder.encode(texts)
        # Projected unit vectors are normally distributed, so use tanh to spread them over the grid.
        scaled_coords = (
            np.tanh(np.array([embed_tokens(ids) for ids in encoded])) + 1
        ) / 2
        yield pa.record_batch(
            {
                "doc_id": doc_id,
                "content_hash": content_hash,
                "curve_key": hilbert_keys(scaled_coords * ((1 << _BITS) - 1), _BITS),
                "doc_tokens": [len(ids) + 1 for ids in encoded],
                "ids": [
                    ids.astype(id_type).tobytes() + end_id_bytes for ids in encoded
                ],
            }
        )


def _compute_token_offsets(doc_lengths: DataFrame) -> LookupTable:
    """Return each row's ``copy`` index and its offset in the token stream (``ahead``)."""
    doc_keys = ["doc_id", "content_hash"]
    copies = with_running_aggregates(
        doc_lengths,
        "row_no",
        doc_keys,
        {"copy": TwoPhaseAggregate("sum", "1")},
        block_bits=[33],
    )
    ordered = sort_with_position(
        copies.fillna(0, "copy"), "copy", "curve_key", *doc_keys
    )
    positions = ordered.select("row_no", "copy", "doc_tokens", "position")
    offsets = with_running_aggregates(
        positions, "position", before={"ahead": TwoPhaseAggregate("sum", "doc_tokens")}
    )
    return LookupTable.of(
        offsets.selectExpr("row_no", "copy", "ifnull(ahead, 0) AS ahead")
    )


def _split_into_sequences(
    docs_with_offsets: DataFrame, total_tokens: int, sequence_length: int, id_bytes: int
) -> DataFrame:
    num_full, remainder = divmod(total_tokens, sequence_length)
    tail_lengths = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    tail_boundaries = [
        f"{boundary}L"
        for boundary in accumulate(tail_lengths, initial=num_full * sequence_length)
    ]

    def build_sequence_id_expr(token_offset: str) -> str:
        boundary_checks = [
            f"int({token_offset} >= {boundary})" for boundary in tail_boundaries[1:]
        ]
        return " + ".join(
            [
                f"least(({token_offset}) DIV {sequence_length}, {num_full}L)",
                *boundary_checks,
            ]
        )

    def build_sequence_start_expr(sequence_id: str) -> str:
        tail_start = f"get(array({', '.join(tail_boundaries)}), int({sequence_id} - {num_full}L))"
        return f"if({sequence_id} <= {num_full}L, ({sequence_id}) * {sequence_length}, {tail_start})"

    sequence_ids_expr = f"sequence({build_sequence_id_expr('ahead')}, {build_sequence_id_expr('ahead + doc_tokens - 1')})"
    return (
        docs_with_offsets.selectExpr(
            "*", f"explode({sequence_ids_expr}) AS sequence_id"
        )
        .selectExpr(
            "*",
            f"greatest({build_sequence_start_expr('sequence_id')} - ahead, 0) AS start",
            f"least({build_sequence_start_expr('sequence_id + 1')} - ahead, doc_tokens) AS stop",
            f"greatest(ahead - {build_sequence_start_expr('sequence_id')}, 0) AS offset",
        )
        .selectExpr(
            "doc_id",
            "copy",
            "start",
            "stop - start AS length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "curve_key",
            f"substring(ids, int(start * {id_bytes} + 1), int((stop - start) * {id_bytes})) AS ids",
        )
    )
