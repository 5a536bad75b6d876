"""Near-duplicate detection using SimHash (Charikar, 2002) and an inverted index of positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index maps ``(position, byte)`` to a posting list of fingerprints. Scanning these lists counts the
matching bytes per pair, and Hamming distance is computed only for pairs that reach the minimum.

A single index would have posting lists of ``n / 256`` entries, so it is sharded by *anchor*, the
value of a block of bytes. Given any ``d + 1`` disjoint blocks, near-duplicate fingerprints match
on at least one and therefore share a shard. Oversized shards are split on their remaining bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
)
from xxhash import xxh64_intdigest

from postyard.llm.corpus import select_documents, filter_kept_documents
from postyard.operators.components import connected_components, merge_component_labels
from postyard.operators.skew import LookupTable
from postyard.session import write_scratch_table
from postyard.workers import Batches, map_batches, map_rows, rebatch, use_small_batches

_SEED = 42
_FINGERPRINT_BYTES = 8

# Per-task batch sizes for shingles, shard data (in bytes) and posting list pairs.
_SHINGLE_BATCH_SIZE = 1 << 15
_SHARD_BATCH_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2048,
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Returns one row per document: ``doc_id``, ``fingerprint`` (a signed 64-bit integer),
    ``component_id`` (the group's smallest id), ``group_size``, ``kept`` and ``content_hash``.
    Exactly one row per group is kept, even if that row is duplicated. Texts with no words have
    a fingerprint of zero and are matched like any other text.
    """
    fingerprints = compute_fingerprints(docs, shingle_words)
    with use_small_batches(docs.sparkSession):
        fingerprints = write_scratch_table(
            fingerprints.withColumn("row_no", monotonically_increasing_id())
        )
    edges = build_fingerprint_edges(fingerprints, max_distance, shard_size)
    components = connected_components(edges).select("node AS fingerprint", "component")
    members = components.join_to(
        fingerprints, ["fingerprint"], spread_by=["row_no"], how="left"
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    groups = LookupTable.of(
        members.groupBy("component")
        .agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_no)) AS keeper"),
            count("*").alias("group_size"),
        )
        .where("group_size > 1")
        .selectExpr(
            "component",
            "group_size",
            "keeper.doc_id AS first",
            "keeper.row_no AS stays",
        )
    )
    return groups.join_to(
        members, ["component"], spread_by=["row_no"], how="left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "ifnull(first, doc_id) AS component_id",
        "ifnull(group_size, 1) AS group_size",
        "ifnull(row_no = stays, true) AS kept",
        "content_hash",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` using ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, **options))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id``, ``content_hash`` and SimHash ``fingerprint`` of each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, content_hash, text in rows:
            yield doc_id, content_hash, _compute_simhash(text, shingle_words)

    return map_rows(
        select_documents(docs),
        fingerprint_rows,
        "doc_id long, content_hash long, fingerprint long",
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connectivity as all near-duplicate pairs.

    Each task reduces its verified pairs to a spanning forest, so the edge count grows linearly
    with the size of a near-duplicate group. A shard holds at most ``shard_size`` fingerprints,
    or ``256 ** max_distance`` once it cannot be split further.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "Fingerprints are only sure to share a byte up to a distance of 7."
        )
    shards = (
        _assign_shards(fingerprints.select("fingerprint"), max_distance, shard_size)
        .groupBy("mask", "anchor")
        .agg(collect_set("fingerprint").alias("members"))
        .where("size(members) > 1")
    )
    search = partial(_search_shards, max_distance)
    return map_batches(shards.drop("anchor"), search, "source long, target long")


def _compute_simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count).view(np.int64).item()


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` to shards keyed by byte ``mask`` and masked value (``anchor``)."""
    finalised_entries = []
    pending, masks = fingerprints.selectExpr("fingerprint", "0L AS mask"), {0}
    while True:
        refined_masks = {
            mask: _refine_mask(mask, max_distance) for mask in sorted(masks)
        }
        map_args = ", ".join(
            f"{mask}L, array({_to_long_literals(children)})"
            for mask, children in refined_masks.items()
        )
        entries = (
            pending.distinct()
            .selectExpr("fingerprint", f"explode(map({map_args})[mask]) AS mask")
            .selectExpr("mask", "fingerprint & mask AS anchor", "fingerprint")
        )
        masks = {mask for children in refined_masks.values() for mask in children}
        masks = {
            mask for mask in masks if len(_unmasked_positions(mask)) > max_distance
        }
        shard_sizes = (
            entries.where(col("mask").isin(*masks)).groupBy("mask", "anchor").count()
        )
        oversized_shards = LookupTable.of(shard_sizes.where(f"count > {shard_size}"))
        if not oversized_shards.count:
            return reduce(DataFrame.unionByName, finalised_entries, entries)
        flagged_entries = write_scratch_table(
            oversized_shards.join_to(
                entries, ["mask", "anchor"], ["fingerprint"], "left"
            )
        )
        finalised_entries.append(flagged_entries.where("count IS NULL").drop("count"))
        pending = flagged_entries.where("count IS NOT NULL").select(
            "fingerprint", "mask"
        )


def _to_long_literals(numbers: list[int]) -> str:
    return ", ".join(f"{number}L" for number in numbers)


def _to_byte_matrix(numbers: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(numbers, np.int64)
        .view(np.uint8)
        .reshape(-1, _FINGERPRINT_BYTES)
    )


def _unmasked_positions(mask: int) -> np.ndarray:
    return np.flatnonzero(_to_byte_matrix(np.array([mask])) == 0)


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return ``max_distance + 1`` masks, each extending ``mask`` by one block of unmasked bytes."""
    blocks = np.array_split(_unmasked_positions(mask), max_distance + 1)
    refined_masks = _to_byte_matrix(np.full(len(blocks), mask))
    for mask_bytes, block in zip(refined_masks, blocks):
        mask_bytes[block] = 0xFF
    return refined_masks.view(np.int64).ravel().tolist()


def _search_shards(max_distance: int, batches: Batches) -> Batches:
    for shards in rebatch(batches, _SHARD_BATCH_BYTES):
        members = shards["members"].combine_chunks()
        fingerprints = members.flatten().to_numpy()
        shard_ids = np.repeat(
            np.arange(len(members)), members.value_lengths().to_numpy()
        )
        # Anchor bytes are identical within a shard and need no indexing. Index one anyway if a
        # near-duplicate pair could otherwise differ in every indexed byte.
        is_indexed = _to_byte_matrix(shards["mask"].to_numpy()) == 0
        underindexed_shards = np.flatnonzero(is_indexed.sum(axis=1) <= max_distance)
        is_indexed[
            underindexed_shards, is_indexed[underindexed_shards].argmin(axis=1)
        ] = True
        min_shared_bytes = (is_indexed.sum(axis=1) - max_distance)[shard_ids]

        roots = np.arange(len(fingerprints))
        for left, right, shared_bytes in _count_shared_bytes(
            fingerprints, shard_ids, is_indexed[shard_ids]
        ):
            is_candidate = shared_bytes >= min_shared_bytes[left]
            left = left[is_candidate]
            right = right[is_candidate]
            hamming_distance = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            )
            is_match = hamming_distance <= max_distance
            roots = merge_component_labels(roots, left[is_match], right[is_match])
        has_parent = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {
                "source": fingerprints[roots[has_parent]],
                "target": fingerprints[has_parent],
            }
        )


def _count_shared_bytes(
    fingerprints: np.ndarray, shard_ids: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of entry pairs that share a posting list, with the number of lists shared."""
    entry_ids, positions = np.nonzero(is_indexed)
    keys = (
        shard_ids[entry_ids] * _FINGERPRINT_BYTES + positions
    ) * 256 + _to_byte_matrix(fingerprints)[entry_ids, positions]
    order = np.argsort(keys, kind="stable")
    posting_lists = entry_ids[order]
    ranks = np.argsort(order)
    successor_counts = np.searchsorted(keys[order], keys, side="right") - ranks - 1

    entry_batch_ids = (
        np.cumsum(np.bincount(entry_ids, successor_counts)) // _PAIR_BATCH_SIZE
    )
    batch_boundaries = np.flatnonzero(np.diff(entry_batch_ids[entry_ids])) + 1
    for postings in np.split(np.arange(len(entry_ids)), batch_boundaries):
        counts = successor_counts[postings]
        left = np.repeat(entry_ids[postings], counts)
        successor_offsets = ranks[postings] + 1 - (np.cumsum(counts) - counts)
        right = posting_lists[
            np.repeat(successor_offsets, counts) + np.arange(len(left))
        ]
        pair_keys, shared_bytes = np.unique(
            left * len(fingerprints) + right, return_counts=True
        )
        yield *np.divmod(pair_keys, len(fingerprints)), shared_bytes
