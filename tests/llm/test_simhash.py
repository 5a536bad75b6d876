"""Tests for SimHash grouping against reference fingerprints and a brute-force pairwise search."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from postyard.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    nulls_last,
    generate_text,
    collect_dicts,
    table,
)


def compute_reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(fingerprints: set[int], edges) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in fingerprints}
    for source, target in edges:
        if target not in components[source]:
            components |= dict.fromkeys(
                merged := components[source] | components[target], merged
            )
    return components


def find_close_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    near_duplicates = [
        (n, f"{generate_text(n % 4, 600)} {generate_text(n, n % 7).upper()}")
        for n in range(60)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *near_duplicates,
        (70, "One"),
        (71, "one Two"),
        (72, "a b c d"),
    ]
    fingerprints = [compute_reference_fingerprint(row[1]) for row in rows]
    components = find_components(
        set(fingerprints), find_close_pairs(set(fingerprints), 2)
    )
    assert max(map(len, components.values())) > 2
    member_ids = [
        [row[0] for row, other in zip(rows, fingerprints) if other in components[fp]]
        for fp in fingerprints
    ]

    actual = collect_dicts(find_near_duplicates(table(spark, rows)))
    assert Counter(
        (
            row["doc_id"],
            row["fingerprint"] % 2**64,
            row["component_id"],
            row["group_size"],
        )
        for row in actual
    ) == Counter(
        (row[0], fp, min(members, key=nulls_last), len(members))
        for row, fp, members in zip(rows, fingerprints, member_ids)
    )
    assert sum(row["kept"] for row in actual) == len(set(components.values()))


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(0, 2048), (2, 2048), (2, 4), (3, 40)]
)
def test_index_sharding_preserves_connected_components(spark, distance, shard_size):
    rng, fingerprints = random.Random(distance), set()
    for bits in [range(64)] * 6 + [range(16), range(40, 64)]:
        centre = rng.getrandbits(64)
        flips = (rng.sample(bits, rng.randint(0, 4)) for _ in range(70))
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in flipped)) - 2**63 for flipped in flips
        }
    fingerprints_df = table(spark, [(value,) for value in fingerprints], "value long")
    edges_df = build_fingerprint_edges(
        fingerprints_df.selectExpr("value AS fingerprint"), distance, shard_size
    )
    actual = find_components(fingerprints, values(edges_df, "source", "target"))
    assert actual == find_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_deduplication_keeps_smallest_id_per_group(spark):
    docs_df = table(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (2, generate_text(1, 900)),
            (1, generate_text(1, 900).upper()),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert values(deduped_df, "doc_id") == [-5, 1, 1000, 1003, 1003, 1004, None]
