"""Tests comparing the generic operators with pure Python implementations on random data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from postyard.operators import keys, tag_sets
from postyard.operators.components import connected_components
from postyard.operators.ordered import merge_spans, with_running_aggregates
from postyard.operators.skew import (
    TwoPhaseAggregate,
    LookupTable,
    salted_join,
    with_group_aggregates,
)
from postyard.schemas import LONG, TEXT, TIMESTAMP, build_schema
from postyard.session import setting
from tests.comparing import values
from tests.samples import make_timestamp, make_df

KEYED_SCHEMA = build_schema(key=TEXT, place=LONG, amount=LONG)


@pytest.fixture(scope="module")
def skewed() -> list[dict]:
    rng = random.Random(2)
    key_values = ["hot"] * 10 + [None, "", *"abcdefghijklmnopqr"]
    return [
        {
            "key": rng.choice(key_values),
            "place": position,
            "amount": rng.randrange(-50, 50),
        }
        for position in sorted(rng.sample(range(-1000, 1000), 300))
    ]


def test_latest_and_earliest_per_key_return_complete_rows(spark, skewed):
    df = make_df(spark, skewed, KEYED_SCHEMA)
    latest = {row["key"]: (row["place"], row["amount"]) for row in skewed}
    earliest = {row["key"]: (row["place"], row["amount"]) for row in reversed(skewed)}
    for deduplicate, expected in [
        (keys.latest_per_key, latest),
        (keys.earliest_per_key, earliest),
    ]:
        deduplicated_df = deduplicate(df, ["key"], ["place"])
        assert values(deduplicated_df, "place", "amount") == sorted(expected.values())


def test_enforce_unique_key_splits_insertable_and_conflicting_rows(spark):
    incoming_keys = ["a", None, "b", "a", "stored", "stored", None]
    incoming_df = make_df(
        spark,
        [{"key": key, "place": n} for n, key in enumerate(incoming_keys)],
        KEYED_SCHEMA,
    )
    existing_df = make_df(spark, [{"key": "stored"}], KEYED_SCHEMA)
    insertable_df, conflicts_df = keys.enforce_unique_key(
        incoming_df, existing_df, "key", "place"
    )
    assert values(insertable_df, "place") == [0, 2]
    assert values(conflicts_df, "place", "reason", "kept") == [
        (1, "null_key", None),
        (3, "repeat", 0),
        (4, "already_stored", None),
        (5, "already_stored", None),
        (6, "null_key", None),
    ]


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("block_bits", [(), (0, 3), (6,), (4, 4), (20, 20)])
def test_running_aggregates_are_independent_of_block_size(
    spark, skewed, by, block_bits
):
    expected = []
    for row in skewed:
        group = [other for other in skewed if not by or other["key"] == row["key"]]
        preceding = [
            other["amount"] for other in group if other["place"] < row["place"]
        ]
        following = [
            other["amount"] for other in group if other["place"] > row["place"]
        ]
        expected.append(
            (
                row["place"],
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
        )
    sum_agg = {"total": TwoPhaseAggregate("sum", "amount")}
    min_agg = {"lowest": TwoPhaseAggregate("min", "amount")}
    result_df = with_running_aggregates(
        make_df(spark, skewed, KEYED_SCHEMA), "place", by, sum_agg, min_agg, block_bits
    )
    assert values(result_df, "place", "total", "lowest") == expected


def test_merge_spans_max_gap_is_inclusive(spark):
    minutes = [(0, 50), (10, 20), (51, 51), (53, 60), (53, 54)]
    rows = [
        {"span_start": make_timestamp(start), "span_end": make_timestamp(end)}
        for start, end in minutes
    ]
    spans_df = make_df(
        spark, rows, build_schema(span_start=TIMESTAMP, span_end=TIMESTAMP)
    )
    merged_df = merge_spans(spans_df, [], 60_000_000, "count(*) AS spans")
    assert values(merged_df, *merged_df.columns) == [
        (make_timestamp(0), make_timestamp(51), 3),
        (make_timestamp(53), make_timestamp(60), 2),
    ]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    df = make_df(spark, skewed, KEYED_SCHEMA)
    lookup_rows = [
        {"key": key, "note": n}
        for n, key in enumerate(["hot", "hot", "a", None, "unused"])
    ]
    lookup_df = make_df(spark, lookup_rows, build_schema(key=TEXT, note=LONG))
    expected_df = df.join(lookup_df, "key", how)
    salted_df = salted_join(df, lookup_df, ["key"], ["place"], how)
    assert values(salted_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_group_aggregates_match_window_function(spark, skewed):
    df = make_df(spark, skewed, KEYED_SCHEMA)
    result_df = with_group_aggregates(
        df, ["key"], ["place"], total=TwoPhaseAggregate("sum", "amount")
    )
    window_expr = "if(key IS NULL, NULL, sum(amount) OVER (PARTITION BY key))"
    assert values(result_df, "place", "total") == values(df, "place", window_expr)


@pytest.mark.parametrize("batch_bytes", [100, 1 << 20])
def test_chain_and_star_graphs_form_one_component_each(spark, batch_bytes):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(60)]
    star = [("s", f"s{n}") for n in range(30)] * 2
    rows = [
        {"source": a, "target": b} for a, b in [*chain, *star, ("p1", "p"), ("x", "x")]
    ]
    edges_df = make_df(spark, rows, build_schema(source=TEXT, target=TEXT))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = values(
            connected_components(edges_df, batch_bytes).rows,
            "left(node, 1)",
            "component",
        )
    assert Counter(actual) == {("c", "c0"): 61, ("s", "s"): 31, ("p", "p"): 2}


@pytest.mark.usefixtures("no_broadcast")
def test_frequent_itemset_counts_include_long_tag_lists(spark):
    rng = random.Random(3)
    tags = [f"t{n}" for n in range(90)]
    tag_lists = [tags, tags, *[rng.sample(tags, 5) for _ in range(60)]]
    rows = [
        {"unique_id": str(n), "tag_list": ",".join(post_tags)}
        for n, post_tags in enumerate(tag_lists)
    ]
    post_tags_df = tag_sets.extract_post_tags(
        make_df(spark, rows, build_schema(unique_id=TEXT, tag_list=TEXT))
    )
    counts = Counter(
        itemset
        for post_tags in tag_lists
        for size in (2, 3)
        for itemset in combinations(sorted(post_tags), size)
    )
    expected = {itemset: support for itemset, support in counts.items() if support >= 3}

    itemsets_df = tag_sets.find_frequent_itemsets(post_tags_df, min_posts=3, max_size=3)
    assert dict(values(itemsets_df, "split(tag_set, ',')", "posts")) == expected
    pairs_df = tag_sets.find_frequent_pairs(
        post_tags_df, LookupTable.of(tag_sets.count_tags(post_tags_df, 3)), 3
    )
    assert values(pairs_df, "array(tag_a, tag_b)", "together") == sorted(
        (itemset, support) for itemset, support in expected.items() if len(itemset) == 2
    )
