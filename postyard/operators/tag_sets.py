"""Level-wise frequent itemset mining over post tags (Apriori; Agrawal and Srikant, 1994)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postyard.functions.cleaning import distinct_tags
from postyard.operators.skew import LookupTable
from postyard.session import materialize

# Long tag lists are split into chunks with this many prefix tags each, to spread them across tasks.
_PREFIX_TAGS_PER_CHUNK = 64


def extract_post_tags(posts: DataFrame) -> DataFrame:
    """Return ``(unique_id, tags)`` with each post's distinct non-empty tags."""
    return posts.select("unique_id", distinct_tags("tag_list").alias("tags"))


def count_tags(post_tags: DataFrame, min_posts: int = 1) -> DataFrame:
    """Return ``(tag, posts)`` for tags that appear on at least ``min_posts`` posts."""
    grouped_tags = post_tags.selectExpr("explode(tags) AS tag").groupBy("tag")
    return grouped_tags.agg(expr("count(*) AS posts")).where(f"posts >= {min_posts}")


def find_frequent_pairs(
    post_tags: DataFrame, frequent_tags: LookupTable, min_posts: int
) -> DataFrame:
    """Return ``(tag_a, tag_b, together)`` for sorted tag pairs on at least ``min_posts`` posts.

    Pairs from short lists are counted map-side. Long lists are first pruned to ``frequent_tags``,
    since no other tag can be in a frequent pair, and then distributed across tasks.
    """
    is_long = f"size(tags) > {_PREFIX_TAGS_PER_CHUNK}"
    short_lists = post_tags.where(f"NOT {is_long}").selectExpr(
        "sort_array(tags) AS tags", "1L AS weight"
    )
    return (
        _build_singleton_itemsets(
            short_lists.union(
                _build_tag_chunks(post_tags.where(is_long), frequent_tags)
            )
        )
        .selectExpr("tag_set AS tag_a", "explode(rest) AS tag_b", "weight")
        .groupBy("tag_a", "tag_b")
        .agg(expr("sum(weight) AS together"))
        .where(f"together >= {min_posts}")
    )


def find_frequent_itemsets(
    post_tags: DataFrame, min_posts: int, max_size: int
) -> DataFrame:
    """Return ``(tag_set, set_size, posts)`` for all frequent itemsets of 2 to ``max_size`` tags.

    ``min_posts`` is the minimum support. An itemset is encoded as its sorted, comma-separated tags.
    Only frequent itemsets are extended, and only with frequent tags, which avoids enumerating
    every subset of a long list.
    """
    chunks = materialize(
        _build_tag_chunks(post_tags, LookupTable.of(count_tags(post_tags, min_posts)))
    )
    prefixes = _build_singleton_itemsets(chunks)
    all_itemsets = None
    for size in range(2, max_size + 1):
        candidates = prefixes.selectExpr("*", "posexplode(rest)").selectExpr(
            "tag_set || ',' || col AS tag_set", "rest", "pos", "weight", "piece"
        )
        support_counts = candidates.groupBy("tag_set").agg(expr("sum(weight) AS posts"))
        frequent_itemsets = support_counts.where(f"posts >= {min_posts}")
        if size < max_size:
            lookup = LookupTable.of(frequent_itemsets)
            frequent_itemsets = lookup.rows
            prefixes = lookup.join_to(
                candidates, ["tag_set"], ["piece"], "left_semi"
            ).selectExpr(
                "tag_set", "slice(rest, pos + 2, size(rest)) AS rest", "weight", "piece"
            )
        level_itemsets = frequent_itemsets.selectExpr(
            "tag_set", f"{size} AS set_size", "posts"
        )
        all_itemsets = (
            level_itemsets
            if all_itemsets is None
            else all_itemsets.union(level_itemsets)
        )
    return all_itemsets


def _build_tag_chunks(post_tags: DataFrame, frequent_tags: LookupTable) -> DataFrame:
    """Chunk each post's sorted frequent tags, collapsing identical chunks into one weighted row.

    Chunks are small but expensive to process, so the partition count is set explicitly rather than
    derived from data size.
    """
    exploded_tags = post_tags.selectExpr("unique_id", "explode(tags) AS tag")
    return (
        frequent_tags.join_to(exploded_tags, ["tag"], ["unique_id"], "left_semi")
        .groupBy("unique_id")
        .agg(expr("sort_array(collect_list(tag)) AS tags"))
        .where("size(tags) > 1")
        .selectExpr(
            "tags",
            f"explode(sequence(1, size(tags), {_PREFIX_TAGS_PER_CHUNK})) AS start",
        )
        .groupBy(expr("slice(tags, start, size(tags)) AS tags"))
        .agg(expr("count(*) AS weight"))
        .repartition(post_tags.sparkSession.sparkContext.defaultParallelism, "tags")
    )


def _build_singleton_itemsets(chunks: DataFrame) -> DataFrame:
    """Build single-tag itemsets, with the subsequent tags in ``rest`` as candidate extensions."""
    return chunks.selectExpr(
        "*",
        "xxhash64(tags) AS piece",
        f"posexplode(slice(tags, 1, {_PREFIX_TAGS_PER_CHUNK}))",
    ).selectExpr(
        "col AS tag_set", "slice(tags, pos + 2, size(tags)) AS rest", "weight", "piece"
    )
