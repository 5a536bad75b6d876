"""Tag usage reports: weekly trends, top tags per category, spelling variants and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, explode, expr, lit

from postyard.functions.cleaning import distinct_tags
from postyard.functions.utc import utc_day
from postyard.operators.keys import top_per_group
from postyard.operators.records import read_posts
from postyard.operators.skew import (
    TwoPhaseAggregate,
    LookupTable,
    with_group_aggregates,
)
from postyard.operators.tag_sets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    count_tags,
    extract_post_tags,
)


def compute_weekly_trends(messages: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top tags by week-over-week gain in distinct posts. Weeks start on Monday."""
    tag_window = "OVER (PARTITION BY tag ORDER BY week_start)"
    previous_posts = (
        f"if(lag(week_start) {tag_window} = week_start - 7, lag(posts) {tag_window}, 0)"
    )
    gains = (
        read_posts(messages, "tag_list")
        .withColumns({"day": utc_day("msg_time"), "tags": distinct_tags("tag_list")})
        .selectExpr(
            "day - weekday(day) AS week_start", "unique_id", "explode(tags) AS tag"
        )
        .groupBy("week_start", "tag")
        .agg(expr("count(DISTINCT unique_id) AS posts"))
        .selectExpr("*", f"{previous_posts} AS previous_posts")
        .selectExpr("*", "posts - previous_posts AS gain")
    )
    ranked = top_per_group(gains, ["week_start"], "gain DESC, tag", top_n)
    return ranked.select(
        "week_start", "position", "tag", "posts", "previous_posts", "gain"
    )


def get_top_tags(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's most frequent tags with their share of its posts."""
    # Add a null tag to every post. Its row holds the category total and survives the top-N filter.
    tags = explode(array_append(distinct_tags("tag_list"), lit(None).cast("string")))
    counts = (
        posts.select("category", tags.alias("tag"))
        .groupBy("category", "tag")
        .agg(expr("count(*) AS posts"))
    )
    return (
        top_per_group(counts, ["category"], "posts DESC, tag NULLS FIRST", top_n + 1)
        .selectExpr(
            "category",
            "position - 1 AS position",
            "tag",
            "posts",
            "posts / max(posts) OVER (PARTITION BY category) AS share",
        )
        .where("position > 0")
    )


def find_spelling_variants(posts: DataFrame) -> DataFrame:
    """Return tags that differ only in case or padding, with their most frequent spelling."""
    spellings = (
        count_tags(extract_post_tags(posts))
        .selectExpr("tag", "lower(trim(tag)) AS folded", "posts")
        .where("folded != ''")
    )
    variant_stats = with_group_aggregates(
        spellings,
        ["folded"],
        ["tag"],
        spellings=TwoPhaseAggregate("sum", "1L"),
        best=TwoPhaseAggregate("min", "struct(-posts AS rarity, tag)"),
    )
    return variant_stats.where("spellings > 1").selectExpr(
        *spellings.columns, "best.tag AS preferred"
    )


def compute_pair_lift(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Compute the lift of tag pairs that co-occur in at least ``min_posts`` posts."""
    post_tags = extract_post_tags(posts)
    frequent_tags = LookupTable.of(count_tags(post_tags, min_posts))
    pairs = find_frequent_pairs(post_tags, frequent_tags, min_posts)
    for side, other_side in ["ab", "ba"]:
        counts = frequent_tags.select(f"tag AS tag_{side}", f"posts AS posts_{side}")
        pairs = counts.join_to(pairs, [f"tag_{side}"], spread_by=[f"tag_{other_side}"])
    lift = f"double(together) * {_count_tagged_posts(posts)} / (double(posts_a) * posts_b) AS lift"
    return pairs.selectExpr("tag_a", "tag_b", "together", "posts_a", "posts_b", lift)


def find_frequent_tag_sets(
    posts: DataFrame,
    min_posts: int = 3,
    support_denominator: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent tag itemsets with their support.

    An itemset must occur in at least ``min_posts`` posts and in at least
    ``1 / support_denominator`` of all tagged posts.
    """
    total = _count_tagged_posts(posts)
    min_support_count = max(min_posts, -(-total // support_denominator))
    itemsets = find_frequent_itemsets(
        extract_post_tags(posts), min_support_count, max_size
    )
    return itemsets.selectExpr("*", f"try_divide(posts, {total}) AS support")


def _count_tagged_posts(posts: DataFrame) -> int:
    return posts.where("btrim(tag_list, ',') != ''").count()
