"""Post metrics by category, tag count and storage folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postyard.functions.utc import utc_day
from postyard.operators.components import connected_components
from postyard.operators.keys import latest_per_key, top_per_group
from postyard.operators.ordered import with_running_aggregates
from postyard.operators.records import clean_follower_count, read_posts
from postyard.operators.skew import TwoPhaseAggregate, with_group_aggregates
from postyard.session import materialize

# Any other image_src value is empty or a placeholder.
_IS_IMAGE_URL = "startswith(image_src, 'https://')"


def compute_daily_snapshots(messages: DataFrame) -> DataFrame:
    """Compute end-of-day post and follower totals per category for each day with messages.

    Totals are running sums of deltas, so a post adds no work on days when it is carried forward.
    """
    followers = "bigint(ifnull(follower_count, 0)) AS followers"
    posts = clean_follower_count(
        read_posts(messages, "category", "follower_count")
    ).select(
        "unique_id",
        utc_day("msg_time").alias("day"),
        expr(f"struct(log_offset, category, {followers}) AS state"),
    )
    window_template = "OVER (PARTITION BY unique_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    deltas = materialize(
        posts.groupBy("unique_id", "day")
        .agg(expr("max(state) AS state"))
        .selectExpr(
            "day",
            f"max(state) {window_template.format('CURRENT ROW')} AS new",
            f"max(state) {window_template.format('1 PRECEDING')} AS old",
        )
        .selectExpr(
            "day",
            "stack(2, new.category, 1, new.followers,"
            " old.category, -int(old IS NOT NULL), -ifnull(old.followers, 0))"
            " AS (category, posts, followers)",
        )
        .groupBy("category", "day")
        .agg(expr("sum(posts) AS posts"), expr("sum(followers) AS followers"))
    )
    category_window = "OVER (PARTITION BY category ORDER BY day)"
    return (
        deltas.selectExpr(
            "category",
            "day",
            f"lead(day) {category_window} AS next_day",
            f"sum(posts) {category_window} AS posts",
            f"sum(followers) {category_window} AS followers",
        )
        .where("posts > 0")
        .withColumn("days", deltas.selectExpr("collect_set(day)").scalar())
        .selectExpr(
            "explode(filter(days, d -> d >= day AND ifnull(d < next_day, true))) AS report_day",
            "category",
            "posts",
            "followers",
        )
    )


def build_media_cube(batch_posts: DataFrame) -> DataFrame:
    """Aggregate posts by category and media type; ``level`` marks subtotals and the grand total."""
    base_aggregates = batch_posts.groupBy("category", "is_image_or_video").agg(
        expr("count(*) AS posts"),
        expr("sum(follower_count) AS followers"),
        expr("count(follower_count) AS with_followers"),
        expr("sum(tag_list_count) FILTER (WHERE tag_list_count >= 0) AS tags"),
        expr("count_if(tag_list_count >= 0) AS with_tags"),
        expr("count_if(downloaded = 1) AS downloaded"),
    )
    return (
        base_aggregates.cube("category", "is_image_or_video")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'both', 'category', 'media', 'total') AS level"
            ),
            expr("sum(posts) AS posts"),
            expr("sum(followers) AS followers_sum"),
            expr("try_divide(sum(followers), sum(with_followers)) AS followers_avg"),
            expr("try_divide(sum(tags), sum(with_tags)) AS tags_avg"),
            expr("sum(downloaded) AS downloaded_posts"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def get_top_posts(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's top posts by follower count, using each post's latest message."""
    fields = ["category", "title", "follower_count"]
    posts = read_posts(messages, *fields).select("unique_id", "log_offset", *fields)
    latest = clean_follower_count(latest_per_key(posts, ["unique_id"], ["log_offset"]))
    return top_per_group(
        latest.where("follower_count IS NOT NULL"),
        ["category"],
        "follower_count DESC, unique_id",
        top_n,
    ).select("category", "position", "unique_id", "title", "follower_count")


def compute_follower_distribution(batch_posts: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of followers per tag count.

    Quantiles come from cumulative counts of distinct values, so no group is collected in memory.
    """
    # Replace null follower counts with a sentinel that sorts last and has no weight in the ranking.
    value_counts = batch_posts.groupBy(
        "tag_list_count", expr(f"ifnull(follower_count, {2**31}) AS value")
    ).agg(expr("count(*) AS posts"), expr("count(follower_count) AS known"))
    non_null_count = TwoPhaseAggregate("sum", "known")
    ranked = with_running_aggregates(
        value_counts,
        "value",
        ["tag_list_count"],
        before={"below": non_null_count},
        after={"above": non_null_count},
    ).selectExpr(
        *value_counts.columns,
        "ifnull(below, 0) AS first_rank",
        "ifnull(below, 0) + known + ifnull(above, 0) - 1 AS top_rank",
    )

    def build_quantile_expr(fraction: str) -> str:
        lower, upper = (
            f"max(value) FILTER (WHERE known > 0 AND first_rank <= {round_fn}({fraction} * top_rank))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + double({fraction} * max(top_rank) % 1) * ({upper} - {lower})"

    return ranked.groupBy("tag_list_count").agg(
        expr("sum(posts) AS posts"),
        expr("sum(known) AS known"),
        expr(
            "try_divide(double(sum(decimal(value) * known)), sum(known)) AS mean_followers"
        ),
        expr(f"{build_quantile_expr('0.5')} AS median_followers"),
        expr(f"{build_quantile_expr('0.9')} AS p90_followers"),
    )


def compute_folder_backlog(batch_posts: DataFrame) -> DataFrame:
    """Count posts, pending downloads and distinct pending images per folder in the storage tree.

    Posts whose location is not an absolute path are counted under the folder ``''``.
    """
    path_segments = "array_remove(split(save_location, '/'), '')"
    post_paths = batch_posts.selectExpr(
        f"if(startswith(save_location, '/'), {path_segments}, NULL) AS path",
        "NOT downloaded <=> 1 AS pending",
        f"if(NOT downloaded <=> 1 AND {_IS_IMAGE_URL}, image_src, NULL) AS image",
    )
    return (
        post_paths.selectExpr("*", "posexplode_outer(path)")
        .groupBy(
            expr(
                "ifnull('/' || array_join(slice(path, 1, pos + 1), '/'), '') AS folder"
            ),
            expr("ifnull(pos + 1, 0) AS depth"),
        )
        .agg(
            expr("count(*) AS posts"),
            expr("count_if(pending) AS pending"),
            expr("count(DISTINCT image) AS pending_images"),
        )
    )


def group_by_shared_images(messages: DataFrame, batch_posts: DataFrame) -> DataFrame:
    """Group posts into connected components by shared images, labeled by their smallest post id."""
    columns = ["unique_id", f"if({_IS_IMAGE_URL}, image_src, NULL) AS image"]
    log_images = read_posts(messages, "image_src").selectExpr(*columns)
    post_images = materialize(
        log_images.union(batch_posts.selectExpr(*columns)).distinct()
    )
    # Link each post to one representative per image to connect them without generating all pairs.
    edges = with_group_aggregates(
        post_images.where("image IS NOT NULL"),
        ["image"],
        ["unique_id"],
        target=TwoPhaseAggregate("min", "unique_id"),
    ).selectExpr("unique_id AS source", "target")
    components = connected_components(edges).rows
    groups = with_group_aggregates(
        components, ["component"], ["node"], group_size=TwoPhaseAggregate("sum", "1L")
    )
    return (
        post_images.select("unique_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "unique_id"), "unique_id", "left")
        .selectExpr(
            "unique_id",
            "ifnull(component, unique_id) AS group_id",
            "ifnull(group_size, 1) AS group_size",
        )
    )
