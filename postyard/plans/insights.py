"""Plans that run analytics and train models on posts and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postyard.models.communities import find_communities
from postyard.models.predictions import predict_categories, predict_followers
from postyard.models.related import find_related
from postyard.models.suggestions import suggest_tags, drop_held_out_tags
from postyard.models.tag_rank import rank_tags
from postyard.models.topics import fit_topics
from postyard.reports import posts, tags
from postyard.sources.snapshot import load


def daily_category_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day post and follower totals for each category.

    Each post is counted using its latest message as of that day, and is carried forward on days
    without a message.
    """
    return posts.compute_daily_snapshots(load(spark, data_dir, "post_messages"))


def category_media_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored posts by category and media type, with subtotals.

    Provides a single dashboard table of posts, followers, tags and downloads at every grouping level.
    """
    return posts.build_media_cube(load(spark, data_dir, "batch_posts"))


def top_posts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by follower count in each category.

    Only each post's latest message is used, so duplicates and stale counts do not affect the ranking.
    """
    return posts.get_top_posts(load(spark, data_dir, "post_messages"))


def followers_by_tag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of follower counts for each tag count.

    Shows whether posters with a large following tag differently. The quantiles are exact.
    """
    return posts.compute_follower_distribution(load(spark, data_dir, "batch_posts"))


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pending downloads along the storage folder hierarchy.

    Reposts share images, so the backlog is measured in distinct pending images rather than posts.
    """
    return posts.compute_folder_backlog(load(spark, data_dir, "batch_posts"))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of posts connected by shared images.

    A repost has its own id, so it cannot be detected by key. Edits can transitively link several
    images into one group.
    """
    return posts.group_by_shared_images(
        load(spark, data_dir, "post_messages"), load(spark, data_dir, "batch_posts")
    )


def tag_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty fastest-growing tags for each week.

    A post counts once per week, so duplicate messages cannot make a tag trend.
    """
    return tags.compute_weekly_trends(load(spark, data_dir, "post_messages"))


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each category.

    ``share`` is the fraction of the category's posts that have the tag, which makes small and large
    categories comparable.
    """
    return tags.get_top_tags(load(spark, data_dir, "stream_posts"))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tags that differ only in case or surrounding whitespace to a canonical spelling.

    Cleaning splits tag lists without trimming or case folding. Join on this table to merge the
    variants.
    """
    return tags.find_spelling_variants(load(spark, data_dir, "batch_posts"))


def tag_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of tag pairs: how much more often they co-occur than expected by chance.

    A lift above 1 distinguishes associated tags from those that are merely both popular.
    """
    return tags.compute_pair_lift(load(spark, data_dir, "batch_posts"))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags.

    An itemset must appear on at least three posts and at least 0.1% of tagged posts.
    """
    return tags.find_frequent_tag_sets(load(spark, data_dir, "stream_posts"))


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank in the tag co-occurrence graph.

    Unlike a plain count, the score favours tags linked to many other well-connected tags.
    """
    return rank_tags(load(spark, data_dir, "batch_posts"))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the tag co-occurrence graph.

    Communities are derived from tags alone, so they can reveal themes that the categories miss.
    """
    return find_communities(load(spark, data_dir, "batch_posts"))


def related_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five posts with similar tags for each post.

    Two posts are related if they share at least two tags and their tag sets have a Jaccard
    similarity of at least 0.5.
    """
    return find_related(load(spark, data_dir, "batch_posts"))


def tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five additional tags for each post, training without the held-out tags.

    The last tag is held out from every fifth post with three or more tags, so the suggestions can
    be evaluated against it.
    """
    return suggest_tags(drop_held_out_tags(load(spark, data_dir, "batch_posts")))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's category and return it alongside the stored category.

    Imputes missing categories and highlights likely mislabelled posts. Every fifth post is held out
    of training, so accuracy can be measured on each run.
    """
    return predict_categories(load(spark, data_dir, "batch_posts"))


def follower_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's follower count on a log scale.

    Imputes counts that could not be parsed during cleaning. Every fifth post is held out of
    training to measure the prediction error.
    """
    return predict_followers(load(spark, data_dir, "batch_posts"))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top terms and each post's topic distribution, distinguished by ``kind``.

    The model is fitted on titles and descriptions only, with more topics than there are categories.
    """
    batch_posts = load(spark, data_dir, "batch_posts")
    model = fit_topics(batch_posts)
    topics = model.describe(batch_posts).selectExpr("'topic' AS kind", "*")
    topic_distributions = model.mixes(batch_posts).selectExpr("'post' AS kind", "*")
    return topics.unionByName(topic_distributions, allowMissingColumns=True)
