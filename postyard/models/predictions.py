"""Predict a post's category and follower count from its content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, concat, expr, lit

from postyard.models.blocks import Block, score_in_blocks
from postyard.models.features import (
    IS_HELD_OUT,
    extract_post_words,
    extract_tag_terms,
    with_features,
)
from postyard.operators.skew import LookupTable
from postyard.session import cached, write_with_metrics, write_scratch_table

# Additive smoothing: the pseudocount added to every (term, category) pair.
_SMOOTHING = 0.03

# Sum log probabilities as integer multiples of this unit so that totals are order-independent.
_SCORE_UNIT = 1e-6

# The ridge penalty shrinks weights toward zero, with its strength given as a number of posts.
_NUM_FOLLOWER_FEATURES = 2**16
_RIDGE_POSTS = 50

# Run the regression to convergence. MLlib requires an iteration limit, so use the maximum.
_TOLERANCE = 1e-4
_NO_LIMIT = 2**31 - 1


def predict_categories(batch_posts: DataFrame) -> DataFrame:
    """Predict each post's category using naive Bayes on its words and tags.

    ``role`` is unlabelled for posts without a category, test for held-out posts, and train
    otherwise. The model is a table keyed by term and category, so neither has a cardinality limit.
    Each post gets the most likely category among those seen with any of its terms, falling back to
    the most frequent category.
    """
    role_sql = f"""
        CASE WHEN ifnull(category, '') = '' THEN 'unlabelled'
             WHEN {IS_HELD_OUT} THEN 'test'
             ELSE 'train' END AS role"""
    terms = concat(extract_post_words(), array_distinct(extract_tag_terms())).alias(
        "terms"
    )
    posts = write_scratch_table(
        batch_posts.select("unique_id", expr(role_sql), "category", terms)
    )
    train = posts.where("role = 'train'").selectExpr("category AS guess", "terms")
    category_stats = LookupTable.of(
        train.groupBy("guess").agg(
            expr("count(*) AS posts"), expr("sum(size(terms)) AS size")
        ),
        commonest="min(struct(-posts, guess)).guess",
    )
    counts = (
        train.selectExpr("guess", "explode(terms) AS term")
        .groupBy("term", "guess")
        .count()
    )
    support_sql = f"bigint(log1p(count / {_SMOOTHING}D) / {_SCORE_UNIT}) AS support"
    weights, metrics = write_with_metrics(
        category_stats.join_to(counts, ["guess"], spread_by=["term"])
        .groupBy("term")
        .agg(
            expr(
                f"collect_list(struct(guess, {support_sql}, ln(posts) AS prior, size)) AS uses"
            )
        ),
        terms="count(*)",
    )
    total_pseudocount = _SMOOTHING * max(metrics["terms"], 1)
    cost_sql = (
        f"transform(uses.size, size -> log1p(size / {total_pseudocount}D)) AS cost"
    )
    model = weights.selectExpr(
        "term", "uses.guess AS targets", "uses.support", "uses.prior", cost_sql
    )

    post_terms = posts.groupBy("unique_id").agg(
        expr("flatten(collect_list(terms)) AS terms")
    )
    scored = score_in_blocks(
        write_scratch_table(post_terms),
        model,
        _predict_top_category,
        "unique_id string, guess string",
    )
    predicted = coalesce("guess", lit(category_stats.measures["commonest"])).alias(
        "predicted_category"
    )
    return posts.join(scored, "unique_id", "left").select(
        "unique_id", "role", "category", predicted
    )


def _predict_top_category(block: Block) -> Iterator[list]:
    """Yield the highest-scoring category for each post with a known term.

    Ties go to the last category. ``cost`` is a category's penalty per known term, whether or not
    the term was seen with that category.
    """
    support = block.entries("support")
    term_counts = np.bincount(block.use_post)
    prior, cost = np.zeros((2, len(block.targets)))
    prior[block.target], cost[block.target] = block.entries("prior"), block.entries(
        "cost"
    )
    for step in block.steps():
        post_idx, category_idx, total = block.sums(step, support)
        score = (
            prior[category_idx]
            + total * _SCORE_UNIT
            - term_counts[post_idx] * cost[category_idx]
        )
        starts = np.flatnonzero(np.diff(post_idx, prepend=-1))
        max_score = np.repeat(
            np.maximum.reduceat(score, starts), np.diff(starts, append=len(post_idx))
        )
        best_idx = np.maximum.reduceat(
            np.where(score == max_score, category_idx, -1), starts
        )
        yield [
            block.posts["unique_id"].take(post_idx[starts]),
            block.targets.take(best_idx),
        ]


def predict_followers(batch_posts: DataFrame) -> DataFrame:
    """Predict log10(1 + followers) for each post using ridge regression on its content.

    ``role`` is unknown for posts with a null or negative follower count, test for held-out posts,
    and train otherwise.
    """
    role_sql = f"""
        CASE WHEN ifnull(follower_count, -1) < 0 THEN 'unknown'
             WHEN {IS_HELD_OUT} THEN 'test'
             ELSE 'train' END AS role"""
    label_sql = (
        "if(follower_count >= 0, log10(1D + follower_count), NULL) AS actual_log"
    )
    tag_count_sql = "size(split(ifnull(tag_list, ''), ','))"
    metadata_terms = expr(
        f"""array('category=' || lower(trim(ifnull(category, ''))),
                  'media=' || lower(trim(ifnull(is_image_or_video, ''))),
                  'tags=' || {tag_count_sql}, 'tag_doublings=' || floor(log2({tag_count_sql})))"""
    )
    terms = concat(extract_post_words(), extract_tag_terms(), metadata_terms)
    posts = with_features(
        batch_posts.selectExpr("*", role_sql, label_sql), terms, _NUM_FOLLOWER_FEATURES
    )
    with cached(
        posts.where("role = 'train'").select("features", "actual_log")
    ) as train:
        prediction_sql = "double(NULL)"
        if train_count := train.count():
            regression = LinearRegression(
                labelCol="actual_log",
                regParam=_RIDGE_POSTS / train_count,
                standardization=False,
                solver="l-bfgs",
                tol=_TOLERANCE,
                maxIter=_NO_LIMIT,
            )
            posts, prediction_sql = (
                regression.fit(train).transform(posts),
                "round(prediction, 6)",
            )
    return posts.selectExpr(
        "unique_id", "role", "actual_log", f"{prediction_sql} AS predicted_log"
    )
