"""Weighted PageRank on the tag co-occurrence graph.

Edges are never materialized. Through each post, a tag receives the total contribution of the
post's tags minus its own, so an iteration is linear in the number of tag occurrences.

Intermediate scores are scaled by the number of tags, so their mean is 1.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postyard.operators.skew import LookupTable
from postyard.operators.tag_sets import extract_post_tags
from postyard.session import cached, write_with_metrics

_STEPS_PER_CHECK = 7
_MAX_CONVERGENCE_CHECKS = 50


def rank_tags(
    posts: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return ``(tag, strength, score)`` for every tag that co-occurs with another.

    Each score has a relative error of at most ``tolerance``. An edge's weight is the number of
    posts with both tags, and ``strength`` is a tag's weighted degree.
    """
    with cached(_explode_weighted_tags(posts)) as occurrences:
        strengths = occurrences.groupBy("tag").agg(
            expr("sum(weight * partners) AS strength")
        )
        scores = LookupTable.of(strengths, mean_strength="ifnull(avg(strength), 1)")
        # Relative strength is the exact solution without damping, so it is a good initial estimate.
        relative_strength = f"strength / {scores.measures['mean_strength']}D"
        initial_score = f"{1 - damping}D + {damping}D * {relative_strength}"
        scores = scores.select(
            "*", f"{initial_score} AS score", f"{initial_score} AS previous"
        )

        factors = _chebyshev_factors(damping)
        for _ in range(_MAX_CONVERGENCE_CHECKS):
            for _ in range(_STEPS_PER_CHECK):
                scores = scores.bounding(
                    _run_pagerank_step(occurrences, scores, damping, next(factors))
                )
            checkpoint, error = _write_with_error_bound(
                scores.rows, relative_strength, damping
            )
            if error <= tolerance:
                return checkpoint.selectExpr(
                    "tag", "strength", f"plain / {scores.count} AS score"
                )
            scores = scores.bounding(checkpoint)
    raise RuntimeError(f"The tag scores did not settle to within {tolerance}.")


def _explode_weighted_tags(posts: DataFrame) -> DataFrame:
    """Explode each distinct tag list into one row per tag, with its post count as ``weight``."""
    return (
        extract_post_tags(posts)
        .groupBy(expr("sort_array(tags) AS tags"))
        .agg(expr("count(*) AS weight"), expr("min(unique_id) AS post"))
        .where("size(tags) > 1")
        .repartition("post")
        .selectExpr(
            "post", "weight", "size(tags) - 1 AS partners", "explode(tags) AS tag"
        )
        .sortWithinPartitions("post")
    )


def _chebyshev_factors(damping: float) -> Iterator[float]:
    """Yield over-relaxation factors that cut iterations to a third (Golub and Varga, 1961)."""
    yield 1.0
    relaxation = 2.0
    while True:
        relaxation = 1 / (1 - damping**2 * relaxation / 4)
        yield relaxation


def _run_pagerank_step(
    occurrences: DataFrame, scores: LookupTable, damping: float, relaxation: float
) -> DataFrame:
    """Run one PageRank iteration with over-relaxation.

    ``plain`` is the standard update of the ``previous`` score, and ``score`` is the accelerated one.
    """
    incoming_sql = (
        "weight * (sum(score / strength) OVER (PARTITION BY post) - score / strength)"
    )
    return (
        scores.join_to(occurrences, ["tag"], spread_by=["post"])
        .selectExpr(
            "tag", "strength", "score", "previous", f"{incoming_sql} AS received"
        )
        .groupBy("tag")
        .agg(
            expr("max(strength) AS strength"),
            expr("max(score) AS score"),
            expr("max(previous) AS previous"),
            expr(f"{1 - damping}D + {damping}D * sum(received) AS plain"),
        )
        .selectExpr(
            "tag",
            "strength",
            f"previous + {relaxation}D * (plain - previous) AS score",
            "score AS previous",
            "plain",
        )
    )


def _write_with_error_bound(
    scores: DataFrame, relative_strength: str, damping: float
) -> tuple[DataFrame, float]:
    """Write the scores and bound their relative error using the last iteration's residual.

    Let ``r`` be a tag's relative strength. If no score changed by more than ``e * (1 - damping)``
    times ``1 + r``, its total change over all further iterations is at most ``e * (score + r)``.
    """
    checkpoint, metrics = write_with_metrics(
        scores,
        move=f"ifnull(max(abs(plain - previous) / (1 + {relative_strength})), 0)",
        leverage=f"ifnull(max(1 + {relative_strength} / abs(plain)), 0)",
    )
    return checkpoint, metrics["move"] * metrics["leverage"] / (1 - damping)
