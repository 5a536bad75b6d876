"""Scaling tests for the models' intermediate row counts and shuffle volume."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pytest

from postyard.models import blocks, suggestions
from postyard.models.predictions import predict_categories
from postyard.models.related import find_related
from tests.comparing import values
from tests.test_models import mixed_lists, make_posts_df, make_tagged_posts


def collect_plan_metrics(df, metric: str) -> list[int]:
    """Execute the DataFrame and return the metric from each physical plan node that reports it."""

    def walk(node) -> Iterator[int]:
        if node.metrics().contains(metric):
            yield node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def run_tag_suggestions(spark, tag_lists: list[list[str]]):
    return suggestions.suggest_tags(
        suggestions.drop_held_out_tags(
            make_posts_df(spark, make_tagged_posts(tag_lists))
        )
    )


def test_suggestions_avoid_row_explosion_per_rule(spark):
    rng = random.Random(4)
    tags = [f"t{n}" for n in range(300)]
    tag_lists = [
        rng.choices(tags, [1 / n for n in range(1, 301)], k=6) for _ in range(3000)
    ]
    assert max(
        collect_plan_metrics(run_tag_suggestions(spark, tag_lists), "numOutputRows")
    ) < 30 * len(tag_lists)


def test_suggestions_are_independent_of_search_depth_and_block_size(spark, monkeypatch):
    columns = "unique_id", "position", "suggested_tag"
    rng = random.Random(5)
    tags = [f"z{n}" for n in range(60)]
    skewed_lists = [
        rng.choices(tags, [1 / n for n in range(1, 61)], k=4) for _ in range(600)
    ]
    monkeypatch.setattr(suggestions, "_DEPTHS", (100,))
    expected = values(
        run_tag_suggestions(spark, mixed_lists() + skewed_lists), *columns
    )
    monkeypatch.setattr(suggestions, "_DEPTHS", (4, 9))
    monkeypatch.setattr(blocks, "_VALUES_PER_BLOCK", 600)
    assert (
        values(run_tag_suggestions(spark, mixed_lists() + skewed_lists), *columns)
        == expected
    )


def test_classifier_avoids_row_explosion_per_category(spark):
    rows = [
        {
            "unique_id": str(n),
            "category": f"c{n % 100}",
            "title": f"all about the c{n % 100}",
        }
        for n in range(2000)
    ]
    predictions_df = predict_categories(make_posts_df(spark, rows))
    assert max(collect_plan_metrics(predictions_df, "numOutputRows")) <= 4 * len(rows)
    assert all(values(predictions_df, "predicted_category = category"))


@pytest.mark.usefixtures("no_broadcast")
def test_posts_sharing_hot_tags_are_not_shuffled_once_per_tag(spark):
    hot_tags = [f"c{n}" for n in range(6)]
    tag_lists = [hot_tags + [f"r{n // 2}-{k}" for k in range(6)] for n in range(600)]
    related_df = find_related(make_posts_df(spark, make_tagged_posts(tag_lists)))
    assert sum(collect_plan_metrics(related_df, "shuffleRecordsWritten")) < 25 * len(
        tag_lists
    )
    pairs = values(related_df, "unique_id", "related_id")
    assert pairs == sorted((f"p{n}", f"p{n ^ 1}") for n in range(600))
