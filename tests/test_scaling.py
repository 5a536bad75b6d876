"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations
from types import SimpleNamespace

import pytest

from postyard.operators.ordered import with_running_aggregates
from postyard.operators.records import clean_posts, parse_posts
from postyard.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    TwoPhaseAggregate,
    LookupTable,
    salted_join,
    with_group_aggregates,
)
from postyard.session import setting, get_shared_folder
from postyard.sources.snapshot import load
from tests.comparing import values


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def sum_by_key(df):
    return df.groupBy("key").sum("id").toDF("key", "total")


def test_parsing_and_cleaning_avoid_shuffles_and_python_udfs(
    spark, odd_snapshot, explain
):
    cleaned_df = clean_posts(parse_posts(load(spark, odd_snapshot, "post_messages")))
    plan = explain(cleaned_df.where("unique_id IS NOT NULL AND follower_count > 0"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("StructField(save_location") == 1


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_aggregates(
            df, ["key"], ["id"], total=TwoPhaseAggregate("sum", "id")
        ),
        lambda df: with_running_aggregates(
            df, "id", ["key"], before={"total": TwoPhaseAggregate("sum", "id")}
        ),
        lambda df: salted_join(df, sum_by_key(df), ["key"], ["id"]),
    ],
    ids=["group folds", "running folds", "join"],
)
def test_hot_key_is_distributed_across_partitions(spark, operator):
    df = spark.range(0, 20_000_000, 1000).selectExpr(
        "id", "if(id % 2000 = 0, -1, id) AS key"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        result_df = operator(df).selectExpr("spark_partition_id() AS task", "total")
        partition_sizes = values(
            result_df.groupBy("task").agg({"total": "count"}), "`count(total)`"
        )
    assert max(partition_sizes) < 0.2 * df.count()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("limit", "is_broadcast"), [(20_000, True), (10_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, explain, limit, is_broadcast
):
    spark.conf.set(BROADCAST_LIMIT_SETTING, limit)
    lookup = LookupTable.of(
        spark.range(100).selectExpr("id", "repeat('x', 100) AS text")
    )
    joined_df = lookup.join_to(spark.range(500), ["id"], spread_by=["id"])
    assert ("Broadcast" in explain(joined_df)) == is_broadcast
    assert joined_df.count() == lookup.count == 100


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
