"""Tests that streaming results are independent of batch boundaries, restarts and replays."""

from __future__ import annotations

import random
import re
from functools import partial

import pytest

from postyard.operators.records import parse_post_id
from postyard.plans import expected, streams
from postyard.schemas import REQUEST
from postyard.session import get_shared_folder
from postyard.sources import stores
from postyard.sources.folders import Folder
from postyard.sources.logs import FileLog
from postyard.streaming.delivery import RequestDelivery
from postyard.streaming.followers import FollowerJumps
from postyard.streaming.resends import PostBursts, RetryDeduplicator
from postyard.streaming.runner import Subscription
from postyard.streaming.trending import TrendingTags
from tests.comparing import assert_matches_sql, values
from tests.samples import (
    make_timestamp,
    make_df,
    make_message,
    make_post_json,
    make_request,
    write_snapshot,
)
from tests.streaming import (
    crash_before_checkpoint,
    make_drain_subscription,
    stream_with_crashes,
)


def generate_dense_traffic(seed: int, count: int) -> list[tuple[str | None, int]]:
    """Generate (payload, minute offset) pairs clustered around three day boundaries.

    A small set of posts is resent out of order so that every rule is exercised frequently.
    """
    choice = random.Random(seed).choice
    post_versions = [
        make_post_json(
            unique_id, category=category, follower_count=followers, tag_list=tags
        )
        for unique_id in "abc"
        for category, followers, tags in [
            (None, "1k", "x,y"),
            ("tea", "2k", "y,z"),
            ("", "?", ""),
        ]
    ]
    rare_posts = [make_post_json(f"rare{n}", tag_list=f"x,t{n % 7}") for n in range(12)]
    return [
        (
            choice([*post_versions * 4, *rare_posts, None, "junk"]),
            choice([0, 0, 1440, 4320]) + 5 * choice(range(-14, 14)),
        )
        for _ in range(count)
    ]


MESSAGES = [
    make_message(9000 * n, *event)
    for n, event in enumerate(generate_dense_traffic(4, 240))
]
REQUESTS = [
    make_request(n, *event) for n, event in enumerate(generate_dense_traffic(5, 90))
]
BATCHES = [MESSAGES[:90], MESSAGES[90:170], MESSAGES[170:]]


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory) -> str:
    tables = {"post_messages": MESSAGES, "post_requests": REQUESTS}
    return write_snapshot(tmp_path_factory.mktemp("dense"), tables)


def posts(first_offset: int, unique_ids: str) -> list[dict]:
    return [
        make_message(offset, make_post_json(unique_id, index=offset))
        for offset, unique_id in enumerate(unique_ids, first_offset)
    ]


@pytest.mark.parametrize(
    ("job_type", "plan"),
    [
        (TrendingTags, streams.stream_trending_tags),
        (PostBursts, streams.stream_post_bursts),
        (FollowerJumps, streams.stream_follower_jumps),
    ],
)
def test_monitor_includes_late_messages_without_double_counting(
    spark, tmp_path, snapshot, job_type, plan
):
    job = job_type(spark, str(tmp_path / "result"))
    stream_with_crashes(spark, tmp_path, BATCHES, job.start)
    assert_matches_sql(job.read(), snapshot, expected.load_sql(plan))


def test_retries_are_deduplicated_across_batches(spark, tmp_path, snapshot):
    output_log = FileLog(spark, str(tmp_path / "filtered"))
    job = RetryDeduplicator(spark, output_log, str(tmp_path / "memory"))
    scratch = Folder(spark, get_shared_folder(spark))
    scratch_before = scratch.names()
    stream_with_crashes(spark, tmp_path, BATCHES, job.start)
    assert scratch.names() == scratch_before
    deduped_df = parse_post_id(output_log.read()).select(
        "log_offset", "msg_time", "unique_id"
    )
    assert_matches_sql(
        deduped_df, snapshot, expected.load_sql(streams.stream_drop_resends)
    )
    assert output_log.read().exceptAll(make_df(spark, MESSAGES)).isEmpty()


def test_requests_are_matched_regardless_of_stream_arrival_order(
    spark, tmp_path, snapshot
):
    feed = stores.open_request_feed(spark, str(tmp_path / "requests"))
    log = FileLog(spark, str(tmp_path / "log"))
    job = RequestDelivery(spark, str(tmp_path / "result"))
    for requests, messages in zip([REQUESTS[:50], [], REQUESTS[45:]], BATCHES):
        feed.append(make_df(spark, requests, REQUEST))
        log.append(make_df(spark, messages))
        if not requests:
            crash_before_checkpoint(partial(job.start, feed, log), tmp_path)
        job.start(feed, log, make_drain_subscription(tmp_path)).awaitTermination()
    assert_matches_sql(
        job.read(), snapshot, expected.load_sql(streams.stream_request_delivery)
    )


@pytest.mark.parametrize("options", [{"start": "middle"}, {"max_rate": 50}])
def test_subscription_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Subscription("checkpoint", **options)
