"""Entry points for the streaming jobs. The log is replayed in chunks, with restarts in between."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.streaming import StreamingQuery

from postyard.operators.records import flatten_struct, parse_post_id
from postyard.plans.workspace import Workspace
from postyard.reports.log import diagnose_load_failure
from postyard.schemas import STREAM_POST
from postyard.streaming.delivery import RequestDelivery
from postyard.streaming.followers import FollowerJumps
from postyard.streaming.load import (
    InsertOnlyLoad,
    KeyViolation,
    republish_stream,
    upsert_stream,
)
from postyard.streaming.resends import PostBursts, RetryDeduplicator
from postyard.streaming.runner import MicroBatch
from postyard.streaming.traffic import ClosedHours, HourlyCategories, SenderQuality
from postyard.streaming.trending import TrendingTags


class Interruption(Exception):
    """Raised to simulate a crash between writing a batch and committing its checkpoint."""


def stream_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a new insert-only table and return the table.

    This is the low-latency path: a post is cleaned and stored as soon as its first message arrives.
    Later messages for that post and messages without an id are recorded as rejected.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.empty_stream_table()
    workspace.stream_log(InsertOnlyLoad(spark, table, workspace.path("load")).start)
    return table.read()


def stream_clean_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the pre-populated table with a simulated crash and return the table.

    The crash causes one batch to be reprocessed on recovery. The result must match a run without
    the crash and leave existing rows unchanged.
    """

    def inject_crash(batch: MicroBatch) -> None:
        raise Interruption(f"after batch {batch.number}")

    workspace = Workspace(spark, data_dir)
    table = workspace.filled_stream_table()
    job = InsertOnlyLoad(spark, table, workspace.path("load"))
    with workspace.replayed_log(parts=3) as replay_steps:
        for log, after_batch in zip(replay_steps, [None, inject_crash, None]):
            _await_termination(
                job.start(log, workspace.subscription(after_batch=after_batch)),
                Interruption,
            )
    return table.read()


def stream_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into the pre-populated table, stopping at and returning the first key violation.

    Intended for targets where an invalid key must be investigated rather than skipped. The result
    also counts the messages before the failure and those blocked by it.
    """
    workspace = Workspace(spark, data_dir)
    job = InsertOnlyLoad(
        spark,
        workspace.filled_stream_table(),
        workspace.path("load"),
        on_conflict="error",
    )
    with workspace.replayed_log() as replay_steps:
        for log in replay_steps:
            if not _await_termination(
                job.start(log, workspace.subscription()), KeyViolation
            ):
                break
    return diagnose_load_failure(
        job.violation.read(),
        workspace.table("post_messages"),
        workspace.table("stream_posts"),
    )


def stream_start_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream from the latest offset once half the log is published and return the table.

    The job is stopped while the last quarter arrives. Only the first start skips the backlog. A
    restart resumes from the checkpoint, so no messages sent during the downtime are lost.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.empty_stream_table()
    job = InsertOnlyLoad(spark, table, workspace.path("load"))
    with workspace.replayed_log(parts=4) as replay_steps:
        next(replay_steps)
        query = job.start(
            next(replay_steps),
            workspace.subscription(start="latest", until_drained=False),
        )
        try:
            next(replay_steps)
            query.processAllAvailable()
        finally:
            query.stop()
        job.start(
            next(replay_steps), workspace.subscription(start="latest")
        ).awaitTermination()
    return table.read()


def stream_capped_intake(
    spark: SparkSession, data_dir: str, rate: int = 50, batches: int = 8
) -> DataFrame:
    """Consume the whole log, limited to ``rate`` messages per second, and return per-batch metrics.

    The rate limit keeps a backlog from overloading the target. The trigger interval is the shortest
    that clears the backlog in ``batches`` batches, which run back to back without waiting for it.
    """
    workspace = Workspace(spark, data_dir)
    interval = max(-(-workspace.table("post_messages").count() // (rate * batches)), 1)
    job = InsertOnlyLoad(
        spark, workspace.empty_stream_table(), workspace.path("load"), keep_figures=True
    )
    subscription = workspace.subscription(max_rate=rate, interval_seconds=interval)
    with workspace.replayed_log(parts=1) as replay_steps:
        for log in replay_steps:
            job.start(log, subscription).awaitTermination()
    return job.figures.read()


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the pre-populated table and return it with each row's latest offset.

    Consumers get updates without waiting for the daily batch load. The stored offset prevents a
    replayed batch from overwriting a row with an older version.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.filled_batch_table("bigint(NULL) AS log_offset")
    dead_letters = workspace.quarantines.messages
    workspace.stream_log(
        lambda log, subscription: upsert_stream(log, table, dead_letters, subscription)
    )
    return table.read()


def stream_clean_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every cleaned message to a second log and return its decoded contents.

    Downstream consumers do not need to know the cleaning rules. Each input message produces exactly
    one output message, even if it cannot be parsed.
    """
    workspace = Workspace(spark, data_dir)
    cleaned_log = workspace.empty_log("cleaned-posts")
    workspace.stream_log(
        lambda log, subscription: republish_stream(log, cleaned_log, subscription)
    )
    published = cleaned_log.read().selectExpr(
        "log_offset", "string(msg_key) AS msg_key", "string(msg_value) AS value_json"
    )
    return flatten_struct(published, from_json("value_json", STREAM_POST))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log with retries deduplicated and return the remaining messages.

    A retry is byte-identical to an earlier message and within ten minutes of it. Edits and later
    resends are kept.
    """
    workspace = Workspace(spark, data_dir)
    deduplicated_log = workspace.empty_log()
    workspace.stream_log(
        RetryDeduplicator(spark, deduplicated_log, workspace.path("memory")).start
    )
    return parse_post_id(deduplicated_log.read()).select(
        "log_offset", "msg_time", "unique_id"
    )


def stream_request_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request stream with the log and return each valid request's delivery status.

    A request counts as delivered if its post reaches the log within five minutes. The others were
    accepted and then lost.
    """
    workspace = Workspace(spark, data_dir)
    job = RequestDelivery(spark, workspace.path("delivery"))
    with workspace.replayed_requests() as requests, workspace.replayed_log() as messages:
        for request_feed, log in zip(requests, messages):
            job.start(request_feed, log, workspace.subscription()).awaitTermination()
    return job.read()


def stream_hourly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into hourly metrics per category and return them.

    A late message updates its hour regardless of how late it is, so the metrics are always exact
    but never final.
    """
    return _run_monitor_job(spark, data_dir, HourlyCategories)


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hour's message count once, an hour after it ends, and return the closed windows.

    Intended for consumers that cannot handle updates. The trade-off is that messages arriving after
    their window has closed are not counted.
    """
    return _run_monitor_job(spark, data_dir, ClosedHours)


def stream_sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's invalid messages per day and sender and return the counts.

    Identifies the senders of messages that bypass validation or lose their follower count during
    cleaning.
    """
    return _run_monitor_job(spark, data_dir, SenderQuality)


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream's top five tags per one-day sliding window and return them.

    The window slides every six hours. Tags are ranked by distinct posts, so a client stuck in a
    retry loop cannot make a tag trend.
    """
    return _run_monitor_job(spark, data_dir, TrendingTags)


def stream_post_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect posts that are sent repeatedly in quick succession and return the bursts.

    Three or more messages, each within 30 minutes of the previous one, indicate a stuck or
    spamming client.
    """
    return _run_monitor_job(spark, data_dir, PostBursts)


def stream_follower_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a follower count doubles or halves and return the alerts.

    Such a jump between two messages for the same post is more likely a data quality issue than a
    real change.
    """
    return _run_monitor_job(spark, data_dir, FollowerJumps)


def _run_monitor_job(spark: SparkSession, data_dir: str, job_type: type) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    job = job_type(spark, workspace.path("result"))
    workspace.stream_log(job.start)
    return job.read()


def _await_termination(query: StreamingQuery, expected_error: type[Exception]) -> bool:
    """Wait for the query. Return True if it completes, False if it raises ``expected_error``."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        # Spark only propagates the text of an exception raised in a batch writer.
        if f"{expected_error.__module__}.{expected_error.__name__}" not in str(error):
            raise
        return False
    return True
