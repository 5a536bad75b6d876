"""Consume a message log with Structured Streaming and pass each micro-batch to a writer."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postyard.session import scratch_under, setting
from postyard.sources.folders import Folder
from postyard.sources.logs import Feed, FileFeed, StartPosition

_OFFSET_RANGE_SCHEMA = "low long, high long, segments array<long>"
_RANGE_FILE_PATTERN = re.compile(r"arrival-(\d+)-until-(\d+)")


class MicroBatch(NamedTuple):
    """A streaming micro-batch. A replayed batch has the same rows and label."""

    rows: DataFrame
    number: int
    label: str


@dataclass(frozen=True)
class Subscription:
    """Checkpoint, trigger and rate limit settings for consuming a log.

    Attributes:
        checkpoint: Shared checkpoint directory, updated after every batch.
        start: Starting position for the first run. Later runs resume from the checkpoint.
        interval_seconds: Trigger interval. By default, batches run back to back.
        max_rate: Maximum number of messages per second of the trigger interval.
        until_drained: Process all available messages without pausing, then stop.
        after_batch: Callback invoked after a batch is written, before it is checkpointed.
    """

    checkpoint: str
    start: StartPosition = "latest"
    interval_seconds: int | None = None
    max_rate: int | None = None
    until_drained: bool = False
    after_batch: Callable[[MicroBatch], None] | None = None

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}."
            )
        if self.max_rate is not None and not (
            self.max_rate > 0 and self.interval_seconds
        ):
            raise ValueError("max_rate must be positive and needs interval_seconds.")

    @property
    def max_per_batch(self) -> int | None:
        """The maximum number of messages per batch, or None if unlimited."""
        return self.max_rate * self.interval_seconds if self.max_rate else None


def read_log_stream(log: Feed, subscription: Subscription) -> DataFrame:
    """Read the log as a stream with the subscription's starting position and batch size limit."""
    return log.read_stream(
        subscription.start, subscription.max_per_batch, subscription.checkpoint
    )


def consume_log(
    log: Feed,
    transform: Callable[[DataFrame], DataFrame],
    write: Callable[[MicroBatch], None],
    subscription: Subscription,
) -> StreamingQuery:
    """Start a query that applies ``transform`` to the messages and calls ``write`` per batch.

    A broker source enforces the batch size limit itself. A file source only reads whole files, so
    a rate-limited stream instead reads one small descriptor per batch with the next offset range.
    """
    if not (subscription.max_per_batch and isinstance(log, FileFeed)):
        return run_micro_batches(
            transform(read_log_stream(log, subscription)), write, subscription
        )

    ranges_dir = Folder(log.spark, f"{subscription.checkpoint}/descriptors")

    def write_range(batch: MicroBatch) -> None:
        for offset_range in batch.rows.collect():
            message_batch = batch._replace(rows=transform(log.read_range(offset_range)))
            write(message_batch)
            if subscription.after_batch:
                subscription.after_batch(message_batch)
        if not subscription.until_drained:
            _write_offset_ranges(log, ranges_dir, subscription)

    ranges_dir.create()
    _write_offset_ranges(log, ranges_dir, subscription)
    descriptors_df = log.spark.readStream.load(
        ranges_dir.path,
        "parquet",
        _OFFSET_RANGE_SCHEMA,
        maxFilesPerTrigger=1,
        recursiveFileLookup=True,
    )
    # New log files add no rows here, but they trigger a batch that writes their offset ranges.
    trigger_df = log.arrivals(subscription.start, subscription.checkpoint).where(
        "false"
    )
    stream_df = descriptors_df.unionByName(trigger_df, allowMissingColumns=True)
    return run_micro_batches(
        stream_df, write_range, replace(subscription, after_batch=None)
    )


def _write_offset_ranges(
    log: FileFeed, ranges_dir: Folder, subscription: Subscription
) -> None:
    """Split new messages into batch-sized offset ranges and write a descriptor file for each."""

    def write_descriptors(batch: MicroBatch) -> None:
        mtimes = {
            int(match[1]): int(match[2])
            for match in ranges_dir.matching(_RANGE_FILE_PATTERN)
        }
        if batch.number in mtimes:
            return
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        ranges_df = log.ranges(batch.rows, subscription.max_per_batch)
        ranges_df.write.partitionBy("number").parquet(ranges_dir / staging_dir)
        # Set increasing mtimes: Spark reads the oldest file first, but tasks finish in any order.
        mtime = max([int(time.time()), *mtimes.values()])
        for i in range(
            sum(name.startswith("number=") for name in ranges_dir.names(staging_dir))
        ):
            mtime += 1
            for name in ranges_dir.names(partition_dir := f"{staging_dir}/number={i}"):
                ranges_dir.set_modified(f"{partition_dir}/{name}", mtime)
        ranges_dir.rename(staging_dir, f"arrival-{batch.number}-until-{mtime}")

    arrivals_df = log.arrivals(subscription.start, subscription.checkpoint)
    backlog_subscription = Subscription(
        f"{subscription.checkpoint}/arrivals", until_drained=True
    )
    run_micro_batches(
        arrivals_df, write_descriptors, backlog_subscription
    ).awaitTermination()


def run_micro_batches(
    stream_df: DataFrame,
    write: Callable[[MicroBatch], None],
    subscription: Subscription,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write`` for each batch, and return it for the caller to await.

    The last batch is replayed after a failure, so ``write`` should pass the batch label to its
    tables as an idempotency key. Labels are scoped to the checkpoint, so a new checkpoint cannot
    collide with earlier writes. ``state_partitions`` sets the number of state store partitions for
    a streaming aggregation and cannot be changed after the first run.
    """
    spark = stream_df.sparkSession
    stream_id = Folder(spark, subscription.checkpoint).remember(
        "stream", lambda: uuid.uuid4().hex
    )

    def handle_batch(df: DataFrame, batch_id: int) -> None:
        _process_batch(
            MicroBatch(df, batch_id, f"{stream_id}-{batch_id}"), write, subscription
        )

    writer = stream_df.writeStream.foreachBatch(handle_batch)
    if subscription.until_drained:
        writer = writer.trigger(availableNow=True)
    elif subscription.interval_seconds:
        writer = writer.trigger(
            processingTime=f"{subscription.interval_seconds} seconds"
        )
    if state_partitions is None:
        return writer.start(checkpointLocation=subscription.checkpoint)
    with setting(spark, "spark.sql.shuffle.partitions", str(state_partitions)):
        return writer.start(checkpointLocation=subscription.checkpoint)


def _process_batch(
    batch: MicroBatch, write: Callable[[MicroBatch], None], subscription: Subscription
) -> None:
    # A stream may run for months, so clean up intermediate tables after each batch.
    with Folder.temporary(batch.rows.sparkSession, "batch") as scratch, scratch_under(
        scratch.path
    ):
        write(batch)
    if subscription.after_batch:
        subscription.after_batch(batch)
