"""Helpers for running streaming jobs batch by batch with restarts and simulated crashes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postyard.sources.logs import FileLog
from postyard.streaming.runner import MicroBatch, Subscription
from tests.samples import make_df


def make_drain_subscription(work_dir: Path, **overrides: object) -> Subscription:
    """Create a subscription that reads from the earliest offset and stops once the log is drained."""
    options = {"start": "earliest", "until_drained": True, **overrides}
    return Subscription(str(work_dir / "checkpoint"), **options)


def crash_before_checkpoint(
    start_query: Callable[[Subscription], StreamingQuery], work_dir: Path
) -> None:
    """Write one batch, then fail before the checkpoint commit so it is replayed on restart."""

    def crash(batch: MicroBatch) -> None:
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        start_query(
            make_drain_subscription(work_dir, after_batch=crash)
        ).awaitTermination()


def stream_with_crashes(
    spark: SparkSession,
    work_dir: Path,
    batches: Sequence[list[dict]],
    start_query: Callable[[FileLog, Subscription], StreamingQuery],
) -> None:
    """Restart a job for each batch of messages. The second batch is delivered twice."""
    log = FileLog(spark, str(work_dir / "log"))
    for batch_index, messages in enumerate(batches):
        log.append(make_df(spark, messages))
        if batch_index == 1:
            crash_before_checkpoint(
                lambda subscription: start_query(log, subscription), work_dir
            )
        start_query(log, make_drain_subscription(work_dir)).awaitTermination()
