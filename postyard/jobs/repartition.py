"""Repartition a single-partition log so that consumers can process it in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from postyard.operators.records import parse_post_id
from postyard.session import write_with_metrics
from postyard.sources.logs import Feed, PartitionedLog
from postyard.streaming.runner import (
    MicroBatch,
    Subscription,
    read_log_stream,
    run_micro_batches,
)


def repartition_log(source: Feed, target: PartitionedLog, num_partitions: int) -> None:
    """Copy messages received since the last run to the target, keyed by post id, then return.

    The partition depends only on the id, which preserves message order per post. Messages without
    an id get a null key and are distributed evenly. Values, timestamps and headers are unchanged.

    The checkpoint is stored in the target, so it is safe to rerun after success or failure.
    """
    if num_partitions < 1:
        raise ValueError("A log needs at least one partition.")
    if (existing := len(target.ends())) not in (0, num_partitions):
        raise ValueError(
            f"{target.path} has {existing} partitions; a change would reorder posts."
        )

    def write_batch(batch: MicroBatch) -> None:
        if not target.has_label(batch.label):
            target.extend(
                _assign_partitions(batch.rows, num_partitions),
                num_partitions,
                batch.label,
            )

    target.create()
    subscription = Subscription(
        f"{target.path}/_progress", start="earliest", until_drained=True
    )
    run_micro_batches(
        read_log_stream(source, subscription), write_batch, subscription
    ).awaitTermination()


def _assign_partitions(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Assign new keys and partitions, materialising the result so each message is parsed once."""
    hash_expr = "if(unique_id IS NULL, xxhash64(log_offset), xxhash64(unique_id))"
    partitioned, metrics = write_with_metrics(
        parse_post_id(messages).withColumns(
            {
                "source_partition": col("log_partition"),
                "source_offset": col("log_offset"),
                "msg_key": expr("binary(unique_id)"),
                "log_partition": expr(f"int(pmod({hash_expr}, {num_partitions}))"),
            }
        ),
        elsewhere="count_if(source_partition != 0)",
    )
    if metrics["elsewhere"]:
        raise ValueError(
            "The source has several partitions, so its offsets give no single order."
        )
    return partitioned
