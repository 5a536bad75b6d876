"""Deduplicate retries and detect bursts of messages for the same post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.streaming import StreamingQuery

from postyard.functions.utc import MINUTE, time_bucket_index
from postyard.operators.ordered import merge_spans
from postyard.operators.records import read_posts
from postyard.operators.skew import LookupTable
from postyard.schemas import BINARY, LONG, TEXT, TIMESTAMP, build_schema
from postyard.session import cached, write_scratch_table
from postyard.sources.logs import Feed, Log
from postyard.sources.tables import AppendTable, KeyedTable
from postyard.streaming.memory import BatchState, remember, with_day_no
from postyard.streaming.runner import MicroBatch, Subscription, consume_log

# Per-batch aggregates for each payload digest and time bucket (slot). Times are in microseconds.
_SLOT = build_schema(
    day_no=LONG,
    digest=BINARY,
    slot=LONG,
    messages=LONG,
    first_offset=LONG,
    first_micros=LONG,
    earliest=LONG,
    latest=LONG,
)
_SPAN = build_schema(
    unique_id=TEXT,
    span_start=TIMESTAMP,
    span_end=TIMESTAMP,
    messages=LONG,
    last_offset=LONG,
)


class RetryDeduplicator:
    """Copies messages from a source log to a target log, dropping retries.

    A message is a retry if one at a lower offset has the same payload and a timestamp at most
    ``within`` microseconds away. Messages are grouped into time buckets (slots) of that length.
    Only the first message per payload and bucket can be retained, so each message is compared with
    at most three others. Offsets must be unique, so the log must have a single partition.
    """

    def __init__(
        self, spark: SparkSession, target: Log, path: str, within: int = 10 * MINUTE
    ) -> None:
        self._slots = AppendTable(spark, path, _SLOT, partition_by="day_no")
        self._target = target
        self._within = within

    def start(self, log: Feed, subscription: Subscription) -> StreamingQuery:
        """Start the streaming query that writes deduplicated messages to the target log."""
        return consume_log(log, lambda df: df, self._write, subscription)

    def _write(self, batch: MicroBatch) -> None:
        """Append the batch without retries, comparing digests to avoid shuffling payloads."""
        digests_df = with_day_no(
            batch.rows.where("msg_value IS NOT NULL"), "msg_time"
        ).select(
            "day_no",
            "log_offset",
            expr("unhex(sha2(msg_value, 256)) AS digest"),
            time_bucket_index("msg_time", self._within).alias("slot"),
            unix_micros("msg_time").alias("micros"),
        )
        with cached(digests_df) as cached_digests_df:
            buckets_df = cached_digests_df.groupBy("digest", "slot").agg(
                expr("min(day_no) AS day_no"),
                expr("count(*) AS messages"),
                expr("min(log_offset) AS first_offset"),
                expr("min_by(micros, log_offset) AS first_micros"),
                expr("min(micros) AS earliest"),
                expr("max(micros) AS latest"),
            )
            state = remember(
                self._slots, buckets_df, batch.label, reach=2 * self._within
            )
            retries = LookupTable.of(
                self._retries(
                    cached_digests_df, LookupTable.of(self._contested_slots(state))
                )
            )
        deduplicated_df = batch.rows.join(retries.hinted(), "log_offset", "left_anti")
        self._target.append(deduplicated_df, batch.label)

    def _contested_slots(self, state: BatchState) -> DataFrame:
        """Return the batch's time buckets that contain or may cause a retry.

        Each row includes the batch's first message in that bucket and in each adjacent one.
        """
        window_prefix = "PARTITION BY digest ORDER BY slot RANGE BETWEEN"
        trailing_window = f"OVER ({window_prefix} 1 PRECEDING AND CURRENT ROW)"
        leading_window = f"OVER ({window_prefix} CURRENT ROW AND 1 FOLLOWING)"
        centered_window = f"OVER ({window_prefix} 1 PRECEDING AND 1 FOLLOWING)"
        # Earlier batches always have lower offsets, so only their min and max timestamps matter.
        sent_before_expr = f"""
            max(latest) {trailing_window} >= first_micros - {self._within}
            OR min(earliest) {leading_window} <= first_micros + {self._within}"""
        first_message_expr = (
            "if(first_offset IS NULL, NULL, struct(first_offset, first_micros))"
        )
        earlier_df = state.earlier.join(state.new, "digest", "left_semi")
        return (
            state.new.drop("earliest", "latest")
            .unionByName(
                earlier_df.select("digest", "slot", "earliest", "latest"), True
            )
            .selectExpr(
                "*",
                f"{sent_before_expr} AS sent_before",
                f"collect_list({first_message_expr}) {centered_window} AS firsts",
            )
            .where(
                "first_offset IS NOT NULL AND (sent_before OR messages > 1 OR size(firsts) > 1)"
            )
            .select("digest", "slot", "first_offset", "sent_before", "firsts")
        )

    def _retries(
        self, digests_df: DataFrame, candidate_buckets: LookupTable
    ) -> DataFrame:
        """Return the distinct offsets of the batch's retries.

        Each message emits its own offset if it is a retry, plus the offset of any bucket's first
        message that duplicates it.
        """
        own_offset_expr = (
            "if(sent_before OR log_offset > first_offset, array(log_offset), array())"
        )
        duplicate_offsets_expr = f"""
            filter(firsts, first -> first.first_offset > log_offset
                   AND abs(first.first_micros - micros) <= {self._within}).first_offset"""
        joined_df = candidate_buckets.join_to(
            digests_df, ["digest", "slot"], spread_by=["log_offset"]
        )
        return joined_df.selectExpr(
            f"explode(concat({own_offset_expr}, {duplicate_offsets_expr})) AS log_offset"
        ).distinct()


class PostBursts:
    """Sessionizes each post's messages into bursts, with gaps of at most ``gap`` microseconds.

    Lateness is unbounded: a late message still extends its burst and may merge two bursts into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: int = 30 * MINUTE,
        min_messages: int = 3,
    ) -> None:
        self._spans = KeyedTable(spark, path, _SPAN, ["unique_id", "span_start"])
        self._gap = gap
        self._min_messages = max(min_messages, 1)

    def start(self, log: Feed, subscription: Subscription) -> StreamingQuery:
        """Start the streaming query that keeps the bursts up to date."""
        columns = ["unique_id", "msg_time", "log_offset"]
        return consume_log(
            log, lambda df: read_posts(df)[columns], self._write, subscription
        )

    def read(self) -> DataFrame:
        """Return all bursts detected so far, including those still open."""
        bursts_df = self._spans.read().where(f"messages >= {self._min_messages}")
        return bursts_df.withColumnsRenamed(
            {"span_start": "burst_start", "span_end": "burst_end"}
        )

    def _write(self, batch: MicroBatch) -> None:
        # Pre-aggregate by gap-sized time bucket, since a post's messages in one bucket share a burst.
        buckets_df = batch.rows.groupBy(
            "unique_id", time_bucket_index("msg_time", self._gap)
        ).agg(
            expr("min(msg_time) AS span_start"),
            expr("max(msg_time) AS span_end"),
            expr("count(*) AS messages"),
            expr("max(log_offset) AS last_offset"),
        )
        new_df = write_scratch_table(buckets_df.select(*_SPAN.names))
        existing_df = self._spans.lookup(new_df.select("unique_id").distinct()).where(
            "messages > 0"
        )
        merged_df = merge_spans(
            new_df.unionByName(
                existing_df.selectExpr("*", "span_start AS stored_start"), True
            ),
            ["unique_id"],
            self._gap,
            "sum(messages) AS messages",
            "max(last_offset) AS last_offset",
            "collect_list(stored_start) AS stored_starts",
            "any(stored_start IS NULL) AS changed",
        )
        # A stored span that was merged into an earlier one remains as a tombstone with zero messages.
        updates_df = (
            merged_df.where("changed")
            .selectExpr(
                "*", "explode(array_union(stored_starts, array(span_start))) AS start"
            )
            .selectExpr(
                "unique_id",
                "start AS span_start",
                "span_end",
                "if(start = span_start, messages, 0) AS messages",
                "last_offset",
            )
        )
        self._spans.upsert(updates_df, batch.label)
