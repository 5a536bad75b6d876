"""Match accepted requests to log messages to measure latency and find undelivered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.streaming import StreamingQuery

from postyard.functions.utc import MILLISECOND, MINUTE, time_bucket_index
from postyard.operators.ordered import with_running_aggregates
from postyard.operators.records import read_posts
from postyard.operators.skew import TwoPhaseAggregate, salted_join
from postyard.operators.validation import IS_VALID, check_json
from postyard.schemas import BOOLEAN, LONG, TEXT, build_schema
from postyard.sources.logs import Feed
from postyard.sources.tables import AppendTable, KeyedTable
from postyard.streaming.memory import BatchState, remember, with_day_no
from postyard.streaming.runner import (
    MicroBatch,
    Subscription,
    read_log_stream,
    run_micro_batches,
)

# A request has a request_id; a message has a log_offset.
_EVENT = build_schema(
    day_no=LONG,
    slot=LONG,
    unique_id=TEXT,
    micros=LONG,
    is_request=BOOLEAN,
    request_id=LONG,
    log_offset=LONG,
)
_DELIVERY = build_schema(
    day_no=LONG,
    request_id=LONG,
    unique_id=TEXT,
    delivered=BOOLEAN,
    log_offset=LONG,
    delay_ms=LONG,
)

# Positions are in half microseconds, so a block covers about two seconds of one post's events.
_BLOCK_BITS = (22,)


class RequestDelivery:
    """Matches each valid request to the first message for its post within ``timeout_micros``.

    Either stream may lag behind the other. A request is reported as undelivered until its message
    arrives, and a late-arriving message with an earlier event time replaces the current match.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout_micros: int = 5 * MINUTE
    ) -> None:
        self._events = AppendTable(
            spark, f"{path}/events", _EVENT, partition_by="day_no"
        )
        self._deliveries = KeyedTable(
            spark,
            f"{path}/deliveries",
            _DELIVERY,
            ["request_id"],
            partition_by="day_no",
        )
        self._patience = timeout_micros

    def start(
        self, request_feed: Feed, log: Feed, subscription: Subscription
    ) -> StreamingQuery:
        """Start the streaming query that maintains the delivery table."""
        accepted_df = (
            check_json(read_log_stream(request_feed, subscription), "body")
            .where(IS_VALID)
            .selectExpr("unique_id", "received_at AS time", "request_id")
        )
        published_df = read_posts(read_log_stream(log, subscription)).selectExpr(
            "unique_id", "msg_time AS time", "log_offset"
        )
        events_df = with_day_no(
            accepted_df.unionByName(published_df, allowMissingColumns=True), "time"
        )
        time_columns = {
            "slot": time_bucket_index("time", self._patience),
            "micros": unix_micros("time"),
        }
        return run_micro_batches(
            events_df.withColumns(time_columns), self._write, subscription
        )

    def read(self) -> DataFrame:
        """Return the current delivery status of every valid request."""
        return self._deliveries.read().drop("day_no")

    def _write(self, batch: MicroBatch) -> None:
        events_df = (
            batch.rows.groupBy("day_no", "slot", "unique_id", "micros", "request_id")
            .agg(expr("min(log_offset) AS log_offset"))
            .selectExpr("*", "request_id IS NOT NULL AS is_request")
        )
        state = remember(self._events, events_df, batch.label, reach=2 * self._patience)
        candidates_df = state.new.unionByName(_get_affected_events(state))
        self._deliveries.upsert(self._match(candidates_df), batch.label)

    def _match(self, events_df: DataFrame) -> DataFrame:
        """Match each request to the next message for the same post (a forward as-of join).

        Unlike a time range join, this avoids a cross product of requests and messages for hot keys.
        """
        # Order a message just after a request with the same timestamp so that the two match.
        positioned_df = events_df.selectExpr(
            "*", "2 * micros + int(NOT is_request) AS position"
        )
        join_keys = ["unique_id", "position"]
        timeline_df = positioned_df.groupBy(*join_keys).agg(
            expr("min(log_offset) AS log_offset")
        )
        message_expr = "if(log_offset IS NULL, NULL, struct(position, log_offset))"
        next_message_agg = {"next": TwoPhaseAggregate("min", message_expr)}
        matches_df = (
            with_running_aggregates(
                timeline_df,
                "position",
                ["unique_id"],
                after=next_message_agg,
                block_bits=_BLOCK_BITS,
            )
            .where("log_offset IS NULL")
            .selectExpr(
                *join_keys,
                "next.log_offset",
                "(next.position - position) div 2 AS delay",
            )
            .where(f"delay <= {self._patience}")
        )
        requests_df = (
            positioned_df.where("is_request")
            .select("day_no", "request_id", *join_keys)
            .distinct()
        )
        return salted_join(
            requests_df, matches_df, join_keys, ["request_id"], "left"
        ).selectExpr(
            "*",
            "delay IS NOT NULL AS delivered",
            f"delay div {MILLISECOND} AS delay_ms",
        )


def _get_affected_events(state: BatchState) -> DataFrame:
    """Return stored requests whose match a new event may change, plus their candidate messages.

    A time bucket (``slot``) is as long as the timeout, so a request's match is in the same bucket
    or the next one.
    """
    request_slots = "slot - 1, true, slot, true"
    message_slots = "slot - 1, false, slot, false, slot + 1, false"
    slots_expr = f"stack(5, {request_slots}, {message_slots}) AS (slot, is_request)"
    return state.recall(
        state.new.selectExpr("unique_id", slots_expr), ["micros", "request_id"]
    )
