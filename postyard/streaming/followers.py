"""Emit alerts on sudden changes in a post's follower count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postyard.operators.keys import latest_per_key
from postyard.operators.ordered import with_running_aggregates
from postyard.operators.records import clean_follower_count, read_posts
from postyard.operators.skew import TwoPhaseAggregate
from postyard.schemas import INT, LONG, TEXT, build_schema
from postyard.session import cached
from postyard.sources.logs import Feed
from postyard.sources.tables import AppendTable, KeyedTable
from postyard.streaming.runner import MicroBatch, Subscription, consume_log

_FOLLOWER_OBSERVATION = build_schema(unique_id=TEXT, log_offset=LONG, followers=INT)
_ALERT = build_schema(
    log_offset=LONG,
    unique_id=TEXT,
    previous_offset=LONG,
    previous_followers=INT,
    followers=INT,
    direction=TEXT,
)


class FollowerJumps:
    """Appends an alert when a positive count is multiplied or divided by at least ``factor``.

    Each message is compared with the post's previous message that had a parseable follower count.
    """

    def __init__(self, spark: SparkSession, path: str, factor: int = 2) -> None:
        self._alerts = AppendTable(spark, f"{path}/alerts", _ALERT)
        self._last_readings = KeyedTable(
            spark,
            f"{path}/last_readings",
            _FOLLOWER_OBSERVATION,
            ["unique_id"],
            version="log_offset",
        )
        self._factor = factor

    def start(self, log: Feed, subscription: Subscription) -> StreamingQuery:
        """Start the streaming query that emits alerts."""

        def extract_follower_counts(messages_df: DataFrame) -> DataFrame:
            posts_df = clean_follower_count(read_posts(messages_df, "follower_count"))
            observations_df = posts_df.selectExpr(
                "unique_id", "log_offset", "follower_count AS followers"
            )
            return observations_df.where("followers IS NOT NULL")

        return consume_log(log, extract_follower_counts, self._write, subscription)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()

    def _write(self, batch: MicroBatch) -> None:
        """Write alerts before updating state, so a replayed batch is never compared with itself."""
        with (
            cached(batch.rows) as observations_df,
            cached(
                latest_per_key(observations_df, ["unique_id"], ["log_offset"])
            ) as latest_df,
        ):
            previous_df = self._last_readings.lookup(latest_df.select("unique_id"))
            combined_df = observations_df.selectExpr("*", "true AS is_new").unionByName(
                previous_df, True
            )
            self._alerts.append(self._jumps(combined_df).where("is_new"), batch.label)
            self._last_readings.upsert(latest_df, batch.label)

    def _jumps(self, observations_df: DataFrame) -> DataFrame:
        previous_agg = {
            "previous": TwoPhaseAggregate("max", "struct(log_offset, followers)")
        }
        direction_expr = f"""
            CASE WHEN followers >= {self._factor} * bigint(previous.followers) THEN 'up'
                 WHEN {self._factor} * bigint(followers) <= previous.followers THEN 'down' END"""
        return (
            with_running_aggregates(
                observations_df, "log_offset", ["unique_id"], before=previous_agg
            )
            .selectExpr(
                "*",
                "previous.log_offset AS previous_offset",
                "previous.followers AS previous_followers",
                f"{direction_expr} AS direction",
            )
            .where("previous_followers > 0 AND direction IS NOT NULL")
        )
