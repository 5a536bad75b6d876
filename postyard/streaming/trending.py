"""Rank the most frequent tags in each sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr
from pyspark.sql.streaming import StreamingQuery

from postyard.functions.cleaning import distinct_tags
from postyard.functions.utc import HOUR, time_bucket_index
from postyard.operators.keys import top_per_group
from postyard.operators.records import read_posts
from postyard.schemas import INT, LONG, TEXT, TIMESTAMP, build_schema
from postyard.sources.logs import Feed
from postyard.sources.tables import AppendTable, KeyedTable
from postyard.streaming.memory import BatchState, remember, with_day_no
from postyard.streaming.runner import MicroBatch, Subscription, consume_log

# Adjacent windows share a bitmask, so each (post, tag) pair is shuffled once, not once per window.
_WINDOWS_PER_MASK = 32


class TrendingTags:
    """Maintain the ``top`` tags per sliding UTC window, ranked by exact distinct post count.

    A window starts every ``slide`` microseconds and spans ``slides_per_window`` slides. There is
    no watermark: late messages always update their windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        top: int = 5,
        slide: int = 6 * HOUR,
        slides_per_window: int = 4,
    ) -> None:
        window_schema = build_schema(day_no=LONG, window_start=TIMESTAMP)
        state_schema = build_schema(
            day_no=LONG, slot=LONG, unique_id=TEXT, tag_list=TEXT
        )
        ranking_schema = build_schema(window_schema, position=INT, tag=TEXT, posts=LONG)
        increment_schema = build_schema(window_schema, tag=TEXT, posts=LONG)
        self._sightings = AppendTable(
            spark, f"{path}/sightings", state_schema, partition_by="day_no"
        )
        self._gains = AppendTable(
            spark, f"{path}/gains", increment_schema, partition_by="day_no"
        )
        self._ranking = KeyedTable(
            spark,
            f"{path}/ranking",
            ranking_schema,
            ["window_start", "position"],
            partition_by="day_no",
        )
        self._top = top
        self._slide = slide
        self._slides = slides_per_window

    def start(self, log: Feed, subscription: Subscription) -> StreamingQuery:
        """Start the streaming query that updates the ranking."""

        def parse_posts(messages_df: DataFrame) -> DataFrame:
            posts_df = with_day_no(read_posts(messages_df, "tag_list"), "msg_time")
            slot_col = time_bucket_index("msg_time", self._slide).alias("slot")
            return posts_df.select("day_no", slot_col, "unique_id", "tag_list")

        return consume_log(log, parse_posts, self._write, subscription)

    def read(self) -> DataFrame:
        """Return the current ranking for every window."""
        return self._ranking.read().select("window_start", "position", "tag", "posts")

    def _write(self, batch: MicroBatch) -> None:
        window_duration = self._slides * self._slide
        state = remember(
            self._sightings, batch.rows.distinct(), batch.label, reach=window_duration
        )
        self._gains.append(self._first_uses(state), batch.label)
        # Counts only increase, so a ranking never shrinks and the upsert leaves no stale rows.
        counts_df = (
            self._gains.read(state.days)
            .groupBy("day_no", "window_start", "tag")
            .agg(expr("sum(posts) AS posts"))
        )
        ranking_df = top_per_group(
            counts_df, ["window_start"], "posts DESC, tag", self._top
        )
        self._ranking.upsert(ranking_df, batch.label)

    def _first_uses(self, state: BatchState) -> DataFrame:
        """Count the posts first seen in this batch for each window and tag.

        For each (post, tag) pair, the ``now`` bitmask marks the windows it appears in for this
        batch, and ``before`` marks the windows in which it has already been counted.
        """
        seen_df = state.recall(
            state.new.select("unique_id"), spread_by=["slot", "tag_list"]
        )
        bit_index_sql = f"int(pmod(window, {_WINDOWS_PER_MASK}))"
        increments_df = (
            state.new.selectExpr("*", "1L AS is_new")
            .unionByName(seen_df.selectExpr("*", "0L AS is_new"))
            .select("*", explode(distinct_tags("tag_list")).alias("tag"))
            .selectExpr(
                "*", f"explode(sequence(slot - {self._slides - 1}, slot)) AS window"
            )
            .groupBy("unique_id", "tag", expr(f"window - {bit_index_sql} AS base"))
            .agg(
                expr(f"bit_or(shiftleft(is_new, {bit_index_sql})) AS now"),
                expr(f"bit_or(shiftleft(1 - is_new, {bit_index_sql})) AS before"),
            )
            .selectExpr("*", f"explode(sequence(0, {_WINDOWS_PER_MASK - 1})) AS bit")
            .where("getbit(now & ~before, bit) = 1")
            .selectExpr(
                f"timestamp_micros((base + bit) * {self._slide}) AS window_start", "tag"
            )
            .groupBy("window_start", "tag")
            .agg(expr("count(*) AS posts"))
        )
        return with_day_no(increments_df, "window_start")
