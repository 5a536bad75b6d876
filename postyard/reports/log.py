"""Message log health checks: offset gaps, late data, idle periods, anomalies and key conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from postyard.functions.utc import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    time_bucket_index,
    utc_day,
)
from postyard.operators.keys import find_key_conflicts
from postyard.operators.ordered import merge_spans, with_running_aggregates
from postyard.operators.records import parse_post_id
from postyard.operators.skew import TwoPhaseAggregate
from postyard.session import materialize


def find_insert_conflicts(messages: DataFrame, stored_posts: DataFrame) -> DataFrame:
    """Return each message the insert-only table would reject and the write it conflicts with."""
    ids = materialize(parse_post_id(messages).select("log_offset", "unique_id"))
    conflicts = find_key_conflicts(ids, stored_posts, "unique_id", "log_offset")
    return conflicts.selectExpr(
        "log_offset", "unique_id", "reason", "kept AS kept_offset"
    )


def diagnose_load_failure(
    violation: DataFrame, messages: DataFrame, initial_posts: DataFrame
) -> DataFrame:
    """Report why the single message in ``violation``, if any, failed a strict load.

    The result also counts the preceding and blocked messages. A duplicate key is ``already_stored``
    if it was in the table before the load, and ``repeat`` otherwise.
    """
    offset, unique_id = (
        violation.select(name).scalar() for name in ("log_offset", "unique_id")
    )
    reason = (
        when(isnull("unique_id"), "null_key")
        .when(
            initial_posts.where(col("unique_id") == unique_id).exists(),
            "already_stored",
        )
        .otherwise("repeat")
    )
    counts = messages.select((col("log_offset") < offset).alias("before")).selectExpr(
        "struct(count_if(before) AS messages_before, count_if(NOT before) AS messages_blocked)"
    )
    diagnosis = violation.withColumns({"reason": reason, "counts": counts.scalar()})
    return diagnosis.select("log_offset", "unique_id", "reason", "counts.*")


def summarize_key_consistency(messages: DataFrame) -> DataFrame:
    """Count messages per UTC day by whether the message key matches the post id.

    ``verdict`` is ``matches``, ``differs``, ``no_key`` or ``no_id``. A topic with multiple
    partitions preserves the order of a post's messages only if their keys match.
    """
    key_status = """
        CASE WHEN unique_id IS NULL THEN 'no_id'
             WHEN msg_key IS NULL THEN 'no_key'
             WHEN msg_key = binary(unique_id) THEN 'matches'
             ELSE 'differs' END AS verdict"""
    return (
        parse_post_id(messages)
        .groupBy(utc_day("msg_time").alias("msg_day"), expr(key_status))
        .agg(expr("count(*) AS messages"), expr("min(log_offset) AS first_offset"))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges with the timestamps of the messages on either side."""
    previous_message_agg = {
        "below": TwoPhaseAggregate("max", "struct(log_offset, msg_time)")
    }
    return (
        with_running_aggregates(
            messages.select("log_offset", "msg_time"),
            "log_offset",
            before=previous_message_agg,
        )
        .where("log_offset - 1 > below.log_offset")
        .selectExpr(
            "below.log_offset + 1 AS first_missing",
            "log_offset - 1 AS last_missing",
            "log_offset - below.log_offset - 1 AS missing",
            "below.msg_time AS time_before",
            "msg_time AS time_after",
        )
    )


def find_late_messages(messages: DataFrame, tolerance: int = 10 * MINUTE) -> DataFrame:
    """Return messages more than ``tolerance`` microseconds behind the max event time so far."""
    max_time_agg = {"high_time": TwoPhaseAggregate("max", "msg_time")}
    lateness = "(unix_micros(high_time) - unix_micros(msg_time))"
    return (
        with_running_aggregates(
            messages.select("log_offset", "msg_time"), "log_offset", before=max_time_agg
        )
        .where(f"{lateness} > {tolerance}")
        .selectExpr("*", f"{lateness} div {MILLISECOND} AS late_ms")
    )


def sessionize_messages(
    messages: DataFrame, idle_timeout: int = 10 * SECOND
) -> DataFrame:
    """Group messages into sessions separated by gaps longer than ``idle_timeout`` microseconds.

    Each day is sessionized independently. Only a day's first and last sessions can cross a day
    boundary, so the global merge needs at most two rows per day.
    """
    agg_exprs = [
        "sum(messages) AS messages",
        "min(min_offset) AS min_offset",
        "max(max_offset) AS max_offset",
    ]
    buckets = messages.groupBy(
        time_bucket_index("msg_time", DAY).alias("day"),
        time_bucket_index("msg_time", idle_timeout),
    ).agg(
        expr("min(msg_time) AS span_start"),
        expr("max(msg_time) AS span_end"),
        expr("count(*) AS messages"),
        expr("min(log_offset) AS min_offset"),
        expr("max(log_offset) AS max_offset"),
    )
    day_window = "OVER (PARTITION BY day ORDER BY span_start)"
    sessions = merge_spans(buckets, ["day"], idle_timeout, *agg_exprs).selectExpr(
        "* EXCEPT (day)",
        f"lag(span_end) {day_window} AS previous_end",
        f"lag(day) {day_window} IS NULL OR lead(day) {day_window} IS NULL AS at_edge",
    )
    previous_end_agg = "min_by(previous_end, span_start) AS inner"
    boundary_sessions = merge_spans(
        sessions.where("at_edge"), [], idle_timeout, *agg_exprs, previous_end_agg
    ).selectExpr(
        "* EXCEPT (inner)",
        "coalesce(inner, lag(span_end) OVER (ORDER BY span_start)) AS previous_end",
    )
    idle_ms = f"(unix_micros(span_start) - unix_micros(previous_end)) div {MILLISECOND}"
    return boundary_sessions.unionByName(
        sessions.where("NOT at_edge").drop("at_edge")
    ).selectExpr(
        "span_start AS run_start",
        "span_end AS run_end",
        "messages",
        "min_offset",
        "max_offset",
        f"{idle_ms} AS idle_before_ms",
    )


def detect_hourly_anomalies(
    messages: DataFrame, mad_multiplier: float = 4
) -> DataFrame:
    """Compare each hour's message count on every active UTC day with the same hour on other days.

    ``usual`` is the median count and ``spread`` the median absolute deviation (MAD). An hour is a
    ``surge`` or ``drop`` if it is more than ``mad_multiplier * max(spread, 1)`` from the median.
    """
    hour_window = "OVER (PARTITION BY hour_of_day)"
    threshold = f"{mad_multiplier} * greatest(spread, 1)"
    anomaly_status = f"""
        CASE WHEN messages > usual + {threshold} THEN 'surge'
             WHEN messages < usual - {threshold} THEN 'drop'
             ELSE 'normal' END AS verdict"""
    return (
        messages.groupBy(time_bucket_index("msg_time", HOUR).alias("hour"))
        .count()
        .groupBy(expr("hour - pmod(hour, 24) AS midnight"))
        .agg(expr("map_from_entries(collect_list(struct(hour, count))) AS counts"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
        .selectExpr(
            "hour_of_day",
            f"timestamp_micros((midnight + hour_of_day) * {HOUR}) AS hour_start",
            "coalesce(counts[midnight + hour_of_day], 0) AS messages",
        )
        .selectExpr("*", f"percentile(messages, 0.5) {hour_window} AS usual")
        .selectExpr(
            "*", f"percentile(abs(messages - usual), 0.5) {hour_window} AS spread"
        )
        .selectExpr("* EXCEPT (hour_of_day)", anomaly_status)
    )
