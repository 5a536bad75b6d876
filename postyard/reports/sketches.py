"""Approximate reports based on sketches whose size is independent of message volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from postyard.functions.utc import utc_day
from postyard.operators.records import clean_follower_count, read_posts
from postyard.schemas import BINARY, DATE, LONG, TEXT, build_schema
from postyard.sources.tables import FileTable, KeyedTable

# 2 ** 14 HyperLogLog registers: 8 KiB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch of this size overcounts by less than 0.05% of the day's messages.
_TRACKED_IDS = 4_000

# Blocked Bloom filter with each key's bits in one 64-bit word, sized for 0.5% false positives.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def open_sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that ``write_post_sketches`` writes to."""
    schema = build_schema(msg_day=DATE, category=TEXT, messages=LONG, sketch=BINARY)
    return KeyedTable(spark, path, schema, ["msg_day", "category"])


def write_post_sketches(messages: DataFrame, sketch_table: KeyedTable) -> None:
    """Upsert one mergeable HyperLogLog sketch of post ids per UTC day and category.

    ``messages`` must contain complete days. Their sketches are replaced; other days are unchanged.
    """
    # Hash the ids first: the sketch ignores empty strings, but an empty string is a valid id.
    sketches = (
        read_posts(messages, "category")
        .groupBy(utc_day("msg_time").alias("msg_day"), "category")
        .agg(
            expr("count(*) AS messages"),
            expr(f"hll_sketch_agg(xxhash64(unique_id), {_REGISTER_BITS}) AS sketch"),
        )
    )
    sketch_table.upsert(sketches)


def estimate_distinct_posts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts by day and category, with subtotals and a grand total."""
    return (
        sketches.cube("msg_day", "category")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'both', 'day', 'category', 'total') AS level"
            ),
            expr("sum(messages) AS messages"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS posts_estimate"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def estimate_follower_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the follower counts in each category's messages."""
    percentile_array = f"array({', '.join(map(str, percentiles))})"
    fractions = (
        f"array({', '.join(str(percentile / 100) for percentile in percentiles)})"
    )
    quantiles_expr = (
        f"percentile_approx(follower_count, {fractions}, {_QUANTILE_ACCURACY}) AS found"
    )
    return (
        clean_follower_count(read_posts(messages, "category", "follower_count"))
        .groupBy("category")
        .agg(expr("count(follower_count) AS messages"), expr(quantiles_expr))
        .selectExpr("category", "messages", "posexplode(found)")
        .selectExpr(
            "category",
            f"{percentile_array}[pos] AS percentile",
            "messages",
            "col AS estimate",
        )
    )


def find_hot_ids(messages: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Return ids that account for at least ``1 / share_denominator`` of a UTC day's messages.

    The sketch never undercounts, so none are missed; ids just below the threshold may be included.
    """
    top_k_expr = (
        f"approx_top_k(unique_id, {2 * share_denominator}, {_TRACKED_IDS}) AS leaders"
    )
    return (
        read_posts(messages)
        .groupBy(utc_day("msg_time").alias("msg_day"))
        .agg(expr("count(*) AS day_messages"), expr(top_k_expr))
        .selectExpr(
            "msg_day",
            "day_messages",
            "inline(leaders) AS (unique_id, messages_estimate)",
        )
        .where(f"messages_estimate * {share_denominator} >= day_messages")
        .select("msg_day", "unique_id", "day_messages", "messages_estimate")
    )


class KeyBloomFilter:
    """A persisted Bloom filter of post ids that uses two bytes per id.

    The filter is a table of 64-bit words, built with an aggregation and probed with a join, so it
    does not have to fit in a single machine's memory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._words = FileTable(
            spark, path, build_schema(word_no=LONG, bits=LONG, words=LONG)
        )

    def build(self, stored_posts: DataFrame) -> None:
        """Build the filter from ``stored_posts``, overwriting the existing one."""
        num_words = stored_posts.count() // _KEYS_PER_WORD + 1
        self._words.replace(
            _with_filter_bits(stored_posts, num_words)
            .groupBy("word_no")
            .agg(expr("bit_or(key_bits) AS bits"), expr(f"{num_words} AS words"))
        )

    def screen(self, messages: DataFrame) -> DataFrame:
        """Return each id in the log with ``maybe_stored``, false only if it is definitely new."""
        filter_words = self._words.read()
        first_row = filter_words.first()
        ids = (
            read_posts(messages).groupBy("unique_id").agg(expr("count(*) AS messages"))
        )
        return (
            _with_filter_bits(ids, first_row.words if first_row else 1)
            .join(filter_words, "word_no", "left")
            .selectExpr(
                "unique_id", "messages", "bits & key_bits <=> key_bits AS maybe_stored"
            )
        )


def _with_filter_bits(df: DataFrame, num_words: int) -> DataFrame:
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64('bits', unique_id), {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    word_index = f"pmod(xxhash64('word', unique_id), {num_words})"
    return df.selectExpr("*", f"{word_index} AS word_no", f"{bitmask} AS key_bits")
