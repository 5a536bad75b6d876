"""Projections that parse, clean and serialize posts, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, isnull, when

from postyard.functions.cleaning import (
    count_tags,
    follower_count,
    split_tags,
    strip_prefix,
)
from postyard.functions.columns import ColumnOrName, quoted
from postyard.functions.json_text import (
    decode_payload,
    is_json,
    parse_json_members,
    member_name,
    member_type,
    to_json_object,
    parse_json,
)
from postyard.schemas import POST, POST_FIELDS, select_fields

# Column names reserved by the upsert table's data store, mapped to their replacements.
RESERVED_NAMES = {"index": "index_var"}


def flatten_struct(df: DataFrame, struct_col: ColumnOrName) -> DataFrame:
    """Add a struct's fields as columns. A null struct yields null fields.

    The fields come from a generator, which blocks predicate pushdown. An expensive struct is
    therefore evaluated once per row, not once per field reference.
    """
    return df.select("*", inline(array(struct_col)))


def parse_posts(
    df: DataFrame, payload: str = "msg_value", fields: Sequence[str] = POST_FIELDS
) -> DataFrame:
    """Parse a JSON payload and add the post fields as columns. Malformed payloads yield nulls."""
    return flatten_struct(df, _parse_post_fields(payload, tuple(fields)))


def parse_post_id(df: DataFrame, payload: str = "msg_value") -> DataFrame:
    """Parse only ``unique_id``, so rows can be filtered or deduplicated before a full parse."""
    return parse_posts(df, payload, ["unique_id"])


def parse_remaining_fields(
    df_with_id: DataFrame, payload: str = "msg_value"
) -> DataFrame:
    """Parse the fields that ``parse_post_id`` skipped."""
    return parse_posts(
        df_with_id, payload, [name for name in POST_FIELDS if name != "unique_id"]
    )


def read_posts(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse the post id and the given fields, without cleaning, and drop messages with no id."""
    selected_fields = tuple(dict.fromkeys(("unique_id", *fields)))
    return parse_posts(messages, "msg_value", selected_fields).where(
        "unique_id IS NOT NULL"
    )


def explode_json_fields(
    df: DataFrame, json_col: ColumnOrName, beyond_64_bits: str = "integer"
) -> DataFrame:
    """Explode a JSON object into one row per top-level ``field``, with its ``json_type``."""
    members = df.select(
        "*", explode(parse_json_members(json_col)).alias("_key", "_value")
    )
    json_type = member_type(col("_value"), beyond_64_bits)
    typed_members = members.withColumns(
        {"field": member_name("_key"), "json_type": json_type}
    )
    return typed_members.drop("_key", "_value")


def clean_posts(posts: DataFrame, scale_decimals: bool = False) -> DataFrame:
    """Clean the location and the follower count, and add the tag array and its size."""
    return posts.withColumns(_build_cleaned_columns(scale_decimals))


def clean_follower_count(posts: DataFrame) -> DataFrame:
    """Clean only the follower count, for jobs that parse a subset of the fields."""
    return posts.withColumn(
        "follower_count", _build_cleaned_columns(False)["follower_count"]
    )


def rename_reserved_columns(
    df: DataFrame, mapping: Mapping[str, str] = RESERVED_NAMES
) -> DataFrame:
    """Rename columns whose names are reserved in the target data store."""
    return df.withColumnsRenamed(dict(mapping))


def to_batch_posts(cleaned_posts: DataFrame) -> DataFrame:
    """Map cleaned posts to the upsert table's schema, which has the tag count but not the array."""
    renamed_df = rename_reserved_columns(cleaned_posts).withColumnRenamed(
        "number_of_tags", "tag_list_count"
    )
    return renamed_df.drop("tag_list_clean")


def to_messages(
    posts: DataFrame, fields: Sequence[str], offset_col: str, time_col: str
) -> DataFrame:
    """Serialize each post as a UTF-8 JSON message keyed by id, with ``offset_col`` as its offset."""
    return posts.withColumn("_json", to_json_object(*fields)).selectExpr(
        f"{quoted(offset_col)} AS log_offset",
        "binary(unique_id) AS msg_key",
        "binary(_json) AS msg_value",
        f"{quoted(time_col)} AS msg_time",
    )


@cache
def missing_id_reason(payload: str) -> Column:
    """Classify why a payload has no post id: no_value, not_utf8, not_json, not_object or no_id."""
    text = decode_payload(payload)
    return (
        when(isnull(payload), "no_value")
        .when(isnull(text), "not_utf8")
        .when(~is_json(text), "not_json")
        .when(~text.rlike(r"\A\s*\{"), "not_object")
        .otherwise("no_id")
    )


# Cached because building these expressions takes hundreds of JVM calls.
@cache
def _parse_post_fields(payload: str, fields: tuple[str, ...]) -> Column:
    return parse_json(decode_payload(payload), select_fields(POST, fields))


@cache
def _build_cleaned_columns(scale_decimals: bool) -> dict[str, Column]:
    tags = split_tags("tag_list")
    return {
        "save_location": strip_prefix("save_location"),
        "follower_count": follower_count("follower_count", scale_decimals),
        "tag_list_clean": tags,
        "number_of_tags": count_tags(tags),
    }
