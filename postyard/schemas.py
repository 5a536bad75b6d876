"""The post schema and the storage schemas derived from it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge schemas and extra columns. A repeated column keeps its position and takes the new type."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


POST = build_schema(
    category=TEXT,
    index=INT,
    unique_id=TEXT,
    title=TEXT,
    description=TEXT,
    follower_count=TEXT,
    tag_list=TEXT,
    is_image_or_video=TEXT,
    image_src=TEXT,
    downloaded=INT,
    save_location=TEXT,
)
POST_FIELDS = tuple(POST.names)
INTEGER_FIELDS = tuple(field.name for field in POST if field.dataType == INT)

# The source table stores the index as a 64-bit integer, although a valid index must fit in 32 bits.
SOURCE_POST = build_schema(POST, index=LONG)

# A cleaned post in the insert-only table.
STREAM_POST = build_schema(
    POST, follower_count=INT, tag_list_clean=ArrayType(TEXT), number_of_tags=INT
)

# A cleaned post in the upsert table, where "index" is a reserved word.
BATCH_POST = build_schema(
    select_fields(POST, ["unique_id", "category", "title", "description"]),
    build_schema(index_var=INT, follower_count=INT),
    select_fields(
        POST,
        ["tag_list", "is_image_or_video", "image_src", "downloaded", "save_location"],
    ),
    tag_list_count=INT,
)

REQUEST = build_schema(request_id=LONG, received_at=TIMESTAMP, body=TEXT)

MESSAGE = build_schema(
    log_offset=LONG,
    topic=TEXT,
    log_partition=INT,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_time=TIMESTAMP,
    time_type=INT,
    headers=ArrayType(build_schema(key=TEXT, value=BINARY)),
)

# Messages are ordered by offset; the partition only breaks ties.
MESSAGE_ORDER = ("log_offset", "log_partition")

STORED_OBJECT = build_schema(object_key=TEXT, modified_at=TIMESTAMP, body=TEXT)

# Rejection reasons for a record, with one entry per invalid field.
VALIDATION_ERRORS = ArrayType(build_schema(field=TEXT, reason=TEXT))
