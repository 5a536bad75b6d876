"""Read and write system snapshots: all six stores as Parquet tables in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postyard.schemas import (
    BATCH_POST,
    LONG,
    MESSAGE,
    REQUEST,
    SOURCE_POST,
    STORED_OBJECT,
    STREAM_POST,
    build_schema,
)
from postyard.sources.formats import conform_to_schema

# Stored tables use a 64-bit upstream row index, although the index of a new post must fit in 32 bits.
TABLES = {
    "source_posts": SOURCE_POST,
    "post_requests": REQUEST,
    "post_messages": MESSAGE,
    "archive_objects": STORED_OBJECT,
    "batch_posts": build_schema(BATCH_POST, index_var=LONG),
    "stream_posts": build_schema(STREAM_POST, index=LONG),
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def save(rows: DataFrame, data_dir: str, table: str) -> None:
    """Write a table to a snapshot. Fails without overwriting if the table already exists."""
    conform_to_schema(rows, TABLES[table]).write.parquet(
        f"{data_dir}/{table}.parquet", compression="zstd"
    )
