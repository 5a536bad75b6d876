"""Definitions of the system's standard file-backed tables, each opened from a path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postyard.schemas import (
    BATCH_POST,
    BINARY,
    VALIDATION_ERRORS,
    LONG,
    MESSAGE,
    REQUEST,
    SOURCE_POST,
    STORED_OBJECT,
    STREAM_POST,
    TEXT,
    build_schema,
)
from postyard.session import cached
from postyard.sources.logs import FileFeed
from postyard.sources.tables import AppendTable, KeyedTable

# The columns that uniquely identify a message.
MESSAGE_ID_COLUMNS = ("topic", "log_partition", "log_offset")

# The file-backed upsert table also stores the offset of each row's source message.
_VERSIONED_POST = build_schema(BATCH_POST, log_offset=LONG)


def open_request_feed(spark: SparkSession, path: str) -> FileFeed:
    """Open a directory of Parquet files as a feed of captured requests."""
    return FileFeed(spark, path, REQUEST, "request_id")


def batch_table(
    spark: SparkSession, path: str, schema: StructType = _VERSIONED_POST
) -> KeyedTable:
    """Open the upsert table. If the schema has ``log_offset``, stale updates are ignored."""
    version_column = "log_offset" if "log_offset" in schema.names else None
    return KeyedTable(spark, path, schema, ["unique_id"], version_column)


def stream_table(
    spark: SparkSession, path: str, schema: StructType = STREAM_POST
) -> AppendTable:
    """Open the append-only table, bucketed by post ID."""
    return AppendTable(spark, path, schema, bucket_by="unique_id")


class DeadLetterTable(AppendTable):
    """Immutable rows, unique by key and partitioned into four-week periods of ``time_column``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time_column: str,
    ) -> None:
        super().__init__(
            spark,
            path,
            schema,
            partition_by=f"unix_seconds({time_column}) DIV (28 * 86400)",
        )
        self._keys = list(keys)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert rows with new keys. Existing rows are immutable, so nothing is rewritten."""
        if not self.is_written():
            self.append(rows, label)
            return
        self._complete_pending()
        with cached(rows):
            existing_df = self.read(self.partitions_of(rows))
            self.append(rows.join(existing_df, self._keys, "left_anti"), label)


class CorruptLineTable(KeyedTable):
    """Raw corrupt lines, keyed by file path and line content so that reloads are idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(
            source_file=TEXT, path=TEXT, line=BINARY, reason=TEXT, count=LONG
        )
        super().__init__(spark, path, build_schema(schema, line_key=TEXT), ["line_key"])

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert lines, aggregating duplicates within a file into one row with a count."""
        line_counts_df = rows.groupBy("source_file", "path", "line", "reason").count()
        line_key_expr = "sha2(path || sha2(line, 256), 256) AS line_key"
        super().upsert(line_counts_df.selectExpr("*", line_key_expr), label)


class QuarantineTables:
    """The quarantine tables for records that jobs cannot load, under one root directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    @property
    def requests(self) -> DeadLetterTable:
        """Rejected requests, with their raw body and all validation errors."""
        path = f"{self._path}/rejected_requests"
        schema = build_schema(REQUEST, faults=VALIDATION_ERRORS)
        return DeadLetterTable(self._spark, path, schema, ["request_id"], "received_at")

    @property
    def rows(self) -> AppendTable:
        """Rejected upstream rows, with all validation errors."""
        schema = build_schema(SOURCE_POST, faults=VALIDATION_ERRORS)
        return AppendTable(self._spark, f"{self._path}/rejected_rows", schema)

    @property
    def messages(self) -> DeadLetterTable:
        """Dead letters: messages with no readable post ID, with envelope, payload and reason."""
        path = f"{self._path}/dead_letters"
        schema = build_schema(MESSAGE, reason=TEXT)
        return DeadLetterTable(
            self._spark, path, schema, MESSAGE_ID_COLUMNS, "msg_time"
        )

    @property
    def objects(self) -> KeyedTable:
        """Archived objects with no readable post ID, with the failure reason."""
        schema = build_schema(STORED_OBJECT, reason=TEXT)
        return KeyedTable(
            self._spark, f"{self._path}/unreadable_objects", schema, ["object_key"]
        )

    @property
    def lines(self) -> CorruptLineTable:
        """Plain-file lines with no readable post ID, with their source file and failure reason."""
        return CorruptLineTable(self._spark, f"{self._path}/unreadable_lines")
