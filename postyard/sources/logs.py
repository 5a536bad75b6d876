"""Message log protocols and their Parquet-backed implementations."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import Literal, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, get, lit
from pyspark.sql.types import StructType

from postyard.functions.columns import quoted
from postyard.operators.ordered import with_running_aggregates
from postyard.operators.skew import TwoPhaseAggregate
from postyard.schemas import LONG, MESSAGE, build_schema
from postyard.session import setting
from postyard.sources.folders import Folder, validate_label
from postyard.sources.formats import FILE_OPTIONS, conform_to_schema

StartPosition = Literal["earliest", "latest"]

_SEGMENT_PATTERN = re.compile(r"segment-(\d+)-(.*)")
_SEGMENT_NO_EXPR = (
    "try_cast(regexp_extract(_metadata.file_path, '.*/segment-([0-9]+)-', 1) AS bigint)"
)

# Parsing dominates consumer runtime, so use small row groups to split even small files across tasks.
_SEGMENT_OPTIONS = {
    **FILE_OPTIONS["parquet"],
    "compression": "snappy",
    "parquet.block.size": str(2 * 1024 * 1024),
}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class Feed(Protocol):
    """An ordered source of rows that supports batch and streaming reads."""

    def read(self) -> DataFrame:
        """Read all currently available rows."""

    def read_stream(
        self, start: StartPosition, max_per_batch: int | None, checkpoint: str
    ) -> DataFrame:
        """Read rows as a stream. ``start`` applies only to a new checkpoint."""


class Log(Feed, Protocol):
    """A writable feed of messages with the ``MESSAGE`` schema."""

    def append(self, df: DataFrame, label: str = "") -> bool:
        """Publish messages in ``log_offset`` order, or raise. Return False if the label exists."""

    def resume(self, producer: str) -> int | None:
        """Return the highest ``log_offset`` appended by the producer, if known."""


class FileFeed:
    """A file-based feed with a single producer that assigns its own row positions.

    Each append is written to a hidden staging directory and then committed by renaming it.
    This requires a file system with atomic directory renames, such as HDFS or a POSIX mount.
    Late-arriving rows may fill gaps between earlier positions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, position: str
    ) -> None:
        self.spark = spark
        self.position = position
        self._schema = schema
        self._folder = Folder(spark, path)

    def create(self) -> None:
        """Create the feed directory. Reads fail until it exists."""
        self._folder.create()

    def read(self) -> DataFrame:
        """Read all currently available rows."""
        return self._read(self._folder.path)

    def read_stream(
        self, start: StartPosition, max_per_batch: int | None, checkpoint: str
    ) -> DataFrame:
        """Read rows as a stream. ``start`` applies only to a new checkpoint."""
        if max_per_batch is not None:
            raise ValueError(
                "This job takes whole files from a log in a folder, and has no cap."
            )
        return self._stream(start, checkpoint).drop("_segment")

    def arrivals(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Stream only row positions and segment numbers. Use ``ranges`` to split each micro-batch."""
        return self._stream(start, checkpoint).select(self.position, "_segment")

    def ranges(self, positions_df: DataFrame, chunk_size: int) -> DataFrame:
        """Return ``(number, low, high, segments)`` for each chunk of up to ``chunk_size`` rows."""
        ranked_df = with_running_aggregates(
            positions_df, self.position, before={"rank": TwoPhaseAggregate("sum", "1L")}
        )
        return ranked_df.groupBy(
            expr(f"ifnull(rank, 0) DIV {chunk_size} AS number")
        ).agg(
            F.min(self.position).alias("low"),
            F.max(self.position).alias("high"),
            collect_set("_segment").alias("segments"),
        )

    def read_range(self, bounds: Row) -> DataFrame:
        """Read the rows in a range returned by ``ranges``."""
        segment_dirs = {
            int(match[1]): match[0] for match in self._folder.matching(_SEGMENT_PATTERN)
        }
        paths = [
            self._folder / segment_dirs[segment_no] for segment_no in bounds.segments
        ]
        df = self._read(*paths or [self._folder.path])
        return df.where(col(self.position).between(bounds.low, bounds.high))

    def last_position(self) -> int | None:
        """Return the highest position, or None if the feed is empty."""
        return (
            self.read().agg(F.max(self.position)).first()[0]
            if self._segments()
            else None
        )

    def append(self, df: DataFrame, label: str = "") -> bool:
        """Publish rows as one segment. Skip the write and return False if the label exists."""
        if validate_label(label) and self.has_label(label):
            return False
        self.publish(self.stage(df)[0], label)
        return True

    def has_label(self, label: str) -> bool:
        """Return whether a segment with this label has been published."""
        return any(
            match[2] == label for match in self._folder.matching(_SEGMENT_PATTERN)
        )

    def stage(self, df: DataFrame, boundaries: Sequence[int] = ()) -> list[str]:
        """Write rows as hidden segments in one pass, and return the segment names in order.

        A new segment starts after each position in ``boundaries``.
        """
        staging_dir = f"_staged-{uuid.uuid4().hex}"
        df = conform_to_schema(df, self._schema)
        partition_columns = []
        segments = [staging_dir]
        if boundaries:
            partition_expr = " + ".join(
                f"int({quoted(self.position)} > {boundary})" for boundary in boundaries
            )
            df = df.selectExpr("*", f"{partition_expr} AS part")
            partition_columns = ["part"]
            segments = [
                f"{staging_dir}/part={index}" for index in range(len(boundaries) + 1)
            ]
        # Allow one concurrent writer per segment so tasks do not have to sort by segment first.
        with setting(self.spark, _OPEN_FILES_SETTING, str(len(segments) + 1)):
            df.write.options(**_SEGMENT_OPTIONS).parquet(
                self._folder / staging_dir, None, partition_columns
            )
        return segments

    def publish(self, staged_segment: str, label: str = "") -> None:
        """Commit a staged segment, making it visible to readers. The segment may be empty."""
        self._folder.create(staged_segment)
        self._folder.rename(
            staged_segment, f"segment-{self._segments() + 1:010d}-{label}"
        )

    def _segments(self) -> int:
        return max(
            (int(match[1]) for match in self._folder.matching(_SEGMENT_PATTERN)),
            default=0,
        )

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _stream(self, start: StartPosition, checkpoint: str) -> DataFrame:
        skipped_segments = Folder(self.spark, checkpoint).remember(
            f"skipped-{self.position}",
            lambda: str(self._segments() if start == "latest" else 0),
        )
        return (
            self.spark.readStream.schema(self._schema)
            .parquet(self._folder.path, recursiveFileLookup=True)
            .selectExpr("*", f"{_SEGMENT_NO_EXPR} AS _segment")
            .where(
                f"ifnull(_segment > {skipped_segments}, true)"
                if int(skipped_segments)
                else "true"
            )
        )


class FileLog(FileFeed):
    """A file-based message log with a single partition."""

    def __init__(self, spark: SparkSession, path: str, topic: str = "posts") -> None:
        super().__init__(spark, path, MESSAGE, "log_offset")
        self._defaults = {
            "topic": topic,
            "log_partition": 0,
            "time_type": 0,
            "headers": None,
        }

    def stage(self, df: DataFrame, boundaries: Sequence[int] = ()) -> list[str]:
        """Stage messages, adding defaults for missing envelope columns."""
        default_columns = {
            name: lit(value).cast(MESSAGE[name].dataType)
            for name, value in self._defaults.items()
            if name not in df.columns
        }
        return super().stage(
            df.withColumns(default_columns) if default_columns else df, boundaries
        )

    def resume(self, producer: str) -> int | None:
        """Return the highest offset. Reject a second producer, since its offsets would collide."""
        owner = self._folder.remember("_producer", lambda: validate_label(producer))
        if owner != producer:
            raise ValueError(
                f"{self._folder.path} is numbered by {owner!r}, not by {producer!r}."
            )
        return self.last_position()


class PartitionedLog(FileFeed):
    """A file-based message log in which each partition has contiguous offsets starting at 0.

    ``source_offset`` preserves a message's offset in its source log. Each segment stores the
    partitions' end offsets in a metadata file, so appends never scan existing messages.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, build_schema(MESSAGE, source_offset=LONG), "source_offset"
        )
        self.path = self._folder.path

    def ends(self) -> list[int]:
        """Return the next offset of each partition, or an empty list before the first write."""
        segments = self._folder.matching(_SEGMENT_PATTERN)
        return self._folder.read_note(f"{segments[-1][0]}/_ends") if segments else []

    def extend(self, messages_df: DataFrame, num_partitions: int, label: str) -> None:
        """Atomically append messages to their ``log_partition`` in ``source_offset`` order.

        Offsets are assigned in blocks of source offsets, so even a single partition is processed
        in parallel. ``messages_df`` is read more than once and should be materialized.
        """
        start_offsets = self.ends() or [0] * num_partitions
        counts = dict(messages_df.groupBy("log_partition").count().collect())
        preceding_count = {"ahead": TwoPhaseAggregate("sum", "1L")}
        ranked_df = with_running_aggregates(
            messages_df, self.position, ["log_partition"], before=preceding_count
        )
        offset = get(lit(start_offsets), "log_partition") + expr("ifnull(ahead, 0)")
        [staged_segment] = self.stage(ranked_df.withColumn("log_offset", offset))
        end_offsets = [
            start + counts.get(partition, 0)
            for partition, start in enumerate(start_offsets)
        ]
        self._folder.write_note(f"{staged_segment}/_ends", end_offsets)
        self.publish(staged_segment, validate_label(label))
