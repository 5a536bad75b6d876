"""Per-run data stores, populated from a snapshot."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postyard.schemas import BATCH_POST, build_schema
from postyard.session import new_scratch_path
from postyard.sources import snapshot, stores
from postyard.sources.archives import open_compacted_archive
from postyard.sources.folders import Folder
from postyard.sources.logs import FileFeed, FileLog
from postyard.sources.tables import AppendTable, KeyedTable
from postyard.streaming.runner import Subscription

Arrivals = Iterator[FileFeed]


def replay(df: DataFrame, feed: FileFeed, parts: int) -> Iterator[FileFeed]:
    """Publish rows to a feed in equal-width position ranges, yielding the feed after each."""
    bounds = df.agg(F.min(feed.position), F.max(feed.position)).first()
    low, high = (position or 0 for position in bounds)
    for staged in feed.stage(
        df, [low + (high - low) * n // parts for n in range(1, parts)]
    ):
        feed.publish(staged)
        yield feed


class Workspace:
    """A fresh scratch directory for a single run."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._root = new_scratch_path(spark, "run")
        self.quarantines = stores.QuarantineTables(spark, self._root)

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> DataFrame:
        """Load a table from the snapshot."""
        return snapshot.load(self.spark, self._data_dir, name)

    def empty_log(self, topic: str = "posts") -> FileLog:
        """Create an empty message log."""
        log = FileLog(self.spark, self.path(f"log-{topic}"), topic)
        log.create()
        return log

    def empty_archive(self) -> KeyedTable:
        """Return an empty archive."""
        return open_compacted_archive(self.spark, self.path("archive"))

    def empty_batch_table(self) -> KeyedTable:
        """Return a handle to an upsert table that does not exist yet."""
        return stores.batch_table(self.spark, self.path("batch_posts"), BATCH_POST)

    def empty_stream_table(self) -> AppendTable:
        """Return a handle to an insert-only table that does not exist yet."""
        return stores.stream_table(self.spark, self.path("stream_posts"))

    def filled_archive(self) -> KeyedTable:
        """Create an archive populated with the snapshot's objects."""
        archive = self.empty_archive()
        archive.replace(
            self.table("archive_objects").selectExpr("*", "bigint(NULL) AS log_offset")
        )
        return archive

    def filled_batch_table(self, *extra_columns: str) -> KeyedTable:
        """Create an upsert table from the snapshot, with extra columns as SQL expressions."""
        df = self.table("batch_posts").selectExpr("*", *extra_columns)
        table = stores.batch_table(
            self.spark, self.path("batch_posts"), build_schema(df.schema)
        )
        table.replace(df)
        return table

    def filled_stream_table(self, *extra_columns: str) -> AppendTable:
        """Create an insert-only table from the snapshot, with extra columns as SQL expressions."""
        df = self.table("stream_posts").selectExpr("*", *extra_columns)
        table = stores.stream_table(
            self.spark, self.path("stream_posts"), build_schema(df.schema)
        )
        table.replace(df)
        return table

    def subscription(self, **overrides: object) -> Subscription:
        """Return a subscription that by default reads from the earliest offset until caught up."""
        options = {"start": "earliest", "until_drained": True, **overrides}
        return Subscription(self.path("checkpoint"), **options)

    @contextmanager
    def replayed_log(self, parts: int = 2) -> Iterator[Arrivals]:
        """Replay the snapshot's messages through a temporary log that is deleted on exit."""
        with Folder.temporary(self.spark, "replay") as folder:
            log = FileLog(self.spark, folder.path)
            yield replay(self.table("post_messages"), log, parts)

    @contextmanager
    def replayed_requests(self, parts: int = 2) -> Iterator[Arrivals]:
        """Replay the snapshot's requests through a temporary feed that is deleted on exit."""
        with Folder.temporary(self.spark, "replay") as folder:
            feed = stores.open_request_feed(self.spark, folder.path)
            yield replay(self.table("post_requests"), feed, parts)

    def stream_log(
        self, start_query: Callable[[FileFeed, Subscription], StreamingQuery]
    ) -> None:
        """Run a streaming job over the whole log, stopping and restarting it halfway."""
        with self.replayed_log() as replay_steps:
            for log in replay_steps:
                start_query(log, self.subscription()).awaitTermination()
