"""Plans that load, inspect and compact the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postyard.functions.columns import quoted
from postyard.jobs.archive import (
    compact_archive,
    compacted_archive,
    drain_log,
    refresh_archive,
)
from postyard.operators.records import parse_posts
from postyard.plans.workspace import Workspace
from postyard.reports import archive as reports
from postyard.schemas import POST_FIELDS
from postyard.sources.snapshot import load


def log_archive_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the log into an empty archive and return each post's archived record.

    The archive outlives the log's retention period. It stores each post's latest raw message, so
    the cleaning rules can change later.
    """
    workspace = Workspace(spark, data_dir)
    archive = workspace.empty_archive()
    drain_log(workspace.table("post_messages"), archive, workspace.quarantines.messages)
    return parse_posts(archive.read(), "body").select(
        "object_key", "log_offset", *POST_FIELDS
    )


def archive_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the archive in three incremental runs and return every object.

    Each run reads only messages added since the previous run. ``action`` indicates whether an
    object was kept, replaced or added; objects are never deleted.
    """
    workspace = Workspace(spark, data_dir)
    archive = workspace.filled_archive()
    dead_letters = workspace.quarantines.messages
    with workspace.replayed_log(parts=3) as replay_steps:
        for log in replay_steps:
            refresh_archive(log, archive, dead_letters, workspace.path("checkpoint"))
    existing_keys = workspace.table("archive_objects").selectExpr(
        "object_key", "true AS existed"
    )
    action_expr = """
        CASE WHEN log_offset IS NULL THEN 'kept'
             WHEN existed THEN 'replaced'
             ELSE 'added' END AS action"""
    return parse_posts(
        archive.read().join(existing_keys, "object_key", "left"), "body"
    ).selectExpr("object_key", action_expr, "log_offset", *map(quoted, POST_FIELDS))


def archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a few large files and return every object with its output file.

    Millions of small objects are slow to list and read. Compaction is lossless and preserves even
    malformed objects.
    """
    workspace = Workspace(spark, data_dir)
    compacted = compacted_archive(spark, workspace.path("compacted"))
    compact_archive(workspace.table("archive_objects"), compacted)
    return compacted.read_with_files().selectExpr(
        "* EXCEPT (file_path)", "split_part(file_path, '/', -1) AS packed_file"
    )


def archive_list_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all archived objects and flag file names that would collide in a flat directory.

    Downloaded files are named after the second segment of their key, so objects that share that
    segment would overwrite each other.
    """
    return reports.find_name_collisions(load(spark, data_dir, "archive_objects"))


def archive_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema from all archived records.

    Shows what a reader without an explicit schema would get, including unknown fields and types
    widened by a single outlier record.
    """
    return reports.infer_schema(load(spark, data_dir, "archive_objects"))


def archive_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a repair plan that gives every archived post one record at a safe key.

    Keys built from raw ids can be hidden, nested or outside the directory. This is a dry run that
    only reports what to keep, move or drop.
    """
    return reports.build_key_repair_plan(load(spark, data_dir, "archive_objects"))


def archive_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts for which the archive lags behind the log.

    Run this check after the archiver to measure what the next batch load would still miss.
    """
    return reports.find_lagging_posts(
        load(spark, data_dir, "post_messages"), load(spark, data_dir, "archive_objects")
    )
