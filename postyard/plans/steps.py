"""Plans that run individual pipeline steps in isolation on a full table to show their effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postyard.functions import cleaning, json_text, object_keys
from postyard.jobs import ingest
from postyard.jobs.archive import drain_log
from postyard.operators import keys, records, validation
from postyard.plans.ingest import published_posts
from postyard.plans.workspace import Workspace
from postyard.reports import reconcile
from postyard.schemas import POST, POST_FIELDS, STREAM_POST
from postyard.sources import archives
from postyard.sources.snapshot import load


def decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload as text. Invalid UTF-8 yields null."""
    value = json_text.decode_payload("msg_value").alias("value")
    return load(spark, data_dir, "post_messages").select("log_offset", value)


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived body with the post schema, keeping its object key."""
    objects = records.parse_posts(load(spark, data_dir, "archive_objects"), "body")
    return objects.select("object_key", *POST_FIELDS)


def flattened_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's parsed record into columns, keeping its offset."""
    record = json_text.parse_json(json_text.decode_payload("msg_value"), POST)
    messages = records.flatten_struct(load(spark, data_dir, "post_messages"), record)
    return messages.select("log_offset", *POST_FIELDS)


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid requests with their coerced fields."""
    checked_requests = validation.check_requests(load(spark, data_dir, "post_requests"))
    valid_requests, _ = validation.split_valid(checked_requests)
    return valid_requests.select("request_id", *POST_FIELDS)


def renamed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source table with reserved column names replaced."""
    return records.rename_reserved_columns(load(spark, data_dir, "source_posts"))


def storage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source post's save location with and without its prefix."""
    path = cleaning.strip_prefix("save_location").alias("path")
    return load(spark, data_dir, "source_posts").select(
        "unique_id", "save_location", path
    )


def expanded_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the magnitude suffixes in each source post's follower count string."""
    expanded = cleaning.expand_magnitude("follower_count").alias("expanded")
    return load(spark, data_dir, "source_posts").select(
        "unique_id", "follower_count", expanded
    )


def follower_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each source post's follower count string as a number."""
    followers = cleaning.follower_count("follower_count").alias("followers")
    return load(spark, data_dir, "source_posts").select(
        "unique_id", "follower_count", followers
    )


def tag_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each source post's tag list into an array."""
    tags = cleaning.split_tags("tag_list").alias("tags")
    return load(spark, data_dir, "source_posts").select("unique_id", tags)


def tag_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elements in each source post's tag list."""
    tag_count = cleaning.count_tags(cleaning.split_tags("tag_list")).alias(
        "number_of_tags"
    )
    return load(spark, data_dir, "source_posts").select("unique_id", tag_count)


def packed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of the insert-only table as a JSON object."""
    value = json_text.to_json_object(*STREAM_POST.names).alias("value")
    return load(spark, data_dir, "stream_posts").select("unique_id", value)


def archive_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive key for each source post."""
    key = object_keys.archive_key("unique_id").alias("object_key")
    return load(spark, data_dir, "source_posts").select("unique_id", key)


def object_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file name from each object key."""
    file_name = object_keys.key_file_name("object_key").alias("file_name")
    return load(spark, data_dir, "archive_objects").select("object_key", file_name)


def archive_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived objects, excluding the folder marker."""
    listing = archives.list_archive(load(spark, data_dir, "archive_objects"))
    return listing.select("object_key", "file_name")


def archive_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived objects."""
    return archives.count_archive(load(spark, data_dir, "archive_objects"))


def last_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parsed message for each post."""
    posts = records.read_posts(load(spark, data_dir, "post_messages"), *POST_FIELDS)
    post_versions = posts.select("log_offset", *POST_FIELDS)
    return keys.latest_per_key(post_versions, ["unique_id"], ["log_offset"])


def insertable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that would not violate the insert-only table's primary key."""
    posts = records.read_posts(load(spark, data_dir, "post_messages"))
    existing_posts = load(spark, data_dir, "stream_posts")
    incoming_keys = posts.select("log_offset", "unique_id")
    insertable, _ = keys.enforce_unique_key(
        incoming_keys, existing_posts, "unique_id", "log_offset"
    )
    return insertable


def published_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source table without validation and return the parsed messages."""
    workspace = Workspace(spark, data_dir)
    log = workspace.empty_log()
    ingest.publish_records(workspace.table("source_posts"), log)
    return published_posts(log).drop("log_offset")


def archived_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the log into an empty archive and return each object's key, offset and raw body."""
    workspace = Workspace(spark, data_dir)
    archive = workspace.empty_archive()
    drain_log(workspace.table("post_messages"), archive, workspace.quarantines.messages)
    return archive.read().select("object_key", "log_offset", "body")


def upserted_batch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's current version into the prepopulated batch table and return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.filled_batch_table()
    table.upsert(reconcile.current_posts(workspace.table("post_messages")))
    return table.read()
