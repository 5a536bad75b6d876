"""Archive audits: name collisions, schema inference, key repair and stale records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postyard.functions.columns import to_sql_list
from postyard.functions.object_keys import (
    DEFAULT_FOLDER,
    archive_key,
    escape_name,
    is_record_key,
)
from postyard.operators.keys import latest_per_key
from postyard.operators.ordered import sort_with_position, with_running_aggregates
from postyard.operators.records import (
    explode_json_fields,
    parse_post_id,
    parse_posts,
    read_posts,
)
from postyard.operators.skew import TwoPhaseAggregate, with_group_aggregates
from postyard.schemas import POST_FIELDS
from postyard.session import materialize
from postyard.sources.archives import count_archive, list_archive, drop_folder_marker


def find_name_collisions(objects: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """List each object with its size and the number of objects that share its file name."""
    listing = list_archive(objects, folder).selectExpr(
        "object_key",
        "file_name",
        "bigint(octet_length(body)) AS size_bytes",
        "modified_at",
    )
    with_name_counts = with_group_aggregates(
        listing, ["file_name"], ["object_key"], same_name=TwoPhaseAggregate("sum", "1L")
    )
    total = count_archive(objects, folder).scalar().alias("total_objects")
    return with_name_counts.select(*listing.columns, "same_name", total)


def infer_schema(objects: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Return every field in the archived records with the narrowest type that fits its values.

    Records are aggregated to one row per field name before positions are assigned.
    """
    inferred_type = """
        CASE array_join(array_sort(array_remove(collect_set(json_type), 'null')), ' ')
             WHEN 'integer' THEN 'bigint'
             WHEN 'float' THEN 'double'
             WHEN 'float integer' THEN 'double'
             WHEN 'boolean' THEN 'boolean'
             WHEN 'array' THEN 'array'
             WHEN 'object' THEN 'struct'
             ELSE 'string' END AS inferred_type"""
    records = objects.where(is_record_key("object_key", folder))
    fields = (
        explode_json_fields(records, "body", beyond_64_bits="float")
        .groupBy("field", "json_type")
        .agg(expr("count(*) AS records"))
        .groupBy("field")
        .agg(
            expr(inferred_type),
            expr("sum(records) AS present"),
            expr("sum(if(json_type = 'null', 0, records)) AS non_null"),
        )
    )
    ranked = with_running_aggregates(
        sort_with_position(fields, "field"),
        "position",
        before={"rank": TwoPhaseAggregate("sum", "1")},
    )
    return ranked.selectExpr(
        "field", "int(ifnull(rank, 0)) + 1 AS position", *fields.columns[1:]
    )


def build_key_repair_plan(
    objects: DataFrame, folder: str = DEFAULT_FOLDER
) -> DataFrame:
    """Assign each object an action so that every post has one record at a safely escaped key.

    ``action`` is ``keep`` or ``move`` for a post's latest object, ``superseded`` for its other
    objects, and ``unreadable`` if no post id can be parsed from the body.
    """
    parsed = parse_post_id(drop_folder_marker(objects, folder), "body")
    versions = materialize(parsed.select("object_key", "modified_at", "unique_id"))
    latest_agg = TwoPhaseAggregate("max", "struct(modified_at, object_key)")
    action = """
        CASE WHEN unique_id IS NULL THEN 'unreadable'
             WHEN object_key != newest.object_key THEN 'superseded'
             WHEN object_key = safe_key THEN 'keep'
             ELSE 'move' END AS action"""
    return (
        with_group_aggregates(
            versions, ["unique_id"], ["object_key"], newest=latest_agg
        )
        .withColumn("safe_key", archive_key(escape_name("unique_id"), folder))
        .selectExpr("object_key", "unique_id", "safe_key", action)
    )


def find_lagging_posts(
    messages: DataFrame, objects: DataFrame, folder: str = DEFAULT_FOLDER
) -> DataFrame:
    """Return posts whose archived record does not match their latest message.

    ``status`` is ``missing``, ``unreadable`` or ``stale``. The result is empty after archiving.
    """
    record_struct = f"struct({to_sql_list(POST_FIELDS)})"
    log_posts = read_posts(messages, *POST_FIELDS).withColumn(
        "key", archive_key("unique_id", folder)
    )
    latest = latest_per_key(
        log_posts.selectExpr(
            "key", "log_offset", "msg_time", f"{record_struct} AS sent"
        ),
        ["key"],
        ["log_offset"],
    )
    archived = parse_posts(objects, "body").selectExpr(
        "object_key AS key",
        "modified_at AS archived_at",
        f"{record_struct} AS archived",
    )
    status = """
        CASE WHEN archived IS NULL THEN 'missing'
             WHEN archived.unique_id IS NULL THEN 'unreadable'
             ELSE 'stale' END AS status"""
    return (
        latest.join(archived, "key", "left")
        .where("NOT sent <=> archived")
        .selectExpr("sent.unique_id", "log_offset", "msg_time", "archived_at", status)
    )
