"""Export stored posts in the formats that downstream tools need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, posexplode

from postyard.functions.cleaning import split_tags
from postyard.functions.object_keys import folder_name
from postyard.schemas import BATCH_POST, INT, LONG, TEXT, build_schema
from postyard.sources.tables import FileTable


def get_category_export_table(spark: SparkSession, path: str) -> FileTable:
    """Return the JSON Lines table that ``export_by_category`` writes."""
    schema = build_schema(BATCH_POST, index_var=LONG, category_key=TEXT)
    return FileTable(
        spark, path, schema, file_format="json", partition_by="category_key"
    )


def export_by_category(batch_posts: DataFrame, target: FileTable) -> None:
    """Overwrite the target with all posts, partitioned by category.

    Large partitions are split across multiple files.
    """
    keyed_posts = batch_posts.withColumn("category_key", folder_name("category"))
    target.replace(keyed_posts.hint("rebalance", "category_key"))


def post_tags(spark: SparkSession, path: str) -> FileTable:
    """Return the table that ``unnest_tags`` writes."""
    return FileTable(
        spark, path, build_schema(unique_id=TEXT, position=INT, tag=TEXT, category=TEXT)
    )


def unnest_tags(stream_posts: DataFrame, target: FileTable) -> None:
    """Overwrite the target with one row per element of each post's tag array, numbered from 1.

    For posts loaded without the array, fall back to splitting the raw tag string.
    """
    tags = coalesce("tag_list_clean", split_tags("tag_list"))
    exploded = stream_posts.select("unique_id", "category", posexplode(tags))
    target.replace(exploded.selectExpr("*", "pos + 1 AS position", "col AS tag"))
