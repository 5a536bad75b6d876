"""Archives of raw records, stored as objects with a key, a modification time and a body.

``open_compacted_archive`` uses large JSON Lines files and is the recommended layout at scale.
``ObjectArchive`` stores one file per post, for buckets that other tools read by key.
``JsonFiles`` reads records from a directory written by an external tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    length,
    lit,
    posexplode_outer,
    split,
    substring,
    url_encode,
    when,
)

from postyard.functions.json_text import decode_payload, is_json
from postyard.functions.object_keys import (
    DEFAULT_FOLDER,
    RECORD_SUFFIX,
    archive_key,
    file_stem,
    key_file_name,
)
from postyard.schemas import LONG, STORED_OBJECT, build_schema
from postyard.sources.folders import Folder
from postyard.sources.small_files import read_files, write_files
from postyard.sources.tables import KeyedTable

# log_offset is the offset of the message that produced the object, if known.
ARCHIVED_OBJECT = build_schema(STORED_OBJECT, log_offset=LONG)


def drop_folder_marker(
    objects_df: DataFrame, folder: str = DEFAULT_FOLDER
) -> DataFrame:
    """Filter out the empty marker object that object stores use to represent the directory."""
    return objects_df.where(col("object_key") != f"{folder}/")


def list_archive(objects_df: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Return the objects with a ``file_name`` column giving each one's name in a flat directory."""
    return drop_folder_marker(objects_df, folder).withColumn(
        "file_name", key_file_name("object_key")
    )


def count_archive(objects_df: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Return a single-row DataFrame with the object count."""
    return drop_folder_marker(objects_df, folder).selectExpr("count(*) AS objects")


def open_compacted_archive(spark: SparkSession, path: str) -> KeyedTable:
    """Open a JSON Lines archive in which an older message never overwrites a newer one.

    Keys are stored as column values, so an id cannot produce a hidden file or alter a path.
    """
    return KeyedTable(
        spark, path, ARCHIVED_OBJECT, ["object_key"], "log_offset", "json"
    )


class ObjectArchive:
    """An archive with one file per post, ``<folder>/<escaped id>.json``, under a bucket or path.

    Files do not store offsets, so the last write wins.
    """

    takes_empty_key = True

    def __init__(
        self, spark: SparkSession, uri: str, folder: str = DEFAULT_FOLDER
    ) -> None:
        self.spark = spark
        self._root = Folder(spark, uri)
        self._folder = folder

    def list_objects(self) -> DataFrame:
        """List ``object_key``, ``modified_at`` and ``size_bytes`` for all files, even hidden ones."""
        return self._files().select("object_key", "modified_at", "size_bytes")

    def read(self) -> DataFrame:
        """Read each file as an archived object."""
        return _to_archived_objects(self._files().withColumnRenamed("content", "body"))

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Write each ``<folder>/<id>.json`` object to its own file. Retries are idempotent."""
        id_length = length("object_key") - len(f"{self._folder}/{RECORD_SUFFIX}")
        unique_id = substring("object_key", lit(len(self._folder) + 2), id_length)
        file_name = concat(file_stem(unique_id), lit(RECORD_SUFFIX))
        files_df = df.select(file_name.alias("name"), expr("binary(body) AS content"))
        write_files(files_df, self._root / self._folder)

    def _files(self) -> DataFrame:
        object_key = expr(f"substring(path, {len(self._root.path) + 2})")
        return read_files(self.spark, self._root.path).withColumn(
            "object_key", object_key
        )


class JsonFiles:
    """A read-only archive view of the ``*.json`` files under a directory or glob.

    A file contains either a single record or one record per line. Each file is read in full.
    """

    def __init__(
        self, spark: SparkSession, uri: str, folder: str = DEFAULT_FOLDER
    ) -> None:
        self.spark = spark
        self._uri = uri
        self._folder = folder

    def read(self) -> DataFrame:
        """Read each record as an archived object, keyed by file path and record number."""
        files_df = read_files(self.spark, self._uri).where(
            col("path").endswith(RECORD_SUFFIX)
        )
        text = col("text")
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        whole_file = expr("array(string(content))")
        records = when(text.rlike(r"\S") & ~is_json(text), lines).otherwise(whole_file)
        record_id = format_string("%s@%010d", url_encode("path"), col("number") + 1)
        return _to_archived_objects(
            files_df.withColumn("text", decode_payload("content"))
            .select(
                "path", "modified_at", posexplode_outer(records).alias("number", "body")
            )
            .withColumn("object_key", archive_key(record_id, self._folder))
        )


def _to_archived_objects(files_df: DataFrame) -> DataFrame:
    body_expr = "string(body) AS body"
    null_offset_expr = "bigint(NULL) AS log_offset"
    return files_df.selectExpr("object_key", "modified_at", body_expr, null_offset_expr)
