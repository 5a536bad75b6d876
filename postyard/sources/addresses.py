"""Open stores by URI. Any URI not listed below is treated as a Hadoop-compatible path.

* ``kafka://host:9092,other:9092/topic`` is a log.
* ``cassandra://keyspace/table`` is an upsert table.
* ``jdbc:postgresql://host/database#table`` is an insert-only table or the source table.
* ``objects+s3://bucket`` or ``objects+/path`` is an archive with one file per post.
* A plain directory or glob of JSON files can be used as a read-only archive.

URIs do not contain credentials. Session settings named ``spark.postyard.jdbc.<option>`` and
``spark.postyard.kafka.<option>`` are passed to the connectors instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postyard.functions.object_keys import DEFAULT_FOLDER
from postyard.schemas import BATCH_POST, POST, SOURCE_POST, STREAM_POST
from postyard.sources import stores
from postyard.sources.archives import JsonFiles, ObjectArchive, open_compacted_archive
from postyard.sources.cassandra import CassandraTable
from postyard.sources.folders import Folder
from postyard.sources.jdbc import JdbcTable
from postyard.sources.json_files import read_json_records
from postyard.sources.kafka import KafkaLog
from postyard.sources.logs import FileLog, Log
from postyard.sources.tables import InsertTarget, Store, UpsertTarget


def open_log(spark: SparkSession, uri: str) -> Log:
    """Open a Kafka topic or a file-based log."""
    if not uri.startswith("kafka://"):
        return FileLog(spark, uri)
    bootstrap_servers, topic = _split_address(uri.removeprefix("kafka://"), "/")
    client_options = {
        f"kafka.{name}": value for name, value in _options(spark, "kafka").items()
    }
    return KafkaLog(spark, bootstrap_servers, topic, client_options)


def open_archive(
    spark: SparkSession, uri: str, folder: str = DEFAULT_FOLDER
) -> UpsertTarget:
    """Open an archive of individual objects or compacted JSON Lines files."""
    if uri.startswith("objects+"):
        return ObjectArchive(spark, uri.removeprefix("objects+"), folder)
    return open_compacted_archive(spark, uri)


def open_records(spark: SparkSession, uri: str, folder: str = DEFAULT_FOLDER) -> Store:
    """Open an archive, or a plain directory or glob of JSON files, for reading."""
    archive = open_archive(spark, uri, folder)
    if isinstance(archive, ObjectArchive) or archive.is_written():
        return archive
    return (
        archive if Folder(spark, uri).glob() is None else JsonFiles(spark, uri, folder)
    )


def open_batch_table(spark: SparkSession, uri: str) -> UpsertTarget:
    """Open the upsert table, backed by Cassandra or files."""
    if uri.startswith("cassandra://"):
        return CassandraTable(
            spark, *_split_address(uri.removeprefix("cassandra://"), "/"), BATCH_POST
        )
    return stores.batch_table(spark, uri)


def open_stream_table(spark: SparkSession, uri: str) -> InsertTarget:
    """Open the insert-only table, backed by a relational database or files."""
    if uri.startswith("jdbc:"):
        return JdbcTable(
            spark,
            *_split_address(uri, "#"),
            STREAM_POST,
            options=_options(spark, "jdbc"),
        )
    return stores.stream_table(spark, uri)


def read_source_table(spark: SparkSession, uri: str) -> DataFrame:
    """Read the full source table from a database, ``*.json`` files or Parquet."""
    if uri.endswith(".json"):
        return read_json_records(spark, uri, POST).to(SOURCE_POST)
    if uri.startswith("jdbc:"):
        options = _options(spark, "jdbc")
        return JdbcTable(
            spark, *_split_address(uri, "#"), SOURCE_POST, options=options
        ).read()
    return spark.read.schema(SOURCE_POST).parquet(uri)


def _split_address(uri: str, separator: str) -> tuple[str, str]:
    location, _, name = uri.rpartition(separator)
    if not location or not name:
        raise ValueError(
            f"The address must end in {separator!r} and a topic or table name."
        )
    return location, name


def _options(spark: SparkSession, connector: str) -> dict[str, str]:
    prefix = f"spark.postyard.{connector}."
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }
