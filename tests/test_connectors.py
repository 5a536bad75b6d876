"""Connector tests that run without an external server.

JDBC uses embedded Derby in the Spark JVM. The Kafka and Cassandra tests check what is passed to
the connector. All hostnames and client IDs are fictitious.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader
from postyard.operators.records import to_batch_posts, clean_posts, parse_posts
from postyard.schemas import BATCH_POST, MESSAGE, STREAM_POST
from postyard.sources import addresses
from postyard.sources.cassandra import CassandraTable
from postyard.sources.jdbc import get_dialect
from postyard.sources.stores import QuarantineTables
from tests.comparing import values
from tests.samples import make_df, make_message, make_post_json

KAFKA_COLUMNS = (
    "offset topic partition key value timestamp timestampType headers".split()
)


@pytest.fixture
def database() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_postgresql_dialect_uses_primary_key_and_native_array():
    dialect = get_dialect("jdbc:postgresql://db.example.com/events")
    create_sql = dialect.create_table("posts", STREAM_POST, "unique_id")
    insert_sql = dialect.insert_missing("posts", "staging", STREAM_POST, "unique_id")
    assert (
        '"tag_list_clean" TEXT[], "number_of_tags" INT, PRIMARY KEY ("unique_id")'
        in create_sql
    )
    assert insert_sql.endswith('ON CONFLICT ("unique_id") DO NOTHING')
    with pytest.raises(ValueError, match="Unsupported"):
        get_dialect("jdbc:other://db.example.com")


def test_kafka_read_options_include_headers_and_rate_limit(spark, monkeypatch):
    calls = []

    def fake_load(reader, **options):
        calls.append(options)
        return make_df(spark, [make_message(3, "x")]).toDF(*KAFKA_COLUMNS)

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    spark.conf.set("spark.postyard.kafka.client.id", "tester")
    log = addresses.open_log(
        spark, "kafka://one.example.com:9092,two.example.com:9092/posts"
    )
    spark.conf.unset("spark.postyard.kafka.client.id")

    assert (
        log.read().schema == log.read_stream("latest", 500, "unused").schema == MESSAGE
    )
    batch_options, stream_options = calls
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "one.example.com:9092,two.example.com:9092",
        "kafka.client.id": "tester",
        "subscribe": "posts",
        "includeHeaders": "true",
        "failOnDataLoss": "false",
    }
    assert (
        batch_options.items()
        >= {**common_options, "startingOffsets": "earliest"}.items()
    )
    assert (
        stream_options.items()
        >= {**common_options, "startingOffsets": "latest"}.items()
    )
    assert stream_options["maxOffsetsPerTrigger"] == "500"


def test_kafka_write_preserves_order_per_key(spark, monkeypatch):
    sent = []

    def fake_save(writer, **options):
        assert (options["format"], options["topic"]) == ("kafka", "posts")
        sent.extend(
            writer._df.selectExpr("key", "value", "spark_partition_id()").collect()
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    messages = [
        make_message(n, str(n), msg_key=b"ab"[n % 2 :]) for n in reversed(range(10))
    ]
    addresses.open_log(spark, "kafka://one.example.com:9092/posts").append(
        make_df(spark, messages)
    )
    assert [value for key, value, _ in sent if key == b"b"] == [
        b"1",
        b"3",
        b"5",
        b"7",
        b"9",
    ]
    assert len({partition_id for key, _, partition_id in sent if key == b"b"}) == 1


def test_catalog_table_has_partition_key_and_upserts_by_column_name(spark):
    table = CassandraTable(
        spark, "default", "keyed_posts", BATCH_POST, catalog="spark_catalog"
    )
    assert table.create_statement().endswith(
        "USING cassandra PARTITIONED BY (`unique_id`)"
    )
    spark.sql(table.create_statement().replace("USING cassandra", "USING parquet"))
    table.upsert(
        to_batch_posts(
            clean_posts(
                parse_posts(make_df(spark, [make_message(0, make_post_json())]))
            )
        )
    )
    assert values(table.read(), "unique_id", "index_var", "tag_list_count") == [
        ("p-7", 7, 3)
    ]


def test_jdbc_url_requires_table_name(spark):
    with pytest.raises(ValueError, match="table name"):
        addresses.open_stream_table(spark, "jdbc:postgresql://db.example.com/events")
