"""A Kafka-backed message log. Requires the ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from postyard.schemas import MESSAGE
from postyard.sources.logs import StartPosition

# Maps Kafka connector column names to MESSAGE column names.
_ENVELOPE_COLUMN_MAPPING = {
    "offset": "log_offset",
    "partition": "log_partition",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_time",
    "timestampType": "time_type",
}


class KafkaLog:
    """A Kafka topic. ``options``, such as authentication settings, pass through to the connector.

    Offsets order messages only within a partition. Messages are keyed by post id, so per-post
    ordering is preserved regardless of the number of partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._topic = topic
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def read(self) -> DataFrame:
        """Read all retained messages up to the latest offsets."""
        options = self._read_options("earliest") | {"endingOffsets": "latest"}
        return _to_envelope(self.spark.read.load(**options))

    def read_stream(
        self, start: StartPosition, max_per_batch: int | None, checkpoint: str
    ) -> DataFrame:
        """Read messages as a stream. The connector checkpoints its own starting offsets."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(max_per_batch)} if max_per_batch else {}
        )
        return _to_envelope(
            self.spark.readStream.load(**self._read_options(start), **rate_limit)
        )

    def append(self, df: DataFrame, label: str = "") -> bool:
        """Send messages with at-least-once delivery. Fail unless all replicas acknowledge them.

        The broker orders messages by arrival, so a single task sends each key's messages in order.
        """
        partition_key = expr("coalesce(msg_key, binary(string(log_offset)))")
        header_columns = ["headers"] if "headers" in df.columns else []
        options = {"topic": self._topic, "kafka.acks": "all", **self._options}
        (
            df.repartition(partition_key)
            .sortWithinPartitions("log_offset")
            .selectExpr("msg_key AS key", "msg_value AS value", *header_columns)
            .write.save(format="kafka", mode="append", **options)
        )
        return True

    def resume(self, producer: str) -> None:
        """Return None: the broker assigns its own offsets, so the producer's position is unknown."""
        return None

    def _read_options(self, start: StartPosition) -> dict[str, str]:
        return {
            "format": "kafka",
            "subscribe": self._topic,
            "startingOffsets": start,
            "includeHeaders": "true",
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._options,
        }


def _to_envelope(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.withColumnsRenamed(_ENVELOPE_COLUMN_MAPPING).select(*MESSAGE.names)
