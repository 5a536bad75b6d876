"""A Cassandra-backed upsert target.

Requires the Spark Cassandra connector, registered as a catalog::

    spark.sql.catalog.cassandra=com.datastax.spark.connector.datasource.CassandraCatalog
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postyard.functions.columns import quoted
from postyard.sources.formats import conform_to_schema


class CassandraTable:
    """A table in an existing keyspace. Cassandra natively treats inserts as upserts."""

    # Cassandra rejects empty partition keys, and a single such row would fail the entire load.
    takes_empty_key = False

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        table: str,
        schema: StructType,
        key: str = "unique_id",
        catalog: str = "cassandra",
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._name = ".".join(map(quoted, [catalog, keyspace, table]))
        self._key = key

    def create_statement(self) -> str:
        """Build the CREATE TABLE statement, using the key column as the partition key."""
        column_defs = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in self.schema
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self._name} ({column_defs})"
            f" USING cassandra PARTITIONED BY ({quoted(self._key)})"
        )

    def read(self) -> DataFrame:
        """Read the full table in parallel by token range."""
        return self.spark.table(self._name).select(*self.schema.names)

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Create the table if it does not exist, then upsert the rows."""
        if not self.spark.catalog.tableExists(self._name):
            self.spark.sql(self.create_statement())
        self.spark.sql(
            f"INSERT INTO {self._name} BY NAME SELECT * FROM {{rows}}",
            rows=conform_to_schema(df, self.schema),
        )
