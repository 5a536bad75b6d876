"""Relational tables over JDBC: the upstream source and the insert-only target."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, pmod, to_json
from pyspark.sql.types import ArrayType, StructField, StructType

from postyard.schemas import INT, TEXT, build_schema, select_fields
from postyard.session import write_scratch_table
from postyard.sources.formats import conform_to_schema


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax for the statements used during a load."""

    quote_mark: str
    key_type: str
    text_type: str
    # If the database has no array type, arrays are stored as JSON strings.
    array_type: str | None
    skip_stored: str
    nth_row: str = "OFFSET {} ROWS FETCH FIRST 1 ROW ONLY"

    def quote(self, name: str) -> str:
        """Quote an identifier so that reserved words can be used as column names."""
        quote_char = self.quote_mark
        return f"{quote_char}{name.replace(quote_char, quote_char * 2)}{quote_char}"

    def create_table(
        self, table: str, schema: StructType, key: str, unique: bool = True
    ) -> str:
        """Build a CREATE TABLE statement with exactly the schema's columns."""
        definitions = [
            f"{self.quote(field.name)} {self._column_type(field, key)}"
            for field in schema
        ]
        if unique:
            definitions.append(f"PRIMARY KEY ({self.quote(key)})")
        return f"CREATE TABLE {table} ({', '.join(definitions)})"

    def insert_missing(
        self, table: str, staging_table: str, schema: StructType, key: str
    ) -> str:
        """Build an INSERT statement that copies staged rows, skipping keys already in the table."""
        columns = ", ".join(map(self.quote, schema.names))
        skip_clause = self.skip_stored.format(table=table, key=self.quote(key))
        return f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table} s {skip_clause}"

    def _column_type(self, field: StructField, key: str) -> str:
        if isinstance(field.dataType, ArrayType):
            return self.array_type or self.text_type
        if field.dataType == TEXT:
            return self.key_type if field.name == key else self.text_type
        return field.dataType.simpleString().upper()


_NOT_EXISTS_CLAUSE = (
    "WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})"
)
_MYSQL_KEY_TYPE = "VARCHAR(768) COLLATE utf8mb4_0900_bin"
_DIALECTS = {
    "postgresql": Dialect(
        '"', "TEXT", "TEXT", "TEXT[]", "ON CONFLICT ({key}) DO NOTHING"
    ),
    "mysql": Dialect(
        "`", _MYSQL_KEY_TYPE, "LONGTEXT", None, _NOT_EXISTS_CLAUSE, "LIMIT 1 OFFSET {}"
    ),
    "derby": Dialect('"', "VARCHAR(1024)", "CLOB", None, _NOT_EXISTS_CLAUSE),
}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a ``jdbc:<database>:...`` URL."""
    name = url.removeprefix("jdbc:").partition(":")[0]
    if name not in _DIALECTS:
        raise ValueError(
            f"Unsupported database {name!r}; choose from {sorted(_DIALECTS)}."
        )
    return _DIALECTS[name]


class JdbcTable:
    """A JDBC table. ``options`` are Spark JDBC options, such as the user and password.

    ``max_connections`` limits the number of tasks that access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        schema: StructType,
        key: str = "unique_id",
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._url = url
        self._table = table
        self._key = key
        self._options = {"fetchsize": "10000", "batchsize": "10000", **(options or {})}
        self._connections = max_connections
        self._dialect = get_dialect(url)
        array_fields = [
            field for field in schema if isinstance(field.dataType, ArrayType)
        ]
        self._arrays_as_text = [] if self._dialect.array_type else array_fields

    def read(self, partition_column: str = "index") -> DataFrame:
        """Read the full table in parallel, range-partitioned on a row number column.

        The boundaries are the column's quantiles, so unevenly spaced values do not cause skew.
        """
        column = self._dialect.quote(partition_column)
        (row_count,) = self._load(
            f"(SELECT COUNT({column}) AS n FROM {self._table}) extent"
        ).first()
        sorted_query = f"SELECT {column} FROM {self._table} WHERE {column} IS NOT NULL ORDER BY {column}"
        boundaries = set()
        for partition_id in range(1, self._connections):
            offset_clause = self._dialect.nth_row.format(
                row_count * partition_id // self._connections
            )
            boundaries.update(
                row[0]
                for row in self._load(f"({sorted_query} {offset_clause}) cut").collect()
            )
        boundaries = sorted(boundaries) or [0]
        predicates = [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(boundaries)
        ]
        predicates += [
            f"{column} < {boundaries[0]}",
            f"{column} >= {boundaries[-1]}",
            f"{column} IS NULL",
        ]
        df = self.spark.read.jdbc(
            self._url, self._table, predicates=predicates, properties=self._options
        )
        parsed_arrays = {
            f.name: from_json(f.name, f.dataType) for f in self._arrays_as_text
        }
        return conform_to_schema(df.withColumns(parsed_arrays), self.schema)

    def create_if_missing(self) -> None:
        """Create the table and its primary key from the schema if the table does not exist."""
        spark_dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._url
        )
        try:
            self._execute(spark_dialect.getTableExistsQuery(self._table))
        except Py4JJavaError as error:
            if not spark_dialect.isObjectNotFoundException(error.java_exception):
                raise
            self._execute(
                self._dialect.create_table(self._table, self.schema, self._key)
            )

    def stored_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the given keys that exist in the table, using its index. Keys must be distinct."""
        key = self._dialect.quote(self._key)
        bucket_column = self._dialect.quote("share")
        bucketed_df = keys_df.dropna().withColumn(
            "share", pmod(F.hash(self._key), self._connections)
        )
        with self._staged(
            bucketed_df,
            build_schema(select_fields(self.schema, [self._key]), share=INT),
        ) as staging_table:
            join_query = f"SELECT s.{key}, s.{bucket_column} FROM {staging_table} s JOIN {self._table} t"
            matched_df = self.spark.read.jdbc(
                self._url,
                f"({join_query} ON t.{key} = s.{key}) hits",
                predicates=[
                    f"{bucket_column} = {bucket_id}"
                    for bucket_id in range(self._connections)
                ],
                properties=self._options,
            )
            return write_scratch_table(matched_df.select(self._key))

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Atomically insert rows with new keys and return the input DataFrame.

        Spark commits each partition separately, so rows are written to a staging table and then
        copied to the target in a single statement. The operation is idempotent.
        """
        json_arrays = {
            field.name: to_json(field.name) for field in self._arrays_as_text
        }
        with self._staged(
            conform_to_schema(df, self.schema).withColumns(json_arrays), self.schema
        ) as staging_table:
            insert_sql = self._dialect.insert_missing(
                self._table, staging_table, self.schema, self._key
            )
            self._execute(insert_sql)
        return df

    @contextmanager
    def _staged(self, df: DataFrame, schema: StructType) -> Iterator[str]:
        self.create_if_missing()
        namespace, dot, _ = self._table.rpartition(".")
        staging_table = f"{namespace}{dot}staging_{uuid.uuid4().hex}"
        self._execute(
            self._dialect.create_table(staging_table, schema, self._key, unique=False)
        )
        try:
            options = {"numPartitions": str(self._connections), **self._options}
            df.write.jdbc(self._url, staging_table, mode="append", properties=options)
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _load(self, relation: str) -> DataFrame:
        return self.spark.read.jdbc(self._url, relation, properties=self._options)

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        with (
            closing(
                java.sql.DriverManager.getConnection(self._url, properties)
            ) as connection,
            closing(connection.createStatement()) as cursor,
        ):
            cursor.execute(statement)
