"""File format options and schema helpers that are independent of session defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postyard.functions.columns import quoted

# Disable file splitting and _SUCCESS markers, since stores manage their own layout and commits.
_COMMON_OPTIONS = {
    "maxRecordsPerFile": "0",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

FILE_OPTIONS = {
    "parquet": {**_COMMON_OPTIONS, "compression": "zstd"},
    "json": {
        **_COMMON_OPTIONS,
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema. Fail if a column is missing."""
    return df.selectExpr(*map(quoted, schema.names)).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
