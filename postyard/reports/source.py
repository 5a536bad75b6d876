"""Data quality checks on the upstream table before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, explode, expr, lit, when

from postyard.functions.cleaning import LOCATION_PREFIX_LENGTH, strip_prefix
from postyard.functions.columns import quoted


def summarize_location_prefixes(posts: DataFrame) -> DataFrame:
    """Summarize each prefix that cleaning strips from ``save_location`` and the resulting paths."""
    return (
        posts.where("save_location IS NOT NULL")
        .withColumn("rest", strip_prefix("save_location"))
        .groupBy(expr(f"left(save_location, {LOCATION_PREFIX_LENGTH}) AS prefix"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(startswith(rest, '/')) AS paths"),
            expr("count_if(rest = '') AS emptied"),
            expr("count_if(rest != '' AND NOT startswith(rest, '/')) AS damaged"),
            expr("min(save_location) AS example"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact counts, maximum length and most frequent value in one scan."""
    as_strings = df.selectExpr(
        *[f"string({quoted(c)}) AS {quoted(c)}" for c in df.columns]
    )
    frequencies = (
        as_strings.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS n"))
    )
    # Zero-count placeholders ensure every column gets an output row even if the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), expr("0L AS n")
    )
    return (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            expr("sum(if(value = '', n, 0)) AS empty_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr("min_by(value, struct(value IS NULL, -n, value)) AS top_value"),
            expr("max(if(value IS NULL, 0, n)) AS top_count"),
        )
    )


def find_key_violations(df: DataFrame, key: str = "unique_id") -> DataFrame:
    """Return null and duplicate key values, with the columns in which their rows differ."""
    differing_columns = [
        when(
            expr(
                f"min({column}) != max({column}) OR count({column}) NOT IN (0, count(*))"
            ),
            name,
        )
        for name, column in sorted(
            (name, quoted(name)) for name in df.columns if name != key
        )
    ]
    return (
        df.groupBy(*df.columns)
        .agg(expr("count(*) AS _copies"))
        .groupBy(key)
        .agg(
            expr("sum(_copies) AS row_count"),
            expr("count(*) AS variants"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
        .where(f"row_count > 1 OR {quoted(key)} IS NULL")
    )
