"""Joins and group aggregates that keep partitions balanced when keys are skewed.

Each takes ``spread_by``: columns that vary within a key. The salt is a deterministic hash of these
columns, so a retried task sends every row to the same partition as the previous attempt.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, StructField

from postyard.functions.columns import to_sql_list, quoted
from postyard.schemas import BINARY, TEXT
from postyard.session import write_with_metrics

SALT_COLUMN = "_salt"

# Session config key for the maximum size of a broadcast lookup table, in bytes, and its default.
BROADCAST_LIMIT_SETTING = "spark.postyard.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_SALTS_PER_PARTITION = 4
_BYTES_PER_VALUE = 16


class TwoPhaseAggregate(NamedTuple):
    """An aggregate of a SQL expression whose partial results can be merged by the same function."""

    function: Literal["min", "max", "sum"]
    expression: str

    def sql(self, alias: str) -> str:
        """Return the aggregate as an aliased SQL expression."""
        return f"{self.function}({self.expression}) AS {quoted(alias)}"

    def over(self, window: str, column: str) -> str:
        """Return SQL that applies the function to ``column`` over a window, keeping its name."""
        return f"{self.function}({quoted(column)}) OVER ({window}) AS {quoted(column)}"


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salt values needed to spread one key across all shuffle partitions."""
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALTS_PER_PARTITION
    )


def add_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a deterministic salt column by hashing the ``spread_by`` columns."""
    salt_expr = f"int(pmod(xxhash64({to_sql_list(spread_by)}), {get_salt_count(df)}))"
    return df.selectExpr("*", f"{salt_expr} AS {SALT_COLUMN}")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table of any size that has few rows per key.

    A lookup row is replicated only for the salt values its key actually uses, so rare keys add no
    overhead. ``how`` is inner, left, left_semi or left_anti.
    """
    df = add_salt(df, spread_by)
    salted_lookup = df.select(*on, SALT_COLUMN).distinct().join(lookup_df, list(on))
    return df.join(salted_lookup, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregates: TwoPhaseAggregate,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one task.

    Rows with a null key get nulls.
    """
    df = add_salt(df, spread_by)
    partial_aggs = df.groupBy(*keys, SALT_COLUMN).agg(
        *[expr(agg.sql(name)) for name, agg in aggregates.items()]
    )
    merge_exprs = [
        agg.over(f"PARTITION BY {to_sql_list(keys)}", name)
        for name, agg in aggregates.items()
    ]
    group_aggs = partial_aggs.selectExpr(*map(quoted, keys), SALT_COLUMN, *merge_exprs)
    return df.join(group_aggs, [*keys, SALT_COLUMN], "left").drop(SALT_COLUMN)


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with size statistics."""

    rows: DataFrame
    count: int
    fits_broadcast: bool
    measures: Mapping[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **metric_exprs: str) -> LookupTable:
        """Write ``df`` to scratch storage, collecting its size and any SQL aggregates in one pass."""
        row_size_expr = " + ".join(_build_size_expr(field) for field in df.schema)
        materialized_df, metrics = write_with_metrics(
            df,
            count="count(*)",
            bytes=f"ifnull(sum({row_size_expr}), 0)",
            **metric_exprs,
        )
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        return cls(
            materialized_df, metrics["count"], metrics["bytes"] <= int(limit), metrics
        )

    def bounding(self, df: DataFrame) -> LookupTable:
        """Reuse this table's statistics for ``df``, which must be narrow and have no new keys."""
        return replace(self, rows=df)

    def select(self, *expressions: str) -> LookupTable:
        """Select or rename columns, keeping the size statistics."""
        return self.bounding(self.rows.selectExpr(*expressions))

    def where(self, condition: str) -> LookupTable:
        """Filter the table. The measured size remains an upper bound."""
        return self.bounding(self.rows.where(condition))

    def hinted(self) -> DataFrame:
        """Return the rows, with a broadcast hint if within the limit. Use for non-skewed joins."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Use a broadcast join if the table is within the limit, and a salted join otherwise."""
        if self.fits_broadcast:
            return df.join(self.hinted(), list(on), how)
        return salted_join(df, self.rows, on, spread_by, how)


def _build_size_expr(field: StructField) -> str:
    if field.dataType in (TEXT, BINARY):
        value_expr = quoted(field.name)
    elif isinstance(field.dataType, AtomicType):
        return f"{_BYTES_PER_VALUE}L"
    else:
        value_expr = f"to_json({quoted(field.name)})"
    return f"{_BYTES_PER_VALUE}L + coalesce(octet_length({value_expr}), 0)"
