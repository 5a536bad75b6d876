"""Deduplication by key, primary key enforcement and top-N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postyard.functions.columns import to_sql_list, quoted
from postyard.operators.skew import SALT_COLUMN, add_salt


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per group by a SQL ordering, ranked from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, as a partial ``WindowGroupLimit``.
    Each task shuffles at most ``limit`` rows per group, regardless of group size.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {to_sql_list(keys)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{row_number_expr} AS {rank_col}").where(
        f"{rank_col} <= {limit}"
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` (upsert semantics).

    Nulls sort lowest. Each task deduplicates locally first, so a hot key shuffles one row per task.
    """
    order_by = ", ".join(f"{quoted(name)} DESC" for name in order)
    return top_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order`` (insert-only semantics)."""
    return top_per_group(rows, keys, to_sql_list(order), 1, "_rank").drop("_rank")


def find_key_conflicts(
    rows: DataFrame, existing_keys: DataFrame, key: str, order: str
) -> DataFrame:
    """Return the rows that would violate a primary key if inserted in ascending ``order``.

    ``reason`` is null_key, already_stored or repeat. For a repeat, ``kept`` is the ``order`` value
    of the inserted row. ``existing_keys`` must not contain duplicate keys.
    """
    rows = add_salt(rows, [order])
    first_occurrences = (
        rows.groupBy(key, SALT_COLUMN)
        .agg(expr(f"min({quoted(order)}) AS _first"))
        .selectExpr(
            quoted(key),
            SALT_COLUMN,
            f"min(_first) OVER (PARTITION BY {quoted(key)}) AS _first",
        )
        .join(existing_keys.selectExpr(quoted(key), "true AS _stored"), key, "left")
    )
    reason_expr = f"""
        CASE WHEN {quoted(key)} IS NULL THEN 'null_key'
             WHEN _stored THEN 'already_stored'
             WHEN {quoted(order)} > _first THEN 'repeat' END AS reason"""
    return (
        rows.join(first_occurrences, [key, SALT_COLUMN], "left")
        .selectExpr("*", reason_expr)
        .where("reason IS NOT NULL")
        .selectExpr("*", "if(reason = 'repeat', _first, NULL) AS kept")
        .drop(SALT_COLUMN, "_first", "_stored")
    )


def enforce_unique_key(
    rows: DataFrame, existing_keys: DataFrame, key: str, order: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(insertable, conflicts)`` for a table that keeps the first row per key."""
    earliest_rows = earliest_per_key(
        rows.where(f"{quoted(key)} IS NOT NULL"), [key], [order]
    )
    insertable = earliest_rows.join(existing_keys.select(key), key, "left_anti").select(
        *rows.columns
    )
    return insertable, find_key_conflicts(rows, existing_keys, key, order)
