"""Operators on ordered data, such as log offsets or timestamps, that avoid a single-task sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from postyard.functions.columns import to_sql_list, quoted
from postyard.operators.skew import TwoPhaseAggregate
from postyard.session import write_scratch_table

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def sort_with_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-sort rows into a scratch table and add a monotonically increasing ``position``.

    Positions are not consecutive. They are materialized once, so they are stable across retries.
    """
    sorted_df = df.orderBy(*order).withColumn("position", monotonically_increasing_id())
    return write_scratch_table(sorted_df)


def with_running_aggregates(
    df: DataFrame,
    position_col: str,
    keys: Sequence[str] = (),
    before: Mapping[str, TwoPhaseAggregate] | None = None,
    after: Mapping[str, TwoPhaseAggregate] | None = None,
    block_bits: Sequence[int] = (14, 19),
) -> DataFrame:
    """Add running aggregates over the rows ``before`` and ``after`` each row of the same key.

    ``position_col`` is an integer column that is unique within a key. The aggregates exclude the
    current row and are null when the frame is empty. For example, ``max(struct(position, x))``
    over the preceding rows returns the previous row.

    Rows are bucketed into blocks of ``2 ** block_bits[0]`` positions. Each block is aggregated to
    one row, those rows are processed recursively with the remaining ``block_bits``, and each block
    is then seeded with the aggregates of the preceding or following blocks. The input is read more
    than once, so it should be cheap to compute or already materialized.
    """
    before, after = before or {}, after or {}
    aggregates = {**before, **after}
    columns = list(map(quoted, df.columns))
    value_exprs = [
        f"{agg.expression} AS {quoted(name)}" for name, agg in aggregates.items()
    ]

    def build_window_exprs(partition_cols: Sequence[str]) -> list[str]:
        window = (
            f"{_partition_by_clause(partition_cols)} ORDER BY {quoted(position_col)}"
        )
        return [
            agg.over(f"{window} {direction} NULLS FIRST {_PRECEDING_ROWS_FRAME}", name)
            for aggs, direction in [(before, "ASC"), (after, "DESC")]
            for name, agg in aggs.items()
        ]

    def to_block_aggs(
        aggs: Mapping[str, TwoPhaseAggregate],
    ) -> dict[str, TwoPhaseAggregate]:
        return {
            name: TwoPhaseAggregate(agg.function, quoted(f"_all_{name}"))
            for name, agg in aggs.items()
        }

    if not block_bits:
        return df.selectExpr("*", *value_exprs).selectExpr(
            *columns, *build_window_exprs(keys)
        )

    block_col = f"_block_{len(block_bits)}"
    bucketed_df = df.selectExpr(
        "*", f"shiftright({quoted(position_col)}, {block_bits[0]}) AS {block_col}"
    )
    agg_exprs = [expr(agg.sql(f"_all_{name}")) for name, agg in aggregates.items()]
    blocks = bucketed_df.groupBy(*keys, block_col).agg(*agg_exprs)
    seeds = with_running_aggregates(
        blocks,
        block_col,
        keys,
        to_block_aggs(before),
        to_block_aggs(after),
        block_bits[1:],
    )
    # A seed row has a null position, so it sorts first in its block in both directions.
    return (
        bucketed_df.selectExpr("*", *value_exprs)
        .unionByName(
            seeds.select(*keys, block_col, *aggregates), allowMissingColumns=True
        )
        .selectExpr(*columns, *build_window_exprs([*keys, block_col]))
        .where(f"{quoted(position_col)} IS NOT NULL")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_micros: int, *aggregates: str
) -> DataFrame:
    """Merge the time spans of each key that are at most ``gap_micros`` microseconds apart.

    Spans run from ``span_start`` to ``span_end`` and may overlap. ``aggregates`` are aliased SQL
    aggregates over the merged spans. A single task sorts each key's spans, so pre-aggregate events
    to one span per ``gap_micros`` bucket. This bounds the span count by time range, not by volume.
    """
    window = f"{_partition_by_clause(keys)} ORDER BY span_start"
    merge_cutoff = f"unix_micros(max(span_end) OVER ({window} {_PRECEDING_ROWS_FRAME})) + {gap_micros}"
    return (
        spans.selectExpr(
            "*", f"if(unix_micros(span_start) <= {merge_cutoff}, 0, 1) AS _opens"
        )
        .selectExpr("*", f"sum(_opens) OVER ({window}) AS _merged")
        .groupBy(*keys, "_merged")
        .agg(
            expr("min(span_start) AS span_start"),
            expr("max(span_end) AS span_end"),
            *map(expr, aggregates),
        )
        .drop("_merged")
    )


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {to_sql_list(keys)}" if keys else ""
