"""Table-backed state for streaming jobs that accept arbitrarily late messages.

Without a watermark, Spark's state store could never evict anything, so these jobs keep their
state in tables on shared storage instead. The tables are partitioned by ``day_no``, the UTC day
index, and each batch lists and reads only the partitions it needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from postyard.functions.utc import DAY, time_bucket_index
from postyard.operators.skew import LookupTable
from postyard.sources.tables import AppendTable


class BatchState(NamedTuple):
    """A batch's ``new`` rows, plus rows from ``earlier`` batches on the same or nearby ``days``."""

    new: DataFrame
    earlier: DataFrame
    days: set[int]
    is_first_batch: bool

    def recall(self, keys_df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Return earlier rows matching ``keys_df``. Broadcasts small key sets and salts hot keys."""
        if self.is_first_batch:
            return self.earlier
        key_lookup = LookupTable.of(keys_df.distinct())
        return key_lookup.join_to(self.earlier, keys_df.columns, spread_by, "left_semi")


def with_day_no(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``day_no``, the UTC day index of ``time_column``."""
    return df.withColumn("day_no", time_bucket_index(time_column, DAY))


def remember(
    table: AppendTable, batch_df: DataFrame, label: str, reach: int = 0
) -> BatchState:
    """Append a batch and load earlier state for the days within ``reach`` microseconds of its rows.

    This is idempotent: a replayed batch gets the same result as its first attempt.
    """
    is_first_batch = not table.is_written()
    new_df = table.append(batch_df, label)
    batch_days = [row.day_no for row in new_df.select("day_no").distinct().collect()]
    margin_days = math.ceil(reach / DAY)
    days = {
        day + offset
        for day in batch_days
        for offset in range(-margin_days, margin_days + 1)
    }
    earlier_df = table.read_without(label, () if is_first_batch else days)
    return BatchState(new_df, earlier_df, days, is_first_batch)
