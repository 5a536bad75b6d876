"""Cleaning rules that parse a raw post's text fields into paths, numbers and tag lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    rlike,
    rpad,
    split,
    substr,
    when,
)

from postyard.functions.columns import ColumnOrName, as_column

# Length of the prefix that senders add to a storage path.
LOCATION_PREFIX_LENGTH = 15

# Maps each follower count suffix to the zeros that replace it.
MAGNITUDES = {"k": "000", "M": "000000"}

_INTEGER_PART_PATTERN = r"\A\s*([+-]?\d+)(?:\.\d*)?\s*\z"
_BARE_FRACTION_PATTERN = r"\A\s*[+-]?\.\d*\s*\z"


def strip_prefix(text: ColumnOrName, length: int = LOCATION_PREFIX_LENGTH) -> Column:
    """Drop the first ``length`` characters unconditionally. Shorter strings become empty."""
    return substr(text, lit(length + 1))


def expand_magnitude(text: ColumnOrName) -> Column:
    """Expand every ``k`` and ``M`` to zeros by string replacement, so ``1.5k`` gives ``1.5000``."""
    for suffix, zeros in MAGNITUDES.items():
        text = replace(text, lit(suffix), lit(zeros))
    return text


def lenient_int(text: ColumnOrName) -> Column:
    """Parse a decimal and truncate it toward zero. Invalid input and 32-bit overflow return null.

    Neither built-in cast does this in ANSI mode: ``cast`` fails on ``1.5``, and ``try_cast``
    returns null.
    """
    int_part = nullif(regexp_extract(text, _INTEGER_PART_PATTERN, 1), lit(""))
    return when(rlike(text, lit(_BARE_FRACTION_PATTERN)), 0).otherwise(
        int_part.try_cast("int")
    )


def follower_count(text: ColumnOrName, scale_decimals: bool = False) -> Column:
    """Parse a follower count as an integer, e.g. ``136k`` as 136000.

    By default ``1.5k`` parses as 1, for consistency with existing rows. With ``scale_decimals``
    it parses as 1500.
    """
    if scale_decimals:
        text = _shift_decimal_point(as_column(text))
    return lenient_int(expand_magnitude(text))


def _shift_decimal_point(text: Column) -> Column:
    """Rewrite ``4.1M`` as ``4100000`` using string operations to avoid floating-point error."""
    candidates = []
    for suffix, zeros in MAGNITUDES.items():
        pattern = rf"\A\s*(?=[+-]?\.?\d)([+-]?\d*)\.(\d*){suffix}\s*\z"
        fraction = rpad(regexp_extract(text, pattern, 2), len(zeros), "0")
        digits = concat(regexp_extract(text, pattern, 1), fraction)
        candidates.append(when(text.rlike(pattern), digits))
    return coalesce(*candidates, text)


def split_tags(tag_list: ColumnOrName) -> Column:
    """Split on commas without trimming or dropping empty tags, so ``a,,b,`` has four elements."""
    return split(tag_list, ",")


def count_tags(tags: ColumnOrName) -> Column:
    """Return the size of a tag array, or -1 if it is null."""
    return coalesce(array_size(tags), lit(-1))


def distinct_tags(tag_list: ColumnOrName) -> Column:
    """Return the distinct non-empty tags in first-seen order, or an empty array for null."""
    return array_remove(array_distinct(split_tags(coalesce(tag_list, lit("")))), "")
