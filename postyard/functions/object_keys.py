"""Column expressions for archive object keys and export folder names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sha2,
    split,
    substring,
    transform,
    when,
)

from postyard.functions.columns import ColumnOrName, as_column

DEFAULT_FOLDER = "posts"
RECORD_SUFFIX = ".json"

_SAFE_NAME_PATTERN = r"\A(?![_.])[A-Za-z0-9_.-]*\z"
_STEM_PREFIX_LENGTH = 40

# File systems limit names to 255 bytes, including the suffix.
_MAX_STEM_LENGTH = 250


def archive_key(unique_id: ColumnOrName, folder: str = DEFAULT_FOLDER) -> Column:
    """Build the key ``<folder>/<id>.json`` without escaping the id. A null id returns null."""
    return concat(lit(f"{folder}/"), unique_id, lit(RECORD_SUFFIX))


def is_record_key(object_key: ColumnOrName, folder: str = DEFAULT_FOLDER) -> Column:
    """Check whether the key refers to a JSON file directly inside the folder."""
    pattern = rf"\A{re.escape(folder)}/[^/]*{re.escape(RECORD_SUFFIX)}\z"
    return rlike(object_key, lit(pattern))


def key_file_name(object_key: ColumnOrName) -> Column:
    """Return the second path segment of a key, or null if the key has no slash."""
    return get(split(object_key, "/"), 1)


def escape_name(name: ColumnOrName) -> Column:
    """Percent-encode a name so that it cannot be interpreted as a hidden file or a path.

    ASCII letters, digits and hyphens are preserved, as are underscores and dots after the first
    character. Distinct names never collide.
    """
    name = as_column(name)

    def escape(character: Column, position: Column) -> Column:
        is_safe = character.rlike("[A-Za-z0-9-]") | (
            (position > 0) & character.isin("_", ".")
        )
        return when(is_safe, character).otherwise(
            regexp_replace(F.hex(character), "..", "%$0")
        )

    characters = regexp_extract_all(name, lit("(?s)."), 0)
    escaped = array_join(transform(characters, escape), "")
    return when(name.rlike(_SAFE_NAME_PATTERN), name).otherwise(escaped)


def file_stem(name: ColumnOrName) -> Column:
    """Return the escaped name, or its prefix plus a hash if it exceeds the file name limit."""
    escaped = escape_name(name)
    shortened = concat(
        substring(escaped, 1, _STEM_PREFIX_LENGTH), lit("~"), sha2(name, 256)
    )
    return when(length(escaped) > _MAX_STEM_LENGTH, shortened).otherwise(escaped)


def folder_name(value: ColumnOrName) -> Column:
    """Build a short, readable folder name that is unique per value, including null and empty.

    The digest prevents collisions on case-insensitive file systems when values differ only in case.
    """
    slug = substring(
        regexp_replace(lower(value), "[^a-z0-9]+", "-"), 1, _STEM_PREFIX_LENGTH
    )
    digest = substring(sha2(value, 256), 1, 32)
    return coalesce(concat(slug, lit("_"), digest), lit("none"))
