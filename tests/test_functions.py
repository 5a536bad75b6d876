"""Unit tests for the column functions: cleaning rules, object keys and UTC time buckets."""

from __future__ import annotations

from datetime import UTC, date, datetime
from itertools import product
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col

from postyard.functions import cleaning, object_keys, utc
from postyard.schemas import TEXT, TIMESTAMP, build_schema
from postyard.session import setting
from tests.samples import EDGE_CASE_IDS, make_df

pytestmark = pytest.mark.usefixtures("any_ansi_mode")


def apply(spark, column_fn, inputs, data_type=TEXT) -> dict:
    df = make_df(spark, [{"x": value} for value in inputs], build_schema(x=data_type))
    results = df.select("x", column_fn("x").alias("y")).toArrow().to_pydict()
    return dict(zip(results["x"], results["y"]))


def test_follower_count_expands_suffixes_by_string_replacement(spark):
    expected = {
        "42": 42,
        "136k": 136_000,
        "5M": 5_000_000,
        "1.5k": 1,
        ".5k": 0,
        "1kk": 1_000_000,
        "k": 0,
        "-3k": -3000,
        " 12\t": 12,
        "2147M": 2_147_000_000,
        "-2147483648.9": -(2**31),
    }
    expected |= dict.fromkeys(
        ["2148M", "5K", "5m", "1,200", "1e3", "unknown", "٤٢", "", None]
    )
    assert apply(spark, cleaning.follower_count, expected) == expected


def test_follower_count_scales_decimals_exactly_when_enabled(spark):
    expected = {
        "1.5k": 1500,
        "4.1M": 4_100_000,
        "-.5k": -500,
        "1.k": 1000,
        " 1.23456k ": 1234,
        "1.5kk": 1,
        "1.5": 1,
        "2147.5M": None,
        "1.5K": None,
    }
    assert (
        apply(spark, lambda x: cleaning.follower_count(x, True), expected) == expected
    )


def test_lenient_int_matches_non_ansi_cast(spark):
    tokens = ["", " ", "\n", "+", "-", ".", "7", "0", "2147483647", "e"]
    inputs = {"".join(parts) for parts in product(tokens, repeat=4)}
    actual = apply(spark, cleaning.lenient_int, inputs)
    with setting(spark, "spark.sql.ansi.enabled", "false"):
        assert actual == apply(spark, lambda x: col(x).cast("int"), inputs)


def test_strip_prefix_removes_fixed_length_prefix(spark):
    expected = {
        "stored at path /data/garden": "/data/garden",
        "123456789012345": "",
        "1234567890123456": "6",
        "😀é3456789012345/x": "/x",
        "short": "",
        None: None,
    }
    assert apply(spark, cleaning.strip_prefix, expected) == expected


def test_split_tags_preserves_whitespace_duplicates_and_empty_tags(spark):
    expected = {"a, b": ["a", " b"], "a,,a,": ["a", "", "a", ""], "": [""], None: None}
    counts = apply(
        spark, lambda x: cleaning.count_tags(cleaning.split_tags(x)), expected
    )
    assert apply(spark, cleaning.split_tags, expected) == expected
    assert counts == {"a, b": 2, "a,,a,": 4, "": 1, None: -1}


def test_distinct_tags_preserves_first_occurrence_order(spark):
    expected = {"b,,a,b, a": ["b", "a", " a"], ",": [], None: []}
    assert apply(spark, cleaning.distinct_tags, expected) == expected


def test_key_file_name_returns_second_path_segment(spark):
    expected = {
        "posts/a.json": "a.json",
        "posts/old/a.json": "old",
        "/a": "a",
        "a": None,
    }
    assert apply(spark, object_keys.key_file_name, expected) == expected


def test_is_record_key_matches_only_json_files_directly_under_prefix(spark):
    expected = dict.fromkeys(["a.b/x.json", "a.b/.json", "a.b/_x\ny.json"], True)
    expected |= dict.fromkeys(
        ["aXb/x.json", "a.b/x/y.json", "a.b/x.JSON", "a.b/x.json\n"], False
    )
    assert (
        apply(spark, lambda x: object_keys.is_record_key(x, "a.b"), expected)
        == expected
    )


def test_escaped_names_are_safe_and_reversible(spark):
    for name, escaped in apply(
        spark, object_keys.escape_name, [*EDGE_CASE_IDS, "a_b.c\n"]
    ).items():
        assert unquote(escaped) == name
        assert (
            escaped.isascii()
            and "/" not in escaped
            and not escaped.startswith(("_", "."))
        )


def test_folder_names_are_unique_ignoring_case(spark):
    names = apply(
        spark, object_keys.folder_name, [*EDGE_CASE_IDS, None, "none", "x" * 1000]
    )
    assert len({name.lower() for name in names.values()}) == len(names)
    assert max(map(len, names.values())) < 100


def test_day_and_hour_buckets_use_utc_and_round_down_before_epoch(spark):
    timestamps = [
        datetime(2024, 3, 9, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    days = apply(spark, utc.utc_day, timestamps, TIMESTAMP)
    hours = apply(
        spark, lambda x: utc.time_bucket_start(x, utc.HOUR), timestamps, TIMESTAMP
    )
    assert list(days.values()) == [date(2024, 3, 9), date(1969, 12, 31)]
    assert hours == {ts: ts.replace(minute=0) for ts in timestamps}
