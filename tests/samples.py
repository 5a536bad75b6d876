"""Sample test data and builders. All posts, addresses and corrupted payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postyard.schemas import MESSAGE
from postyard.sources.snapshot import TABLES

START_TIME = datetime(2024, 3, 31, tzinfo=UTC)

SAMPLE_POST = {
    "category": "garden",
    "index": 7,
    "unique_id": "p-7",
    "title": "Raised beds",
    "description": "Cedar, two boards high",
    "follower_count": "136k",
    "tag_list": "garden,diy,wood",
    "is_image_or_video": "image",
    "image_src": "https://img.example.com/7.jpg",
    "downloaded": 1,
    "save_location": "stored at path /data/garden",
}

# IDs that are empty, nearly identical or unsafe as file names (hidden files, path traversal).
EDGE_CASE_IDS = [
    "",
    " ",
    "A",
    "a",
    "a ",
    "_x",
    ".x",
    "/x",
    "../x",
    "x/y",
    "50%",
    "é",
    "\uffee",
    "😀",
]


def make_post_json(
    unique_id: object = "p-7", without: Iterable[str] = (), **overrides: object
) -> str:
    """Return the sample post as JSON, with the given fields overridden or omitted."""
    fields = {**SAMPLE_POST, "unique_id": unique_id, **overrides}
    return json.dumps(
        {name: value for name, value in fields.items() if name not in without}
    )


def make_timestamp(minutes: float) -> datetime:
    """Return ``START_TIME`` plus the given number of minutes."""
    return START_TIME + timedelta(minutes=minutes)


def make_message(
    offset: int, value: str | bytes | None, minutes: float = 0, **envelope: object
) -> dict:
    """Build a message log row."""
    return {
        "log_offset": offset,
        "topic": "posts",
        "log_partition": 0,
        "msg_value": value.encode() if isinstance(value, str) else value,
        "msg_time": make_timestamp(minutes),
        "time_type": 0,
        **envelope,
    }


def make_request(request_id: int, body: str | None, minutes: float = 0) -> dict:
    """Build a captured request row."""
    return {
        "request_id": request_id,
        "received_at": make_timestamp(minutes),
        "body": body,
    }


def make_stored_object(object_key: str, body: str, minutes: float = 0) -> dict:
    """Build an archived object row."""
    return {
        "object_key": object_key,
        "modified_at": make_timestamp(minutes),
        "body": body,
    }


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = MESSAGE
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all six snapshot tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def with_edge_case_rows(data_dir: Path) -> dict[str, list[dict]]:
    """Load a snapshot and append rows that cover the boundary conditions of every rule."""
    tables = {
        name: pq.read_table(data_dir / f"{name}.parquet").to_pylist() for name in TABLES
    }
    bodies = _make_edge_case_bodies()

    # Time deltas are zero, exactly at the jobs' thresholds or just past them.
    microsecond = 1 / 60_000_000
    deltas = [
        0,
        1 / 6,
        1 / 6 + microsecond,
        5,
        10,
        10 + microsecond,
        30,
        30 + microsecond,
        -10,
        -10 - microsecond,
        -3000,
        3060,
    ]
    minutes = [
        sum(deltas[k % len(deltas)] for k in range(n)) for n in range(4 * len(bodies))
    ]
    same_id_posts = [
        make_post_json("stuck", follower_count=f"{2 ** (n // 9)}k")
        for n in range(len(bodies))
    ]
    payloads = [*bodies, None, b"\xff\xfe", *same_id_posts, *reversed(bodies), None]
    header_pairs = [
        ("Sender", b"b"),
        ("sender", b"\xff"),
        ("sender", b"a"),
        ("sender", None),
    ]
    headers = [{"key": key, "value": value} for key, value in header_pairs]
    header_variants = [None, *[headers[:count] for count in range(5)]]
    offset = max(row["log_offset"] for row in tables["post_messages"])
    for n, payload in enumerate(payloads):
        offset += 200_000 if n % 50 == 7 else 1
        tables["post_messages"].append(
            make_message(offset, payload, minutes[n], headers=header_variants[n % 6])
        )

    first_id = max(row["request_id"] for row in tables["post_requests"]) + 1
    for n, body in enumerate([*bodies, None, None, *same_id_posts]):
        lead_minutes = [0, 5, 5 + microsecond, -microsecond][n % 4]
        tables["post_requests"] += [
            make_request(first_id + n, body, minutes[n] - lead_minutes)
        ] * (1 + n % 2)

    keys = [f"posts/{unique_id}.json" for unique_id in EDGE_CASE_IDS[1:]]
    keys += [
        "loose",
        "/a.json",
        "posts//",
        "Posts/a.json",
        "posts/a.JSON",
        "posts/a.json\n",
    ]
    keys += [f"posts/odd-{n}.json" for n in range(2 * len(bodies))]
    objects = [
        make_stored_object(key, bodies[n % len(bodies)], n % 2)
        for n, key in enumerate(keys)
    ]
    tables["archive_objects"] = _deduplicate_by_key(
        "object_key", tables["archive_objects"] + objects
    )

    tag_lists = [
        None,
        "",
        ",",
        "a,,b,",
        "a, a,A,a",
        "É,é, é",
        ",".join(map(str, range(70))),
    ]
    paths = [None, "", "/", "//a//b/", "a/b", "/a/b"]
    stored_posts = [
        {
            **SAMPLE_POST,
            "unique_id": unique_id,
            "category": [None, "", "Garden", "a/b=c"][n % 4],
            "index": 2**40 * (n % 2),
            "index_var": [None, -5, 2**40][n % 3],
            "follower_count": [None, -1, 2**31 - 1, -(2**31)][n % 4],
            "tag_list": tag_lists[n % len(tag_lists)],
            "tag_list_clean": [None, [], ["a", None]][n % 3],
            "save_location": paths[n % len(paths)],
            "downloaded": [None, 0, 1, 2][n % 4],
        }
        for n, unique_id in enumerate(EDGE_CASE_IDS)
    ] + [{"unique_id": "all-null"}]
    for name in ("batch_posts", "stream_posts"):
        tables[name] = _deduplicate_by_key("unique_id", tables[name] + stored_posts)
    tables["source_posts"] += [
        {**row, "follower_count": "1.5k"} for row in stored_posts
    ] * 2 + [{}]
    return tables


def _make_edge_case_bodies() -> list[str]:
    follower_counts = [
        "1.5k",
        "4.1M",
        ".5k",
        "k",
        " 12\t",
        "2148M",
        "-3k",
        "5K",
        "",
        "1e3",
        42,
        None,
    ]
    return [
        *[make_post_json(unique_id) for unique_id in EDGE_CASE_IDS],
        *[make_post_json("counts", follower_count=count) for count in follower_counts],
        *[
            make_post_json("numbers", index=index)
            for index in ["7", " -7 ", "7.5", 7.9, True, 2**31]
        ],
        *[
            make_post_json("titles", title=title)
            for title in [5, True, [1], {"z": 1}, "true", "[x", ""]
        ],
        make_post_json(
            "text", description='quote " backslash \\ break \r\n nul \x00 \u2028 😀'
        ),
        make_post_json("extra", extra={"a": [1, 2.5]}, **{"": None, 'a "b"': 1}),
        make_post_json("incomplete", without=["title", "tag_list"]),
        make_post_json("tags", tag_list="a,,b, b,a,"),
        make_post_json("short", save_location="short", category=None),
        make_post_json(12345),
        make_post_json(None),
        make_post_json("cut")[:-20],
        make_post_json("trailing") + " x",
        f"[{make_post_json('wrapped')}]",
        f" \n{make_post_json('padded')}\n",
        *["", " ", "{}", "null", "7", '"text"', "{'unique_id': 'single'}"],
    ]


def _deduplicate_by_key(key: str, rows: list[dict]) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
