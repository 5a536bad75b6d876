"""Tests for loading JSON Lines directories. All records and malformed lines are synthetic."""

from __future__ import annotations

import os

import pytest

from postyard.cli import main
from postyard.sources.stores import QuarantineTables, batch_table
from tests.comparing import values
from tests.samples import make_post_json


def test_load_json_keeps_last_record_by_file_name_and_is_idempotent(spark, tmp_path):
    files = {
        "b.json": [
            make_post_json("p", title="earlier"),
            "{",
            make_post_json("p", title="wins"),
            "{",
        ],
        "a.json": [make_post_json("p", title="newer file"), make_post_json(None)],
        "_c.json": [
            make_post_json("p", title="hidden"),
            make_post_json("q", title="only"),
        ],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    os.utime(tmp_path / "in" / "b.json", (0, 0))
    output_args = f"--batch-table {tmp_path}/out --work-dir {tmp_path}"
    for _ in range(2):
        main(f"load-json --files {tmp_path}/in {output_args}".split())
        posts_df = batch_table(spark, f"{tmp_path}/out").read()
        assert values(posts_df, "title", "follower_count") == [
            ("only", 136_000),
            ("wins", 136_000),
        ]
        quarantined_df = QuarantineTables(spark, str(tmp_path)).lines.read()
        assert values(
            quarantined_df, "source_file", "string(line)", "reason", "count"
        ) == [
            ("a.json", make_post_json(None), "no_id", 1),
            ("b.json", "{", "not_json", 2),
        ]
