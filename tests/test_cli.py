"""End-to-end tests that invoke the CLI as a scheduler would."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from postyard.cli import main
from postyard.sources import addresses
from postyard.sources.stores import QuarantineTables
from tests.comparing import values
from tests.samples import SAMPLE_POST, make_post_json, make_request, write_snapshot

REQUESTS = [
    make_request(1, make_post_json("a", follower_count="1.5k")),
    make_request(2, "junk"),
    make_request(3, make_post_json("a", follower_count="4k")),
    make_request(4, make_post_json("a", follower_count="4k")),
]
SYSTEM_ARGS = """--requests @post_requests.parquet --log @log --archive @archive
            --batch-table @batch --stream-table @stream"""
STREAM_ARGS = "--log @log --start earliest --until-drained"


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    return write_snapshot(
        base_dir, {"post_requests": REQUESTS, "source_posts": [SAMPLE_POST]}
    )


@pytest.fixture(scope="module")
def run(spark, home):
    """Run the full pipeline once, then return a CLI runner that expands ``@`` to the ``home`` path."""

    def run_command(command: str) -> None:
        main([arg.replace("@", f"{home}/") for arg in command.split()])

    run_command(f"all {SYSTEM_ARGS} --work-dir @all")
    return run_command


def read_follower_counts(table) -> list[int]:
    return values(table.read(), "follower_count")


def test_batch_keeps_last_write_and_stream_keeps_first(spark, home, run):
    run("backfill-tags --stream-table @stream")
    run("compact --archive @archive --batch-table @batch --stream-table @stream")
    assert read_follower_counts(addresses.open_batch_table(spark, f"{home}/batch")) == [
        4000
    ]
    assert read_follower_counts(
        addresses.open_stream_table(spark, f"{home}/stream")
    ) == [1]


def test_stages_run_individually_with_object_archive(spark, home, run, capsys):
    for is_rerun in [False, True]:
        run(
            "publish-source --source @source_posts.parquet --log @log2 --work-dir @seed --label a"
        )
        assert ("Skipped" in capsys.readouterr().out) == is_rerun
    run(
        "archive --log @log2 --archive objects+@bucket --folder in --work-dir @archiver"
    )
    run(
        "batch-clean --archive objects+@bucket --folder in --batch-table @batch2 --work-dir @clean"
    )
    run("catch-up --archive @archive --stream-table @stream2 --work-dir @catch")
    assert read_follower_counts(
        addresses.open_batch_table(spark, f"{home}/batch2")
    ) == [136_000]
    assert read_follower_counts(
        addresses.open_stream_table(spark, f"{home}/stream2")
    ) == [4000]


@pytest.mark.parametrize("pattern", ["", "/*.json"])
def test_batch_clean_reads_json_files_with_hidden_or_special_names(
    spark, tmp_path, run, pattern
):
    files = {f"{name}.json": make_post_json(name) for name in ["a", "_b", ".c", "d é%"]}
    files |= {
        "spread.json": make_post_json("e").replace(": ", ":\n"),
        "notes.txt": make_post_json("no"),
    }
    files |= {"lines.json": f"{make_post_json('f')}\n\n{make_post_json('g')}\n"}
    (tmp_path / "in").mkdir()
    for name, content in {**files, "broken.json": "{", "empty.json": ""}.items():
        (tmp_path / "in" / name).write_text(content)
    output_args = f"--batch-table {tmp_path}/out --work-dir {tmp_path}"
    run(f"batch-clean --archive {tmp_path}/in{pattern} {output_args}")
    posts_df = addresses.open_batch_table(spark, f"{tmp_path}/out").read()
    assert values(posts_df, "unique_id") == [".c", "_b", "a", "d é%", "e", "f", "g"]
    assert values(QuarantineTables(spark, str(tmp_path)).objects.read(), "body") == [
        "",
        "{",
    ]


def test_replaying_older_messages_does_not_overwrite_newer_upserts(spark, home, run):
    oldest_df = addresses.open_log(spark, f"{home}/log").read().where("log_offset = 1")
    addresses.open_log(spark, f"{home}/replay").append(oldest_df)
    for log in ["log", "replay"]:
        run(
            f"stream-upsert {STREAM_ARGS} --log @{log} --batch-table @batch4 --work-dir @from_{log}"
        )
    assert read_follower_counts(
        addresses.open_batch_table(spark, f"{home}/batch4")
    ) == [4000]


def test_missing_input_path_raises_error(run):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("archive --log @mistyped --archive @archive --work-dir @unused")
    with pytest.raises(SystemExit, match="mistyped"):
        run("batch-clean --archive @mistyped --batch-table @batch --work-dir @unused")


def test_streams_write_to_upsert_table_and_downstream_logs(spark, home, run):
    run(f"stream-upsert {STREAM_ARGS} --batch-table @batch3 --work-dir @upsert")
    run(f"republish {STREAM_ARGS} --target-log @cleaned --work-dir @republish")
    run(f"drop-retries {STREAM_ARGS} --target-log @filtered --work-dir @retries")
    assert read_follower_counts(
        addresses.open_batch_table(spark, f"{home}/batch3")
    ) == [4000]
    for name, offsets in [("cleaned", [1, 3, 4]), ("filtered", [1, 3])]:
        assert (
            values(addresses.open_log(spark, f"{home}/{name}").read(), "log_offset")
            == offsets
        )


def test_reads_monitor_output_and_quarantined_requests(spark, home, run, capsys):
    run(f"monitor follower-jumps {STREAM_ARGS} --out @jumps --work-dir @monitor")
    run("read follower-jumps --out @jumps --save @saved_jumps")
    run("quarantine requests --work-dir @all")
    assert values(spark.read.parquet(f"{home}/saved_jumps"), "direction") == ["up"]
    assert "not_object" in capsys.readouterr().out


def test_plan_runs_on_snapshot_of_live_stores(spark, home, run):
    run(f"snapshot --source @source_posts.parquet {SYSTEM_ARGS} --snapshot @today")
    run("plan table_reconcile --snapshot @today --save @report")
    report_df = spark.read.parquet(f"{home}/report")
    assert values(report_df, "differing_columns", "follower_gap") == [
        ("follower_count", 3999)
    ]
