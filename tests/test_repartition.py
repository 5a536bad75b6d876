"""Moving a log to several partitions, over runs that fail and are repeated."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from postyard.cli import main
from postyard.jobs.repartition import repartition_log
from postyard.sources.archives import open_compacted_archive
from postyard.sources.logs import FileLog, PartitionedLog
from tests.comparing import values
from tests.samples import make_df, make_message, make_post_json


@pytest.fixture
def source(spark, tmp_path) -> FileLog:
    return FileLog(spark, f"{tmp_path}/old")


@pytest.fixture
def target(spark, tmp_path) -> PartitionedLog:
    return PartitionedLog(spark, f"{tmp_path}/new")


def append_messages(source: FileLog, offsets: list[int]) -> None:
    source.append(
        make_df(
            source.spark,
            [make_message(n, make_post_json("a", index=n)) for n in offsets],
        )
    )


@pytest.mark.parametrize("published", [False, True])
def test_retry_after_failure_copies_messages_exactly_once(
    source, target, monkeypatch, published
):
    def failing_publish(staged: str, label: str) -> None:
        if published:
            PartitionedLog.publish(target, staged, label)
        raise OSError("The connection is gone.")

    append_messages(source, [5, 70_000])
    repartition_log(source, target, 3)
    append_messages(source, [2**40, 90_000])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target, "publish", failing_publish)
        repartition_log(source, target, 3)
    for _ in range(2):
        repartition_log(source, target, 3)
    copied_offsets = values(target.read(), "log_offset", "source_offset")
    assert copied_offsets == list(enumerate([5, 70_000, 90_000, 2**40]))
    assert sorted(target.ends()) == [0, 0, 4]
    with pytest.raises(ValueError, match="has 3 partitions"):
        repartition_log(source, target, 4)


def test_repartitioned_log_preserves_messages_and_can_be_archived(
    spark, tmp_path, source, target
):
    headers = [{"key": "sender", "value": b"app"}, {"key": "sender", "value": None}]
    first = make_post_json("a", title="first")
    last = make_post_json("a", title="last")
    payloads = [first, b"\xff", None, last]
    messages = [
        make_message(n, body, n, msg_key=b"old", headers=headers)
        for n, body in enumerate(payloads)
    ]
    source.append(make_df(spark, messages))
    main(f"repartition --log {tmp_path}/old --out {target.path} --partitions 4".split())
    preserved_columns = "msg_time", "msg_value", "to_json(headers)"
    assert values(target.read(), *preserved_columns) == values(
        source.read(), *preserved_columns
    )
    assert values(target.read(), "msg_key") == [b"a", b"a", None, None]
    main(
        f"archive --log {target.path} --archive {tmp_path}/archive --work-dir {tmp_path}".split()
    )
    assert values(
        open_compacted_archive(spark, f"{tmp_path}/archive").read(), "body"
    ) == [last]


def test_copies_late_arriving_lower_offset(source, target):
    for offsets in [10], [3]:
        append_messages(source, offsets)
        repartition_log(source, target, 2)
    assert values(target.read(), "log_offset", "source_offset") == [(0, 10), (1, 3)]


def test_rejects_source_with_multiple_partitions(spark, source, target):
    source.append(
        make_df(
            spark,
            [make_message(1, make_post_json(), log_partition=n) for n in range(2)],
        )
    )
    with pytest.raises(StreamingQueryException, match="several partitions"):
        repartition_log(source, target, 2)
    assert target.read().isEmpty()
