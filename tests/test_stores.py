"""Tests for file-backed tables, logs and archives across writes, retries and failures."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from postyard.schemas import DATE, LONG, STORED_OBJECT, TEXT, build_schema
from postyard.sources.addresses import read_source_table
from postyard.sources.archives import ObjectArchive, count_archive, list_archive
from postyard.sources.folders import Folder
from postyard.sources.logs import FileLog
from postyard.sources.stores import QuarantineTables
from postyard.sources.tables import AppendTable, FileTable, KeyedTable
from tests.comparing import values
from tests.samples import make_df, make_message, make_stored_object

ENTRY_SCHEMA = build_schema(key=TEXT, version=LONG)


def entries(spark, *pairs):
    return make_df(
        spark,
        [{"key": key, "version": version} for key, version in pairs],
        ENTRY_SCHEMA,
    )


def collect_key_versions(df):
    return values(df, "key", "version")


def test_labelled_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ENTRY_SCHEMA, partition_by="version")
    assert collect_key_versions(table.read()) == []
    table.append(entries(spark, ("a", 1)), "first")
    table.append(entries(spark, ("b", 1)), "second")
    assert collect_key_versions(table.append(entries(spark, ("c", 1)), "first")) == [
        ("a", 1)
    ]
    assert collect_key_versions(table.read()) == [("a", 1), ("b", 1)]
    assert collect_key_versions(table.read_without("second", [1])) == [("a", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(entries(spark), "../elsewhere")


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = FileTable(spark, str(tmp_path), ENTRY_SCHEMA)
    table.replace(entries(spark, ("a", 1)))
    entries(spark, ("written but not marked", 1)).write.parquet(
        str(tmp_path / "write_id=2")
    )
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("key", "bigint(raise_error(key)) AS version")
        )
    assert collect_key_versions(table.read()) == [("a", 1)]
    table.replace(table.read().selectExpr("key", "version + 1 AS version"))
    assert collect_key_versions(table.read()) == [("a", 2)]


@pytest.mark.parametrize("fill", [KeyedTable.replace, KeyedTable.upsert])
@pytest.mark.parametrize(("version", "winner"), [(None, 3), ("version", 5)])
def test_upsert_keeps_latest_write_or_highest_version(
    spark, tmp_path, fill, version, winner
):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], version)
    fill(table, entries(spark, ("a", 5), ("b", None), ("c", 1), (None, 1)))
    table.upsert(entries(spark, ("a", 4), ("b", 2), (None, 2)))
    table.upsert(entries(spark, ("a", 3), ("d", None)))
    expected = [("a", winner), ("b", 2), ("c", 1), ("d", None), (None, 2)]
    assert collect_key_versions(table.read()) == expected
    assert collect_key_versions(
        table.lookup(entries(spark, ("a", 0)).select("key"))
    ) == [("a", winner)]
    table.compact()
    assert (
        collect_key_versions(spark.read.parquet(*table.current_folders())) == expected
    )


def test_partial_append_is_not_visible_until_recovered(spark, tmp_path, monkeypatch):
    def failing_rename(folder, name, new_name, original_rename=Folder.rename):
        if "version=2" in name:
            raise OSError("unreachable")
        original_rename(folder, name, new_name)

    table = AppendTable(spark, str(tmp_path), ENTRY_SCHEMA, partition_by="version")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", failing_rename)
        table.append(entries(spark, ("a", 1), ("b", 2)))
    assert collect_key_versions(table.read()) == []
    with pytest.raises(RuntimeError, match="unfinished"):
        table.compact()
    assert collect_key_versions(table.stored_keys(entries(spark, ("b", 2)))) == [
        ("b", 2)
    ]
    assert collect_key_versions(table.read()) == [("a", 1), ("b", 2)]


def test_read_after_repeated_upserts_scans_only_current_rows(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    for batch_id in range(5):
        table.upsert(entries(spark, *[(f"k{n}", batch_id) for n in range(40)]))
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert values(spark.read.parquet(*table.read().inputFiles()), "version") == [4] * 40

    folders_before = set(table.current_folders())
    for version in (5, 6):
        table.upsert(entries(spark, ("k0", version)), "one-batch")
    assert len(folders_before - set(table.current_folders())) == 1
    reopened = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    assert values(reopened.read(), "version") == [4] * 39 + [5]


def test_append_listing_cost_is_constant_across_batches(spark, tmp_path, monkeypatch):
    def names_spy(folder, inside="", original_names=Folder.names):
        listed_counts[-1] += len(names := original_names(folder, inside))
        return names

    listed_counts = []
    monkeypatch.setattr(Folder, "names", names_spy)
    for batch_id in range(8):
        listed_counts.append(0)
        table = AppendTable(spark, str(tmp_path), ENTRY_SCHEMA, bucket_by="key")
        table.append(entries(spark, (f"k{batch_id}", 1)), f"batch-{batch_id}")
    assert len(set(listed_counts)) == 1


def test_lookup_scans_only_matching_bucket(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ENTRY_SCHEMA, bucket_by="key")
    for batch_id in range(6):
        table.append(entries(spark, *[(f"k{n}", batch_id) for n in range(30)]))
    matched_df = table.lookup(entries(spark, ("k7", 0)).select("key"))
    assert values(matched_df, "version") == list(range(6))
    assert len(matched_df.inputFiles()) == 6 < len(table.read().inputFiles())


def test_replace_partitions_overwrites_only_matching_partitions(spark, tmp_path):
    schema = build_schema(key=TEXT, day=DATE)
    table = FileTable(spark, str(tmp_path), schema, partition_by="day")
    for batch in [[("a", 1), ("b", 2), ("c", 2)], [("d", 2)]]:
        rows = [{"key": key, "day": date(2024, 3, day)} for key, day in batch]
        table.replace_partitions(make_df(spark, rows, schema))
    assert values(table.read(), "key", "day(day)") == [("a", 1), ("d", 2)]


def test_json_round_trip_preserves_special_characters_and_microseconds(spark, tmp_path):
    bodies = ["", " ", "\r\n", '"\\\x00 😀', "null"]
    objects = [
        make_stored_object(str(n), body, 1 / 60_000_000)
        for n, body in enumerate(bodies)
    ]
    table = FileTable(spark, str(tmp_path), STORED_OBJECT, file_format="json")
    table.replace(make_df(spark, objects, STORED_OBJECT))
    assert table.read().orderBy("object_key").toArrow().to_pylist() == objects


def test_log_segments_are_visible_only_after_publish(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    first, empty, last = log.stage(
        make_df(spark, [make_message(n, "x") for n in (1, 2, 9)]), [2, 5]
    )
    assert log.last_position() is None and log.read().isEmpty()
    log.publish(first)
    log.publish(empty)
    assert log.last_position() == 2
    log.publish(last, "tail")
    log.append(make_df(spark, [make_message(9, "x")]), "tail")
    assert values(log.read(), "log_offset") == [1, 2, 9]


def test_log_rejects_second_producer(spark, tmp_path):
    assert FileLog(spark, str(tmp_path)).resume("requests") is None
    with pytest.raises(ValueError, match="numbered by 'requests'"):
        FileLog(spark, str(tmp_path)).resume("tables")


def test_read_stream_rejects_unsupported_rate_limit(spark, tmp_path):
    log = FileLog(spark, str(tmp_path / "log"))
    with pytest.raises(ValueError, match="no cap"):
        log.read_stream("earliest", 10, str(tmp_path / "checkpoint"))


def test_archive_listing_includes_hidden_nested_and_empty_files(spark, tmp_path):
    for key in ["posts/_a.json", "posts/.b.json", "posts/old/c.json", "loose"]:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).touch()
    objects_df = ObjectArchive(spark, str(tmp_path)).list_objects()
    assert values(list_archive(objects_df), "file_name") == [
        ".b.json",
        "_a.json",
        "old",
        None,
    ]
    assert values(count_archive(objects_df), "objects") == [4]


def test_temporary_folder_is_cleaned_up_on_exception(spark):
    with pytest.raises(KeyError), Folder.temporary(spark, "test") as folder:
        folder.mark("marker")
        raise KeyError
    assert folder.names() == []


def test_table_path_supports_special_characters(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "a b,é%20"), ENTRY_SCHEMA)
    for key in "ab":
        table.append(entries(spark, (key, 1)))
    assert collect_key_versions(table.read()) == [("a", 1), ("b", 1)]
