"""Tests for WARC round trips, deterministic reruns and failure handling. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from postyard.llm.queries import archived_pages
from postyard.llm.warc import read_manifest, read_warc, resolve_revisits, write_warc
from postyard.sources.folders import Folder
from tests.comparing import values
from tests.llm.samples import generate_text, collect_dicts, table

PAGE_SCHEMA = "page_id long, url string, html string"
ROWS = [
    *[
        (n, f"https://example.org/{n}", generate_text(n % 25 if n % 3 else 0, 300))
        for n in range(60)
    ],
    (None, None, "no id and no address"),
    (70, "https://example.org/é x\r\nWARC-Type: forged", "😀\r\n\r\nWARC/1.1\r\n"),
    (71, "", None),
    (72, "https://example.org/empty", ""),
    *[(73, "https://example.org/twice", "a repeated row")] * 2,
    (74, "https://example.org/long", generate_text(99, 50_000)),
]
FILE_BYTES = 4000


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "a b%20"
    write_warc(table(spark, ROWS, PAGE_SCHEMA), str(archive_dir), file_bytes=FILE_BYTES)
    return archive_dir


def test_round_trip_resolves_pages_to_last_record_with_same_payload(spark, archive):
    resolved_df = resolve_revisits(read_warc(spark, str(archive)), "page_id", "payload")
    last_id_by_payload = {html or "": page_id for page_id, _, html in ROWS}
    expected = [
        (page_id, (html or "").encode(), last_id_by_payload[html or ""])
        for page_id, _, html in ROWS
    ]
    assert values(
        resolved_df, "page_id", "response.payload", "response.page_id"
    ) == sorted(expected, key=lambda row: (row[0] is None, row))
    assert resolved_df.where("record_type = 'response'").count() == len(
        last_id_by_payload
    )
    assert resolved_df.select("record_id").distinct().count() == len(ROWS)
    escaped_url = "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    assert values(resolved_df.where("ifnull(page_id, 70) IN (70, 71)"), "url") == [
        "",
        escaped_url,
        None,
    ]


def test_files_are_ordered_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = collect_dicts(read_manifest(spark, str(archive)).orderBy("first_record"))
    assert [entry["file"] for entry in manifest] == list(files)
    assert len(files) > len({entry["shard"] for entry in manifest}) > 1
    for entry, content in zip(manifest, files.values()):
        assert entry["sha256"] == hashlib.sha256(content).hexdigest()
        assert entry["bytes"] == len(content) and (
            len(content) <= 4000 or entry["records"] == 1
        )
    lines = gzip.decompress(b"".join(files.values())).split(b"\r\n")
    page_ids = [int(line.split()[1]) for line in lines if line.startswith(b"Page-ID: ")]
    assert page_ids == [row[0] for row in ROWS if row[0] is not None]
    assert not list(archive.glob("_*"))


@pytest.mark.usefixtures("no_broadcast")
def test_rerun_after_failure_writes_identical_bytes(
    spark, archive, tmp_path, monkeypatch
):
    def fail_rename(*args):
        raise OSError("unreachable")

    pages_df = table(spark, ROWS[::-1], PAGE_SCHEMA).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", fail_rename)
        write_warc(pages_df, str(tmp_path), file_bytes=FILE_BYTES)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_warc(spark, str(tmp_path))
    write_warc(pages_df, str(tmp_path), file_bytes=FILE_BYTES)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_skips_deduplication_of_small_payloads_and_detects_corruption(spark, tmp_path):
    rows = [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "large"), (4, "u", "large")]
    write_warc(table(spark, rows, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=5)
    assert values(
        read_warc(spark, str(tmp_path)).where("payload IS NULL"), "page_id"
    ) == [3]
    [(name, content)] = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"tiny", b"tidy"))
    )
    with pytest.raises(Exception, match="WARC-Block-Digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_report_uses_resolved_payload_for_revisit_records(spark, tmp_path):
    pages_df = table(spark, [(1, "u", "é"), (2, "v", "é"), (3, "w", None)], PAGE_SCHEMA)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    report_df = archived_pages(spark, str(tmp_path)).drop("file")
    payload_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("é", "")
    )
    assert values(report_df, *report_df.columns) == [
        (1, 2, payload_digest, "revisit", 2),
        (2, 2, payload_digest, "response", None),
        (3, 0, empty_digest, "response", None),
    ]
