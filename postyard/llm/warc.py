"""Sharded WARC archives of web pages, byte-for-byte reproducible for the same input and options.

Executors read and write files directly through ``pyarrow.fs``, so the archive must be on storage
accessible to both PyArrow and Spark: HDFS, an object store or a shared mount.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from postyard.llm.corpus import document_join_condition, text_or_empty
from postyard.llm.warc_records import (
    RECORD_SCHEMA,
    Capture,
    decode_records,
    encode_record,
)
from postyard.operators.ordered import sort_with_position, with_running_aggregates
from postyard.operators.skew import (
    TwoPhaseAggregate,
    LookupTable,
    salted_join,
    with_group_aggregates,
)
from postyard.session import write_scratch_table
from postyard.sources.folders import Folder
from postyard.sources.small_files import resolve_filesystem
from postyard.workers import map_rows

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = """file string, shard long, first_record long, records long, bytes long,
    sha256 string"""

# Uncompressed shard size as a multiple of the file size, and the estimated header size per record.
_FILES_PER_SHARD = 4
_HEADER_BYTES = 512

# By default, file size scales with the corpus from 8 MiB up to the conventional 1 GB.
_SMALLEST_FILE = 8 << 20
_LARGEST_FILE = 10**9
_USUAL_SHARDS = 1024


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write a record for each ``(page_id, url, html)`` row and return the file manifest.

    Records are range-sorted by id, URL and payload digest, then sharded by cumulative size. Files
    within a shard roll over before their compressed size would exceed ``file_bytes``; an oversized
    record gets its own file. All headers and digests are regenerated, with ``date`` as the capture
    time. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the
    largest id becomes the response record and the rest become revisit records. Exact duplicate
    rows become revisit records regardless of size.

    Each file is written to a temporary path and renamed to include its digest, so task retries are
    idempotent. The archive is committed by renaming its manifest into place. A failed write can be
    rerun, and a committed archive is never overwritten.

    Null html is written as an empty payload, null ids sort first, and null ids and URLs round-trip
    as null. Other columns are ignored. Empty input produces an archive with no WARC files.
    """
    folder = Folder(pages.sparkSession, path)
    if _MANIFEST_NAME in folder.names():
        raise FileExistsError(f"{folder.path} already holds an archive.")
    folder.create()
    pages = pages.select(
        col("page_id").cast("long").alias("doc_id"),
        col("url").cast("string").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).selectExpr("*", "xxhash64(url IS NULL, url, payload) AS content_hash")

    plan = LookupTable.of(
        _plan_records(pages, min_revisit_bytes), total="ifnull(max(ahead), 0)"
    )
    if file_bytes is None:
        target_bytes = plan.measures["total"] // (_USUAL_SHARDS * _FILES_PER_SHARD)
        file_bytes = min(max(target_bytes, _SMALLEST_FILE), _LARGEST_FILE)
    responses = plan.where("ordinal = original").hinted()
    records = (
        pages.join(responses, document_join_condition(pages, responses))
        .select(responses["*"], "payload")
        .unionByName(plan.rows.where("ordinal != original"), allowMissingColumns=True)
        .selectExpr(
            f"ahead DIV {file_bytes * _FILES_PER_SHARD}",
            "* EXCEPT (ahead, content_hash)",
        )
    )
    members = map_rows(
        records, partial(_encode, date), "shard long, ordinal long, member binary"
    )
    shards = members.repartition("shard").sortWithinPartitions("ordinal")
    files = map_rows(
        shards, partial(_write_shards, folder.path, file_bytes), _MANIFEST_SCHEMA
    )

    temp_manifest = f"_{_MANIFEST_NAME}-{uuid.uuid4().hex}"
    files.write.json(folder / temp_manifest)
    folder.rename(temp_manifest, _MANIFEST_NAME)
    return read_manifest(pages.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        Folder(spark, path) / _MANIFEST_NAME
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as ``RECORD_SCHEMA`` plus a ``file`` column. Revisits have a null payload.

    Only files listed in the manifest are read, and each is streamed. The job fails on a digest
    mismatch or if a file's record count differs from the manifest.
    """
    files = read_manifest(spark, path).select("file", "records")
    read_files = partial(_read_files, Folder(spark, path).path)
    return map_rows(
        files.repartition(max(files.count(), 1)),
        read_files,
        f"{RECORD_SCHEMA}, file string",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``response`` struct of ``columns`` from the record that stores each row's payload."""
    records = write_scratch_table(records)
    response_col = struct(*columns).alias("response")
    responses = records.where("refers_to_record IS NULL")
    originals = responses.select(
        col("record_id").alias("refers_to_record"), response_col
    )
    revisits = records.where("refers_to_record IS NOT NULL")
    resolved = salted_join(
        revisits, originals, ["refers_to_record"], ["record_id"], "left"
    )
    return responses.select("*", response_col).unionByName(resolved)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Compute each record's ``ordinal``, byte offset (``ahead``) and ``original``; omit payloads."""
    metadata = pages.selectExpr(
        "* EXCEPT (payload)",
        "bigint(length(payload)) AS size",
        "unhex(sha1(payload)) AS sha1",
        "unhex(sha2(payload, 256)) AS sha256",
    )
    running_aggs = {
        "ordinal": TwoPhaseAggregate("sum", "1"),
        "ahead": TwoPhaseAggregate("sum", f"size + {_HEADER_BYTES}"),
    }
    ordered = sort_with_position(metadata, "doc_id", "url", "sha256")
    numbered = with_running_aggregates(ordered, "position", before=running_aggs)
    scope_expr = (
        f"if(size >= {min_revisit_bytes}, '', to_json(struct(doc_id, url))) AS scope"
    )
    numbered = numbered.fillna(0, list(running_aggs)).selectExpr("*", scope_expr)
    last_record = TwoPhaseAggregate("max", "struct(ordinal, url)")
    return with_group_aggregates(
        numbered, ["sha256", "scope"], ["position"], last=last_record
    ).selectExpr(
        "ahead",
        "content_hash",
        "ordinal",
        "doc_id",
        "url",
        "size",
        "sha1",
        "last.ordinal AS original",
        "if(ordinal = last.ordinal, NULL, last.url) AS original_url",
    )


def _encode(date: str, records: Iterator[tuple]) -> Iterator[tuple]:
    def build_capture(ordinal: int, url: str | None, sha1: bytes) -> Capture:
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{url} {date} {ordinal} {sha1.hex()}"
        )
        return Capture(f"<{record_uuid.urn}>", url, date)

    # Exact duplicate rows all join to the same response, so deduplicate by ordinal within the task.
    seen = set()
    for (
        shard,
        ordinal,
        page_id,
        url,
        size,
        sha1,
        original,
        original_url,
        payload,
    ) in records:
        if ordinal not in seen:
            seen.add(ordinal)
            content = (
                payload
                if ordinal == original
                else build_capture(original, original_url, sha1)
            )
            member = encode_record(
                build_capture(ordinal, url, sha1), page_id, sha1, size, content
            )
            yield shard, ordinal, member


def _write_shards(
    folder: str, file_bytes: int, members: Iterator[tuple]
) -> Iterator[tuple]:
    deduplicated = (
        next(duplicates) for _, duplicates in groupby(members, itemgetter(1))
    )
    for shard, records in groupby(deduplicated, itemgetter(0)):
        for first_ordinal, file_members in groupby(
            _assign_output_files(records, file_bytes), itemgetter(0)
        ):
            yield _write_file(
                folder, shard, first_ordinal, map(itemgetter(1), file_members)
            )


def _assign_output_files(
    records: Iterable[tuple], file_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield each gzip member, keyed by the ordinal of the first record in its output file."""
    first_ordinal, current_bytes = None, 0
    for _, ordinal, member in records:
        if first_ordinal is None or current_bytes + len(member) > file_bytes:
            first_ordinal, current_bytes = ordinal, 0
        current_bytes += len(member)
        yield first_ordinal, member


def _write_file(
    folder: str, shard: int, first_ordinal: int, members: Iterable[bytes]
) -> tuple:
    fs, root = resolve_filesystem(folder)
    temp_path = f"{root}/_{uuid.uuid4().hex}.open"
    digest, num_records, size = hashlib.sha256(), 0, 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in members:
            stream.write(member)
            digest.update(member)
            num_records, size = num_records + 1, size + len(member)
    name = f"{shard:06}-{first_ordinal:012}-{digest.hexdigest()[:16]}.warc.gz"
    if fs.get_file_info(f"{root}/{name}").is_file:
        fs.delete_file(temp_path)
    else:
        fs.move(temp_path, f"{root}/{name}")
    return name, shard, first_ordinal, num_records, size, digest.hexdigest()


def _read_files(folder: str, files: Iterator[tuple]) -> Iterator[tuple]:
    fs, root = resolve_filesystem(folder)
    for name, expected_count in files:
        actual_count = 0
        with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
            for actual_count, record in enumerate(
                decode_records(gzip.open(stream)), start=1
            ):
                yield *record, name
        if actual_count != expected_count:
            raise ValueError(
                f"{name} holds {actual_count} records, but the manifest lists {expected_count}."
            )
