"""Tables stored as partitioned directories of Parquet or JSON Lines files.

Spark can neither overwrite a path it is reading nor write atomically, so data is always written to
a new directory and becomes visible only once a manifest references it. A write may carry a label
as an idempotency key, which makes retrying it a no-op. Reads scan only the requested partitions.

A table supports one writer at a time. Its files are never overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, input_file_name, lit
from pyspark.sql.types import StructType

from postyard.functions.columns import quoted
from postyard.operators.keys import latest_per_key
from postyard.schemas import TEXT, build_schema
from postyard.session import cached
from postyard.sources.folders import Folder, validate_label
from postyard.sources.formats import FILE_OPTIONS, conform_to_schema, create_empty_df

# Spark config key for the hash bucket count of a new or compacted table. Defaults to one per core.
BUCKETS_SETTING = "spark.postyard.tableBuckets"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Store(Protocol):
    """A data store that can be read as a DataFrame."""

    def read(self) -> DataFrame:
        """Read all rows."""


class UpsertTarget(Store, Protocol):
    """A table in which writing an existing key replaces the stored row."""

    takes_empty_key: bool

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert or replace rows. Keys must be unique within ``rows``."""


class InsertTarget(Store, Protocol):
    """An append-only table."""

    def stored_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the keys in ``keys_df`` that exist in the table. Input keys must be distinct."""

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append the rows atomically and return them."""


class _Manifest(NamedTuple):
    """Commit metadata: the last rewrite's ``folder`` and, in ``kept``, retained partitions by value."""

    folder: str
    kept: dict[str, str]
    buckets: int
    label: str


class FileTable:
    """A file-backed table that supports full and per-partition overwrites.

    It can be partitioned by a column or SQL expression, or by the hash bucket of a column.
    """

    takes_empty_key = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        partition_by: str | None = None,
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._options = {"format": file_format, **FILE_OPTIONS[file_format]}
        self._partition_by = partition_by
        self._bucket_by = bucket_by
        self._column = partition_by if partition_by in schema.names else "part_no"
        self._notes = 0
        self._note: _Manifest | None = None

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions. Files in pruned partitions are not listed."""
        return conform_to_schema(
            self._scan(self.current_folders(partitions)), self.schema
        )

    def read_with_files(self) -> DataFrame:
        """Read all rows, adding each row's source file as ``file_path``."""
        return self.read().withColumn("file_path", input_file_name())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching the distinct keys in ``keys_df``, scanning only their partitions."""
        return self.read(self.partitions_of(keys_df)).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partition values of ``rows``, or an empty list if the table has no commits."""
        if not (manifest := self._current()):
            return []
        partition_expr = (
            f"ifnull(string({self._partition(manifest)}), '{_NULL_PARTITION}')"
        )
        return [row[0] for row in rows.selectExpr(partition_expr).distinct().collect()]

    def is_written(self) -> bool:
        """Return whether the table has a committed manifest."""
        return self._current() is not None

    def current_folders(self, partitions: Iterable[object] | None = None) -> list[str]:
        """Return the active partition directories. Unreferenced data directories can be expired."""
        folders = self._folders()
        selected = (
            folders if partitions is None else folders.keys() & map(str, partitions)
        )
        return [self._folder / folders[value] for value in sorted(selected)]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        manifest = self._fresh()
        self._rewrite(self._arranged(rows, manifest), manifest)

    def replace_partitions(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        manifest = self._following(label)
        self._rewrite(self._arranged(rows, manifest), manifest)

    def compact(self) -> None:
        """Rewrite the table into fewer files, using the currently configured bucket count."""
        self.replace(self.read())

    def _current(self) -> _Manifest | None:
        latest_version = self._folder.count_numbered("_notes", at_least=self._notes)
        if latest_version > self._notes:
            self._notes, self._note = latest_version, _Manifest(
                *self._folder.read_note(f"_notes/{latest_version}")
            )
        return self._note

    def _fresh(self) -> _Manifest:
        default_buckets = str(self.spark.sparkContext.defaultParallelism)
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, default_buckets))
        return _Manifest(f"write_id={uuid.uuid4().hex}", {}, num_buckets, "")

    def _following(self, label: str) -> _Manifest:
        new_manifest = self._fresh()
        return _Manifest(
            new_manifest.folder,
            self._folders(),
            (self._current() or new_manifest).buckets,
            label,
        )

    def _folders(self) -> dict[str, str]:
        manifest = self._current()
        return manifest.kept | self._partitions_in(manifest.folder) if manifest else {}

    def _partitions_in(self, folder: str) -> dict[str, str]:
        names = [
            name for name in self._folder.names(folder) if name.startswith(self._column)
        ]
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}

    def _partition(self, manifest: _Manifest) -> str:
        if self._bucket_by:
            return f"pmod(hash({quoted(self._bucket_by)}), {manifest.buckets})"
        return self._partition_by or "0"

    def _arranged(self, rows: DataFrame, manifest: _Manifest) -> DataFrame:
        """Repartition for writing: one task per bucket, or rebalanced by partition size."""
        if self._bucket_by:
            return rows.repartition(manifest.buckets, self._bucket_by)
        if self._partition_by:
            with_partition_df = rows.withColumn(self._column, expr(self._partition_by))
            return with_partition_df.hint("rebalance", self._column)
        return rows

    def _save(
        self, rows: DataFrame, manifest: _Manifest, **static_partitions: str
    ) -> None:
        partition_columns = {self._column: expr(self._partition(manifest))}
        partition_columns |= {
            name: lit(value) for name, value in static_partitions.items()
        }
        writer = (
            conform_to_schema(rows, self.schema)
            .withColumns(partition_columns)
            .write.partitionBy(*partition_columns)
        )
        writer.save(self._folder / manifest.folder, **self._options)

    def _rewrite(self, rows: DataFrame, manifest: _Manifest) -> None:
        self._save(rows, manifest)
        self._commit(manifest)

    def _commit(self, manifest: _Manifest) -> None:
        next_version = self._folder.count_numbered("_notes", at_least=self._notes) + 1
        self._folder.write_note(f"_notes/{next_version}", manifest)
        self._notes, self._note = next_version, manifest

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = build_schema(self.schema, write_id=TEXT, batch_label=TEXT)
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            folders, schema=schema, basePath=self.path, **self._options
        )


class KeyedTable(FileTable):
    """A table with one row per key and last-write-wins upserts that replace the whole row.

    With a ``version`` column the highest version wins instead (nulls rank lowest), so a late replay
    cannot revert an update. Null is a valid key value. The table is bucketed by its first key
    column unless ``partition_by`` is set, in which case the key must determine the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: str | None = None,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        bucket_by = None if partition_by else keys[0]
        super().__init__(spark, path, schema, file_format, partition_by, bucket_by)
        self._keys = list(keys)
        self._order = [version, "_is_new"] if version else ["_is_new"]

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Merge rows into the affected partitions. Keys must be unique within ``rows``.

        This is a no-op if the last write had the same label, as when a micro-batch is replayed.
        """
        current_manifest = self._current()
        next_manifest = self._following(label)
        if label and current_manifest and label == current_manifest.label:
            return
        rows = conform_to_schema(rows, self.schema)
        if not next_manifest.kept:
            self._rewrite(self._arranged(rows, next_manifest), next_manifest)
            return
        with cached(rows):
            if affected_partitions := self.partitions_of(rows):
                combined_df = self.read(affected_partitions).unionByName(
                    rows.withColumn("_is_new", lit(True)), True
                )
                self._rewrite(self._merged(combined_df, next_manifest), next_manifest)

    def _merged(self, rows: DataFrame, manifest: _Manifest) -> DataFrame:
        if self._bucket_by:
            # Repartition by bucket first so that the merge and the write share one shuffle.
            return latest_per_key(
                self._arranged(rows, manifest), self._keys, self._order
            )
        return self._arranged(latest_per_key(rows, self._keys, self._order), manifest)


class AppendTable(FileTable):
    """An append-only table. Each batch adds a subdirectory to the partitions it writes to.

    A batch is written to a staging directory, marked as pending and then moved into place. Readers
    skip pending batches, and the writer completes any that were interrupted by a failure.
    """

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append the rows atomically and return them as stored. Idempotent for a given label."""
        label = validate_label(label) or uuid.uuid4().hex
        if not self.is_written():
            self._commit(self._fresh())
        if not self.has_label(label):
            current_manifest = self._current()
            staging_manifest = current_manifest._replace(
                folder=f"_staged/{uuid.uuid4().hex}"
            )
            self._save(
                self._arranged(rows, staging_manifest),
                staging_manifest,
                batch_label=label,
            )
            partitions = self._partitions_in(staging_manifest.folder).values()
            staged_paths = [
                f"{partition}/batch_label={label}" for partition in partitions
            ]
            moves = {
                path: path.replace(staging_manifest.folder, current_manifest.folder, 1)
                for path in staged_paths
            }
            self._folder.write_note(f"_pending/{label}", moves)
        self._complete_pending()
        folders = self._folder.read_note(f"_done/{label}").values()
        return conform_to_schema(
            self._scan([self._folder / folder for folder in folders]), self.schema
        )

    def read_without(self, label: str, partitions: Iterable[object]) -> DataFrame:
        """Read the given partitions, excluding the batch with this label."""
        df = self._scan(self.current_folders(partitions))
        return conform_to_schema(df.where(col("batch_label") != label), self.schema)

    def has_label(self, label: str) -> bool:
        """Return whether a batch with this label is pending or committed."""
        return self._folder.exists(f"_pending/{label}") or self._folder.exists(
            f"_done/{label}"
        )

    def stored_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the keys in ``keys_df`` that exist in the table. Input keys must be distinct.

        Only the table's writer should call this, because it completes pending appends.
        """
        self._complete_pending()
        return self.lookup(keys_df).select(*keys_df.columns)

    def _complete_pending(self) -> None:
        for label in self._folder.names("_pending"):
            for staged_path, target_path in self._folder.read_note(
                f"_pending/{label}"
            ).items():
                if self._folder.exists(staged_path):
                    self._folder.rename(staged_path, target_path)
            self._folder.rename(f"_pending/{label}", f"_done/{label}")

    def _rewrite(self, rows: DataFrame, manifest: _Manifest) -> None:
        if self._folder.names("_pending"):
            raise RuntimeError(
                f"An append to {self.path} is unfinished. Run its job again first."
            )
        self._save(rows, manifest, batch_label=uuid.uuid4().hex)
        self._commit(manifest)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        pending_labels, df = self._folder.names("_pending"), super()._scan(folders)
        return (
            df.where(~col("batch_label").isin(pending_labels)) if pending_labels else df
        )
