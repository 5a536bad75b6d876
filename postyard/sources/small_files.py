"""List, read and write whole files as DataFrame rows, regardless of file name.

Spark's file sources cannot set output file names, skip empty files and names that start with an
underscore or a dot, and keep an entry for every file in driver memory. Only in those cases,
executors access the files through PyArrow.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, takewhile
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from postyard.session import force_evaluation, write_scratch_table
from postyard.sources.folders import Folder
from postyard.workers import map_rows

_FILE_SCHEMA = "path string, modified_at timestamp, size_bytes long, content binary"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def resolve_paths(paths: Iterator[tuple]) -> Iterator[tuple[str, fs.FileSystem, str]]:
    """Yield ``(path, filesystem, fs_path)`` for paths on one filesystem, opening it only once."""
    filesystem = None
    for (path,) in paths:
        if filesystem is None:
            filesystem, fs_path = resolve_filesystem(path)
            prefix_length = len(path) - len(fs_path)
        yield path, filesystem, path[prefix_length:]


def is_pyarrow_accessible(path: str) -> bool:
    """Return whether PyArrow can access the filesystem, which may be configured only in Hadoop."""
    try:
        filesystem, fs_path = resolve_filesystem(path)
        filesystem.get_file_info(fs_path)
    except (OSError, ValueError, NotImplementedError):
        return False
    return True


def list_entries(spark: SparkSession, uri: str) -> DataFrame:
    """List the same paths as ``Folder.entries``, but on executors, to scale to large directories."""
    root = Folder(spark, uri)
    parent, name = root.path.rsplit("/", 1)
    # Unbalanced braces indicate a glob alternation that spans several directories.
    if not re.search(r"[*?\[{]", name) or name.count("{") != name.count("}"):
        matched_df = root.glob()
    elif (matched_df := Folder(spark, parent).glob()) is not None:
        name_matches = substring_index("path", "/", -1).rlike(root.name_pattern())
        matched_df = write_scratch_table(
            map_rows(matched_df, partial(_list_paths, False), "path string").where(
                name_matches
            )
        )
    if matched_df is None or matched_df.isEmpty():
        raise FileNotFoundError(f"Nothing lies at {root.path}.")
    return map_rows(
        _repartition_by_path(matched_df), partial(_list_paths, True), "path string"
    )


def get_file_sizes(entries_df: DataFrame) -> DataFrame:
    """Return ``path`` and ``size_bytes`` for the entries that are files."""
    return map_rows(
        _repartition_by_path(entries_df), _stat_files, "path string, size_bytes long"
    )


def read_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read files under a glob as ``path``, ``modified_at``, ``size_bytes`` and ``content``."""
    root = Folder(spark, uri)
    visible_df = spark.read.load(
        root.path, format="binaryFile", recursiveFileLookup=True
    )
    levels = takewhile(
        lambda level: level is not None, (root.glob("*/" * depth) for depth in count())
    )
    skipped_df = reduce(DataFrame.union, levels).join(visible_df, "path", "left_anti")
    skipped_df = skipped_df.repartition(spark.sparkContext.defaultParallelism)
    fallback_df = map_rows(skipped_df, _read_partition, _FILE_SCHEMA)
    return fallback_df.union(
        visible_df.select("path", "modificationTime", "length", "content")
    )


def write_files(files: DataFrame, path: str) -> None:
    """Write each ``(name, content)`` row as a file in the directory at ``path``."""
    folder = Folder(files.sparkSession, path)
    folder.create()
    force_evaluation(
        map_rows(
            files.select("name", "content"),
            partial(_write_partition, folder.path),
            "name string",
        )
    )


def _repartition_by_path(paths: DataFrame) -> DataFrame:
    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism, "path")


def _list_paths(keep_files: bool, paths: Iterator[tuple]) -> Iterator[tuple]:
    for path, filesystem, fs_path in resolve_paths(paths):
        if filesystem.get_file_info(fs_path).type != fs.FileType.Directory:
            if keep_files:
                yield (path,)
        elif isinstance(filesystem, fs.LocalFileSystem):
            # Stream the entries, since PyArrow would load the whole listing into memory first.
            with os.scandir(fs_path) as entries:
                yield from ((f"{path}/{entry.name}",) for entry in entries)
        else:
            entries = filesystem.get_file_info(fs.FileSelector(fs_path))
            yield from ((f"{path}/{entry.base_name}",) for entry in entries)


def _stat_files(paths: Iterator[tuple]) -> Iterator[tuple]:
    for path, filesystem, fs_path in resolve_paths(paths):
        if (file_info := filesystem.get_file_info(fs_path)).is_file:
            yield path, file_info.size


def _read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in paths:
        filesystem, fs_path = resolve_filesystem(path)
        if (file_info := filesystem.get_file_info(fs_path)).is_file:
            with filesystem.open_input_stream(fs_path, compression=None) as stream:
                yield path, file_info.mtime, file_info.size, stream.read()


def _write_partition(folder: str, files: Iterator[tuple]) -> Iterator[tuple]:
    filesystem, root = resolve_filesystem(folder)
    for name, content in files:
        with filesystem.open_output_stream(
            f"{root}/{name}", compression=None
        ) as stream:
            stream.write(content)
        yield (name,)
