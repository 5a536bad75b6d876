"""Path and metadata operations for Hadoop-compatible file systems. Does not handle row data."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postyard.session import new_scratch_path


def validate_label(label: str) -> str:
    """Check that a write label is safe to use in a file name, and return it."""
    if not re.fullmatch(r"[\w.-]*", label):
        raise ValueError(
            f"A label takes only letters, digits and '_.-', unlike {label!r}."
        )
    return label


class Folder:
    """A directory that may not exist yet. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_type = self._java("hadoop.fs.Path")
        root = self._path_type(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self, name: str = "") -> None:
        """Create the directory, or the named subdirectory, if it does not exist."""
        self._system.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in the directory, or in ``subdir`` if given."""
        directory = self._at(subdir)
        if not self._system.exists(directory):
            return []
        # Fetch the listing as a single string, "{dir/a,dir/b}", to avoid a Py4J call per entry.
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(directory)
        )
        listing = self._java("commons.lang3.ArrayUtils").toString(paths)
        return sorted(entry[:-1] for entry in listing.split(f"{directory}/")[1:])

    def matching(
        self, pattern: re.Pattern[str], subdir: str = ""
    ) -> list[re.Match[str]]:
        """Return a match object for each name that fully matches ``pattern``, sorted by name."""
        return [match for match in map(pattern.fullmatch, self.names(subdir)) if match]

    def glob(self, pattern: str = "") -> DataFrame | None:
        """Return the ``path`` of each match, or None. The directory path may itself be a glob."""
        statuses = self._system.globStatus(self._at(pattern))
        return self._paths(statuses) if statuses else None

    def name_pattern(self) -> str:
        """Convert the last path component from a glob to an anchored regular expression."""
        regex = self._java("hadoop.fs.GlobPattern").compile(self.path.rsplit("/", 1)[1])
        return rf"(?s)\A(?:{regex.pattern()})\z"

    def entries(self) -> DataFrame:
        """Expand the path as a glob and list the ``path`` of each entry, non-recursively."""
        statuses = self._system.globStatus(self._at(""))
        if not statuses:
            raise FileNotFoundError(f"Nothing lies at {self.path}.")
        roots = self._java("hadoop.fs.FileUtil").stat2Paths(statuses)
        return self._paths(self._system.listStatus(roots))

    def count_numbered(self, subdir: str, at_least: int = 0) -> int:
        """Count the files named 1, 2, 3, ... in ``subdir`` by exponential search, without listing it."""
        count, step = at_least, 1
        while step:
            if self.exists(f"{subdir}/{count + step}"):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def write_note(self, name: str, value: object) -> None:
        """Atomically write a small JSON metadata file. Fail if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.mark(temp_name, json.dumps(value).encode())
        self.rename(temp_name, name)

    def read_note(self, name: str) -> Any:
        """Read and parse a small JSON metadata file."""
        with closing(self._system.open(self._at(name))) as stream:
            return json.loads(stream.readAllBytes())

    def mark(self, name: str, content: bytes = b"") -> None:
        """Create a small file, by default an empty marker. Fail if it already exists."""
        with closing(self._system.create(self._at(name), False)) as stream:
            if content:
                stream.write(content)

    def set_modified(self, name: str, epoch_seconds: int) -> None:
        """Set a file's modification time, which file stream sources use to order their input."""
        self._system.setTimes(self._at(name), epoch_seconds * 1000, -1)

    def remember(self, name: str, default_factory: Callable[[], str]) -> str:
        """Return the short value stored under ``name``, computing and persisting it on first use."""
        prefix = f"{name}."
        for entry in self.names():
            if entry.startswith(prefix):
                return entry.removeprefix(prefix)
        value = default_factory()
        self.mark(prefix + value)
        return value

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Fail if the target already exists."""
        target = self._at(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            raise OSError(f"Could not rename {self / name} to {self / new_name}")

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator[Folder]:
        """Create a temporary directory in shared scratch storage and delete it on exit."""
        temp_dir = cls(spark, new_scratch_path(spark, prefix))
        temp_dir.create()
        try:
            yield temp_dir
        finally:
            temp_dir._system.delete(temp_dir._at(""), True)

    def _paths(self, statuses) -> DataFrame:
        paths = self._java("hadoop.fs.FileUtil").stat2Paths(statuses)
        to_string = self._java(
            "commons.collections4.TransformerUtils"
        ).stringValueTransformer()
        paths = self._java("commons.collections4.IteratorUtils").getIterator(paths)
        path_strings = self._java("commons.collections4.CollectionUtils").collect(
            paths, to_string
        )
        string_encoder = self._java("spark.sql.Encoders").STRING()
        java_dataset = self._spark._jsparkSession.createDataset(
            path_strings, string_encoder
        )
        return DataFrame(java_dataset.toDF(), self._spark).toDF("path")

    def _at(self, name: str):
        return self._path_type(self / name)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.{class_name}")
