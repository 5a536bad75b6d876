"""Utilities for running this package's Python functions on Spark executors."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import islice
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postyard.session import setting, get_shared_folder
from postyard.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

# Maximum number of rows materialized as Python objects at a time, for both input and output.
_ROWS_PER_SLICE = 512

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""

    def process_partition(batches: Batches) -> Batches:
        with lean_memory():
            yield from func(batches)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, using Arrow for serialization."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        results = iter(func(_iter_tuples(batches)))
        while chunk := list(islice(results, _ROWS_PER_SLICE)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return map_batches(df, process_partition, schema)


def rebatch(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``target_bytes`` each, preserving row order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * target_bytes // (4 * batch.nbytes + 1))
        for start in range(0, batch.num_rows, step):
            buffer.append(batch.slice(start, step))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@contextmanager
def lean_memory() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release unused memory on exit.

    Spark reuses Python workers across tasks, so each worker would otherwise retain every library's
    peak allocation.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Arrow batch size, for rows that contain full documents."""
    return setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(_ROWS_PER_SLICE)
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_shared_folder(spark))
    name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.mark(name, zip_buffer.getvalue())
    sc.addPyFile(folder / name)
    _SHIPPED_CONTEXTS.add(sc)


def _iter_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
            columns = batch.slice(start, _ROWS_PER_SLICE).columns
            yield from zip(*(column.to_pylist() for column in columns))
