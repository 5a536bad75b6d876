"""Helpers for Spark sessions, shared scratch storage and persisting intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# Capturing the Python call site of every column expression makes plans several times slower to
# build. These settings do not affect results.
_DEFAULT_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_CACHE_LOCK = threading.Lock()

_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which is shared by all executors.

    It is configured by ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="postyard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_SCRATCH_FOLDER.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_under(folder: str) -> Iterator[None]:
    """Temporarily use ``folder`` as the root of this thread's scratch paths."""
    token = _SCRATCH_FOLDER.set(folder)
    try:
        yield
    finally:
        _SCRATCH_FOLDER.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table so later reads can use column pruning."""
    return write_with_metrics(rows)[0]


def write_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write rows to a scratch table, computing the given SQL aggregates in the same pass.

    Iterative jobs use this instead of ``materialize``: a written table has accurate size
    statistics, whereas a checkpoint's size estimate is multiplied by every upstream join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    observation = Observation()
    aggregates = [expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    observed_df = rows.observe(observation, *aggregates) if metrics else rows
    observed_df.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), (
        observation.get if metrics else {}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame for reuse across writes. Lost partitions are recomputed."""
    # By default, a cached result keeps all its shuffle partitions and writes one file for each.
    with _CACHE_LOCK, setting(rows.sparkSession, _COALESCE_CACHED, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def alongside(spark: SparkSession, work: Callable[[], object]) -> Iterator[None]:
    """Run independent work, such as a small write, concurrently with the block. Both must succeed."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(work))
        yield
        future.result()


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row for its side effects and discard the output."""
    rows.write.save(format="noop", mode="append")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
