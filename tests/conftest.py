"""Shared pytest fixtures for the Spark session and data snapshots."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from postyard.operators.skew import BROADCAST_LIMIT_SETTING
from postyard.session import build_session, setting
from postyard.sources.tables import BUCKETS_SETTING
from tests.samples import with_edge_case_rows, write_snapshot

pytest.register_assert_rewrite("tests.guarantees")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a fractional-hour UTC offset, which must not affect results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    settings = {
        BUCKETS_SETTING: "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{jit_options} -Dderby.system.home={tmp_dir}",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("postyard tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_snapshot(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the smallest snapshot with edge-case rows added to every table."""
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), with_edge_case_rows(data_root / "sf0.001")
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_ansi_mode(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    """Run a test with ANSI mode enabled and disabled."""
    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the code paths for large lookup tables."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
