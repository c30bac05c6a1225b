"""Shared fixtures: a session-scoped local SparkSession and the input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from strata import Lake, build_session
from tests.odd_tables import generate_null_rows, generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Code generated by thousands of queries exceeds the JVM's default code cache size.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture
def feed_lake(spark) -> Lake:
    return Lake.scratch(spark, per_feed=True)


@pytest.fixture(scope="session", params=["given", "odd", "hollow", "empty"])
def any_data_dir(request, spark, data_dir, tmp_path_factory) -> str:
    """Parametrize over the provided, edge-case, mostly null and empty input tables."""
    if request.param == "given":
        return data_dir
    rows = {
        "odd": generate_edge_case_rows(seed=1),
        "hollow": generate_null_rows(seed=1),
        "empty": {},
    }[request.param]
    return write_tables(tmp_path_factory.mktemp(request.param), rows)
