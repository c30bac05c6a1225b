"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import create_local_df
from strata.spec import LISTING_COLUMNS, LISTINGS


def listings(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a listings DataFrame from dicts, filling omitted columns with null."""
    values = [tuple(row.get(name) for name in LISTING_COLUMNS) for row in rows]
    return create_local_df(spark, values, LISTINGS.schema)


def bag(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, rounding doubles to 12 significant digits."""
    if isinstance(data, DataFrame):
        data = data.select(*(columns or data.columns)).toArrow()
    values = zip(*(column.to_pylist() for column in data.columns))
    return Counter(map(_normalize_value, values))


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the reference SQL."""
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    extra = bag(actual) - bag(expected)
    missing = bag(expected) - bag(actual)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"


@contextmanager
def running(
    spark: SparkSession, jobs: Mapping[str, Callable[..., DataFrame]], data_dir: str
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run jobs concurrently in separate Spark sessions and yield their futures by job name.

    On small tables, planning and waiting dominate, so this is much faster than running serially.
    """

    def run_job(job: Callable[..., DataFrame]) -> pa.Table:
        return job(spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(max(spark.sparkContext.defaultParallelism * 3 // 4, 1))
    try:
        yield {name: pool.submit(run_job, job) for name, job in jobs.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_names(
    request: pytest.FixtureRequest, test_func: Callable
) -> list[str]:
    """Return the ``name`` values of a parametrized test's selected cases."""
    items = (item for item in request.session.items if item.obj is test_func)
    return sorted({item.callspec.params["name"] for item in items})


def local(path: str) -> Path:
    """Convert a ``file:`` URL to a local path."""
    return Path(urlparse(path).path)


def get_parquet_mtimes(path: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``path`` to its modification time."""
    root = local(path)
    return {
        str(f.relative_to(root)): f.stat().st_mtime_ns
        for f in root.rglob("part-*.parquet")
    }


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails the Spark task when any row is evaluated."""
    return df.repartition(2).filter(F.assert_true(F.rand() < 0).isNull())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan if ``df`` was collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
