"""Medallion (bronze, silver, gold) tables on plain Spark, with data quality checks."""

from strata.operators.quality import QualityError, QualityReport
from strata.plans.feed_run import run_feeds
from strata.plans.table_run import StageResult, run_table
from strata.session import build_session
from strata.sources.bronze import PayloadError
from strata.sources.lake import Lake
from strata.spec import LISTINGS, STAGES, TableSpec

__all__ = [
    "LISTINGS",
    "STAGES",
    "Lake",
    "PayloadError",
    "QualityError",
    "QualityReport",
    "StageResult",
    "TableSpec",
    "build_session",
    "run_feeds",
    "run_table",
]
