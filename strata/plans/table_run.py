"""Daily pipeline for a table that is published, validated and aggregated as a whole.

Each stage is a separate function so an orchestrator can run and retry it independently;
``run_table`` runs all five. A stage completes at most once per day and records its start time only
on success. After any failure, the next run resumes at the first stage not recorded as complete.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from strata.operators.quality import QualityError, QualityReport, quality_report
from strata.operators.transform import count_groups
from strata.plans.anonymized_copy import write_anonymized
from strata.plans.notices import post_failure
from strata.sources import catalog, merge
from strata.sources.bronze import PayloadError
from strata.sources.lake import Lake
from strata.sources.layers import InvalidPartitionValueError
from strata.sources.run_state import MalformedTimestampError
from strata.spec import STAGES

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageResult:
    """Result of a stage, with status ``ran``, ``skipped``, ``failed`` or ``not_reached``."""

    stage: str
    status: str
    error: Exception | None = None
    quality: QualityReport | None = None


def _run_once_per_day(
    lake: Lake,
    stage: str,
    run_time: datetime,
    run_stage: Callable[[], QualityReport | None],
) -> StageResult:
    """Run a stage unless it already completed that day, and record its run timestamp on success."""
    table_name = lake.spec.name
    if lake.per_feed:
        raise ValueError(f"{table_name} is collected per feed: use run_feeds")
    if not lake.run_state.is_due(table_name, stage, run_time.date()):
        _log.info("%s of %s has already run on %s", stage, table_name, run_time.date())
        return StageResult(stage, "skipped")
    try:
        report = run_stage()
    except Exception as error:
        _log.error("%s of %s failed: %s", stage, table_name, error)
        raise
    lake.run_state.stamp(table_name, stage, run_time)
    return StageResult(stage, "ran", quality=report)


def _read_bronze_snapshot(lake: Lake) -> DataFrame:
    """Read the bronze records, reporting any unparseable pages in ``unreadable_pages/``."""
    if lake.bronze.may_have_unreadable_pages():
        report_path = lake.path("unreadable_pages")
        lake.bronze.unreadable().drop("body").write.mode("overwrite").parquet(
            report_path
        )
        _log.warning(
            "bronze has pages that are no array of objects; they are listed in %s",
            report_path,
        )
    return lake.bronze.records(lake.spec.schema)


def _read_silver(lake: Lake) -> DataFrame:
    """Read silver, first completing any interrupted merge so that no rows are missing."""
    merge.finish_interrupted_merge(lake.silver)
    return lake.silver.read()


def land_bronze(
    lake: Lake, run_time: datetime, fetch: Callable[[], DataFrame], strict: bool = True
) -> StageResult:
    """Overwrite bronze with the pages from ``fetch``, which is only called if the stage is due.

    If ``strict``, an invalid page raises ``PayloadError`` and bronze is left unchanged.
    """
    return _run_once_per_day(
        lake, "bronze", run_time, lambda: lake.bronze.replace(fetch(), strict)
    )


def publish_silver(
    lake: Lake, run_time: datetime, snapshot: DataFrame | None = None
) -> StageResult:
    """Overwrite silver with ``snapshot``, which defaults to the current bronze snapshot."""

    def run_stage() -> None:
        lake.silver.replace(
            _read_bronze_snapshot(lake) if snapshot is None else snapshot
        )
        catalog.register(lake.silver)

    return _run_once_per_day(lake, "silver", run_time, run_stage)


def publish_anonymized(
    lake: Lake, run_time: datetime, secret: bytes | None = None
) -> StageResult:
    """Overwrite the anonymized layer with the bronze snapshot, hashing the sensitive columns."""

    def run_stage() -> None:
        write_anonymized(
            lake.silver_anom, _read_bronze_snapshot(lake), lake.spec.sensitive, secret
        )
        catalog.register(lake.silver_anom)

    return _run_once_per_day(lake, "silver_anom", run_time, run_stage)


def check_silver(
    lake: Lake, run_time: datetime, silver: DataFrame | None = None
) -> StageResult:
    """Validate ``silver`` (default: the lake's silver layer), raising ``QualityError`` on failure."""

    def run_stage() -> QualityReport:
        report = quality_report(
            _read_silver(lake) if silver is None else silver, lake.spec.key
        )
        report.check()
        return report

    return _run_once_per_day(lake, "dataquality", run_time, run_stage)


def publish_gold(
    lake: Lake, run_time: datetime, silver: DataFrame | None = None
) -> StageResult:
    """Overwrite gold with group counts from ``silver`` (default: the lake's silver layer).

    Does not check whether the data quality stage passed.
    """

    def run_stage() -> None:
        silver_df = (
            _read_silver(lake) if silver is None else lake.silver.conform(silver)
        )
        lake.gold.replace(count_groups(silver_df, lake.spec.group_by))
        catalog.register(lake.gold)

    return _run_once_per_day(lake, "gold", run_time, run_stage)


def run_table(
    lake: Lake,
    fetch: Callable[[], DataFrame],
    run_time: datetime,
    stages: Collection[str] = STAGES,
    strict: bool = True,
    secret: bytes | None = None,
) -> list[StageResult]:
    """Run the stages in order on the fetched pages, stopping at the first failure.

    Data errors end the run with a ``failed`` result containing the exception. Other errors are
    re-raised, since a retry may succeed. Both write a notification to the lake's outbox. The two
    silver layers are published before the quality checks, which gate only gold.
    """
    stage_runners = {
        "bronze": lambda: land_bronze(lake, run_time, fetch, strict),
        "silver": lambda: publish_silver(lake, run_time),
        "silver_anom": lambda: publish_anonymized(lake, run_time, secret),
        "dataquality": lambda: check_silver(lake, run_time),
        "gold": lambda: publish_gold(lake, run_time),
    }
    results = {
        s: StageResult(s, "not_reached") for s in sorted(stages, key=STAGES.index)
    }
    for stage in results:
        try:
            results[stage] = stage_runners[stage]()
        except (
            MalformedTimestampError,
            PayloadError,
            QualityError,
            InvalidPartitionValueError,
        ) as error:
            results[stage] = StageResult(stage, "failed", error)
            post_failure(lake, run_time, stage, "bad_data", error)
            break
        except Exception as error:
            post_failure(lake, run_time, stage, "error", error)
            raise
    return list(results.values())
