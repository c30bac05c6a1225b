"""Landing fetched responses in bronze, feed by feed.

*Responses* have ``response_id``, ``table_name``, ``fetched_at``, ``status_code`` and ``body``.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.payloads import VALID_VERDICTS, validate_response
from strata.functions.stamps import (
    format_stamp,
    is_due,
    stamp_column,
    datetime_to_stamp,
)
from strata.operators.keyed import filter_by_keys
from strata.session import unsorted_partition_writes, write_and_read
from strata.sources.lake import Lake
from strata.spec import FEED_COLUMN

_log = logging.getLogger(__name__)


def validate_responses(
    responses: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Add each response's ``verdict``, its number of ``records`` and whether it is ``good``."""
    check = validate_response(F.col("status_code"), F.col("body"), schema)
    # As a generator, the check is not copied into later filters, which would parse bodies again.
    checked = responses.select("*", F.inline(F.array(check)))
    return checked.withColumn("good", F.col("verdict").isin(*VALID_VERDICTS))


def route_responses(responses: DataFrame, path: str) -> DataFrame:
    """Store every response's verdict under ``path`` in one pass, and read the verdicts back.

    Bad responses lie in the folder ``route=quarantine`` with their bodies. Good ones lie in
    ``route=accepted`` without.
    """
    good = F.col("good")
    route = F.when(good, "accepted").otherwise("quarantine")
    kept_body = F.when(~good, F.col("body"))
    routed = (
        validate_responses(responses)
        .withColumns({"body": kept_body, "route": route})
        .drop("good")
    )
    with unsorted_partition_writes(responses.sparkSession):
        writer = routed.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy="route")
    return responses.sparkSession.read.schema(routed.schema).parquet(path)


def select_valid_pages(responses: DataFrame, chosen: DataFrame) -> DataFrame:
    """The responses with a ``response_id`` in ``chosen``, which were found good, as pages."""
    picked = filter_by_keys(responses, chosen, "response_id")
    return picked.select(FEED_COLUMN, "body", F.lit("ok").alias("verdict"))


def _resolve_feed_outcomes(
    lake: Lake, responses: DataFrame, expected: DataFrame, run_day: date
) -> DataFrame:
    """Each feed's outcome. Bodies stay in the tasks that read them; only verdicts are shuffled."""
    fetch = F.struct("fetched_at", "response_id")
    checked = validate_responses(responses, lake.spec.schema)
    answers = checked.groupBy(FEED_COLUMN).agg(
        F.min(F.when(F.col("good"), fetch)).alias("first_good"),
        F.max_by("verdict", fetch).alias("last_verdict"),
    )
    due = is_due(F.col(stamp_column("bronze")), run_day)
    reason = F.when(due.isNull(), "malformed_stamp").when(
        due & F.isnull("first_good"), F.coalesce("last_verdict", F.lit("no_response"))
    )
    landed = F.when(due, F.col("first_good"))
    outcome = (
        F.when(reason.isNotNull(), "failed").when(due, "replaced").otherwise("skipped")
    )
    return (
        answers.join(expected.select(FEED_COLUMN).distinct(), FEED_COLUMN, "full")
        .join(lake.run_state.read(), FEED_COLUMN, "left")
        .select(
            FEED_COLUMN,
            outcome.alias("outcome"),
            reason.alias("reason"),
            landed["response_id"].alias("response_id"),
            landed["fetched_at"].alias("fetched_at"),
        )
    )


def land_responses(
    lake: Lake,
    responses: DataFrame,
    expected: DataFrame,
    run_day: date,
    started: datetime | None = None,
) -> DataFrame:
    """Make each due feed's earliest good response its bronze, then stamp it.

    Every other feed keeps its snapshot and its stamp. The stamp is ``started``, or else the time
    of the fetch.

    Returns:
        For each feed that answered or is ``expected`` to: its ``outcome`` (replaced, skipped or
        failed), the ``reason`` of a failure, and the ``response_id`` and ``fetched_at`` of what
        landed. The same rows are kept in the lake's ``landing_report/``.
    """
    report = lake.path("landing_report")
    decisions = write_and_read(
        _resolve_feed_outcomes(lake, responses, expected, run_day), report
    )
    totals = dict(decisions.groupBy("outcome").count().collect())
    if "replaced" in totals:
        landed = decisions.filter(F.col("outcome") == "replaced")
        lake.bronze.replace_feeds(select_valid_pages(responses, landed), landed)
        stamp = (
            format_stamp(F.col("fetched_at"))
            if started is None
            else F.lit(datetime_to_stamp(started))
        )
        lake.run_state.stamp_feeds(
            "bronze", landed.select(FEED_COLUMN, stamp.alias("run_ts"))
        )
    if "failed" in totals:
        _log.warning("bronze failed for %d feeds; see %s", totals["failed"], report)
    return decisions
