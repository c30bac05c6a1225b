"""Daily pipeline for a table ingested from many feeds, each succeeding or failing independently.

Each stage processes all its feeds together, in one set of Spark jobs. A stage selects its feeds
solely from the persisted run state, and overwrites a feed's rows instead of appending to them.
Runs are therefore idempotent and can be restarted after an interruption at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.stamps import datetime_to_stamp
from strata.operators.keyed import lookup_join
from strata.operators.quality import check_quality_by_group
from strata.operators.stamps import next_stage
from strata.operators.transform import anonymize, count_groups
from strata.plans.anonymized_copy import redact_hmac_keys
from strata.plans.landing import land_responses
from strata.plans.notices import (
    FAILURE_SCHEMA,
    summarize_error,
    post_failure,
    post_failures,
)
from strata.session import materialize, create_local_df, write_and_read
from strata.sources import catalog, merge
from strata.sources.lake import Lake
from strata.sources.layers import Layer, InvalidPartitionValueError
from strata.spec import FEED_COLUMN, STAGES

_log = logging.getLogger(__name__)


def run_feeds(
    lake: Lake,
    responses: DataFrame | None,
    run_time: datetime,
    secret: bytes | None = None,
    stages: Collection[str] = STAGES,
) -> DataFrame:
    """Run the stages in order for every due feed; only bronze needs the ``responses``.

    A feed that fails a stage keeps its existing data in that stage and later ones, and never
    affects another feed. Stages not in ``stages`` are skipped and do not block later ones. An
    error that is not specific to a feed is re-raised after all failed feeds have been reported.

    Returns:
        The failed feeds: ``table_name``, ``stage`` and ``reason``. A notification for each is
        also written to the lake's outbox.
    """
    lake.claim_for_feeds()
    return _FeedRun(
        lake, responses, run_time, secret, sorted(set(stages), key=STAGES.index)
    ).run()


class _FeedRun:
    """A single pipeline run. Stage methods after bronze take feeds and return those that succeeded."""

    def __init__(
        self,
        lake: Lake,
        responses: DataFrame | None,
        run_time: datetime,
        secret: bytes | None,
        stages: list[str],
    ) -> None:
        self.lake = lake
        self.responses = responses
        self.run_time = run_time
        self.secret = secret
        self.stages = stages
        self.next_stage = next_stage(run_time.date(), stages)
        self.failures = [create_local_df(lake.spark, [], FAILURE_SCHEMA)]

    def run(self) -> DataFrame:
        for stage in self.stages:
            try:
                if stage == "bronze":
                    self.bronze()
                else:
                    self.advance(stage, getattr(self, stage))
            except Exception as error:
                self.report()
                self.report_interruption(stage, error)
                raise
        return self.report().drop("message")

    def advance(self, stage: str, run_stage: Callable[[DataFrame], DataFrame]) -> None:
        """Run a stage for the feeds that are due, and record a timestamp for those that succeed."""
        if layer := self.lake.published.get(stage):
            merge.finish_interrupted_merge(layer)
            catalog.create_table_if_missing(layer)
        feeds = self.waiting_for(stage)
        if feeds.isEmpty():
            _log.info("no feed is due for %s", stage)
            return
        timestamps = run_stage(feeds).withColumn(
            "run_ts", F.lit(datetime_to_stamp(self.run_time))
        )
        self.lake.run_state.stamp_feeds(stage, timestamps)

    def bronze(self) -> None:
        known_feeds = (
            self.lake.run_state.read()
            .select(FEED_COLUMN)
            .union(self.lake.bronze.feeds())
        )
        run_day = self.run_time.date()
        outcomes = land_responses(
            self.lake, self.responses, known_feeds, run_day, self.run_time
        )
        self.fail(
            outcomes.filter(F.col("outcome") == "failed"), "bronze", F.col("reason")
        )

    def silver(self, feeds: DataFrame) -> DataFrame:
        return self.publish_snapshots("silver", self.lake.silver, feeds, lambda df: df)

    def silver_anom(self, feeds: DataFrame) -> DataFrame:
        hash_sensitive = partial(
            anonymize, columns=self.lake.spec.sensitive, secret=self.secret
        )
        with redact_hmac_keys(self.lake.spark):
            return self.publish_snapshots(
                "silver_anom", self.lake.silver_anom, feeds, hash_sensitive
            )

    def dataquality(self, feeds: DataFrame) -> DataFrame:
        metrics = check_quality_by_group(
            self.silver_rows(feeds), self.lake.spec.key, [FEED_COLUMN]
        )
        verdicts = (
            feeds.join(metrics, FEED_COLUMN, "left")
            .fillna(0)
            .fillna({"verdict": "empty"})
        )
        verdicts = write_and_read(verdicts, self.lake.path("quality_report"))
        verdict = F.col("verdict")
        self.fail(verdicts.filter(verdict != "pass"), "dataquality", verdict)
        return verdicts.filter(verdict == "pass").select(FEED_COLUMN)

    def gold(self, feeds: DataFrame) -> DataFrame:
        counts = count_groups(
            self.silver_rows(feeds), [FEED_COLUMN, *self.lake.spec.group_by]
        )
        if "dataquality" not in self.stages:
            # Quality checks were skipped, so fail feeds with no silver rows to avoid wiping their gold data.
            counts = materialize(counts, "gold-counts")
            feeds = self.without(
                feeds, feeds.join(counts, FEED_COLUMN, "left_anti"), "gold", "empty"
            )
        merge.upsert(self.lake.gold, counts, [FEED_COLUMN], feeds)
        return feeds

    def publish_snapshots(
        self,
        stage: str,
        layer: Layer,
        feeds: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite each feed's rows in a layer from bronze, failing feeds that can't be read or stored."""
        bronze = self.lake.bronze
        readable = bronze.feeds()
        if bronze.may_have_unreadable_pages():
            readable = readable.join(bronze.unreadable(), FEED_COLUMN, "left_anti")
        feeds = self.without(
            feeds, feeds.join(readable, FEED_COLUMN, "left_anti"), stage, "no_payload"
        )
        if bronze.generations.current() is None:
            return feeds
        df = transform(bronze.records(self.lake.spec.schema, feeds))
        try:
            merge.upsert(layer, df, [FEED_COLUMN], feeds)
        except InvalidPartitionValueError:
            # Invalid partition values are rare, so only look for their feeds after the write fails.
            invalid_feeds = df.filter(layer.unstorable()).select(FEED_COLUMN).distinct()
            feeds = self.without(feeds, invalid_feeds, stage, "unstorable")
            merge.upsert(
                layer,
                transform(bronze.records(self.lake.spec.schema, feeds)),
                [FEED_COLUMN],
                feeds,
            )
        return feeds

    def silver_rows(self, feeds: DataFrame) -> DataFrame:
        silver = self.lake.silver
        merge.finish_interrupted_merge(silver)
        df = (
            silver.read()
            if silver.exists()
            else create_local_df(silver.spark, [], silver.schema)
        )
        return lookup_join(df, feeds, [FEED_COLUMN], "left_semi")

    def progress(self) -> DataFrame:
        """Return each feed's next ``stage`` and whether it is ``due``, from the persisted run state."""
        items = self.lake.run_state.read()
        if "bronze" not in self.stages:
            items = items.join(self.lake.bronze.feeds(), FEED_COLUMN, "full")
        return items.select(FEED_COLUMN, F.inline(F.array(self.next_stage)))

    def waiting_for(self, stage: str) -> DataFrame:
        return (
            self.progress()
            .filter((F.col("stage") == stage) & F.col("due"))
            .select(FEED_COLUMN)
        )

    def without(
        self, feeds: DataFrame, rejected_feeds: DataFrame, stage: str, reason: str
    ) -> DataFrame:
        """Record the rejected feeds as failed and return the remaining feeds."""
        if rejected_feeds.isEmpty():
            return feeds
        rejected_feeds = materialize(rejected_feeds, "refused-feeds")
        self.fail(rejected_feeds, stage, reason)
        return feeds.join(rejected_feeds, FEED_COLUMN, "left_anti")

    def fail(self, feeds: DataFrame, stage: Column | str, reason: Column | str) -> None:
        message = F.format_string(
            "%s stopped at %s: %s", FEED_COLUMN, F.lit(stage), F.lit(reason)
        )
        self.failures.append(
            feeds.select(FEED_COLUMN, F.lit(stage), F.lit(reason), message)
        )

    def report(self) -> DataFrame:
        """Post a notification for each failed feed and return those feeds."""
        malformed_feeds = self.progress().filter(
            (F.col("stage") != "bronze") & F.isnull("due")
        )
        self.fail(malformed_feeds, F.col("stage"), "malformed_stamp")
        failures = reduce(DataFrame.union, self.failures)
        post_failures(self.lake, self.run_time, failures)
        return failures

    def report_interruption(self, stage: str, error: Exception) -> None:
        """Post a notification for each interrupted feed, or one for the table if bronze failed."""
        if stage == "bronze":
            post_failure(self.lake, self.run_time, stage, "error", error)
            return
        failures = reduce(DataFrame.union, self.failures)
        interrupted = self.waiting_for(stage).join(failures, FEED_COLUMN, "left_anti")
        notifications = interrupted.select(
            FEED_COLUMN, *map(F.lit, (stage, "error", summarize_error(error)))
        )
        post_failures(self.lake, self.run_time, notifications.toDF(*failures.columns))
