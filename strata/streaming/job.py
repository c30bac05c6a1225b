"""Shared helpers for starting streaming queries and upserting their output into tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.plans.anonymized_copy import redact_hmac_keys
from strata.session import session_settings
from strata.sources.versioned import KeyedTable

# Late rows must never be dropped, so there is no watermark to evict state. RocksDB keeps state on
# disk instead of the heap, and changelog checkpointing saves only the keys that a batch changed.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start; ``read`` returns the output written so far.

    A job recreated with the same paths resumes from its checkpoint.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    read: Callable[[], DataFrame]

    def start(
        self, state_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the query with an optional trigger such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after
        the first start.
        """
        settings = dict(_STATE_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        with session_settings(self.spark, settings), redact_hmac_keys(self.spark):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the result."""
        query = self.start(state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def upsert_stream(
    changes: DataFrame,
    root: str,
    resolve: Callable[[DataFrame], DataFrame],
    read_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that upserts each batch of ``changes`` into a ``KeyedTable`` under ``root``.

    ``read_transform`` is applied to the stored rows at read time.
    """
    spark = changes.sparkSession
    table = KeyedTable(spark, f"{root}/table", changes.schema.toNullable(), resolve)
    writer = changes.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
    return StreamJob(
        spark, writer, f"{root}/checkpoint", lambda: read_transform(table.read())
    )
