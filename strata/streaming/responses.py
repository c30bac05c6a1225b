"""A streaming job that updates the silver table as API responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.keyed import last_per_key, lookup_join
from strata.plans.landing import select_valid_pages, route_responses
from strata.session import materialize, temporary_scratch
from strata.sources import catalog, merge
from strata.sources.bronze import parse_records
from strata.sources.lake import Lake
from strata.sources.versioned import KeyedTable
from strata.spec import FEED_COLUMN, require_text_columns
from strata.streaming.job import StreamJob

_FETCH_ORDER_COLUMNS = ["fetched_at", "response_id"]


def current_silver(responses: DataFrame, lake: Lake) -> StreamJob:
    """Maintain the records from each feed's latest valid response in ``silver_current/``.

    Invalid responses go to ``responses/batch=N/route=quarantine`` and do not affect the table.
    Every step replaces the output of earlier attempts at the same batch, so replay is idempotent.
    """
    require_text_columns(lake.spec.schema, lake.spec.columns, "streamed")
    root = lake.path("latest_responses")
    latest_responses = KeyedTable(
        lake.spark,
        f"{root}/table",
        responses.select(FEED_COLUMN, *_FETCH_ORDER_COLUMNS).schema,
        lambda df: last_per_key(df, [FEED_COLUMN], _FETCH_ORDER_COLUMNS),
    )
    schema = StructType(
        [*responses.select(FEED_COLUMN, "response_id").schema, *lake.spec.schema]
    )
    silver = lake.layer("silver_current", schema)
    catalog.create_table_if_missing(silver)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_df = route_responses(
            batch_df, f"{lake.path('responses')}/batch={batch_id}"
        )
        valid_df = routed_df.filter(F.col("route") == "accepted").select(
            FEED_COLUMN, *_FETCH_ORDER_COLUMNS
        )
        latest_responses.upsert(valid_df)
        with temporary_scratch(batch_df.sparkSession):
            latest_df = materialize(
                valid_df.join(latest_responses.read(), "response_id", "left_semi"),
                "winners",
            )
            records = parse_records(
                select_valid_pages(batch_df, latest_df), lake.spec.columns
            )
            merge.upsert(
                silver,
                lookup_join(records, latest_df, [FEED_COLUMN]),
                [FEED_COLUMN],
                latest_df,
            )

    writer = responses.writeStream.foreachBatch(process_batch)
    return StreamJob(lake.spark, writer, f"{root}/checkpoint", silver.read)
