"""Outbox for messages that an external system consumes and delivers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.sources import files


def post_once(messages_df: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append messages whose key is not already in the outbox, and return the full outbox.

    Each call writes to its own directory, so uncommitted files left by a killed call are never
    picked up by a later one.
    """
    spark = messages_df.sparkSession
    files.make_folder(spark, path)
    reader = spark.read.schema(messages_df.schema).option("recursiveFileLookup", "true")
    new_messages_df = messages_df.join(reader.parquet(path), list(key), "left_anti")
    new_messages_df.select(*messages_df.columns).write.parquet(
        f"{path}/posted-{uuid.uuid4().hex}"
    )
    return reader.parquet(path)
