"""Partition-level merges that leave the files of unaffected partitions untouched.

A merge rewrites rows that have no other copy, so it stages the new contents of the affected
partitions in a hidden directory under the layer before overwriting them. A failure during staging
leaves the layer unchanged. After a later failure, reads are rejected until the next change to the
layer, which publishes the staged rows first. Each layer supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import write_and_read
from strata.sources import catalog, files
from strata.sources.layers import (
    PUBLISHED,
    STAGED,
    STAGING_PREFIX,
    Layer,
    refusing_unstorable_rows,
)


def _replace_partitions(layer: Layer, stage_changes: Callable[[str], set[str]]) -> None:
    """Stage and publish a change.

    ``stage_changes`` receives the staging directory, writes the replacement data to ``rows`` and
    returns the names of the partitions to replace. It may also write files to append to other
    partitions under ``added``, using the layer's partition layout.
    """
    spark = layer.spark
    staging = files.OwnedFolder(
        spark, f"{layer.path}/{STAGING_PREFIX}{uuid.uuid4().hex}"
    )
    try:
        with refusing_unstorable_rows():
            partitions_to_replace = stage_changes(staging.path)
        files.write_text(
            spark,
            f"{staging.path}/replaced.json",
            json.dumps(sorted(partitions_to_replace)),
        )
    except Exception:
        staging.discard()
        raise
    files.touch(spark, f"{staging.path}/{STAGED}")
    _publish_staged(layer, staging.path)
    staging.discard()


def _publish_staged(layer: Layer, staging_dir: str) -> None:
    """Apply a staged change. This operation is idempotent."""
    spark = layer.spark
    partitions_to_replace = set(
        json.loads(files.read_text(spark, f"{staging_dir}/replaced.json"))
    )
    if partitions_to_replace:
        staged_df = spark.read.schema(layer.schema).parquet(f"{staging_dir}/rows")
        staged_df = staged_df.filter(layer.in_partitions(partitions_to_replace))
        layer.replace_partitions(staged_df)
        _truncate_partitions(
            layer, partitions_to_replace - layer.partitions_of(staged_df)
        )
    files.move_data_files(
        spark, f"{staging_dir}/added", layer.path, len(layer.partition_by)
    )
    files.touch(spark, f"{staging_dir}/{PUBLISHED}")


def _truncate_partitions(layer: Layer, partition_names: Collection[str]) -> None:
    """Truncate the named partitions, which a dynamic partition overwrite cannot do."""
    if not partition_names:
        return
    catalog.register(layer)
    for name in sorted(partition_names):
        catalog.overwrite_partition(layer, layer.partition_values(name), None)


def finish_interrupted_merge(layer: Layer) -> None:
    """Publish any merge that was fully staged but interrupted before completion."""
    for staging_dir in layer.unfinished_merges():
        _publish_staged(layer, staging_dir)


def upsert(
    layer: Layer,
    updates_df: DataFrame,
    key: Sequence[str],
    replaced: DataFrame | None = None,
) -> None:
    """Upsert ``updates_df``, replacing all existing rows with the same key in any partition.

    Pass ``replaced`` when the keys to replace are a superset of those in ``updates_df``, such as
    when a feed's new snapshot is empty. Only partitions with matched rows are rewritten;
    insert-only partitions get an additional file. The upsert is idempotent for non-null keys.
    """
    key = list(key)

    def stage_changes(staging_dir: str) -> set[str]:
        existing_df = layer.read()
        staged_df = write_and_read(layer.storable(updates_df), f"{staging_dir}/rows")
        keys_df = (staged_df if replaced is None else replaced).select(*key)
        matched_partitions = layer.partitions_of(
            existing_df.join(keys_df, key, "left_semi")
        )
        retained_df = existing_df.filter(layer.in_partitions(matched_partitions)).join(
            keys_df, key, "left_anti"
        )
        retained_df.write.mode("append").parquet(f"{staging_dir}/rows")
        layer.write_beside(
            staged_df.filter(~layer.in_partitions(matched_partitions)),
            f"{staging_dir}/added",
        )
        return matched_partitions

    finish_interrupted_merge(layer)
    if layer.has_partitions():
        _replace_partitions(layer, stage_changes)
    else:
        layer.replace(updates_df)
    catalog.register(layer)


def rewrite(layer: Layer, transform: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite the entire layer by applying ``transform``, for example to repair data."""

    def stage_changes(staging_dir: str) -> set[str]:
        existing_df = layer.read()
        transformed_df = write_and_read(
            layer.storable(transform(existing_df)), f"{staging_dir}/rows"
        )
        return layer.partitions_of(existing_df.unionByName(transformed_df))

    if not layer.exists():
        raise FileNotFoundError(f"nothing has been published in {layer.path}")
    finish_interrupted_merge(layer)
    _replace_partitions(layer, stage_changes)
    catalog.register(layer)


def reload_partition(
    layer: Layer, snapshot_df: DataFrame, partition_spec: Mapping[str, object]
) -> None:
    """Reload the partitions matching ``partition_spec``, such as one country, from a snapshot.

    The spec must name a prefix of the partition columns. Snapshot rows outside it are ignored, and
    subpartitions that are absent from the snapshot are dropped.
    """
    df = layer.conform(snapshot_df)
    for name, value in partition_spec.items():
        df = df.filter(F.col(name).eqNullSafe(value))
    finish_interrupted_merge(layer)
    catalog.register(layer)
    catalog.overwrite_partition(layer, partition_spec, df)
    catalog.register(layer)


def synchronize(layer: Layer, df: DataFrame) -> None:
    """Make the layer match ``df`` exactly, rewriting only the partitions that differ.

    ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    finish_interrupted_merge(layer)
    if layer.has_partitions():
        df = layer.conform(df)
        new_row_counts = _find_changed_partitions(layer, df)
        if any(new_row_counts.values()):
            layer.replace_partitions(df.filter(layer.in_partitions(new_row_counts)))
        _truncate_partitions(
            layer, [name for name, count in new_row_counts.items() if not count]
        )
    else:
        layer.replace(df)
    catalog.register(layer)


def _find_changed_partitions(layer: Layer, df: DataFrame) -> dict[str, int]:
    """Map each partition whose existing rows differ from ``df`` to its row count in ``df``."""
    combined_df = layer.read().withColumn("_wanted", F.lit(False))
    combined_df = combined_df.unionByName(df.withColumn("_wanted", F.lit(True)))
    row_counts_df = combined_df.groupBy(*layer.schema.fieldNames()).agg(
        F.count_if("_wanted").alias("_wanted"),
        F.count_if(~F.col("_wanted")).alias("_stored"),
    )
    partitions_df = row_counts_df.groupBy(*layer.partition_by).agg(
        F.sum("_wanted").alias("_rows"),
        F.bool_or(F.col("_wanted") != F.col("_stored")).alias("_differs"),
    )
    return dict(
        partitions_df.filter("_differs")
        .select(layer.partition_name(), "_rows")
        .collect()
    )
