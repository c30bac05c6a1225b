"""Key-based DataFrame operations that are robust to data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets in the histogram used to detect hot keys.
_HISTOGRAM_BUCKETS = 1 << 16

# Keys with at most this many rows are too small to overload a task.
HOT_ROWS = 100_000

# Memory limit for broadcast keys, and the per-key overhead on top of its string length, in bytes.
BROADCAST_KEY_BYTES = 96 << 20
_KEY_OVERHEAD = 64


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table using null-safe equality.

    The lookup table is usually an aggregate over the join key. A plain join would reuse its
    partitioning, but Spark only splits skewed partitions when both sides come directly from a
    shuffle. The null-safe condition forces a separate shuffle of the lookup table. Spark still
    broadcasts it automatically if it turns out to be small.
    """
    renamed_df = lookup_df.withColumnsRenamed({name: f"_fact_{name}" for name in on})
    join_conditions = [F.col(name).eqNullSafe(F.col(f"_fact_{name}")) for name in on]
    return rows.join(renamed_df, join_conditions, how).drop(
        *[f"_fact_{name}" for name in on]
    )


def broadcast_if_small(lookup_df: DataFrame, column: str) -> DataFrame:
    """Broadcast a narrow lookup table if its keys in ``column`` fit in ``BROADCAST_KEY_BYTES``."""
    key_bytes = F.octet_length(F.col(column).cast("string")) + _KEY_OVERHEAD
    (total_bytes,) = lookup_df.agg(F.sum(key_bytes)).first()
    return (
        F.broadcast(lookup_df)
        if (total_bytes or 0) <= BROADCAST_KEY_BYTES
        else lookup_df
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value appears in ``keys``, using a left semi join.

    The size of the keys is computed first. If they fit in ``BROADCAST_KEY_BYTES``, they are
    broadcast to avoid shuffling ``rows``; otherwise both sides are shuffled.
    """
    return lookup_join(
        rows, broadcast_if_small(keys.select(column), column), [column], "left_semi"
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key, according to ``order``.

    Uses an aggregation instead of a window so that each task shuffles only one row per key.
    """
    value_columns = [name for name in rows.columns if name not in key]
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_last")
    return (
        rows.groupBy(*key).agg(last_row).select(*key, "_last.*").select(*rows.columns)
    )


def reduce_hot_keys(
    rows: DataFrame, key: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn`` to rows with hot keys and pass the remaining rows through.

    Aggregating all rows before a window would shuffle them twice. Instead, a scan of the keys finds
    hash buckets with more than twice their expected share, and only those are reduced. They also
    contain other keys, so ``reduce_fn`` must only drop rows that cannot affect downstream results.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_HISTOGRAM_BUCKETS))
    large_buckets = dict(
        rows.groupBy(bucket).count().where(F.col("count") > HOT_ROWS).collect()
    )
    expected_size = sum(large_buckets.values()) / _HISTOGRAM_BUCKETS
    hot_buckets = [
        bucket_id
        for bucket_id, size in large_buckets.items()
        if size > 2 * expected_size
    ]
    if not hot_buckets:
        return rows
    return rows.where(~bucket.isin(hot_buckets)).unionByName(
        reduce_fn(rows.where(bucket.isin(hot_buckets)))
    )


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows, assuming that rows with the same non-null ``id_column`` are identical.

    In streaming queries, Spark shuffles every duplicate to the task that holds the state for its
    ID. To limit skew, rows are first deduplicated within each Arrow batch, before the shuffle. Only
    the ID column is sent to Python.
    """
    if rows.isStreaming:
        is_first_in_batch = F.pandas_udf(lambda ids: ~ids.duplicated(), "boolean")
        rows = rows.where(is_first_in_batch.asNondeterministic()(id_column))
    return rows.dropDuplicates([id_column])
