"""Size-balanced sharding by range partitioning on sampled split points.

A document's shard key is a hash of its text followed by a hash of its id. This shuffles the
corpus and keeps identical texts adjacent, while still allowing a huge duplicate group to be split.

Keys are sampled in proportion to row size, and their quantiles split the key space into ranges
much smaller than a shard. Exact range sizes are then computed, oversized ranges are resampled and
subdivided, and consecutive ranges are assigned to shards by their actual sizes.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

# The low bits of a shard key come from the hash of the id.
_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1

_SAMPLES_PER_RANGE = 8


def assign_shards(
    docs: DataFrame, num_shards: int, row_overhead: int = 16, tolerance: float = 0.01
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    ``size`` is the UTF-8 byte length of ``text`` (0 if null) plus ``row_overhead``. A shard's size
    differs from the mean by at most ``tolerance`` times the mean or the largest row size, whichever
    is greater. Identical texts share a shard unless their total size exceeds that same bound.

    Rows with the same ``doc_id`` (including null) and text are treated as one large row and get
    consecutive slots. Shards may be empty if there are few or no rows. Existing columns with these
    three names are overwritten. The data collected to the driver scales with
    ``num_shards / tolerance``, not with the row count.
    """
    if num_shards < 1 or row_overhead < 1 or not 0 < tolerance <= 1:
        raise ValueError(
            "shards and row_overhead must be positive, and tolerance in (0, 1]"
        )
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + row_overhead
    key = F.xxhash64(text).bitwiseAND(~_ID_MASK) + F.xxhash64("doc_id").bitwiseAND(
        _ID_MASK
    )
    keys = materialize(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    starts, sizes, row_counts = _compute_balanced_ranges(keys, tolerance / num_shards)

    midpoints = np.cumsum(sizes) - sizes / 2
    shard_ids = np.minimum(
        midpoints / max(sizes.sum(), 1) * num_shards, num_shards - 1
    ).astype(np.int64)
    row_offsets = np.cumsum(row_counts) - row_counts
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    assigned = docs.withColumns(
        {
            "size": size,
            "shard": _lookup_range_value(key, starts, shard_ids).cast("int"),
            "slot": _lookup_range_value(key, starts, first_slot),
        }
    )
    range_window = Window.partitionBy("shard", "slot").orderBy(key, "doc_id", "size")
    return assigned.withColumn(
        "slot", F.col("slot") + F.row_number().over(range_window) - 1
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with consecutive sorted slots per file."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _lookup_range_value(key: Column, starts: np.ndarray, values: np.ndarray) -> Column:
    """Look up the value of the range containing ``key`` by binary search over ``starts``."""

    @F.arrow_udf("long")
    def search(keys: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(starts, keys.to_numpy(), "right") - 1], pa.int64()
        )

    return search(key)


def _compute_balanced_ranges(
    keys: DataFrame, max_fraction: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the key space into ranges and return their start keys, byte sizes and row counts.

    Each range holds at most ``max_fraction`` of the total bytes or the largest row size, whichever
    is greater. A range with a single key cannot be split and may exceed this limit.
    """
    ranges = _compute_range_stats(keys, F.lit("all"))
    max_bytes = max(
        ranges["bytes"].sum() * max_fraction, ranges["largest"].max(initial=1)
    )
    for attempt in count():
        starts, ends = ranges["first"], ranges["last"]
        oversized = (ranges["bytes"] > max_bytes) & (starts != ends)
        if not oversized.any():
            return starts, ranges["bytes"], ranges["rows"]
        # Target a third of the limit. Small rows next to a large one are rarely sampled, so
        # oversized ranges are also bisected, which guarantees termination.
        in_oversized = (
            _lookup_range_value(F.col("key"), starts, oversized.astype(np.int64)) == 1
        )
        quantiles = _sample_weighted_quantiles(
            keys, in_oversized, float(max_bytes) / 3, attempt
        )
        midpoints = ((starts >> 1) + (ends >> 1) + 1)[oversized]
        splits = np.concatenate([quantiles, quantiles + 1, midpoints])
        is_single_text = (starts >> _ID_BITS) == (ends >> _ID_BITS)
        within_text = (is_single_text & oversized)[
            np.searchsorted(starts, splits, "right") - 1
        ]
        group_starts = splits[~within_text] & ~_ID_MASK
        bounds = np.unique(
            np.hstack(
                [starts, splits[within_text], group_starts, group_starts + _ID_MASK + 1]
            )
        )
        ranges = _compute_range_stats(
            keys, _lookup_range_value(F.col("key"), bounds, np.arange(len(bounds)))
        )


def _sample_weighted_quantiles(
    keys: DataFrame, predicate: Column, step: float, seed: int
) -> np.ndarray:
    """Return keys roughly ``step`` bytes apart, estimated from a size-weighted sample."""
    bytes_per_sample = step / _SAMPLES_PER_RANGE
    uniform = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    sampled_df = keys.filter(uniform * bytes_per_sample < F.col("size")).filter(
        predicate
    )
    sample = (
        sampled_df.groupBy("key")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("key")
    )
    buckets = np.cumsum(np.maximum(sample["size"].to_numpy(), bytes_per_sample)) // step
    return sample["key"].to_numpy()[np.diff(buckets, prepend=0) > 0]


def _compute_range_stats(keys: DataFrame, range_id: Column) -> dict[str, np.ndarray]:
    """Compute exact statistics for each non-empty range, in key order."""
    ranges = keys.groupBy(range_id.alias("number")).agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        F.count("*").alias("rows"),
    )
    table = ranges.drop("number").toArrow().sort_by("first")
    return {name: table[name].to_numpy() for name in table.column_names}
