"""Segment-based blocking to find similar names in dense cells without comparing all pairs.

If a name is split into k + 1 segments, k edits leave at least one intact (Li, Deng, Wang and Feng,
"Pass-Join", 2011). Each *index* row is therefore assigned to one block per segment, and each
*probe* row looks up the blocks whose text it contains at about the same offset. No pair is missed,
regardless of the segment boundaries.

This expands each probe row into dozens of rows, so when a cell has few names of a given length,
they are kept unsegmented in a single block.

Both sides have an ``id``, a ``cell``, a non-empty ``name`` and its ``length``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keyed import lookup_join
from strata.session import materialize, materialize_with_count

_LENGTH_KEY = ["cell", "cut_length"]
_BLOCK_KEY = [*_LENGTH_KEY, "segment", "text"]

# Join key for the two DataFrames returned by ``assign_blocks``.
BLOCK_SLICE_KEY = [*_BLOCK_KEY, "slice"]

# Number of preceding characters to condition on when computing the entropy at a position.
_CONTEXT_CHARS = 2


def assign_blocks(
    probe_df: DataFrame, index_df: DataFrame, max_edits: int, slice_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Expand the probe and index rows to one row per block slice that they belong to.

    A probe row shares a slice with every index row in its cell whose name is no longer than its own
    and within ``max_edits`` of it. Blocks are salted into slices of at most about ``slice_rows``
    index rows, so that even a large block is spread across many tasks.
    """
    candidate_lengths = F.sequence(F.col("length") - max_edits, "length")
    probe_df = probe_df.withColumn("cut_length", F.explode(candidate_lengths))
    index_df = index_df.withColumn("cut_length", F.col("length"))
    large_groups = (
        index_df.groupBy(*_LENGTH_KEY).count().filter(F.col("count") > slice_rows)
    )
    large_groups, large_group_count = materialize_with_count(
        large_groups.select(*_LENGTH_KEY), "frequent-lengths"
    )
    sides = (probe_df, index_df)
    default_block = {"segment": F.lit(0), "text": F.lit(""), "slice": F.lit(0)}
    if not large_group_count:
        return tuple(side.withColumns(default_block) for side in sides)

    unsegmented = [
        lookup_join(side, large_groups, _LENGTH_KEY, "left_anti").withColumns(
            default_block
        )
        for side in sides
    ]
    to_segment = [
        lookup_join(side, large_groups, _LENGTH_KEY, "left_semi") for side in sides
    ]
    segmented = _block_by_segments(*to_segment, max_edits, slice_rows)
    return tuple(
        df.union(segmented_df.select(*df.columns))
        for df, segmented_df in zip(unsegmented, segmented)
    )


def _block_by_segments(
    probe_df: DataFrame, index_df: DataFrame, max_edits: int, slice_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Assign both sides to salted blocks, using the name segments for their ``cut_length``."""
    segments = range(max_edits + 1)
    offsets_df = materialize(
        _compute_segment_offsets(index_df, len(segments)), "name-cuts"
    )
    # Some intact segment i has at most i edits before it and at most max_edits - i after it.
    probe_placements = [
        [length_diff, segment, shift]
        for length_diff in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    index_df = _explode_to_blocks(
        index_df, offsets_df, [[0, segment, 0] for segment in segments]
    )
    probe_df = _explode_to_blocks(probe_df, offsets_df, probe_placements)

    blocks = index_df.groupBy(*_BLOCK_KEY).agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    blocks = materialize(blocks, "name-blocks")
    salt = F.pmod(F.xxhash64("id"), F.col("slices"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    return (
        lookup_join(probe_df, blocks, _BLOCK_KEY).withColumn("slice", all_salts),
        lookup_join(index_df, blocks, _BLOCK_KEY).withColumn("slice", salt),
    )


def _positional_entropy(index_df: DataFrame) -> DataFrame:
    """Score each character position (``place``) by conditional entropy, per cell and name length."""

    def n_log_n(count: Column) -> Column:
        return count * F.log(count)

    context = F.substr(
        F.concat(F.lit(" " * _CONTEXT_CHARS), "name"), "place", F.lit(_CONTEXT_CHARS)
    )
    character = F.substr("name", "place", F.lit(1))
    return (
        index_df.withColumn("place", F.explode(F.sequence(F.lit(1), "cut_length")))
        .groupBy(*_LENGTH_KEY, "place", context.alias("context"), character)
        .count()
        .groupBy(*_LENGTH_KEY, "place", "context")
        .agg(
            (n_log_n(F.sum("count")) - F.sum(n_log_n(F.col("count")))).alias("entropy")
        )
        .groupBy(*_LENGTH_KEY, "place")
        .agg((F.sum("entropy") + 1).alias("information"))
    )


def _compute_segment_offsets(index_df: DataFrame, num_segments: int) -> DataFrame:
    """Compute the offsets that split names into equal-entropy segments, per cell and name length.

    Equal-length segments would put all names that end in "brewing company" into one block.
    """
    window = Window.partitionBy(*_LENGTH_KEY)
    cumulative_entropy = (
        F.sum("information").over(window.orderBy("place")) - F.col("information") / 2
    )
    offsets = [
        F.count_if(F.col("share") < boundary / num_segments)
        for boundary in range(num_segments + 1)
    ]
    return (
        _positional_entropy(index_df)
        .withColumn("share", cumulative_entropy / F.sum("information").over(window))
        .groupBy(*_LENGTH_KEY)
        .agg(F.array(*offsets).cast("array<int>").alias("cuts"))
    )


def _explode_to_blocks(
    df: DataFrame, offsets_df: DataFrame, placements: list[list[int]]
) -> DataFrame:
    """Explode each row to one row per applicable placement, adding the block key columns.

    A placement ``[length_diff, segment, shift]`` selects the substring that starts ``shift``
    characters after that segment's offset in a name that is ``length_diff`` characters shorter.
    """
    length_diff, segment, shift = (F.col("placement")[index] for index in range(3))
    start = F.get("cuts", segment)
    end = F.get("cuts", segment + 1)
    text = F.substr("name", F.greatest(start + shift, F.lit(0)) + 1, end - start)
    return (
        lookup_join(df, offsets_df, _LENGTH_KEY)
        .withColumn("placement", F.explode(F.lit(placements)))
        .filter(F.col("cut_length") + length_diff == F.col("length"))
        .withColumns({"segment": segment, "text": text})
    )
