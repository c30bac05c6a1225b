"""Find all pairs of nearby listings with similar names.

Each listing is *indexed* in one grid cell (``resident_`` columns) and *probes* the cells within its
search radius (``visitor_`` columns). Each pair is found once, with the longer name on the probe
side, or the greater ID if the lengths are equal.

In sparse cells, probe and index rows are compared directly. In dense cells, such as one containing
a geocoder's default position, names must also share a block from
``strata.operators.name_blocks``. Neither strategy misses any pairs.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import AXES, great_circle_metres
from strata.functions.text import trim_and_lower
from strata.operators.grid import home_cell, explode_nearby_cells
from strata.operators.keyed import lookup_join
from strata.operators.name_blocks import BLOCK_SLICE_KEY, assign_blocks
from strata.session import materialize

# Maximum number of index rows that a probe row is compared with in one cell or block slice.
MAX_DIRECT_COMPARISONS = 256

# Names are fingerprinted on character unigrams and bigrams.
_NGRAM_SIZES = (1, 2)


def near_duplicates(
    points: DataFrame,
    max_metres: float = 100.0,
    max_edits: int = 3,
    direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Return near-duplicate pairs as ``id_a``, ``id_b``, ``metres`` and ``name_edits``.

    Listings must have positions and unique IDs. Names are trimmed and lowercased before comparison;
    listings without a name are dropped.
    """
    cell_size = 4 * max(max_metres, 2.0)
    named_points = points.select(
        "id", trim_and_lower("name").alias("name"), "lat", "lon", *AXES
    )
    named_points = named_points.withColumn("length", F.length("name")).filter(
        F.col("length") > 0
    )
    named_points = materialize(named_points, "named-points")
    index_df = named_points.withColumn("cell", home_cell(cell_size))
    probe_df = explode_nearby_cells(named_points, max_metres, cell_size, "cell")
    return _find_pairs_in_cells(
        probe_df, index_df, max_metres, max_edits, direct_comparisons
    )


def find_similar_names(df: DataFrame, max_edits: int = 3) -> DataFrame:
    """Return ``id_a``, ``id_b`` and ``name_edits`` for pairs in the same ``cell`` with a similar ``name``.

    IDs must be unique. ``cell`` can be any blocking key, such as the city.
    """
    names_df = df.select("id", "name", "cell", F.length("name").alias("length"))
    names_df = names_df.filter((F.col("length") > 0) & F.isnotnull("cell"))
    return _find_pairs_in_cells(
        names_df, names_df, None, max_edits, MAX_DIRECT_COMPARISONS
    )


def _find_pairs_in_cells(
    probe_df: DataFrame,
    index_df: DataFrame,
    max_metres: float | None,
    max_edits: int,
    direct_comparisons: int,
) -> DataFrame:
    dense_cells = (
        index_df.groupBy("cell").count().filter(F.col("count") > direct_comparisons)
    )
    if dense_cells.isEmpty():
        return _filter_matches(
            _join_candidates(probe_df, index_df, ["cell"]), max_metres, max_edits
        )

    dense_cells = materialize(dense_cells.select("cell"), "crowded-cells")
    sparse_candidates = _join_candidates(
        lookup_join(probe_df, dense_cells, ["cell"], "left_anti"),
        lookup_join(index_df, dense_cells, ["cell"], "left_anti"),
        ["cell"],
    )
    dense_candidates = _join_candidates_by_block(
        lookup_join(probe_df, dense_cells, ["cell"], "left_semi"),
        lookup_join(index_df, dense_cells, ["cell"], "left_semi"),
        max_edits,
        direct_comparisons,
    )
    # Deduplicate, since the join produces a pair once per shared segment.
    dense_matches = _filter_matches(
        dense_candidates, max_metres, max_edits, _fingerprint_prefilters(max_edits)
    ).distinct()
    return _filter_matches(sparse_candidates, max_metres, max_edits).union(
        dense_matches
    )


def _join_candidates(
    probe_df: DataFrame, index_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join both sides, prefixing non-key columns with ``visitor_`` (probe) or ``resident_`` (index)."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.toDF(
            *(name if name in on else f"{prefix}_{name}" for name in df.columns)
        )

    return prefix_columns(probe_df, "visitor").join(
        prefix_columns(index_df, "resident"), list(on)
    )


def _join_candidates_by_block(
    probe_df: DataFrame, index_df: DataFrame, max_edits: int, slice_rows: int
) -> DataFrame:
    """Return candidate pairs that share a name block, with the fingerprints of both names."""
    fingerprints = {
        f"bits_{ngram_size}": _ngram_fingerprint(ngram_size)
        for ngram_size in _NGRAM_SIZES
    }
    probe_df, index_df = assign_blocks(
        probe_df.withColumns(fingerprints),
        index_df.withColumns(fingerprints),
        max_edits,
        slice_rows,
    )
    # Use a sort-merge join: a broadcast join would not redistribute the comparisons across tasks.
    return _join_candidates(probe_df, index_df.hint("merge"), BLOCK_SLICE_KEY)


def _pair_columns(name: str) -> tuple[Column, Column]:
    return F.col(f"visitor_{name}"), F.col(f"resident_{name}")


def _length_difference() -> Column:
    return F.col("visitor_length") - F.col("resident_length")


def _filter_matches(
    candidates: DataFrame,
    max_metres: float | None,
    max_edits: int,
    prefilters: Sequence[Column] = (),
) -> DataFrame:
    """Filter candidate pairs to near duplicates, applying the cheapest conditions first."""
    has_greater_id = F.col("visitor_id") > F.col("resident_id")
    is_canonical_order = _length_difference().between(1, max_edits) | (
        (_length_difference() == 0) & has_greater_id
    )
    edit_distance = F.levenshtein(*_pair_columns("name"), max_edits)
    distances = []
    if max_metres is not None:
        (lat_a, lat_b), (lon_a, lon_b) = _pair_columns("lat"), _pair_columns("lon")
        distances.append(great_circle_metres(lat_a, lon_a, lat_b, lon_b))
    distance_filters = [metres <= max_metres for metres in distances]
    conditions = [
        *prefilters,
        is_canonical_order,
        *distance_filters,
        edit_distance >= 0,
    ]
    return candidates.filter(reduce(operator.and_, conditions)).select(
        F.least(*_pair_columns("id")).alias("id_a"),
        F.greatest(*_pair_columns("id")).alias("id_b"),
        *[metres.alias("metres") for metres in distances],
        edit_distance.alias("name_edits"),
    )


def _ngram_fingerprint(ngram_size: int) -> Column:
    """Compute a 64-bit fingerprint of ``name`` in which each character n-gram flips one bit.

    Shared n-grams cancel out when fingerprints are XORed, regardless of position. A substitution
    flips at most ``2 * ngram_size`` bits; an insertion or deletion at most ``2 * ngram_size - 1``.
    """

    def flip_bit(acc: Column, start: Column) -> Column:
        bit_index = F.pmod(
            F.hash(F.substr("name", start, F.lit(ngram_size))), F.lit(64)
        )
        return acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )

    zero = F.lit(0).cast("bigint")
    # Keep this non-nullable, or Spark would compute it for every listing just to filter out nulls.
    return F.coalesce(F.aggregate(F.sequence(F.lit(1), "length"), zero, flip_bit), zero)


def _fingerprint_prefilters(max_edits: int) -> list[Column]:
    """Build cheap bitwise filters that every pair of names within ``max_edits`` passes."""
    conditions = []
    for ngram_size in _NGRAM_SIZES:
        probe_bits, index_bits = _pair_columns(f"bits_{ngram_size}")
        hamming_distance = F.bit_count(probe_bits.bitwiseXOR(index_bits))
        conditions.append(
            hamming_distance <= 2 * ngram_size * max_edits - _length_difference()
        )
    return conditions
