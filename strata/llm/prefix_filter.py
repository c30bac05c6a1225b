"""Prefix filtering of near-duplicate candidate pairs across components, with no false negatives.

Shingles are ordered globally, rarest first. The overlap of two texts is bounded by their suffixes
from the first shared shingle, so that shingle must fall in a short prefix of each text (Xiao et
al., "Efficient similarity joins for near duplicate detection", 2008). Texts that share a licence
or a template but differ elsewhere produce no pairs, regardless of how many there are.

If the shared shingles account for fractions a and b of two texts' weights, the probability Jaccard
similarity is at most 1 / (1/a + 1/b - 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import offsets_to_parent_indices, releasing_memory
from strata.llm.prob_minhash import weighted_shingles
from strata.operators.keyed import lookup_join
from strata.session import materialize


def find_candidate_pairs(
    texts: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return candidate key pairs (``a``, ``b``) from rows of ``key``, ``component`` and ``text``.

    The result includes every cross-component pair whose similarity is at least ``threshold``.
    """
    prefixes = materialize(
        _extract_prefixes(texts, threshold, shingle_size), "prefixes"
    )
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("holders"),
        F.max("rest.shingles").alias("shingles"),
        F.max("rest.excess").alias("excess"),
        F.min("rest.total").alias("total"),
    )
    best_case_suffix = F.struct(
        F.max("shingles").alias("shingles"),
        F.max("excess").alias("excess"),
        F.min("total").alias("total"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max_by("component", F.struct("holders", "component")).alias("largest"),
        best_case_suffix.alias("ideal"),
    )
    # Every pair has a text outside the shingle's largest component, so probe only with those.
    probes = (
        lookup_join(prefixes, shingle_stats, ["shingle"])
        .filter(F.col("component") != F.col("largest"))
        .filter(_can_reach_threshold(F.col("rest"), F.col("ideal"), threshold))
        .select("shingle", F.struct("key", "component", "rest").alias("probe"))
    )
    return (
        probes.join(prefixes, "shingle")
        .filter(F.col("probe.component") != F.col("component"))
        .filter(_can_reach_threshold(F.col("probe.rest"), F.col("rest"), threshold))
        .select(
            F.least("probe.key", "key").alias("a"),
            F.greatest("probe.key", "key").alias("b"),
        )
        .distinct()
    )


def _can_reach_threshold(x: Column, y: Column, threshold: float) -> Column:
    """Check whether two texts could reach ``threshold``, assuming maximal suffix overlap."""
    max_overlap = F.least(x["shingles"], y["shingles"])
    inverse_x, inverse_y = (
        suffix["total"] / (max_overlap + suffix["excess"]) for suffix in (x, y)
    )
    return inverse_x + inverse_y - 1 <= 1 / threshold


def _extract_prefixes(
    texts: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return each text's prefix: the shingles that could be the first shared with a near duplicate.

    ``rest`` describes the suffix starting at each shingle: its number of ``shingles``, its
    ``excess`` (weight minus shingle count), and the text's ``total`` weight. Shingles found in only
    one component sort first in the global order and are omitted.
    """

    @releasing_memory
    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for hashes, weights, offsets in weighted_shingles(
                batch["text"], shingle_size
            ):
                text_indices = offsets_to_parent_indices(offsets)
                yield (
                    batch.select(["key", "component"])
                    .take(row_offset + text_indices)
                    .append_column("shingle", pa.array(hashes.view(np.int64)))
                    .append_column("weight", pa.array(weights))
                    .append_column(
                        "total",
                        pa.array(
                            np.bincount(text_indices, weights)[text_indices], "double"
                        ),
                    )
                )
                row_offset += len(offsets) - 1

    postings = texts.select(
        "key", F.xxhash64("component").alias("component"), "text"
    ).mapInArrow(
        explode_shingles,
        "key binary, component long, shingle long, weight double, total double",
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .filter("mixed")
    )
    suffix_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("texts"), "shingle")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_postings = lookup_join(postings, shared_shingles, ["shingle"]).withColumns(
        {
            "shingles": F.count("*").over(suffix_window),
            "left": F.sum("weight").over(suffix_window),
        }
    )
    suffix_stats = F.struct(
        "shingles", (F.col("left") - F.col("shingles")).alias("excess"), "total"
    )
    prefixes = ranked_postings.filter(F.col("left") >= threshold * F.col("total"))
    return prefixes.select("shingle", "key", "component", suffix_stats.alias("rest"))
