"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Identical texts form a single node. Each band of its signature assigns the node to a bucket.
2. Bucket members are compared with the bucket's most central member, so a bucket of n texts needs
   n - 1 comparisons. Verified pairs are merged into connected components.
3. A bucket is resolved if all its members are in one component. For the remaining buckets, an exact
   prefix filter finds candidate pairs that could still merge components, and these are verified too.

Buckets are never capped, expanded into all pairs or collected in a single task. Two texts that
share a bucket and meet the similarity threshold always end up in the same cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import releasing_memory
from strata.llm.frames import adaptive_join, text_hash_key, sanitize_text
from strata.llm.prefix_filter import find_candidate_pairs
from strata.llm.prob_minhash import (
    band_buckets,
    compute_similarities,
    weighted_shingles,
)
from strata.operators.components import connected_components
from strata.operators.keyed import lookup_join
from strata.session import materialize, materialize_with_count, limit_partitions

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts with similarity s share no bucket with probability (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is 3 in a million at the threshold and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the other settings be positive"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id) and ``class_size`` for each row.

    A cluster contains transitively linked near duplicates, compared on their full text. Identical
    texts always share a cluster, with null treated as empty; texts without words match only
    identical texts. Duplicate rows are each counted and returned. ``class_id`` is null only if all
    ids in the cluster are null, and is unique provided no id has two different texts. Other columns
    are ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs, config).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, preserving all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, the choice is arbitrary.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("key") == F.col("first.key")
    )
    duplicates = (
        _assign_clusters(docs, config)
        .filter("class_size > 1")
        .groupBy("doc_id", "key", is_canonical.alias("stays"))
        .agg(F.count("*").alias("repeats"))
        .filter("NOT stays OR repeats > 1")
    )
    duplicates = materialize(duplicates, "duplicates")
    join_keys = ["doc_id", "key"]
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", text_hash_key().alias("key")
    )
    unique_docs = adaptive_join(
        keyed_docs, duplicates.select(join_keys), join_keys, "left_anti"
    )
    canonical_copies = adaptive_join(
        keyed_docs, duplicates.filter("stays").select(join_keys), join_keys, "left_semi"
    )
    return unique_docs.unionByName(canonical_copies.dropDuplicates(join_keys)).select(
        "row.*"
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, text ``key``, canonical row (``first``) and cluster size."""

    @F.arrow_udf("array<long>")
    @releasing_memory
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for shingles in weighted_shingles(texts, config.shingle_words):
                yield band_buckets(shingles, config.bands, config.band_rows)

    texts = docs.select(
        "doc_id", text_hash_key().alias("key"), sanitize_text().alias("text")
    )
    sketches, row_count = materialize_with_count(
        texts.select("doc_id", "key", compute_buckets("text").alias("buckets")),
        "sketches",
    )
    members = sketches.select("doc_id", "key", F.col("key").alias("component"))
    for component_mapping in _merges(sketches, texts.drop("doc_id"), config):
        members = _merged(members, component_mapping)
    members = materialize(limit_partitions(members, row_count), "members")
    clusters = members.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first"),
        F.count("*").alias("class_size"),
    )
    return limit_partitions(lookup_join(members, clusters, ["component"]), row_count)


def _merges(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield a text-to-component mapping, then, if needed, a mapping that merges components."""
    collisions, row_count = materialize_with_count(
        _find_bucket_collisions(sketches), "seats"
    )
    candidate_keys = limit_partitions(collisions.select("key").distinct(), row_count)
    texts = adaptive_join(texts, candidate_keys, ["key"], "left_semi").dropDuplicates(
        ["key"]
    )
    texts = materialize(texts, "candidate-texts")

    centres = collisions.groupBy("bucket").agg(
        F.max_by("key", F.struct("company", "key")).alias("a")
    )
    star_edges = lookup_join(collisions, centres, ["bucket"]).select(
        "a", F.col("key").alias("b")
    )
    star_edges = limit_partitions(star_edges.filter("a != b"), row_count).distinct()
    components = connected_components(_verify_pairs(star_edges, texts, config))
    yield components

    collisions = _merged(collisions.withColumn("component", F.col("key")), components)
    collisions = materialize(limit_partitions(collisions, row_count), "linked-seats")
    # Skip two-member buckets, whose only pair has already been compared.
    is_unresolved = (F.count("*") > 2) & (F.min("component") != F.max("component"))
    unresolved_buckets = (
        collisions.groupBy("bucket").agg(is_unresolved.alias("open")).filter("open")
    )
    unresolved_keys = lookup_join(
        collisions, unresolved_buckets, ["bucket"], "left_semi"
    ).select("key", "component")
    texts, row_count = materialize_with_count(
        texts.join(limit_partitions(unresolved_keys, row_count).distinct(), "key"),
        "unsettled-texts",
    )
    if row_count:
        pairs = find_candidate_pairs(
            texts, config.threshold - _ROUNDING_TOLERANCE, config.shingle_words
        )
        yield connected_components(
            _verify_pairs(pairs, texts, config, named_by="component")
        )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return a row for each text ``key`` and each ``bucket`` it shares with another text.

    ``company`` is a centrality score: the total size of the text's shared buckets. It is highest
    for the original of many edited copies, which is the text that most of them are similar to.
    """
    memberships = sketches.select("key", F.explode("buckets").alias("bucket"))
    has_collision = F.min(F.xxhash64("key")) < F.max(F.xxhash64("key"))
    bucket_stats = memberships.groupBy("bucket").agg(
        F.count("*").alias("size"), has_collision.alias("mixed")
    )
    collisions = adaptive_join(
        memberships, bucket_stats.filter("mixed").drop("mixed"), ["bucket"]
    ).distinct()
    centrality = F.sum("size").over(Window.partitionBy("key"))
    return collisions.select("key", "bucket", centrality.alias("company"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig, named_by: str = "key"
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose exact similarity meets the threshold."""

    @F.arrow_udf("double")
    @releasing_memory
    def score_pairs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts_a, texts_b in batches:
            yield compute_similarities(texts_a, texts_b, config.shingle_words)

    # Join bucket centres first so comparisons are partitioned by the other side, avoiding skew.
    for side in ("a", "b"):
        side_texts = texts.select(
            F.col("key").alias(side), F.struct(named_by, "text").alias(f"of_{side}")
        )
        pairs = lookup_join(pairs, side_texts, [side])
    is_similar = (
        score_pairs("of_a.text", "of_b.text") >= config.threshold - _ROUNDING_TOLERANCE
    )
    return (
        pairs.filter(is_similar)
        .select(f"of_a.{named_by}", f"of_b.{named_by}")
        .toDF("a", "b")
    )


def _merged(df: DataFrame, component_mapping: DataFrame) -> DataFrame:
    """Replace each ``component`` with its merged component, leaving unmapped values unchanged."""
    joined = lookup_join(
        df, component_mapping.toDF("component", "merged"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
