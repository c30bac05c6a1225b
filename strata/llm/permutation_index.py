"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files"
(2008). Each vector is represented by a permutation prefix (its nearest pivots in order) and added
to those pivots' posting lists. A query reads the posting lists of its own nearest pivots, ranks
the vectors by Spearman's footrule distance, and reranks the top candidates by exact cosine.

Vectors are hash-partitioned by id into shards of bounded size, each with its own inverted index,
so neither hot pivots nor duplicate vectors skew a task. Queries run against each shard in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import lengths_to_offsets
from strata.session import materialize_with_count, create_local_df

# Approximate number of vector components per shard or query block.
GROUP_VALUES = 1 << 20

_SAMPLE_PER_PIVOT = 2
_PIVOTS_SCHEMA = "number int, pivot array<double>"
_SHARDS_SCHEMA = "shard long, ids binary, vectors binary, bounds binary, members binary, places binary"
_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """A vector index over ``vec_id`` and ``embedding`` rows, stored at ``path``.

    Indexing and search both skip rows whose id is null, or whose embedding is null, is all zeros,
    has a null or non-finite component or differs from the most common dimension. Rows are
    deduplicated by id, keeping the embedding that sorts first. Other columns are ignored.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, pivots: int = 2048, prefix: int = 64
    ) -> PermutationIndex:
        """Index each vector under its ``prefix`` nearest pivots and write to a new directory.

        Pivots are selected by farthest-first traversal of a sample of at most ``2 * pivots`` rows.
        """
        if pivots < 1 or not 1 <= prefix <= 255:
            raise ValueError("pivots must be positive, and prefix between 1 and 255")
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        dimensions = most_common["length"] if most_common else 1
        sharded_vectors, _ = _assign_groups(vectors, dimensions, "shard")

        sample = sharded_vectors.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(
            pivots * _SAMPLE_PER_PIVOT
        )
        pivot_vectors = _select_pivots(
            _l2_normalize(_ids_and_vectors(sample.toArrow(), dimensions)[1]), pivots
        )

        def build_shard(group: pa.Table) -> pa.Table:
            shard = _build_inverted_index(
                *_ids_and_vectors(group, dimensions),
                pivot_vectors,
                min(prefix, len(pivot_vectors)),
            )
            columns = {
                name: [values.tobytes()] for name, values in shard._asdict().items()
            }
            return pa.table({"shard": group["shard"][:1], **columns})

        shards = sharded_vectors.groupBy("shard").applyInArrow(
            build_shard, _SHARDS_SCHEMA
        )
        shards.write.option("maxRecordsPerFile", 8).parquet(f"{path}/shards")
        pivots_df = create_local_df(
            vectors.sparkSession,
            list(enumerate(pivot_vectors.tolist())),
            _PIVOTS_SCHEMA,
        )
        pivots_df.write.parquet(f"{path}/pivots")
        return cls(vectors.sparkSession, path)

    def search(self, queries: DataFrame, k: int, depth: int = 256) -> DataFrame:
        """Find up to ``k`` approximate nearest neighbours per query, excluding the query's own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the double-precision
        cosine similarity. Ties go to the smaller id. Each shard reranks its top ``depth`` vectors
        by footrule distance, doubling that number until the top ``k`` stop improving.
        The result is empty if the index or the set of queries is empty.
        """
        if k < 1 or depth < 1:
            raise ValueError("k and depth must be positive")
        pivots_df = self.spark.read.schema(_PIVOTS_SCHEMA).parquet(
            f"{self.path}/pivots"
        )
        pivots = np.array([row.pivot for row in sorted(pivots_df.collect())], ndmin=2)
        shards = self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.path}/shards")
        max_shard_id = shards.agg(F.max("shard")).first()[0] or 0
        queries, num_blocks = _assign_groups(queries, pivots.shape[1], "block")

        group_keys = ["shard", "block"]
        search_shard = partial(_search_shard, pivots, k, depth)
        candidates = (
            shards.withColumn("block", _explode_range(num_blocks - 1))
            .groupBy(group_keys)
            .cogroup(
                queries.withColumn("shard", _explode_range(max_shard_id)).groupBy(
                    group_keys
                )
            )
            .applyInArrow(
                lambda shard, block: search_shard(shard, block),
                "query_id long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )


class Shard(NamedTuple):
    """Vectors sorted by id, with their inverted index.

    The posting list of pivot p spans ``bounds[p]:bounds[p + 1]``. For each posting, ``members``
    holds the vector's index in the shard and ``places`` the rank of p in that vector's permutation.
    """

    ids: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray
    members: np.ndarray
    places: np.ndarray


def footrule_distances(shard: Shard, order: np.ndarray) -> np.ndarray:
    """Compute the footrule distance between a query's permutation prefix and each vector's.

    A pivot missing from a prefix of length n is given rank n. Disjoint prefixes have distance
    n * (n + 1), and each shared pivot subtracts 2 * (n - r), where r is the larger of its ranks.
    """
    prefix = len(order)
    starts = shard.bounds[order]
    lengths = shard.bounds[order + 1] - shard.bounds[order]
    posting_indices = np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )
    max_ranks = np.maximum(
        shard.places[posting_indices], np.repeat(np.arange(prefix), lengths)
    )
    overlap_scores = np.bincount(
        shard.members[posting_indices], prefix - max_ranks, len(shard.ids)
    )
    return (prefix * (prefix + 1) - 2 * overlap_scores).astype(np.uint16)


def _search_shard(
    pivots: np.ndarray, k: int, depth: int, stored: pa.Table, block: pa.Table
) -> pa.Table:
    results = {name: [] for name in _RESULTS_SCHEMA.names}
    if stored.num_rows and block.num_rows:
        shard = _load_shard(stored, pivots.shape[1])
        ids, vectors = _ids_and_vectors(block, pivots.shape[1])
        pivot_orders = _nearest_pivots(
            vectors, pivots, len(shard.places) // len(shard.ids)
        )
        for query_id, vector, order in zip(ids.tolist(), vectors, pivot_orders):
            ranking = np.argsort(footrule_distances(shard, order), kind="stable")
            top_k, scores = _rerank(
                shard, vector, ranking[shard.ids[ranking] != query_id], k, depth
            )
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += shard.ids[top_k].tolist()
            results["score"] += scores.tolist()
    return pa.table(results, _RESULTS_SCHEMA)


def _rerank(
    shard: Shard, query: np.ndarray, ranking: np.ndarray, k: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rerank candidates by cosine similarity and return the top ``k`` vector indices and scores."""
    top_k, scores = ranking[:0], np.empty(0)
    start, stop = 0, max(depth, k)
    while start < len(ranking):
        candidates = ranking[start:stop]
        vectors = shard.vectors[candidates]
        norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt(
            (query * query).sum()
        )
        scores = np.concatenate([scores, (vectors * query).sum(axis=1) / norms])
        candidates = np.concatenate([top_k, candidates])
        selected = np.lexsort((candidates, -scores))[:k]
        improved = selected.max() >= len(top_k)
        top_k = candidates[selected]
        scores = scores[selected]
        if not improved:
            break
        start, stop = stop, 2 * stop
    return top_k, scores


def _build_inverted_index(
    ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> Shard:
    pivot_orders = _nearest_pivots(vectors, pivots, prefix).ravel()
    vector_indices, pivot_ranks = np.divmod(
        np.argsort(pivot_orders, kind="stable"), prefix
    )
    offsets = lengths_to_offsets(np.bincount(pivot_orders, minlength=len(pivots)))
    return Shard(
        ids,
        vectors,
        offsets,
        vector_indices.astype(np.int32),
        pivot_ranks.astype(np.uint8),
    )


def _load_shard(row: pa.Table, dimensions: int) -> Shard:
    dtypes = (np.int64, (np.float64, (dimensions,)), np.int64, np.int32, np.uint8)
    return Shard(
        *(
            np.frombuffer(row[name][0].as_py(), dtype)
            for name, dtype in zip(Shard._fields, dtypes)
        )
    )


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
    pivot_orders = []
    for batch in np.array_split(vectors, len(vectors) // 512 + 1):
        distances = -_l2_normalize(batch) @ pivots.T
        nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        sort_indices = np.argsort(
            np.take_along_axis(distances, nearest, axis=1), axis=1
        )
        pivot_orders.append(np.take_along_axis(nearest, sort_indices, axis=1))
    return np.concatenate(pivot_orders)


def _select_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal: each is the least similar to earlier pivots."""
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(num_pivots, len(sample))):
        selected.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(max_similarity, sample @ sample[selected[-1]])
    return sample[list(dict.fromkeys(selected))]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _ids_and_vectors(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors as NumPy arrays, sorted by id.

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow in squares.
    """
    table = table.sort_by("vec_id")
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _assign_groups(
    vectors: DataFrame, dimensions: int, group_col: str
) -> tuple[DataFrame, int]:
    """Hash valid, deduplicated rows into bounded-size groups; return the rows and group count."""
    df = _filter_valid_vectors(vectors).filter(F.size("vector") == dimensions)
    df = df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    df, num_rows = materialize_with_count(df, "vectors")
    num_groups = num_rows * max(dimensions, 64) // GROUP_VALUES + 1
    return (
        df.withColumn(group_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_groups))),
        num_groups,
    )


def _explode_range(max_value: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_value).cast("long")))
