"""Test the permutation index against brute-force nearest neighbour search."""

from collections import defaultdict

import numpy as np
import pytest

from strata.llm import queries
from strata.llm.permutation_index import PermutationIndex, Shard, footrule_distances
from strata.session import create_local_df
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import bag


def vectors(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_recall(result_df, rows, query_ids, k=5) -> float:
    """Validate every score and rank, then return recall@k."""
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, *neighbour in sorted(result_df.collect()):
        neighbours_by_query[query_id].append(neighbour)
    assert sorted(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        cosines = dict(zip(ids, matrix @ matrix[ids == query_id][0]))
        del cosines[query_id]
        ranks, neighbour_ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [cosines[vec_id] for vec_id in neighbour_ids], abs=1e-12
        )
        hits += len(set(neighbour_ids) & set(sorted(cosines, key=cosines.get)[-k:]))
    return hits / (k * len(neighbours_by_query))


def test_recall_on_largest_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    query_ids = sorted(vec_id for vec_id, _ in rows if vec_id % 50 == 0)
    assert (
        compute_recall(queries.nearest_neighbours(spark, data_dir), rows, query_ids)
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_dense_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("strata.llm.permutation_index.GROUP_VALUES", 64 * 700)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    matrix[:1000] = matrix[0] + 0.1 * matrix[:1000]
    rows = list(enumerate((matrix * rng.uniform(0.1, 9, (3000, 1))).tolist()))
    index = PermutationIndex.build(
        vectors(spark, rows), str(tmp_path), pivots=256, prefix=32
    )
    result_df = index.search(vectors(spark, rows[::3]), k=5, depth=64)
    assert compute_recall(result_df, rows, range(0, 3000, 3)) >= 0.9


def test_search_handles_edge_case_rows_and_ties(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [1e300, 0.0]), (1, [1e-300, 0.0])]
    rows += [(4, [0.0, 1.0]), (4, [0.0, 1.0]), (5, [1.0, 0.0]), (5, [-1.0, 0.0])]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    index = PermutationIndex.build(vectors(spark, rows), str(tmp_path))
    result_df = index.search(vectors(spark, [rows[0], *rows[8:]]), k=9)
    expected = [(1, 1.0), (2, 1.0), (3, 1.0), (4, 0.0), (5, -1.0)]
    assert sorted(bag(result_df).elements()) == [
        (0, n, n, score) for n, score in expected
    ]
    assert index.search(vectors(spark, []), k=9).collect() == []


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_when_index_has_no_other_vectors(spark, tmp_path, rows):
    index = PermutationIndex.build(vectors(spark, rows), str(tmp_path))
    assert index.search(vectors(spark, [(0, [1.0])]), k=5).collect() == []


def test_computes_footrule_distances_from_inverted_index():
    # The three vectors have pivot rankings (0, 1), (1, 0) and (2, 3).
    postings = np.array([0, 1, 0, 1, 2, 2])
    ranks = np.array([0, 1, 1, 0, 0, 1])
    shard = Shard(np.arange(3), None, np.array([0, 2, 4, 5, 6]), postings, ranks)
    assert footrule_distances(shard, np.array([0, 1])).tolist() == [0, 2, 6]
    assert footrule_distances(shard, np.array([2, 1])).tolist() == [4, 4, 2]
