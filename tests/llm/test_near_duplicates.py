"""Test near-duplicate clustering against brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import queries
from strata.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from strata.llm.prefix_filter import find_candidate_pairs
from strata.llm.prob_minhash import (
    compute_signatures,
    compute_similarities,
    weighted_shingles,
)
from strata.session import create_local_df
from tests import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_table_rows
from tests.support import bag


def weights(text: str) -> dict:
    words = text.lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x: dict, y: dict) -> float:
    pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(n * max(x_j / x_i, y_j / y_i) for (x_j, y_j), n in pair_counts.items())
        for (x_i, y_i), count in pair_counts.items()
        if x_i and y_i
    )


def find_similar_pairs(rows: list[tuple]) -> set[tuple]:
    """Return ID pairs that meet the similarity threshold. Only pairs sharing a shingle can match."""
    shingles = {doc_id: weights(text) for doc_id, text in sorted(rows)}
    postings = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }
    return {
        (a, b) for a, b in pairs if similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
    }


def assert_duplicate_clusters(result_df, rows):
    roots = brute_force.first_ids(
        {doc_id for doc_id, _ in rows}, find_similar_pairs(rows)
    )
    sizes = Counter(roots.values())
    assert bag(result_df) == Counter(
        (doc_id, root, sizes[root]) for doc_id, root in roots.items()
    )


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [f"new{rng.random()}"], words[i : i + 6] * 2]
        )
    return " ".join(words)


def borderline_rows() -> list[tuple]:
    """Generate text variants around the similarity threshold, with and without their original."""
    rng = random.Random(4)
    texts = [prose(1, 100)] * 5
    for seed in (1, 2, 3):
        texts += [edited(prose(seed, 100), rng.randint(1, 4), rng) for _ in range(50)]
    words = prose(9, 600).split()
    texts += [" ".join(words[i : i + 100]) for i in range(0, 500, 9)]
    texts += [f"{prose(7, 80)} {prose(100 + n, n % 25)}" for n in range(60)]
    return list(enumerate(texts))


def test_document_clusters_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert_duplicate_clusters(queries.duplicate_classes(spark, data_dir), rows)


def test_clusters_match_brute_force_near_threshold(spark):
    rows = borderline_rows()
    assert_duplicate_clusters(cluster_near_duplicates(documents(spark, rows)), rows)


def get_candidate_pairs(spark, rows) -> set[tuple]:
    keyed_rows = [(doc_id.to_bytes(2), doc_id, text) for doc_id, text in rows]
    texts_df = create_local_df(
        spark, keyed_rows, "key binary, component long, text string"
    )
    return {
        tuple(map(int.from_bytes, pair))
        for pair in bag(find_candidate_pairs(texts_df, 0.8 - 1e-9, 5))
    }


def test_prefix_filter_has_no_false_negatives(spark):
    assert find_similar_pairs(borderline_rows()) <= get_candidate_pairs(
        spark, borderline_rows()
    )


def test_texts_sharing_only_a_template_yield_no_candidate_pairs(spark):
    rows = [
        (n, f"{prose(0, 100)} " + " ".join(f"u{n}-{k}" for k in range(15)))
        for n in range(999)
    ]
    assert get_candidate_pairs(spark, rows) == set()


def test_clusters_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (11, prose(0, 40_000).upper() + " and more"), (12, "ONE")]
    clusters = bag(cluster_near_duplicates(documents(spark, rows)))
    assert clusters.total() == len(rows)
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (None, 1, 3),
        (4, 4, 2),
        (12, 4, 2),
        (5, 5, 2),
        (6, 5, 2),
    ]
    expected += [(7, 7, 2), (7, 7, 2), (10, 10, 2), (11, 10, 2)]
    assert Counter(row for row in clusters.elements() if row[2] > 1) == Counter(
        expected
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (4, "ONE")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    ids = [1, 3, 4, 5, 7, 8, 8, None, -(2**63), 2**63 - 1, 9, 10]
    assert bag(deduped_df, "doc_id", "key", "row") == Counter(
        (doc_id, "key", "row") for doc_id in ids
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("words, edits", [(3, 0), (6, 1), (40, 2), (3000, 90)])
def test_signature_match_rate_approximates_exact_similarity(words, edits):
    original = prose(words, words, vocabulary=4)
    variant = edited(original, edits, random.Random(words))
    expected = similarity(weights(original), weights(variant))
    assert compute_similarities(pa.array([original]), pa.array([variant]), 5)[
        0
    ].as_py() == pytest.approx(expected)
    (batch_shingles,) = weighted_shingles(pa.array([original, "", variant]), 5)
    original_signature, _, variant_signature = compute_signatures(batch_shingles, 4096)
    assert np.mean(original_signature == variant_signature) == pytest.approx(
        expected, abs=0.03
    )
    (variant_shingles,) = weighted_shingles(pa.array([variant]), 5)
    assert (compute_signatures(variant_shingles, 4096)[0] == variant_signature).all()
