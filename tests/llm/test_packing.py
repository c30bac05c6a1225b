"""Test that sequence packing preserves token IDs, adds little padding and ignores partitioning."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import queries
from strata.llm.packing import OpenWindows, assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    tokenizer_edge_case_rows,
    documents,
    reference_token_ids,
    prose,
    read_table_rows,
)
from tests.support import bag


def expected_pieces(rows: list[tuple], window: int, end_id: int) -> list[tuple]:
    chunks = []
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids([text for _, text in rows])
    ):
        token_ids = np.array([*token_ids, end_id], "<u4")
        for start in range(0, len(token_ids), window):
            chunk = token_ids[start : start + window]
            chunks.append((doc_id, start, len(chunk), len(token_ids), chunk.tobytes()))
    return chunks


def check_contiguous_sequence_lengths(packed_df) -> list[int]:
    sequence_lengths = defaultdict(int)
    placements = bag(packed_df, "sequence_id", "offset", "length").elements()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_packs_all_documents_with_little_padding(spark, data_dir):
    packed_df = queries.packed_sequences(spark, data_dir)
    expected = expected_pieces(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 2048, 1
    )
    actual = bag(packed_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32")
    assert actual == Counter((*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in expected)
    lengths = check_contiguous_sequence_lengths(packed_df)
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_through_padded_sequences(spark, end_id):
    rows = [*EDGE_CASE_ROWS, *tokenizer_edge_case_rows()]
    packed_df = pack_documents(documents(spark, rows), 50, end_id, pool_windows=300)
    expected = expected_pieces(rows, 50, end_id)
    assert bag(packed_df, "doc_id", "start", "length", "doc_tokens", "ids") == Counter(
        expected
    )
    unpacked = Counter()
    for _, token_bytes, lengths in assemble_sequences(
        packed_df, 50, pad_id=7
    ).collect():
        *chunks, padding = np.split(
            np.frombuffer(token_bytes, "<u4"), np.cumsum(lengths)
        )
        assert len(token_bytes) == 4 * 50 and set(padding) <= {7}
        unpacked.update(chunk.tobytes() for chunk in chunks)
    assert unpacked == Counter(chunk[-1] for chunk in expected)


def test_duplicates_are_balanced_across_pools_regardless_of_partitioning(spark):
    rows = [(n, prose(n if n % 3 else 0, 5 + n % 3 * (n % 17))) for n in range(900)]
    baseline_df, partitioned_df = (
        pack_documents(documents(spark, rows, n), 128, 1, pool_windows=30)
        for n in (1, 7)
    )
    assert bag(baseline_df) == bag(partitioned_df)
    assert max(check_contiguous_sequence_lengths(partitioned_df)) <= 128
    pool_sizes = Counter(
        sequence_id >> 32
        for (sequence_id,) in bag(partitioned_df, "sequence_id").elements()
    )
    assert len(pool_sizes) > 3 and max(pool_sizes.values()) < 1.3 * min(
        pool_sizes.values()
    )


@pytest.mark.parametrize("window", [1, 7, 64])
def test_best_fit_placement_matches_linear_search(window):
    rng = random.Random(window)
    windows = OpenWindows(window)
    used_tokens = defaultdict(int)
    for length in sorted((rng.randint(1, window) for _ in range(400)), reverse=True):
        best_fit = max(
            (used for used in used_tokens.values() if used + length <= window),
            default=0,
        )
        window_id, offset = windows.place(length)
        assert offset == best_fit == used_tokens[window_id]
        used_tokens[window_id] += length


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), 8, 1).collect() == []
