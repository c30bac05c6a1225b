"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures.

The similarity follows Moulton and Jiang, "Maximally consistent sampling and the Jaccard index
of probability distributions" (2018); without repeated shingles it equals the Jaccard index. The
signatures follow Ertl, "ProbMinHash" (2020): the probability that two texts have the same value
in a register equals their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.batches import (
    hash_strings,
    offsets_to_parent_indices,
    splitmix64_mix,
    slices,
    split_words,
)

# A 64-bit key packs the text's index in its slice with the shingle hash, so one sort groups both.
_HASH_BITS = 52
_SLICE_TEXTS = 512
_SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NO_ARRIVAL = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(32)
_MAX_BURST_SIZE = 64


class Shingles(NamedTuple):
    """Distinct shingles per text. Those of text i start at ``bounds[i]``, sorted by hash."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def weighted_shingles(texts: pa.Array, shingle_size: int) -> Iterator[Shingles]:
    """Yield weighted shingles of ``shingle_size`` lowercased words for each slice of ``texts``.

    A shingle that occurs n times has weight 1 + ln n, so repeated content counts for more without
    dominating. A text shorter than ``shingle_size`` words has one shingle; a blank text has none.
    """
    for row_slice in slices(texts, _SLICE_BYTES, _SLICE_BYTES // _SLICE_TEXTS):
        words = split_words(texts[row_slice])
        text_indices = offsets_to_parent_indices(words.bounds)
        positions = np.arange(len(words.codes))
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded_positions = positions + text_indices * (shingle_size - 1)
        padded_hashes = np.zeros(
            len(positions) + len(words.bounds) * (shingle_size - 1), np.uint64
        )
        padded_hashes[padded_positions] = hash_strings(pc.utf8_lower(words.vocabulary))[
            words.codes
        ]
        rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
        for step in range(shingle_size):
            rolling_hashes *= _ODD_MULTIPLIER
            rolling_hashes += padded_hashes[step : step + len(rolling_hashes)]
        is_start = (
            positions
            <= np.maximum(words.bounds[1:] - shingle_size, words.bounds[:-1])[
                text_indices
            ]
        )
        hashes = splitmix64_mix(
            rolling_hashes[padded_positions[is_start]]
        ) >> np.uint64(64 - _HASH_BITS)
        keys, counts = np.unique(
            text_indices[is_start].astype(np.uint64) << np.uint64(_HASH_BITS) | hashes,
            return_counts=True,
        )
        boundary_keys = np.arange(len(words.bounds), dtype=np.uint64) << np.uint64(
            _HASH_BITS
        )
        hashes = keys & np.uint64((1 << _HASH_BITS) - 1)
        yield Shingles(hashes, 1 + np.log(counts), np.searchsorted(keys, boundary_keys))


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return the low 32 hash bits of the earliest-arriving shingle for each text and register.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival goes to a random
    register. A process stops once its time exceeds the maximum across its text's registers, since
    it can no longer update any of them. In a long text, most processes stop after one arrival.
    """
    num_texts = len(shingles.bounds) - 1
    seeds = shingles.hashes
    rates = shingles.weights
    text_indices = offsets_to_parent_indices(shingles.bounds)
    # The high 32 bits hold the arrival time; positive floats sort like their integer bit patterns.
    registers = np.full(num_texts * num_registers, _NO_ARRIVAL)
    shift = np.uint64(32)
    low_mask = np.uint64(0xFFFFFFFF)
    elapsed, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        burst_size = min(num_draws // 2 + 1, _MAX_BURST_SIZE)
        seed_offsets = (
            np.arange(num_draws + 1, num_draws + burst_size + 1, dtype=np.uint64)
            * _ODD_MULTIPLIER
        )
        random_bits = splitmix64_mix(seed_offsets[:, None] + seeds)
        arrivals = -np.log(((random_bits >> shift).view(np.int64) + 0.5) / 2**32)
        for arrival in arrivals:
            arrival += elapsed
            elapsed = arrival
        times = (arrivals / rates).astype(np.float32).view(np.uint32).astype(
            np.uint64
        ) << shift
        register_indices = text_indices * num_registers + (
            (random_bits & low_mask) * np.uint64(num_registers) >> shift
        ).view(np.int64)
        np.minimum.at(
            registers, register_indices.ravel(), (times | seeds & low_mask).ravel()
        )
        active = np.flatnonzero(
            times[-1]
            <= registers.reshape(num_texts, num_registers).max(axis=1)[text_indices]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_indices = text_indices[active]
        elapsed = elapsed[active]
        num_draws += burst_size
    return (registers & low_mask).reshape(num_texts, num_registers)


def band_buckets(shingles: Shingles, num_bands: int, rows_per_band: int) -> pa.Array:
    """Return each text's LSH bucket per signature band, or null for a text without shingles."""
    signatures = compute_signatures(shingles, num_bands * rows_per_band).reshape(
        -1, num_bands, rows_per_band
    )
    buckets = splitmix64_mix(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        buckets = splitmix64_mix(buckets + signatures[:, :, row])
    offsets = np.arange(len(shingles.bounds), dtype=np.int32) * num_bands
    is_empty = pa.array(np.diff(shingles.bounds) == 0)
    return pa.ListArray.from_arrays(
        offsets, buckets.ravel().view(np.int64), mask=is_empty
    )


def compute_similarities(
    left_texts: pa.Array, right_texts: pa.Array, shingle_size: int
) -> pa.Array:
    """Compute the exact probability Jaccard similarity of each pair of texts."""

    def iter_text_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for hashes, weights, offsets in weighted_shingles(texts, shingle_size):
            for start, stop in pairwise(offsets.tolist()):
                yield hashes[start:stop], weights[start:stop]

    pairs = zip(iter_text_shingles(left_texts), iter_text_shingles(right_texts))
    return pa.array(
        [_probability_jaccard(*left, *right) for left, right in pairs], pa.float64()
    )


def _probability_jaccard(
    x_hashes: np.ndarray,
    x_weights: np.ndarray,
    y_hashes: np.ndarray,
    y_weights: np.ndarray,
) -> float:
    """Compute the sum over shared shingles i of 1 / (sum over all j of max(x_j / x_i, y_j / y_i)).

    When sorted by x / y, the maximum switches from y to x at i, so cumulative sums give every term.
    """
    _, x_indices, y_indices = np.intersect1d(
        x_hashes, y_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(x_weights[x_indices] / y_weights[y_indices])
    x = x_weights[x_indices[order]]
    y = y_weights[y_indices[order]]
    x_suffix_sums = x_weights.sum() - np.cumsum(x)
    y_prefix_sums = y_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))
