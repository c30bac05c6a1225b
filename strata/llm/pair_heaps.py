"""Vectorised byte-pair encoding (BPE) merges over batches of short words.

Each word has a linked list of symbols and a tournament heap of adjacent pairs, stored in flat
arrays shared by the batch. Each iteration merges the lowest-rank pair of every unfinished word.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from strata.llm.batches import concat_with_offsets, offsets_to_parent_indices

_WIDTHS = (8, 16, 32, 64)
MAX_WORD_BYTES = _WIDTHS[-1] - 1

# A byte-level vocabulary maps these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class PairHeaps:
    """BPE token counter for words of at most ``MAX_WORD_BYTES`` bytes."""

    def __init__(
        self, ranks: Mapping[tuple[str, str], int], vocab: Mapping[str, int]
    ) -> None:
        merges = sorted(ranks, key=ranks.get)
        self._blank = max(vocab.values()) + 1
        self._no_rank = len(merges)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        pair_keys = [vocab[left] << 32 | vocab[right] for left, right in merges]
        pair_keys = np.array([*pair_keys, np.iinfo(np.int64).max])
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]
        is_remapped = ~np.isin(np.arange(256), _PRINTABLE)
        code_points = np.where(
            is_remapped, 0xFF + np.cumsum(is_remapped), np.arange(256)
        )
        self._of_byte = np.array(
            [vocab.get(chr(code), self._blank) for code in code_points]
        )

    def count(self, words: pa.Array) -> np.ndarray:
        """Return each word's token count: its byte length minus the number of merges applied."""
        counts = np.diff(concat_with_offsets(words)[1])
        width_buckets = np.searchsorted(_WIDTHS, counts, "right")
        for bucket in np.unique(width_buckets):
            word_indices = np.flatnonzero(width_buckets == bucket)
            counts[word_indices] -= self._merges(
                words.take(word_indices), _WIDTHS[bucket]
            )
        return counts

    def _merges(self, words: pa.Array, width: int) -> np.ndarray:
        """Count merges per word. Each is padded to ``width`` slots; the last is a separator."""
        content, offsets = concat_with_offsets(words)
        word_indices = offsets_to_parent_indices(offsets)
        slots = np.arange(len(words) * width)
        symbols = np.full(len(slots), self._blank)
        byte_slots = (
            word_indices * width + np.arange(len(word_indices)) - offsets[word_indices]
        )
        symbols[byte_slots] = self._of_byte[np.frombuffer(content, np.uint8)]
        prev_slot = np.roll(slots, 1)
        next_slot = np.roll(slots, -1)

        # Entries pack the rank (high bits) and slot (low bits), so ties go to the leftmost pair.
        sentinel = self._no_rank << 32
        heap = [np.full(len(slots), sentinel)]
        heap[0][byte_slots] = (
            self._rank(symbols[byte_slots], symbols[byte_slots + 1]) << 32 | byte_slots
        )
        while len(heap[-1]) > len(words):
            heap.append(np.minimum(heap[-1][::2], heap[-1][1::2]))

        merge_counts = np.zeros(len(words), np.int64)
        active = np.arange(len(words))
        while len(active := active[heap[-1][active] < sentinel]):
            min_entries = heap[-1][active]
            left = min_entries & 0xFFFFFFFF
            right = next_slot[left]
            successor = next_slot[right]
            symbols[left] = self._merged[min_entries >> 32]
            next_slot[left], prev_slot[successor] = successor, left
            merge_counts[active] += 1
            changed = np.concatenate([prev_slot[left], left])
            heap[0][changed] = (
                self._rank(symbols[changed], symbols[next_slot[changed]]) << 32
                | changed
            )
            heap[0][right] = sentinel
            nodes = np.concatenate([changed, right])
            for child_level, parent_level in pairwise(heap):
                winners = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = winners
        return merge_counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self._no_rank
        )
