"""Vectorized text operations on the Arrow batches that Spark passes to a task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use about 20x the memory of the input text.
SLICE_BYTES = 8 << 20

WHITE_SPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """Flattened, dictionary-encoded words; text i spans ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray


def slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Yield row slices of similar byte size, each at most ``max_bytes`` plus one text.

    ``row_bytes`` is the per-row overhead added to the size of each text.
    """
    if not len(texts):
        return
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    total_bytes = int(sizes.sum())
    slice_ids = (np.cumsum(sizes) - sizes) * -(-total_bytes // max_bytes) // total_bytes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a task to release unused memory to the OS when it finishes.

    Spark reuses idle workers in later stages, and the Arrow and glibc allocators would otherwise
    retain each worker's peak memory in the meantime.
    """

    @wraps(task)
    def wrapper(*args: object) -> Iterator:
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        if trim_heap := getattr(ctypes.pythonapi, "malloc_trim", None):
            trim_heap(0)

    return wrapper


def concat_with_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, including the end offset."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    content = (
        data[offsets[0] : offsets[-1]].to_pybytes() if offsets[-1] > offsets[0] else b""
    )
    return content, offsets - offsets[0]


def is_in(content: bytes, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``content`` that appear in ``values``."""
    return np.frombuffer(
        content.translate(bytes(byte in values for byte in range(256))), bool
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def dictionary_encode_slices(
    content: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the strings between offsets, returning the dictionary and indices."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words on the ASCII ``separators``, lowercasing A-Z only."""
    content, offsets = concat_with_offsets(texts)
    in_word = ~is_in(content, separators)
    boundary = np.ones(len(content) + 1, bool)
    boundary[1:-1] = in_word[1:] != in_word[:-1]
    boundary[offsets] = True
    starts = np.flatnonzero(boundary[:-1] & in_word)
    ends = np.flatnonzero(boundary[1:] & in_word)
    word_bytes = content.translate(None, separators).lower()
    vocabulary, codes = dictionary_encode_slices(
        word_bytes, lengths_to_offsets(ends + 1 - starts)
    )
    return Words(vocabulary, codes, np.searchsorted(starts, offsets), starts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
