"""Byte-level BPE tokenizer loading and caching, so a task tokenizes each distinct word only once.

These tokenizers never merge whitespace with a preceding visible character, or a period or comma
with a letter. Texts can be split at those *boundaries* into *chunks*, mostly single words, that
tokenize independently of their context.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from strata.llm.batches import (
    WHITE_SPACE,
    Words,
    concat_with_offsets,
    dictionary_encode_slices,
    is_in,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MEMO_BYTES = 48 << 20
_CHUNKS_PER_CALL = 8192

# Visible ASCII, and the UTF-8 lead bytes of U+00C0 to U+07FF, a range with no whitespace.
_VISIBLE_ASCII_BYTES = bytes(range(0x21, 0x7F))
_VISIBLE_LEAD_BYTES = bytes(range(0xC3, 0xE0))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file with truncation and padding disabled.

    Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Raises ``ValueError`` if the tokenizer
    is not plain byte-level BPE.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(
        json.dumps({**spec, "truncation": None, "padding": None})
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec["added_tokens"]
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, unsupported))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            find_chunk_boundaries(token["content"].encode()).any()
            for token in added_tokens
        )
    )


def find_chunk_boundaries(content: bytes) -> np.ndarray:
    """Return a mask of chunk boundaries over the byte offsets of UTF-8 text, including the end."""
    is_visible = is_in(content, _VISIBLE_ASCII_BYTES).copy()
    is_visible[1:] |= is_in(content, _VISIBLE_LEAD_BYTES)[:-1]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_in(content, WHITE_SPACE)[1:]
    is_boundary[1:-1] |= (
        is_in(content, ascii_letters.encode())[:-1] & is_in(content, b".,")[1:]
    )
    return is_boundary


def split_chunks(texts: pa.Array) -> Words:
    """Split texts at every chunk boundary, preserving all bytes."""
    content, offsets = concat_with_offsets(texts)
    is_boundary = find_chunk_boundaries(content)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        *dictionary_encode_slices(content, boundaries),
        np.searchsorted(boundaries, offsets),
        boundaries[:-1],
    )


class ChunkCache:
    """Memoize a function of chunks, caching at most ``_MEMO_BYTES`` of chunks and results."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._chunks = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each of the distinct ``chunks``, computing only cache misses."""
        indices = pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        is_miss = indices < 0
        misses = chunks.filter(is_miss)
        indices[is_miss] = len(self._chunks) + np.arange(len(misses))
        batches = (
            misses.slice(i, _CHUNKS_PER_CALL)
            for i in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        results = pa.concat_arrays([self._results, *map(self._compute, batches)])
        if self._chunks.nbytes + misses.nbytes + results.nbytes <= _MEMO_BYTES:
            self._chunks, self._results = (
                pa.concat_arrays([self._chunks, misses]),
                results,
            )
        return results.take(indices)
