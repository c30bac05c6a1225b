"""Best-fit decreasing packing of tokenised documents into training sequences.

Based on Ding et al., "Fewer truncations improve language modeling" (2024): only documents longer
than the context window are split, into full windows plus a remainder. The resulting pieces are
placed longest first, each in the open window with the least remaining capacity that fits it.

Pieces are hash-partitioned into *pools* that are packed independently. Each pool is a random
sample of the corpus, so it has short pieces to fill the gaps regardless of input order or skew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.batches import (
    lengths_to_offsets,
    concat_with_offsets,
    offsets_to_parent_indices,
    releasing_memory,
    slices,
)
from strata.llm.frames import sanitize_text
from strata.llm.vocabulary import (
    ChunkCache,
    find_chunk_boundaries,
    broadcast_tokenizer,
    split_chunks,
)

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_CHUNKS_PER_STRING = 64

# Smaller than in other modules because these tasks also hold a tokenizer and its cache in memory.
_SLICE_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame,
    window: int,
    end_id: int,
    tokenizer_path: str | None = None,
    pool_windows: int = 1024,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and pack into sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``ids`` as little-endian uint32 values, and its assigned
    ``sequence_id`` and ``offset``. Pieces are contiguous within a sequence; sequence ids are unique
    but not consecutive. Each pool fills roughly ``pool_windows`` sequences.

    Null or empty text yields only ``end_id``. Rows are not deduplicated, and a null ``doc_id``
    stays null. Pieces of equal length are placed in ``doc_id`` order, so the result does not
    depend on input partitioning. Other columns are dropped; empty input gives an empty result.
    """
    if window < 1 or pool_windows < 1:
        raise ValueError("window and pool_windows must be positive")
    spec = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    estimated_tokens = texts.agg(F.sum(F.octet_length("text") / 4 + 1)).first()[0] or 0
    num_pools = int(estimated_tokens // (window * pool_windows)) + 1
    pieces = texts.mapInArrow(
        partial(_split_into_pieces, spec, window, end_id), _PIECES_SCHEMA
    )
    return (
        pieces.withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_pools))
        )
        .repartition("pool")
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(
            partial(_pack_pieces, window),
            f"{_PIECES_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return the padded ``ids`` and piece ``lengths`` (for masking) of each ``sequence_id``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


class OpenWindows:
    """Open windows indexed by remaining capacity, with a segment tree for best-fit lookup.

    Leaf r stores r if any window has exactly that capacity left, otherwise 0. Each internal node
    stores the maximum of its children. The leftmost leaf that is large enough is the best fit.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fit window, or a new one; return the window id and offset."""
        if self._tree[1] >= length:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            capacity = node - self._leaves
            window_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            window_id, capacity = self._opened, self._window
            self._opened += 1
        if capacity > length:
            self._with_room.setdefault(capacity - length, []).append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


@releasing_memory
def _split_into_pieces(
    spec: Broadcast, window: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise and split documents. Ids are uint16 for the shuffle if the vocabulary fits."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec.value)
    token_bytes = _token_byte_lengths(tokenizer)
    id_dtype = "<u2" if max(len(token_bytes) - 1, end_id) < 1 << 16 else "<u4"
    cached_encode = ChunkCache(
        partial(_encode_chunks, tokenizer, token_bytes), pa.large_list(pa.uint32())
    )
    for batch in batches:
        for row_slice in slices(batch["text"], _SLICE_BYTES):
            chunks = split_chunks(batch["text"][row_slice])
            ids_per_chunk = cached_encode(chunks.vocabulary).take(chunks.codes)
            doc_offsets = ids_per_chunk.offsets.to_numpy()[chunks.bounds]
            ids = np.insert(
                ids_per_chunk.values.to_numpy().astype(id_dtype),
                doc_offsets[1:],
                end_id,
            )
            doc_tokens = np.diff(doc_offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_tokens // window))
            doc_indices = offsets_to_parent_indices(piece_offsets)
            starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": _as_binary(ids, lengths),
                }
            )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length by id. The vocabulary encodes a byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> pa.Array:
    """Encode each chunk. For speed, chunks are concatenated where that preserves their boundary."""
    content, offsets = concat_with_offsets(chunks)
    split_mask = ~find_chunk_boundaries(content)[offsets]
    split_mask[::_CHUNKS_PER_STRING] = True
    strings = [
        content[start:stop].decode()
        for start, stop in pairwise(offsets[split_mask].tolist())
    ]
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets), ids
    )


@releasing_memory
def _pack_pieces(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of pieces one pool at a time, keeping only the open windows as state."""
    current_pool, open_windows = None, None
    for batch in batches:
        for row_slice in slices(batch["ids"], _SLICE_BYTES):
            pieces = batch[row_slice]
            lengths = pieces["length"].to_numpy()
            placements = []
            for pool, length in zip(pieces["pool"].to_pylist(), lengths.tolist()):
                if pool != current_pool:
                    current_pool = pool
                    open_windows = OpenWindows(window)
                window_id, offset = open_windows.place(length)
                placements.append((pool << 32 | window_id, offset))
            content, _ = concat_with_offsets(pieces["ids"])
            ids = np.frombuffer(content, f"<u{len(content) // lengths.sum()}").astype(
                "<u4"
            )
            sequence_ids, offsets = zip(*placements)
            yield (
                pieces.drop_columns(["ids", "pool"])
                .append_column("ids", _as_binary(ids, lengths))
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )


def _as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` into consecutive runs of the given lengths, one binary value per run."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
