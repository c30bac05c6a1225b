"""Score documents with an unpruned n-gram backoff automaton trained on the corpus itself.

The model grows with the corpus, so it is never loaded onto a single machine:

1. Documents are tokenized and stored in *blocks* of a few megabytes each.
2. Each block sends its distinct n-grams and their local training counts to *shards* partitioned by
   fingerprint. Counts are pre-aggregated, so a block sends each n-gram only once.
3. Each shard sums the counts and returns the totals to the requesting blocks.
4. Each block compiles and traverses the part of the automaton reachable from its texts.

N-grams are identified by 63-bit hashes and shuffled as compressed arrays rather than rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.automaton import (
    END,
    NGrams,
    Smoothing,
    compile_automaton,
    find_ngrams,
    fingerprints,
    score_tokens,
)
from strata.llm.batches import lengths_to_offsets, hash_strings, slices, split_words
from strata.llm.frames import sanitize_text
from strata.session import materialize

# Approximate maximum number of n-grams per shard.
SHARD_NGRAMS = 4_000_000

_BLOCKS_SCHEMA = "doc_ids array<long>, training array<boolean>, word_hashes binary, tokens binary, size long"
_REQUESTS_SCHEMA = "shard long, block long, fingerprints binary, counts binary"
_REPLIES_SCHEMA = "shard long, block long, counts binary, train_tokens long, kinds long"
_SCORES_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Score each ``text`` with an n-gram model of ``order`` trained on the ``is_training`` rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Returns
    ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and the log10 probabilities ``base_score`` (unigram) and ``score`` (full model). To score a
    crawl against a trusted corpus, pass their union.

    Null or empty text yields only the end token, and a text is never split across blocks. Duplicate
    rows are each counted and scored. Null ``doc_id`` values are preserved, and a null
    ``is_training`` is treated as false. Without training rows, all scores are 0. Other columns are
    ignored, and empty input produces empty output.
    """
    if order < 1 or min(smoothing) <= 0 or smoothing.trust > 1:
        raise ValueError(
            "order and the smoothing values must be positive, and trust at most 1"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
        sanitize_text().alias("text"),
    )
    blocks = texts.mapInArrow(_encode_blocks, _BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = materialize(blocks, "token-blocks")
    shards = (blocks.agg(F.sum("size")).first()[0] or 0) * order // SHARD_NGRAMS + 1

    requests = blocks.mapInArrow(
        partial(_build_count_requests, order, shards), _REQUESTS_SCHEMA
    )
    replies = materialize(
        requests.groupBy("shard").applyInArrow(_build_count_replies, _REPLIES_SCHEMA),
        "ngram-counts",
    )
    train_tokens, vocab_size = replies.agg(
        F.sum("train_tokens"), F.sum("kinds")
    ).first()

    def score_block(block_table: pa.Table, block_replies: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        tokens, starts, ngrams, hashes = _decode_block(block, order)
        totals = [
            _unpack(packed.as_py(), np.int64)
            for packed in block_replies.sort_by("shard")["counts"]
        ]
        ngrams.counts[1 + np.argsort(hashes)] = np.concatenate(totals)
        automaton = compile_automaton(ngrams, train_tokens, vocab_size, smoothing)
        return pa.table(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "training": block["training"],
                "n_tokens": np.diff(starts, append=len(tokens)),
                "n_known": np.add.reduceat(
                    ngrams.counts[tokens + 1] > 0, starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), train_tokens),
                "base_score": np.add.reduceat(automaton.arc_weights[tokens], starts),
                "score": np.add.reduceat(score_tokens(automaton, tokens), starts),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with token ids ranked from 1 by frequency to improve compression."""
    for batch in batches:
        for rows in slices(batch["text"]):
            words = split_words(batch["text"][rows])
            by_frequency = np.argsort(-np.bincount(words.codes), kind="stable")
            token_ids = np.argsort(by_frequency).astype(np.int32) + 1
            tokens = np.insert(token_ids[words.codes], words.bounds[1:], END)
            end_hash = hash_strings(pa.array([""]))
            hashes = np.concatenate(
                [end_hash, hash_strings(words.vocabulary)[by_frequency]]
            )
            list_offsets = [0, rows.stop - rows.start]
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, batch["doc_id"][rows]
                    ),
                    "training": pa.ListArray.from_arrays(
                        list_offsets, batch["training"][rows]
                    ),
                    "word_hashes": [hashes.tobytes()],
                    "tokens": [_pack(tokens)],
                    "size": [len(tokens)],
                }
            )


def _decode_block(
    block: dict, order: int
) -> tuple[np.ndarray, np.ndarray, NGrams, np.ndarray]:
    """Return a block's tokens, document start offsets, n-grams and n-gram fingerprints."""
    tokens = _unpack(block["tokens"], np.int32)
    word_hashes = np.frombuffer(block["word_hashes"], np.uint64)
    lengths = np.diff(np.flatnonzero(tokens == END), prepend=-1)
    ngrams = find_ngrams(
        tokens, np.repeat(block["training"], lengths), len(word_hashes), order
    )
    return (
        tokens,
        lengths_to_offsets(lengths)[:-1],
        ngrams,
        fingerprints(ngrams, word_hashes),
    )


def _build_count_requests(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one request per block and shard. Range partitioning keeps fingerprint deltas small."""
    for batch in batches:
        for row in range(batch.num_rows):
            (block,) = batch.slice(row, 1).to_pylist()
            _, _, ngrams, hashes = _decode_block(block, order)
            sort_order = np.argsort(hashes)
            hashes, counts = hashes[sort_order], ngrams.counts[1 + sort_order].astype(
                np.int32
            )
            shard_ids = (
                (hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            ).view(np.int64)
            starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
            spans = [
                slice(*bounds) for bounds in pairwise([*starts.tolist(), len(hashes)])
            ]
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts],
                    "block": np.full(len(spans), block["block"]),
                    "fingerprints": [
                        _pack(np.diff(hashes[span], prepend=np.uint64(0)))
                        for span in spans
                    ],
                    "counts": [_pack(counts[span]) for span in spans],
                }
            )


def _build_count_replies(requests: pa.Table) -> pa.Table:
    """Return corpus-wide counts for each request. Only the first reply carries the shard totals."""
    requested = [
        np.cumsum(_unpack(deltas.as_py(), np.uint64))
        for deltas in requests["fingerprints"]
    ]
    offsets = lengths_to_offsets([len(hashes) for hashes in requested])
    hashes, inverse = np.unique(np.concatenate(requested), return_inverse=True)
    local_counts = np.concatenate(
        [_unpack(counts.as_py(), np.int32) for counts in requests["counts"]]
    )
    counts = np.bincount(inverse, local_counts).astype(np.int64)
    unigram_counts = counts[hashes & np.uint64(1) == 1]
    is_first = np.arange(len(requested)) == 0
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": [
                _pack(counts[inverse[start:stop]]) for start, stop in pairwise(offsets)
            ],
            "train_tokens": is_first * unigram_counts.sum(),
            "kinds": is_first * np.count_nonzero(unigram_counts),
        }
    )


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array so that unused high bytes take almost no space."""
    return zstandard.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1
    )


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()
    )
