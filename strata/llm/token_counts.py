"""BPE token counting using a heap and a linked list, without generating token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from strata.llm.batches import lengths_to_offsets, slices
from strata.llm.frames import sanitize_text
from strata.llm.pair_heaps import MAX_WORD_BYTES, PairHeaps
from strata.llm.vocabulary import ChunkCache, broadcast_tokenizer, split_chunks

# Any byte-level tokenizer treats Latin letters with an optional leading space as a single word.
_ONE_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of byte-level BPE tokens in ``text``.

    No BOS or EOS token is added. A special token counts as one token wherever it appears. Null and
    empty texts have zero tokens. Long texts are not truncated; an n-byte word takes O(n log n).
    Rows are processed independently without a shuffle, so duplicates and nulls in other columns
    are preserved and empty input yields empty output. An existing ``n_tokens`` is overwritten.
    """
    spec = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_cached = ChunkCache(
            _make_chunk_counter(json.loads(spec.value)), pa.int64()
        )
        for texts in batches:
            for rows in slices(texts):
                chunks = split_chunks(texts[rows])
                counts = count_cached(chunks.vocabulary).to_numpy()[chunks.codes]
                yield pa.array(np.diff(lengths_to_offsets(counts)[chunks.bounds]))

    return docs.withColumn("n_tokens", n_tokens(sanitize_text()))


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word, lowest rank first and leftmost first on ties.

    A merged symbol is stored at its left position. The heap uses lazy deletion: entries remain
    when a neighbour changes, and are skipped on pop if their rank no longer matches their pair.
    """
    symbols = [*word, ""]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 2))
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(word)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_links[left]
        next_index = next_links[right]
        next_links[left], prev_links[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


def _make_chunk_counter(spec: dict) -> Callable[[pa.Array], pa.Array]:
    """Build a function that counts tokens per chunk: special tokens plus symbols minus merges.

    Chunks consisting of one short word take a vectorized path; the rest are counted individually.
    """
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    special_tokens = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    split_on_special = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk(chunk: str) -> int:
        parts = split_on_special(chunk)
        num_tokens = len(parts) - 1
        for part in parts:
            for word, _ in pre_tokenize(part):
                num_tokens += len(word) - count_merges(word, ranks)
        return num_tokens

    heaps = PairHeaps(ranks, spec["model"]["vocab"])

    def count_batch(chunks: pa.Array) -> pa.Array:
        fast_path = pc.binary_length(chunks).to_numpy() <= MAX_WORD_BYTES
        fast_path &= np.asarray(pc.match_substring_regex(chunks, _ONE_WORD))
        for special_token in special_tokens:
            fast_path &= ~np.asarray(pc.match_substring(chunks, special_token))
        counts = np.empty(len(chunks), np.int64)
        counts[fast_path] = heaps.count(chunks.filter(fast_path))
        counts[~fast_path] = [
            count_chunk(chunk) for chunk in chunks.filter(~fast_path).to_pylist()
        ]
        return pa.array(counts)

    return count_batch
