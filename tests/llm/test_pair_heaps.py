"""Test that vectorized BPE merging matches the tokenizer's token count for each word."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.pair_heaps import MAX_WORD_BYTES, PairHeaps
from strata.llm.vocabulary import DEFAULT_TOKENIZER


def test_counts_match_tokenizer_for_all_word_lengths_with_ties_and_accents():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )
    model = json.loads(tokenizer_json)["model"]
    rng = random.Random(1)
    heaps = PairHeaps(
        {tuple(pair): rank for rank, pair in enumerate(model["merges"])}, model["vocab"]
    )
    random_words = (
        prefix + "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "ab", "etaoinshr", "Zéßñe")
        for length in range(MAX_WORD_BYTES + 1)
        for prefix in ("", " ") * 5
    )
    words = [word for word in random_words if len(word.encode()) <= MAX_WORD_BYTES]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        words, add_special_tokens=False
    )
    assert heaps.count(pa.array(words)).tolist() == [
        len(encoding) for encoding in encodings
    ]
    assert heaps.count(pa.array([], pa.string())).tolist() == []
