"""Sentence segmentation and term (word and stem) extraction for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strata.llm.batches import (
    WHITE_SPACE,
    Words,
    concat_with_offsets,
    is_in,
    split_words,
)

# A stem is a prefix that matches any longer word. It has a trailing asterisk, as in "idio*".
_STEM_LENGTHS = range(3, 8)

# Cap term frequency per sentence so that length alone cannot get a sentence flagged.
_MAX_TERM_FREQUENCY = 3

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class Sentences(NamedTuple):
    """The ``text`` index, first word index and end byte offset of each sentence with words."""

    words: Words
    text: np.ndarray
    first_words: np.ndarray
    byte_ends: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at line breaks and at ``.``, ``!`` or ``?`` before whitespace."""
    content, offsets = concat_with_offsets(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_in(content, b".!?")[:-1] & is_in(content, WHITE_SPACE)[1:]
    is_boundary[:-1] |= is_in(content, b"\r\n")
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = split_words(texts, _SEPARATORS)
    first_words = np.searchsorted(words.byte_starts, boundaries)
    non_empty = np.flatnonzero(np.diff(first_words))
    text_ids = np.searchsorted(offsets, boundaries[non_empty], "right") - 1
    return Sentences(words, text_ids, first_words[non_empty], boundaries[non_empty + 1])


def iter_term_variants(words: Words) -> Iterator[pa.Array]:
    """Yield the normalized vocabulary, then its stems for each stem length.

    Normalization lowercases words and strips punctuation, symbols and separators.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[\pP\pS\pZ]", ""
    )
    normalized = normalized.cast(pa.string())
    yield normalized
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(pc.utf8_length(normalized), length), stems, "")


def term_occurrences(
    sentences: Sentences, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (sentence index, term index) pairs for the occurrences of ``terms``.

    Each pair appears once per occurrence, up to ``_MAX_TERM_FREQUENCY`` times.
    """
    words = sentences.words
    stride = max(len(terms), 1)
    term_lookup = np.stack(
        [
            pc.index_in(variant, terms).fill_null(-1)
            for variant in iter_term_variants(words)
        ]
    )
    hits = np.flatnonzero((term_lookup >= 0).any(axis=0)[words.codes])
    term_ids = term_lookup[:, words.codes[hits]]
    sentence_ids = np.searchsorted(sentences.first_words, hits, "right") - 1
    pairs, counts = np.unique(
        (sentence_ids * stride + term_ids)[term_ids >= 0], return_counts=True
    )
    return np.divmod(np.repeat(pairs, np.minimum(counts, _MAX_TERM_FREQUENCY)), stride)


def extract_sentence_spans(
    texts: pa.Array, sentences: Sentences, selected: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return each selected sentence's code point offset within its text, and its content."""
    content, offsets = concat_with_offsets(texts)
    starts = sentences.words.byte_starts[sentences.first_words[selected]]
    text_starts = offsets[sentences.text[selected]]
    continuations = np.flatnonzero(is_in(content, bytes(range(0x80, 0xC0))))
    extra_bytes = np.searchsorted(continuations, starts) - np.searchsorted(
        continuations, text_starts
    )
    spans = zip(starts.tolist(), sentences.byte_ends[selected].tolist())
    return starts - text_starts - extra_bytes, [
        content[start:end].decode() for start, end in spans
    ]
