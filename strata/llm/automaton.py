"""An n-gram language model as a weighted automaton with failure arcs.

Based on Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language
models" (2003). Each state is a history, and each arc consumes a word observed after that history.
For any other word, a failure arc leads to the next shorter history and applies the backoff weight.

Tokens are small integer IDs. ``END`` terminates each text and is the initial history of the next.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from strata.llm.batches import splitmix64_mix

END = 0
_ROOT = 0

# A token stream is split into lanes of this length for vectorised scoring.
_LANE_TOKENS = 64


class Smoothing(NamedTuple):
    """Two-stage smoothing (Zhai and Lafferty, 2002) on top of additive unigram smoothing.

    Given counts c, N training tokens, vocabulary size V, and h' as h without its oldest word:

        P(w)       = (c(w) + additive) / (N + additive * (V + 1))
        P(w | h)   = trust * c(h w) / (c(h) + prior) + backoff(h) * P(w | h')
        backoff(h) = 1 - trust * c(h) / (c(h) + prior)
    """

    additive: float = 0.1
    prior: float = 100.0
    trust: float = 0.5


class NGrams(NamedTuple):
    """The distinct n-grams of a token stream, as numbered nodes; node 0 is the empty n-gram.

    A node is its ``history`` followed by its ``label``; its ``suffix`` drops the first token. Nodes
    of order n span ``levels[n - 1]:levels[n]``. ``counts`` covers training tokens only.
    """

    history: np.ndarray
    label: np.ndarray
    suffix: np.ndarray
    counts: np.ndarray
    levels: list[int]


class Automaton(NamedTuple):
    """Arcs sorted by ``state * labels + label``, plus one failure arc per state."""

    labels: int
    arcs: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray
    memory: int


def find_ngrams(
    tokens: np.ndarray, train_mask: np.ndarray, num_labels: int, order: int
) -> NGrams:
    """Extract all n-grams of up to ``order`` tokens within each text and its preceding ``END``."""
    root_ids = np.zeros(num_labels + 1, np.int32)
    history = [root_ids]
    suffix = [root_ids]
    label = [np.arange(-1, num_labels, dtype=np.int32)]
    node_ids = tokens.astype(np.int32) + 1
    counts = [np.bincount(node_ids[train_mask], minlength=num_labels + 1)]
    levels = [1, num_labels + 1]
    for length in range(2, order + 1):
        # The stream ends with END, which np.roll wraps around to precede the first text.
        prev_ids = np.roll(node_ids if length == 2 else node_ids * (tokens != END), 1)
        positions = np.flatnonzero(prev_ids)
        keys, inverse = np.unique(
            prev_ids[positions].astype(np.int64) * num_labels + tokens[positions],
            return_inverse=True,
        )
        suffix_ids = np.empty(len(keys), np.int32)
        suffix_ids[inverse] = node_ids[positions]
        history.append((keys // num_labels).astype(np.int32))
        label.append((keys % num_labels).astype(np.int32))
        suffix.append(suffix_ids)
        counts.append(np.bincount(inverse[train_mask[positions]], minlength=len(keys)))
        node_ids = np.zeros(len(tokens), np.int32)
        node_ids[positions] = levels[-1] + inverse
        levels.append(levels[-1] + len(keys))
    return NGrams(*map(np.concatenate, (history, label, suffix, counts)), levels)


def fingerprints(ngrams: NGrams, word_hashes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per non-empty n-gram, stable across streams and odd for unigrams."""
    hashes = np.zeros(len(ngrams.label), np.uint64)
    for level in map(slice, ngrams.levels, ngrams.levels[1:]):
        hashes[level] = (
            splitmix64_mix(hashes[ngrams.history[level]])
            + word_hashes[ngrams.label[level]]
        )
    return (hashes & ~np.uint64(1) | (ngrams.history == _ROOT))[1:]


def compile_automaton(
    ngrams: NGrams, num_tokens: int, vocab_size: int, smoothing: Smoothing
) -> Automaton:
    """Build the automaton from a corpus's n-gram counts, token count and vocabulary size."""
    history, label, suffix, counts, levels = ngrams
    additive, prior, trust = smoothing
    count_weight = trust / (counts + prior)
    backoff = 1 - counts * count_weight
    probs = (counts + additive) / (num_tokens + additive * (vocab_size + 1))
    for start, stop in pairwise(levels[1:]):
        state = history[start:stop]
        suffix_probs = probs[suffix[start:stop]]
        probs[start:stop] = (
            counts[start:stop] * count_weight[state] + backoff[state] * suffix_probs
        )

    num_labels = levels[1] - 1
    context_size = len(levels) - 2
    targets = np.concatenate(
        [np.arange(levels[-2], dtype=np.int32), suffix[levels[-2] :]]
    )
    targets[label == END] = END + 1 if context_size else _ROOT
    # The root has an arc for every word, including unseen ones, so backoff always terminates.
    nodes = np.flatnonzero((counts > 0) | (history == _ROOT))[1:]
    arcs = history[nodes].astype(np.int64) * num_labels + label[nodes]
    weights = np.log10(probs[nodes])
    return Automaton(
        num_labels,
        arcs,
        weights,
        targets[nodes],
        np.log10(backoff),
        suffix,
        context_size,
    )


def score_tokens(automaton: Automaton, tokens: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each token given its left context.

    A state depends only on the last ``automaton.memory`` tokens. Each lane consumes that context
    first, so it reaches the same state as a sequential scan would at that position.
    """
    context_size = automaton.memory
    padded = np.pad(
        tokens, (context_size, -len(tokens) % _LANE_TOKENS), constant_values=END
    )
    num_lanes = (len(padded) - context_size) // _LANE_TOKENS
    states = np.full(num_lanes, _ROOT, np.int64)
    scores = np.zeros((context_size + _LANE_TOKENS, num_lanes))
    for step, step_scores in enumerate(scores):
        label = padded[step::_LANE_TOKENS]
        pending = np.arange(num_lanes)
        while len(pending):
            arc_keys = states[pending] * automaton.labels + label[pending]
            arc_ids = np.minimum(
                np.searchsorted(automaton.arcs, arc_keys), len(automaton.arcs) - 1
            )
            has_arc = automaton.arcs[arc_ids] == arc_keys
            matched = pending[has_arc]
            arc_ids = arc_ids[has_arc]
            pending = pending[~has_arc]
            step_scores[matched] += automaton.arc_weights[arc_ids]
            states[matched] = automaton.arc_targets[arc_ids]
            step_scores[pending] += automaton.failure_weights[states[pending]]
            states[pending] = automaton.failure_targets[states[pending]]
    return scores[context_size:].T.ravel()[: len(tokens)]
