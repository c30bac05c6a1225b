"""Document- and sentence-level toxicity classification, trained on document labels only.

A document is modelled as a bag of sentences and is toxic if any sentence is. Training makes two
passes over the labelled documents: Spark computes each term's toxic and clean document frequencies
to select discriminative terms, then reduces each document to the sentences containing them. Only
those lists of term ids are collected, to drop redundant terms and fit the sentence model.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    releasing_memory,
    slices,
)
from strata.llm.frames import adaptive_join, deterministic_uniform, sanitize_text
from strata.llm.noisy_or import (
    BIAS,
    Bags,
    bag_probabilities,
    fit,
    instance_hazards,
    subset_features,
    select_features,
    add_context_feature,
)
from strata.llm.sentences import (
    Sentences,
    extract_sentence_spans,
    split_sentences,
    term_occurrences,
    iter_term_variants,
)
from strata.session import materialize

THRESHOLD = 0.7

# Minimum log-likelihood ratio against the null hypothesis that a term is independent of the label.
# With many labels even the most common words reach it, so a minimum odds ratio is also required.
_MIN_EVIDENCE = 8.0
_MIN_ODDS_RATIO = 3.0

_SENTENCE_THRESHOLD = 0.5
_BAGS_SCHEMA = (
    "draw double, toxic boolean, sentences array<array<int>>, places array<long>"
)
_PREDICTION_SCHEMA = "score double, offending array<struct<start: long, sentence: string, score: double>>"


class ToxicityModel(NamedTuple):
    """Per-term ``weights`` on a sentence's log-odds, and the ``leak`` score of a text with no terms.

    ``context`` is also added when a nearby sentence contains a term. Abusive sentences tend to
    cluster, which distinguishes them from benign uses of an ambiguous word.
    """

    weights: Mapping[str, float]
    leak: float
    context: float = 0.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 100_000,
    max_terms: int = 8192,
    max_occurrences: int = 3_000_000,
) -> ToxicityModel:
    """Train a model of up to ``max_terms`` terms on ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_labels`` labelled ids are sampled by hash. If the terms occur more than
    ``max_occurrences`` times in those documents, the weights are fitted on a subsample with about
    that many occurrences. Labels with a null or no matching document are ignored, and an id with
    conflicting labels is toxic. Texts are deduplicated. With no labels, the model flags nothing.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    labelled = adaptive_join(
        docs.select("doc_id", sanitize_text().alias("text")), sample, ["doc_id"]
    )
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = materialize(
        deduplicated.withColumn("draw", deterministic_uniform("text")), "examples"
    )

    candidates = _select_discriminative_terms(examples, max_terms)
    terms = candidates["term"].combine_chunks()
    bags, is_toxic = _collect_bags(examples, terms, max_occurrences)
    selected = select_features(bags, is_toxic, len(terms), _MIN_EVIDENCE)
    initial_weights = np.log(candidates["odds"].to_numpy()[selected]) - BIAS
    bags = add_context_feature(
        subset_features(bags, selected, len(terms)), len(selected)
    )
    weights, leak = fit(bags, is_toxic, np.append(initial_weights, 0))
    *term_weights, context = weights.tolist()
    return ToxicityModel(
        {terms[i].as_py(): w for i, w in zip(selected, term_weights)}, leak, context
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``offending``.

    ``offending`` lists the sentences scoring at least 0.5, each with its ``start`` in code points,
    its content and its own score. Only the text is used, without truncation. A text with none of
    the model's terms, whether null, empty or very long, scores the model's leak probability.
    Rows are scored independently without a shuffle, so duplicates and nulls in other columns are
    preserved and empty input yields empty output. Existing columns of either name are overwritten.
    """
    scored = docs.withColumn("score", _prediction_column(model))
    return scored.withColumns(
        {name: F.col("score")[name] for name in ("score", "offending")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_prediction_column(model)["score"] < threshold)


def _prediction_column(model: ToxicityModel) -> Column:
    terms = pa.array(list(model.weights), pa.string())
    weights = np.array([*model.weights.values(), model.context])
    leak = model.leak

    @F.arrow_udf(_PREDICTION_SCHEMA)
    @releasing_memory
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slices(batch):
                yield _score_texts(batch[rows], terms, weights, leak)

    return predict(sanitize_text())


def _score_texts(
    texts: pa.Array, terms: pa.Array, weights: np.ndarray, leak: float
) -> pa.Array:
    sentences = split_sentences(texts)
    matched_ids, bags = _build_bags(sentences, terms)
    hazards = instance_hazards(add_context_feature(bags, len(terms)), weights)
    scores = -np.expm1(-hazards)
    is_toxic = scores >= _SENTENCE_THRESHOLD
    starts, excerpts = extract_sentence_spans(texts, sentences, matched_ids[is_toxic])
    offending = pa.StructArray.from_arrays(
        [starts, pa.array(excerpts, pa.string()), scores[is_toxic]],
        ["start", "sentence", "score"],
    )
    return pa.StructArray.from_arrays(
        [
            bag_probabilities(bags, hazards, leak),
            _group_into_lists(offending, bags.bag[is_toxic], len(texts)),
        ],
        ["score", "offending"],
    )


def _build_bags(sentences: Sentences, terms: pa.Array) -> tuple[np.ndarray, Bags]:
    """Return the indices of sentences containing any of ``terms``, and one bag of them per text."""
    sentence_ids, term_ids = term_occurrences(sentences, terms)
    matched_ids, instance_ids = np.unique(sentence_ids, return_inverse=True)
    text_ids = sentences.text[matched_ids]
    positions = matched_ids - np.searchsorted(sentences.text, text_ids)
    return matched_ids, Bags(
        term_ids, instance_ids, text_ids, positions, len(sentences.words.bounds) - 1
    )


def _group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group values into one list per parent. The values must be sorted by parent index."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _collect_bags(
    examples: DataFrame, terms: pa.Array, max_occurrences: int
) -> tuple[Bags, np.ndarray]:
    """Collect a bounded sample of the examples as bags and labels, in deterministic order."""
    encoded = materialize(
        examples.mapInArrow(partial(_encode_as_bags, terms), _BAGS_SCHEMA), "bags"
    )
    occurrences = encoded.agg(F.sum(F.size(F.flatten("sentences")))).first()[0] or 1
    table = (
        encoded.filter(F.col("draw") < max_occurrences / occurrences)
        .toArrow()
        .sort_by("draw")
    )
    sentences = table["sentences"].combine_chunks()
    bags = Bags(
        sentences.flatten().flatten().to_numpy(),
        sentences.flatten().value_parent_indices().to_numpy(),
        sentences.value_parent_indices().to_numpy().astype(np.int64),
        table["places"].combine_chunks().flatten().to_numpy(),
        len(table),
    )
    return bags, table["toxic"].to_numpy().astype(bool)


@releasing_memory
def _encode_as_bags(
    terms: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch["text"]):
            _, bags = _build_bags(split_sentences(batch["text"][rows]), terms)
            instances = _group_into_lists(
                pa.array(bags.feature, pa.int32()), bags.instance, len(bags.bag)
            )
            yield pa.record_batch(
                {
                    "draw": batch["draw"][rows],
                    "toxic": batch["toxic"][rows],
                    "sentences": _group_into_lists(instances, bags.bag, bags.size),
                    "places": _group_into_lists(
                        pa.array(bags.place), bags.bag, bags.size
                    ),
                }
            )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return the terms most significantly associated with toxic documents, with their ``odds``.

    Ties are broken by specificity, so a word ranks before its stems.
    """
    base_rate = examples.agg((F.count_if("toxic") + 0.5) / (F.count("*") + 1)).first()[
        0
    ]
    counts = examples.mapInArrow(_count_terms, "term string, toxic long, clean long")
    counts = counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean")]
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood_ratio(count: Column, expected_rate: float) -> Column:
        return F.coalesce(
            count * F.log(count / (toxic + clean) / expected_rate), F.lit(0.0)
        )

    return (
        counts.filter(F.col("term") != "")
        .filter(toxic * (1 - base_rate) > _MIN_ODDS_RATIO * clean * base_rate)
        .withColumn(
            "evidence",
            log_likelihood_ratio(toxic, base_rate)
            + log_likelihood_ratio(clean, 1 - base_rate),
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(
            F.desc("evidence"), F.col("term").endswith("*"), -F.length("term"), "term"
        )
        .limit(max_terms)
        .select("term", (toxic / (clean + 1)).alias("odds"))
        .toArrow()
    )


@releasing_memory
def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies per batch slice."""
    for batch in batches:
        for rows in slices(batch["text"]):
            words = split_sentences(batch["text"][rows]).words
            is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)
            for variant in iter_term_variants(words):
                encoded = variant.dictionary_encode()
                terms = encoded.dictionary
                pairs = (
                    offsets_to_parent_indices(words.bounds) * len(terms)
                    + encoded.indices.to_numpy()[words.codes]
                )
                pairs.sort()
                text_ids, term_ids = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) > 0], max(len(terms), 1)
                )
                toxic_counts = np.bincount(
                    term_ids[is_toxic[text_ids]], minlength=len(terms)
                )
                clean_counts = (
                    np.bincount(term_ids, minlength=len(terms)) - toxic_counts
                )
                yield pa.record_batch(
                    {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
                )
