"""Test the n-gram automaton's scores against the smoothing formula applied token by token."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import queries
from strata.llm.automaton import Smoothing
from strata.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_table_rows
from tests.support import bag

START, END = "start", "end"


class ReferenceModel:
    """Reference implementation of the smoothed n-gram model, using plain counters."""

    def __init__(self, texts: list, order: int) -> None:
        self.order = order
        self.counts = Counter()
        self.totals = Counter()
        for text in texts:
            for context, word in self.steps(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:], word] += 1
                    self.totals[context[start:]] += 1
        self.words = {word for _, word in self.counts}

    def steps(self, text: str | None) -> list[tuple]:
        tokens = (START, *(text or "").encode().lower().split(), END)
        return [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context: tuple, word) -> float:
        additive, prior, weight = Smoothing()
        count = self.counts[context, word]
        total = self.totals[context]
        if not context:
            return (count + additive) / (total + additive * (len(self.words) + 1))
        backoff = 1 - weight * total / (total + prior)
        return weight * count / (total + prior) + backoff * self.probability(
            context[1:], word
        )

    def figures(self, text: str | None) -> tuple:
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(word in self.words for _, word in ngrams),
            self.totals[()],
            sum(math.log10(self.probability((), word)) for _, word in ngrams),
            sum(math.log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_scores(result_df, expected: list[tuple]) -> None:
    def sort_key(row):
        return str(tuple(row[:5])), round(row[6], 6)

    rows = sorted(result_df.collect(), key=sort_key)
    for actual, reference in zip(rows, sorted(expected, key=sort_key), strict=True):
        assert actual[:5] == reference[:5] and actual[5:] == pytest.approx(
            reference[5:], rel=1e-9
        )


def test_document_scores_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    model = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], order=2
    )
    expected = [
        (doc_id, held_out[doc_id], *model.figures(text)) for doc_id, text in rows
    ]
    assert_scores(queries.language_model_scores(spark, data_dir), expected)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_edge_case_rows_across_blocks_and_shards(spark, monkeypatch, order):
    monkeypatch.setattr("strata.llm.language_model.SHARD_NGRAMS", 9000)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, prose(n, n % 90, vocabulary=3 + n % 4)) for n in range(100, 300)),
    ]
    is_training = {doc_id: doc_id is not None and doc_id % 4 != 0 for doc_id, _ in rows}
    model = ReferenceModel(
        [text for doc_id, text in rows if is_training[doc_id]], order
    )
    result_df = score_documents(documents(spark, rows), F.col("doc_id") % 4 != 0, order)
    assert_scores(
        result_df, [(n, is_training[n], *model.figures(text)) for n, text in rows]
    )


def test_probabilities_sum_to_one_for_every_context():
    model = ReferenceModel([prose(n, 30, vocabulary=5) for n in range(20)], order=3)
    for context in [*model.totals, (b"never", b"seen")]:
        total = sum(
            model.probability(context, word) for word in [*model.words, b"unknown"]
        )
        assert total == pytest.approx(1)


def test_word_order_affects_score_but_not_base_score(spark):
    rows = [
        (0, "the cat sat down"),
        (1, "down sat the cat"),
        *[(2, "The cat sat down")] * 50,
    ]
    scores_df = score_documents(documents(spark, rows), F.col("doc_id") == 2)
    original, reordered = sorted(scores_df.filter("NOT training").collect())
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.score > original.base_score > reordered.score


def test_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(documents(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert bag(scores_df) == {
        (1, False, 3, 0, 0, 0.0, 0.0): 1,
        (2, False, 1, 0, 0, 0.0, 0.0): 1,
    }
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
