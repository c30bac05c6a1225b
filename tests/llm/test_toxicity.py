"""Test the toxicity model trained on document-level labels. The insults are made-up words."""

import random
import zlib
from collections import Counter

import pytest

from strata.llm import queries
from strata.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from strata.session import create_local_df
from strata.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_table_rows
from tests.support import bag

INSULTS = ["Gnarfle", "blörk", "snivvet"]


def labelled(num_docs: int, seed: int) -> list[tuple[int, str, list[str]]]:
    """Generate (doc_id, text, toxic sentences) rows. Every fifth document has a toxic sentence."""
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        sentences = [
            f"Né {prose(rng.random(), 8, 300)}." for _ in range(rng.randint(1, 30))
        ]
        offending = [f"You {rng.choice(INSULTS)}, {prose(doc_id, 3, 300)}!"] * (
            doc_id % 5 == 0
        )
        all_sentences = [*sentences, *offending, "You see?"]
        rng.shuffle(all_sentences)
        rows.append((doc_id, rng.choice(" \n").join(all_sentences), offending))
    return rows


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = labelled(400, seed=1)
    docs_df = documents(
        spark, [*((n + 100, text) for n, text, _ in rows), *EDGE_CASE_ROWS]
    )
    valid_labels = [(n + 100, len(offending)) for n, _, offending in rows]
    edge_case_labels = [
        (1, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (7, 0),
        (10, 0),
        (None, 1),
        (99_999, 1),
    ]
    return train_toxicity(docs_df, labels(spark, [*valid_labels, *edge_case_labels]))


def test_locates_toxic_sentences_in_unseen_documents(spark, model):
    rows = labelled(100, seed=2)
    scored_df = score_toxicity(documents(spark, [row[:2] for row in rows]), model)
    for row in scored_df.select("doc_id", "text", "score", "offending").collect():
        expected = rows[row.doc_id][2]
        assert (row.score >= 0.7) == bool(expected)
        spans = [(span.start, span.sentence) for span in row.offending]
        assert spans == [(row.text.index(sentence), sentence) for sentence in expected]


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = "So it goes. " * 100_000
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (20, long_text), (21, f"{long_text}“BLÖRK”")]
    )
    scores = bag(score_toxicity(docs_df.filter("NOT doc_id <=> 21"), model), "score")
    assert [*scores.items()] == [
        ((pytest.approx(model.leak),), len(EDGE_CASE_ROWS) + 1)
    ]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert bag(docs_df, "doc_id", "score") - bag(filtered_df, "doc_id", "score") == {
        (21, "score"): 1
    }


def test_detects_insults_with_capped_labels_and_occurrences(spark):
    rows = labelled(900, seed=3)
    docs_df = documents(spark, [row[:2] for row in rows])
    labels_df = labels(
        spark, [(doc_id, len(offending)) for doc_id, _, offending in rows]
    )
    capped_model = train_toxicity(
        docs_df, labels_df, max_labels=600, max_occurrences=300
    )
    assert set(bag(drop_toxic(docs_df, capped_model), "doc_id")) == {
        (n,) for n in range(900) if n % 5
    }


def test_combines_sentence_scores_with_noisy_or(spark):
    docs_df = documents(spark, [(1, "Meh. Fine. Oh, meh."), (2, "Meh, fine")])
    scores = bag(
        score_toxicity(docs_df, ToxicityModel({"meh": 10.0}, leak=0.2)),
        "doc_id",
        "score",
    )
    assert scores == {(1, 0.8): 1, (2, 0.6): 1}


def test_repeated_words_in_sentence_increase_score_until_saturation(spark):
    docs_df = documents(
        spark, [(repeats, "meh " * repeats) for repeats in (1, 2, 3, 500)]
    )
    scored_df = score_toxicity(docs_df, ToxicityModel({"meh": 5.0}, leak=0.0))
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[1] < 0.01 and scores[2] == pytest.approx(0.5)
    assert 0.99 < scores[3] == scores[500] < 1


def test_model_trained_without_labels_drops_no_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    untrained_model = train_toxicity(docs_df, labels(spark, []))
    assert drop_toxic(docs_df, untrained_model).count() == len(EDGE_CASE_ROWS)
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_held_out_precision_and_recall_on_largest_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted, _ in queries.toxicity_scores(
        spark, data_dir
    ).collect():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        if held_out and doc_id in true_labels:
            confusion_matrix[true_labels[doc_id], predicted] += 1
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    label_rows = read_table_rows(data_dir, "labels", "doc_id", "toxic")
    flipped_rows = [
        (n, toxic ^ (zlib.crc32(str(n).encode()) % 3 == 1)) for n, toxic in label_rows
    ]
    labels(spark, flipped_rows).write.parquet(table_path(tmp_path, "labels"))
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    assert queries.train_toxicity_model(
        docs_df, data_dir
    ) == queries.train_toxicity_model(docs_df, str(tmp_path))
