"""Test phrase search and benchmark overlap against a brute-force scan of every position."""

import random
from collections import Counter

import pytest

from strata.llm import queries
from strata.llm.decontamination import benchmark_overlap, drop_contaminated
from strata.llm.positional_index import PositionalIndex
from strata.llm.queries_sql import BENCHMARK_CONTAMINATION
from strata.session import create_local_df
from strata.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    run_duckdb,
    prose,
    with_conflicting_columns,
)
from tests.support import bag

QUESTION = " ".join(f"q{n}" for n in range(20))
THIRTEEN_GRAM = " ".join(QUESTION.split()[3:16])
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, THIRTEEN_GRAM.upper()),
    (2, "two-IDS"),
    (3, "Él"),
    (4, "ha " * 30),
    (5, None),
    (6, " ?! "),
    (None, "one"),
]
OVERLAPPING_ROWS = [
    (20, f"{THIRTEEN_GRAM} {prose(1, 247)}"),
    (21, f"{THIRTEEN_GRAM} {prose(1, 248)}"),
    (22, THIRTEEN_GRAM.rpartition(" ")[0]),
    (23, f"{QUESTION.replace(' ', ',_')}\n{QUESTION}"),
    (24, "él ÉL"),
    (25, "ha " * 500),
    (26, f"{prose(2, 30_000)} {QUESTION}"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def assert_matches_sql(spark, data_dir):
    expected = run_duckdb(
        BENCHMARK_CONTAMINATION,
        documents=queries.read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text"
        ),
        benchmark=queries.read_corpus_table(spark, data_dir, "benchmark").select(
            "item_id", "text"
        ),
    )
    result = queries.benchmark_contamination(spark, data_dir).toArrow()
    assert result.schema.types == expected.schema.types and bag(result) == bag(expected)
    assert any(result["contaminated"].to_pylist())


def test_benchmark_contamination_matches_reference_sql(spark, data_dir):
    assert_matches_sql(spark, data_dir)


def test_edge_case_documents_and_items_match_reference_sql(spark, tmp_path):
    documents(spark, [*EDGE_CASE_ROWS, *OVERLAPPING_ROWS]).write.parquet(
        table_path(tmp_path, "documents")
    )
    benchmark(spark).write.parquet(table_path(tmp_path, "benchmark"))
    assert_matches_sql(spark, str(tmp_path))


def test_drops_only_contaminated_rows_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.frames.BROADCAST_BYTES", 0)
    docs = documents(spark, [*EDGE_CASE_ROWS, *OVERLAPPING_ROWS])
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert clean_docs.dtypes == docs.dtypes
    dropped = bag(docs, "doc_id", "key") - bag(clean_docs, "doc_id", "key")
    assert dropped == Counter(
        (doc_id, "key") for doc_id in (4, 5, 6, 8, -(2**63), 20, 23, 24, 25)
    )


@pytest.mark.parametrize("slack", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slack):
    rng = random.Random(slack)
    texts = [
        rng.choices("abcdefg", [30, 9, 5, 3, 2, 1, 1], k=rng.randrange(60))
        for _ in range(40)
    ]
    phrases = [*(rng.choices("abcdefg", k=n % 5) for n in range(30)), ["a", "unknown"]]
    expected = Counter(
        (phrase_id, doc_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start, word in enumerate(words)
        if phrase[:1] == [word]
        and all(
            term in words[max(position - slack, 0) : position + slack + 1]
            for position, term in enumerate(phrase, start)
        )
    )
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    index = PositionalIndex.build(docs, str(tmp_path / "index"))
    phrases_df = create_local_df(
        spark, list(enumerate(phrases)), "phrase long, terms array<string>"
    )
    matches = index.search(phrases_df, slack).join(index.documents(), "doc")
    assert bag(matches, "phrase", "doc_id", "start") == expected


def test_empty_benchmark_has_no_overlap(spark, tmp_path):
    index = PositionalIndex.build(
        documents(spark, [(1, "a b")]), str(tmp_path / "index")
    )
    overlap = benchmark_overlap(index, benchmark(spark, [])).drop("key")
    assert list(map(tuple, overlap.collect())) == [(1, 2, 0, [], False)]
