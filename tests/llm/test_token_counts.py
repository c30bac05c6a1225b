"""Test token counts against the reference tokenizer library."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from strata.llm import queries
from strata.llm.token_counts import count_merges, count_tokens
from strata.llm.vocabulary import ChunkCache
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    tokenizer_edge_case_rows,
    documents,
    reference_token_ids,
    read_table_rows,
    tokenizer_file,
)
from tests.support import bag, get_physical_plan


def test_document_token_counts_match_reference_without_shuffle(spark, data_dir):
    ids, texts = zip(*read_table_rows(data_dir, "documents", "doc_id", "text"))
    counts = zip(ids, texts, map(len, reference_token_ids(texts)))
    result_df = queries.document_token_counts(spark, data_dir)
    assert bag(result_df) == Counter(
        (i, len(text.encode()), n, n > 512) for i, text, n in counts
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_counts_tokens_in_edge_case_rows_and_random_special_characters(spark):
    rows = [*EDGE_CASE_ROWS, *tokenizer_edge_case_rows()]
    counts = map(len, reference_token_ids([text for _, text in rows]))
    docs_df = documents(spark, rows)
    counts_df = count_tokens(docs_df)
    assert counts_df.columns == docs_df.columns
    expected = Counter((*row, count) for row, count in zip(rows, counts))
    assert bag(counts_df, "doc_id", "text", "n_tokens") == expected


def test_invalid_utf8_counts_as_replacement_character(spark):
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert bag(count_tokens(docs_df), "n_tokens") == {
        (len(reference_token_ids(["a�b"])[0]),): 1
    }


def test_empty_input(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_merges_lowest_rank_first_and_leftmost_pair_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("", {}) == 0


def test_full_cache_returns_correct_results(monkeypatch):
    monkeypatch.setattr("strata.llm.vocabulary._MEMO_BYTES", 40)
    misses = []
    cache = ChunkCache(
        lambda keys: misses.extend(keys.to_pylist()) or pc.utf8_length(keys), pa.int64()
    )
    for chunks in (["a"], ["bb", "a", "ccc"], ["ccc", "a"]):
        assert cache(pa.array(chunks, pa.large_string())).to_pylist() == list(
            map(len, chunks)
        )
    assert misses == ["a", "bb", "ccc", "ccc"]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json"))
