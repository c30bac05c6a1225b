"""Test the executor-side text splitting helpers and the size-limited broadcast join."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.batches import slices, split_words
from strata.llm.frames import adaptive_join
from strata.llm.vocabulary import split_chunks
from strata.session import session_settings, create_local_df
from tests.support import bag, get_physical_plan

TEXTS = st.lists(st.none() | st.text("aB \n\té 🍺", max_size=12), max_size=6)


def group_words_by_text(words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:stop] for start, stop in pairwise(words.bounds)]


@settings(database=None, deadline=None)
@given(TEXTS)
def test_splits_sliced_array_into_words_and_chunks(texts):
    array = pa.array(["before", *texts, "after"])[1:-1]
    expected = [
        [word.decode() for word in (text or "").encode().lower().split()]
        for text in texts
    ]
    assert group_words_by_text(split_words(array)) == expected
    assert list(map("".join, group_words_by_text(split_chunks(array)))) == [
        text or "" for text in texts
    ]


@settings(database=None, deadline=None)
@given(TEXTS)
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(texts):
    batches = [
        texts[row_slice]
        for row_slice in slices(pa.array(texts, pa.string()), 20, row_bytes=1)
    ]
    assert sum(batches, []) == texts
    assert all(
        sum(len((text or "").encode()) + 1 for text in batch[:-1]) <= 20
        for batch in batches
    )


@pytest.mark.parametrize("limit, broadcast", [(10_000, True), (100, False)])
def test_adaptive_join_broadcasts_only_within_size_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr("strata.llm.frames.BROADCAST_BYTES", limit)
    df = create_local_df(spark, [(1,), (2,), (None,)], "id long")
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, None)], "id long, fact string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = adaptive_join(df, lookup_df, ["id"])
        assert bag(joined_df) == {(1, "one"): 1, (None, None): 1}
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
