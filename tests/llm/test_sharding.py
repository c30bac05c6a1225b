"""Test that sharding assigns each row exactly once, with contiguous slots and balanced byte sizes."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from strata.llm import queries
from strata.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_table_rows
from tests.support import bag


def assert_balanced(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    sizes = [0] * num_shards
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert min(slots_by_shard) >= 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean = sum(sizes) / num_shards
    assert max(abs(size - mean) for size in sizes) <= max(
        0.01 * mean, *(r.size for r in rows)
    )


def test_document_shards_colocate_duplicate_texts(spark, data_dir):
    rows = queries.document_shards(spark, data_dir).collect()
    texts = {
        n: text.encode()
        for n, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    expected = [
        (n, len(text) + 16, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert_balanced(rows, 40)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_skewed_duplicate_group_regardless_of_partitioning(spark):
    rows = [(n, prose(n if n % 3 else 0, 20 + n % 3 * (n % 11))) for n in range(30_000)]
    baseline_df, partitioned_df = (
        assign_shards(documents(spark, rows, n), 12).select(
            "doc_id", "size", "shard", "slot"
        )
        for n in (1, 5)
    )
    assert_balanced(partitioned_df.collect(), 12)
    assert bag(baseline_df) == bag(partitioned_df)


def test_writes_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs_df, 40)
    assert sharded_df.columns == docs_df.columns
    assert_balanced(sharded_df.collect(), 40)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = Counter()
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("part-*"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows.update((row["doc_id"], row["text"]) for row in rows)
    assert written_rows == Counter(EDGE_CASE_ROWS)


def test_identical_rows_and_empty_input(spark):
    rows = assign_shards(documents(spark, [(None, None)] * 50), 3).collect()
    assert sorted((row.shard, row.slot) for row in rows) == [
        (1, slot) for slot in range(50)
    ]
    assert assign_shards(documents(spark, []), 3).collect() == []
