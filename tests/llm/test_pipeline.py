"""Test that each pipeline stage drops exactly the expected rows. The insult is a made-up word."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from strata.session import materialize, create_local_df
from strata.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import bag

QUESTION = " ".join(f"q{n}" for n in range(20))


def write_inputs(spark, data_dir, rows, toxic_ids):
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in rows]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return tables["documents"]


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    toxic_ids = range(300, 340)
    rows = [*EDGE_CASE_ROWS, *((n, prose(n, 150)) for n in range(100, 300))]
    rows += [(n, f"{prose(n, 70)}. Gnarfle {prose(-n, 70)}") for n in toxic_ids]
    rows += [
        (400, prose(100, 150)),
        (401, prose(101, 145)),
        (500, f"{prose(1, 90)} {QUESTION}"),
    ]
    docs_df = write_inputs(spark, tmp_path, rows, toxic_ids)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    expected_drops = [toxic_ids, [2, None, 6, 7, 400, 401], [500]]
    for (name, stage), dropped_ids in zip(filter_stages, expected_drops, strict=True):
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert bag(docs_df, "doc_id") == bag(filtered_df, "doc_id") + Counter(
            zip(dropped_ids)
        )
        docs_df = filtered_df
    first_chunks_df = pack(spark, docs_df, str(tmp_path)).filter(F.col("start") == 0)
    assert bag(first_chunks_df, "doc_id") == bag(docs_df, "doc_id")


def test_empty_input(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
