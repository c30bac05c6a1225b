"""Small test documents. All text is synthetic, and any corruption is intentional."""

from __future__ import annotations

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.session import create_local_df
from strata.sources.tables import table_path

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """a b block bucket class_id component doc end ids key length n_tokens offending payload
    pool position row score shard size slot source start term toxic training vector""".split()


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from uniformly sampled words such as ``w17``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\x0b\x0c "),
    (4, "one"),
    (5, "Same text, two ids."),
    (6, "Same text, two ids."),
    (7, "A row that is there twice"),
    (7, "A row that is there twice"),
    (8, "One id"),
    (8, "with two texts"),
    (None, "No id at all"),
    (None, None),
    (-(2**63), "Él DIJO İß ſ 東京 🍺 x y \u0085 z\x00\x1c end  "),
    (
        2**63 - 1,
        "it's  we'll <|endoftext|>a <|endoftext|> b<|endoftext \n \n  12345 !!",
    ),
    (9, "ab" * 20_000),
    (10, prose(0, 40_000)),
]


def tokenizer_edge_case_rows() -> list[tuple]:
    """Generate rows of short random strings that exercise tokenizer boundary rules."""
    rng = random.Random(1)
    parts = [
        *"   \n\n\t\r\v'sted1..,é×東\xa0\x85\u3000\x1f\u0301🍺",
        "ll",
        "<|endoftext|>",
    ]
    return [
        (n, "".join(rng.choices(parts, k=rng.randrange(14)))) for n in range(100, 4100)
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string"), num_partitions
    )


def with_conflicting_columns(df: DataFrame, num_partitions: int = 3) -> DataFrame:
    """Repartition and add the conflicting columns (string or null) and one that needs quoting."""
    extra_columns = {
        name: F.lit(name if len(name) % 2 else None).cast("string")
        for name in CONFLICTING_COLUMNS
    }
    return df.repartition(num_partitions).withColumns(
        {**extra_columns, "odd. name": F.lit(1)}
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a public tokenizer file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(texts: list[str | None]) -> list[list[int]]:
    """Return the token IDs from encoding each full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as row tuples."""
    table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_duckdb(sql: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB query over the given DataFrames and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()
