"""Predefined queries that apply each operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.archive import read_archive, write_archive
from strata.llm.decontamination import benchmark_overlap
from strata.llm.language_model import score_documents
from strata.llm.main_text import extract_main_text
from strata.llm.near_duplicates import cluster_near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.permutation_index import PermutationIndex
from strata.llm.positional_index import PositionalIndex
from strata.llm.sharding import assign_shards
from strata.llm.token_counts import count_tokens
from strata.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity, train_toxicity
from strata.llm.warc import index_pages, build_page_records
from strata.session import new_scratch_path
from strata.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by hashing its id. A null id yields null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``labels``, holding out fold 1 of 3 for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(assign_fold(3) != 1))


def packing_manifest(segments: DataFrame) -> DataFrame:
    """Return the packed segments with their token ids replaced by a CRC32 checksum."""
    crc = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing_manifest(
        pack_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT, tokenizer_path)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and index them."""
    path = new_scratch_path(spark, "archive")
    write_archive(build_page_records(read_corpus_table(spark, data_dir, "pages")), path)
    return index_pages(read_archive(spark, path)).drop("url")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words that overlap the benchmark and the items they match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    index = PositionalIndex.build(docs, new_scratch_path(spark, "postings"))
    return benchmark_overlap(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = PermutationIndex.build(vectors, new_scratch_path(spark, "permutations"))
    return index.search(vectors.filter(F.col("vec_id") % query_every == 0), k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction, holdout flag and offending sentence count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        assign_fold(3).eqNullSafe(1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size.

    Adding a shard recomputes every shard boundary, so ``grown_shard`` is null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return assign_shards(docs, num_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 512,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``max_tokens``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return count_tokens(docs, tokenizer_path).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a corpus language model with fold 0 of 10 held out."""
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), assign_fold(10) != 0
    )
    return scores.select(
        "doc_id",
        assign_fold(10).eqNullSafe(0).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
