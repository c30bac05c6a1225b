"""Detect and remove training documents that overlap a benchmark, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import adaptive_join, text_hash_key
from strata.llm.positional_index import PositionalIndex, extract_terms
from strata.operators.keyed import lookup_join
from strata.session import materialize, new_scratch_path

WINDOW_WORDS = 13

# A document is contaminated if at least one in this many of its words is covered by a match.
CONTAMINATION_RATIO_DENOMINATOR = 20


def benchmark_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
) -> DataFrame:
    """Measure the overlap between each indexed document and the ``text`` of benchmark items.

    Each sliding window of ``window_size`` words is searched as a phrase; a shorter item is a single
    phrase. Returns ``doc_id``, ``key`` (the text hash), ``n_words``, ``n_hit`` (words covered by
    any match), ``items`` (distinct matching ``item_id`` values, as sorted strings) and
    ``contaminated``.

    On both sides, null and empty texts have no words and long texts are not truncated. Every
    indexed row gets a result, even with a null or duplicate id. Duplicate items count once, and
    items with a null id count toward ``n_hit`` but are omitted from ``items``. An empty benchmark
    produces no matches, and an empty index produces no rows. Other columns are ignored.
    """
    if window_size < 1:
        raise ValueError("window must be positive")
    windows = _build_benchmark_windows(benchmark, window_size)
    phrases = windows.select("terms").distinct()
    phrases = materialize(
        phrases.withColumn("phrase", F.monotonically_increasing_id()), "phrases"
    )
    matches = materialize(index.search(phrases), "matches")

    end = F.col("start") + F.col("length")
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hits = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding)), F.lit(0)
    )
    hit_counts = (
        matches.withColumn("new", new_hits)
        .groupBy("doc")
        .agg(F.sum("new").alias("n_hit"))
    )

    phrase_items = windows.join(phrases, "terms").select("phrase", "item_id").distinct()
    item_matches = lookup_join(
        matches.select("doc", "phrase").distinct(), phrase_items, ["phrase"]
    )
    items = item_matches.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )

    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        index.documents()
        .join(hit_counts.join(items, "doc"), "doc", "left")
        .select(
            "doc_id",
            "key",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array()).alias("items"),
            ((n_hit > 0) & (n_hit * ratio_denominator >= F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
) -> DataFrame:
    """Drop rows flagged by ``benchmark_overlap``, preserving clean duplicates and null texts."""
    index = PositionalIndex.build(docs, new_scratch_path(docs.sparkSession, "postings"))
    overlap = benchmark_overlap(index, benchmark, window_size, ratio_denominator)
    contaminated_keys = overlap.filter("contaminated").select("key").distinct()
    keyed_docs = docs.select(F.struct("*").alias("row"), text_hash_key().alias("key"))
    return adaptive_join(keyed_docs, contaminated_keys, ["key"], "left_anti").select(
        "row.*"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return one row per sliding window, with ``item_id`` (as a string) and ``terms``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_terms("text").alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    exploded = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    return exploded.select(
        "item_id", F.slice("words", F.col("start"), window_size).alias("terms")
    )
