"""A positional inverted index of documents, with phrase and proximity search in plain Spark SQL.

The index is a Parquet table of postings: ``term``, ``doc`` and ``position``. Documents are
hash-partitioned into small segments, each sorted in memory to cluster postings by term. The build
never shuffles postings, and the posting list of a very common term is spread across all segments.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.frames import adaptive_join, text_hash_key
from strata.operators.keyed import lookup_join
from strata.session import materialize

# A run of ASCII letters, digits or any non-ASCII characters.
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Bytes of text per segment. Sorting its postings takes roughly 15 times as much memory.
SEGMENT_BYTES = 8 << 20

# Number of rarest terms per phrase whose posting lists are intersected across the whole index.
_ANCHORS = 2

_SCHEMA = (
    "term string, doc long, position int, source struct<doc_id: long, key: binary>"
)


def _raw_words(text_col: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(_WORD), F.lit(0))


def _normalize_term(word: Column) -> Column:
    """Lowercase only the letters A-Z, using ``lower`` as a fast path for ASCII words."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )


def extract_terms(text_col: str) -> Column:
    """Extract terms, normalised as in the index. Null text gives an empty array."""
    return F.transform(_raw_words(text_col), _normalize_term)


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored at ``path``. Rows get a surrogate key ``doc``, independent of ``doc_id``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word in the ``text`` column and write to a new directory.

        Each document ends with a null-term sentinel posting that identifies its source row. It is
        written with the other postings, so surrogate keys stay consistent if a task is retried.
        """
        source = F.struct(
            F.col("doc_id").cast("long").alias("doc_id"), text_hash_key().alias("key")
        )
        num_segments = (
            docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // SEGMENT_BYTES + 1
        partitioned_docs = docs.select("doc_id", "text").repartition(
            num_segments, "doc_id", "text"
        )
        keyed_docs = partitioned_docs.select(
            F.monotonically_increasing_id().alias("doc"),
            source.alias("source"),
            F.array_append(_raw_words("text"), F.lit(None).cast("string")).alias(
                "words"
            ),
        )
        exploded_words = F.posexplode_outer("words").alias("position", "word")
        postings = keyed_docs.select("doc", "source", exploded_words).select(
            _normalize_term(F.col("word")).alias("term"),
            "doc",
            "position",
            F.when(F.isnull("word"), F.col("source")).alias("source"),
        )
        # A numeric sort key lets Spark use radix sort.
        postings.sortWithinPartitions(F.xxhash64("term")).write.parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``doc``, ``doc_id``, the text hash ``key`` and ``n_words`` per indexed row."""
        sentinels = self._read().filter(F.isnull("term"))
        return sentinels.select(
            "doc", "source.*", F.col("position").cast("long").alias("n_words")
        )

    def postings(self) -> DataFrame:
        """Return one row per word occurrence: ``term``, ``doc`` and 0-based ``position``."""
        return self._read().filter(F.isnotnull("term")).drop("source")

    def search(self, phrases: DataFrame, slack: int = 0) -> DataFrame:
        """Find all matches for ``phrases``, given as rows of a unique ``phrase`` id and ``terms``.

        Returns ``phrase``, its ``length``, ``doc`` and ``start``. A match has the first term at
        ``start`` and every other term within ``slack`` words of its expected position, so a slack
        of 0 finds exact phrases. A phrase with no terms has no matches.

        The posting lists of the rarest terms, shifted by their offsets in the phrase, are
        intersected first. The other lists are joined only for the resulting candidate documents.
        """
        if slack < 0:
            raise ValueError("slack must not be negative")
        postings = self.postings()
        match_keys = ["phrase", "length", "doc", "start"]
        term_offsets = self._slots(phrases, slack)

        anchor_postings = adaptive_join(
            postings, term_offsets.filter(F.col("rarity") < _ANCHORS), ["term"]
        )
        anchor_count = F.bit_count(F.bit_or(F.expr("shiftleft(1, rarity)")))
        candidates = (
            anchor_postings.withColumn("start", F.col("position") - F.col("offset"))
            .groupBy(match_keys)
            .agg(anchor_count.alias("anchors"))
            .filter(F.col("anchors") == F.least("length", F.lit(_ANCHORS)))
        )
        candidates = materialize(candidates.select(match_keys), "phrase-candidates")

        expected_terms = lookup_join(
            candidates, term_offsets.drop("length"), ["phrase"]
        )
        expected_terms = expected_terms.withColumn(
            "position", F.col("start") + F.col("offset")
        )
        candidate_postings = adaptive_join(
            postings, candidates.select("doc").distinct(), ["doc"], "left_semi"
        )
        matched_terms = expected_terms.join(
            candidate_postings, ["doc", "position", "term"], "left_semi"
        )
        match_counts = matched_terms.groupBy(match_keys).agg(
            F.count_distinct("rarity").alias("found")
        )
        return match_counts.filter("found = length").select(match_keys)

    def _read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def _slots(self, phrases: DataFrame, slack: int) -> DataFrame:
        """Return every allowed ``offset`` of each phrase ``term``, with its ``rarity`` rank.

        Phrases containing a term that is not in the index are dropped.
        """
        phrase_terms = phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("place", "term"),
        )
        term_postings = adaptive_join(
            self.postings(),
            phrase_terms.select("term").distinct(),
            ["term"],
            "left_semi",
        )
        frequencies = term_postings.groupBy("term").agg(F.count("*").alias("frequency"))
        phrase_window = Window.partitionBy("phrase")
        ranked_terms = lookup_join(phrase_terms, frequencies, ["term"]).withColumns(
            {
                "known": F.count("*").over(phrase_window),
                "rarity": F.row_number().over(
                    phrase_window.orderBy("frequency", "place")
                )
                - 1,
            }
        )
        term_slack = F.when(F.col("place") > 0, slack).otherwise(0)
        offset = F.explode(
            F.sequence(F.col("place") - term_slack, F.col("place") + term_slack)
        )
        matchable_terms = ranked_terms.filter("known = length")
        return materialize(
            matchable_terms.select(
                "phrase", "length", "term", "rarity", offset.alias("offset")
            ),
            "slots",
        )
