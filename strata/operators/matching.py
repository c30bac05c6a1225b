"""Unsupervised probabilistic record linkage for business listings.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969). Each field of a pair is
assigned a comparison level, and each outcome has one probability among matches (m) and another
among non-matches (u). Spark generates and compares the pairs and counts their comparison patterns.
There are at most a few hundred patterns, so fitting the model to those counts is very cheap.

Listings at the same location that are equal in all other compared fields form one *profile*. A pair
of profiles is returned whenever it meets the probability threshold and one of the blocking rules:

* the same phone, the same website, or the same address and city;
* similar names in the same city or within walking distance.

A high-frequency value, such as a placeholder phone number, is compared like any other, but its
weight decreases with its frequency. Profiles that share one are first paired by name similarity.
The fitted model then determines what else they must share to reach the threshold: an address, a
city, a neighbourhood or nothing. Blocking on that skips only pairs that cannot reach the threshold.

Unrelated pairs, sampled by hash, are used to estimate how often fields agree by chance.

Most listings and values are unique. Hash counts identify the potential repeats, and only those are
grouped by their full strings. Pairs use surrogate profile IDs, mapped to listing IDs at the end.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.geo import to_cartesian, great_circle_metres
from strata.functions.text import alphanumerics, empty_to_null, normalize_phone
from strata.operators.grid import (
    home_cell,
    filter_valid_positions,
    explode_nearby_cells,
    with_coordinates,
)
from strata.operators.keyed import (
    filter_by_keys,
    broadcast_if_small,
    last_per_key,
    lookup_join,
)
from strata.operators.linking import composite_key
from strata.operators.near_duplicates import near_duplicates, find_similar_names
from strata.session import materialize, materialize_with_count

_log = logging.getLogger(__name__)

# Comparison levels for each field, closest match first. Missing values have no level.
COMPARISON_LEVELS = {
    "name": ("same", "similar", "different"),
    "address": ("same", "same_city", "different"),
    "phone": ("same", "different"),
    "website": ("same", "different"),
    "position": ("same_spot", "walking_distance", "different"),
}

# Correlated fields are weighted jointly. Branches of a chain share both phone and website, which
# would outweigh their different names and cities if treated as independent evidence.
EVIDENCE_FIELDS = {
    "name": ("name",),
    "place": ("address", "position"),
    "contact": ("phone", "website"),
}

# A value shared by more entities than this is common, and its ``doublings`` is
# ceil(log2(entities / threshold)). Each doubling quadruples the pairs that share it by chance.
COMMON_VALUE_THRESHOLD = 100
_CHANCE_PER_DOUBLING = 4

_EDIT_DISTANCE_THRESHOLD = 3
_SAME_LOCATION_METRES = 100
_NEARBY_METRES = 1_000
_DISTANCE_THRESHOLDS_METRES = (_SAME_LOCATION_METRES, _NEARBY_METRES)
_TEXT_FIELDS = ("title", "address", "city", "phone", "website")
_FIELDS = (*_TEXT_FIELDS, "lat", "lon")

# Any two positions in a cube with this side length count as the same location.
_CELL_SIDE_METRES = _SAME_LOCATION_METRES / 2

# Upper bound on how much closer two profiles' listings can be than their representative listings.
_SLACK_METRES = 2 * _SAME_LOCATION_METRES

# One entry per evidence kind: the pair's outcome (its field levels, such as "same/missing") and
# the doublings of the rarest value that the pair shares in those fields.
ComparisonPattern = tuple[tuple[str, int], ...]


def _comparison_outcome(kind: str) -> Column:
    return F.concat_ws(
        "/", *[F.coalesce(field, F.lit("missing")) for field in EVIDENCE_FIELDS[kind]]
    )


def _frequency_adjusted_weight(weight: Column, doublings: Column) -> Column:
    """Discount a weight for a common value, without turning it into evidence against a match."""
    discounted = weight - doublings * math.log(_CHANCE_PER_DOUBLING)
    return F.greatest(discounted, F.least(weight, F.lit(0.0)))


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds that a random pair matches, and match weights by evidence kind and outcome."""

    prior: float
    weights: Mapping[str, Mapping[str, float]]

    def log_odds(self) -> Column:
        """Compute the log odds of a match from a row's comparison levels and doublings."""
        total = F.lit(self.prior)
        for kind, weights in self.weights.items():
            weight_map = F.create_map(
                *[F.lit(part) for entry in weights.items() for part in entry]
            )
            weight = F.coalesce(
                weight_map.cast("map<string,double>")[_comparison_outcome(kind)],
                F.lit(0.0),
            )
            total += _frequency_adjusted_weight(weight, F.col(f"{kind}_doublings"))
        return total

    def probability(self, pattern: ComparisonPattern) -> float:
        """Return the match probability for a comparison pattern seen in training."""
        total = self.prior
        for kind, (outcome, doublings) in zip(EVIDENCE_FIELDS, pattern):
            weight = self.weights[kind][outcome]
            total += max(
                weight - doublings * math.log(_CHANCE_PER_DOUBLING), min(weight, 0.0)
            )
        return (1 + math.tanh(total / 2)) / 2

    def best_weight(self, kind: str, **allowed: tuple[str, ...]) -> float:
        """Return the maximum weight for ``kind``, restricting the given fields to ``allowed`` levels."""
        levels = [
            allowed.get(field, (*COMPARISON_LEVELS[field], "missing"))
            for field in EVIDENCE_FIELDS[kind]
        ]
        return max(
            self.weights[kind].get("/".join(outcome), 0.0)
            for outcome in product(*levels)
        )


def fit(
    pattern_counts: Mapping[ComparisonPattern, float],
    sample_weight: float,
    iterations: int = 100,
) -> MatchModel:
    """Fit the model to comparison pattern counts using expectation maximisation.

    Pairs are initialised as matches if at least two evidence kinds have a field at its closest level.
    ``sample_weight`` is the number of pairs that each sampled pair represents.
    """
    closest_levels = {levels[0] for levels in COMPARISON_LEVELS.values()}

    def initial_probability(pattern: ComparisonPattern) -> float:
        return float(
            sum(
                not closest_levels.isdisjoint(outcome.split("/"))
                for outcome, _ in pattern
            )
            >= 2
        )

    model = _estimate_parameters(pattern_counts, sample_weight, initial_probability)
    for _ in range(iterations):
        model = _estimate_parameters(pattern_counts, sample_weight, model.probability)
    return model


def _estimate_parameters(
    pattern_counts: Mapping[ComparisonPattern, float],
    sample_weight: float,
    match_probability: Callable[[ComparisonPattern], float],
) -> MatchModel:
    """Estimate the model parameters from each pattern's ``match_probability`` (the M-step)."""
    matches = {
        pattern: count * match_probability(pattern)
        for pattern, count in pattern_counts.items()
    }
    non_matches = {
        pattern: count - matches[pattern] for pattern, count in pattern_counts.items()
    }

    def estimate_log_probabilities(
        counts: Mapping[ComparisonPattern, float],
        index: int,
        smoothing: float,
        discount_factor: float,
    ) -> dict[str, float]:
        # Additive smoothing avoids zero probabilities for outcomes seen only in the other class.
        outcome_counts = Counter(
            {pattern[index][0]: smoothing / 2 for pattern in counts}
        )
        total = outcome_counts.total() + sum(counts.values())
        for pattern, count in counts.items():
            outcome, doublings = pattern[index]
            outcome_counts[outcome] += count / discount_factor**doublings
        return {
            outcome: math.log(count / total)
            for outcome, count in outcome_counts.items()
        }

    weights = {}
    for index, kind in enumerate(EVIDENCE_FIELDS):
        # Chance name matches are mostly geographically distant, so only sampled pairs capture them.
        smoothing = sample_weight if kind == "name" else 1
        log_m = estimate_log_probabilities(matches, index, 1, 1)
        # Base weights apply to rare values, so chance matches on placeholders must not dominate.
        log_u = estimate_log_probabilities(
            non_matches, index, smoothing, _CHANCE_PER_DOUBLING
        )
        weights[kind] = {outcome: log_m[outcome] - log_u[outcome] for outcome in log_m}
    prior = math.log((sum(matches.values()) + 0.5) / (sum(non_matches.values()) + 0.5))
    return MatchModel(prior, weights)


def find_likely_duplicates(
    listings: DataFrame, min_probability: float = 0.5
) -> tuple[DataFrame, MatchModel]:
    """Return scored pairs of likely duplicate listings and the fitted model.

    Each pair has ``id_a``, ``id_b``, ``match_probability``, ``match_weight`` (its log odds) and the
    comparison level of each field, so that a reviewer can see why it matched.

    A profile is represented by its minimum listing ID, which is paired with each of its other IDs.
    The distance between two profiles is the minimum distance between their listings. All rows of a
    repeated ID are compared, and each ID pair is returned once, with its best score. Rows with a
    null ID cannot be referenced and are dropped.
    """
    records = materialize(
        _normalize_listings(listings.filter(F.isnotnull("id"))), "comparable"
    )
    unique_df, repeated_df = _split_by_repetition(records)
    profiles = _with_frequency_adjustments(
        _build_profiles(unique_df, repeated_df), _find_common_values(records)
    )
    # Materializing keeps the generated IDs stable. No result depends on their order.
    profiles = profiles.withColumn("id", F.monotonically_increasing_id())
    profiles, profile_count = materialize_with_count(profiles, "profiles")
    members = materialize(_get_profile_members(profiles, repeated_df), "members")
    sample_size = max(profile_count // 4, 1)
    sample_weight = max(profile_count * (profile_count - 1) // 2 // sample_size, 1)
    pairs = _compare_pairs(_pairs(profiles, sample_size), profiles, members)
    evidence = [
        F.struct(_comparison_outcome(kind), f"{kind}_doublings").alias(kind)
        for kind in EVIDENCE_FIELDS
    ]
    training_weight = F.col("counts_as") * F.when(F.col("candidate"), 1).otherwise(
        sample_weight
    )
    pattern_counts = sorted(
        pairs.groupBy(*evidence).agg(F.sum(training_weight)).collect()
    )
    model = fit(
        {
            tuple(map(tuple, pattern)): float(total)
            for *pattern, total in pattern_counts
        },
        sample_weight,
    )
    _log.info("learned match weights: %s", model)

    candidates = pairs.filter("candidate")
    common_value_profiles = profiles.filter(F.isnotnull("common"))
    extra_candidates = _find_common_value_candidates(
        common_value_profiles, model, min_probability
    )
    scored_pairs = (
        candidates.unionByName(
            _compare_pairs(extra_candidates, common_value_profiles, members)
        )
        .withColumn("match_weight", model.log_odds())
        .withColumn("match_probability", _sigmoid(F.col("match_weight")))
        .filter(F.col("match_probability") >= min_probability)
    )
    cross_profile_pairs = scored_pairs.filter("a != b")
    for side in ("a", "b"):
        cross_profile_pairs = cross_profile_pairs.join(
            profiles.select("id", "first").toDF(side, f"first_{side}"), side
        )
    member_pairs = members.select("id", "first", "member").toDF(
        "a", "first_a", "first_b"
    )
    same_profile_pairs = scored_pairs.filter("a = b").join(member_pairs, "a")
    listing_pairs = cross_profile_pairs.unionByName(same_profile_pairs).filter(
        "first_a != first_b"
    )
    matches = listing_pairs.select(
        F.least("first_a", "first_b").alias("id_a"),
        F.greatest("first_a", "first_b").alias("id_b"),
        "match_probability",
        "match_weight",
        *[F.col(field).alias(f"{field}_agreement") for field in COMPARISON_LEVELS],
    )
    return last_per_key(matches, ["id_a", "id_b"], matches.columns[2:]), model


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _normalize_listings(listings: DataFrame) -> DataFrame:
    """Select and normalize the listing fields used for comparison."""

    def normalize_text(column: str) -> Column:
        return empty_to_null(alphanumerics(column))

    host = F.regexp_extract(
        F.lower("website_url"), r"^\s*(?:https?://)?(?:www\.)?([^/?#\s]*)", 1
    )
    return with_coordinates(listings).select(
        "id",
        "lat",
        "lon",
        normalize_text("name").alias("title"),
        normalize_text("address_1").alias("address"),
        normalize_text("city").alias("city"),
        normalize_phone("phone").alias("phone"),
        empty_to_null(host).alias("website"),
    )


def _digest(*fields: Column | str) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*fields))))


def _profile_key() -> Column:
    """Build the profile grouping key. Listings with no identifying value need identical coordinates."""
    axes = to_cartesian(F.col("lat"), F.col("lon")).values()
    grid_cell = F.array(*[F.floor(axis / _CELL_SIDE_METRES) for axis in axes])
    exact_position = F.when(
        F.isnull(F.coalesce(*_identifying_values().values())), F.array("lat", "lon")
    )
    return _digest(
        *_TEXT_FIELDS, grid_cell.alias("spot"), exact_position.alias("exact")
    )


def _identifying_values() -> dict[str, Column]:
    """Return the expressions that can identify a business, keyed by source field."""
    return {
        "name": F.when(F.isnotnull("title"), F.concat_ws(" ", "title", "city")),
        "address": composite_key(F.col("address"), F.col("city")),
        "phone": F.col("phone"),
        "website": F.col("website"),
    }


def _explode_identifying_values(profiles: DataFrame) -> DataFrame:
    """Explode profiles to one row per non-null identifying value, adding ``field`` and ``value``."""
    entries = [
        part
        for field, value in _identifying_values().items()
        for part in (F.lit(field), value)
    ]
    exploded_df = profiles.select(
        "*", F.explode(F.create_map(*entries)).alias("field", "value")
    )
    return exploded_df.filter(F.isnotnull("value"))


def _entity_key() -> Column:
    """Build a key shared by profiles that have a name or address and differ only in position."""
    has_name_or_address = F.isnotnull(F.coalesce("title", "address"))
    return F.when(has_name_or_address, _digest(*_TEXT_FIELDS)).otherwise(_profile_key())


def _frequent_hashes(df: DataFrame, threshold: int) -> DataFrame:
    """Return the ``hash`` values that occur in more than ``threshold`` rows."""
    frequent_df = df.groupBy("hash").count().filter(F.col("count") > threshold)
    return materialize(frequent_df.select("hash"), "frequent-hashes")


def _split_by_repetition(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split by text hash into unique records and potential repeats, with ``profile`` and ``holder`` keys."""
    hashed_df = records.withColumn("hash", F.xxhash64(*_TEXT_FIELDS))
    repeated_hashes = broadcast_if_small(_frequent_hashes(hashed_df, 1), "hash")
    unique_df, repeated_df = (
        lookup_join(hashed_df, repeated_hashes, ["hash"], how).drop("hash")
        for how in ("left_anti", "left_semi")
    )
    repeated_df = repeated_df.withColumns(
        {"profile": _profile_key(), "holder": _entity_key()}
    )
    return unique_df, materialize(repeated_df.distinct(), "repeated")


def _build_profiles(unique_df: DataFrame, repeated_df: DataFrame) -> DataFrame:
    """Build one row per profile, with the ID (``first``) and fields of its representative listing.

    ``listings`` and ``positions`` count its listings and distinct coordinates; ``spots`` counts the
    locations of its entity. The ``profile`` key is only set for profiles of repeated records.
    """
    grouped_profiles = repeated_df.groupBy("profile", "holder", *_TEXT_FIELDS).agg(
        F.min(F.struct(F.col("id").alias("first"), "lat", "lon")).alias("head"),
        F.count("*").alias("listings"),
        F.count_distinct("lat", "lon").alias("positions"),
    )
    location_counts = repeated_df.groupBy("holder").agg(
        F.count_distinct("profile").alias("spots")
    )
    grouped_profiles = lookup_join(grouped_profiles, location_counts, ["holder"])
    grouped_profiles = grouped_profiles.select(
        "profile", *_TEXT_FIELDS, "head.*", "listings", "positions", "spots"
    )
    singleton_profiles = unique_df.withColumnRenamed("id", "first").withColumns(
        {
            "listings": F.lit(1),
            "positions": F.isnotnull("lat").cast("int"),
            "spots": F.lit(1),
        }
    )
    return singleton_profiles.unionByName(grouped_profiles, allowMissingColumns=True)


def _get_profile_members(profiles: DataFrame, repeated_df: DataFrame) -> DataFrame:
    """Return the ID (``member``) and position of each listing in a multi-listing profile."""
    multi_listing_profiles = profiles.filter("listings > 1").select(
        "profile", "id", "first"
    )
    members = repeated_df.select("profile", F.col("id").alias("member"), "lat", "lon")
    return members.join(multi_listing_profiles, "profile").drop("profile")


def _find_common_values(records: DataFrame) -> DataFrame:
    """Return the ``field``, ``value`` and ``doublings`` of each common value."""
    exploded_df = _explode_identifying_values(records).withColumn(
        "hash", F.hash("field", "value")
    )
    # Prefilter by hash: its row count is an upper bound on the number of entities with the value.
    frequent_df = filter_by_keys(
        exploded_df, _frequent_hashes(exploded_df, COMMON_VALUE_THRESHOLD), "hash"
    )
    entity_counts = frequent_df.groupBy("field", "value").agg(
        F.count_distinct(_entity_key()).alias("holders")
    )
    doublings = F.ceil(F.log2(F.col("holders") / COMMON_VALUE_THRESHOLD)).alias(
        "doublings"
    )
    common_values = entity_counts.filter(
        F.col("holders") > COMMON_VALUE_THRESHOLD
    ).select("field", "value", doublings)
    return materialize(common_values, "common-values")


def _with_frequency_adjustments(
    profiles: DataFrame, common_values: DataFrame
) -> DataFrame:
    """Add ``common``, a map from each field with a common value to its doublings; null if none."""
    common_values = broadcast_if_small(common_values, "value")
    doubling_columns = {field: f"{field}_doublings" for field in _identifying_values()}
    for field, value in _identifying_values().items():
        lookup_df = common_values.filter(F.col("field") == field).select(
            "value", "doublings"
        )
        lookup_df = lookup_df.withColumnRenamed("doublings", doubling_columns[field])
        profiles = lookup_join(
            profiles.withColumn("value", value), lookup_df, ["value"], "left"
        )
    entries = [
        part
        for field, name in doubling_columns.items()
        for part in (F.lit(field), name)
    ]
    doublings_map = F.when(
        F.isnotnull(F.coalesce(*doubling_columns.values())), F.create_map(*entries)
    )
    return profiles.withColumn("common", doublings_map).drop(
        "value", *doubling_columns.values()
    )


def _build_blocks(profiles: DataFrame) -> DataFrame:
    """Block profiles by phone, website and address, adding the ``doublings`` of each value."""
    blocks = _explode_identifying_values(profiles).filter(F.col("field") != "name")
    return blocks.withColumn(
        "doublings", F.coalesce(F.col("common")[F.col("field")], F.lit(0))
    )


def _pairs(profiles: DataFrame, sample_size: int) -> DataFrame:
    """Generate training pairs (``a``, ``b``), each a blocking ``candidate`` or sampled by hash."""
    rare_blocks = (
        _build_blocks(profiles).filter("doublings = 0").select("id", "field", "value")
    )
    left_df, right_df = (rare_blocks.withColumnRenamed("id", side) for side in "ab")
    names_by_city = profiles.withColumns(
        {"name": F.col("title"), "cell": F.col("city")}
    )
    common_blocks = _build_blocks(profiles.filter(F.isnotnull("common"))).filter(
        "doublings > 0"
    )
    names_by_block = common_blocks.select(
        "id", "title", F.concat_ws(" ", "field", "value")
    )
    names_by_cell = names_by_city.select("id", "name", "cell").union(names_by_block)
    search_radius = _NEARBY_METRES + _SLACK_METRES
    candidate_dfs = [
        left_df.join(right_df, ["field", "value"]).filter("a < b").select("a", "b"),
        find_similar_names(names_by_cell, _EDIT_DISTANCE_THRESHOLD).select(
            "id_a", "id_b"
        ),
        near_duplicates(
            filter_valid_positions(names_by_city),
            search_radius,
            _EDIT_DISTANCE_THRESHOLD,
        ).select("id_a", "id_b"),
        profiles.filter("listings > 1").select("id", "id"),
    ]
    candidates = reduce(DataFrame.union, candidate_dfs).withColumn(
        "candidate", F.lit(True)
    )
    sampled_pairs = _sample_pairs(profiles, sample_size).withColumn(
        "candidate", F.lit(False)
    )
    return (
        candidates.union(sampled_pairs)
        .groupBy("a", "b")
        .agg(F.max("candidate").alias("candidate"))
    )


def _sample_pairs(profiles: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` pairs by hashing profile keys, which are stable across runs."""
    profile_keys = profiles.select(
        "id", F.coalesce("profile", _profile_key()).alias("name")
    )
    bucket = F.pmod(F.xxhash64(F.lower(F.hex("name"))), F.lit(sample_size))
    pair_ids = F.min_by("id", "name"), F.max_by("id", "name")
    sampled_pairs = profile_keys.groupBy(bucket).agg(
        F.least(*pair_ids).alias("a"), F.greatest(*pair_ids).alias("b")
    )
    return sampled_pairs.filter("a != b").select("a", "b")


def _find_common_value_candidates(
    profiles: DataFrame, model: MatchModel, min_probability: float
) -> DataFrame:
    """Find all pairs that share a common value and could match without having similar names.

    A profile probes a sub-block only if the best possible pair exclusive to that sub-block would
    reach ``min_probability``. A pair with a missing name is found from the side that lacks it.
    """
    blocks = materialize(
        _build_blocks(profiles).filter("doublings > 0"), "common-blocks"
    )
    same = ("same",)
    unmatched = ("different", "missing")
    missing_name_weight, different_name_weight = (
        model.best_weight("name", name=(level,)) for level in reversed(unmatched)
    )
    base_log_odds = model.prior + F.when(
        F.isnull("title"), missing_name_weight
    ).otherwise(different_name_weight)
    is_address_block = F.col("field") == "address"

    def shared_value_weight(kind: str, field: str) -> Column:
        return _frequency_adjusted_weight(
            F.lit(model.best_weight(kind, **{field: same})), F.col("doublings")
        )

    def meets_threshold(
        place_weight: Column | float, contact_weight: Column | float
    ) -> Column:
        return (
            _sigmoid(base_log_odds + place_weight + contact_weight) >= min_probability
        )

    def can_match_on_contact(**place_levels: tuple[str, ...]) -> Column:
        contact_weight = F.when(
            F.col("field") == "phone", shared_value_weight("contact", "phone")
        )
        contact_weight = contact_weight.otherwise(
            shared_value_weight("contact", "website")
        )
        return ~is_address_block & meets_threshold(
            model.best_weight("place", **place_levels), contact_weight
        )

    can_match_on_address = is_address_block & meets_threshold(
        shared_value_weight("place", "address"),
        model.best_weight("contact", phone=unmatched, website=unmatched),
    )
    full_block_probes = blocks.filter(
        can_match_on_address
        | can_match_on_contact(address=unmatched, position=unmatched)
    )
    city_probes = blocks.filter(
        can_match_on_contact(address=("same_city",), position=unmatched)
    )
    address_probes = blocks.filter(can_match_on_contact(address=same))
    nearby_probes = blocks.filter(
        can_match_on_contact(
            address=("same_city", *unmatched),
            position=COMPARISON_LEVELS["position"][:-1],
        )
    )
    search_radius = _NEARBY_METRES + _SLACK_METRES
    grid_index = filter_valid_positions(blocks).withColumn(
        "cell", home_cell(2 * search_radius)
    )
    blocking_rules = [
        (full_block_probes, blocks, F.lit("")),
        (city_probes, blocks, F.col("city")),
        (address_probes, blocks, _identifying_values()["address"]),
        (
            explode_nearby_cells(
                filter_valid_positions(nearby_probes),
                search_radius,
                2 * search_radius,
                "cell",
            ),
            grid_index,
            F.col("cell"),
        ),
    ]
    probe_side, index_side = [], []
    for rule_id, (probe_df, index_df, sub_block) in enumerate(blocking_rules):
        join_key = [
            "field",
            "value",
            F.lit(rule_id).alias("split"),
            sub_block.cast("string").alias("part"),
        ]
        probe_side.append(probe_df.select(F.col("id").alias("seeker"), *join_key))
        index_side.append(index_df.select("id", *join_key))
    probe_side, index_side = (
        reduce(DataFrame.union, dfs) for dfs in (probe_side, index_side)
    )
    joined_df = probe_side.join(index_side, ["field", "value", "split", "part"]).filter(
        "seeker != id"
    )
    pairs = joined_df.select(
        F.least("seeker", "id").alias("a"), F.greatest("seeker", "id").alias("b")
    )
    return pairs.distinct().withColumn("candidate", F.lit(True))


def _comparison_level(field: str, *conditions: Column) -> Column:
    """Return the closest level whose condition holds; null if none does and the last is null."""
    *match_levels, mismatch_level = COMPARISON_LEVELS[field]
    level = F.when(conditions[-1].isNotNull(), mismatch_level)
    for level_name, condition in reversed(list(zip(match_levels, conditions))):
        level = F.when(condition, level_name).otherwise(level)
    return level


def _compare_pairs(
    pairs: DataFrame, profiles: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute each pair's comparison level per field and doublings per evidence kind.

    ``counts_as`` is a training weight, chosen so that a business at n positions contributes about n
    matches. Counting all of its pairs would let that one business dominate training.
    """
    attributes_df = profiles.select(
        "id", F.struct(*_FIELDS, "common", "positions", "spots")
    )
    for side in ("a", "b"):
        pairs = pairs.join(attributes_df.toDF(side, f"of_{side}"), side)
    a, b = F.col("of_a"), F.col("of_b")
    edit_distance = F.levenshtein(a["title"], b["title"], _EDIT_DISTANCE_THRESHOLD)
    same_city = a["city"] == b["city"]
    conditions = {
        "name": [a["title"] == b["title"], edit_distance >= 0],
        "address": [same_city & (a["address"] == b["address"]), same_city],
        "phone": [a["phone"] == b["phone"]],
        "website": [a["website"] == b["website"]],
    }

    def min_shared_doublings(kind: str) -> Column:
        shared_doublings = [
            F.when(conditions[field][0], F.coalesce(profile["common"][field], F.lit(0)))
            for field, profile in product(EVIDENCE_FIELDS[kind], (a, b))
            if field in conditions
        ]
        return F.coalesce(F.least(*shared_doublings), F.lit(0))

    training_weight = F.when(
        F.col("a") == F.col("b"), F.greatest(a["positions"] - 1, F.lit(1))
    )
    training_weight = training_weight.otherwise(1 / F.greatest(a["spots"], b["spots"]))
    metres = great_circle_metres(a["lat"], a["lon"], b["lat"], b["lon"])
    borderline_checks = [
        (metres > limit) & (metres <= limit + _SLACK_METRES)
        for limit in _DISTANCE_THRESHOLDS_METRES
    ]
    is_ambiguous = (F.greatest(a["positions"], b["positions"]) > 1) & F.greatest(
        *borderline_checks
    )
    coordinates = product(("lat", "lon"), ("a", "b"))
    representative_coords = [
        F.col(f"of_{side}.{axis}").alias(f"{axis}_{side}") for axis, side in coordinates
    ]
    compared_pairs = pairs.select(
        *["a", "b", "candidate"],
        *[
            _comparison_level(field, *field_conditions).alias(field)
            for field, field_conditions in conditions.items()
        ],
        *[
            min_shared_doublings(kind).alias(f"{kind}_doublings")
            for kind in EVIDENCE_FIELDS
        ],
        # Use decimals so that sums do not depend on row order.
        training_weight.cast("decimal(20,9)").alias("counts_as"),
        _position_match_level(metres).alias("position"),
        F.when(is_ambiguous, F.struct(*representative_coords)).alias("unsure"),
    )
    return _resolve_position_by_min_distance(
        materialize(compared_pairs, "compared-pairs"), members
    )


def _position_match_level(metres: Column) -> Column:
    return _comparison_level(
        "position", *[metres <= limit for limit in _DISTANCE_THRESHOLDS_METRES]
    )


def _resolve_position_by_min_distance(
    pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """Recompute ``position`` from all listings where the representatives (``unsure``) are inconclusive."""
    ambiguous_pairs = pairs.filter(F.isnotnull("unsure"))
    positions = members.select("id", "lat", "lon")
    for side in ("a", "b"):
        representative_positions = ambiguous_pairs.select(
            side, f"unsure.lat_{side}", f"unsure.lon_{side}"
        )
        positions = positions.union(representative_positions)
    positions = positions.distinct()
    for side in ("a", "b"):
        ambiguous_pairs = ambiguous_pairs.join(
            positions.toDF(side, f"lat_{side}", f"lon_{side}"), side
        )
    metres = great_circle_metres(*map(F.col, ("lat_a", "lon_a", "lat_b", "lon_b")))
    unambiguous_pairs = pairs.filter(F.isnull("unsure")).drop("unsure")
    resolved_pairs = ambiguous_pairs.groupBy(
        *unambiguous_pairs.drop("position").columns
    ).agg(_position_match_level(F.min(metres)).alias("position"))
    return unambiguous_pairs.unionByName(materialize(resolved_pairs, "closest"))
