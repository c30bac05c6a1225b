"""Entity resolution, spatial clustering and missing-value imputation jobs for listings.

The merge and probabilistic matching jobs accept duplicate ids. The other jobs only process
listings with a unique, non-null id.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.geo import AXES
from strata.functions.text import empty_to_null
from strata.operators import imputation
from strata.operators.districts import cluster_districts
from strata.operators.grid import filter_valid_positions
from strata.operators.linking import cluster_linked_records, listing_link_keys
from strata.operators.matching import find_likely_duplicates
from strata.operators.near_duplicates import near_duplicates
from strata.operators.repair import filter_unique_keys
from strata.operators.survivorship import LISTING_FIELD_GROUPS, merge_records
from strata.session import materialize, new_scratch_path
from strata.sources.tables import read_table
from strata.spec import LISTINGS, LOCATION

_log = logging.getLogger(__name__)


def _read_unique_id_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_unique_keys(
        read_table(spark, data_dir, "brewery_listings"), LISTINGS.key
    )


def _report_accuracy(predictions: DataFrame, target_name: str, path: str) -> None:
    """Write a model's held-out accuracy to a new Parquet directory and log it with the path."""
    spark = predictions.sparkSession
    path = path or new_scratch_path(spark, f"accuracy-of-{target_name}")
    imputation.held_out_accuracy(predictions).write.parquet(path)
    row_count, accuracy = spark.read.parquet(path).first()
    # Predictions can be wrong, so log accuracy at WARNING, which shows without any logging config.
    _log.warning(
        "held-out accuracy of %s: %s on %d rows, stored in %s",
        target_name,
        accuracy,
        row_count,
        path,
    )


def nearby_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of listings within 100 metres with a name edit distance of at most three.

    These are likely the same business under two ids, which key checks cannot detect. Each pair is
    returned once with its distance and edit distance, including pairs that span a border or the
    antimeridian.
    """
    return near_duplicates(
        filter_valid_positions(_read_unique_id_listings(spark, data_dir))
    )


def merged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each connected component of near duplicates into one listing using survivorship rules.

    This lets gold count each business once. Every listing maps to exactly one output row, which has
    the component's lowest id and its size in ``listings``. Rows with the same id belong to the same
    component, and rows with a null id pass through unchanged.
    """
    listings_df = read_table(spark, data_dir, "brewery_listings")
    candidates_df = listings_df.filter(F.isnotnull("id")).select(
        "id", "name", "latitude", "longitude"
    )
    return merge_records(
        listings_df,
        near_duplicates(filter_valid_positions(candidates_df.distinct())),
        LISTING_FIELD_GROUPS,
    )


def linked_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that are transitively linked by phone number or by name and address.

    This groups a business's branches and duplicate entries. Returns one row per id, with the lowest
    id and the size of its cluster. Phone numbers with fewer than seven digits or only zeros are not
    used as link keys.
    """
    return cluster_linked_records(
        _read_unique_id_listings(spark, data_dir), listing_link_keys()
    )


def learned_duplicate_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score likely duplicate pairs using unsupervised probabilistic record linkage.

    Requires no labels or manually tuned weights. Returns one row per pair with a match probability
    above 0.5, including the probability and per-field agreement levels for manual review. Listings
    with the same position and identical values in all other fields are paired through the first one.
    """
    pairs, _ = find_likely_duplicates(read_table(spark, data_dir, "brewery_listings"))
    return pairs


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into districts using density-based clustering with a 250-metre radius.

    Districts are more granular than states. Returns one row per id with valid coordinates. Core
    points have at least three neighbours, border points have a core neighbour, and the rest are
    noise points with no district.
    """
    return cluster_districts(
        filter_valid_positions(_read_unique_id_listings(spark, data_dir))
    )


def brewery_type_prediction(
    spark: SparkSession, data_dir: str, report: str = ""
) -> DataFrame:
    """Predict the brewery type for unlabelled listings and for a held-out evaluation set.

    The predictions can be used to impute null types in gold. The features are mainly name tokens.
    Accuracy on the held-out listings, which have an ``actual_type``, is logged and written to the
    ``report`` directory, which defaults to a scratch path.
    """
    features_df = _read_unique_id_listings(spark, data_dir).select(
        "id",
        empty_to_null("brewery_type").alias("label"),
        imputation.listing_features().alias("features"),
    )
    predictions = materialize(
        imputation.predict_from_features(features_df), "predicted-types"
    )
    _report_accuracy(predictions, "brewery_type", report)
    return predictions.select(
        "id",
        F.col("label").alias("actual_type"),
        F.col("predicted").alias("predicted_type"),
    )


def location_from_coordinates(
    spark: SparkSession, data_dir: str, report: str = ""
) -> DataFrame:
    """Predict missing or held-out country and state values from coordinates.

    Listings without a location land in the null partition, where lookups miss them. Returns one row
    per id that has valid coordinates and is not in the training set. Held-out accuracy is logged
    and written to the ``report`` directory, which defaults to a scratch path.
    """
    label = F.when(
        (F.col("country") != "") & (F.col("state") != ""), F.struct(*LOCATION)
    )
    points = filter_valid_positions(_read_unique_id_listings(spark, data_dir))
    predictions = imputation.predict_from_position(
        points.select("id", label.alias("label"), *AXES)
    )
    predictions = materialize(predictions, "predicted-locations")
    _report_accuracy(predictions, "location", report)
    predicted_columns = [
        F.col("predicted")[name].alias(f"predicted_{name}") for name in LOCATION
    ]
    return predictions.select("id", "held_out", *predicted_columns)
