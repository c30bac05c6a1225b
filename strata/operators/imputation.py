"""Impute missing values with models trained on the labelled rows.

*Examples* have a unique ``id`` and a ``label`` that is null when unknown. Both models are count
tables joined to the rows they score, so neither has to fit in a single process. Scores are summed
as fixed-point integers, which makes predictions independent of row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import words
from strata.operators.grid import home_cell
from strata.operators.keyed import lookup_join
from strata.session import materialize

# Cell side lengths in metres for position-based voting, from town scale to continent scale.
GRID_SIDES = tuple(8_000.0 * 4**level for level in range(6))

_SCORE_SCALE = 1e9
_EVERY_ROW = "(every row)"


def with_held_out(examples: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag that assigns about 3/16 of labelled rows to the test set by id hash."""
    in_test_split = F.substring(F.sha2("id", 256), 1, 1).isin("0", "1", "2")
    return examples.withColumn("held_out", F.isnotnull("label") & in_test_split)


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set's size (``held_out_rows``) and prediction ``accuracy``."""
    is_correct = F.col("label").eqNullSafe(F.col("predicted")).cast("int")
    held_out = predictions.filter("held_out")
    return held_out.agg(
        F.count("*").alias("held_out_rows"), F.avg(is_correct).alias("accuracy")
    )


def listing_features() -> Column:
    """Build features for predicting a listing's type: name tokens, suffixes and field presence."""
    name_tokens = words("name")
    suffix_features = [
        F.concat_ws(
            " ", F.lit(f"last {count}:"), F.slice(F.reverse(name_tokens), 1, count)
        )
        for count in (1, 2)
    ]
    presence_features = [
        F.when(F.col(name) != "", f"has {name}").otherwise(f"lacks {name}")
        for name in ("address_1", "latitude", "phone", "website_url")
    ]
    return F.array_union(name_tokens, F.array(*suffix_features, *presence_features))


def _split_train_and_targets(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into training rows and rows to predict (held out or unlabelled)."""
    examples = materialize(with_held_out(examples), "examples")
    is_training = F.isnotnull("label") & ~F.col("held_out")
    return examples.filter(is_training), examples.filter(~is_training)


def _to_fixed_point(score: Column) -> Column:
    return (score * _SCORE_SCALE).cast("bigint")


def _select_best_labels(
    targets: DataFrame, votes: DataFrame, score_agg: Column
) -> DataFrame:
    """Return each target with its top label as ``predicted``, scoring votes with ``score_agg``."""
    best_labels = (
        votes.groupBy("id", "label")
        .agg(score_agg.alias("score"))
        .groupBy("id")
        .agg(F.min(F.struct(-F.col("score"), "label"))["label"].alias("predicted"))
    )
    return targets.select("id", "label", "held_out").join(best_labels, "id", "left")


def predict_from_features(
    examples: DataFrame, smoothing: float = 40.0, min_support: int = 3
) -> DataFrame:
    """Predict labels with Naive Bayes on ``features``, an array of distinct strings per example.

    Each feature's label distribution is smoothed towards the priors with a pseudo-count of
    ``smoothing``. Feature-label pairs seen fewer than ``min_support`` times are pruned to keep the
    model small and contribute nothing to the score.
    """
    training, targets = _split_train_and_targets(examples)
    training_count = max(training.count(), 1)
    priors = training.groupBy("label").agg(
        (F.count("*") / training_count).alias("prior")
    )
    feature_counts = (
        training.select("label", F.explode("features").alias("feature"))
        .groupBy("feature", "label")
        .count()
        .filter(F.col("count") >= min_support)
    )
    lift = _to_fixed_point(
        F.log1p(F.col("count") / (smoothing * F.col("prior")))
    ).alias("lift")
    model = lookup_join(feature_counts, priors, ["label"]).select(
        "feature", "label", "prior", lift
    )
    # Among labels with no supporting feature in a row, only the most frequent can score highest.
    fallback = priors.orderBy(F.desc("prior"), "label").limit(1)
    model = model.union(fallback.select(F.lit(_EVERY_ROW), "label", "prior", F.lit(0)))

    features = F.explode(F.array_append("features", _EVERY_ROW)).alias("feature")
    votes = targets.select("id", features).join(materialize(model, "model"), "feature")
    return _select_best_labels(
        targets, votes, _to_fixed_point(F.log(F.max("prior"))) + F.sum("lift")
    )


def predict_from_position(
    examples: DataFrame, sides: Sequence[float] = GRID_SIDES
) -> DataFrame:
    """Predict labels by weighted voting among nested grid cells containing ``x``, ``y`` and ``z``.

    Each cell votes for its most frequent label, with more weight for smaller cells and higher label
    purity. A zero-weight global cell provides a fallback for isolated points. This approximates a
    nearest-neighbour search at the cost of an aggregation, regardless of spatial skew.
    """
    training, targets = _split_train_and_targets(examples)
    global_cell = F.lit(0)
    cells = F.posexplode(F.array(*map(home_cell, sides), global_cell)).alias(
        "level", "cell"
    )
    level_weight = F.get(F.lit([*(min(sides) / side for side in sides), 0.0]), "level")
    model = (
        training.select("label", cells)
        .groupBy("level", "cell", "label")
        .count()
        .groupBy("level", "cell")
        .agg(
            F.min(F.struct(-F.col("count"), "label"))["label"].alias("label"),
            _to_fixed_point(level_weight * F.max("count") / (F.sum("count") + 1)).alias(
                "vote"
            ),
        )
    )
    votes = lookup_join(targets.select("id", cells), model, ["level", "cell"])
    return _select_best_labels(targets, votes, F.sum("vote"))
