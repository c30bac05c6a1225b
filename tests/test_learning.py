"""Tests for the imputation and record matching models, evaluated on unseen labels."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.operators import imputation, keyed
from strata.operators.matching import (
    EVIDENCE_FIELDS,
    COMPARISON_LEVELS,
    find_likely_duplicates,
)
from strata.queries import matching
from strata.session import session_settings, create_local_df
from tests import brute_force
from tests.odd_tables import write_tables
from tests.support import bag, listings


def is_held_out(row: dict) -> bool:
    return hashlib.sha256(row["id"].encode()).hexdigest()[0] in "012"


def test_predicts_known_type_for_unlabelled_and_held_out_listings(spark, any_data_dir):
    rows = brute_force.read_unique_id_listings(any_data_dir)
    labelled = [row for row in rows if row["brewery_type"]]
    train_labels = {
        row["id"]: row["brewery_type"] for row in labelled if not is_held_out(row)
    }
    result = matching.brewery_type_prediction(spark, any_data_dir)
    targets = [row for row in rows if row["id"] not in train_labels]
    expected = Counter((row["id"], row["brewery_type"] or None) for row in targets)
    assert bag(result, "id", "actual_type") == expected
    assert {label for (label,) in bag(result, "predicted_type")} <= set(
        train_labels.values()
    )


def test_type_accuracy_beats_majority_baseline_and_is_reported(
    spark, data_dir, tmp_path, caplog
):
    report_path = str(tmp_path / "accuracy")
    result = matching.brewery_type_prediction(spark, data_dir, report_path)
    held_out = result.filter("actual_type IS NOT NULL").collect()
    accuracy = sum(row.actual_type == row.predicted_type for row in held_out) / len(
        held_out
    )
    majority_count = max(Counter(row.actual_type for row in held_out).values())
    assert accuracy > majority_count / len(held_out) + 0.3
    assert str(accuracy) in caplog.text
    assert tuple(spark.read.parquet(report_path).first()) == (len(held_out), accuracy)


def test_predictions_ignore_held_out_labels_and_row_order(spark, data_dir, tmp_path):
    rows = brute_force.read_unique_id_listings(data_dir)[::-1]
    for row in filter(is_held_out, rows):
        row.update(
            {
                name: row[name] and "spoiled"
                for name in ("brewery_type", "country", "state")
            }
        )
    corrupted_dir = write_tables(tmp_path, {"brewery_listings": rows})
    for job in (matching.brewery_type_prediction, matching.location_from_coordinates):
        before, after = (
            job(spark, input_dir) for input_dir in (data_dir, corrupted_dir)
        )
        assert bag(before.drop("actual_type")) == bag(after.drop("actual_type"))


def test_predictions_are_null_without_training_rows(spark):
    schema = "id string, label string, features array<string>"
    examples = create_local_df(spark, [("a", None, ["ale"])], schema)
    assert bag(imputation.predict_from_features(examples)) == {
        ("a", None, False, None): 1
    }
    positioned_df = examples.withColumns(dict.fromkeys("xyz", F.lit(1.0)))
    assert bag(imputation.predict_from_position(positioned_df)) == {
        ("a", None, False, None): 1
    }


def test_predicts_known_location_for_unlabelled_and_held_out_positions(
    spark, any_data_dir
):
    rows = [
        r
        for r in brute_force.read_unique_id_listings(any_data_dir)
        if brute_force.position(r)
    ]
    labels = {
        r["id"]: (r["country"], r["state"]) for r in rows if r["country"] and r["state"]
    }
    train_ids = {r["id"] for r in rows if r["id"] in labels and not is_held_out(r)}
    result = matching.location_from_coordinates(spark, any_data_dir).collect()
    expected = [(r["id"], r["id"] in labels) for r in rows if r["id"] not in train_ids]
    assert sorted(row[:2] for row in result) == expected
    assert {row[2:] for row in result} <= {
        labels[listing_id] for listing_id in train_ids
    }
    if len(train_ids) >= 1000:
        correct = [row[2:] == labels[row.id] for row in result if row.held_out]
        assert sum(correct) / len(correct) > 0.95


def businesses(rng: random.Random, count: int) -> list[dict]:
    """Generate synthetic listings for `count` distinct businesses."""

    def random_word() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuvw", k=8))

    rows = []
    for index in range(count):
        name, town = random_word(), rng.randrange(40)
        rows.append(
            {
                "id": f"{rng.random():.12f}",
                "name": f"{name} Brewing",
                "address_1": f"{rng.randrange(99)} {random_word()} St",
                "city": f"Town {town}",
                "phone": "1111111111" if index % 10 == 0 else f"555{index:07d}",
                "website_url": f"https://{name}.example",
                "latitude": f"{town + rng.random() / 10:.6f}",
                "longitude": f"{town + rng.random() / 10:.6f}",
            }
        )
    return rows


def test_matching_finds_injected_duplicates_but_not_branches_or_placeholders(spark):
    rng = random.Random(5)
    rows = businesses(rng, 3000)
    for parent, branch in zip(rows[1001:1400:4], rows[2001:2400:4]):
        branch["phone"] = parent["phone"]
    for parent, branch in zip(rows[1003:1400:4], rows[2003:2400:4]):
        branch.update(phone=parent["phone"], website_url=parent["website_url"])
    true_pairs = set()
    for original, other in zip(rows[:300], businesses(rng, 300)):
        dup = {**original, "id": other["id"], "latitude": original["latitude"][:-2]}
        dup["name"] = rng.choice(
            [dup["name"].upper(), dup["name"][1:], dup["name"] + " Co"]
        )
        for field in ("address_1", "phone", "website_url", "latitude"):
            if rng.random() < 0.25:
                dup[field] = None
        if rng.random() < 0.3:
            dup.update(
                rng.choice([{"address_1": other["address_1"]}, {"phone": other["id"]}])
            )
        rows.append(dup)
        true_pairs.add(tuple(sorted((original["id"], dup["id"]))))

    pairs, model = find_likely_duplicates(listings(spark, *rows))
    actual = set(bag(pairs, "id_a", "id_b"))
    assert len(actual & true_pairs) / len(actual) > 0.98
    assert len(actual & true_pairs) / len(true_pairs) > 0.95
    for kind, fields in EVIDENCE_FIELDS.items():
        best_level, worst_level = (
            "/".join(COMPARISON_LEVELS[field][i] for field in fields) for i in (0, -1)
        )
        assert model.weights[kind][best_level] > 0 > model.weights[kind][worst_level]


def test_matching_finds_pairs_despite_lower_ids_duplicate_ids_and_placeholders(spark):
    rows = businesses(random.Random(6), 9000)
    for row in rows[::3]:
        row["phone"] = "2222222222"
    for parent, branch in zip(rows[1001:2000:3], rows[5000::3]):
        branch.update(phone=parent["phone"], website_url=parent["website_url"])
    rows += [
        {**row, "id": f"twin {n}", "name": row["name"][1:]}
        for n, row in enumerate(rows[:99])
    ]
    contact = {"phone": "7770001234", "website_url": "shared.example"}
    base_listing = {
        **contact,
        "name": "Hidden Ales",
        "address_1": "1 Quay",
        "city": "Town 1",
    }
    rows += [
        {"id": "", "name": "Something Else", "city": "Town 2", **contact},
        {"id": "x", **base_listing},
        {"id": "x", "name": "Another Row"},
        {"id": "y", **base_listing, "name": "Hidden Ale"},
        {"id": "z", **base_listing},
    ]
    actual = bag(find_likely_duplicates(listings(spark, *rows))[0], "id_a", "id_b")
    fuzzy_pairs = [(row["id"], f"twin {n}") for n, row in enumerate(rows[:99])]
    assert actual == Counter([*fuzzy_pairs, ("x", "y"), ("x", "z")])


@pytest.mark.parametrize(
    "degrees, most_pairs", [(0.0003, 450), (0.005, 400 * 399 // 2)]
)
def test_matching_links_business_with_hundreds_of_duplicates(
    spark, degrees, most_pairs
):
    rng = random.Random(7)
    original, *rows = businesses(rng, 1000)
    fuzzy_pairs = {(row["id"], f"twin {n}") for n, row in enumerate(rows[:30])}
    rows += [
        {**row, "id": f"twin {n}", "name": row["name"][1:]}
        for n, row in enumerate(rows[:30])
    ]
    copy_ids = [f"copy {n:03d}" for n in range(400)]
    for copy_id in copy_ids:
        coords = {
            axis: f"{5 + rng.random() * degrees:.7f}"
            for axis in ("latitude", "longitude")
        }
        rows.append({**original, "id": copy_id, **coords})

    actual = set(bag(find_likely_duplicates(listings(spark, *rows))[0], "id_a", "id_b"))
    assert fuzzy_pairs <= actual
    cluster_pairs = actual - fuzzy_pairs
    one_hop_ids = {copy_ids[0]} | {b for a, b in cluster_pairs if a == copy_ids[0]}
    assert one_hop_ids | {b for a, b in cluster_pairs if a in one_hop_ids} == set(
        copy_ids
    )
    assert {listing_id for pair in cluster_pairs for listing_id in pair} == set(
        copy_ids
    )
    assert len(cluster_pairs) <= most_pairs


def test_matching_downweights_frequent_values_without_dropping_likely_pairs(spark):
    rows = businesses(random.Random(8), 1000)
    chain_rows = rows[100:250]
    for row in chain_rows:
        row.update(phone="3333333333", website_url="chain.example")
    for row in chain_rows[:10]:
        row["name"] = None
    shared_fields = [
        ("name",),
        ("city",),
        ("address_1", "city"),
        ("latitude", "longitude"),
    ]
    for n, (row, other) in enumerate(zip(chain_rows[:40], chain_rows[40:])):
        other.update({field: row[field] for field in shared_fields[n % 4]})
    same_address_rows = rows[300:420]
    for row in same_address_rows:
        row.update(address_1="1 Market Hall", city="Town 3")
    originals = [*rows[1:40], chain_rows[-1]]
    rows += [
        {**row, "id": f"twin {n}", "name": row["name"][1:]}
        for n, row in enumerate(originals)
    ]

    def score_pairs(threshold: float) -> dict:
        pairs, _ = find_likely_duplicates(listings(spark, *rows), threshold)
        return {(pair.id_a, pair.id_b): pair for pair in pairs.collect()}

    all_pairs = score_pairs(0)
    for block in (chain_rows, same_address_rows):
        assert set(combinations(sorted(row["id"] for row in block), 2)) <= set(
            all_pairs
        )
    rare = all_pairs[rows[1]["id"], "twin 0"]
    common = all_pairs[chain_rows[-1]["id"], "twin 39"]
    assert rare[4:] == common[4:]
    assert rare.match_weight > common.match_weight > 0
    for threshold in (0.001, 0.5):
        expected = {
            ids: pair
            for ids, pair in all_pairs.items()
            if pair.match_probability >= threshold
        }
        assert score_pairs(threshold) == expected


def test_matching_uses_minimum_distance_between_profiles(spark):
    # Synthetic positions: "c" is 1,012 m from "a" and 990 m from "b".
    rows = [
        {"id": "a", "name": "Quay Ales", "latitude": "0.0001", "longitude": "20"},
        {"id": "b", "name": "Quay Ales", "latitude": "0.0003", "longitude": "20"},
        {"id": "c", "name": "Quay Ale", "latitude": "0.0092", "longitude": "20"},
    ]
    pairs, _ = find_likely_duplicates(listings(spark, *rows), 0)
    expected = [("a", "b", "same_spot"), ("a", "c", "walking_distance")]
    assert bag(pairs, "id_a", "id_b", "position_agreement") == Counter(expected)


def test_matching_limits_scratch_data_size(spark, tmp_path):
    rows = businesses(random.Random(9), 4000)
    for index, row in enumerate(rows):
        row["website_url"] = f"chain{index // 20}.example"
    with session_settings(spark, {"spark.strata.temporaryScratch": str(tmp_path)}):
        pairs, _ = find_likely_duplicates(listings(spark, *rows), 0)
        assert pairs.filter("website_agreement = 'same'").count() == 4000 * 19 // 2
    scratch_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < scratch_bytes < 400 * len(rows)


def test_matching_is_independent_of_row_order_and_broadcast_joins(spark, monkeypatch):
    rows = businesses(random.Random(10), 1200)
    rows += [
        {**row, "id": f"twin {n}", "name": row["name"][1:]}
        for n, row in enumerate(rows[:30])
    ]
    rows += [{**row, "id": f"copy {n}"} for n, row in enumerate(rows[20:50])] + rows[
        40:60
    ]
    # Hashing skips nulls, so these two synthetic rows produce a hash collision.
    rows += [{"id": "named", "name": "Quay"}, {"id": "placed", "address_1": "Quay"}]
    expected = bag(find_likely_duplicates(listings(spark, *rows), 0)[0])
    id_pairs = {pair[:2] for pair in expected}
    assert {(row["id"], f"copy {n}") for n, row in enumerate(rows[20:50])} <= id_pairs
    assert ("named", "placed") not in id_pairs

    monkeypatch.setattr(keyed, "BROADCAST_KEY_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs, _ = find_likely_duplicates(
            listings(spark, *reversed(rows)).repartition(3), 0
        )
        assert bag(pairs) == expected


def test_matching_job_scores_each_pair_once(spark, any_data_dir):
    pairs = matching.learned_duplicate_matching(spark, any_data_dir).collect()
    assert len({(row.id_a, row.id_b) for row in pairs}) == len(pairs)
    assert all(
        row.id_a < row.id_b and 0.5 <= row.match_probability <= 1 for row in pairs
    )
