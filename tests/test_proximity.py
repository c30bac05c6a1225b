"""Tests that near duplicates and districts match brute-force results, including in dense areas.

All names, numbers and positions defined here are synthetic.
"""

import random

import pytest

from strata.operators.districts import cluster_districts
from strata.operators.grid import filter_valid_positions
from strata.operators.name_blocks import BLOCK_SLICE_KEY, assign_blocks
from strata.operators.near_duplicates import near_duplicates
from strata.operators.survivorship import LISTING_FIELD_GROUPS, merge_records
from strata.queries import matching
from strata.session import create_local_df
from tests import brute_force
from tests.support import bag, listings

# A typical location plus edge cases: both sides of the antimeridian, the North Pole and (0, 0).
CENTRES = [(48.1, 11.5), (-33.0, 180.0), (89.9995, 0.0), (0.0, 0.0)]


def make_point(point_id: str, lat: float, lon: float, name: str | None = "ale") -> dict:
    wrapped = (lon + 180) % 360 - 180
    return {
        "id": point_id,
        "name": name,
        "latitude": f"{lat:.7f}",
        "longitude": f"{wrapped:.7f}",
    }


def generate_scattered_points(
    rng: random.Random, count: int, degrees: float
) -> list[dict]:
    rows = []
    for number in rng.sample(range(10 * count), count):
        lat, lon = rng.choice(CENTRES)
        lon_spread = 180 if lat > 89 else degrees
        lat = lat + rng.uniform(-degrees, degrees)
        lon = lon + rng.uniform(-lon_spread, lon_spread)
        rows.append(make_point(f"p{number}", lat, lon))
    return rows


def add_typos(rng: random.Random, name: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "a", "É", "🍺", " "])
            + name[pos + rng.randrange(2) :]
        )
    return name


def assert_same_pairs(result, rows):
    pairs = result.collect()
    actual = {(row.id_a, row.id_b, row.name_edits): row.metres for row in pairs}
    assert len(actual) == len(pairs)
    assert actual == pytest.approx(brute_force.near_duplicates(rows), abs=1e-6)


def test_near_duplicates_match_brute_force(spark, any_data_dir):
    result = matching.nearby_duplicate_pairs(spark, any_data_dir)
    assert_same_pairs(result, brute_force.read_unique_id_listings(any_data_dir))


@pytest.mark.parametrize("direct_comparisons", [1, 20, 1000])
def test_near_duplicates_in_dense_and_sparse_cells(spark, direct_comparisons):
    rng = random.Random(direct_comparisons)
    names = [
        "",
        "a",
        "ab",
        "abab",
        "hop 🍺 inn",
        "Old Mill Brewing Co",
        "Oak Hill Brewing Co",
    ]
    locations = generate_scattered_points(rng, 500, 0.001)
    rows = [
        {**location, "name": add_typos(rng, rng.choice(names))}
        for location in locations
    ]
    points = filter_valid_positions(listings(spark, *rows))
    assert_same_pairs(
        near_duplicates(points, direct_comparisons=direct_comparisons), rows
    )


def test_blocking_limits_candidate_pairs_for_names_with_long_common_prefix(spark):
    names = spark.range(3000).selectExpr(
        "id",
        "0 AS cell",
        "concat('old mill brewing company ', left(md5(string(id)), 12)) AS name",
    )
    names = names.selectExpr("*", "length(name) AS length")
    probe_df, index_df = assign_blocks(names, names, max_edits=3, slice_rows=256)
    assert probe_df.join(index_df, BLOCK_SLICE_KEY).count() < 20 * 3000


def test_blocking_skips_segmentation_with_few_names_per_length(spark):
    names = spark.range(2000).selectExpr(
        "id", "0 AS cell", "left(md5(string(id)), 10 + int(id % 20)) AS name"
    )
    names = names.selectExpr("*", "length(name) AS length")
    probe_df, index_df = assign_blocks(names, names, max_edits=3, slice_rows=256)
    assert index_df.count() == 2000
    assert probe_df.count() <= 4 * 2000


def test_equal_positions_are_exactly_zero_metres_apart(spark):
    rows = [
        {"id": "a", "name": "Ale", "latitude": "10.50", "longitude": "180"},
        {"id": "b", "name": " ale ", "latitude": "10.5", "longitude": "-180.0"},
    ]
    assert bag(near_duplicates(filter_valid_positions(listings(spark, *rows)))) == {
        ("a", "b", 0.0, 0): 1
    }


def test_merged_listings_match_brute_force(spark, any_data_dir):
    rows = brute_force.read_listings(any_data_dir)
    merged = bag(matching.merged_listings(spark, any_data_dir))
    assert sum(row[-1] for row in merged.elements()) == len(rows)
    assert merged == brute_force.merged_listings(rows)


def test_merge_fills_missing_fields_without_mixing_addresses(spark):
    listings_df = listings(
        spark,
        {"id": "c", "phone": "5550100001", "address_1": "1 Quay"},
        {"id": "b", "phone": "", "city": "Arn", "postal_code": "00100"},
        {"id": "a", "name": "Ale"},
        {"id": "alone"},
    )
    pairs = create_local_df(spark, [("a", "b"), ("b", "c")], "id_a string, id_b string")
    merged = merge_records(listings_df, pairs, LISTING_FIELD_GROUPS)
    assert set(bag(merged, "id", "name", "phone", "address_1", "city", "listings")) == {
        ("a", "Ale", "5550100001", None, "Arn", 3),
        ("alone", None, None, None, None, 1),
    }


def test_districts_match_brute_force(spark, any_data_dir):
    expected = brute_force.expected_districts(
        brute_force.read_unique_id_listings(any_data_dir)
    )
    assert bag(matching.brewery_districts(spark, any_data_dir)) == expected


@pytest.mark.parametrize("sparse_spots", [3, 1000])
def test_districts_with_dense_clusters_and_duplicate_positions(spark, sparse_spots):
    rng = random.Random(7)
    rows = generate_scattered_points(rng, 400, 0.015)
    for seed in rng.sample(rows, 80):
        lat, lon = float(seed["latitude"]), float(seed["longitude"])
        spread = rng.choice([0, 0.0004])
        rows += [
            make_point(
                f"{n}{seed['id']}",
                lat + spread * rng.random(),
                lon + spread * rng.random(),
            )
            for n in range(rng.choice([1, 2, 12]))
        ]
    result = cluster_districts(
        filter_valid_positions(listings(spark, *rows)), sparse_spots=sparse_spots
    )
    expected = brute_force.expected_districts(rows)
    assert {role for _, role, _, _ in expected} == {"core", "border", "alone"}
    assert bag(result) == expected


@pytest.mark.parametrize("gap_metres, count", [(249.5, 1), (250.5, 2)])
def test_dense_clusters_merge_only_if_a_pair_is_within_radius(spark, gap_metres, count):
    lat_gap = gap_metres / 111_194.93
    rows = [make_point(f"s{n}", 40.0, 20 + n * 2e-5) for n in range(60)]
    rows += [
        make_point(f"n{n}", 40.0 + lat_gap + abs(n - 30) * 1e-5, 20 + n * 2e-5)
        for n in range(60)
    ]
    result = bag(
        cluster_districts(
            filter_valid_positions(listings(spark, *rows)), sparse_spots=3
        )
    )
    assert result == brute_force.expected_districts(rows)
    assert len({district for _, _, district, _ in result}) == count
