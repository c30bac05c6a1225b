"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import combinations

import pyarrow.parquet as pq

from strata.operators.survivorship import LISTING_FIELD_GROUPS
from strata.sources.tables import table_path
from strata.spec import LISTING_COLUMNS


def read_listings(data_dir: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, "brewery_listings")).to_pylist()


def read_unique_id_listings(data_dir: str) -> list[dict]:
    """Return the listings with a unique, non-null ID, sorted by ID."""
    rows = read_listings(data_dir)
    id_counts = Counter(row["id"] for row in rows)
    unique_rows = [
        row for row in rows if row["id"] is not None and id_counts[row["id"]] == 1
    ]
    return sorted(unique_rows, key=lambda row: row["id"])


def position(row: dict) -> tuple[float, float] | None:
    raw_coords = [row.get("latitude"), row.get("longitude")]
    if not all(
        coord and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", coord) for coord in raw_coords
    ):
        return None
    lat, lon = map(float, raw_coords)
    return (lat, lon) if abs(lat) <= 90 and abs(lon) <= 180 and (lat or lon) else None


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


def find_pairs_within(
    rows: Iterable[dict], radius: float
) -> Iterable[tuple[dict, dict, float]]:
    """Yield every pair within ``radius`` metres, lower ID first, pruning candidates by latitude."""
    points = sorted(
        ((position(r), r) for r in rows if position(r)), key=lambda point: point[0]
    )
    for i, (coords_a, a) in enumerate(points):
        for j in range(i + 1, len(points)):
            coords_b, b = points[j]
            if coords_b[0] - coords_a[0] > radius / 100_000:
                break
            if (distance := metres(coords_a, coords_b)) <= radius:
                yield (*sorted((a, b), key=lambda row: row["id"]), distance)


def first_ids(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def near_duplicates(rows: Iterable[dict]) -> dict[tuple[str, str, int], float]:
    matches = {}
    for a, b, distance in find_pairs_within(rows, 100):
        names = [(row.get("name") or "").strip(" ").lower() for row in (a, b)]
        if (
            all(names)
            and abs(len(names[0]) - len(names[1])) <= 3
            and (name_distance := edit_distance(*names)) <= 3
        ):
            matches[a["id"], b["id"], name_distance] = distance
    return matches


def expected_districts(rows: list[dict]) -> Counter:
    neighbours = {row["id"]: set() for row in rows if position(row)}
    for a, b, _ in find_pairs_within(rows, 250):
        neighbours[a["id"]].add(b["id"])
        neighbours[b["id"]].add(a["id"])
    core_points = {
        point for point, adjacent in neighbours.items() if len(adjacent) >= 3
    }
    component_ids = first_ids(
        core_points, ((a, b) for a in core_points for b in neighbours[a] & core_points)
    )
    district_ids = {
        point: min(
            (component_ids[core] for core in (adjacent | {point}) & core_points),
            default=None,
        )
        for point, adjacent in neighbours.items()
    }
    sizes = Counter(district_ids.values())
    return Counter(
        (
            (point, "alone", None, None)
            if district_id is None
            else (
                point,
                "core" if point in core_points else "border",
                district_id,
                sizes[district_id],
            )
        )
        for point, district_id in district_ids.items()
    )


def expected_linked_clusters(rows: list[dict]) -> Counter:
    ids_by_match_key = defaultdict(list)
    for row in rows:
        phone_digits = re.sub("[^0-9]", "", row.get("phone") or "")
        if len(phone_digits) >= 7 and phone_digits.strip("0"):
            ids_by_match_key[phone_digits].append(row["id"])
        parts = (row.get(name) or "" for name in ("name", "address_1", "city"))
        name_address_key = tuple(part.strip(" ").lower() for part in parts)
        if all(name_address_key):
            ids_by_match_key[name_address_key].append(row["id"])
    edges = (pair for ids in ids_by_match_key.values() for pair in combinations(ids, 2))
    cluster_ids = first_ids((row["id"] for row in rows), edges)
    sizes = Counter(cluster_ids.values())
    return Counter(
        (member, cluster_id, sizes[cluster_id])
        for member, cluster_id in cluster_ids.items()
    )


def merged_listings(rows: list[dict]) -> Counter:
    def count_missing(row: dict, columns: Iterable[str]) -> int:
        return sum(not row.get(name) for name in columns)

    def rank(row: dict, field_group: Iterable[str]) -> tuple:
        values = [(row[name] is not None, row[name] or "") for name in field_group]
        return (
            count_missing(row, field_group),
            count_missing(row, LISTING_COLUMNS),
            row["id"],
            values,
        )

    merged = Counter(
        (*map(row.get, LISTING_COLUMNS), 1) for row in rows if row["id"] is None
    )
    rows = [row for row in rows if row["id"] is not None]
    cluster_ids = first_ids(
        (row["id"] for row in rows), (pair[:2] for pair in near_duplicates(rows))
    )
    clusters = defaultdict(list)
    for row in rows:
        clusters[cluster_ids[row["id"]]].append(row)
    for cluster_id, members in clusters.items():
        values = []
        for name in LISTING_COLUMNS[1:]:
            field_group = next(
                (group for group in LISTING_FIELD_GROUPS if name in group), [name]
            )
            values.append(
                min(members, key=partial(rank, field_group=field_group))[name]
            )
        merged[cluster_id, *values, len(members)] += 1
    return merged
