"""Tests for connected components and listing clusters built on them. All rows are synthetic."""

import random
from collections import defaultdict

from strata.operators.components import connected_components
from strata.operators.linking import cluster_linked_records, listing_link_keys
from strata.queries import matching
from strata.session import create_local_df
from tests import brute_force
from tests.support import bag, listings


def group_by_component(component_by_node: dict) -> set[frozenset]:
    members = defaultdict(set)
    for node, component in component_by_node.items():
        members[component].add(node)
    assert all(component in nodes for component, nodes in members.items())
    return set(map(frozenset, members.values()))


def test_connected_components_handles_long_chain_hub_and_small_groups(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(600)] + [(1000, 1001 + n) for n in range(500)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2400, 2800)) for _ in range(350)
    ]
    edges_df = create_local_df(
        spark, [*edges, (5, 4), (9999, 9999)], "a bigint, b bigint"
    )
    actual = connected_components(edges_df).collect()
    expected = brute_force.first_ids({node for edge in edges for node in edge}, edges)
    assert len(actual) == len(expected)
    assert group_by_component(dict(actual)) == group_by_component(expected)


def test_linked_clusters_match_brute_force(spark, any_data_dir):
    expected = brute_force.expected_linked_clusters(
        brute_force.read_unique_id_listings(any_data_dir)
    )
    assert bag(matching.linked_listing_clusters(spark, any_data_dir)) == expected


def test_links_are_transitive_across_key_types_and_ignore_placeholders(spark):
    rows = [
        {"id": "d", "phone": "555-0100-01"},
        {
            "id": "c",
            "phone": "(555) 010001",
            "name": " ÉCLUSE",
            "address_1": "1 Quay",
            "city": "Arn",
        },
        {"id": "", "name": "écluse", "address_1": "1 quay ", "city": "ARN"},
        {"id": "zero1", "phone": "0000000"},
        {"id": "zero2", "phone": "0000000"},
        {
            "id": "short1",
            "phone": "123456",
            "name": "x",
            "address_1": " ",
            "city": "Arn",
        },
        {
            "id": "short2",
            "phone": "123456",
            "name": "x",
            "address_1": " ",
            "city": "Arn",
        },
        {"id": "cut1", "name": "a\\,b", "address_1": "c", "city": "d"},
        {"id": "cut2", "name": "a", "address_1": "b\\,c", "city": "d"},
    ]
    result = bag(cluster_linked_records(listings(spark, *rows), listing_link_keys()))
    assert result == brute_force.expected_linked_clusters(rows)
    assert {listing_id for listing_id, _, size in result if size > 1} == {"", "c", "d"}
