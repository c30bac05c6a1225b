"""Link listings on shared key values without generating all pairs within a group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import empty_to_null, trim_and_lower, normalize_phone
from strata.operators.components import connected_components
from strata.operators.keyed import lookup_join
from strata.session import materialize


def composite_key(*columns: Column) -> Column:
    """Combine string columns into an unambiguous key, or null if any is null or empty."""
    # Escape backslashes so that an unescaped backslash before a comma is always a delimiter.
    escaped = (
        F.replace(empty_to_null(column), F.lit("\\"), F.lit("\\\\"))
        for column in columns
    )
    return F.concat(*[token for part in escaped for token in (part, F.lit("\\,"))])


def listing_link_keys() -> dict[str, Column]:
    """Return the keys that link listings to the same business: phone, or name and address."""
    return {
        "phone": normalize_phone("phone"),
        "premises": composite_key(
            trim_and_lower("name"), trim_and_lower("address_1"), trim_and_lower("city")
        ),
    }


def build_star_edges(keys_df: DataFrame) -> DataFrame:
    """Link each ``id`` (as ``b``) to the minimum ID (``a``) that shares its value in a key column.

    A value shared by n rows yields n - 1 edges.
    """
    key_columns = [name for name in keys_df.columns if name != "id"]
    exploded_df = keys_df.select(
        "id", F.posexplode(F.array(*key_columns)).alias("kind", "value")
    )
    exploded_df = exploded_df.filter(F.isnotnull("value"))
    shared_keys = (
        exploded_df.groupBy("value", "kind")
        .agg(F.min("id").alias("a"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(exploded_df, shared_keys, ["value", "kind"]).filter(
        F.col("id") != F.col("a")
    )
    return edges.select("a", F.col("id").alias("b"))


def cluster_linked_records(df: DataFrame, link_keys: Mapping[str, Column]) -> DataFrame:
    """Return the cluster ID (its minimum member ID) and cluster size for each unique ``id``.

    Rows that share a non-null link key, directly or transitively, belong to the same cluster.
    """
    keys_df = df.select("id", *[key.alias(name) for name, key in link_keys.items()])
    keys_df = materialize(keys_df, "link-values")
    members = connected_components(build_star_edges(keys_df))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("first_id"), F.count("*").alias("size")
    )
    linked_df = lookup_join(members, clusters, ["component"]).withColumnRenamed(
        "node", "id"
    )
    return keys_df.join(linked_df, "id", "left").select(
        "id",
        F.coalesce("first_id", "id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
