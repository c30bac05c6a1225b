"""Survivorship rules for merging the records of one business into a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import empty_to_null
from strata.operators.components import connected_components
from strata.operators.keyed import lookup_join
from strata.session import materialize

# Listing columns that only make sense together, and so always come from the same row.
LISTING_FIELD_GROUPS = (
    ("address_1", "address_2", "address_3", "street", "postal_code", "city"),
    ("longitude", "latitude"),
    ("country", "state", "state_province"),
)


def _gaps(columns: Sequence[str]) -> Column:
    return sum(F.isnull(empty_to_null(name)).cast("int") for name in columns)


def merge_records(
    df: DataFrame, pairs: DataFrame, field_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Merge each cluster of records linked by equal ids or ``id_a`` - ``id_b`` pairs into one row.

    Columns are expected to be strings. The merged row has the cluster's lowest id, and its row
    count as ``listings``. Each field group, and each ungrouped column, comes from the row with the
    fewest null or empty values in those columns. Ties are broken by the fewest missing values
    overall, then by id, then by the values themselves. All other rows, including those with a null
    id, pass through unchanged.
    """
    components = connected_components(pairs.select("id_a", "id_b").toDF("a", "b"))
    duplicate_ids = (
        df.filter(F.isnotnull("id")).groupBy("id").count().filter(F.col("count") > 1)
    )
    members = components.withColumnRenamed("node", "id").join(
        duplicate_ids, "id", "full"
    )
    members = members.select("id", F.coalesce("component", "id").alias("_business"))
    members = materialize(members, "businesses")
    assigned_columns = {"id"}.union(*field_groups)
    field_groups = [
        *field_groups,
        *((name,) for name in df.columns if name not in assigned_columns),
    ]
    surviving_values = {
        f"_unit_{index}": F.min_by(
            F.struct(*group), F.struct(_gaps(group), "_gaps", "id", *group)
        )
        for index, group in enumerate(field_groups)
    }
    merged = (
        lookup_join(df, members, ["id"])
        .withColumn("_gaps", _gaps(df.columns))
        .groupBy("_business")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("listings"),
            *[values.alias(name) for name, values in surviving_values.items()],
        )
        .select("id", "listings", *[f"{name}.*" for name in surviving_values])
    )
    unmatched = lookup_join(df, members, ["id"], "left_anti").withColumn(
        "listings", F.lit(1)
    )
    return unmatched.unionByName(merged).select(*df.columns, "listings")
