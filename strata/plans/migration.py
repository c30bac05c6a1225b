"""Schema evolution: add columns to silver and backfill them from bronze."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from strata.session import session_settings
from strata.sources import catalog, merge
from strata.sources.lake import Lake
from strata.sources.layers import Layer

# Maps each target column type to a regex of the inferred JSON value types it accepts.
_JSON_TYPES = {
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL.*|DOUBLE",
    "string": "STRING",
}


def add_columns(lake: Lake, fields: StructType) -> Layer:
    """Add columns to silver and its catalog table, backfill them from bronze and return the layer.

    Dotted names refer to nested fields and are flattened: ``owner.id`` becomes the column
    ``owner_id``. Missing values and type mismatches become null.

    Silver is rebuilt from bronze, so no join or unique key is needed, but the two layers must
    contain the same rows beforehand. The migration is idempotent, and the rewrite is staged so a
    failure loses no data. Later runs populate the columns declared in the table spec.
    """
    silver = lake.silver
    paths = {field.name.replace(".", "_"): field.name.split(".") for field in fields}
    root_keys = list(dict.fromkeys(path[0] for path in paths.values()))
    if conflicts := {*paths, *root_keys} & set(silver.schema.fieldNames()):
        raise ValueError(f"already declared: {', '.join(sorted(conflicts))}")
    new_fields = StructType(
        [StructField(name, field.dataType) for name, field in zip(paths, fields)]
    )
    exprs = {
        field.name: _strict_cast(_variant_at_path(paths[field.name]), field.dataType)
        for field in new_fields
    }

    merge.finish_interrupted_merge(silver)
    if _checksum(silver.read()) != _checksum(
        silver.conform(lake.bronze.records(lake.spec.schema))
    ):
        raise ValueError(
            "silver differs from bronze: publish it again before adding columns"
        )
    catalog.register(silver)
    existing_columns = lake.spark.table(silver.table).columns
    if missing_fields := [
        field for field in new_fields if field.name not in existing_columns
    ]:
        lake.spark.sql(
            f"ALTER TABLE {silver.table} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
        )

    migrated_layer = replace(silver, schema=StructType([*silver.schema, *new_fields]))
    read_schema = StructType(
        [*lake.spec.schema, *(StructField(key, VariantType()) for key in root_keys)]
    )
    with session_settings(lake.spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        merge.rewrite(
            migrated_layer,
            lambda _: lake.bronze.records(read_schema).withColumns(exprs),
        )
    return migrated_layer


def _variant_at_path(path: list[str]) -> Column:
    root_key, *nested_keys = path
    json_path = "".join(f'["{key}"]' for key in nested_keys)
    return F.try_variant_get(root_key, f"${json_path}", "variant")


def _strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a variant, returning null on a type mismatch. A plain cast would accept numeric strings."""
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        cast_elements = F.transform(
            elements, lambda element: _strict_cast(element, data_type.elementType)
        )
        return F.when(F.forall(cast_elements, F.isnotnull), cast_elements)
    if data_type.simpleString() not in _JSON_TYPES:
        raise ValueError(
            f"new columns are of {', '.join(_JSON_TYPES)} or arrays of them"
        )
    is_compatible = F.schema_of_variant(value).rlike(
        f"^(?:{_JSON_TYPES[data_type.simpleString()]})$"
    )
    return F.when(is_compatible, value.try_cast(data_type))


def _checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(38,0)")
    return tuple(df.agg(F.count("*"), F.sum(row_hash)).first())
