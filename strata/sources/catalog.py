"""External catalog tables over layers, so that analysts can query them with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import session_settings, create_local_df
from strata.sources import files
from strata.sources.layers import NULL_PARTITION, WRITE_SETTINGS, Layer


def _sql_literal(value: object) -> str:
    """Render a SQL literal, escaping quotes, variable substitution and format placeholders."""
    if value is None:
        return "NULL"
    escaped = (
        f"\\u{ord(char):04x}" if char in "\\'${}" else char for char in str(value)
    )
    return f"'{''.join(escaped)}'"


def _get_table_location(layer: Layer) -> str:
    details = layer.spark.sql(f"DESCRIBE TABLE EXTENDED {layer.table}").collect()
    return [row.data_type for row in details if row.col_name == "Location"][-1]


def create_table_if_missing(layer: Layer) -> bool:
    """Create the layer's table and partitions if the table is missing. Return True if created.

    The table is external and its database points to a separate empty directory, so dropping either
    never deletes the data.
    """
    spark = layer.spark
    location = files.qualify_path(spark, layer.path)
    if spark.catalog.tableExists(layer.table):
        if _get_table_location(layer) != location:
            raise ValueError(
                f"{layer.table} is defined over {_get_table_location(layer)}, not {location}"
            )
        return False
    database = layer.table.rpartition(".")[0]
    database_location = f"{location.rpartition('/')[0]}/_{database}.db"
    files.make_folder(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(database_location)}"
    )
    spark.sql(
        f"CREATE TABLE {layer.table} ({layer.schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(layer.partition_by)}) LOCATION {_sql_literal(location)}"
    )
    if layer.has_partitions():
        sync_partitions(layer)
    return True


def sync_partitions(layer: Layer) -> None:
    """Add new on-disk partitions to the catalog and drop those that no longer exist.

    Errors propagate, because a silently stale table is worse than a failed job.
    """
    layer.spark.sql(f"MSCK REPAIR TABLE {layer.table} SYNC PARTITIONS")


def register(layer: Layer) -> None:
    """Ensure the layer has a catalog table whose partitions match those on disk."""
    if not create_table_if_missing(layer):
        sync_partitions(layer)


def overwrite_partition(
    layer: Layer, partition_spec: Mapping[str, object], df: DataFrame | None
) -> None:
    """Overwrite the partitions of a registered table that match ``partition_spec`` with ``df``.

    The spec must name a prefix of the partition columns. Pass ``df=None`` to clear the partitions.
    """
    if (
        not partition_spec
        or tuple(partition_spec) != layer.partition_by[: len(partition_spec)]
    ):
        raise ValueError(f"give values for the leading columns of {layer.partition_by}")
    df = (
        create_local_df(layer.spark, [], layer.schema)
        if df is None
        else layer.clustered(df)
    )
    dynamic_columns = layer.partition_by[len(partition_spec) :]
    partition_exprs = [
        *(f"{name} = {_sql_literal(value)}" for name, value in partition_spec.items()),
        *dynamic_columns,
    ]
    data_columns = [
        name for name in layer.schema.fieldNames() if name not in layer.partition_by
    ]
    settings = {**WRITE_SETTINGS, "spark.sql.sources.partitionOverwriteMode": "static"}
    with session_settings(layer.spark, settings):
        layer.spark.sql(
            f"INSERT OVERWRITE {layer.table} PARTITION ({', '.join(partition_exprs)}) TABLE {{rows}}",
            rows=df.select(*data_columns, *dynamic_columns),
        )


def list_partitions(layer: Layer) -> DataFrame:
    """Return the table's catalog partitions as typed values rather than escaped directory names."""
    path_segments = F.split("partition", "/")
    columns = []
    for depth, name in enumerate(layer.partition_by):
        escaped = F.substr(path_segments[depth], F.lit(len(name) + 2))
        value = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
        typed_value = F.nullif(value, F.lit(NULL_PARTITION)).cast(
            layer.schema[name].dataType
        )
        columns.append(typed_value.alias(name))
    return layer.spark.sql(f"SHOW PARTITIONS {layer.table}").select(*columns)


def describe_table(layer: Layer) -> DataFrame:
    """Return a one-row summary of the catalog table's columns, partitions and row count."""
    spark = layer.spark
    columns = spark.catalog.listColumns(layer.table)
    return spark.sql(
        "SELECT :columns AS column_list, :levels AS partitioned_by, "
        f"CAST(:partitions AS BIGINT) AS partition_count, count(*) AS row_count FROM {layer.table}",
        args={
            "columns": ",".join(
                f"{column.name} {column.dataType}" for column in columns
            ).lower(),
            "levels": ",".join(column.name for column in columns if column.isPartition),
            "partitions": list_partitions(layer).count(),
        },
    )
