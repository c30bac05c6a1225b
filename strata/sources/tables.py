"""The input tables, each stored as ``NAME.parquet`` in one folder, and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.functions.stamps import stamp_column
from strata.spec import LISTING_COLUMNS, STAGES, TableSpec

_LISTING_DDL = ", ".join(f"{name} string" for name in LISTING_COLUMNS)
_DELIVERY_DDL = (
    "record_id bigint, table_name string, snapshot_date date, received_at timestamp_ntz"
)
_TIMESTAMPS_DDL = ", ".join(f"{stamp_column(stage)} string" for stage in STAGES)

SCHEMAS = {
    "api_responses": (
        "response_id bigint, table_name string, fetched_at timestamp_ntz, status_code int, "
        "body string"
    ),
    "bronze_objects": "table_name string, written_at timestamp_ntz, body string",
    "brewery_listings": _LISTING_DDL,
    "listing_history": f"{_DELIVERY_DDL}, {_LISTING_DDL}",
    "run_parameters": f"table_name string, {_TIMESTAMPS_DDL}",
    "run_updates": "seq bigint, table_name string, stage string, run_ts string",
    "stage_events": (
        "event_id bigint, execution_id bigint, table_name string, stage string, attempt int, "
        "event_type string, event_ts timestamp_ntz, logged_at timestamp_ntz, error_name string, "
        "cause string"
    ),
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
}


def history_schema(spec: TableSpec) -> StructType:
    """Return a table's history schema: delivery metadata followed by the table's columns."""
    return StructType([*StructType.fromDDL(_DELIVERY_DDL), *spec.schema])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
