"""Table specifications used by the jobs, including the spec for the brewery listings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import StringType, StructField, StructType

# The stages of a daily run, in execution order.
STAGES = ("bronze", "silver", "silver_anom", "dataquality", "gold")

# The column identifying the feed (or the whole table) that a row or run timestamp belongs to.
FEED_COLUMN = "table_name"

# The gold column that holds the number of silver rows in a group.
GOLD_COUNT_COLUMN = "aggregated"

_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])


def require_columns(schema: StructType, columns: Iterable[str], role: str) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from the schema."""
    missing = [name for name in columns if name not in schema.fieldNames()]
    if missing:
        raise ValueError(f"unknown {role} columns: {', '.join(missing)}")


def require_text_columns(schema: StructType, columns: Iterable[str], role: str) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing or is not a string column."""
    columns = list(columns)
    require_columns(schema, columns, role)
    non_string = [
        name for name in columns if not isinstance(schema[name].dataType, StringType)
    ]
    if non_string:
        raise ValueError(f"{role} columns must be text: {', '.join(non_string)}")


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table processed through the medallion layers.

    Attributes:
        name: The name used for the table's directories, catalog tables and run-state item.
        schema: The declared schema, which is never inferred from the data.
        key: The primary key that the data quality stage validates.
        partition_by: The partition columns of silver and gold, outermost first.
        sensitive: The string columns that are hashed in the anonymized copy.
        group_by: The grouping columns for gold counts; must include the partition columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    sensitive: tuple[str, ...]
    group_by: tuple[str, ...]

    def __post_init__(self) -> None:
        for name in (self.name, *self.columns):
            if not _IDENTIFIER.fullmatch(name):
                raise ValueError(f"{name!r} is not a plain identifier")
        if {FEED_COLUMN, GOLD_COUNT_COLUMN} & set(self.columns):
            raise ValueError(
                f"the column names {FEED_COLUMN} and {GOLD_COUNT_COLUMN} are reserved"
            )
        if not self.key or not self.partition_by:
            raise ValueError("a table needs a key and at least one partition column")
        require_columns(self.schema, self.key, "key")
        require_columns(self.schema, self.partition_by, "partition")
        require_columns(self.schema, self.group_by, "group")
        require_text_columns(self.schema, self.sensitive, "sensitive")
        if not set(self.partition_by) <= set(self.group_by):
            raise ValueError(
                "gold is partitioned like silver: group by the partition columns"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names in declared order."""
        return tuple(self.schema.fieldNames())

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> TableSpec:
        """Build a spec from parsed JSON with a DDL ``schema``. Requires an active SparkSession."""
        return cls(
            name=settings["name"],
            schema=StructType.fromDDL(settings["schema"]),
            key=tuple(settings["key"]),
            partition_by=tuple(settings["partition_by"]),
            sensitive=tuple(settings.get("sensitive", ())),
            group_by=tuple(settings["group_by"]),
        )


# The listing columns in declared order. All are strings, including the coordinates.
LISTING_COLUMNS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "street",
    "country",
    "state",
)

LOCATION = ("country", "state")

LISTINGS = TableSpec(
    name="listings",
    schema=text_schema(LISTING_COLUMNS),
    key=("id",),
    partition_by=LOCATION,
    sensitive=("name", "phone"),
    group_by=("brewery_type", *LOCATION),
)
