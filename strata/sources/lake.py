"""Storage layout for a table's layers, run state and reports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.session import new_scratch_path
from strata.sources import files
from strata.sources.bronze import Bronze
from strata.sources.layers import Layer
from strata.sources.run_state import RunState
from strata.spec import FEED_COLUMN, GOLD_COUNT_COLUMN, LISTINGS, TableSpec


class Lake:
    """Storage for one table under ``root``, which multiple tables can share.

    Each kind of data has its own top-level directory (``bronze/``, ``silver/``, ``silver_anom/``,
    ``gold/``), so access to cleartext and anonymised data can be granted separately.

    With ``per_feed``, the table is ingested from multiple feeds that succeed or fail independently,
    and every layer records each row's feed in ``table_name``. This mode is detected automatically
    for a lake already loaded per feed. Catalog table names are prefixed with ``catalog_name``,
    which defaults to the table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec = LISTINGS,
        per_feed: bool = False,
        catalog_name: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.spec = spec
        self._per_feed_marker = f"{self.path('run_state')}/_PER_FEED"
        self.per_feed = per_feed or files.exists(spark, self._per_feed_marker)
        self._catalog_name = catalog_name or spec.name

        feed_fields = [StructField(FEED_COLUMN, StringType())] if self.per_feed else []
        group_fields = [
            spec.schema[name] for name in spec.group_by if name not in spec.partition_by
        ]
        partition_fields = [spec.schema[name] for name in spec.partition_by]
        gold_schema = StructType(
            [
                *feed_fields,
                *group_fields,
                StructField(GOLD_COUNT_COLUMN, LongType()),
                *partition_fields,
            ]
        )
        silver_schema = StructType([*feed_fields, *spec.schema])

        self.bronze = Bronze(spark, self.path("bronze"))
        self.silver = self.layer("silver", silver_schema)
        self.silver_anom = self.layer("silver_anom", silver_schema)
        self.gold = self.layer("gold", gold_schema, database="layer_gold")
        self.run_state = RunState(spark, self.path("run_state"))

    @classmethod
    def scratch(
        cls, spark: SparkSession, spec: TableSpec = LISTINGS, per_feed: bool = False
    ) -> Lake:
        """Create an empty lake in shared scratch space, with unique catalog table names."""
        catalog_name = f"{spec.name}_{uuid.uuid4().hex[:12]}"
        return cls(spark, new_scratch_path(spark, "lake"), spec, per_feed, catalog_name)

    def path(self, kind: str) -> str:
        """Return the table's directory for the given kind of data."""
        return f"{self.root}/{kind}/{self.spec.name}"

    def layer(
        self,
        kind: str,
        schema: StructType,
        partition_by: Sequence[str] | None = None,
        database: str = "layer_silver",
    ) -> Layer:
        """Return a layer of this table, using silver's partition columns by default."""
        return Layer(
            spark=self.spark,
            path=self.path(kind),
            schema=schema.toNullable(),
            partition_by=tuple(partition_by or self.spec.partition_by),
            table=f"{database}.{self._catalog_name}_{kind}",
        )

    def claim_for_feeds(self) -> None:
        """Mark the lake as loaded per feed, failing if the table is published as a whole."""
        if files.exists(self.spark, self._per_feed_marker):
            return
        if not self.per_feed or self.silver.has_partitions():
            raise ValueError(f"{self.spec.name} is published as a whole: use run_table")
        files.touch(self.spark, self._per_feed_marker)

    @property
    def row_key(self) -> tuple[str, ...]:
        """The expected unique key of silver, including the feed column in per-feed mode."""
        return (FEED_COLUMN, *self.spec.key) if self.per_feed else self.spec.key

    @property
    def published(self) -> dict[str, Layer]:
        """The three layers that analysts query, keyed by the stage that writes each."""
        return {
            "silver": self.silver,
            "silver_anom": self.silver_anom,
            "gold": self.gold,
        }
