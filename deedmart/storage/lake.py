"""The storage layout of the data lake."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from deedmart.operators.frames import named
from deedmart.storage import files
from deedmart.storage.database import Database
from deedmart.storage.parquet import write_parquet
from deedmart.storage.scratch import new_folder
from deedmart.storage.zones import LANDING, WORKING, Zone


class Lake:
    """A root folder containing the raw zones, the databases and the quarantine.

    If ``root`` is omitted, a new empty lake is created in the session's shared folder. Databases are named
    ``<prefix>_<layer>``. The default prefix is derived from the root, so multiple lakes can share a catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, prefix: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root or new_folder(spark, "lake"))
        self.prefix = (
            prefix or f"deedmart_{sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.landing = Zone(spark, self.path(LANDING))
        self.working = Zone(spark, self.path(WORKING))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root, *parts])

    @cached_property
    def staging(self) -> Database:
        """The staging tables written by the load job."""
        return self._database("staging")

    @cached_property
    def warehouse(self) -> Database:
        """The models, which are tested before they are published."""
        return self._database("warehouse")

    @cached_property
    def analytics(self) -> Database:
        """The published tables that analysts query."""
        return self._database("analytics")

    @cached_property
    def conformed(self) -> Database:
        """Tables conformed to their declared schemas, for stores that enforce key and length constraints."""
        return self._database("conformed")

    @cached_property
    def recovered(self) -> Database:
        """Raw objects recovered from the landing zone."""
        return self._database("recovered")

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the Parquet folder ``name`` under the root with ``df`` and read it back."""
        write_parquet(df, self.path(name), partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*map(named, df.columns))
        )

    def quarantine(self, name: str, run_id: object, df: DataFrame) -> DataFrame:
        """Quarantine ``df`` under ``name`` and read it back. Reusing a ``run_id`` overwrites that run's rows.

        Rejected rows are sparse across the input partitions, so rebalance them to avoid one small file per task.
        """
        return self.store(f"quarantine/{name}/run={run_id}", df.hint("rebalance"))

    def quarantined(self, name: str) -> DataFrame:
        """Read all rows quarantined under ``name``, including the ``run`` partition column."""
        return self.spark.read.parquet(self.path("quarantine", name))

    def _database(self, layer: str) -> Database:
        return Database(self.spark, f"{self.prefix}_{layer}", self.path(layer))
