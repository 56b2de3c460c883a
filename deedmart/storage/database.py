"""A catalog database of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedmart.feeds import to_ddl
from deedmart.session import create_local_df, run_concurrently
from deedmart.storage.files import Journal
from deedmart.storage.parquet import write_parquet


class MissingTableError(LookupError):
    """A table that a job depends on is not in the catalog."""


class TableOwnershipError(RuntimeError):
    """A table in the catalog was created by someone else, so replacing it could destroy their data."""


class Database:
    """The catalog database ``name``, with tables stored under ``folder``. Each table supports one writer at a time.

    Each table alternates between two folders, ``<table>/a`` and ``<table>/b``. New data is written to the inactive
    folder before the table location is switched to it. Readers therefore see the old data until the write completes,
    a failed write changes nothing, and a table can be replaced by a query that reads from it.

    The active folders are recorded in ``_journal``, and opening the database syncs the catalog with the journal,
    so session-scoped catalogs work too.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/_journal")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(name)} LOCATION {_quote_literal(folder)}"
        )
        for table, entry in self._journal.read().items():
            if self._note_of(table) != entry["note"]:
                self._register(table, **entry)

    def tables(self) -> list[str]:
        """Return the sorted table names, excluding temporary views."""
        catalog_entries = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(
            entry.tableName for entry in catalog_entries if not entry.isTemporary
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._qualified(table))

    def require(self, tables: Iterable[str]) -> None:
        """Raise :class:`MissingTableError` unless all ``tables`` exist."""
        if missing := sorted(set(tables) - set(self.tables())):
            raise MissingTableError(f"{self.name} lacks {', '.join(missing)}")

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self._qualified(table))

    def locations(self) -> dict[str, str]:
        """Return each table's active Parquet folder, for tools that bypass the catalog."""
        return {
            table: f"{self.folder}/{entry['path']}"
            for table, entry in self._journal.read().items()
        }

    def writes(self, tables: Iterable[str]) -> dict[str, str | None]:
        """Return a version token for each table, which changes whenever the table is replaced."""
        entries = self._journal.read()
        return {table: entries.get(table, {}).get("note") for table in tables}

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``df`` and return the stored table."""
        self.replace_all({table: df})
        return self.read(table)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write tables concurrently, then switch their locations in order. If any write fails, no table changes."""
        entries = self._journal.read()
        if unowned_tables := [
            table for table in tables if table not in entries and self.has(table)
        ]:
            raise TableOwnershipError(
                f"{self.name} has tables that it did not write: {', '.join(unowned_tables)}"
            )
        active_paths = {entry["path"] for entry in entries.values()}

        def write_table(table: str) -> dict[str, str]:
            path = (
                f"{table}/b"
                if f"{_validate_identifier(table)}/a" in active_paths
                else f"{table}/a"
            )
            write_parquet(tables[table], f"{self.folder}/{path}")
            schema = tables[table].schema.toNullable().toDDL()
            return {
                "path": path,
                "schema": schema,
                "note": f"Written at {datetime.now(UTC).isoformat()}",
            }

        new_entries = dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(write_table, table) for table in tables]
                ),
                strict=True,
            )
        )
        self._journal.update(new_entries)
        for table, entry in new_entries.items():
            previous = entries.get(table)
            if (
                previous
                and previous["schema"] == entry["schema"]
                and previous["note"] == self._note_of(table)
            ):
                self._repoint(table, entry["path"], entry["note"])
            else:
                self._register(table, **entry)

    def create_if_missing(self, table: str, fields: Mapping[str, str]) -> None:
        """Create an empty table with the given columns, unless the table exists."""
        if not self.has(table):
            self.replace_all({table: create_local_df(self.spark, [], to_ddl(fields))})

    def truncate_all(self) -> None:
        """Truncate every table, preserving its schema."""
        if tables := self.tables():
            self.replace_all(
                {
                    table: create_local_df(self.spark, [], self.read(table).schema)
                    for table in tables
                }
            )

    def copy_to(self, target: Database, tables: Iterable[str]) -> None:
        """Copy ``tables`` to ``target``, replacing existing versions. If any write fails, none is replaced."""
        target.replace_all({table: self.read(table) for table in tables})

    def _qualified(self, table: str) -> str:
        return f"{self.name}.{_validate_identifier(table)}"

    def _note_of(self, table: str) -> str | None:
        """Return the table's catalog comment, which identifies the version it points to."""
        return (
            self.spark.catalog.getTable(self._qualified(table)).description
            if self.has(table)
            else None
        )

    def _repoint(self, table: str, path: str, note: str) -> None:
        """Switch a table's location atomically, preserving its catalog entry and grants."""
        location = f"{self.folder}/{path}"
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} SET LOCATION {_quote_literal(location)}"
        )
        self.spark.sql(
            f"COMMENT ON TABLE {self._qualified(table)} IS {_quote_literal(note)}"
        )

    def _register(self, table: str, path: str, schema: str, note: str) -> None:
        """Create or recreate a table's catalog entry. The table is external, so dropping it deletes no files."""
        qualified_name = self._qualified(table)
        if self.has(table):
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.catalog.createTable(
            qualified_name,
            f"{self.folder}/{path}",
            "parquet",
            StructType.fromDDL(schema),
            note,
        )


def _validate_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} is not a plain database or table name")
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
