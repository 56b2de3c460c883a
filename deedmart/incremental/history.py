"""Type 2 slowly changing dimensions (SCD), versioned by effective and expiration date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    lag,
    lit,
    struct,
    to_date,
    when,
)

from deedmart.feeds import INTERIORS, PARCEL_COLUMN, PROPERTIES, SALES, Feed, to_ddl
from deedmart.functions.dates import date_literal
from deedmart.incremental.deliveries import (
    UPDATE_METADATA_FIELDS,
    commit_with_gapless_keys,
    commit_with_new_keys,
    initialize_with_surrogate_keys,
    quarantine_invalid,
    stamp,
)
from deedmart.operators.dedupe import latest_per_key
from deedmart.operators.sequences import join_as_of_day
from deedmart.operators.skew import lookup_join
from deedmart.session import run_concurrently
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.storage.commits import CommittedTable
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize, releasing_scratch
from deedmart.warehouse.cleaning import clean, get_valid_updates
from deedmart.warehouse.dimensions import OPEN_END_DATE, PROPERTY_COLUMNS


class DimensionHistory:
    """A persisted SCD Type 2 dimension whose content is independent of the order in which updates are merged.

    The table stores the latest record per key and day, and flags those that differ from the previous
    record as versions. Unchanged records are kept too: a late-arriving update dated before one can turn
    it into a version that reverts the change. Likewise, an existing version can become redundant.

    Surrogate keys can therefore be either stable or ``gapless``. A stable key always maps to the same natural key and day.
    In gapless mode, the keys of redundant versions are reused; keys from the initial load still never change.
    """

    def __init__(
        self,
        lake: Lake,
        feed: Feed,
        columns: Iterable[str],
        sur_key: str,
        loaded_on: date,
        gapless: bool = False,
    ) -> None:
        self.lake = lake
        self.feed = feed
        self.sur_key = sur_key
        self.loaded_on = loaded_on
        self.gapless = gapless
        source_fields = {
            name: "bigint" if name == PARCEL_COLUMN else feed.fields[name]
            for name in columns
        }
        self._values = [name for name in source_fields if name != feed.key]
        self._shown = {
            **source_fields,
            "expiration_date": "date",
            "effective_date": "date",
            sur_key: "bigint",
        }
        self._fields = {
            **self._shown,
            **UPDATE_METADATA_FIELDS,
            "is_version": "boolean",
        }
        table_path = lake.path("history", feed.dataset)
        self._table = CommittedTable(
            lake.spark, table_path, to_ddl(self._fields), [feed.key, "effective_date"]
        )

    def load(self, records: DataFrame) -> None:
        """Load the cleaned full extract as the initial versions. No-op if the table is already loaded."""
        initial_version_columns = {
            "effective_date": date_literal(self.loaded_on),
            "expiration_date": date_literal(OPEN_END_DATE),
            "is_version": lit(True),
        }
        initialize_with_surrogate_keys(
            self._table, records, self.sur_key, initial_version_columns
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge raw updates fetched after the initial load date into the history, and quarantine invalid updates."""
        valid_updates = get_valid_updates(updates, self.feed).withColumn(
            "effective_date", to_date("fetched_at")
        )
        updates_after_load = valid_updates.filter(
            col("effective_date") > date_literal(self.loaded_on)
        )

        @releasing_scratch()
        def commit_changes() -> None:
            changes = materialize(self._changed_rows(updates_after_load))
            is_version = col("is_version")
            if self.gapless:
                commit_with_gapless_keys(self._table, changes, self.sur_key, is_version)
            else:
                commit_with_new_keys(
                    self._table,
                    changes,
                    self.sur_key,
                    is_version & col(self.sur_key).isNull(),
                )

        run_concurrently(
            self.lake.spark,
            [commit_changes, lambda: quarantine_invalid(self.lake, self.feed, updates)],
        )

    def read(self) -> DataFrame:
        """Return one row per version."""
        return self._table.read().filter("is_version").select(*self._shown)

    def _changed_rows(self, updates: DataFrame) -> DataFrame:
        """Rebuild the history of the updated keys and return the new or changed rows.

        Each key has at most one row per day, regardless of how many updates it receives.
        """
        key = self.feed.key
        daily_keys = [key, "effective_date"]
        latest_updates = materialize(latest_per_key(updates, daily_keys))
        existing_rows = self._table.read(among=latest_updates.select(key))
        joined = existing_rows.select(*daily_keys, struct("*").alias("stored")).join(
            latest_updates.select(*daily_keys, struct("*").alias("delivered")),
            daily_keys,
            "full",
        )
        is_newer = stamp("delivered") > stamp("stored")
        latest_columns = [
            when(is_newer, col("delivered")[name])
            .otherwise(col("stored")[name])
            .alias(name)
            for name in [*self._values, *UPDATE_METADATA_FIELDS]
        ]
        history_window = Window.partitionBy(key).orderBy("effective_date")
        tracked_values = struct(*self._values)
        next_effective_date = expr(
            "lead(if(is_version, effective_date, null)) ignore nulls"
        ).over(history_window)
        return (
            joined.select(
                *daily_keys,
                *latest_columns,
                f"stored.{self.sur_key}",
                "stored",
                is_newer.alias("is_newer"),
            )
            .withColumn(
                "is_version",
                ~tracked_values.eqNullSafe(lag(tracked_values).over(history_window)),
            )
            .withColumn(
                "expiration_date",
                coalesce(date_sub(next_effective_date, 1), date_literal(OPEN_END_DATE)),
            )
            .filter(
                "is_newer or is_version != stored.is_version or expiration_date != stored.expiration_date"
            )
            .select(*self._fields)
        )


def get_interior_history(lake: Lake, loaded_on: date = PULL_DATE) -> DimensionHistory:
    """Return the dwelling interior history, which uses gapless surrogate keys."""
    return DimensionHistory(
        lake,
        INTERIORS,
        INTERIORS.fields,
        "dwellings_interior_sur_key",
        loaded_on,
        gapless=True,
    )


def get_property_history(lake: Lake, loaded_on: date = PULL_DATE) -> DimensionHistory:
    """Return the property history, which uses stable surrogate keys that fact tables can reference."""
    return DimensionHistory(
        lake, PROPERTIES, PROPERTY_COLUMNS, "property_sur_key", loaded_on
    )


def with_property_as_of_sale(
    sale_updates: DataFrame, properties: DataFrame, property_updates: DataFrame
) -> DataFrame:
    """Join each sale's latest update to its property attributes as of the sale date. All inputs must be cleaned.

    ``origin`` gives the source of the attributes: an ``update``, the ``initial`` load, or ``none``.
    """
    property_columns = ("property_class_type_dsc", "property_zip_code", "lot_size_qty")
    sale_columns = ("sales_history_key", "property_key", "sale_day", "sale_amt")
    sales = latest_per_key(sale_updates, [SALES.key]).select(*sale_columns)
    dated_updates = property_updates.withColumn("sale_day", to_date("fetched_at"))
    versions = latest_per_key(dated_updates, ["property_key", "sale_day"]).select(
        "property_key", "sale_day", *property_columns
    )
    initial = properties.select(
        "property_key", struct(*property_columns).alias("initial")
    )

    joined = join_as_of_day(
        sales,
        versions,
        "property_key",
        "sale_day",
        spread_by=SALES.key,
        key_source=sale_updates,
    )
    joined = lookup_join(
        joined, initial, ["property_key"], spread_by=SALES.key, key_source=sale_updates
    )
    origin = when(col("version").isNotNull(), "update").when(
        col("initial").isNotNull(), "initial"
    )
    attributes = coalesce("version", "initial")
    return joined.select(
        *sale_columns,
        *[attributes[name].alias(name) for name in property_columns],
        origin.otherwise("none").alias("origin"),
    )


def _load_and_merge(history: DimensionHistory, extract: Extract) -> DataFrame:
    history.load(clean(extract.feed(history.feed), history.feed))
    history.merge(extract.updates(history.feed))
    return history.read()


def dwellings_history_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Merge updates into the SCD Type 2 dwelling interior dimension."""
    return _load_and_merge(
        get_interior_history(Lake(spark, root), run_date), Extract(spark, data_dir)
    )


def property_history_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = PULL_DATE,
) -> DataFrame:
    """Merge updates into the SCD Type 2 property dimension."""
    return _load_and_merge(
        get_property_history(Lake(spark, root), run_date), Extract(spark, data_dir)
    )


def sales_property_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sale in the update feed with its property attributes as of the sale date."""
    extract = Extract(spark, data_dir)
    return with_property_as_of_sale(
        get_valid_updates(extract.updates(SALES), SALES),
        clean(extract.feed(PROPERTIES), PROPERTIES),
        get_valid_updates(extract.updates(PROPERTIES), PROPERTIES),
    )
