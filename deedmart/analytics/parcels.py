"""Reports on deeds and parcel numbers that span multiple properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if

from deedmart.feeds import PARCEL_COLUMN
from deedmart.functions.amounts import TOTAL_TYPE
from deedmart.operators.components import connected_components
from deedmart.operators.skew import lookup_join
from deedmart.storage.scratch import materialize
from deedmart.warehouse.market import Market


def find_multi_property_sales(sales: DataFrame) -> DataFrame:
    """Find sales of multiple properties sharing a day, amount, type and zip code, and compute the overstated amount."""
    return (
        sales.groupBy("sale_day", "sale_amt", "sales_type_code", "property_zip_code")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("property_key").alias("property_count"),
            F.min("property_key").alias("first_property_key"),
        )
        .filter(col("property_count") >= 2)
        .withColumn(
            "overstated_amt",
            (col("sale_amt") * (col("sale_count") - 1)).cast(TOTAL_TYPE),
        )
    )


def group_linked_properties(links: DataFrame) -> DataFrame:
    """Group property keys that share parcel numbers, directly or transitively, into connected components.

    ``links`` pairs a ``property_key`` with a parcel number. Each key is connected to its parcel's minimum key,
    which needs one edge per link rather than all pairs. Most keys share no parcel number and never enter the graph.
    """
    links = materialize(
        links.filter(col("property_key").isNotNull())
        .select("property_key", PARCEL_COLUMN)
        .distinct()
    )
    min_keys = links.groupBy(PARCEL_COLUMN).agg(
        F.min("property_key").alias("lowest_key")
    )
    edges = materialize(
        lookup_join(links, min_keys, [PARCEL_COLUMN], spread_by="property_key")
    )
    components = materialize(
        connected_components(edges.selectExpr("property_key as a", "lowest_key as b"))
    )

    # Attribute each parcel number to its minimum key so that it is counted once per component.
    labelled_keys = materialize(
        edges.groupBy("property_key")
        .agg(count_if(col("property_key") == col("lowest_key")).alias("numbers"))
        .join(
            components.withColumnRenamed("node", "property_key"), "property_key", "left"
        )
        .withColumn("component", coalesce("component", "property_key"))
    )
    group_stats = labelled_keys.groupBy("component").agg(
        F.min("property_key").alias("group_key"),
        count("*").alias("key_count"),
        F.sum("numbers").alias("code_count"),
    )
    return lookup_join(
        labelled_keys, group_stats, ["component"], spread_by="property_key"
    ).drop("component", "numbers")


def multi_parcel_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely multi-parcel deeds, whose repeated price inflates sales totals."""
    market = Market(spark, data_dir)
    return find_multi_property_sales(
        market.with_property(market.priced_sales, "property_zip_code", how="inner")
    )


def parcel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group property keys that share parcel numbers, to show where the two join keys give different matches."""
    market = Market(spark, data_dir)
    link_cols = ("property_key", PARCEL_COLUMN)
    return group_linked_properties(
        market.sales.select(*link_cols).unionByName(
            market.properties.select(*link_cols)
        )
    )
