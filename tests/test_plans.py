"""Tests for the query plan properties that determine whether a job scales to large data."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from deedmart.analytics.activity import sales_seasonality
from deedmart.analytics.ownership import find_resales
from deedmart.archive.scans import feed_pages_decode
from deedmart.feeds import SALES
from deedmart.operators.skew import (
    join_many_to_many,
    lookup_join,
    repartition_across_cores,
)
from deedmart.plans.ingest import sales_feed_scan
from deedmart.plans.load import elt_from_working_zone
from deedmart.sources.extract import PULL_DATE, Extract
from deedmart.sources.objects import zone_objects
from deedmart.storage.commits import CommittedTable
from deedmart.storage.parquet import write_parquet
from deedmart.storage.scratch import materialize
from deedmart.storage.zones import WORKING
from deedmart.warehouse.calendar import build_date_dimension
from deedmart.warehouse.fact import build_sales_tables
from deedmart.warehouse.market import Market
from tests.scaling import with_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_report_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(sales_seasonality(spark, small_dir))
    read_schema = "feed_pos:bigint,sales_history_key:bigint,real_estate_property_code:string,sale_date:string"
    assert f"ReadSchema: struct<{read_schema}>" in plan
    assert "row_number(), 1, Partial" in plan


def test_paged_scan_pushes_down_date_filter(spark, small_dir, plan_of):
    plan = plan_of(sales_feed_scan(spark, small_dir))
    assert "GreaterThan(sale_date,1980-01-01)" in plan
    assert "sale_note" not in plan and "SinglePartition" not in plan


def test_zone_objects_pushes_down_key_prefix_filter(spark, small_dir, plan_of):
    plan = plan_of(
        zone_objects(Extract(spark, small_dir).objects(), WORKING, SALES, PULL_DATE)
    )
    assert "StringStartsWith(object_key,Working_Zone/2025-01-01/sales/)" in plan


def test_fact_table_shuffles_cleaned_sales_once_and_avoids_single_partition(
    spark, small_dir, plan_of
):
    market = Market(spark, small_dir)
    tables = build_sales_tables(
        materialize(market.sales),
        build_date_dimension(market.extract.calendar()),
        PULL_DATE,
    )
    fact_plan = plan_of(tables["fact_sales"])
    dim_plan = plan_of(tables["dim_sales_type"])
    fact_shuffles, dim_shuffles = (
        Counter(re.findall(r"hashpartitioning\((\w+)", plan))
        for plan in (fact_plan, dim_plan)
    )
    assert fact_shuffles - dim_shuffles == {"_block": 1, "sale_date": 1}
    assert "SinglePartition" not in fact_plan


def test_committed_table_key_lookup_semi_joins_each_scan_before_shuffle(
    spark, lake, plan_of
):
    table = CommittedTable(spark, lake.path("t"), "id bigint, text string", ["id"])
    for batch_id in range(3):
        table.commit(
            spark.range(5_000).selectExpr("id", "md5(string(id)) as text"), batch_id
        )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan_tree = plan_of(table.read(among=spark.range(3))).partition("\n\n")[0]
    operators = re.findall(r"\b(Exchange|LeftSemi|Scan parquet)", plan_tree)
    assert {
        parent for parent, child in pairwise(operators) if child == "Scan parquet"
    } == {"LeftSemi"}


def test_lookup_join_avoids_skew_when_lookup_size_is_underestimated(spark):
    df = spark.range(240_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 30000) as k"
    )
    lookup_df = materialize(
        spark.range(30_000).selectExpr(
            "id as k", "repeat('compresses well ', 30) as text"
        )
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined_df = lookup_join(
            df, lookup_df.dropDuplicates(["k"]), ["k"], spread_by="id"
        )
        counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("k", "task")
            .agg(F.max("text"), F.count("*"))
        )
        assert max(size for *_, size in counts_df.collect()) < 1.5 * 80_000 / 8


def test_find_resales_distributes_hot_property_key_across_partitions(spark):
    sales_df = spark.range(240_000).selectExpr(
        "id as feed_pos",
        "id as sales_history_key",
        "if(id % 3 = 0, -1, id div 30) as property_key",
        "date_add(date '2000-01-01', int(id % 500)) as sale_day",
        "1.0 as sale_amt",
    )
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = count_rows_per_partition(find_resales(sales_df))
    assert sum(partition_sizes) == 240_000 - 8_001
    assert max(partition_sizes) < 1.5 * 240_000 / 8


@pytest.mark.parametrize("hot_rows", [(1_000, 1_000), (3, 100_000)])
def test_many_to_many_join_balances_partitions_with_hot_key_on_either_side(
    spark, hot_rows
):
    left_df, right_df = (
        spark.range(-count, 500).selectExpr("greatest(id, -1) as k", f"id as {name}")
        for count, name in zip(hot_rows, "ab", strict=True)
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = count_rows_per_partition(
            join_many_to_many(left_df, right_df, ["k"], ("a", "b"))
        )
    assert sum(partition_sizes) == hot_rows[0] * hot_rows[1] + 500
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 8


def test_decoding_pages_does_not_shuffle_body_column(
    spark, small_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("deedmart.operators.skew.MIN_BYTES_PER_CORE", 0)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in plan_of(feed_pages_decode(spark, small_dir))


def test_loading_stored_objects_does_not_shuffle_body_column(
    spark, small_dir, monkeypatch
):
    plans = []

    def capture_plan_and_write(df: DataFrame, *args) -> None:
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        write_parquet(df, *args)

    monkeypatch.setattr(
        "deedmart.storage.scratch.write_parquet", capture_plan_and_write
    )
    elt_from_working_zone(spark, small_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert (
        shuffle_inputs
        and "body#" in "".join(plans)
        and "body#" not in "".join(shuffle_inputs)
    )


def test_repartition_across_cores_applies_only_to_small_inputs(spark):
    small_df = spark.range(10_000, numPartitions=1)
    large_df = spark.range(10**10)
    assert (
        len(count_rows_per_partition(repartition_across_cores(small_df, "id")))
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_across_cores(large_df, "id") is large_df
