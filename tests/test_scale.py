"""Scalability tests for data skew, query plans and shared storage."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersift import workspace
from ordersift.operators import joins
from ordersift.operators.frequencies import get_top_values
from ordersift.operators.histograms import histograms
from ordersift.operators.ranking import top_k, with_previous_value
from ordersift.orders import validate_orders, get_valid_orders
from ordersift.plans.order_profiles import profile_by_customer
from ordersift.plans.quality import count_cast_failures
from ordersift.queries.profiles_sql import PROFILE_PER_CUSTOMER
from ordersift.sources.storage import qualify_path
from ordersift.sources.tables import read_table, repartition_small_input
from tests.builders import make_df
from tests.comparison import assert_matches_sql, get_query_plan, collect_sorted


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 != 0 THEN 1 + id % 96 END AS k"
    return spark.range(8000, numPartitions=16).selectExpr("id", key_expr)


@pytest.fixture
def nothing_is_small(monkeypatch, set_conf) -> None:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 250)
    set_conf("spark.sql.adaptive.enabled", False)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, nothing_is_small, how):
    lookup_rows = [(0, "a"), (0, "b"), (None, "none"), (5, "c"), (1000, "unused")]
    lookup_df = make_df(spark, lookup_rows, "k bigint, label string")
    expected_df = skewed.join(
        lookup_df.toDF("other", "label"), F.expr("k <=> other"), how
    ).drop("other")
    assert collect_sorted(
        joins.join_lookup(skewed, lookup_df, ["k"], how)
    ) == collect_sorted(expected_df)


def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, nothing_is_small
):
    joined_df = joins.join_lookup(skewed, spark.range(97).toDF("k"), ["k"])
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert partition_counts_df.agg(F.max("count")).first()[0] < 2000


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    plan = get_query_plan(joins.join_lookup(skewed, spark.range(97).toDF("k"), ["k"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_previous_values_propagate_across_partitions(skewed, nothing_is_small):
    rng = random.Random(2)
    has_value = F.col("id").isin(rng.sample(range(8000), 5) + list(range(1, 8000, 14)))
    df = skewed.dropna().withColumn("value", F.when(has_value, F.col("id")))
    preceding_window = (
        Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "previous", F.last("value", ignorenulls=True).over(preceding_window)
    )
    actual_df = with_previous_value(df, ["k"], ["id"], "value", "previous")
    assert collect_sorted(actual_df, *expected_df.columns) == collect_sorted(
        expected_df
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_ranks_rows_of_hot_key(skewed, k):
    actual_df = top_k(skewed, ["k"], [F.desc("id")], k).filter("k = 0")
    assert sorted(collect_sorted(actual_df, "place", "id")) == [
        (n, 8000 - 2 * n) for n in range(1, k + 1)
    ]


def test_profile_matches_sql_for_large_and_small_customers(spark, awkward_tables):
    profile_df = profile_by_customer(
        read_table(spark, awkward_tables, "raw_orders"), most_gathered=3
    )
    assert_matches_sql(profile_df, PROFILE_PER_CUSTOMER, awkward_tables)


def test_top_values_are_limited_per_partition_before_shuffle(spark, sample_tables):
    plan = get_query_plan(
        get_top_values(read_table(spark, sample_tables, "order_sheet"), ["city"])
    )
    assert "partial_count" in plan and "row_number(), 10, Partial" in plan
    assert "ReadSchema: struct<city:string>" in plan


def test_validation_uses_single_scan_and_casts_each_field_once(spark, sample_tables):
    raw_df = read_table(spark, sample_tables, "raw_orders")
    for df in (
        get_valid_orders(raw_df),
        validate_orders(raw_df).filter("verdict = 'rejected'"),
    ):
        plan = get_query_plan(df)
        assert "Exchange" not in plan and "Python" not in plan
        assert len(re.findall(r"try_cast\(sales#", plan)) == 1
    assert re.search(
        r"PushedFilters: .*In\(region", get_query_plan(get_valid_orders(raw_df))
    )


def test_reports_prune_unused_columns(spark, sample_tables):
    raw_df = read_table(spark, sample_tables, "raw_orders")
    assert "product_name" not in get_query_plan(
        validate_orders(raw_df).groupBy("verdict").count()
    )
    assert "customer_id" not in get_query_plan(count_cast_failures(raw_df))


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(10**6)
    large_df = spark.range(10**13)
    assert "Exchange" in get_query_plan(
        repartition_small_input(small_df)
    ) and "Exchange" not in get_query_plan(repartition_small_input(large_df))


def test_histograms_use_single_scan_after_computing_bin_edges(spark, sample_tables):
    plan = get_query_plan(histograms(read_table(spark, sample_tables, "order_sheet")))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1


def test_intermediate_results_are_materialized_in_shared_directory(spark):
    shared_dir = qualify_path(spark, workspace.shared_folder(spark))
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        qualify_path(spark, file).startswith(shared_dir) for file in files
    )


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
