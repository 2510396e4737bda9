"""Tests that salting distributes hot keys across tasks without changing join results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ratehouse.operators.skew import find_hot_keys, prefilter_by_broadcast, salted_join
from tests.support import large_table_paths, collect_sorted_rows, session_settings

ROW_COUNT = 3_000


@pytest.fixture(autouse=True)
def large_tables_in_several_tasks(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with large_table_paths(spark), session_settings(spark, no_coalesce_conf):
        yield


@pytest.fixture
def many(spark):
    """Return a skewed DataFrame: a third of the keys are 0, a third null, and the rest unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(ROW_COUNT).selectExpr(key_expr, "id")


@pytest.fixture
def few(spark):
    return spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "-id AS label")


def get_max_rows_per_task(df):
    rows = df.select("*", F.spark_partition_id().alias("task")).collect()
    return max(Counter(row.task for row in rows).values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(many, few, how):
    assert collect_sorted_rows(
        salted_join(many, few, ["key"], how)
    ) == collect_sorted_rows(many.join(few, "key", how))


def test_salted_join_balances_partitions(many, few):
    assert get_max_rows_per_task(many.join(few, "key", "left")) > ROW_COUNT / 3
    assert (
        get_max_rows_per_task(salted_join(many, few, ["key"], "left")) < ROW_COUNT / 5
    )


def test_salted_join_rejects_full_outer_join(many, few):
    with pytest.raises(ValueError, match="full"):
        salted_join(many, few, ["key"], "full")


def test_find_hot_keys_returns_only_skewed_keys(many, few):
    assert collect_sorted_rows(find_hot_keys(many, ["key"]), "key") == [(0,), (None,)]
    assert find_hot_keys(few, ["key"]) is None


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert (
        find_hot_keys(spark.range(ROW_COUNT).selectExpr("id % 100 AS key"), ["key"])
        is None
    )


def test_left_join_salts_small_left_side_that_cannot_be_broadcast(spark, many):
    large_df = spark.range(0, 100 * ROW_COUNT, 2).selectExpr(
        "id AS key", "-id AS label"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        assert (
            get_max_rows_per_task(salted_join(many, large_df, ["key"], "left"))
            < ROW_COUNT / 5
        )


def test_broadcast_prefilter_is_skipped_for_large_filter_table(many, few):
    assert prefilter_by_broadcast(many, few.select("key")) is many
