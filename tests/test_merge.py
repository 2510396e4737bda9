import pytest
from pyspark.sql import functions as F

from ratehouse.operators import merge
from tests.support import get_physical_plan, collect_sorted_rows

TABLE_SCHEMA = "name string, day int, value int"
KEY_COLUMNS = ("name", "day")


@pytest.fixture
def target(spark):
    return spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 20), ("b", None, 30)], TABLE_SCHEMA
    )


@pytest.fixture
def source(spark):
    return spark.createDataFrame(
        [("A", 1, 1), ("a", 2, 2), ("b", None, 3)], TABLE_SCHEMA
    )


def test_insert_only_preserves_existing_rows(target, source):
    merged_df = merge.merge_insert_only(target, source, KEY_COLUMNS)
    assert collect_sorted_rows(merged_df) == [
        ("A", 1, 1),
        ("a", 1, 10),
        ("a", 2, 20),
        ("b", None, 30),
    ]
    assert collect_sorted_rows(
        merge.merge_insert_only(merged_df, source, KEY_COLUMNS)
    ) == collect_sorted_rows(merged_df)


def test_upsert_updates_matched_rows_and_keeps_unmatched_rows(target, source):
    merged_df = merge.upsert(target, source, KEY_COLUMNS)
    assert collect_sorted_rows(merged_df) == [
        ("A", 1, 1),
        ("a", 1, 10),
        ("a", 2, 2),
        ("b", None, 3),
    ]
    assert collect_sorted_rows(
        merge.upsert(merged_df, source, KEY_COLUMNS)
    ) == collect_sorted_rows(merged_df)


@pytest.mark.parametrize("source_rows", [None, 3])
def test_merge_aggregate_combines_target_and_source_rows(target, source, source_rows):
    def sum_by_key(df):
        return df.groupBy(*KEY_COLUMNS).agg(F.sum("value").alias("value"))

    merged_df = merge.merge_aggregate(
        target, source, KEY_COLUMNS, sum_by_key, source_rows
    )
    assert collect_sorted_rows(merged_df) == [
        ("A", 1, 1),
        ("a", 1, 10),
        ("a", 2, 22),
        ("b", None, 33),
    ]


@pytest.mark.parametrize("part", [merge.unseen, merge.untouched])
def test_source_is_broadcast_only_when_known_to_be_small(target, source, part):
    broadcast_df = part(target, source, KEY_COLUMNS, source_rows=3)
    assert "Exchange hashpartitioning" not in get_physical_plan(broadcast_df)
    for source_rows in (None, merge.MOST_BROADCAST_ROWS + 1):
        shuffled_df = part(target, source, KEY_COLUMNS, source_rows)
        assert "Broadcast" not in get_physical_plan(shuffled_df)
        assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)


def test_upsert_requires_key_columns(target, source):
    with pytest.raises(ValueError, match="key"):
        merge.upsert(target, source, [])


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 1, 4), ("a", 2, 1), ("a", 2, 2)], TABLE_SCHEMA
    )
    assert collect_sorted_rows(merge.first_per_key(df, ["name"], ["day"])) == [
        ("a", 1, 4)
    ]
    assert collect_sorted_rows(merge.last_per_key(df, ["name"], ["day"])) == [
        ("a", 2, 2)
    ]
