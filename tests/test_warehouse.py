"""Tests for stored tables: merges, partition reuse, and snapshot isolation for readers."""

import shutil
from dataclasses import replace

import pytest

from ratehouse.operators.quality import DataQualityError
from ratehouse.plans.config import Config
from ratehouse.plans.upkeep import compact_small_folders, find_unused_folders
from ratehouse.sources.warehouse import TableSpec
from tests.support import collect_sorted_rows

RATES = TableSpec("rates", "year int, name string, value int", ("year", "name"), "year")
INITIAL_ROWS = [(2023, "a", 1), (2024, "a", 2), (2024, "b", 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), RATES.columns).coalesce(
        1
    )


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table(RATES)
    table.stage_replace(rows(*INITIAL_ROWS)).publish()
    return table


@pytest.mark.parametrize("name", ["", "1st", "a-b", "a.b", "a`b", "a b", "a\n", "é"])
def test_rejects_invalid_identifiers(warehouse, name):
    with pytest.raises(ValueError, match="catalog name"):
        Config(name, "rates")
    with pytest.raises(ValueError, match="schema name"):
        Config("spark_catalog", name)
    with pytest.raises(ValueError, match="table name"):
        warehouse.table(replace(RATES, name=name))


def test_missing_table_is_created_empty(spark, warehouse):
    df = spark.table(warehouse.table(RATES).name)
    assert df.dtypes == [("year", "int"), ("name", "string"), ("value", "int")]
    assert df.isEmpty()


def test_insert_adds_new_keys_without_rewriting_files(table, rows):
    original_files = set(table.read().inputFiles())
    change = table.stage_insert(rows((2024, "b", 30), (2024, "c", 40), (2025, "a", 50)))
    change.publish()
    assert collect_sorted_rows(table.read()) == [
        *INITIAL_ROWS,
        (2024, "c", 40),
        (2025, "a", 50),
    ]
    assert collect_sorted_rows(change.counts()) == [(2, 1)]
    assert original_files < set(table.read().inputFiles())


def test_upsert_rewrites_only_affected_partitions(table, rows):
    original_files = table.read([2023]).inputFiles()
    change = table.stage_upsert(rows((2024, "b", 30), (2024, "c", 40), (2025, "a", 50)))
    change.publish()
    assert collect_sorted_rows(table.read()) == [
        *INITIAL_ROWS[:2],
        (2024, "b", 30),
        (2024, "c", 40),
        (2025, "a", 50),
    ]
    assert collect_sorted_rows(change.counts()) == [(2, 1)]
    assert table.read([2023]).inputFiles() == original_files


def test_view_is_readable_after_deleting_unused_folders(spark, warehouse, table, rows):
    table.stage_upsert(rows((2024, "b", 30))).publish()
    for folder in list(find_unused_folders(warehouse)):
        shutil.rmtree(folder.removeprefix("file:"))
    assert collect_sorted_rows(spark.table(table.name)) == [
        *INITIAL_ROWS[:2],
        (2024, "b", 30),
    ]


def test_upsert_can_delete_all_rows_in_partition(spark, table, rows):
    table.stage_upsert(rows(), removed=rows((2023, "a", None))).publish()
    assert collect_sorted_rows(spark.table(table.name)) == INITIAL_ROWS[1:]


def test_staged_change_is_not_visible_until_published(spark, warehouse, table, rows):
    old_snapshot_df = table.read()
    change = table.stage_replace(rows((2024, "z", 9)))
    assert collect_sorted_rows(spark.table(table.name)) == INITIAL_ROWS
    change.publish()
    assert collect_sorted_rows(spark.table(table.name)) == [(2024, "z", 9)]
    assert collect_sorted_rows(old_snapshot_df) == INITIAL_ROWS
    assert [folder[-4:] for folder in find_unused_folders(warehouse)] == [
        "2023",
        "2024",
    ]


@pytest.mark.parametrize("stage", ["stage_insert", "stage_upsert", "stage_replace"])
def test_staging_rejects_duplicate_keys(table, rows, stage):
    with pytest.raises(DataQualityError, match="rates`: duplicate_keys"):
        getattr(table, stage)(rows((2024, "c", 1), (2024, "c", 2)))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_all_table_handles_read_latest_published_snapshot(warehouse, table, rows):
    warehouse.table(RATES).stage_insert(rows((2025, "a", 2))).publish()
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (2025, "a", 2)]


def test_small_folders_are_compacted_only_on_request(table, rows):
    new_rows = [(2024, name, 0) for name in "cd"]
    for row in new_rows:
        table.stage_insert(rows(row)).publish({"stream": 7})
    assert len(table.snapshot().folders) == 4
    assert compact_small_folders(table, least_folders=3) == [2024]
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS + new_rows
    assert (len(table.snapshot().folders), table.snapshot().last_batches) == (
        2,
        {"stream": 7},
    )


def test_table_data_persists_after_schema_is_dropped(spark, config, rows, tmp_path):
    config = replace(config, location=str(tmp_path / "rate tables"))
    config.warehouse(spark).table(RATES).stage_insert(rows(*INITIAL_ROWS)).publish()
    spark.sql(f"DROP SCHEMA {config.schema} CASCADE")
    assert (
        collect_sorted_rows(spark.table(config.warehouse(spark).table(RATES).name))
        == INITIAL_ROWS
    )
