"""Tests for the number of shuffles and writes when loading large tables."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from ratehouse.registry import all_queries
from ratehouse.sqltext import load_sql
from tests.support import (
    assert_same_table,
    large_table_paths,
    get_physical_plan,
    run_sql,
)


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch):
    """Run a query on its large-table code paths, verify it, and return its write and result plans."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def run_query(name):
        with large_table_paths(spark):
            plans.append(
                get_physical_plan(result_df := all_queries()[name](spark, awkward_dir))
            )
            assert_same_table(result_df.toArrow(), run_sql(awkward_dir, load_sql(name)))
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return run_query


def count_shuffles(plans, plan_fragment):
    """Return the distinct shuffle counts of the plans that contain `plan_fragment`."""
    return {plan.count("Exchange ") for plan in plans if plan_fragment in plan}


def test_batch_is_deduplicated_and_written_in_one_shuffle(plans_of):
    assert count_shuffles(plans_of("bronze_insert_only_merge"), "min(struct(") == {1}


def test_first_and_latest_records_are_aggregated_in_one_shuffle(plans_of):
    assert count_shuffles(plans_of("stream_revision_alerts"), "min(earliest") == {1}


def test_only_initial_load_shuffles_file_records_before_comparison(plans_of):
    *write_plans, _ = plans_of("backfill_in_place")
    initial_plan, incremental_plan = (
        plan for plan in write_plans if "inline(records" in plan
    )
    assert "Exchange " in initial_plan and "Exchange " not in incremental_plan
    assert "ExistingRDD" not in initial_plan + incremental_plan


def test_older_records_for_incoming_dates_use_bitmap_semi_join(plans_of):
    assert any(
        "LeftSemi, NOT ((_days" in plan for plan in plans_of("silver_incremental_load")
    )


def test_latest_records_are_aggregated_in_one_shuffle(plans_of):
    assert count_shuffles(plans_of("stream_silver_upsert"), "sum(record_count") == {1}


def test_each_batch_is_parsed_once_for_silver_and_quarantine(plans_of):
    assert (
        sum(
            "try_cast(replace(valor" in plan
            for plan in plans_of("stream_silver_upsert")
        )
        == 3
    )


def test_duplicate_key_details_use_one_shuffle_without_expand(plans_of):
    *_, result_plan = plans_of("duplicate_key_details")
    assert result_plan.count("Exchange ") == 1 and "Expand" not in result_plan


def test_bronze_compaction_partitions_by_tile(plans_of):
    assert any(
        "hashpartitioning(_tile" in plan for plan in plans_of("bronze_compaction")
    )


def test_restart_does_not_shuffle_existing_bronze_records(plans_of):
    plans = plans_of("workflow_restart")
    insert_plans = [plan for plan in plans if "valor" in plan and "_days" in plan]
    assert [plan.count("Exchange ") for plan in insert_plans] == [1]


def test_only_series_with_duplicate_dates_are_counted_per_date(plans_of):
    check_plans = [
        plan for plan in plans_of("backfill_from_folders") if "isnull(value_pct" in plan
    ]
    per_date_plans = [plan for plan in check_plans if "bit_or(_days" not in plan]
    assert (
        len(check_plans) == 3
        and len(per_date_plans) == 1
        and "LeftSemi" in per_date_plans[0]
    )


def test_rerun_compares_keys_without_shuffling_stored_values(plans_of):
    plans = plans_of("workflow_rerun_evidence")
    merge_plans = [
        plan for plan in plans if "_days" in plan and "isnull(value_pct" not in plan
    ]
    assert len(merge_plans) == 3 and not any(
        "_pct" in plan or "valor" in plan for plan in merge_plans
    )


def test_latest_records_are_selected_and_written_in_one_shuffle(plans_of):
    assert count_shuffles(
        plans_of("silver_latest_upsert"), "max(struct(ingested_at"
    ) == {1}


def test_latest_file_values_are_selected_and_written_in_one_shuffle(plans_of):
    value_plans = [
        plan for plan in plans_of("backfill_latest_wins") if "value_pct" in plan
    ]
    (dedup_plan,) = (plan for plan in value_plans if "max(struct(uploaded_at" in plan)
    assert dedup_plan.partition("Exchange ")[2].startswith("hashpartitioning(_tile")


def test_table_is_split_into_batches_without_sorted_write(plans_of, monkeypatch):
    partition_columns = set()
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        partition_columns.update(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    plans_of("stream_quality_windows")
    assert partition_columns == {"part"}


def test_index_levels_and_yearly_factors_share_one_sort(plans_of):
    (plan,) = plans_of("cumulative_index")
    assert plan.count("Sort [") == 1


def test_only_deliveries_with_duplicate_keys_are_counted_per_key(plans_of):
    monthly_plan, result_plan = plans_of("bronze_gate_report")
    assert "bit_or(_days" in monthly_plan
    assert "LeftSemi" in result_plan.partition("hashpartitioning(_tile")[2]
