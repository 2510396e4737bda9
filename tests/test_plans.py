"""Tests for the physical plan properties that determine query cost on large tables."""

import re

import pytest

from ratehouse.registry import all_queries
from tests.support import get_physical_plan, session_settings

QUERIES = all_queries()

# Expected shuffles per query, assuming its lookup tables are small enough to broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    "typed_observations": 0,
    "validate_raw_files": 0,
    "expected_files_check": 1,
    "monthly_mean": 1,
    "rolling_compound_by_series": 1,
    "cumulative_index": 1,
    "daily_forward_fill": 1,
    "rate_plateaus": 1,
    "benchmark_spread": 1,
    "inflation_seasonal_adjustment": 1,
    "outlier_observations": 1,
    "audit_sample": 1,
    "real_interest_monthly": 2,
    "real_rate_calendar_windows": 2,
    "real_return_by_period": 2,
    "negative_real_rate_spells": 2,
    "real_drawdown": 2,
    "lagged_correlation": 2,
    "interest_response_fit": 2,
    "gold_lineage": 2,
    "pair_month_faults": 2,
    "bronze_gate_report": 2,
    "layer_reconciliation": 2,
}


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_plan_has_expected_shuffles_and_no_expensive_operators(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


def test_gold_scans_silver_once_with_column_pruning(spark, sample_dir):
    plan = get_physical_plan(QUERIES["real_interest_monthly"](spark, sample_dir))
    scans = [
        re.sub(r"#\d+L?", "", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)]", plan)
    ]
    assert sorted(scans) == [
        "pair_id,interest_series,inflation_series",
        "series_name,reference_date,value_pct",
    ]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("benchmark_spread", "EqualTo(series_name,policy_rate)"),
        ("real_drawdown", "GreaterThan(value_pct,-100"),
    ],
)
def test_predicates_are_pushed_down(spark, sample_dir, name, pushed):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in get_physical_plan(QUERIES[name](spark, sample_dir))
