"""Tests for published rate calculations and for gold table refresh and repair."""

import math
import random
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from ratehouse.functions.rates import published_real_rate
from ratehouse.plans import gold
from ratehouse.plans.reconciliation import compare_gold, repair_gold
from ratehouse.plans.tables import GOLD
from tests.support import (
    MONTHS,
    create_input_df,
    instant,
    collect_sorted_rows,
    make_silver_rows,
)


@pytest.fixture
def pairs(spark):
    return create_input_df(
        spark, "series_pairs", [(1, "rate", "prices"), (2, "other", "other")]
    )


def compute_real_rates(spark, pairs, rows):
    gold_df = gold.compute_monthly_real_interest(
        create_input_df(spark, "silver_rates", rows), pairs
    )
    return collect_sorted_rows(gold_df.drop("pair_id"))


def make_observation(series_name, reference_date, value):
    return (
        series_name,
        reference_date,
        Decimal(value),
        f"/raw/{series_name}.json",
        instant("2025-01-01"),
    )


def test_real_rate_uses_stepwise_rounding(spark):
    def reference_real_rate(interest, inflation):
        if inflation == -100:
            return None
        with localcontext(prec=60, rounding=ROUND_HALF_UP):
            rate = ((1 + interest / 100) / (1 + inflation / 100) - 1) * 100
            for scale in (13, 12, 10, 8):
                rate = round(rate, scale)
        return rate if abs(rate) < 10**10 else None

    rng = random.Random(4)
    values = [Decimal(rng.randint(-(10**8), 10**8)).scaleb(-8) for _ in range(70)]
    values += map(
        Decimal, ["0", "-100", "-99.99999999", "-999.99", "9999999999.99999999"]
    )
    inputs = [(interest, inflation) for interest in values for inflation in values]
    df = spark.createDataFrame(inputs, "a decimal(18,8), b decimal(18,8)")
    actual = collect_sorted_rows(df.withColumn("rate", published_real_rate("a", "b")))
    assert actual == sorted((*row, reference_real_rate(*row)) for row in inputs)


def test_averages_daily_interest_and_drops_unmatched_months(spark, pairs):
    rows = [
        make_observation("rate", date(2020, 1, 2), "-0.00000001"),
        make_observation("rate", date(2020, 1, 31), "-0.00000002"),
        make_observation("rate", date(2020, 2, 3), "1"),
        make_observation("prices", date(2020, 1, 15), "0"),
        make_observation("prices", date(2020, 3, 1), "1"),
    ]
    mean = Decimal("-0.00000002")
    assert compute_real_rates(spark, pairs, rows) == [
        (date(2020, 1, 1), mean, 0, mean, 0)
    ]


def test_compounding_window_starts_partial_and_spans_gaps(spark, pairs):
    months = MONTHS[:5] + MONTHS[9:18]
    rows = make_silver_rows({"rate": [100] * 14, "prices": [0] * 14}, months)
    compounded_rates = [row[-1] for row in compute_real_rates(spark, pairs, rows)]
    assert compounded_rates == [
        100 * (2 ** min(count, 12) - 1) for count in range(1, 15)
    ]


def test_compounding_skips_non_positive_factors(spark, pairs):
    rows = make_silver_rows({"rate": [-100, 10, -250, 10], "prices": [0] * 4})
    assert [row[-1] for row in compute_real_rates(spark, pairs, rows)] == [
        None,
        10,
        10,
        21,
    ]


def test_compounding_is_accurate_to_eight_decimals_until_overflow(spark):
    rng = random.Random(7)
    extremes = [-99.9999999, -99.7, -50, 0.3, 80, 900, 33233.33333333, 9999999999]
    rates = [rng.choice(extremes) * rng.uniform(0.999999, 1) for _ in range(1_000)]
    histories = [rng.choices(rates, k=14) for _ in range(200)]
    histories += [[33233.33333333] * 3, [9999999999] * 6 + [-99.9999999] * 6]
    series = {f"rate{idx}": values for idx, values in enumerate(histories)}
    pairs = create_input_df(
        spark, "series_pairs", [(n, name, "zero") for n, name in enumerate(series)]
    )
    silver_df = create_input_df(
        spark, "silver_rates", make_silver_rows(series | {"zero": [0] * 14})
    )

    factors = defaultdict(list)
    with localcontext(prec=250, rounding=ROUND_HALF_UP):
        for pair_id, *_, rate, actual in collect_sorted_rows(
            gold.compute_monthly_real_interest(silver_df, pairs)
        ):
            factors[pair_id].append(round(1 + rate / 100, 9))
            expected = (math.prod(factors[pair_id][-12:]) - 1) * 100
            assert (
                actual is None
                if expected >= 10**10
                else abs(actual - expected) <= Decimal("1e-8")
            )


def test_refresh_uses_silver_only_for_changed_months(spark, pairs):
    initial_rows = make_silver_rows(
        {"rate": [1] * 60, "prices": [0] * 60, "other": [1] * 60}
    )
    gold_df = gold.compute_monthly_real_interest(
        create_input_df(spark, "silver_rates", initial_rows), pairs
    )
    changed_rows = [
        make_observation("rate", date(year, 3, 9), "7") for year in (2020, 2024)
    ]
    # Use different silver values to expose any month that is recomputed unnecessarily.
    silver_rows = (
        make_silver_rows({"rate": [2] * 60, "prices": [0] * 60, "other": [2] * 60})
        + changed_rows
    )

    input_dfs = (
        create_input_df(spark, "silver_rates", rows)
        for rows in (silver_rows, changed_rows)
    )
    changes_df = gold.compute_gold_changes(gold_df, *input_dfs, pairs)
    assert collect_sorted_rows(changes_df, *GOLD.key, "interest_avg_month_pct") == [
        (1, month, 4.5 if month.month == 3 else 1)
        for month in MONTHS[2:14] + MONTHS[50:]
    ]


def test_refresh_writes_only_affected_rows(spark, warehouse, pairs):
    initial_rows = make_silver_rows(
        {"rate": range(60), "prices": [0.5] * 59, "other": [1] * 60}
    )
    changed_rows = [
        make_observation("rate", date(2020, 3, 9), "7"),
        make_observation("prices", date(2022, 1, 31), "0.6"),
        make_observation("prices", date(2024, 12, 1), "0.7"),
    ]
    table = warehouse.table(GOLD)
    gold.rebuild_gold(
        table, create_input_df(spark, "silver_rates", initial_rows), pairs
    )
    gold_snapshot = set(collect_sorted_rows(table.read()))

    silver_df = create_input_df(spark, "silver_rates", initial_rows + changed_rows)
    changes_df = gold.refresh_gold(
        table, silver_df, create_input_df(spark, "silver_rates", changed_rows), pairs
    )

    expected_actions = dict.fromkeys(MONTHS[2:14] + MONTHS[25:36], "update")
    expected_actions |= {date(2022, 1, 1): "delete", date(2024, 12, 1): "insert"}
    assert (
        dict(collect_sorted_rows(changes_df, "reference_month", "action"))
        == expected_actions
    )
    assert (
        len(gold_snapshot - set(collect_sorted_rows(table.read())))
        == len(expected_actions) - 1
    )
    rebuilt_df = gold.compute_monthly_real_interest(silver_df, pairs)
    assert collect_sorted_rows(table.read(), *gold.GOLD_COLUMNS) == collect_sorted_rows(
        rebuilt_df
    )


def test_repair_leaves_only_current_and_unsupported_months(spark, warehouse, pairs):
    initial_rows = make_silver_rows(
        {"rate": [1] * 20, "prices": [0] * 20, "other": [1]}
    )
    updated_rows = make_silver_rows({"rate": [2] + [1] * 20, "prices": [0] * 21})
    table = warehouse.table(GOLD)
    silver_df = create_input_df(spark, "silver_rates", updated_rows)
    gold.rebuild_gold(
        table, create_input_df(spark, "silver_rates", initial_rows), pairs
    )
    gold_snapshot = set(collect_sorted_rows(table.read()))

    def count_by_status(report_df):
        return dict(collect_sorted_rows(report_df.groupBy("status").count()))

    mismatch_counts = {"stale_month": 1, "stale_window": 11, "missing": 1}
    reconcile_args = silver_df, pairs, None
    assert count_by_status(repair_gold(table, *reconcile_args)) == mismatch_counts | {
        "current": 8,
        "unsupported": 1,
    }
    assert count_by_status(compare_gold(table.read(), *reconcile_args)) == {
        "current": 21,
        "unsupported": 1,
    }
    assert len(gold_snapshot & set(collect_sorted_rows(table.read()))) == 8 + 1
