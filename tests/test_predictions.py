"""Tests for forecast and revision risk models: holdout accuracy and no look-ahead bias."""

import random
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest

from ratehouse.models.forecast import backtest
from ratehouse.models.queries import inflation_forecast
from tests.support import (
    MONTHS,
    create_input_df,
    instant,
    collect_sorted_rows,
    make_silver_rows,
    spelt,
)


@pytest.fixture(scope="module")
def seasonal():
    """Generate noisy seasonal series (one with a unit error), plus a constant and a short series."""
    rng = np.random.default_rng(10)
    series = {
        f"s{n:02}": (
            np.tile(rng.normal(0.4, 0.3, 12), 5) + rng.normal(0, 0.1, 60)
        ).round(2)
        for n in range(50)
    }
    series["s00"][30] *= 100
    return series | {"flat": np.ones(60), "short": series["s01"][:59]}


def run_backtest(spark, series):
    silver_df = create_input_df(spark, "silver_rates", make_silver_rows(series))
    catalog_rows = [(name, "inflation", None, None, None) for name in series]
    return collect_sorted_rows(
        backtest(silver_df, create_input_df(spark, "series_catalog", catalog_rows))
    )


def compute_relative_error(rows):
    median_abs_error = median(
        abs(float(actual) - forecast) for *_, actual, _, forecast in rows
    )
    return median_abs_error / median(
        abs(float(actual - naive)) for *_, actual, naive, _ in rows
    )


def test_forecast_captures_seasonality(spark, seasonal):
    rows = run_backtest(spark, seasonal)
    assert [
        (name, month, float(actual), float(naive))
        for name, month, actual, naive, _ in rows
    ] == [
        (name, MONTHS[idx], values[idx], values[idx - 1])
        for name, values in seasonal.items()
        if name not in ("flat", "short")
        for idx in range(48, 60)
    ]
    assert compute_relative_error(rows) < 0.5


def test_forecast_beats_naive_baseline_on_sample_data(spark, sample_dir):
    assert (
        compute_relative_error(
            collect_sorted_rows(inflation_forecast(spark, sample_dir))
        )
        <= 0.95
    )


def test_forecast_has_no_look_ahead_bias(spark, seasonal):
    def get_forecasts_through_july(series):
        rows = run_backtest(spark, series)
        return [
            forecast for _, month, *_, forecast in rows if month <= date(2024, 7, 1)
        ]

    names = [name for name in seasonal if name != "flat"]
    perturbed_series = {
        name: np.r_[seasonal[name][:54], seasonal[name][54:] + 5] for name in names
    }
    assert get_forecasts_through_july(perturbed_series) == get_forecasts_through_july(
        {name: seasonal[name] for name in names}
    )


@pytest.fixture(scope="module")
def records():
    """Generate raw observations with frequent revisions in some series. Invalid values are synthetic."""
    rng = random.Random(11)
    rows = []
    for idx in range(40):
        for month in MONTHS:
            ingested_at = instant(month.isoformat()) + timedelta(
                days=rng.randint(5, 40)
            )
            is_revised = rng.random() < (0.7 if idx % 4 == 0 else 0.05)
            values_by_offset = {
                -1: "n/a",
                0: "0.5",
                30: "0.6" if is_revised else "0,50",
                91: "0.7",
            }
            rows += [
                (
                    f"s{idx}",
                    spelt(month),
                    value,
                    "/raw/all.json",
                    ingested_at + timedelta(days=offset),
                )
                for offset, value in values_by_offset.items()
            ]
    return rows + rows[::7]


def compute_auc(rows):
    positives = np.array([risk for *_, is_revised, risk in rows if is_revised])
    negatives = np.sort([risk for *_, is_revised, risk in rows if not is_revised])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)
