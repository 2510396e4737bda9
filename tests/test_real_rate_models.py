"""Tests for the real interest rate trend and regime models."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from ratehouse.models.queries import real_rate_regimes, real_rate_trend
from ratehouse.models.regimes import REGIMES, RegimeModel, detect_real_rate_regimes
from ratehouse.models.trend import hodrick_prescott
from ratehouse.sqltext import load_sql
from tests.support import (
    create_input_df,
    collect_sorted_rows,
    run_sql,
    make_silver_rows,
)


def compute_reference_histories(data_dir, min_months):
    """Return the real factors by month for each pair with at least `min_months` months."""
    histories = defaultdict(dict)
    for row in (
        run_sql(data_dir, load_sql("real_months"))
        .sort_by("reference_month")
        .to_pylist()
    ):
        histories[row["pair_id"]][row["reference_month"]] = row["real_factor"]
    return {
        pair_id: h for pair_id, h in sorted(histories.items()) if len(h) >= min_months
    }


def test_trend_matches_dense_solver(spark, awkward_dir):
    expected = []
    for pair_id, history in compute_reference_histories(awkward_dir, 24).items():
        factors = np.array(list(history.values()))
        second_diff = np.diff(np.eye(len(factors)), 2, axis=0)
        trend = np.linalg.solve(
            np.eye(len(factors)) + 14_400 * second_diff.T @ second_diff, factors
        )
        expected += [
            (
                pair_id,
                month,
                *(pytest.approx(v, rel=1e-7) for v in (factor, level, factor / level)),
            )
            for month, factor, level in zip(history, factors, trend)
        ]
    assert collect_sorted_rows(real_rate_trend(spark, awkward_dir)) == expected


def test_hodrick_prescott_preserves_linear_series():
    linear_series = np.array([np.linspace(0.9, 1.1, 500), np.ones(500)])
    assert hodrick_prescott(linear_series, 14_400) == pytest.approx(
        linear_series, abs=1e-10
    )


def test_regime_probabilities_match_sum_over_all_paths():
    model = RegimeModel.initial()
    scores = np.array([-1.2, -0.4, 0.3, 2.0, 0.9])
    density = np.exp(-((scores[:, None] - model.levels) ** 2) / (2 * model.variance))
    weights = np.zeros_like(density)
    months = np.arange(len(scores))
    for path in map(np.array, product(range(len(REGIMES)), repeat=len(scores))):
        transition_prob = model.transition[path[:-1], path[1:]].prod()
        weights[months, path] += (
            model.start[path[0]] * transition_prob * density[months, path].prod()
        )

    posteriors, _, _ = model.smooth(scores[None])
    assert posteriors[0] == pytest.approx(weights / weights.sum(axis=1, keepdims=True))


def test_recovers_regimes_from_synthetic_data(spark):
    rng = np.random.default_rng(9)
    true_states = [
        np.repeat(rng.permutation(3), rng.permutation([17, 20, 23])) for _ in range(20)
    ]
    series = {
        f"rate{pair_id}": rng.uniform(-1, 1)
        + rng.uniform(0.1, 2) * rng.normal(states, 0.3)
        for pair_id, states in enumerate(true_states)
    }
    silver_df = create_input_df(
        spark, "silver_rates", make_silver_rows(series | {"prices": [0.3] * 60})
    )
    pairs_df = create_input_df(
        spark, "series_pairs", [(n, f"rate{n}", "prices") for n in range(20)]
    )

    actual = collect_sorted_rows(
        detect_real_rate_regimes(silver_df, pairs_df),
        "pair_id",
        "reference_month",
        "regime",
    )
    labels = np.array([REGIMES.index(regime) for *_, regime in actual])
    assert np.mean(labels == np.concatenate(true_states)) > 0.95


def test_labels_short_histories_and_logs_non_convergence(spark, caplog):
    series = {
        "long": [0, 1, 2] * 20,
        "one": [5],
        "calm": [5, 5.001, 5.002],
        "prices": [0] * 60,
    }
    silver_df = create_input_df(spark, "silver_rates", make_silver_rows(series))
    pairs_df = create_input_df(
        spark, "series_pairs", [(n, name, "prices") for n, name in enumerate(series)]
    )
    regimes_df = detect_real_rate_regimes(
        silver_df, pairs_df, most_iterations=1
    ).filter("pair_id IN (1, 2)")
    assert collect_sorted_rows(regimes_df, "regime") == [("neutral",)] * 4
    assert "has not converged" in caplog.text


def test_assigns_regime_to_every_month_and_tracks_switch_dates(spark, awkward_dir):
    actual = collect_sorted_rows(real_rate_regimes(spark, awkward_dir))
    histories = compute_reference_histories(awkward_dir, 1)
    assert [row[:2] for row in actual] == [
        (p, m) for p, months in histories.items() for m in months
    ]

    state_by_pair = {}
    for pair_id, month, rate, regime, probability, switched, regime_start in actual:
        assert rate == pytest.approx(
            (histories[pair_id][month] - 1) * 100, rel=1e-9, abs=1e-9
        )
        assert 1 / len(REGIMES) <= probability <= 1
        prev_regime, prev_start = state_by_pair.get(pair_id, (regime, month))
        assert (switched, regime_start) == (
            (False, prev_start) if regime == prev_regime else (True, month)
        )
        state_by_pair[pair_id] = regime, regime_start
