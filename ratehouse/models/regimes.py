"""Detect loose, neutral and tight monetary regimes with a hidden Markov model (HMM) of the real rate.

Each pair's rates are standardised by its own median and spread. One model is fitted to all pairs,
since five years of data are too little to fit one per pair. In each Baum-Welch iteration the executors
compute the expected counts, and only their totals (about two dozen numbers) are collected to the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.analytics.real_rates import collect_real_rate_histories
from ratehouse.models.vectors import (
    group_by_length,
    unflatten_like,
    deterministic_sample,
    sum_over_batches,
)
from ratehouse.plans.monthly import pair_month_window
from ratehouse.scratch import checkpoint

log = logging.getLogger(__name__)

REGIMES = ("loose", "neutral", "tight")
# Clip scores at this many standard deviations so that a unit error is not fitted as a separate regime.
SCORE_LIMIT = 3.0
# Pairs with fewer months are scaled by the typical spread of the other pairs instead of their own.
MIN_MONTHS_FOR_SPREAD = 12
# The fit has converged when an iteration improves the log-likelihood per month by less than this.
TOLERANCE = 1e-4

_NUM_STATES = len(REGIMES)
_COUNTS_SHAPE = (_NUM_STATES + 5, _NUM_STATES)
_MIN_SPREAD = 1e-9


@dataclass(frozen=True)
class RegimeModel:
    """A Gaussian HMM with tied variance, so that the states' emissions differ only in their means."""

    start: np.ndarray
    transition: np.ndarray
    levels: np.ndarray
    variance: float
    typical_spread: float | None = None

    @classmethod
    def initial(cls, typical_spread: float | None = None) -> RegimeModel:
        transition = 0.85 * np.eye(_NUM_STATES) + 0.15 / _NUM_STATES
        levels = np.linspace(-1, 1, _NUM_STATES)
        return cls(
            np.full(_NUM_STATES, 1 / _NUM_STATES),
            transition,
            levels,
            0.5,
            typical_spread,
        )

    def scores(self, factors: np.ndarray) -> np.ndarray:
        """Return clipped robust z-scores, centred on each row's median."""
        use_typical_spread = (
            self.typical_spread and factors.shape[1] < MIN_MONTHS_FOR_SPREAD
        )
        spread = (
            self.typical_spread if use_typical_spread else _estimate_robust_std(factors)
        )
        centred = factors - np.median(factors, axis=1, keepdims=True)
        return np.clip(centred / spread, -SCORE_LIMIT, SCORE_LIMIT)

    def smooth(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Run the forward-backward algorithm.

        Returns the state posteriors by row and month, expected transition counts, and the log-likelihood.
        """
        scaled_sq_error = (scores[..., None] - self.levels) ** 2 / self.variance
        density = np.exp(-scaled_sq_error / 2) / np.sqrt(2 * np.pi * self.variance)
        forward = np.empty_like(density)
        backward = np.ones_like(density)
        evidence = np.empty(scores.shape)
        prior = self.start
        for month in range(scores.shape[1]):
            joint = prior * density[:, month]
            evidence[:, month] = joint.sum(axis=1)
            forward[:, month] = joint / evidence[:, [month]]
            prior = forward[:, month] @ self.transition
        transition_counts = np.zeros_like(self.transition)
        for month in range(scores.shape[1] - 1, 0, -1):
            weighted_backward = (
                density[:, month] * backward[:, month] / evidence[:, [month]]
            )
            backward[:, month - 1] = weighted_backward @ self.transition.T
            transition_counts += self.transition * (
                forward[:, month - 1].T @ weighted_backward
            )
        return forward * backward, transition_counts, np.log(evidence).sum()

    def count(self, histories: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """E-step: return the expected counts for a batch of pairs, which can be summed across batches."""
        counts = np.zeros(_COUNTS_SHAPE)
        for _, factors in group_by_length(histories):
            scores = self.scores(factors)
            posteriors, transition_counts, log_likelihood = self.smooth(scores)
            moments = [
                np.einsum("pms,pm->s", posteriors, scores**power) for power in range(3)
            ]
            counts[:-1] += np.vstack(
                [transition_counts, posteriors[:, 0].sum(axis=0), *moments]
            )
            counts[-1, 0] += log_likelihood
        return counts

    def refit(self, counts: np.ndarray) -> tuple[RegimeModel, float]:
        """M-step: return the re-estimated model and the current model's log-likelihood per month."""
        transition_counts, (
            start_counts,
            state_counts,
            sums,
            sq_sums,
            log_likelihood,
        ) = (counts[:_NUM_STATES], counts[_NUM_STATES:])
        # Add a pseudocount of one to each state and transition so that rare ones keep a nonzero probability.
        levels = (sums + self.levels) / (state_counts + 1)
        num_months = max(state_counts.sum(), 1)
        variance = (
            sq_sums - 2 * levels * sums + levels**2 * state_counts
        ).sum() / num_months
        model = RegimeModel(
            (start_counts + 1) / (start_counts + 1).sum(),
            (transition_counts + 1)
            / (transition_counts + 1).sum(axis=1, keepdims=True),
            levels,
            max(variance, 0.05),
            self.typical_spread,
        )
        return model, log_likelihood[0] / num_months


def detect_real_rate_regimes(
    silver: DataFrame, pairs: DataFrame, **fit_kwargs: int
) -> DataFrame:
    """Return the most likely regime, its probability and its start, per pair and month with a real rate.

    ``fit_kwargs`` is passed to :func:`fit_regimes`.
    """
    histories = checkpoint(collect_real_rate_histories(silver, pairs, least_months=1))
    model = fit_regimes(histories, **fit_kwargs)

    @F.arrow_udf("array<struct<regime:string, probability:double>>")
    def predict_regimes(factors: pa.Array) -> pa.Array:
        posteriors = np.empty((len(factors.flatten()), _NUM_STATES))
        for indices, matrix in group_by_length(factors):
            posteriors[indices] = model.smooth(model.scores(matrix))[0][
                ..., np.argsort(model.levels)
            ]
        fields = [
            pa.array(REGIMES).take(posteriors.argmax(axis=1)),
            posteriors.max(axis=1).clip(max=1),
        ]
        return unflatten_like(
            factors, pa.StructArray.from_arrays(fields, ["regime", "probability"])
        )

    regime_changed = F.col("regime") != F.lag("regime").over(pair_month_window())
    regime_since = F.max(F.expr("if(changed IS FALSE, NULL, reference_month)")).over(
        pair_month_window()
    )
    return (
        histories.withColumn("state", predict_regimes("real_factor"))
        .selectExpr(
            "pair_id", "inline(arrays_zip(reference_month, real_factor, state))"
        )
        .withColumn("real_rate_pct", (F.col("real_factor") - 1) * 100)
        .select("pair_id", "reference_month", "real_rate_pct", "state.*")
        .withColumn("changed", regime_changed)
        .withColumns(
            {"switched": F.expr("changed IS TRUE"), "regime_since": regime_since}
        )
        .drop("changed")
    )


def fit_regimes(
    histories: DataFrame, *, warm_start_pairs: int = 500, most_iterations: int = 100
) -> RegimeModel:
    """Fit the HMM, warm-starting on ``warm_start_pairs`` pairs so that few full-data iterations are needed.

    Logs a warning if the full-data fit has not converged after ``most_iterations``.
    """
    sample = deterministic_sample(histories, "real_factor", warm_start_pairs)
    factors = histories.select("real_factor")

    def run_sample_e_step(model: RegimeModel) -> np.ndarray:
        return model.count(sample)

    def run_full_e_step(model: RegimeModel) -> np.ndarray:
        return sum_over_batches(
            factors, lambda batch: model.count(batch[0]), _COUNTS_SHAPE
        )

    model = RegimeModel.initial(_geometric_mean_spread(factors))
    for e_step in (run_sample_e_step, run_full_e_step):
        prev_log_likelihood, improvement = -np.inf, np.inf
        for _ in range(most_iterations):
            model, log_likelihood = model.refit(e_step(model))
            prev_log_likelihood, improvement = (
                log_likelihood,
                log_likelihood - prev_log_likelihood,
            )
            if improvement < TOLERANCE:
                break
    if improvement >= TOLERANCE:
        log.warning(
            "The regime model has not converged after %d iterations.", most_iterations
        )
    return model


def _estimate_robust_std(factors: np.ndarray) -> np.ndarray:
    """Estimate each row's standard deviation from its 10th and 90th percentiles."""
    p10, p90 = np.percentile(factors, [10, 90], axis=1, keepdims=True)
    return np.maximum((p90 - p10) / 2.563, _MIN_SPREAD)


def _geometric_mean_spread(factors: DataFrame) -> float | None:
    """Return the geometric mean spread of the non-constant pairs that have enough months."""

    def sum_log_spreads(batch: pa.RecordBatch) -> np.ndarray:
        spreads = np.concatenate(
            [_estimate_robust_std(matrix) for _, matrix in group_by_length(batch[0])]
        )
        log_spreads = np.log(spreads[spreads > _MIN_SPREAD])
        return np.array([log_spreads.sum(), len(log_spreads)])

    eligible_factors = factors.filter(F.size("real_factor") >= MIN_MONTHS_FOR_SPREAD)
    total, count = sum_over_batches(eligible_factors, sum_log_spreads, (2,))
    return float(np.exp(total / count)) if count else None
