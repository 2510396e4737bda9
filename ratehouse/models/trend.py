"""The Hodrick-Prescott trend of each pair's monthly real factor."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.analytics.real_rates import collect_real_rate_histories
from ratehouse.models.vectors import group_by_length, unflatten_like

# The conventional smoothing parameter (lambda) for monthly data.
MONTHLY_SMOOTHING = 14_400


def compute_real_trend(
    silver: DataFrame,
    pairs: DataFrame,
    smoothing: float = MONTHLY_SMOOTHING,
    min_months: int = 24,
) -> DataFrame:
    """Return the real factor, its trend and their ratio per pair and month.

    Missing months are skipped, so the remaining observations are treated as consecutive.
    """

    @F.arrow_udf("array<double>")
    def compute_trend(factors: pa.Array) -> pa.Array:
        trend_values = np.empty(len(factors.flatten()))
        for indices, matrix in group_by_length(factors):
            trend_values[indices] = hodrick_prescott(matrix, smoothing)
        return unflatten_like(factors, pa.array(trend_values))

    return (
        collect_real_rate_histories(silver, pairs, min_months)
        .withColumn("trend_factor", compute_trend("real_factor"))
        .selectExpr(
            "pair_id", "inline(arrays_zip(reference_month, real_factor, trend_factor))"
        )
        .withColumn("cycle_ratio", F.try_divide("real_factor", "trend_factor"))
    )


def hodrick_prescott(rows: np.ndarray, smoothing: float) -> np.ndarray:
    """Return each row's trend by solving ``(I + smoothing * D'D) t = y``, where D takes second differences.

    The matrix is pentadiagonal and the same for all rows, so a single linear-time Gaussian elimination
    solves them all.
    """
    length = rows.shape[1]
    # bands[i, k] is the entry k columns right of the diagonal. Two padding rows avoid bounds checks.
    bands = np.zeros((length + 2, 3))
    bands[:, 0] = 1
    for start in range(length - 2):
        bands[start : start + 3] += smoothing * np.array(
            [[1, -2, 1], [4, -2, 0], [1, 0, 0]]
        )

    row_means = rows.mean(axis=1)
    solution = np.vstack([rows.T - row_means, np.zeros((2, len(rows)))])
    for i in range(length):
        for offset in (1, 2):
            multiplier = bands[i, offset] / bands[i, 0]
            bands[i + offset, : 3 - offset] -= multiplier * bands[i, offset:]
            solution[i + offset] -= multiplier * solution[i]
    for i in reversed(range(length)):
        solution[i] = (solution[i] - bands[i, 1:] @ solution[i + 1 : i + 3]) / bands[
            i, 0
        ]
    return (solution[:length] + row_means).T
