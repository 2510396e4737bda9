"""Common factors of inflation series, extracted by principal component analysis."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratehouse.models.profiles import PROFILE_MONTHS
from ratehouse.models.vectors import as_matrix, sum_over_batches
from ratehouse.plans.config import FIRST_MONTH


def compute_common_factors(profiles: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the leading eigenvectors of the profiles' mean outer product, one row per component and month.

    A single pass accumulates a months-by-months Gram matrix, regardless of the number of series. Each
    vector's sign is chosen so that its largest-magnitude entry is positive. The result is empty if
    there are fewer series than components.
    """

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        # Append a column of ones so that the last diagonal entry counts the series.
        points = np.c_[as_matrix(batch["profile"]), np.ones(len(batch))]
        return points.T @ points

    gram = sum_over_batches(
        profiles.select("profile"),
        compute_gram_matrix,
        (PROFILE_MONTHS + 1, PROFILE_MONTHS + 1),
    )
    num_series = gram[-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1] / max(num_series, 1))
    top_indices = np.argsort(-eigenvalues)[
        : num_components if num_series >= num_components else 0
    ]
    loadings = eigenvectors[:, top_indices].T
    max_abs_indices = np.abs(loadings).round(12).argmax(axis=1)
    loadings *= np.sign(loadings[np.arange(len(top_indices)), max_abs_indices])[:, None]

    table = pa.table(
        {
            "component": np.repeat(
                np.arange(len(top_indices), dtype="int32") + 1, PROFILE_MONTHS
            ),
            "month": np.tile(
                np.arange(PROFILE_MONTHS, dtype="int32"), len(top_indices)
            ),
            "loading": loadings.ravel(),
            "explained_share": np.repeat(
                eigenvalues[top_indices] / PROFILE_MONTHS, PROFILE_MONTHS
            ),
        }
    )
    return profiles.sparkSession.createDataFrame(table).selectExpr(
        "component",
        f"add_months(DATE '{FIRST_MONTH}', month) AS reference_month",
        "loading",
        "explained_share",
    )
