"""Helpers for processing array columns as NumPy matrices, one Arrow batch at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    values = pc.list_flatten(column).to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def group_by_length(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group arrays by length, yielding each group's indices into the flattened column and its value matrix."""
    values = pc.list_flatten(column).to_numpy()
    lengths = pc.list_value_length(column).to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        indices = starts[lengths == length, None] + np.arange(length)
        yield indices, values[indices]


def unflatten_like(column: pa.Array, values: pa.Array) -> pa.ListArray:
    """Split flat ``values`` into arrays with the same lengths as those in ``column``."""
    offsets = column.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], values)


def sum_over_batches(
    df: DataFrame,
    stats_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``stats_fn`` to each Arrow batch and sum the resulting arrays, which must have the given ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((stats_fn(batch) for batch in batches), np.zeros(shape)).ravel()
        yield pa.record_batch({"slot": np.arange(len(total)), "value": total})

    partial_sums = df.mapInArrow(sum_partition, "slot bigint, value double")
    total = np.zeros(shape)
    for index, value in partial_sums.groupBy("slot").sum("value").collect():
        total.flat[index] = value
    return total


def deterministic_sample(df: DataFrame, column: str, size: int) -> pa.ChunkedArray:
    """Sample up to ``size`` distinct values for initialising a fit, independent of row order."""
    distinct_values = df.select(column).distinct()
    return distinct_values.orderBy(F.xxhash64(column)).limit(size).toArrow()[column]
