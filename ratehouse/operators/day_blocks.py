"""Group keys that contain a date into one-month blocks.

Rows of the same series and month are highly redundant. Shuffling by block co-locates them so they
compress well, and all keys of a block fit in a single row as a bitmap with one bit per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.operators.skew import is_broadcastable, prefilter_by_hash

BLOCK, DAYS, TILE = "_block", "_days", "_tile"
# Source column that holds the date as a day-first string.
DATE_STRING_COLUMN = "data"
ROWS_PER_TILE = 250_000
MOST_ROWS_PER_BLOCK = 4_000_000
# Expected number of rows sampled from a block of the maximum size.
_SAMPLES_PER_BLOCK = 400


def with_day_blocks(rows: DataFrame, key: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Encode each row's day as one bit of ``DAYS``; return the rows and their block key columns.

    Two keys are equal if and only if their blocks and bits are equal. If the key has no date
    column, each key value is its own block.
    """
    if (date_col := find_date_column(rows, key)) is None:
        return rows.withColumn(DAYS, F.expr("1L")), list(key)
    if (date_col, "date") in rows.dtypes:
        block_expr = f"trunc(`{date_col}`, 'month')"
        bit_expr = f"coalesce(day(`{date_col}`), 0)"
    else:
        # A string that does not start with 00 to 39 gets its own block.
        has_day = f"ascii({date_col}) BETWEEN 48 AND 51 AND ascii(substr({date_col}, 2)) BETWEEN 48 AND 57"
        block_expr = f"if({has_day}, substr({date_col}, 3), {date_col})"
        bit_expr = f"if({has_day}, int(left({date_col}, 2)), 63)"
    rows = rows.withColumns(
        {BLOCK: F.expr(block_expr), DAYS: F.expr(f"shiftleft(1L, {bit_expr})")}
    )
    return rows, [BLOCK if name == date_col else name for name in key]


def build_key_bitmaps(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per block, with a bitmap of all its keys in ``DAYS``."""
    keys_df, block_cols = with_day_blocks(rows, key)
    return keys_df.groupBy(*block_cols).agg(F.bit_or(DAYS).alias(DAYS))


def find_unmatched_blocks(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return :func:`build_key_bitmaps` for the keys that are in ``rows`` but not in ``other``."""
    (left_df, block_cols), (right_df, _) = with_day_blocks(rows, key), with_day_blocks(
        other, key
    )
    left_df = left_df.select(*block_cols, DAYS, F.expr("0L AS _taken"))
    combined_df = left_df.union(right_df.select(*block_cols, F.expr("0L"), DAYS))
    unmatched_days = F.expr(f"bit_or({DAYS}) & ~bit_or(_taken) AS {DAYS}")
    return combined_df.groupBy(*block_cols).agg(unmatched_days).filter(f"{DAYS} != 0")


def prefilter_by_block(
    rows: DataFrame, bitmaps: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter rows to the blocks in ``bitmaps`` without a shuffle. May return false positives."""
    rows, block_cols = with_day_blocks(rows, key)
    return prefilter_by_hash(rows, bitmaps.select(*block_cols)).drop(BLOCK, DAYS)


def marked_rows(
    rows: DataFrame,
    bitmaps: DataFrame,
    key: Sequence[str],
    partition_col: str,
    max_rows: int,
) -> DataFrame:
    """Return the rows whose key has its bit set in ``bitmaps``, partitioned by tile.

    Each tile covers one value of the key column ``partition_col``, which has up to ``max_rows``
    rows per value. The bitmaps are unioned with the rows, since a join would spread each month
    across all tasks.
    """
    rows, block_cols = with_day_blocks(rows, key)
    combined_df = rows.unionByName(
        bitmaps.withColumnRenamed(DAYS, "_marks"), allowMissingColumns=True
    )
    bucket = F.pmod(F.xxhash64(*block_cols), max_rows // ROWS_PER_TILE + 1)
    return (
        combined_df.withColumn(TILE, F.hash(partition_col, bucket))
        .repartition(TILE)
        .withColumn(
            "_marks", F.bit_or("_marks").over(Window.partitionBy(*block_cols, TILE))
        )
        .filter(f"({DAYS} & _marks) != 0")
        .drop(BLOCK, DAYS, "_marks")
    )


def repartition_by_tile(
    rows: DataFrame, key: Sequence[str], most: tuple[int, int] | None = None
) -> DataFrame:
    """Repartition by a new ``TILE`` column, a hash bucket of blocks from the same month.

    The result can be grouped by key and tile, or written by month, without another shuffle. Small
    inputs are returned unchanged. So are inputs with a block too large for one task, since a plain
    aggregation already reduces a hot key before the shuffle.

    If row counts are known, pass upper bounds on the rows per block and per month as ``most``.
    The input is then sampled only if the block bound exceeds ``MOST_ROWS_PER_BLOCK``.
    """
    if (
        TILE in rows.columns
        or find_date_column(rows, key) is None
        or is_broadcastable(rows)
    ):
        return rows
    max_block_rows, max_month_rows = (
        most
        if most and most[0] <= MOST_ROWS_PER_BLOCK
        else _estimate_max_group_sizes(rows, key)
    )
    if max_block_rows > MOST_ROWS_PER_BLOCK:
        return rows
    rows, block_cols = with_day_blocks(rows, key)
    bucket = F.pmod(F.xxhash64(*block_cols), int(max_month_rows // ROWS_PER_TILE) + 1)
    return (
        rows.withColumn(TILE, F.hash(BLOCK, bucket)).drop(BLOCK, DAYS).repartition(TILE)
    )


def get_grouping_columns(rows: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the key columns, plus ``TILE`` if present so that grouping keeps the partitioning."""
    return [*key, TILE] if TILE in rows.columns else list(key)


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*key).agg(*aggregates)`` using tile partitioning.

    The result includes ``TILE`` only if the input did.
    """
    tiled_df = repartition_by_tile(rows, key)
    result = tiled_df.groupBy(*get_grouping_columns(tiled_df, key)).agg(*aggregates)
    return result if tiled_df is rows else result.drop(TILE)


def find_date_column(rows: DataFrame, key: Sequence[str]) -> str | None:
    """Return the date column of the key that defines its blocks, or None if there is none."""
    date_cols = (
        c
        for c, dtype in rows.dtypes
        if dtype == "date" or (c, dtype) == (DATE_STRING_COLUMN, "string")
    )
    return min(set(date_cols).intersection(key), default=None)


def _estimate_max_group_sizes(rows: DataFrame, key: Sequence[str]) -> list[float]:
    """Estimate the row counts of the largest block and the largest month from a sample."""
    fraction = min(1.0, _SAMPLES_PER_BLOCK / MOST_ROWS_PER_BLOCK)
    sample_df, block_cols = with_day_blocks(
        rows.select(*key).sample(fraction, seed=0), key
    )
    block_sizes = sample_df.groupBy(*block_cols).agg(
        (F.count("*") / fraction).alias("_rows")
    )
    month_sizes = block_sizes.groupBy(BLOCK).agg(
        F.max("_rows").alias("block"), F.sum("_rows").alias("month")
    )
    return [
        size or 0 for size in month_sizes.agg(F.max("block"), F.max("month")).first()
    ]
