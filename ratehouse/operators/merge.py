"""Merges by key, and the deduplication that a batch needs before it is merged.

Key comparison is null-safe, so merges are idempotent even when a key column is null.

If the source row count is known, pass it as ``source_rows``. The keys of a small source are then
broadcast, so the target is not shuffled. Otherwise a sort-merge join is forced: rate tables
compress so well that Spark, going by size on disk, would broadcast millions of rows. The side that
only supplies keys is first aggregated to one bitmap per day block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.day_blocks import (
    BLOCK,
    DAYS,
    build_key_bitmaps,
    aggregate_by_key,
    with_day_blocks,
    get_grouping_columns,
)

MOST_BROADCAST_ROWS = 100_000


def merge_insert_only(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target plus the source rows with new keys. Existing rows are never updated."""
    return target.unionByName(unseen(target, source, key))


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the target with the source rows inserted, replacing rows that have the same key."""
    return untouched(target, source, key).unionByName(source.select(*target.columns))


def merge_aggregate(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    source_rows: int | None = None,
) -> DataFrame:
    """Merge by aggregating each key's existing and new rows with ``combine``, such as a sum."""
    if not _is_broadcastable(source_rows):
        return combine(target.unionByName(source))
    aggregated_df = combine(
        get_matched_rows(target, source, key, source_rows).unionByName(source)
    )
    return untouched(target, source, key, source_rows).unionByName(aggregated_df)


def unseen(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    source_rows: int | None = None,
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    if not _is_broadcastable(source_rows):
        return _join_on_key(source, target, key, "left_anti", None)
    # Target keys are unique, so the source row count is an upper bound on the matches.
    matched_df = get_matched_rows(target, source, key, source_rows)
    return _join_on_key(source, matched_df, key, "left_anti", source_rows)


def get_matched_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    source_rows: int | None = None,
) -> DataFrame:
    """Return the target rows whose key is in the source."""
    return _join_on_key(target, source, key, "left_semi", source_rows)


def untouched(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    source_rows: int | None = None,
) -> DataFrame:
    """Return the target rows whose key is not in the source."""
    return _join_on_key(target, source, key, "left_anti", source_rows)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key by ``order``, breaking ties on the remaining columns."""
    return _deduplicate_by_key(rows, key, order, F.min)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the last row per key by ``order``, breaking ties on the remaining columns."""
    return _deduplicate_by_key(rows, key, order, F.max)


def _is_broadcastable(rows: int | None) -> bool:
    return rows is not None and rows <= MOST_BROADCAST_ROWS


def _join_on_key(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str,
    other_row_count: int | None,
) -> DataFrame:
    if not key:
        raise ValueError("A merge needs at least one key column.")
    join_conditions = []
    if (
        not _is_broadcastable(other_row_count)
        and rows.select(*key).dtypes == other.select(*key).dtypes
    ):
        other = build_key_bitmaps(other, key)
        rows, key = with_day_blocks(rows, key)
        join_conditions.append(f"(mine.{DAYS} & theirs.{DAYS}) != 0")
    join_conditions += [f"mine.`{name}` <=> theirs.`{name}`" for name in key]
    other = other.hint(
        "broadcast" if _is_broadcastable(other_row_count) else "merge"
    ).alias("theirs")
    return (
        rows.alias("mine")
        .join(other, F.expr(" AND ".join(join_conditions)), how)
        .drop(BLOCK, DAYS)
    )


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    group_cols = get_grouping_columns(rows, key)
    value_cols = [name for name in rows.columns if name not in (*group_cols, *order)]
    deduplicated_df = aggregate_by_key(
        rows, key, agg_func(F.struct(*order, *value_cols)).alias("_row")
    )
    return deduplicated_df.select(
        *(name if name in group_cols else f"_row.{name}" for name in rows.columns)
    )
