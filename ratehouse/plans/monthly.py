"""Aggregate series by month and pivot each pair's two series into columns.

Silver has one row per series and date, so regardless of table size, a series has at most 31 rows
per month and one per calendar day. Window partitions by series or pair are therefore bounded. The
number of pairs that reference one series is unbounded, so that join is salted to handle skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratehouse.functions.dates import month_start
from ratehouse.operators.skew import salted_join

SIDES = ("interest", "inflation")
HAS_BOTH_SIDES = "(interest_rows > 0 AND inflation_rows > 0)"


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy("series_name").orderBy("reference_date")


def pair_month_window() -> WindowSpec:
    """Return a window partitioned by pair and ordered by month."""
    return Window.partitionBy("pair_id").orderBy("reference_month")


def aggregate_series_months(silver_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the count (``rows``), exact sum (``total``) and ``extra_aggs`` per series-month."""
    month = month_start("reference_date").alias("reference_month")
    return silver_df.groupBy("series_name", month).agg(
        F.count("*").alias("rows"), F.sum("value_pct").alias("total"), *extra_aggs
    )


def unpivot_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into two rows, each with a ``side`` and that side's ``series_name``."""
    stack_args = ", ".join(f"'{side}', {side}_series" for side in SIDES)
    return pairs.selectExpr("pair_id", f"stack(2, {stack_args}) AS (side, series_name)")


def join_series_to_pairs(pairs: DataFrame, series_df: DataFrame) -> DataFrame:
    """Join series rows to every pair that references them, adding ``pair_id`` and ``side``."""
    return salted_join(unpivot_pairs(pairs), series_df, ["series_name"]).drop(
        "series_name"
    )


def pivot_sides(df: DataFrame, **shared_aggs: Column) -> DataFrame:
    """Pivot monthly :func:`join_series_to_pairs` output into ``<side>_<measure>`` columns.

    The result has one row per pair and month. It is partitioned by pair, so downstream windows and
    aggregations by pair need no further shuffle. ``shared_aggs`` are computed across both sides of
    each month; input columns with the same names are not pivoted.
    """
    measure_columns = df.drop(
        "pair_id", "side", "reference_month", *shared_aggs
    ).columns
    side_aggs = (
        F.expr(f"any_value({name}) FILTER (WHERE side = '{side}') AS {side}_{name}")
        for side in SIDES
        for name in measure_columns
    )
    grouped = df.repartition("pair_id").groupBy("pair_id", "reference_month")
    return grouped.agg(
        *side_aggs, *(agg.alias(name) for name, agg in shared_aggs.items())
    )


def build_pair_months(pairs: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Combine :func:`aggregate_series_months` output by pair, keeping months with both sides.

    Each series is read and aggregated once, regardless of how many pairs reference it.
    """
    return pivot_sides(join_series_to_pairs(pairs, monthly_df)).filter(HAS_BOTH_SIDES)
