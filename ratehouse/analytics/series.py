"""Per-series metrics. Each requires a single shuffle of the silver table.

Silver has one row per series and date, so a window partition is bounded by the number of calendar
days regardless of how often the series was delivered. No skew handling is needed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.calendar import BusinessCalendar
from ratehouse.functions.rates import (
    USABLE_RATE_FILTER,
    decimal_mean,
    growth_factor,
    log_growth_factor,
)
from ratehouse.plans.catalog import filter_by_kind
from ratehouse.plans.monthly import series_date_window, aggregate_series_months
from ratehouse.plans.tables import OBSERVATION_KEY

# Number of observations per year for each kind of series.
ROWS_PER_YEAR = {"interest": 252, "inflation": 12}


def summarize_by_month(silver_df: DataFrame) -> DataFrame:
    """Return the count, mean, min, max and last value for each series and month."""
    monthly_df = aggregate_series_months(
        silver_df,
        F.expr("min(value_pct) AS min_pct"),
        F.expr("max(value_pct) AS max_pct"),
        F.expr("max_by(value_pct, reference_date) AS last_pct"),
    )
    return monthly_df.select(
        "series_name",
        "reference_month",
        F.expr("rows AS observation_count"),
        decimal_mean("total", "rows").alias("avg_pct"),
        "min_pct",
        "max_pct",
        "last_pct",
    )


def compute_trailing_growth(
    silver_df: DataFrame,
    catalog_df: DataFrame,
    window_sizes: Mapping[str, int] = ROWS_PER_YEAR,
) -> DataFrame:
    """Compute each row's growth factor over a trailing window sized by the series kind.

    Placeholder rates count toward the window size but add no growth. The windowed sum of logarithms
    is the difference of two cumulative sums, so the cost per row is independent of the window size.
    """
    kinds_df = catalog_df.filter(F.col("kind").isin(*window_sizes)).select(
        "series_name", "kind"
    )
    cumulative_window = series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = F.struct(
        F.count("*").over(cumulative_window).alias("rows"),
        F.count("log").over(cumulative_window).alias("factors"),
        F.coalesce(F.sum("log").over(cumulative_window), F.lit(0)).alias("log"),
    )
    lagged_totals = F.coalesce(
        *(
            F.when(
                F.col("kind") == kind,
                F.lag("now", window_size).over(series_date_window()),
            )
            for kind, window_size in window_sizes.items()
        ),
        F.expr("named_struct('rows', 0L, 'factors', 0L, 'log', 0D)"),
    )
    return (
        silver_df.join(kinds_df, "series_name")
        .withColumn("log", log_growth_factor("value_pct"))
        .withColumn("now", running_totals)
        .withColumn("before", lagged_totals)
        .selectExpr(
            *OBSERVATION_KEY,
            "int(now.rows - before.rows) AS window_rows",
            "if(now.factors > before.factors, exp(now.log - before.log), NULL) AS growth_factor",
        )
    )


def compute_chained_index(silver_df: DataFrame) -> DataFrame:
    """Compute the base-100 index level and year-to-date growth factor for each usable rate."""
    # Ordering by year first lets both windows share a single sort.
    history_window = Window.partitionBy("series_name").orderBy("year", "reference_date")
    ytd_window = Window.partitionBy("series_name", "year").orderBy("reference_date")
    return (
        silver_df.filter(USABLE_RATE_FILTER)
        .select(*OBSERVATION_KEY, growth_factor("value_pct").alias("growth"))
        .withColumn("year", F.year("reference_date"))
        .withColumn("index_level", 100 * F.product("growth").over(history_window))
        .withColumn("ytd_factor", F.product("growth").over(ytd_window))
        .drop("growth", "year")
    )


def forward_fill(
    silver_df: DataFrame, catalog_df: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Forward-fill each daily series to every business day in its date range."""
    fill_end_date = "coalesce(date_sub(next_date, 1), reference_date)"
    return (
        filter_by_kind(silver_df, catalog_df, "interest")
        .withColumn("next_date", F.lead("reference_date").over(series_date_window()))
        .withColumns(
            {
                "first": calendar.before("reference_date") + 1,
                "last": calendar.through(fill_end_date),
                "observed": calendar.through("reference_date"),
            }
        )
        .selectExpr(
            "*", "explode(if(first <= last, sequence(first, last), NULL)) AS day"
        )
        .select(
            "series_name",
            calendar.nth("day").alias("business_date"),
            "value_pct",
            F.expr("reference_date AS observed_date"),
            F.expr("day - observed AS stale_days"),
        )
    )


def find_constant_runs(silver_df: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` equal values, with the change from the previous run."""
    steps_df = silver_df.select(
        *OBSERVATION_KEY,
        "value_pct",
        (F.col("value_pct") - F.lag("value_pct").over(series_date_window())).alias(
            "step"
        ),
        F.lead("reference_date").over(series_date_window()).isNull().alias("is_last"),
    )
    return (
        steps_df.withColumn(
            "run", F.count_if(F.col("step") != 0).over(series_date_window())
        )
        .groupBy("series_name", "run")
        .agg(
            F.expr("min(reference_date) AS start_date"),
            F.expr("max(reference_date) AS end_date"),
            F.expr("int(count(*)) AS row_count"),
            F.expr("min(value_pct) AS value_pct"),
            F.expr("min_by(step, reference_date) AS step_pct"),
            F.expr("bool_or(is_last) AS is_current"),
        )
        .filter(F.col("row_count") >= min_rows)
        .drop("run")
    )


def compute_benchmark_spread(
    silver_df: DataFrame, catalog_df: DataFrame, benchmark: str
) -> DataFrame:
    """Summarize each daily series' spread over the benchmark by month, on matching dates only."""
    is_benchmark = F.col("series_name") == benchmark
    # Safe to broadcast at any table size: a single series has only one row per date.
    benchmark_df = F.broadcast(
        silver_df.filter(is_benchmark).selectExpr("reference_date", "value_pct AS base")
    )
    spreads_df = (
        filter_by_kind(silver_df.filter(~is_benchmark), catalog_df, "interest")
        .join(benchmark_df, "reference_date")
        .selectExpr(*OBSERVATION_KEY, "value_pct - base AS value_pct")
    )
    monthly_df = aggregate_series_months(
        spreads_df,
        F.expr("min(value_pct) AS min_spread_pct"),
        F.expr("max(value_pct) AS max_spread_pct"),
        F.expr("int(count_if(value_pct < 0)) AS days_below"),
    )
    return monthly_df.select(
        "series_name",
        "reference_month",
        F.expr("int(rows) AS day_count"),
        decimal_mean("total", "rows", "decimal(19,8)").alias("avg_spread_pct"),
        "min_spread_pct",
        "max_spread_pct",
        "days_below",
    )


def adjust_for_seasonality(
    silver_df: DataFrame, catalog_df: DataFrame, min_years: int = 3
) -> DataFrame:
    """Subtract the seasonal component from each inflation rate.

    The component is the calendar month's mean minus the series mean, using complete years only.
    """
    series_window = Window.partitionBy("series_name")
    year_window = Window.partitionBy("series_name", F.year("reference_date"))
    month_of_year_window = Window.partitionBy("series_name", F.month("reference_date"))
    distinct_months = F.bit_count(
        F.expr("bit_or(shiftleft(1, month(reference_date)))").over(year_window)
    )
    is_complete_year = (F.count("*").over(year_window) == 12) & (distinct_months == 12)
    return (
        filter_by_kind(
            silver_df.filter(USABLE_RATE_FILTER).select(*OBSERVATION_KEY, "value_pct"),
            catalog_df,
            "inflation",
        )
        .repartition("series_name")
        .withColumn("sample", F.when(is_complete_year, F.col("value_pct")))
        .withColumn("month_total", F.sum("sample").over(month_of_year_window))
        .withColumn("total", F.sum("sample").over(series_window))
        .withColumn("size", F.count("sample").over(series_window))
        .filter(F.col("size") >= 12 * min_years)
        .select(
            *OBSERVATION_KEY,
            "value_pct",
            decimal_mean("12 * month_total - total", "size", "decimal(20,8)").alias(
                "seasonal_pct"
            ),
        )
        .withColumn(
            "adjusted_pct", F.expr("cast(value_pct - seasonal_pct AS decimal(20,8))")
        )
    )
