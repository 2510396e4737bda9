"""Analytics queries over a directory of datasets. Each query takes ``(spark, data_dir)``.

A rate of -100 percent or less is a placeholder and is excluded from growth calculations. A pair's
*valid months* are those with interest values and exactly one inflation value, after excluding
placeholders.
"""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.analytics import (
    holdings,
    identity,
    payouts,
    real_rates,
    response,
    series,
)
from ratehouse.functions.calendar import BusinessCalendar
from ratehouse.sources.datasets import read_dataset, read_datasets

_CATALOG_RATE_DATASETS = ("silver_rates", "series_catalog")
_PAIR_RATE_DATASETS = ("silver_rates", "series_pairs")
_HOLDING_DATASETS = ("holdings", "series_pairs", "silver_rates")


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily and monthly series to a common monthly grain.

    One row per series and month with data: the exact mean, the range and the closing value.
    Placeholders are included.
    """
    return series.summarize_by_month(read_dataset(spark, data_dir, "silver_rates"))


def rolling_compound_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-year compound growth for each series in the catalog.

    One row per observation. The window is 252 rows for interest and 12 for inflation, and is
    partial at the start of a series.
    """
    return series.compute_trailing_growth(
        *read_datasets(spark, data_dir, *_CATALOG_RATE_DATASETS)
    )


def cumulative_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chained index for each series, so that growth between two dates is a ratio.

    One row per non-placeholder observation: its index level (base 100) and year-to-date growth.
    """
    return series.compute_chained_index(read_dataset(spark, data_dir, "silver_rates"))


def daily_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill daily series so that every business day has a rate.

    One row per series and business day within its date range, with the source date of the filled
    value and its age in business days.
    """
    silver, catalog, business_days = read_datasets(
        spark, data_dir, *_CATALOG_RATE_DATASETS, "business_days"
    )
    return series.forward_fill(silver, catalog, BusinessCalendar(business_days))


def rate_plateaus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of constant values, which indicate a policy step or a stale feed.

    One row per run of five or more equal values, with the change from the preceding value.
    """
    return series.find_constant_runs(read_dataset(spark, data_dir, "silver_rates"))


def benchmark_spread(
    spark: SparkSession, data_dir: str, benchmark: str = "policy_rate"
) -> DataFrame:
    """Compute the spread of each daily series over the benchmark.

    One row per series and month, using only the dates on which both have a value.
    """
    return series.compute_benchmark_spread(
        *read_datasets(spark, data_dir, *_CATALOG_RATE_DATASETS), benchmark
    )


def inflation_seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust inflation so that adjacent months are comparable.

    One row per observation, for series with at least three complete years to estimate seasonality.
    """
    return series.adjust_for_seasonality(
        *read_datasets(spark, data_dir, *_CATALOG_RATE_DATASETS)
    )


def real_rate_compounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily-compounded real rate with the gold layer's rate from the daily mean.

    One row per pair and valid month, with the real rate from both methods.
    """
    return real_rates.compute_compounded_real_rates(
        *read_datasets(spark, data_dir, *_PAIR_RATE_DATASETS)
    )


def real_rate_calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling real growth over calendar months, unlike the gold layer's row-based windows.

    One row per pair, valid month and window of 3, 6, 12 or 36 months, with total and annualised
    growth. Growth is null if any month in the window is missing.
    """
    return real_rates.compute_rolling_real_growth(
        *read_datasets(spark, data_dir, *_PAIR_RATE_DATASETS)
    )


def real_return_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly real returns to reporting periods.

    One row per pair and quarter (``2023-Q2``), year (``2023``) and full history (``all``).
    """
    return real_rates.aggregate_growth_by_period(
        *read_datasets(spark, data_dir, *_PAIR_RATE_DATASETS)
    )


def negative_real_rate_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of negative real rates and the share of purchasing power retained over each.

    One row per run of consecutive valid months with interest below inflation.
    """
    return real_rates.find_negative_rate_streaks(
        *read_datasets(spark, data_dir, *_PAIR_RATE_DATASETS)
    )


def real_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drawdown in purchasing power, with each pair's interest compounded daily.

    One row per pair and valid month: the level, its running peak and the maximum drawdown to date.
    """
    return real_rates.compute_drawdown(
        *read_datasets(spark, data_dir, *_PAIR_RATE_DATASETS)
    )


def real_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pairs by real return for each market and month.

    Pairs are ranked over twelve consecutive months, within the market of their inflation series.
    """
    return real_rates.rank_top_pairs(
        *read_datasets(spark, data_dir, *_PAIR_RATE_DATASETS, "series_catalog")
    )


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate interest with lagged inflation to measure the response delay.

    One row per pair and lag of 0 to 12 months with at least twelve matched months.
    """
    return response.compute_lagged_correlations(
        *read_datasets(spark, data_dir, *_PAIR_RATE_DATASETS)
    )


def interest_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress interest on the previous twelve months' inflation.

    One least-squares fit per pair with at least twelve points, unless either variable is constant.
    """
    return response.fit_inflation_response(
        *read_datasets(spark, data_dir, *_PAIR_RATE_DATASETS)
    )


def daily_rate_with_known_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily interest to the inflation known at the start of the day, avoiding look-ahead bias.

    One row per pair and interest date. Inflation comes from the raw records, which include the
    ingestion time. A late revision of an older month does not replace a newer month's value.
    """
    datasets = read_datasets(
        spark, data_dir, "silver_rates", "raw_observations", "series_pairs"
    )
    return response.join_inflation_as_of(*datasets)


def holding_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's nominal and real value at payout.

    One row per holding. Open holdings accrue until the end of the reporting period.
    """
    return holdings.compute_accruals(
        *read_datasets(spark, data_dir, *_HOLDING_DATASETS)
    )


def monthly_book_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book value at the start of each month.

    One row per pair and month with outstanding holdings: their count, principal and accrued value.
    """
    return holdings.compute_book_values(
        *read_datasets(spark, data_dir, *_HOLDING_DATASETS)
    )


def account_real_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's annualised real return so that accounts are comparable.

    One row per account with a positive holding in a known pair. ``annual_factor`` is the constant
    growth factor that yields the holdings' real value, or null if it is below 0.01 or above 100.
    """
    return holdings.compute_real_yields(
        *read_datasets(spark, data_dir, *_HOLDING_DATASETS)
    )


def payout_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of late-arriving and revised rates on payouts.

    One row per closed holding: its value at the rates known at the start of its payout date and at
    the latest rates, and the number of dates that were missing at payout or have been revised since.
    """
    datasets = read_datasets(
        spark, data_dir, "holdings", "series_pairs", "raw_observations"
    )
    return payouts.restate_payouts(*datasets)


def series_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each series with the history of the discontinued series that it replaced.

    One row per current series and date, with the source series. Cyclic replacement chains have no
    current series and are excluded.
    """
    return identity.splice_series(
        *read_datasets(spark, data_dir, "series_catalog", "silver_rates")
    )


def mirror_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate series that were loaded under different names.

    One row per series that shares an identical year of data with another: its group, the group size
    and its number of direct matches.
    """
    return identity.find_mirror_groups(read_dataset(spark, data_dir, "silver_rates"))
