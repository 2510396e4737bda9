"""Convert inflation series to comparable feature vectors, with one standardised value per month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.rates import USABLE_RATE_FILTER
from ratehouse.plans.catalog import filter_by_kind
from ratehouse.plans.config import EXPECTED_MONTHS, FIRST_MONTH, LAST_MONTH

PROFILE_MONTHS = EXPECTED_MONTHS


def get_complete_series(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the non-constant inflation series with exactly one usable value in each month of the period.

    ``rates`` holds the values in month order; ``low`` and ``high`` are their minimum and maximum.
    """
    period_filter = (
        f"reference_date BETWEEN DATE '{FIRST_MONTH}' AND last_day(DATE '{LAST_MONTH}')"
    )
    month_and_value = "struct(trunc(reference_date, 'month') AS month, value_pct)"
    return (
        filter_by_kind(
            silver.filter(f"{USABLE_RATE_FILTER} AND {period_filter}"),
            catalog,
            "inflation",
        )
        .groupBy("series_name")
        .agg(
            F.expr(f"sort_array(collect_list({month_and_value})) AS rows"),
            F.expr("min(value_pct) AS low"),
            F.expr("max(value_pct) AS high"),
        )
        .filter(
            f"size(rows) = {PROFILE_MONTHS} AND size(array_distinct(rows.month)) = {PROFILE_MONTHS}"
        )
        .filter("low < high")
        .selectExpr("series_name", "rows.value_pct AS rates", "low", "high")
    )


def build_inflation_profiles(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Standardise each complete series into a ``profile`` with mean 0 and population standard deviation 1.

    Values are first min-max scaled as a ratio of integers, so series that differ only in level or
    amplitude get bit-identical profiles.
    """
    offset_template = "double(({} - low) * 100000000)"
    scaled_sql = f"transform(rates, rate -> {offset_template.format('rate')} / {offset_template.format('high')})"
    mean_sql = f"sums.x / {PROFILE_MONTHS}"
    stddev_sql = f"sqrt(sums.xx / {PROFILE_MONTHS} - power({mean_sql}, 2))"
    profile_sql = f"""aggregate(
        scaled,
        named_struct('x', 0D, 'xx', 0D),
        (sums, x) -> named_struct('x', sums.x + x, 'xx', sums.xx + x * x),
        sums -> transform(scaled, x -> (x - {mean_sql}) / {stddev_sql}))"""
    return (
        get_complete_series(silver, catalog)
        .selectExpr("series_name", f"{scaled_sql} AS scaled")
        .selectExpr("series_name", f"{profile_sql} AS profile")
    )
