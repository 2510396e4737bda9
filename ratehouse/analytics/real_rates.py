"""Unrounded real returns per pair, excluding placeholder rates.

All metrics build on :func:`real_months`, whose output is already partitioned by pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import month_number
from ratehouse.functions.parsing import RATE_TYPE
from ratehouse.functions.rates import (
    USABLE_RATE_FILTER,
    growth_factor,
    log_growth_factor,
    real_rate,
)
from ratehouse.plans.catalog import with_catalog_label
from ratehouse.plans.monthly import (
    pair_month_window,
    build_pair_months,
    aggregate_series_months,
)


def real_months(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute real rates for each pair's months with interest data and exactly one inflation value.

    ``real_factor`` deflates the mean daily interest by inflation, matching the gold layer.
    ``interest_log`` is the log growth of the month's interest when compounded daily.
    """
    series_months = aggregate_series_months(
        silver.filter(USABLE_RATE_FILTER),
        F.sum(log_growth_factor("value_pct")).alias("log"),
    )
    return (
        build_pair_months(pairs, series_months)
        .filter("inflation_rows = 1")
        .withColumns(
            {
                "month_number": month_number("reference_month"),
                "mean_interest": F.expr("double(interest_total) / interest_rows"),
                "is_negative": F.expr(
                    "interest_total < inflation_total * tinyint(interest_rows)"
                ),
            }
        )
        .withColumns(
            {
                "interest_factor": growth_factor("mean_interest"),
                "inflation_factor": growth_factor("inflation_total"),
            }
        )
        .withColumn("real_factor", F.expr("interest_factor / inflation_factor"))
    )


def collect_real_rate_histories(
    silver: DataFrame, pairs: DataFrame, least_months: int
) -> DataFrame:
    """Collect each pair's ``reference_month`` and ``real_factor`` into arrays sorted by month.

    Pairs with fewer than ``least_months`` months are excluded.
    """
    return (
        real_months(silver, pairs)
        .groupBy("pair_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(reference_month, real_factor))) AS months"
            )
        )
        .filter(F.size("months") >= least_months)
        .select("pair_id", "months.reference_month", "months.real_factor")
    )


def compute_compounded_real_rates(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the monthly real rate from both compounded daily interest and the daily mean."""
    nominal_pct_sql = "100 * expm1(interest_log)"
    return real_months(silver, pairs).select(
        "pair_id",
        "reference_month",
        F.expr("int(interest_rows) AS interest_days"),
        F.expr(f"{nominal_pct_sql} AS nominal_month_pct"),
        F.expr(f"cast(inflation_total AS {RATE_TYPE}) AS inflation_month_pct"),
        real_rate(nominal_pct_sql, "inflation_total").alias("real_compounded_pct"),
        real_rate("mean_interest", "inflation_total").alias("real_from_mean_pct"),
    )


def compute_rolling_real_growth(
    silver: DataFrame, pairs: DataFrame, window_lengths: Sequence[int] = (3, 6, 12, 36)
) -> DataFrame:
    """Compute real growth over trailing calendar-month windows, or null if a month is missing."""
    return (
        real_months(silver, pairs)
        .withColumn(
            "windows", F.array(*map(_build_rolling_growth_struct, window_lengths))
        )
        .selectExpr("pair_id", "reference_month", "inline(windows)")
        .withColumn(
            "annualized_factor", F.expr("power(growth_factor, 12 / window_months)")
        )
    )


def aggregate_growth_by_period(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aggregate each pair's interest, inflation and real growth by quarter, year and all time."""
    periods_sql = """array(
        concat(year(reference_month), '-Q', quarter(reference_month)),
        string(year(reference_month)),
        'all')"""
    return (
        real_months(silver, pairs)
        .withColumn("period", F.explode(F.expr(periods_sql)))
        .groupBy("pair_id", "period")
        .agg(
            F.expr("int(count(*)) AS month_count"),
            F.product("interest_factor").alias("interest_factor"),
            F.product("inflation_factor").alias("inflation_factor"),
            F.product("real_factor").alias("real_factor"),
            F.expr("int(count_if(is_negative)) AS negative_months"),
        )
    )


def find_negative_rate_streaks(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find each pair's runs of consecutive months with interest below inflation."""
    return (
        real_months(silver, pairs)
        .withColumn(
            "is_latest", F.lead("reference_month").over(pair_month_window()).isNull()
        )
        .filter("is_negative")
        .withColumn(
            "spell", F.col("month_number") - F.row_number().over(pair_month_window())
        )
        .groupBy("pair_id", "spell")
        .agg(
            F.expr("min(reference_month) AS start_month"),
            F.expr("max(reference_month) AS end_month"),
            F.expr("int(count(*)) AS month_count"),
            F.product("real_factor").alias("real_factor"),
            F.expr("bool_or(is_latest) AS ongoing"),
        )
        .drop("spell")
    )


def compute_drawdown(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute purchasing power and its drawdown per pair and month, compounding interest daily."""
    monthly_growth = F.expr("exp(interest_log - inflation_log)")
    return (
        real_months(silver, pairs)
        .select(
            "pair_id",
            "reference_month",
            F.product(monthly_growth).over(pair_month_window()).alias("real_level"),
        )
        .withColumn(
            "peak_level",
            F.greatest(F.lit(1.0), F.max("real_level").over(pair_month_window())),
        )
        .withColumn("share_of_peak", F.expr("real_level / peak_level"))
        .withColumn("worst_share", F.min("share_of_peak").over(pair_month_window()))
    )


def rank_top_pairs(
    silver: DataFrame, pairs: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top pairs by real growth over 12 calendar months, per market and month.

    Spark applies the top-N limit within each task before shuffling by market, so a large market
    does not cause skew.
    """
    inflation_series = pairs.selectExpr("pair_id", "inflation_series AS series_name")
    markets = with_catalog_label(inflation_series, catalog, "market")
    rank_window = Window.partitionBy("market", "reference_month").orderBy(
        F.round("growth_factor", 9).desc(), "pair_id"
    )
    return (
        real_months(silver, pairs)
        .withColumn("growth_factor", _build_rolling_growth_struct(12)["growth_factor"])
        .filter("growth_factor IS NOT NULL")
        .join(markets, "pair_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("market", "reference_month", "place", "pair_id", "growth_factor")
    )


def _build_rolling_growth_struct(length: int) -> Column:
    window = (
        Window.partitionBy("pair_id")
        .orderBy("month_number")
        .rangeBetween(1 - length, 0)
    )
    months_present = F.count("*").over(window).cast("int")
    return F.struct(
        F.lit(length).alias("window_months"),
        months_present.alias("months_present"),
        F.when(months_present == length, F.product("real_factor").over(window)).alias(
            "growth_factor"
        ),
    )
