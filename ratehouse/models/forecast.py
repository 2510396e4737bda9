"""One-month-ahead inflation forecasts from an autoregressive model pooled across all series.

Each example is a target month and its 24 lags, centred and scaled by the lags' median and interquartile
range. This makes the series comparable, and lets the 12- and 24-month lags capture seasonality.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import month_number
from ratehouse.functions.parsing import RATE_TYPE
from ratehouse.functions.rates import USABLE_RATE_FILTER
from ratehouse.models.profiles import get_complete_series
from ratehouse.operators.columns import with_columns_once
from ratehouse.plans.catalog import filter_by_kind
from ratehouse.plans.config import LAST_MONTH
from ratehouse.plans.monthly import aggregate_series_months
from ratehouse.scratch import checkpoint

LAGS = 24
# Clip scaled values at this many interquartile ranges to limit the impact of unit errors.
SCORE_LIMIT = 4
MIN_SPREAD_PCT = 0.01
RIDGE_PENALTY = 0.01


def backtest(
    silver: DataFrame, catalog: DataFrame, test_start: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the actual, previous and forecast value per complete series and month from ``test_start``.

    The model is trained on all inflation series, using only the months before ``test_start``.
    """
    examples = checkpoint(_build_examples(silver, catalog))
    is_held_out = F.col("reference_month") >= test_start
    intercept, weights = _fit_ridge_regression(examples.filter(~is_held_out))
    weighted_sum_sql = " + ".join(
        f"{weight!r}D * features[{lag}]" for lag, weight in enumerate(weights)
    )
    return (
        examples.filter(is_held_out)
        .join(get_complete_series(silver, catalog), "series_name", "left_semi")
        .selectExpr(
            "series_name",
            "reference_month",
            "actual_pct",
            "naive_pct",
            f"centre + spread * ({intercept!r}D + {weighted_sum_sql}) AS forecast_pct",
        )
    )


def _build_examples(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    usable_rates = silver.filter(
        f"{USABLE_RATE_FILTER} AND reference_date <= last_day(DATE '{LAST_MONTH}')"
    )
    series_window = Window.partitionBy("series_name").orderBy(
        month_number("reference_month")
    )
    lag_window = series_window.rangeBetween(-LAGS, -1)
    monthly_rates = (
        aggregate_series_months(filter_by_kind(usable_rates, catalog, "inflation"))
        .filter("rows = 1")
        .withColumn("actual_pct", F.col("total").cast(RATE_TYPE))
        .select(
            "series_name",
            "reference_month",
            "actual_pct",
            F.lag("actual_pct").over(series_window).alias("naive_pct"),
            F.expr("collect_list(double(total))").over(lag_window).alias("past"),
        )
        .filter(f"size(past) = {LAGS}")
        .withColumn("ranked", F.sort_array("past"))
    )
    iqr_sql = f"ranked[{3 * LAGS // 4}] - ranked[{LAGS // 4 - 1}]"
    with_scaling_stats = with_columns_once(
        monthly_rates,
        centre=F.expr(f"(ranked[{LAGS // 2 - 1}] + ranked[{LAGS // 2}]) / 2"),
        spread=F.expr(f"greatest({iqr_sql}, {MIN_SPREAD_PCT})"),
    )

    def scale_and_clip(value_sql: str) -> str:
        return f"greatest(-{SCORE_LIMIT}, least({SCORE_LIMIT}, ({value_sql} - centre) / spread))"

    return with_scaling_stats.selectExpr(
        "* EXCEPT (past, ranked)",
        f"transform(past, x -> {scale_and_clip('x')}) AS features",
        f"{scale_and_clip('actual_pct')} AS label",
    )


def _fit_ridge_regression(examples: DataFrame) -> tuple[float, list[float]]:
    """Return the intercept and weights, rounded to 6 decimals so they do not depend on summation order."""
    if examples.isEmpty():
        return 0.0, [0.0] * LAGS
    training = examples.select(array_to_vector("features").alias("features"), "label")
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(training)
    return round(model.intercept, 6), [
        round(float(weight), 6) for weight in model.coefficients
    ]
