"""Correlations, regressions and as-of joins between a pair's interest and earlier inflation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import month_number, month_start, to_utc_date
from ratehouse.functions.rates import USABLE_RATE_FILTER, decimal_mean
from ratehouse.operators.skew import prefilter_by_broadcast, salted_join
from ratehouse.plans.monthly import (
    join_series_to_pairs,
    aggregate_series_months,
    pivot_sides,
)
from ratehouse.plans.records import get_valid_records

MIN_DATA_POINTS = 12


def compute_lagged_correlations(
    silver: DataFrame, pairs: DataFrame, max_lag: int = 12
) -> DataFrame:
    """Compute the correlation of monthly interest with lagged inflation, per pair and lag.

    Lags are exploded after the shuffle by pair, in the same task that aggregates them.
    """
    lag_window = (
        Window.partitionBy("pair_id").orderBy("month").rangeBetween(-max_lag, 0)
    )
    inflation_struct = F.expr("if(x IS NULL, NULL, struct(month, x))")
    points = (
        _build_monthly_timeline(silver, pairs)
        .withColumn("recent", F.collect_list(inflation_struct).over(lag_window))
        .filter("y IS NOT NULL")
        .selectExpr("pair_id", "month", "y", "explode(recent) AS past")
        .selectExpr("pair_id", "month - past.month AS lag_months", "past.x", "y")
    )
    return _compute_moments(points, "pair_id", "lag_months").selectExpr(
        "pair_id",
        "lag_months",
        "points AS month_count",
        "if(both_vary, greatest(-1, least(1, xy / sqrt(xx * yy))), NULL) AS correlation",
    )


def fit_inflation_response(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fit a least-squares line of monthly interest on the prior 12 months' inflation, per pair."""
    prior_year_window = (
        Window.partitionBy("pair_id").orderBy("month").rangeBetween(-12, -1)
    )
    points = (
        _build_monthly_timeline(silver, pairs)
        .withColumns(
            {
                "months": F.count("x").over(prior_year_window),
                "x": F.sum("x").over(prior_year_window),
            }
        )
        .filter("months = 12 AND y IS NOT NULL")
    )
    return (
        _compute_moments(points, "pair_id")
        .filter("both_vary")
        .selectExpr(
            "pair_id",
            "points AS point_count",
            "try_divide(xy, xx) AS slope",
            "mean_y - slope * mean_x AS intercept",
            "least(1, try_divide(xy * xy, xx * yy)) AS r_squared",
        )
    )


def join_inflation_as_of(
    silver: DataFrame, records: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Join each pair's daily interest to the latest inflation value ingested before that day.

    Both sides are collected into arrays by series and month before they are joined to the pairs.
    The arrays are exploded to one row per pair and day only after the last shuffle.
    """

    def join_to_pairs(side: str, df: DataFrame) -> DataFrame:
        pair_series = pairs.selectExpr("pair_id", f"{side}_series AS series_name")
        return salted_join(pair_series, df, ["series_name"]).drop("series_name")

    rates_by_month = silver.groupBy(
        "series_name", month_start("reference_date").alias("month")
    ).agg(
        F.expr(
            "collect_list(struct(reference_date, value_pct AS interest_pct)) AS days"
        )
    )
    intervals = _collect_validity_intervals(
        prefilter_by_broadcast(
            records, pairs.selectExpr("inflation_series AS series_name")
        )
    )
    forward_fill_window = (
        Window.partitionBy("pair_id")
        .orderBy("month", F.isnull("spans"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_to_pairs("interest", rates_by_month)
        .unionByName(join_to_pairs("inflation", intervals), allowMissingColumns=True)
        .withColumn(
            "spans", F.last("spans", ignorenulls=True).over(forward_fill_window)
        )
        .filter("days IS NOT NULL")
        .selectExpr("pair_id", "days", "inline_outer(spans)")
        .selectExpr("* EXCEPT (days)", "inline(days)")
        .filter("(reference_date < since OR reference_date >= until) IS NOT TRUE")
        .selectExpr(
            "pair_id",
            "reference_date",
            "interest_pct",
            "figure.reference_date AS inflation_date",
            "figure.value_pct AS inflation_pct",
            "figure.ingested_at AS known_since",
        )
    )


def _collect_validity_intervals(records: DataFrame) -> DataFrame:
    """Collect the validity intervals of the latest known values, per series and update month."""
    valid_from = F.greatest(F.date_add(to_utc_date("ingested_at"), 1), "reference_date")
    series_window = Window.partitionBy("series_name").orderBy("day")
    updates = (
        get_valid_records(records)
        .groupBy("series_name", valid_from.alias("day"))
        .agg(
            F.expr(
                "max(struct(reference_date, ingested_at, source_file, value_pct)) AS figure"
            )
        )
        .withColumn("newest", F.max("figure").over(series_window))
        .filter("figure = newest")
        .withColumn("figure", F.col("figure").dropFields("source_file"))
    )

    def build_interval(start: Column, end: Column, observation: Column) -> Column:
        return F.struct(
            start.alias("since"), end.alias("until"), observation.alias("figure")
        )

    previous_interval = build_interval(
        F.lag("day").over(series_window),
        F.col("day"),
        F.lag("figure").over(series_window),
    )
    current_interval = build_interval(
        F.col("day"), F.lead("day").over(series_window), F.col("figure")
    )
    return (
        updates.withColumn("spans", F.array(previous_interval, current_interval))
        .groupBy("series_name", month_start("day").alias("month"))
        .agg(F.expr("array_distinct(flatten(collect_list(spans))) AS spans"))
    )


def _build_monthly_timeline(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return inflation ``x`` and mean interest ``y`` per pair and ``month``, null where missing."""
    pair_months = join_series_to_pairs(
        pairs, aggregate_series_months(silver.filter(USABLE_RATE_FILTER))
    )
    return pivot_sides(pair_months).select(
        "pair_id",
        month_number("reference_month").alias("month"),
        F.expr("if(inflation_rows = 1, inflation_total, NULL) AS x"),
        decimal_mean("interest_total", "interest_rows").alias("y"),
    )


def _compute_moments(points: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the means, variances and covariance of the decimal columns ``x`` and ``y``.

    Groups with fewer than ``MIN_DATA_POINTS`` rows are excluded.
    """
    return (
        points.selectExpr("*", "double(x) AS u", "double(y) AS v")
        .groupBy(*group_cols)
        .agg(
            F.expr("int(count(*)) AS points"),
            F.expr("min(u) < max(u) AND min(v) < max(v) AS both_vary"),
            F.expr("avg(u) AS mean_x"),
            F.expr("avg(v) AS mean_y"),
            F.expr("var_pop(u) AS xx"),
            F.expr("var_pop(v) AS yy"),
            F.expr("covar_pop(u, v) AS xy"),
        )
        .filter(F.col("points") >= MIN_DATA_POINTS)
    )
