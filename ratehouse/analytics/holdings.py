"""Accruals, book values and real yields of holdings, based on the rates of their pair.

Log growth between two dates is the difference of a series' cumulative log growth at those dates.
Valuing a holding therefore takes a fixed number of lookups, regardless of its duration.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.dates import month_number, month_sequence
from ratehouse.functions.rates import USABLE_RATE_FILTER, log_growth_factor
from ratehouse.operators.ordered import with_total_before
from ratehouse.operators.skew import salted_join
from ratehouse.scratch import materialize

FIRST_VALUATION_DATE = date(2020, 2, 1)
# Open holdings are valued up to this date.
CLOSING_DATE = date(2025, 1, 1)
DAYS_PER_YEAR = 365
# The bisection searches for annual factors in [1 / MAX_ANNUAL_FACTOR, MAX_ANNUAL_FACTOR].
MAX_ANNUAL_FACTOR = 100
_BISECTION_ITERATIONS = 52


def compute_accruals(
    holdings: DataFrame,
    pairs: DataFrame,
    silver: DataFrame,
    closing_date: date = CLOSING_DATE,
) -> DataFrame:
    """Compute each holding's interest and inflation factors and final nominal and real values.

    All four are null if the pair is unknown or the date range is invalid.
    """
    return _with_accrual_factors(holdings, pairs, silver, closing_date).selectExpr(
        "holding_id",
        "interest_factor",
        "inflation_factor",
        "principal * interest_factor AS nominal_value",
        "real_value",
    )


def compute_book_values(
    holdings: DataFrame,
    pairs: DataFrame,
    silver: DataFrame,
    first_date: date = FIRST_VALUATION_DATE,
    last_date: date = CLOSING_DATE,
) -> DataFrame:
    """Aggregate outstanding holdings and their accrued value per pair at each month start."""
    # Pre-aggregate holdings with the same start date and last valuation date into cohorts.
    last_valuation = F.expr(
        f"least(trunc(date_sub(end_date, 1), 'month'), DATE '{last_date}') AS last_seen"
    )
    cohorts = (
        holdings.dropna(subset=["pair_id", "start_date", "principal"])
        .groupBy("pair_id", F.expr("start_date AS day"), last_valuation)
        .agg(F.expr("count(*) AS holdings"), F.expr("sum(principal) AS principal"))
        .filter("day < last_seen")
    )
    interest_series = pairs.selectExpr("pair_id", "interest_series AS series_name")
    cohorts = materialize(salted_join(cohorts, interest_series, ["pair_id"]))

    valuation_dates = (
        interest_series.select("series_name")
        .distinct()
        .withColumn("day", F.explode(month_sequence(first_date, last_date)))
    )
    level_struct = F.expr("struct(day AS valuation_date, log AS valuation_log)")
    levels = (
        _with_cumulative_log_growth(valuation_dates, silver)
        .groupBy("series_name")
        .agg(F.sort_array(F.collect_list(level_struct)).alias("levels"))
    )
    # Explode each cohort only over the valuation dates on which it is outstanding.
    start_index, end_index = (
        F.greatest(
            month_number(date_col) - month_number(f"DATE '{first_date}'") + 1, F.lit(0)
        )
        for date_col in ("day", "last_seen")
    )
    outstanding_levels = F.inline(
        F.slice("levels", start_index + 1, end_index - start_index)
    )
    return (
        salted_join(
            _with_cumulative_log_growth(cohorts, silver),
            levels,
            ["series_name"],
            counted=cohorts,
        )
        .select("pair_id", "holdings", "principal", "log", outstanding_levels)
        .groupBy("pair_id", "valuation_date")
        .agg(
            F.expr("sum(holdings) AS holding_count"),
            F.expr("cast(sum(principal) AS decimal(28,2)) AS principal_total"),
            F.expr("sum(principal * exp(valuation_log - log)) AS accrued_total"),
        )
    )


def compute_real_yields(
    holdings: DataFrame,
    pairs: DataFrame,
    silver: DataFrame,
    closing_date: date = CLOSING_DATE,
) -> DataFrame:
    """Solve for the annual factor that compounds each account's principals to their real value.

    Holdings are pre-aggregated by duration, so an account has at most one term per distinct day
    count. Future value increases monotonically with the factor, so bisection on its logarithm
    always converges.
    """
    accounts = (
        _with_accrual_factors(
            holdings.filter("principal > 0"), pairs, silver, closing_date
        )
        .filter("days > 0")
        .groupBy("account_id", "days")
        .agg(
            F.expr("count(*) AS holdings"),
            F.expr("double(sum(principal)) AS principal"),
            F.expr("sum(real_value) AS real_value"),
        )
        .groupBy("account_id")
        .agg(
            F.expr("sum(holdings) AS holding_count"),
            F.expr("sum(real_value) AS real_value"),
            F.expr(
                f"collect_list(struct(principal, days / {DAYS_PER_YEAR} AS years)) AS terms"
            ),
        )
    )

    def future_value_sql(log_factor: str) -> str:
        return f"aggregate(terms, 0D, (sum, t) -> sum + t.principal * exp(t.years * {log_factor}))"

    log_bound = f"{math.log(MAX_ANNUAL_FACTOR)!r}D"
    bisection_sql = f"""aggregate(sequence(1, {_BISECTION_ITERATIONS}), 0D, (log, step) ->
        log + sign(real_value - {future_value_sql("log")}) * {log_bound} / power(2, step))"""
    in_range_sql = f"real_value BETWEEN {future_value_sql(f'-{log_bound}')} AND {future_value_sql(log_bound)}"
    return accounts.selectExpr(
        "* EXCEPT (terms)",
        f"if({in_range_sql}, exp({bisection_sql}), NULL) AS annual_factor",
    )


def _with_accrual_factors(
    holdings: DataFrame, pairs: DataFrame, silver: DataFrame, closing_date: date
) -> DataFrame:
    """Return each holding with ``days``, both factors and ``real_value``, null where undefined."""
    enriched_holdings = materialize(
        salted_join(holdings, pairs, ["pair_id"], "left")
        .withColumn("end_date", F.coalesce("end_date", F.lit(closing_date)))
        .withColumn(
            "days",
            F.expr("if(interest_series IS NULL, NULL, datediff(end_date, start_date))"),
        )
    )
    holding_cols = ("holding_id", "account_id", "principal", "days")
    lookups = enriched_holdings.selectExpr(
        *holding_cols,
        """stack(4,
            true, -1, interest_series, start_date, true, 1, interest_series, end_date,
            false, -1, inflation_series, start_date, false, 1, inflation_series, end_date
        ) AS (is_interest, sign, series_name, day)""",
    )
    return (
        _with_cumulative_log_growth(lookups, silver)
        .groupBy(*holding_cols)
        .agg(
            F.expr(
                "sum(sign * log) FILTER (WHERE days >= 0 AND is_interest) AS interest"
            ),
            F.expr(
                "sum(sign * log) FILTER (WHERE days >= 0 AND NOT is_interest) AS inflation"
            ),
        )
        .selectExpr(
            *holding_cols,
            "exp(interest) AS interest_factor",
            "exp(inflation) AS inflation_factor",
            "principal * exp(interest - inflation) AS real_value",
        )
    )


def _with_cumulative_log_growth(lookups: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``log``, the cumulative log growth of ``series_name`` before ``day``."""
    rates = silver.filter(USABLE_RATE_FILTER).select(
        "series_name",
        F.expr("reference_date AS day"),
        log_growth_factor("value_pct").alias("log"),
    )
    return with_total_before(lookups, rates, ["series_name"], "day", "log")
