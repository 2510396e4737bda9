"""Reports on late-arriving and missing observations."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.calendar import BusinessCalendar
from ratehouse.functions.dates import month_sequence, to_utc_date
from ratehouse.operators.ordered import ranked_percentile, with_rank
from ratehouse.plans.catalog import get_series_by_kind
from ratehouse.plans.config import FIRST_MONTH, LAST_MONTH
from ratehouse.plans.monthly import (
    HAS_BOTH_SIDES,
    series_date_window,
    join_series_to_pairs,
    aggregate_series_months,
    pivot_sides,
)
from ratehouse.plans.records import get_valid_records
from ratehouse.plans.tables import OBSERVATION_KEY


def compute_arrival_lags(records: DataFrame) -> DataFrame:
    """Compute arrival lag statistics in days and count out-of-order dates for each series."""
    date_desc_window = Window.partitionBy("series_name").orderBy(
        F.desc("reference_date")
    )
    arrivals = (
        get_valid_records(records)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.expr("min(ingested_at) AS arrival"))
        .withColumn("lag", F.datediff(to_utc_date("arrival"), "reference_date"))
        .withColumn(
            "overtaken", F.col("arrival") > F.min("arrival").over(date_desc_window)
        )
    )
    return (
        with_rank(arrivals, ["series_name"], "lag")
        .groupBy("series_name")
        .agg(
            F.expr("count(*) AS date_count"),
            ranked_percentile("lag", 50).alias("median_lag_days"),
            ranked_percentile("lag", 95).alias("p95_lag_days"),
            F.expr("max(lag) AS max_lag_days"),
            F.expr("count_if(overtaken) AS out_of_order_dates"),
            F.expr("max(reference_date) AS latest_date"),
        )
    )


def find_date_gaps(
    silver: DataFrame, catalog: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Find ranges of missing business days after the first date of each daily series.

    Gaps are derived from adjacent rows, which avoids generating every expected day per series.
    """
    is_first_row = F.row_number().over(series_date_window()) == 1
    gap_end_index = F.lead(calendar.before("reference_date"), 1, calendar.size).over(
        series_date_window()
    )
    return (
        get_series_by_kind(catalog, "interest")
        .join(silver.select(*OBSERVATION_KEY).hint("merge"), "series_name", "left")
        .withColumn("counts", is_first_row | calendar.contains("reference_date"))
        .filter("counts")
        .select(
            "series_name",
            F.coalesce(calendar.through("reference_date"), F.lit(0)).alias("after"),
            gap_end_index.alias("until"),
        )
        .filter("after < until")
        .select(
            "series_name",
            calendar.nth("after + 1").alias("gap_start"),
            calendar.nth("until").alias("gap_end"),
            F.expr("until - after AS missing_days"),
            F.expr(f"until = {calendar.size} AS still_open"),
        )
    )


def find_month_issues(
    silver: DataFrame,
    pairs: DataFrame,
    calendar: BusinessCalendar,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Find each pair's months that would be missing, duplicated, unexpected or incomplete in gold."""
    business_row_count = F.count_if(calendar.contains("reference_date")).alias(
        "business_rows"
    )
    series_months = aggregate_series_months(silver, business_row_count).drop("total")
    in_period = f"reference_month BETWEEN DATE '{first_month}' AND DATE '{last_month}'"
    expected_months = pairs.select(
        "pair_id",
        F.explode(month_sequence(first_month, last_month)).alias("reference_month"),
    )
    expected_days = calendar.through("last_day(reference_month)") - calendar.before(
        "reference_month"
    )
    return (
        pivot_sides(
            join_series_to_pairs(pairs, series_months).unionByName(
                expected_months, allowMissingColumns=True
            )
        )
        .filter(f"{in_period} OR {HAS_BOTH_SIDES}")
        .fillna(0)
        .withColumn("missing", expected_days - F.col("interest_business_rows"))
        .selectExpr(
            "pair_id",
            "reference_month",
            f"""CASE WHEN NOT ({in_period}) THEN 'outside_period'
                     WHEN interest_rows + inflation_rows = 0 THEN 'both_missing'
                     WHEN interest_rows = 0 THEN 'interest_missing'
                     WHEN inflation_rows = 0 THEN 'inflation_missing'
                     WHEN inflation_rows > 1 THEN 'inflation_repeated'
                     WHEN missing > 0 THEN 'interest_incomplete' END AS fault""",
            "int(interest_rows) AS interest_rows",
            "int(inflation_rows) AS inflation_rows",
            "int(missing) AS missing_days",
        )
        .filter("fault IS NOT NULL")
    )
