"""Plausibility reports for well-formed values: outliers, percentiles and audit samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import month_start
from ratehouse.functions.parsing import RATE_TYPE
from ratehouse.operators.ordered import ranked_percentile, with_rank
from ratehouse.plans.catalog import with_catalog_label
from ratehouse.plans.records import get_valid_records
from ratehouse.plans.tables import OBSERVATION_KEY
from ratehouse.scratch import checkpoint

# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Rates below this magnitude have at most 15 digits, so they round-trip through a double exactly.
_MAX_EXACT_DOUBLE = 1e7


def find_outliers(
    silver_df: DataFrame, mad_threshold: int = 10, min_rows: int = 12
) -> DataFrame:
    """Return values over ``mad_threshold`` median absolute deviations from their series median."""

    def with_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        median = ranked_percentile(input_col, 50).over(
            Window.partitionBy("series_name")
        )
        return with_rank(df, ["series_name"], input_col).withColumn(output_col, median)

    median_df = with_median(silver_df, "value_pct", "median_pct")
    deviations_df = median_df.withColumn(
        "distance", F.expr("abs(value_pct - median_pct)")
    )
    return (
        with_median(deviations_df, "distance", "mad_pct")
        .filter(F.col("peers") >= min_rows)
        .filter(
            (F.col("mad_pct") > 0)
            & (F.col("distance") > F.col("mad_pct") * mad_threshold)
        )
        .select(*OBSERVATION_KEY, "value_pct", "median_pct", "mad_pct")
    )


def estimate_rate_percentiles(
    records_df: DataFrame,
    catalog_df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of valid records by kind and month. Each is an actual input value."""
    group_cols = ["kind", "reference_month"]
    values_df = with_catalog_label(
        get_valid_records(records_df), catalog_df, "kind", counted=records_df
    ).select(
        "kind",
        month_start("reference_date").alias("reference_month"),
        "value_pct",
        F.expr("double(value_pct) AS estimate"),
    )
    approx_percentiles = F.percentile_approx(
        "estimate", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), approx_percentiles)
    estimates_df = checkpoint(
        values_df.groupBy(*group_cols)
        .agg(F.expr("count(*) AS record_count"), percentile_map.alias("estimates"))
        .selectExpr(
            *group_cols, "record_count", "explode(estimates) AS (percentile, estimate)"
        )
    )

    # percentile_approx uses doubles. In the rare case that an estimate exceeds double precision,
    # join back to the input to recover the original decimal.
    estimate = F.col("estimate").try_cast(RATE_TYPE)
    imprecise_df = estimates_df.filter(F.abs("estimate") >= _MAX_EXACT_DOUBLE)
    if not imprecise_df.isEmpty():
        join_keys = [*group_cols, "estimate"]
        originals_df = (
            values_df.filter(F.abs("estimate") >= _MAX_EXACT_DOUBLE)
            .groupBy(*join_keys)
            .agg(F.expr("min(value_pct) AS original"))
        )
        estimates_df = estimates_df.join(originals_df, join_keys, "left")
        estimate = F.coalesce("original", estimate)
    return estimates_df.select(
        *group_cols, "percentile", "record_count", estimate.alias("estimate_pct")
    )


def draw_weighted_sample(silver_df: DataFrame, samples_per_year: int = 3) -> DataFrame:
    """Draw a weighted sample stratified by series and year, selected by a hash of name and date."""
    sample_hash = F.expr("sha2(concat(series_name, '|', string(reference_date)), 256)")
    with_year_df = silver_df.withColumn("year", F.year("reference_date"))
    return (
        with_rank(with_year_df, ["series_name", "year"], sample_hash)
        .filter(F.col("rank") <= samples_per_year)
        .selectExpr(
            *OBSERVATION_KEY,
            "value_pct",
            "source_file",
            "peers AS stratum_rows",
            f"peers / least(peers, {int(samples_per_year)}) AS weight",
        )
    )
