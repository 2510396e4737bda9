"""Lineage reports that trace rows from source files through the layers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import month_start
from ratehouse.operators.ordered import with_total_before
from ratehouse.operators.skew import salted_join
from ratehouse.plans.gold import WINDOW_ROWS
from ratehouse.plans.monthly import build_pair_months, aggregate_series_months
from ratehouse.plans.records import (
    ARRIVAL_STRUCT,
    IS_VALID,
    get_valid_records,
    with_typed_columns,
)
from ratehouse.plans.tables import OBSERVATION_KEY
from ratehouse.plans.uploads import FILE_KEY
from ratehouse.scratch import materialize


def find_file_overlaps(records: DataFrame) -> DataFrame:
    """Report each file's date range and its overlaps and conflicts with other files in the series.

    To avoid a self-join, overlaps are counted as the ranges that start on or before a file's last
    date, minus those that end before its first date. Both are running totals by date per series.
    """
    file_stats = materialize(_count_shared_dates(records))
    endpoints = file_stats.selectExpr(
        "*",
        """stack(2, 1, first_date, date_add(last_date, 1), -1, last_date, first_date)
           AS (sign, edge, day)""",
    )
    endpoint_counts = endpoints.groupBy(
        "series_name", "sign", F.expr("edge AS day")
    ).agg(F.expr("sum(sign) AS files"))
    return (
        with_total_before(
            endpoints, endpoint_counts, ["series_name", "sign"], "day", "files"
        )
        .groupBy(*FILE_KEY, "first_date", "last_date", "date_count")
        .agg(
            F.expr("sum(files) - 1 AS overlapping_files"),
            F.expr("any_value(shared_dates) AS shared_dates"),
            F.expr("any_value(conflicting_dates) AS conflicting_dates"),
        )
    )


def _count_shared_dates(records: DataFrame) -> DataFrame:
    """Count each file's dates, those shared with other files, and those with conflicting values.

    Each month's days are encoded as an integer bitmask, so the join runs on months, not records.
    Files are compared by a 64-bit hash to avoid a sort-based aggregation.
    """
    month_key = ["series_name", "month"]
    day_bits = get_valid_records(records).withColumns(
        {
            "month": month_start("reference_date"),
            "day": F.expr("shiftleft(1, day(reference_date) - 1)"),
        }
    )
    file_months = materialize(
        day_bits.groupBy(*month_key, "source_file").agg(
            F.expr("bit_or(day) AS days"),
            F.expr("min(reference_date) AS first_date"),
            F.expr("max(reference_date) AS last_date"),
        )
    )
    shared_days = (
        day_bits.withColumn("file", F.xxhash64("source_file"))
        .groupBy(*month_key, "day")
        .agg(
            F.expr("min(file) < max(file) AS is_shared"),
            F.expr("min(value_pct) < max(value_pct) AS is_disputed"),
        )
        .filter("is_shared")
        .groupBy(*month_key)
        .agg(
            F.expr("bit_or(day) AS shared"),
            F.expr("bit_or(if(is_disputed, day, 0)) AS disputed"),
        )
    )
    return (
        salted_join(file_months, shared_days, month_key, "left")
        .fillna(0, ["shared", "disputed"])
        .groupBy(*FILE_KEY)
        .agg(
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(bit_count(days)) AS date_count"),
            F.expr("sum(bit_count(days & shared)) AS shared_dates"),
            F.expr("sum(bit_count(days & disputed)) AS conflicting_dates"),
        )
    )


def trace_gold_lineage(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Report the gold months affected directly or via the rolling window, per pair, side and file."""
    series_months = aggregate_series_months(
        silver, F.expr("collect_list(source_file) AS paths")
    ).selectExpr(
        "series_name",
        "reference_month",
        "rows",
        """transform(array_distinct(paths), path -> named_struct(
               'source_file', path, 'rows', size(paths) - size(array_remove(paths, path))
           )) AS files""",
    )
    pair_window = Window.partitionBy("pair_id").orderBy("reference_month")
    forward_window = pair_window.rowsBetween(Window.currentRow, WINDOW_ROWS - 1)
    file_contributions = (
        build_pair_months(pairs, series_months)
        .withColumns(
            {
                "position": F.row_number().over(pair_window),
                "reach": F.count("*").over(forward_window),
                "reach_end": F.max("reference_month").over(forward_window),
            }
        )
        .selectExpr(
            "*",
            "stack(2, 'interest', interest_files, 'inflation', inflation_files) AS (side, files)",
        )
        .selectExpr(
            "* EXCEPT (interest_files, inflation_files, files)", "inline(files)"
        )
    )
    # Truncate each month's forward window at the file's next month to avoid double counting.
    file_window = Window.partitionBy("pair_id", "side", "source_file").orderBy(
        "position"
    )
    return (
        file_contributions.withColumn(
            "until_next", F.lead("position").over(file_window) - F.col("position")
        )
        .groupBy("pair_id", "side", "source_file")
        .agg(
            F.expr("sum(rows) AS observation_count"),
            F.expr("count(*) AS direct_months"),
            F.expr("sum(least(reach, until_next)) AS affected_months"),
            F.expr("min(reference_month) AS first_month"),
            F.expr("max(reach_end) AS last_month"),
        )
    )


def reconcile_raw_to_silver(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Count each series' raw rows by outcome and compare its latest values with silver."""
    raw_values = with_typed_columns(records).selectExpr(
        *OBSERVATION_KEY, f"if({IS_VALID}, {ARRIVAL_STRUCT}, NULL) AS arrival"
    )
    silver_values = silver.selectExpr(*OBSERVATION_KEY, "value_pct AS stored")
    observation_stats = (
        raw_values.unionByName(silver_values, allowMissingColumns=True)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.expr("count_if(stored IS NULL) AS rows"),
            F.expr("count(arrival) AS valid_rows"),
            F.expr("max(arrival).value_pct AS latest"),
            F.expr("max(stored) AS stored"),
        )
    )
    return observation_stats.groupBy("series_name").agg(
        F.expr("sum(rows) AS raw_rows"),
        F.expr("sum(rows - valid_rows) AS invalid_rows"),
        F.expr("sum(valid_rows) - count(latest) AS superseded_rows"),
        F.expr("count_if(latest = stored) AS matching_rows"),
        F.expr("count_if(latest != stored) AS differing_rows"),
        F.expr("count_if(latest IS NOT NULL AND stored IS NULL) AS missing_in_silver"),
        F.expr("count_if(latest IS NULL AND stored IS NOT NULL) AS only_in_silver"),
        F.expr("count(stored) AS silver_rows"),
    )
