"""Quality gate reports for bronze, silver and gold: what a load would reject, with counts."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.operators import quality
from ratehouse.plans.config import EXPECTED_MONTHS
from ratehouse.plans.gold import (
    PAIR_LABEL_EXPR,
    build_candidate_months,
    build_gold_rules,
)
from ratehouse.plans.records import (
    DELIVERY_KEY,
    deduplicate_bronze_records,
    with_typed_columns,
)
from ratehouse.plans.silver import SILVER_RULES
from ratehouse.scratch import checkpoint


def check_bronze_quality(
    records: DataFrame,
    required: Sequence[str] = ("data", "valor"),
    key: Sequence[str] = ("data",),
    *,
    strict: bool = False,
) -> DataFrame:
    """Check the not-null and unique-key rules for each delivery of raw records."""
    rules = quality.QualityRules(required=required, key=key)
    report = quality.check_quality(records, rules, DELIVERY_KEY)
    return (
        _enforce_rules(report, rules, F.concat_ws(" ", *DELIVERY_KEY))
        if strict
        else report
    )


def check_silver_quality(
    records: DataFrame, catalog: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Check bronze rows against the silver rules for each series in ``records`` or ``catalog``."""
    key_counts = quality.count_keys(
        with_typed_columns(deduplicate_bronze_records(records)), SILVER_RULES
    )
    series_counts = quality.summarize_key_counts(
        key_counts,
        SILVER_RULES,
        ["series_name"],
        expected=catalog.select("series_name"),
        extra=[
            F.expr(
                "count_if(row_count > 1 AND reference_date IS NOT NULL) AS repeated_dates"
            )
        ],
    )
    file_counts = records.groupBy("series_name").agg(
        F.expr(
            "count(DISTINCT if(data IS NULL OR valor IS NULL, NULL, source_file)) AS file_count"
        )
    )
    report = (
        series_counts.join(file_counts, "series_name", "full")
        .fillna(0)
        .selectExpr(
            "series_name",
            "row_count AS bronze_rows",
            "file_count",
            "null_reference_date AS bad_dates",
            "null_value_pct AS bad_values",
            "repeated_dates AS duplicate_key_count",
            "coalesce(verdict, 'empty') AS verdict",
        )
    )
    return (
        _enforce_rules(report, SILVER_RULES, F.col("series_name")) if strict else report
    )


def check_gold_quality(
    silver: DataFrame,
    pairs: DataFrame,
    expected_months: int | None = EXPECTED_MONTHS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Check each pair's monthly rows against the rules for publishing to gold."""
    rules = replace(
        build_gold_rules(expected_months), required=("real_interest_month_pct",)
    )
    null_count_column = "null_real_interest_month_pct"
    report = quality.summarize_key_counts(
        build_candidate_months(silver, pairs).withColumnRenamed(
            "undefined_rows", null_count_column
        ),
        rules,
        ["pair_id"],
        expected=pairs.select("pair_id"),
        extra=[
            F.expr("count(reference_month) AS month_count"),
            F.expr("min(reference_month) AS first_month"),
            F.expr("max(reference_month) AS last_month"),
        ],
    ).selectExpr(
        "pair_id",
        "row_count",
        "month_count",
        f"{null_count_column} AS undefined_rows",
        "duplicate_key_count",
        "first_month",
        "last_month",
        "verdict",
    )
    return _enforce_rules(report, rules, F.expr(PAIR_LABEL_EXPR)) if strict else report


def check_table_quality(
    tables: Mapping[str, DataFrame], rules: Mapping[str, quality.QualityRules]
) -> DataFrame:
    """Return one quality summary row per table in ``rules``; ``null_values`` counts null cells."""

    def check_table(name: str) -> DataFrame:
        null_count_expr = (
            " + ".join(f"`null_{column}`" for column in rules[name].required) or "0L"
        )
        return quality.check_quality(tables[name], rules[name]).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.expr(f"{null_count_expr} AS null_values"),
            "duplicate_key_count",
            "verdict",
        )

    return reduce(DataFrame.unionByName, map(check_table, rules))


def _enforce_rules(
    report: DataFrame, rules: quality.QualityRules, dataset_label: Column
) -> DataFrame:
    report = checkpoint(report)
    quality.enforce(quality.get_failures(report, rules, dataset_label), report)
    return report
