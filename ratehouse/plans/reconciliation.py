"""Reconcile stored gold against silver and repair it, for when the changed rows are unknown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.plans.gold import (
    INPUT_COLUMNS,
    RATE_COLUMNS,
    WINDOW_ROWS,
    validate_gold_months,
)
from ratehouse.plans.loads import get_load_timestamp
from ratehouse.plans.monthly import pair_month_window
from ratehouse.plans.tables import GOLD
from ratehouse.scratch import checkpoint
from ratehouse.sources.warehouse import StoredTable

# The stored and recomputed accumulated rates may each be off by one in the last decimal place.
ACCUMULATION_TOLERANCE = "0.00000002"


def compare_gold(
    stored_df: DataFrame,
    silver_df: DataFrame,
    pairs: DataFrame,
    expected_months: int | None,
) -> DataFrame:
    """Compare stored gold with the values recomputed from ``silver_df``, per pair and month.

    ``due`` holds the recomputed values. ``status`` is the first match among ``missing`` (only
    recomputed), ``unsupported`` (only stored), ``stale_month`` (the month's own rates differ),
    ``stale_window`` (the preceding months or the accumulated rate differ) and ``current``.
    """
    months_df, failures_df = validate_gold_months(silver_df, pairs, expected_months)
    expected_df = months_df.join(failures_df, "pair_id", "left_anti")
    (interest, inflation), (rate, accumulated) = INPUT_COLUMNS, RATE_COLUMNS

    def differs(column: str) -> str:
        return f"stored.{column} IS DISTINCT FROM due.{column}"

    exists_in_both = "stored IS NOT NULL AND due IS NOT NULL"
    within_tolerance = (
        f"abs(stored.{accumulated} - due.{accumulated}) <= {ACCUMULATION_TOLERANCE}"
    )
    status = f"""
        CASE WHEN stored IS NULL THEN 'missing'
             WHEN due IS NULL THEN 'unsupported'
             WHEN {differs(interest)} OR {differs(inflation)} OR {differs(rate)} THEN 'stale_month'
             WHEN {differs("earlier")} OR {differs(accumulated)} AND ({within_tolerance}) IS NOT TRUE
                 THEN 'stale_window'
             ELSE 'current' END"""
    joined_df = _pack_gold_values(stored_df, "stored").join(
        _pack_gold_values(expected_df, "due"), list(GOLD.key), "full"
    )
    return joined_df.selectExpr(
        *GOLD.key,
        f"{status} AS status",
        f"if({exists_in_both}, {differs(interest)}, NULL) AS interest_changed",
        f"if({exists_in_both}, {differs(inflation)}, NULL) AS inflation_changed",
        f"stored.{rate} AS stored_real_pct",
        f"due.{rate} AS due_real_pct",
        "due",
    ).withColumn("due", F.col("due").dropFields("earlier"))


def repair_gold(
    gold_table: StoredTable,
    silver_df: DataFrame,
    pairs: DataFrame,
    expected_months: int | None,
) -> DataFrame:
    """Upsert missing and stale months, without deletes, and return the pre-repair comparison."""
    comparison_df = checkpoint(
        compare_gold(gold_table.read(), silver_df, pairs, expected_months)
    )
    repairs_df = comparison_df.filter("status NOT IN ('current', 'unsupported')")
    gold_table.stage_upsert(
        repairs_df.select(
            *GOLD.key, "due.*", F.lit(get_load_timestamp()).alias("updated_at")
        )
    ).publish()
    return comparison_df


def _pack_gold_values(gold_df: DataFrame, struct_name: str) -> DataFrame:
    lookback_window = pair_month_window().rowsBetween(1 - WINDOW_ROWS, -1)
    prior_rates = F.collect_list(F.struct("reference_month", RATE_COLUMNS[0])).over(
        lookback_window
    )
    return gold_df.select(
        *GOLD.key,
        F.struct(*INPUT_COLUMNS, *RATE_COLUMNS, prior_rates.alias("earlier")).alias(
            struct_name
        ),
    )
