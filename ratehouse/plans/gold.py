"""Gold layer: mean interest, inflation, real rate and its 12-month accumulation per pair and month.

Monthly interest is the arithmetic mean of the daily rates, not their compounded value. The rolling
window is row-based, not calendar-based: early windows are partial, and a gap extends the window to
an older month.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ratehouse.functions.dates import month_start
from ratehouse.functions.parsing import RATE_TYPE
from ratehouse.functions.rates import (
    compound_factors,
    decimal_mean,
    published_real_rate,
    rounded_growth_factor,
)
from ratehouse.operators import quality
from ratehouse.operators.ordered import around_months_of
from ratehouse.operators.skew import prefilter_by_broadcast, salted_join
from ratehouse.plans.config import Config
from ratehouse.plans.loads import LayerLoad, get_load_timestamp, record_rejections
from ratehouse.plans.monthly import (
    HAS_BOTH_SIDES,
    pair_month_window,
    build_pair_months,
    unpivot_pairs,
    aggregate_series_months,
    pivot_sides,
)
from ratehouse.plans.tables import GOLD, SILVER
from ratehouse.scratch import materialize
from ratehouse.sources.warehouse import StoredTable

WINDOW_ROWS = 12
INPUT_COLUMNS = ("interest_avg_month_pct", "inflation_month_pct")
RATE_COLUMNS = ("real_interest_month_pct", "real_interest_accumulated_12m_pct")
GOLD_COLUMNS = (*GOLD.key, *INPUT_COLUMNS, *RATE_COLUMNS)
PAIR_LABEL_EXPR = "concat('pair ', pair_id)"
_IS_RATE_DEFINED = "inflation_month_pct != -100"


def build_gold_rules(expected_months: int | None) -> quality.QualityRules:
    """Return the quality rules that a pair's monthly rows must pass to be published."""
    return quality.QualityRules(
        required=RATE_COLUMNS, key=GOLD.key, expected_rows=expected_months
    )


def build_candidate_months(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the months in which both series of a pair have data, with the two real rate inputs.

    ``row_count`` is the number of inflation values in the month, and ``undefined_rows`` the number
    equal to -100. Inflation is null unless the month has exactly one value.
    """
    return _select_rate_inputs(
        build_pair_months(pairs, _aggregate_series_months(silver))
    )


def with_real_rates(
    months_df: DataFrame, window: WindowSpec | None = None
) -> DataFrame:
    """Add the real rate and its accumulation over ``window``, by default each pair's months.

    A rate that overflows is null. ``overflow`` is set if the accumulated rate overflows.
    """
    window = window or pair_month_window()
    lagged_factors = {
        f"_factor{n}": F.lag("_factor", n).over(window) for n in range(1, WINDOW_ROWS)
    }
    factor_cols = ["_factor", *lagged_factors]
    rate_col, accumulated_col = RATE_COLUMNS
    return (
        months_df.withColumn(rate_col, published_real_rate(*INPUT_COLUMNS))
        .withColumn("_factor", rounded_growth_factor(rate_col))
        .withColumns(lagged_factors)
        .withColumn(accumulated_col, compound_factors(factor_cols))
        .withColumn(
            "overflow", F.coalesce(*factor_cols).isNotNull() & F.isnull(accumulated_col)
        )
        .drop(*factor_cols)
    )


def compute_monthly_real_interest(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return gold rows for every month with a defined real rate, even for incomplete pairs."""
    return with_real_rates(_get_defined_months(silver, pairs)).select(*GOLD_COLUMNS)


def load_gold(
    spark: SparkSession,
    config: Config,
    pairs: DataFrame,
    silver: DataFrame | None = None,
) -> LayerLoad:
    """Build gold from the stored silver table, or ``silver``, and upsert the valid pairs.

    A pair is rejected entirely unless it has the expected row count, no duplicate months, and no
    rate that is undefined or overflows.
    """
    warehouse = config.warehouse(spark)
    if silver is None:
        silver = warehouse.table(SILVER).read()
    months_df, failures_df = validate_gold_months(silver, pairs, config.expected_months)
    rejections = record_rejections(warehouse, GOLD.name, failures_df, config.strict)

    valid_df = months_df.join(rejections, "pair_id", "left_anti")
    load_timestamp = get_load_timestamp()
    gold_df = valid_df.select(*GOLD_COLUMNS, F.lit(load_timestamp).alias("updated_at"))
    load = LayerLoad(
        warehouse.table(GOLD).stage_upsert(gold_df), rejections, load_timestamp
    )
    return load.expecting_rows(warehouse, config.strict).publish()


def validate_gold_months(
    silver: DataFrame, pairs: DataFrame, expected_months: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the monthly rates of all pairs, and the pairs that fail :func:`build_gold_rules`."""
    months_df = materialize(with_real_rates(build_candidate_months(silver, pairs)))
    # A month with several inflation values counts as that many rows with a duplicate key.
    key_counts = months_df.selectExpr(
        "pair_id",
        "row_count",
        "if(row_count = 1, int(real_interest_month_pct IS NULL), undefined_rows)"
        " AS null_real_interest_month_pct",
        "int(overflow) AS null_real_interest_accumulated_12m_pct",
    )
    rules = build_gold_rules(expected_months)
    report = quality.summarize_key_counts(
        key_counts, rules, ["pair_id"], expected=pairs.select("pair_id")
    )
    return months_df, quality.get_failures(report, rules, F.expr(PAIR_LABEL_EXPR))


def rebuild_gold(gold: StoredTable, silver: DataFrame, pairs: DataFrame) -> None:
    """Store :func:`monthly_real_interest` whole, as the state from which refreshes start."""
    gold_df = compute_monthly_real_interest(silver, pairs)
    gold.stage_replace(
        gold_df.withColumn("updated_at", F.lit(get_load_timestamp()))
    ).publish()


def refresh_gold(
    gold: StoredTable,
    silver: DataFrame,
    changed_keys: DataFrame,
    pairs: DataFrame,
    *,
    withdraw: bool = True,
) -> DataFrame:
    """Apply :func:`compute_gold_changes` to the stored table and return the applied changes.

    If ``withdraw`` is False, months that no longer have a real rate are not deleted. The history of
    a new pair is backfilled only by :func:`rebuild_gold`.
    """
    changes_df = materialize(
        compute_gold_changes(gold.read(), silver, changed_keys, pairs)
    )
    upserts_df = changes_df.filter("action != 'delete'")
    deletes_df = changes_df.filter("action = 'delete'") if withdraw else None
    gold.stage_upsert(
        upserts_df.withColumn("updated_at", F.lit(get_load_timestamp())), deletes_df
    ).publish()
    return changes_df if withdraw else upserts_df


def compute_gold_changes(
    current_gold: DataFrame,
    silver: DataFrame,
    changed_keys: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """What turns ``stored`` gold into :func:`monthly_real_interest` of ``silver``.

    ``changed`` lists the series and dates written to silver since. ``action`` is ``insert``,
    ``update`` or ``delete``; a row is updated if anything in its window differs. Silver is read
    only for the changed months of the affected pairs, as gold holds the inputs of all others.
    """
    # A window changed if and only if the latest change so far is no older than its first row.
    last_change = F.max(F.expr("if(old <=> new, NULL, reference_month)")).over(
        pair_month_window()
    )
    active_months_window = Window.partitionBy("pair_id", "withdrawn").orderBy(
        "reference_month"
    )
    months_df = (
        _join_old_and_new_inputs(current_gold, silver, changed_keys, pairs)
        .withColumns({"last_change": last_change, "withdrawn": F.isnull("new")})
        .withColumn(
            "window_start",
            F.lag("reference_month", WINDOW_ROWS - 1).over(active_months_window),
        )
        .select("*", "new.*")
    )
    action_expr = "CASE WHEN withdrawn THEN 'delete' WHEN old IS NULL THEN 'insert' ELSE 'update' END"
    return (
        with_real_rates(months_df, active_months_window)
        .filter("withdrawn OR last_change >= coalesce(window_start, last_change)")
        .selectExpr(*GOLD_COLUMNS, f"{action_expr} AS action")
    )


def _join_old_and_new_inputs(
    current_gold: DataFrame,
    silver: DataFrame,
    changed_keys: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """Return the nullable ``old`` and ``new`` inputs per month for pairs with a changed series."""
    changed_months = changed_keys.select(
        "series_name", month_start("reference_date").alias("reference_month")
    )
    affected_months = salted_join(
        unpivot_pairs(pairs), changed_months.distinct(), ["series_name"]
    )
    recompute_keys = materialize(
        affected_months.select(*GOLD.key)
        .distinct()
        .join(unpivot_pairs(pairs), "pair_id")
    )

    pruned_silver = silver.filter(
        around_months_of(recompute_keys, "reference_month", "reference_date")
    )
    months_df = _aggregate_series_months(
        prefilter_by_broadcast(pruned_silver, recompute_keys.select("series_name"))
    )
    sides_df = salted_join(
        recompute_keys, months_df, ["series_name", "reference_month"], "left"
    ).drop("series_name")

    inputs_expr = f"struct({', '.join(INPUT_COLUMNS)})"
    affected_pairs = recompute_keys.select("pair_id").distinct()
    old_inputs_df = current_gold.join(
        affected_pairs, "pair_id", "left_semi"
    ).selectExpr(*GOLD.key, f"{inputs_expr} AS old")
    combined_df = sides_df.unionByName(old_inputs_df, allowMissingColumns=True)
    pivoted_df = pivot_sides(combined_df, old=F.max("old"), due=F.count("side") > 0)
    new_inputs_expr = (
        f"if({HAS_BOTH_SIDES} AND {_IS_RATE_DEFINED}, {inputs_expr}, NULL)"
    )
    months_df = _select_rate_inputs(
        pivoted_df, "old", "due", "interest_rows", "inflation_rows"
    )
    return months_df.selectExpr(
        *GOLD.key, "old", f"if(due, {new_inputs_expr}, old) AS new"
    )


def _aggregate_series_months(silver: DataFrame) -> DataFrame:
    return aggregate_series_months(
        silver, F.expr("count_if(value_pct = -100) AS undefined")
    )


def _select_rate_inputs(pivoted_df: DataFrame, *extra_cols: str) -> DataFrame:
    single_inflation_value = F.expr("if(inflation_rows = 1, inflation_total, NULL)")
    return pivoted_df.select(
        *GOLD.key,
        decimal_mean("interest_total", "interest_rows").alias("interest_avg_month_pct"),
        single_inflation_value.cast(RATE_TYPE).alias("inflation_month_pct"),
        F.expr("inflation_rows AS row_count"),
        F.expr("inflation_undefined AS undefined_rows"),
        *extra_cols,
    )


def _get_defined_months(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    return (
        build_candidate_months(silver, pairs)
        .filter(_IS_RATE_DEFINED)
        .select(*GOLD.key, *INPUT_COLUMNS)
    )
