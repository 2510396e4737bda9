"""Restate the payouts of closed holdings for late-arriving and revised rates.

Each observation's revision history is converted to deltas with effective dates. A holding's totals
are the sums of the deltas dated on or after its start that took effect before its payout.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.dates import to_utc_date
from ratehouse.functions.rates import USABLE_RATE_FILTER, growth_factor
from ratehouse.operators.skew import find_hot_keys, salted_join, salt_hot_keys
from ratehouse.plans.records import ARRIVAL_STRUCT, get_valid_records
from ratehouse.plans.tables import OBSERVATION_KEY
from ratehouse.scratch import materialize

_SERIES_KEY = ["series_name"]
_AMOUNT_COLUMNS = ("paid_log", "due_log", "late", "revised")
_HOLDING_COLUMNS = ("holding_id", "account_id", "principal")
_TOTALS_SCHEMA = (
    "holding_id long, account_id long, principal double, "
    "paid_log double, due_log double, late double, revised double"
)


def restate_payouts(
    holdings: DataFrame, pairs: DataFrame, records: DataFrame
) -> DataFrame:
    """Value each closed holding at the rates known before its payout date and at the latest rates.

    ``late_dates`` counts dates that had no value at payout, and ``revised_dates`` counts those
    whose value has changed since. Holdings with an unknown pair, a null principal or a duration of
    less than one day are excluded.
    """
    closed_holdings = holdings.filter("principal IS NOT NULL AND start_date < end_date")
    interest_series = pairs.selectExpr("pair_id", "interest_series AS series_name")
    series_holdings = materialize(
        salted_join(closed_holdings, interest_series, ["pair_id"]).selectExpr(
            "series_name",
            "bigint(holding_id) AS holding_id",
            "bigint(account_id) AS account_id",
            "double(principal) AS principal",
            "unix_date(start_date) AS start",
            "unix_date(end_date) AS end",
        )
    )
    totals = []
    hot_key_results = (
        find_hot_keys(df, _SERIES_KEY, with_nulls=False)
        for df in (series_holdings, records)
    )
    if hot_key_dfs := [keys for keys in hot_key_results if keys is not None]:
        # For skewed series, reduce the records to deltas before the cogroup and salt the holdings.
        hot_keys = F.broadcast(reduce(DataFrame.union, hot_key_dfs))
        hot_holdings, hot_records = (
            df.join(hot_keys, _SERIES_KEY, "left_semi")
            for df in (series_holdings, records)
        )
        totals.append(
            _compute_holding_totals(
                *salt_hot_keys(hot_holdings, _compute_deltas(hot_records), _SERIES_KEY)
            )
        )
        series_holdings, records = (
            df.join(hot_keys, _SERIES_KEY, "left_anti")
            for df in (series_holdings, records)
        )
    # Repartition the remaining records by series so that all later steps reuse one shuffle.
    totals.append(
        _compute_holding_totals(
            series_holdings,
            _compute_deltas(records.repartition(*_SERIES_KEY)),
            _SERIES_KEY,
        )
    )
    return reduce(DataFrame.union, totals).selectExpr(
        "holding_id",
        "account_id",
        "principal * exp(if(late + revised = 0, due_log, paid_log)) AS paid_value",
        "principal * exp(due_log) AS due_value",
        "int(late) AS late_dates",
        "int(revised) AS revised_dates",
    )


def _compute_deltas(records: DataFrame) -> DataFrame:
    """Compute the deltas that each observation contributes to holdings paid out after ``day``.

    An observation is due from its reference date and counts as late until its first value arrives.
    Each later value replaces the previous one. Only the latest record per day is kept, which limits
    an observation's history to one version per day.
    """
    history_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("day")
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = (
        get_valid_records(records)
        .filter(USABLE_RATE_FILTER)
        .withColumn("day", F.greatest("reference_date", to_utc_date("ingested_at")))
        .groupBy(*OBSERVATION_KEY, "day")
        .agg(F.expr(f"max({ARRIVAL_STRUCT}).value_pct AS known"))
        .withColumns(
            {
                "before": F.lag("known").over(history_window),
                "final": F.last("known").over(full_window),
            }
        )
        .filter("known IS DISTINCT FROM before")
    )
    log_cols = {
        f"{name}_log": F.log(growth_factor(name))
        for name in ("known", "before", "final")
    }
    due_delta_sql = "before IS NULL, reference_date, 0D, final_log, 1, 0"
    arrival_delta_sql = """true, day, known_log - coalesce(before_log, 0), 0D, -int(before IS NULL),
        int(known != final) - int(coalesce(before != final, false))"""
    stack_sql = f"stack(2, {due_delta_sql}, {arrival_delta_sql}) AS (happens, day, {', '.join(_AMOUNT_COLUMNS)})"
    return (
        versions.withColumns(log_cols)
        .selectExpr(*OBSERVATION_KEY, stack_sql)
        .filter("happens")
    )


def _compute_holding_totals(
    held: DataFrame, changes: DataFrame, group_cols: list[str]
) -> DataFrame:
    epoch_day_exprs = "unix_date(reference_date) AS dated", "unix_date(day) AS day"
    changes = changes.selectExpr(*group_cols, *epoch_day_exprs, *_AMOUNT_COLUMNS)
    return (
        held.groupBy(*group_cols)
        .cogroup(changes.groupBy(*group_cols))
        .applyInArrow(_sum_deltas, _TOTALS_SCHEMA)
    )


def _sum_deltas(held: pa.Table, changes: pa.Table) -> pa.Table:
    """For each holding, sum the deltas dated on or after its start and effective before its end.

    With reference dates ranked in descending order, a holding covers a prefix of the ranks. As in a
    Fenwick tree, the prefix splits into one aligned block per set bit of its length. Deltas within
    a block are sorted by effective date, so prefix sums give the block totals.
    """
    totals = np.zeros((len(held), len(_AMOUNT_COLUMNS)))
    if len(held) and (num_changes := len(changes)):
        changes = changes.sort_by("day")
        amounts = np.column_stack(
            [changes[name].to_numpy() for name in _AMOUNT_COLUMNS]
        )
        negated_dates, date_ranks = np.unique(
            -changes["dated"].to_numpy(), return_inverse=True
        )
        date_counts = np.searchsorted(negated_dates, -held["start"].to_numpy(), "right")
        effective_counts = np.searchsorted(
            changes["day"].to_numpy(), held["end"].to_numpy()
        )
        prefix_sums = np.zeros((num_changes + 1, len(_AMOUNT_COLUMNS)))
        for bit in range(len(negated_dates).bit_length()):
            sorted_keys = np.sort(
                (date_ranks >> bit) * num_changes + np.arange(num_changes)
            )
            np.cumsum(
                amounts.take(sorted_keys % num_changes, axis=0),
                axis=0,
                out=prefix_sums[1:],
            )
            holding_indices = np.flatnonzero(date_counts >> bit & 1)
            block_offsets = ((date_counts[holding_indices] >> bit) - 1) * num_changes
            start, stop = np.searchsorted(
                sorted_keys,
                [block_offsets, block_offsets + effective_counts[holding_indices]],
            )
            totals[holding_indices] += prefix_sums[stop] - prefix_sums[start]
    return pa.table(
        {name: held[name] for name in _HOLDING_COLUMNS}
        | dict(zip(_AMOUNT_COLUMNS, totals.T))
    )
