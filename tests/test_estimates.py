"""Check sketch-based estimates and numerical solutions against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from ratehouse.analytics.queries import account_real_yield
from ratehouse.reports.queries import approx_key_audit, approx_rate_quantiles
from ratehouse.sqltext import load_sql
from tests.awkward_data import awkward_tables
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_key_counts_are_within_five_percent(spark, data_dir):
    exact_rows = (
        run_sql(data_dir, load_sql("exact_key_counts"))
        .sort_by("ingest_month")
        .to_pylist()
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_key_audit(spark, data_dir)), exact_rows, strict=True
    ):
        month, row_count, *key_counts = expected.values()
        assert actual[:2] == (month, row_count)
        assert list(actual[2:]) == pytest.approx(key_counts, rel=0.05, abs=2)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = f"""
        SELECT coalesce(kind, 'unknown') AS kind,
               date_trunc('month', reference_date)::DATE AS month,
               list(value_pct ORDER BY value_pct) AS ranked
        FROM ({load_sql("typed_observations")}) LEFT JOIN series_catalog USING (series_name)
        GROUP BY ALL"""
    exact_rows = run_sql(data_dir, query).to_pylist()
    groups = {(group["kind"], group["month"]): group["ranked"] for group in exact_rows}

    estimates = defaultdict(dict)
    for kind, month, percentile, count, estimate in collect_sorted_rows(
        approx_rate_quantiles(spark, data_dir)
    ):
        sorted_values = groups[kind, month]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = count / 200 + 1
        assert count == len(sorted_values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )
        estimates[kind, month][percentile] = estimate

    assert estimates.keys() == groups.keys()
    for group_estimates in estimates.values():
        assert list(group_estimates) == [1, 25, 50, 75, 99]
        assert list(group_estimates.values()) == sorted(group_estimates.values())


def compute_reference_terms():
    """Return ``(principal, years, real value)`` for each valid holding, grouped by account."""
    tables = awkward_tables()
    pairs = {pair_id: names for pair_id, *names in tables["series_pairs"]}

    def compute_growth(series, start, end):
        return math.prod(
            float(1 + value / 100)
            for name, day, value, *_ in tables["silver_rates"]
            if name == series and start <= day < end and value > -100
        )

    terms_by_account = defaultdict(list)
    for _, account, pair_id, start, end, principal in tables["holdings"]:
        end = end or date(2025, 1, 1)
        if pair_id in pairs and start and start < end and principal and principal > 0:
            interest, inflation = (
                compute_growth(series, start, end) for series in pairs[pair_id]
            )
            amount = float(principal)
            years = (end - start).days / 365
            terms_by_account[account].append(
                (amount, years, amount * interest / inflation)
            )
    return terms_by_account


@pytest.mark.usefixtures("either_size")
def test_compounding_at_account_yield_reproduces_real_value(spark, awkward_dir):
    def compute_future_value(terms, factor):
        return sum(principal * factor**years for principal, years, _ in terms)

    terms_by_account = compute_reference_terms()
    actual = collect_sorted_rows(account_real_yield(spark, awkward_dir))
    assert [row[0] for row in actual] == sorted(terms_by_account)
    assert {factor is None for *_, factor in actual} == {True, False}
    for account, count, real_value, factor in actual:
        terms = terms_by_account[account]
        assert count == len(terms)
        assert real_value == pytest.approx(sum(value for *_, value in terms), rel=1e-9)
        if (
            compute_future_value(terms, 0.01)
            <= real_value
            <= compute_future_value(terms, 100)
        ):
            assert compute_future_value(terms, factor) == pytest.approx(
                real_value, rel=1e-12
            )
        else:
            assert factor is None
