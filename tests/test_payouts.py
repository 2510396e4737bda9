from datetime import date, timedelta
from decimal import Decimal

import pytest

from ratehouse.analytics.payouts import restate_payouts
from tests.support import create_input_df, instant, get_physical_plan, spelt


def compute_restated_payouts(spark, periods, records):
    """Return paid and due values and late and revised date counts per period, for a principal of 100."""
    holdings = [(n, 7, 1, *period, Decimal(100)) for n, period in enumerate(periods)]
    records = [
        ("rate", spelt(day), value, "/f", instant(ingested_at))
        for day, value, ingested_at in records
    ]
    result_df = restate_payouts(
        create_input_df(spark, "holdings", holdings),
        create_input_df(spark, "series_pairs", [(1, "rate", "prices")]),
        create_input_df(spark, "raw_observations", records),
    )
    return [pytest.approx(row[2:]) for row in sorted(result_df.collect())]


def january_date(day):
    return date(2020, 1, day)


def test_payout_uses_only_records_ingested_before_payout_date(spark, either_size):
    records = [
        (january_date(1), "10", "2019-12-30T00:00:00"),
        (january_date(1), "20", "2020-01-03T23:59:59"),
        (january_date(1), "10.0", "2020-01-05T00:00:00"),
        (january_date(2), "50", "2020-01-03T00:00:00"),
        (january_date(2), "25", "2020-01-03T00:00:00"),
        (january_date(2), "-100", "2020-01-04T00:00:00"),
    ]
    periods = [(january_date(1), january_date(end)) for end in range(1, 7)] + [
        (january_date(3), january_date(9))
    ]
    assert compute_restated_payouts(spark, periods, records * 2) == [
        (110, 110, 0, 0),
        (110, 165, 1, 0),
        (180, 165, 0, 1),
        (180, 165, 0, 1),
        (165, 165, 0, 0),
        (100, 100, 0, 0),
    ]


def test_date_blocks_cover_each_holding_date_exactly_once(spark):
    offsets = (
        -40_000,
        -513,
        -512,
        -9,
        -1,
        0,
        1,
        7,
        8,
        63,
        64,
        511,
        512,
        32_767,
        32_768,
        70_000,
    )
    days = [date(1970, 1, 1) + timedelta(offset) for offset in offsets]
    periods = [
        (start, end) for start in days for end in [*days, date.max] if start < end
    ]
    actual = compute_restated_payouts(
        spark, periods, [(day, "100", "1800-01-01T00:00:00") for day in days]
    )
    expected_values = [
        100 * 2 ** sum(start <= day < end for day in days) for start, end in periods
    ]
    assert actual == [(value, value, 0, 0) for value in expected_values]


def test_records_and_holdings_are_each_shuffled_once(spark):
    ingested_at = instant("2020-01-03T12:00:00")
    result_df = restate_payouts(
        create_input_df(
            spark,
            "holdings",
            [(1, 7, 1, january_date(1), january_date(9), Decimal(100))],
        ),
        create_input_df(spark, "series_pairs", [(1, "rate", "prices")]),
        create_input_df(
            spark, "raw_observations", [("rate", "02/01/2020", "1", "/f", ingested_at)]
        ),
    )
    assert get_physical_plan(result_df).count("Exchange ") == 2
