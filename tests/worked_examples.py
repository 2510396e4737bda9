"""Small synthetic inputs with hand-calculated expected results, covering each query's edge cases.

Tables are written with one row per line. A dash represents null, a YYYY-MM date is parsed as the
first day of that month, and floating-point values may be written as fractions.
"""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa

from tests.support import (
    MONTHS,
    create_arrow_table,
    instant,
    make_payload,
    make_silver_rows,
    spelt,
)


class Example(NamedTuple):
    tables: dict
    result: str
    where: str = (
        "true"  # SQL predicate selecting the output rows to compare with `result`
    )


def parse_rows(text, schema):
    def parse_value(token, data_type):
        if token == "-":
            return None
        if pa.types.is_date(data_type):
            return date.fromisoformat(f"{token}-01"[:10])
        parsers = {
            pa.types.is_timestamp: instant,
            pa.types.is_integer: int,
            pa.types.is_decimal: Decimal,
            pa.types.is_floating: lambda token: float(Fraction(token)),
            pa.types.is_boolean: {"true": True, "false": False}.get,
        }
        return next(
            (parser for is_type, parser in parsers.items() if is_type(data_type)), str
        )(token)

    rows = (line.split() for line in text.strip().splitlines())
    return [
        tuple(parse_value(*cell) for cell in zip(row, schema.types, strict=True))
        for row in rows
    ]


def table(name, text):
    return {name: parse_rows(text, create_arrow_table(name, []).schema)}


def silver(**series):
    """Build ``silver_rates`` from ``date:value`` tokens or monthly values starting in January 2020."""
    rows = []
    for name, values in series.items():
        dates = MONTHS
        if isinstance(values, str):
            schema = pa.schema({"day": pa.date32(), "value": pa.decimal128(18, 8)})
            dates, values = zip(
                *parse_rows("\n".join(values.split()).replace(":", " "), schema)
            )
        rows += make_silver_rows({name: values}, dates)
    return {"silver_rates": rows}


def pairs(*pair_specs):
    return {
        "series_pairs": [
            (n, *spec.split()) for n, spec in enumerate(pair_specs, start=1)
        ]
    }


def catalog(kind, series_names, market=None):
    return {
        "series_catalog": [
            (name, kind, market, None, None) for name in series_names.split()
        ]
    }


def make_uploads(*files):
    """Build ``raw_files`` from ``(path, upload date, records)`` tuples."""
    return {
        "raw_files": [
            (
                n,
                path.split("/")[-1],
                f"/raw/{path}.json",
                instant(day),
                make_payload(*records.items()),
            )
            for n, (path, day, records) in enumerate(files, start=1)
        ]
    }


def make_five_year_series(value):
    return dict.fromkeys(map(spelt, MONTHS), value)


BUSINESS_DAY_INPUTS = {
    "business_days": [(date(2020, 1, day),) for day in (2, 3, 6, 7, 8, 9)]
}
# Sentinel values (-100) are ignored. March has two inflation values, so it has no real rate.
PAIR_INPUTS = pairs("rate prices") | silver(
    rate="""2019-12-02:10 2020-01-02:10 2020-01-03:30 2020-01-06:-100 2020-02-03:0 2020-03-02:5
            2020-04-01:0 2020-05-04:25""",
    prices="""2019-12:10 2020-01:50 2020-02:25 2020-02-29:-100 2020-03:1 2020-03-31:2 2020-04:100
              2020-05:25""",
    brief="2020-04:0",
)
REVISED_INPUTS = silver(a="2020-01-01:1 2020-01-02:9 2020-01-09:8") | table(
    "raw_observations",
    """a 01/01/2020 1   /raw/a.json     2020-01-05
       a 01/01/2020 1,0 /raw/extract_1  2020-02-01
       a 01/01/2020 3   /raw/a.json     2021-01-01
       a 01/01/2020 2   /raw/backfill_1 2021-01-01
       a 01/01/2020 1   /raw/backfill_1 2022-06-01
       a 02/01/2020 5   /raw/backfill_1 2021-01-01
       a 02/01/2020 4   /raw/backfill_1 2021-01-01
       a 03/01/2020 6   /raw/backfill_1 2020-01-02
       a 31/02/2020 7   /raw/a.json     2020-01-05""",
)
REVISED_PRICES = [
    ("p", "01/01/2020", value, "f", instant(f"2020-0{month}-01"))
    for month, value in enumerate(["0", "100", "-100"], start=2)
]
DIRTY_INPUTS = silver(c=[9], d=[9, 9]) | table(
    "raw_observations",
    """a x          1    f 2020-01-01
       a x          1    f 2020-01-01
       a x          1    f 2020-01-01
       b -          1    f 2020-01-01
       b -          -    f 2020-01-01
       c 01/01/2020 1    f 2020-01-01
       c 01/01/2020 1    g 2020-01-01
       d 01/01/2020 0,5  f 2020-01-01
       d 01/01/2020 oops f 2024-01-01
       d 02/01/2020 2    f 2024-01-01""",
)
FILE_INPUTS = pairs("rate rate") | make_uploads(
    ("a", "2024-06-01", {"01/01/2020": "1"}),
    ("a", "2025-01-01", {"01/01/2020": "1,0", "02/01/2020": "2"}),
    ("b", "2024-06-01", {"01/01/2020": "5"}),
    ("b", "2025-02-01", {"02/01/2020": "oops"}),
    ("c", "2025-02-01", {"01/01/2020": "7"}),
    ("late/c", "2025-03-01", {"01/01/2020": 7}),
    ("late/a", "2025-03-01", {"03/01/2020": "3"}),
    ("d", "2022-06-01", {}),
    ("rate", "2023-01-01", make_five_year_series("1")),
)

SERIES_ANALYTICS_EXAMPLES = {
    "monthly_mean": Example(
        silver(a="2020-01-02:-0.00000001 2020-01-31:-0.00000002 2020-03-15:-100"),
        """a 2020-01 2 -0.00000002 -0.00000002 -0.00000001 -0.00000002
           a 2020-03 1 -100        -100        -100        -100""",
    ),
    "rolling_compound_by_series": Example(
        catalog("inflation", "a b")
        | silver(a=[100, -100, *[0] * 10, 10], b=[-100], unlisted=[1]),
        """a 2020-01 1  2
           a 2020-12 12 2
           a 2021-01 12 1.1
           b 2020-01 1  -""",
        where="window_rows IN (1, 12)",
    ),
    "cumulative_index": Example(
        silver(a="2020-12-30:10 2020-12-31:-100 2021-01-04:100 2021-06-01:-50"),
        """a 2020-12-30 110 1.1
           a 2021-01-04 220 2
           a 2021-06-01 110 1""",
    ),
    "daily_forward_fill": Example(
        BUSINESS_DAY_INPUTS
        | catalog("interest", "a b")
        | silver(a="2020-01-03:1 2020-01-04:2 2020-01-08:3"),
        """a 2020-01-03 1 2020-01-03 0
           a 2020-01-06 2 2020-01-04 1
           a 2020-01-07 2 2020-01-04 2
           a 2020-01-08 3 2020-01-08 0""",
    ),
    "rate_plateaus": Example(
        silver(a=[1] * 5 + [2] * 4 + [7] + [3] * 5),
        """a 2020-01 2020-05 5 1 -  false
           a 2020-11 2021-03 5 3 -4 true""",
    ),
    "benchmark_spread": Example(
        catalog("interest", "a policy_rate")
        | silver(
            policy_rate="2020-01-02:1 2020-01-03:1 2020-01-06:1",
            a="2020-01-02:1 2020-01-03:0.99999999 2020-01-07:5",
        ),
        "a 2020-01 2 -0.00000001 -0.00000001 0 1",
    ),
    "inflation_seasonal_adjustment": Example(
        catalog("inflation", "a b")
        | silver(a=[12, *[0] * 11] * 3 + [5], b=[-100, *[1] * 36]),
        """a 2022-12 0 -1 1
           a 2023-01 5 11 -6""",
        where="reference_date >= '2022-12-01'",
    ),
    "series_splice": Example(
        silver(
            new=[1],
            a=[2, 3],
            b="2020-02:4 2020-03:5",
            old="2020-03:6 2020-04:7",
            loop=[9],
        )
        | table(
            "series_catalog",
            """new  interest - - unlisted
               a    interest - - new
               b    interest - - new
               old  interest - - a
               loop interest - - loop""",
        ),
        """new 2020-01 1 new 0
           new 2020-02 3 a   1
           new 2020-03 5 b   1
           new 2020-04 7 old 2""",
    ),
}

PAIR_ANALYTICS_EXAMPLES = {
    "real_rate_compounded": Example(
        PAIR_INPUTS,
        """1 2019-12 1 10 10  0     0
           1 2020-01 2 43 50  -14/3 -20
           1 2020-02 1 0  25  -20   -20
           1 2020-04 1 0  100 -50   -50
           1 2020-05 1 25 25  0     0""",
    ),
    "real_rate_calendar_windows": Example(
        PAIR_INPUTS,
        """1 2019-12 3  1 -    -
           1 2020-01 3  2 -    -
           1 2020-02 3  3 0.64 0.16777216
           1 2020-04 3  2 -    -
           1 2020-05 3  2 -    -
           1 2020-05 6  5 -    -
           1 2020-05 12 5 -    -
           1 2020-05 36 5 -    -""",
        where="window_months = 3 OR months_present = 5",
    ),
    "real_return_by_period": Example(
        PAIR_INPUTS,
        """1 2019-Q4 1 1.1  1.1     1    0
           1 2019    1 1.1  1.1     1    0
           1 2020-Q1 2 1.2  1.875   0.64 2
           1 2020-Q2 2 1.25 2.5     0.5  1
           1 2020    4 1.5  4.6875  0.32 3
           1 all     5 1.65 5.15625 0.32 3""",
    ),
    "negative_real_rate_spells": Example(
        PAIR_INPUTS | pairs("rate prices", "brief prices"),
        """1 2020-01 2020-02 2 0.64 false
           1 2020-04 2020-04 1 0.5  false
           2 2020-04 2020-04 1 0.5  true""",
    ),
    "real_drawdown": Example(
        pairs("rate prices") | silver(rate=[-50, 300, 0], prices=[0, 0, 25]),
        """1 2020-01 0.5 1 0.5 0.5
           1 2020-02 2   2 1   0.5
           1 2020-03 1.6 2 0.8 0.5""",
    ),
    "real_rate_ranking": Example(
        pairs("low prices", "low unlisted", *["high prices"] * 5, "short unlisted")
        | catalog("inflation", "prices", "north")
        | silver(
            high=[100] * 12,
            low=[0] * 12,
            short=[9] * 11,
            prices=[0] * 12,
            unlisted=[0] * 12,
        ),
        """north   2020-12 1 3 4096
           north   2020-12 2 4 4096
           north   2020-12 3 5 4096
           north   2020-12 4 6 4096
           north   2020-12 5 7 4096
           unknown 2020-12 1 2 1""",
    ),
    "lagged_correlation": Example(
        pairs("falling prices", "flat prices")
        | silver(prices=range(12), falling=range(13, 0, -1), flat=[5] * 12),
        """1 0 12 -1
           1 1 12 -1
           2 0 12 -""",
    ),
    # The 12 inflation values preceding month t sum to 12 * t - 78.
    "interest_response_fit": Example(
        pairs("rate prices", "short prices", "flat prices")
        | silver(
            prices=range(23),
            rate=[1 + (12 * t - 78) / 2 for t in range(24)],
            short=range(23),
            flat=[1] * 24,
        ),
        "1 12 0.5 1 1",
    ),
    "daily_rate_with_known_inflation": Example(
        pairs("rate prices")
        | silver(rate="2020-02-10:5 2020-02-11:5 2020-03-20:5")
        | table(
            "raw_observations",
            """prices 01/01/2020 1 f 2020-02-10T00:00:00
               prices 01/02/2020 2 f 2020-03-10
               prices 01/01/2020 9 f 2020-03-15
               prices 01/04/2020 7 f 2020-03-01""",
        ),
        """1 2020-02-10 5 -       - -
           1 2020-02-11 5 2020-01 1 2020-02-10
           1 2020-03-20 5 2020-02 2 2020-03-10""",
    ),
    "holding_accrual": Example(
        PAIR_INPUTS
        | table(
            "holdings",
            """1 7 1 2020-01-02 2020-02-01 100
               2 7 1 2020-04-01 -          -10
               3 7 1 2020-01-02 2020-01-02 -
               4 7 1 2020-01-03 2020-01-02 100
               5 7 9 2020-01-02 -          100""",
        ),
        """1 1.43 1   143   143
           2 1.25 2.5 -12.5 -5
           3 1    1   -     -
           4 -    -   -     -
           5 -    -   -     -""",
    ),
    "monthly_book_value": Example(
        PAIR_INPUTS
        | table(
            "holdings",
            """1 7 1 2020-01-03 2020-04-01 100
               2 7 1 2020-02-01 2020-03-02 -10
               3 7 1 2020-01-02 -          -
               4 7 9 2020-01-02 -          100""",
        ),
        """1 2020-02 1 100 130
           1 2020-03 2 90  120""",
    ),
}

QUALITY_REPORT_EXAMPLES = {
    "gold_lineage": Example(
        pairs("rate prices")
        | {
            "silver_rates": [
                ("rate", MONTHS[0], Decimal(1), "/raw/old.json", instant("2025-01-01")),
                *make_silver_rows({"rate": [1] * 13}, MONTHS[5:]),
                *make_silver_rows({"prices": [1] * 18}),
            ]
        },
        """1 interest  /raw/old.json    1  1  12 2020-01 2021-04
           1 interest  /raw/rate.json   13 13 13 2020-06 2021-06
           1 inflation /raw/prices.json 14 14 14 2020-01 2021-06""",
    ),
    "business_day_gaps": Example(
        BUSINESS_DAY_INPUTS
        | catalog("interest", "a b c")
        | silver(a="2020-01-02:1 2020-01-04:1 2020-01-07:1", c="2020-01-09:1"),
        """a 2020-01-03 2020-01-06 2 false
           a 2020-01-08 2020-01-09 2 true
           b 2020-01-02 2020-01-09 6 true""",
    ),
    "pair_month_faults": Example(
        BUSINESS_DAY_INPUTS
        | pairs("rate prices")
        | silver(
            rate="2019-12:1 2020-01-02:1 2020-02:1 2020-03:1 2020-05:1",
            prices="2019-12:1 2020-01:1 2020-02:1 2020-02-15:1 2020-04:1 2020-05:1",
        ),
        """1 2019-12 outside_period      1 1 0
           1 2020-01 interest_incomplete 1 1 5
           1 2020-02 inflation_repeated  1 2 0
           1 2020-03 inflation_missing   1 0 0
           1 2020-04 interest_missing    0 1 0
           1 2020-06 both_missing        0 0 0""",
        where="reference_month < '2020-07-01'",
    ),
    "outlier_observations": Example(
        silver(a=[0, 0, 0, 1, 1, 1, 2, 2, 2, 2, 11, 12], flat=[1] * 11 + [99]),
        "a 2020-12 12 1 1",
    ),
    "bronze_gate_report": Example(
        DIRTY_INPUTS,
        """a f 2020-01-01 3 0 0 1 duplicate_keys
           b f 2020-01-01 2 2 1 1 null_values
           c f 2020-01-01 1 0 0 0 ok
           c g 2020-01-01 1 0 0 0 ok
           d f 2020-01-01 1 0 0 0 ok
           d f 2024-01-01 2 0 0 0 ok""",
    ),
    "silver_gate_report": Example(
        DIRTY_INPUTS | catalog("interest", "e"),
        """a 1 1 1 0 0 null_values
           b 0 0 0 0 0 empty
           c 2 2 0 0 1 duplicate_keys
           d 2 1 0 0 0 ok
           e 0 0 0 0 0 empty""",
    ),
    "gold_gate_report": Example(
        pairs(
            "rate rate", "rate short", "rate placeholder", "rate doubled", "rate absent"
        )
        | silver(
            rate=[1] * 60,
            short=[1] * 59,
            placeholder=[-100] + [1] * 59,
            doubled=" ".join(f"{day}:1" for day in ["2020-01-15", *MONTHS[:59]]),
        ),
        """1 60 60 0 0 2020-01 2024-12 ok
           2 59 59 0 0 2020-01 2024-11 wrong_row_count
           3 60 60 1 0 2020-01 2024-12 null_values
           4 60 59 0 1 2020-01 2024-11 duplicate_keys
           5 0  0  0 0 -       -       empty""",
    ),
    "duplicate_key_details": Example(
        DIRTY_INPUTS,
        """a x          f 3 1 1 2020-01-01 2020-01-01 repeated
           b -          f 2 1 2 2020-01-01 2020-01-01 conflict
           d 01/01/2020 f 2 2 2 2020-01-01 2024-01-01 replaced""",
    ),
    "idempotency_report": Example(
        DIRTY_INPUTS,
        """bronze_a_raw 3 1 false
           bronze_b_raw 2 1 false
           bronze_c_raw 2 0 true
           bronze_d_raw 3 1 false
           silver_c     1 0 true
           silver_d     2 0 true""",
    ),
    "expected_files_check": Example(
        FILE_INPUTS | catalog("interest", "a b c d e"),
        """a    ok       2 - 0
           b    ok       4 - 0
           c    ok       5 - 0
           d    unsound  8 - 0
           e    missing  - - 0
           rate unlisted 9 - 1""",
    ),
    "redundant_uploads": Example(FILE_INPUTS, "6 c 5 1 false"),
    "stream_quality_windows": Example(
        catalog("interest", "a", "north")
        | table(
            "raw_observations",
            98 * "a 02/01/2020 1 f 2020-04-01\n" + """a 01/01/2020 1 f 2020-04-01
                 a -          1 f 2020-04-01
                 A 01/01/2020 x f 2020-04-01T23:59:59""",
        ),
        """2020-04-01 north   100 1 0 1 false
           2020-04-01 unknown 1   0 1 0 true""",
    ),
}

LOAD_EXAMPLES = {
    "bronze_insert_only_merge": Example(
        DIRTY_INPUTS,
        """a x          f 1   2020-01-01 1
           c 01/01/2020 f 1   2020-01-01 1
           c 01/01/2020 g 1   2020-01-01 1
           d 01/01/2020 f 0,5 2020-01-01 1
           d 02/01/2020 f 2   2024-01-01 2""",
    ),
    "silver_load": Example(
        DIRTY_INPUTS,
        """c 2020-01-01 9   /raw/c.json false
           d 2020-01-01 0.5 f           true
           d 2020-01-02 2   f           true
           d 2020-02-01 9   /raw/d.json false""",
    ),
    "silver_incremental_load": Example(
        DIRTY_INPUTS,
        """c 2020-01-01 9 /raw/c.json false
           d 2020-01-01 9 /raw/d.json false
           d 2020-01-02 2 f           true
           d 2020-02-01 9 /raw/d.json false""",
    ),
    "workflow_restart": Example(
        FILE_INPUTS,
        """a    2  1  2  3
           b    2  1  1  5
           c    1  0  1  7
           rate 60 60 60 60""",
    ),
    "workflow_rerun_evidence": Example(
        FILE_INPUTS,
        """1 bronze 64 0 64 0
           1 silver 63 0 63 0
           1 gold   60 0 60 0
           2 bronze 64 0 0  64
           2 silver 63 0 0  63
           2 gold   60 0 0  60""",
    ),
    "workflow_stored_audit": Example(
        FILE_INPUTS,
        """loaded bronze a 2  0 ok
           loaded bronze b 1  0 ok
           loaded bronze d 0  0 empty
           loaded silver a 2  0 ok
           loaded silver b 0  0 empty
           loaded silver d 0  0 empty
           loaded gold   1 60 0 ok
           absent gold   1 -  - missing_table""",
        "layer = 'gold' OR target = 'loaded' AND dataset IN ('a', 'b', 'd')",
    ),
    "workflow_run_log": Example(
        FILE_INPUTS,
        """1 bronze failed    0  0
           1 silver skipped   -  0
           1 gold   skipped   -  0
           1 audit  skipped   -  -
           2 bronze succeeded 62 62
           2 silver succeeded 62 62
           2 gold   succeeded 60 60
           2 audit  succeeded -  -
           3 bronze succeeded 64 65
           3 silver succeeded 63 64
           3 gold   succeeded 60 60
           3 audit  succeeded -  -""",
    ),
    "backfill_in_place": Example(
        FILE_INPUTS,
        """a 2020-01-01 1 1 1,0
           a 2020-01-02 2 2 -
           b 2020-01-01 5 1 -
           c 2020-01-01 7 1 -""",
        where="series_name != 'rate'",
    ),
    "backfill_from_folders": Example(
        FILE_INPUTS,
        """a 2020-01-01 1 /raw/a.json      false
           a 2020-01-02 2 /raw/a.json      false
           a 2020-01-03 3 /raw/late/a.json false
           c 2020-01-01 7 /raw/c.json      true""",
        where="series_name != 'rate'",
    ),
    "gold_reconciliation": Example(
        pairs("rate prices", "gone prices", "added prices")
        | silver(rate=[1, 2] + [1] * 58, prices=[0] * 60, added=[3] * 60)
        | make_uploads(
            ("rate", "2025-01-01", make_five_year_series("1")),
            ("gone", "2025-01-01", make_five_year_series("4")),
            ("prices", "2025-01-01", make_five_year_series("0")),
        ),
        """1 2020-01 current      false false 1 1
           1 2020-02 stale_month  true  false 1 2
           1 2021-01 stale_window false false 1 1
           1 2021-02 current      false false 1 1
           2 2020-01 unsupported  -     -     4 -
           3 2020-01 missing      -     -     - 3""",
        where="""reference_month = '2020-01-01'
                 OR pair_id = 1 AND year(reference_month) < 2022 AND month(reference_month) < 3""",
    ),
}
