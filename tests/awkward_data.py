"""Small datasets covering many edge cases. All data, including malformed text, is synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal
from functools import cache

from tests.support import MONTHS, instant, month_range, make_payload, spelt

SPECIAL_CHARS_NAME = "repo ü: [*] 100% +😀"
ALL_DAYS = [date(2020, 1, 1) + timedelta(days) for days in range(1827)]
BUSINESS_DAYS = [
    day for day in ALL_DAYS if day.weekday() < 5 and (day.month, day.day) != (1, 1)
]

BAD_DATES = [
    None,
    "",
    "31/02/2021",
    "1/2/2020",
    "2020-01-02",
    "01/01/2020 ",
    "01/01/2020\n",
]
BAD_DATES += ["01/01/0000", "29/02/1500", "٠١/٠١/٢٠٢٠", "01/13/2020"]
BAD_VALUES = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1.234,56",
    "−0.1",
    "1e",
    ".",
    " 0.3",
    "1_0",
]
BAD_VALUES += ["10000000000", "9999999999.999999995", "1e10", "0x10", "1d"]
GOOD_VALUES = [
    "0.5",
    "0,5",
    " .5\t",
    "5e-1",
    "+0.50",
    "0.55",
    "0.56",
    "0",
    "-0",
    "1.",
    "-100",
]
GOOD_VALUES += ["-999.99", "0.123456785", "-0.123456785", "3.6E-2", "50"]

BAD_PAYLOADS = [
    None,
    "",
    " \r\n\t",
    "[]",
    "null",
    "12",
    '"[]"',
    "<html>busy</html>",
    '{"data":"01/01/2020","valor":"1"}',
    '[{"data":"01/01/2020","valor":"1"}',
    '[{"data":"01/01/2020","valor":"1"},]',
    '[{"data":"01/01/2020","valor":"1"}] x',
    '[{"data":"01/01/2020","valor":"1"}],[]',
    '[{"data":"01/01/2020","valor":"1"}]],"seal":"1"}',
    "[{'data':'01/01/2020','valor':'1'}]",
    '[{"data":"01/01/2020","valor":NaN}]',
    '[{"data":"01/01/2020","valor":"1"},null,7,[],"{\\"data\\":\\"x\\"}",{"valor":1.50}]',
    '[{"data":"01/01/2020","Valor":"1"},{}]',
    '[{"nested":{"data":"01/01/2020","valor":"1"}}]',
    '[{"data":"01/01/2020","valor":"1","valor":null}]',
    '[{"data":"01/01/2020","valor":"1"},{"data":"01\\/01\\/2020","valor":"2"}]',
    '[{"data":"01/01/2020","valor":null,"valor":1.10,"ok":true,"a|b":[1],"":"|"}]',
    '[{"d\\u0061ta":"02/01/2020","valor":-2.50E-1}]',
    '[{"data":"31/02/2020","valor":false}]',
]


@cache
def awkward_tables(seed=7):
    rng = random.Random(seed)
    interest = _generate_interest_series(rng)
    inflation = _generate_inflation_series(rng)
    series = interest | inflation
    pairs = _generate_pairs(
        rng, [*interest, "no_rows", "nowhere"], [*inflation, "nowhere"]
    )
    return {
        "silver_rates": [
            (
                name,
                day,
                Decimal(value),
                _get_source_path(name, day),
                instant("2024-06-01"),
            )
            for name, values in series.items()
            for day, value in values.items()
        ],
        "series_catalog": _generate_catalog(rng, interest, inflation),
        "series_pairs": pairs,
        "business_days": [(day,) for day in BUSINESS_DAYS],
        "raw_files": _generate_uploads(rng, series),
        "raw_observations": _generate_records(rng, series),
        "holdings": _generate_holdings(rng, len(pairs)),
    }


def _generate_interest_series(rng):
    def make_sparse_series():
        days = (
            month + timedelta(day)
            for month in MONTHS
            for day in rng.sample(range(28), 2)
        )
        return {day: f"{rng.uniform(-0.02, 0.6):.8f}" for day in days}

    date_outliers = {
        date(1, 1, 1): "0.1",
        date(1921, 3, 4): "0.2",
        date(2202, 7, 9): "0.00000001",
    }
    return {
        "policy_rate": {
            day: f"0.0{3 + i // 200}" for i, day in enumerate(BUSINESS_DAYS)
        },
        "overnight": make_sparse_series(),
        "Overnight": make_sparse_series()
        | {date(2021, 5, 30): "-999.99", date(2020, 1, 1): "-100"},
        SPECIAL_CHARS_NAME: make_sparse_series(),
        "_hidden": make_sparse_series() | date_outliers,
        "huge": make_sparse_series()
        | {date(2024, 12, day): "9999999999.99999999" for day in range(28, 32)},
        "weekends": {day: "0.04" for day in ALL_DAYS[300:420] if day.weekday() > 4},
        "too_late": {date(2025, 3, 3): "0.04"},
    }


def _generate_inflation_series(rng):
    def make_monthly_series(months=MONTHS):
        return {month: f"{rng.uniform(-0.3, 1):.2f}" for month in months}

    def filter_years(values, *years):
        return {day: value for day, value in values.items() if day.year in years}

    prices = make_monthly_series()
    bridge = make_monthly_series()
    history = make_monthly_series(month_range(2000, 2012))
    with_duplicate_month = make_monthly_series(MONTHS[1:]) | {date(2022, 3, 31): "0.4"}
    return {
        "consumer_prices": prices,
        "copy": dict(prices),
        "bridge": bridge | filter_years(prices, 2020, 2021),
        "far_end": make_monthly_series() | filter_years(bridge, 2024),
        "long_a": history,
        "long_b": history | filter_years(prices, 2022),
        "short_tail": filter_years(history, 2003, 2004),
        "undefined": make_monthly_series() | {date(2021, 1, 1): "-100"},
        "placeholder": make_monthly_series()
        | {date(2020, 1, 1): "-999.99", date(2023, 1, 1): "-999.99"},
        "runaway": make_monthly_series()
        | {date(2022, month, 1): "-99.9" for month in (1, 2, 3)},
        "halving": make_monthly_series() | {date(2024, 12, 1): "-75"},
        "doubled": with_duplicate_month,
        "gappy": make_monthly_series(MONTHS[:20] + MONTHS[23:]),
        "stray": make_monthly_series(MONTHS[2:] + [date(1921, 3, 1), date(2202, 7, 1)]),
        "constant": dict.fromkeys(MONTHS, "0.04"),
    }


def _get_source_path(name, day):
    return (
        f"/raw/backfill_1/{name}.json"
        if day.toordinal() % 29 == 0
        else f"/raw/{name}.json"
    )


def _generate_catalog(rng, interest, inflation):
    successors = {
        "long_a": "copy",
        "copy": "bridge",
        "stray": "bridge",
        "bridge": "gappy",
    }
    successors |= {"undefined": "runaway", "runaway": "halving", "halving": "runaway"}
    successors |= {"constant": "constant", "weekends": "no_rows", "no_rows": "nowhere"}
    kinds = dict.fromkeys([*interest, "no_rows"], "interest")
    kinds |= dict.fromkeys(inflation, "inflation")
    kinds["short_tail"] = "Inflation"
    del kinds["far_end"]
    return [
        (
            name,
            kind,
            rng.choice(["north", "south", "unknown", None]),
            None,
            successors.get(name),
        )
        for name, kind in kinds.items()
    ]


def _generate_pairs(rng, interest_names, inflation_names):
    pairs = [("policy_rate", name) for name in inflation_names]
    pairs += [(name, "consumer_prices") for name in interest_names]
    pairs += [
        ("huge", "halving"),
        ("_hidden", "stray"),
        ("copy", "copy"),
        ("copy", "policy_rate"),
    ]
    pairs += [
        (rng.choice(interest_names), rng.choice(inflation_names)) for _ in range(10)
    ]
    return [(pair_id, *names) for pair_id, names in enumerate(pairs, start=1)]


def _generate_uploads(rng, series):
    timestamps = [
        instant(t)
        for t in ("2023-05-01", "2024-12-31 23:59:59", "2025-01-01", "2025-02-01")
    ]
    uploads = []
    for name, values in series.items():
        records = [(spelt(day), value) for day, value in values.items()]
        revised = [(raw_date, "0,25") for raw_date, _ in records[:9]]
        main_path = f"/raw/{name}.json"
        backfill_path = f"/raw/backfill_1/{name}.json"
        uploads.append(
            (
                name,
                main_path,
                timestamps[-1],
                make_payload(*records, indent=rng.choice([None, 2])),
            )
        )
        extra_uploads = [
            (main_path, rng.choice(timestamps[:-1]), make_payload(*revised)),
            (
                main_path,
                rng.choice(timestamps[:-1]),
                make_payload(*revised, ("01/01/2019", "n/d")),
            ),
            (main_path, timestamps[0], rng.choice(BAD_PAYLOADS)),
            (backfill_path, rng.choice(timestamps), make_payload(*reversed(records))),
            (backfill_path, timestamps[-1], make_payload(*revised)),
            (
                "/elsewhere/shared name.txt",
                timestamps[1],
                make_payload(("15/06/2018", "0.3")),
            ),
        ]
        uploads += [(name, *extra) for extra in rng.sample(extra_uploads, 2)]
    for i, payload in enumerate(BAD_PAYLOADS):
        name = f"broken_{i}"
        uploads.append((name, f"/raw/{name}.json", timestamps[-1], payload))
        if i % 2 == 0:
            uploads.append(
                (
                    name,
                    f"/raw/{name}.json",
                    timestamps[0],
                    make_payload(("01/01/2020", "0.1")),
                )
            )
    uploads.append(
        (
            "no_rows",
            "/raw/backfill_1/no_rows.json",
            timestamps[0],
            make_payload(("x", "y")),
        )
    )
    rng.shuffle(uploads)
    return [(upload_id, *upload) for upload_id, upload in enumerate(uploads, start=1)]


def _generate_records(rng, series):
    timestamps = [instant(f"{year}-01-01") for year in range(2020, 2026)]
    timestamps += [ts - timedelta(microseconds=1) for ts in timestamps]
    timestamps += [
        timestamps[1] + timedelta(days=70),
        timestamps[2] + timedelta(days=70, microseconds=1),
    ]
    timestamps += [instant("2024-03-31"), instant("2025-06-01 12:00")]
    days = [
        *MONTHS[::7],
        date(2020, 8, 2),
        date(2023, 10, 3),
        date(2025, 1, 1),
        date(1582, 10, 10),
    ]
    names = [*series, "policy_rate ", "POLICY_RATE", *["policy_rate"] * 12]

    records = []
    for _ in range(3000):
        name = rng.choice(names)
        raw_date = (
            rng.choice(BAD_DATES) if rng.random() < 0.04 else spelt(rng.choice(days))
        )
        raw_value = rng.choice(BAD_VALUES if rng.random() < 0.06 else GOOD_VALUES)
        folder = rng.choice(["", "extract_1/", "backfill_1/", "backfillX/"])
        records.append(
            (
                name,
                raw_date,
                raw_value,
                f"/raw/{folder}{name}.json",
                rng.choice(timestamps),
            )
        )
    records = [record for record in records if record[0] not in ("copy", "constant")]
    records += rng.sample(records, 200)
    records += [
        ("copy", spelt(day), "0,7", "/raw/copy.json", timestamps[0]) for day in days
    ]
    records += [("only_nulls", None, None, "/raw/only_nulls.json", timestamps[0])]
    records += [("gappy", "01/10/2021", "0.2", "/raw/gappy.json", timestamps[-1])]
    records += [
        ("huge", "09/09/2029", "9999999999.99999999", "/raw/huge.json", timestamps[-1])
    ]
    return records


def _generate_holdings(rng, pair_count):
    days = [None, date(2019, 6, 1), date(2025, 1, 1), date(2025, 4, 1)]
    days += MONTHS[::9] + ALL_DAYS[5::200]
    principals = [
        None,
        Decimal(0),
        Decimal("-50.25"),
        *[Decimal("1000.10"), Decimal("7.77")] * 3,
    ]
    pair_ids = [None, 9999, *range(1, pair_count + 1), *[1] * 20]
    return [
        (
            holding_id,
            rng.choice([1, rng.randrange(80)]),
            rng.choice(pair_ids),
            rng.choice(days),
            rng.choice([None, rng.choice(days)]),
            rng.choice(principals),
        )
        for holding_id in range(500)
    ]
