"""Tests for date and number parsing. Malformed inputs are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ratehouse.functions.parsing import date_fault, parse_date, parse_rate, rate_fault
from tests.awkward_data import BAD_DATES, BAD_VALUES, GOOD_VALUES
from tests.support import session_settings


def run_parser(spark, texts, parse_fn, error_fn):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    df = df.withColumn("value", parse_fn("text")).withColumn(
        "fault", error_fn("text", "value")
    )
    return {
        row["text"]: (row["value"], row["fault"]) for row in df.toArrow().to_pylist()
    }


def reference_parse_date(text):
    if text is None:
        return None, "missing"
    if not re.fullmatch(r"\d\d/\d\d/\d{4}", text, re.ASCII):
        return None, "malformed"
    try:
        return date(*map(int, reversed(text.split("/")))), None
    except ValueError:
        return None, "impossible"


def reference_parse_rate(text):
    if text is None:
        return None, "missing"
    text = text.strip(" \t\n\r\f\v").replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None, "malformed"
    if Decimal(text).copy_abs() >= Decimal("9999999999.999999995"):
        return None, "overflow"
    return Decimal(text).quantize(Decimal("1e-8"), ROUND_HALF_UP), None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_matches_standard_library(spark, ansi):
    rng = random.Random(1)
    years = ["0000", "0001", "1500", "1582", "1900", "2000", "2023", "2024", "9999"]
    texts = [
        f"{d:02}/{m:02}/{year}" for d in range(33) for m in range(14) for year in years
    ]
    for idx in rng.choices(range(11), k=500):
        texts.append(
            "15/06/2021"[:idx] + rng.choice(" -+T/0") + "15/06/2021"[idx + 1 :]
        )
    texts += BAD_DATES
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = run_parser(spark, texts, parse_date, date_fault)
    assert actual == {text: reference_parse_date(text) for text in texts}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_rate_matches_standard_library(spark, ansi):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("0001599.,eE+- ", k=rng.randint(1, 7))) for _ in range(5000)
    ]
    texts += [
        "0" * 60 + "1.5",
        "0." + "3" * 60,
        "1" + "0" * 50 + "e-48",
        "0.000000000001e15",
    ]
    texts += GOOD_VALUES + BAD_VALUES
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = run_parser(spark, texts, parse_rate, rate_fault)
    assert actual == {text: reference_parse_rate(text) for text in texts}


def test_parse_rate_short_circuits_extreme_exponents(spark):
    expected = {
        "1e-999999999": (0, None),
        "1e-99999999999999999999": (0, None),
        "0e999999999": (0, None),
        "1e999999999": (None, "overflow"),
        "1e2147483647": (None, "overflow"),
        "1e99999999999999999999": (None, "overflow"),
    }
    assert run_parser(spark, expected, parse_rate, rate_fault) == expected
