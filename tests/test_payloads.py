"""Tests for payload parsing against Python's JSON parser. Malformed files are synthetic."""

import json
import random
from collections import Counter

import pytest

from ratehouse.reports.files import profile_fields, scan_files, validate_files
from tests.awkward_data import BAD_PAYLOADS
from tests.support import create_input_df, instant, collect_sorted_rows

INVALID_JSON = object()


class RawJsonNumber(str):
    """A JSON number that preserves its source text."""


JSON_TYPES = {
    str: "string",
    RawJsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def extract_json_objects(text):
    value = parse_strict_json(text)
    items = enumerate(value) if isinstance(value, list) else []
    return [(idx, item) for idx, item in items if isinstance(item, dict)]


def reference_payload_shape(text):
    value = parse_strict_json(text)
    if text is None:
        return "missing_file", None, None, None
    if not text.strip(" \t\r\n"):
        return "empty_file", None, None, None
    if not isinstance(value, list):
        return (
            "invalid_json" if value is INVALID_JSON else "not_a_list",
            None,
            None,
            None,
        )
    for idx, item in enumerate(value):
        if not isinstance(item, dict):
            return "item_not_object", len(value), idx, None
        if missing_fields := [name for name in ("data", "valor") if name not in item]:
            return "missing_field", len(value), idx, ",".join(missing_fields)
    return "ok" if value else "empty_list", len(value), None, None


def create_uploads_df(spark, texts):
    rows = [
        (idx, str(idx), "/raw/x.json", instant("2025-01-01"), t)
        for idx, t in enumerate(texts)
    ]
    return create_input_df(spark, "raw_files", rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    seed_payloads = [
        '[{"data":"01/01/2020","valor":"0,50"},{"valor":"-1","data":"02/01/2020"}]',
        '[ {"data" : "a\\"b\\\\", "valor": -0.50e+1, "x": {"valor": [1, "2"]}},\n {"data": 7} ]',
        '[{"data":"|1|","valor":10,"n":null,"t":true}, [], "text", 3]',
    ]
    insertions = [
        *"\"\\,:[]{}|0-.e \n\t'",
        "",
        "null",
        "\\u0041",
        "/**/",
        chr(0),
        chr(0xFEFF),
    ]
    mutated_payloads = []
    for text in rng.choices(seed_payloads, k=3000):
        for _ in range(rng.randint(1, 2)):
            idx = rng.randrange(len(text) + 1)
            text = text[:idx] + rng.choice(insertions) + text[idx + rng.randint(0, 1) :]
        mutated_payloads.append(text)
    return [*seed_payloads, *BAD_PAYLOADS, *mutated_payloads]


def test_validation_results_match_reference(spark, texts):
    report_df = validate_files(create_uploads_df(spark, texts)).drop("source_file")
    actual = {
        texts[upload_id]: tuple(shape)
        for upload_id, *shape in collect_sorted_rows(report_df)
    }
    assert actual == {text: reference_payload_shape(text) for text in texts}


def test_scan_preserves_raw_values_and_item_indexes(spark, texts):
    def format_field(value):
        return json.dumps(value) if isinstance(value, bool) else value

    records_df, unreadable_df = scan_files(create_uploads_df(spark, texts))
    assert collect_sorted_rows(
        records_df, "upload_id", "item_index", "data", "valor"
    ) == [
        (
            upload_id,
            idx,
            format_field(item.get("data")),
            format_field(item.get("valor")),
        )
        for upload_id, text in enumerate(texts)
        for idx, item in extract_json_objects(text)
    ]
    assert collect_sorted_rows(unreadable_df, "upload_id") == [
        (upload_id,)
        for upload_id, text in enumerate(texts)
        if not isinstance(parse_strict_json(text), list)
    ]


def test_profile_counts_records_by_field_and_json_type(spark, texts):
    expected = Counter(
        (str(upload_id), name, JSON_TYPES[type(value)])
        for upload_id, text in enumerate(texts)
        for _, item in extract_json_objects(text)
        for name, value in item.items()
    )
    profile_df = profile_fields(create_uploads_df(spark, texts))
    actual = collect_sorted_rows(
        profile_df, "series_name", "field_name", "json_type", "record_count"
    )
    assert {row[:3]: row[3] for row in actual} == expected


def test_nested_values_are_returned_as_json_strings(spark):
    records_df, _ = scan_files(
        create_uploads_df(spark, ['[{"data":[1.50,"a|"],"valor":{"v":-0,"w":null}}]'])
    )
    assert collect_sorted_rows(records_df, "data", "valor") == [
        ('[1.50,"a|"]', '{"v":-0,"w":null}')
    ]


def test_large_payloads_are_not_truncated(spark):
    long_value = 'line "one"\n' * 30_000
    text = json.dumps(
        [{"data": "01/01/2020", "valor": 1}] * 5_000
        + [{"data": 1, "valor": long_value}]
    )
    records_df, _ = scan_files(create_uploads_df(spark, [text]))
    assert collect_sorted_rows(records_df.filter("item_index = 5000"), "valor") == [
        (long_value,)
    ]


def test_long_truncated_string_is_invalid_json(spark):
    double_encoded = json.dumps(
        [json.dumps([{"data": "01/01/2020", "valor": "1"}] * 30_000)]
    )
    report_df = validate_files(
        create_uploads_df(spark, [double_encoded[:-n] for n in range(1, 9)])
    )
    assert set(collect_sorted_rows(report_df, "verdict")) == {("invalid_json",)}
