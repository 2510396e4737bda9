"""Tests for data quality rules, key audits, and strict-mode reports."""

import pytest

from ratehouse.operators import quality
from ratehouse.operators.audit import audit_tables, require_unique_keys
from ratehouse.operators.quality import DataQualityError, QualityRules
from ratehouse.reports import queries as reports
from tests.support import collect_sorted_rows

RULES = QualityRules(required=["value"], key=["id"])


def table(spark, rows):
    return spark.createDataFrame(rows, "id string, value int")


@pytest.mark.parametrize(
    ("rows", "rules", "message"),
    [
        ([], RULES, "rates: empty"),
        ([("a", 1)], QualityRules(expected_rows=2), "rates: wrong_row_count"),
        ([("a", None), ("a", 1)], RULES, "rates: null_values (value)"),
        ([("a", 1), ("a", 1)], RULES, "rates: duplicate_keys (id)"),
        ([(None, 1), (None, 2)], RULES, "rates: duplicate_keys (id)"),
    ],
)
def test_error_message_includes_dataset_rule_and_columns(spark, rows, rules, message):
    with pytest.raises(DataQualityError) as exc_info:
        quality.require_quality(table(spark, rows), rules, "rates")
    assert str(exc_info.value) == message


@pytest.mark.parametrize(
    ("rows", "rules"),
    [
        ([("a", 1), ("A", 1), ("a ", 1), ("", 1), (None, 1)], RULES),
        ([("a", 1), ("a", 1)], QualityRules(expected_rows=2)),
        ([], QualityRules(allow_empty=True)),
    ],
)
def test_valid_data_passes(spark, rows, rules):
    assert quality.require_quality(table(spark, rows), rules, "rates") == len(rows)


@pytest.mark.parametrize("name", ["count", "row_count"])
def test_key_name_does_not_collide_with_count_columns(spark, name):
    df = table(spark, [("a", 7), ("b", 7), ("c", 8)]).withColumnRenamed("value", name)
    assert collect_sorted_rows(quality.check_quality(df, QualityRules(key=[name]))) == [
        (3, 1, "duplicate_keys")
    ]


def test_error_truncates_message_and_includes_full_report(spark):
    report = quality.check_quality(
        table(spark, [(f"{n:02}", None) for n in range(25)]), RULES, ["id"]
    )
    with pytest.raises(
        DataQualityError, match="^00: null_values.*; and 5 more$"
    ) as exc_info:
        quality.enforce(quality.get_failures(report, RULES, report.id), report)
    assert exc_info.value.total == exc_info.value.report.count() == 25


def test_audit_counts_duplicate_keys_and_reports_every_table(spark):
    tables = {
        "bad": table(spark, [("a", 1)] * 3 + [(None, 1), (None, 2), ("", 1)]),
        "empty": table(spark, []),
        "good": table(spark, [("a", 1)]),
    }
    keys = dict.fromkeys(tables, ["id"])
    expected = [("bad", 6, 2, False), ("empty", 0, 0, True), ("good", 1, 0, True)]
    assert collect_sorted_rows(audit_tables(tables, keys)) == expected
    with pytest.raises(DataQualityError, match="^bad: duplicate_keys$") as exc_info:
        require_unique_keys(tables, keys)
    assert collect_sorted_rows(exc_info.value.report) == expected


def test_hash_collisions_are_not_reported_as_duplicate_keys(spark):
    # Spark's hash functions skip nulls, so these two keys collide.
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert require_unique_keys({"rows": df}, {"rows": ["a", "b"]})["rows"].passed


@pytest.mark.parametrize(
    ("report", "message"),
    [
        (reports.validate_raw_files, r"\.json: invalid_json"),
        (reports.bronze_gate_report, r": null_values \(data, valor\)"),
        (reports.silver_gate_report, r": null_values \(reference_date, value_pct\)"),
        (reports.gold_gate_report, r"pair \d+: wrong_row_count"),
        (reports.idempotency_report, r"bronze_bridge_raw: duplicate_keys"),
    ],
)
def test_strict_mode_raises_with_complete_report(spark, awkward_dir, report, message):
    with pytest.raises(DataQualityError, match=message) as exc_info:
        report(spark, awkward_dir, strict=True)
    assert collect_sorted_rows(exc_info.value.report) == collect_sorted_rows(
        report(spark, awkward_dir)
    )
