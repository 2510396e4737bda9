"""Tests for the workflow and its CLI using local folders. The invalid records are synthetic."""

import os
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ratehouse.cli import main
from ratehouse.operators.quality import DataQualityError
from ratehouse.plans.bronze import load_bronze
from ratehouse.plans.gold import load_gold
from ratehouse.plans.silver import load_silver
from ratehouse.plans.stored_audit import audit_layers
from ratehouse.plans.tables import BRONZE, GOLD, SILVER
from ratehouse.plans.workflow import run_workflow
from ratehouse.registry import all_queries
from tests.support import (
    MONTHS,
    create_input_df,
    make_payload,
    collect_sorted_rows,
    make_silver_rows,
    spelt,
)

JANUARY, FEBRUARY = "01/01/2020", "01/02/2020"


@pytest.fixture
def raw(config):
    return Path(config.raw_folders[0])


def write_series(folder, **series):
    folder.mkdir(exist_ok=True)
    for name, values in series.items():
        (folder / f"{name}.json").write_text(make_payload(*values.items(), indent=2))


def write_five_year_series(folder):
    rate_by_day = {1: "0,04", 2: "0.06"}
    rates = {
        spelt(month.replace(day=day)): rate_by_day[day]
        for month in MONTHS
        for day in rate_by_day
    }
    write_series(folder, rate=rates, prices={spelt(month): "0.25" for month in MONTHS})


def test_individual_steps_and_full_run_produce_same_tables(
    spark, config, raw, caplog, capsys
):
    write_five_year_series(raw)
    schema_args = ["--schema", config.schema]
    pair_args = ["1", "rate", "prices"]
    assert main(["validate", str(raw)]) == 0
    assert main(["views", *schema_args, *pair_args]) == 0
    for step in (
        ["bronze", str(raw)],
        ["silver"],
        ["gold", "--pair", *pair_args],
        ["audit"],
    ):
        assert main([*step, *schema_args]) == 0

    def read_gold_view():
        return spark.table(f"{config.schema}.gold_monthly_real_interest").drop(
            "updated_at"
        )

    monthly_rows = collect_sorted_rows(read_gold_view())
    assert read_gold_view().columns[1:3] == ["rate_avg_month_pct", "prices_month_pct"]
    assert [row[0] for row in monthly_rows] == MONTHS
    assert monthly_rows[0][1:] == tuple(
        map(Decimal, ["0.05", "0.25", "-0.19950125", "-0.19950120"])
    )
    assert monthly_rows[-1][-1] == round((Decimal("0.998004988") ** 12 - 1) * 100, 8)

    caplog.clear()
    assert main(["run", str(raw), *schema_args, "--strict", "--pair", *pair_args]) == 0
    assert collect_sorted_rows(read_gold_view()) == monthly_rows
    assert "`silver`: 0 rows inserted, 180 matched" in caplog.text
    assert "bronze holds 180 rows and 0 duplicate keys" in caplog.text
    assert "silver prices holds 60 rows and 0 duplicate keys" in caplog.text
    assert "Task gold succeeded; rows offered: 60, stored: 60" in caplog.text
    assert spark.table(f"{config.schema}.bronze_rate_raw").count() == 120
    assert spark.table(f"{config.schema}.silver_prices").count() == 60

    assert main(["reconcile", *schema_args, "--repair", "--pair", *pair_args]) == 0
    assert main(["compact", *schema_args]) == 0
    assert main(["unused", *schema_args]) == 0
    assert "/gold/data/" in capsys.readouterr().out
    assert main(["export", *schema_args, str(raw / "export")]) == 0
    assert len(list(raw.glob("export/*/*.json"))) == 10


def test_rejected_datasets_are_logged_without_blocking_others(spark, config, raw):
    write_series(
        raw, rate={JANUARY: "1"}, prices={JANUARY: "0"}, typo={JANUARY: "1..2"}, bare={}
    )
    config = replace(
        config, series=["rate", "prices", "typo", "bare", "lost"], expected_months=1
    )
    pairs_df = create_input_df(
        spark, "series_pairs", [(1, "rate", "prices"), (2, "rate", "typo")]
    )

    run = run_workflow(spark, config, pairs_df)

    assert collect_sorted_rows(
        run.read("gold"), "pair_id", "real_interest_month_pct"
    ) == [(1, 1)]
    rejections_df = spark.table(f"{config.schema}.load_refusals")
    assert (
        '"null_value_pct":1'
        in rejections_df.filter("dataset = 'typo'").first().findings
    )
    assert collect_sorted_rows(rejections_df, "layer", "dataset", "rule") == [
        ("bronze", f"bare {raw}/bare.json", "empty"),
        ("bronze", f"lost {raw}/lost.json", "missing_file"),
        ("gold", "pair 2", "empty"),
        ("silver", "bare", "empty"),
        ("silver", "lost", "empty"),
        ("silver", "typo", "null_values"),
    ]


def test_empty_source_is_rejected_and_fails_in_strict_mode(spark, config, raw, caplog):
    schema_args = ["--schema", config.schema]
    assert main(["validate", str(raw)]) == 1
    for step in (["bronze", str(raw)], ["silver"]):
        assert main([*step, *schema_args]) == 0
        assert main([*step, *schema_args, "--strict"]) == 1
        assert f"source of {step[0]}: empty" in caplog.text
    rejections_df = spark.table(f"{config.schema}.load_refusals")
    expected = [("bronze", "empty"), ("silver", "empty")]
    assert collect_sorted_rows(rejections_df, "layer", "rule") == sorted(2 * expected)


def test_empty_load_fails_run_and_skips_downstream_tasks(config, raw, spark, caplog):
    assert (
        main(
            [
                "run",
                str(raw),
                "--schema",
                config.schema,
                "--pair",
                "1",
                "rate",
                "prices",
            ]
        )
        == 1
    )
    assert "Task bronze failed; rows offered: 0, stored: 0" in caplog.text
    assert (
        "Task silver skipped" in caplog.text
        and "source of bronze: empty" in caplog.text
    )


def test_audit_fails_on_missing_tables_without_creating_them(spark, config, caplog):
    assert main(["audit", "--schema", config.schema]) == 1
    assert "Nothing was ever loaded" in caplog.text
    assert not spark.catalog.databaseExists(config.schema)
    assert not config.warehouse(spark, create=False).root.exists()


def test_audit_reports_series_with_duplicate_keys(spark, config, warehouse):
    silver_table = warehouse.table(SILVER)
    df = create_input_df(
        spark, "silver_rates", make_silver_rows({"a": [1], "b": [1, 2]})
    )
    silver_table.stage_replace(df).publish()
    data_file = Path(
        silver_table.read([202002]).inputFiles()[0].removeprefix("file://")
    )
    data_file.with_name("stray.parquet").write_bytes(data_file.read_bytes())
    with pytest.raises(DataQualityError, match="^silver b: duplicate_keys$"):
        audit_layers(spark, config, [SILVER])

    pairs_df = create_input_df(spark, "series_pairs", [(7, "a", "c")])
    with pytest.raises(
        DataQualityError, match="bronze.*missing_table.*silver b: dup"
    ) as exc_info:
        audit_layers(spark, config, pairs=pairs_df)
    assert set(map(tuple, exc_info.value.report.collect())) == {
        ("bronze", "a", None, None, "missing_table"),
        ("bronze", "c", None, None, "missing_table"),
        ("silver", "a", 1, 0, "ok"),
        ("silver", "b", 3, 1, "duplicate_keys"),
        ("silver", "c", 0, 0, "empty"),
        ("gold", "7", None, None, "missing_table"),
    }


def test_audit_fails_on_empty_dataset_only_in_strict_mode(spark, config, warehouse):
    df = create_input_df(spark, "silver_rates", make_silver_rows({"a": [1]}))
    warehouse.table(SILVER).stage_replace(df).publish()
    config = replace(config, series=["a", "b"])
    assert audit_layers(spark, config, [SILVER]).totals["silver"].row_count == 1
    with pytest.raises(DataQualityError, match="^silver b: empty$"):
        audit_layers(spark, replace(config, strict=True), [SILVER])


def test_failed_audit_still_writes_report(spark, config, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        main(
            [
                "audit",
                "--schema",
                config.schema,
                "--series",
                "a",
                "--output",
                output_path,
            ]
        )
        == 1
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "layer", "status") == [
        ("bronze", "missing_table"),
        ("silver", "missing_table"),
    ]


def test_strict_bronze_fails_before_writing(config, warehouse, raw, caplog):
    write_series(raw, good={JANUARY: "1"}, bad={JANUARY: None})
    assert main(["bronze", str(raw), "--schema", config.schema, "--strict"]) == 1
    assert "bad.json: null_values (data, valor)" in caplog.text
    assert warehouse.table(BRONZE).read().isEmpty()


def test_strict_silver_fails_before_writing(spark, config, warehouse, raw):
    write_series(raw, good={JANUARY: "1"}, bad={"31/02/2020": "1"})
    with pytest.raises(DataQualityError, match="^bad: null_values"):
        run_workflow(spark, replace(config, strict=True))
    assert warehouse.table(SILVER).read().isEmpty()


@pytest.mark.parametrize(
    "name", ["bronze_load", "silver_load", "gold_load", "workflow_full_run"]
)
def test_strict_dry_run_fails_on_invalid_data(spark, awkward_dir, name):
    with pytest.raises(DataQualityError):
        all_queries()[name](spark, awkward_dir, strict=True)
    assert not spark.catalog.listDatabases("trial_*")


def test_gold_expected_months_is_configurable(spark, config, warehouse):
    silver_df = create_input_df(
        spark, "silver_rates", make_silver_rows({"rate": [1] * 7, "prices": [0] * 7})
    )

    def load_pair(pair_id, **overrides):
        pairs_df = create_input_df(spark, "series_pairs", [(pair_id, "rate", "prices")])
        load_gold(spark, replace(config, strict=True, **overrides), pairs_df, silver_df)

    with pytest.raises(DataQualityError, match="^pair 1: wrong_row_count$"):
        load_pair(1)
    load_pair(2, expected_months=7)
    load_pair(3, expected_months=None)
    assert collect_sorted_rows(
        warehouse.table(GOLD).read().groupBy("pair_id").count()
    ) == [(2, 7), (3, 7)]


def test_overlapping_backfill_is_rejected_unless_latest_wins_is_enabled(
    spark, config, raw
):
    write_series(raw, rate={JANUARY: "1"})
    os.utime(raw / "rate.json", (0, 0))
    write_series(raw / "backfill", rate={JANUARY: "2", FEBRUARY: "3"})
    load_bronze(spark, replace(config, raw_folders=[str(raw), f"{raw}/back*"]))

    assert collect_sorted_rows(load_silver(spark, config).refusals, "rule") == [
        ("duplicate_keys",)
    ]
    silver_df = load_silver(spark, replace(config, latest_wins=True)).table.read()
    backfill_path = f"{raw}/backfill/rate.json"
    assert collect_sorted_rows(silver_df, "value_pct", "source_file") == [
        (2, backfill_path),
        (3, backfill_path),
    ]


def test_incremental_load_writes_only_new_records_and_still_rejects_invalid_series(
    spark, config, raw
):
    write_series(
        raw, grown={JANUARY: "1"}, clashing={JANUARY: "1"}, quiet={JANUARY: "1"}
    )
    write_series(raw, faulty={JANUARY: "one"})
    run_workflow(spark, config)
    write_series(raw / "later", grown={FEBRUARY: "2"}, clashing={JANUARY: "2"})
    write_series(raw / "later", faulty={FEBRUARY: "2"})
    bronze_result = load_bronze(spark, replace(config, raw_folders=str(raw / "later")))

    silver_result = load_silver(spark, replace(config, since=bronze_result.stamp))

    silver_df = silver_result.table.read()
    written_df = silver_df.filter(silver_df.updated_at == silver_result.stamp)
    assert collect_sorted_rows(written_df, "series_name", "reference_date") == [
        ("grown", date(2020, 2, 1))
    ]
    # The counts cover only parsed rows: new records, plus existing records with the same date.
    assert collect_sorted_rows(
        silver_result.refusals, "dataset", "rule", "row_count"
    ) == [
        ("clashing", "duplicate_keys", 2),
        ("faulty", "null_values", 1),
    ]
    assert silver_df.count() == 4


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(all_queries())

    output_path = str(tmp_path / "result")
    assert (
        main(["query", "duplicate_key_audit", awkward_dir, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 5
