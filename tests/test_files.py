"""Tests for raw folder ingestion, exports and scratch storage. Malformed files are synthetic."""

import re

import pytest
from pyspark.errors import PythonException

from ratehouse import scratch
from ratehouse.cli import main
from ratehouse.plans.records import with_typed_columns
from ratehouse.plans.upkeep import export_silver
from ratehouse.plans.uploads import (
    validate_uploads,
    get_latest_uploads,
    explode_valid_uploads,
)
from ratehouse.reports.files import validate_files
from ratehouse.sources.datasets import read_dataset
from ratehouse.sources.named_files import write_files
from ratehouse.sources.raw_folders import land_uploads, read_raw_folders
from tests.support import (
    create_input_df,
    instant,
    make_payload,
    get_physical_plan,
    collect_sorted_rows,
    make_silver_rows,
)

VALID_PAYLOAD = make_payload(("01/01/2020", "0,5"), indent=2)


def test_validates_every_top_level_json_file(spark, tmp_path):
    (tmp_path / "good 100%+ü.json").write_text(VALID_PAYLOAD)
    (tmp_path / "zero_bytes.json").touch()
    (tmp_path / "latin.json").write_bytes(
        '[{"data":"é","valor":"1"}]'.encode("latin-1")
    )
    (tmp_path / "notes.txt").write_text("not a series")
    (tmp_path / "backfill").mkdir()
    (tmp_path / "backfill" / "deeper.json").write_text(VALID_PAYLOAD)

    report_df = validate_files(read_raw_folders(spark, [f"{tmp_path}/", str(tmp_path)]))
    assert collect_sorted_rows(report_df, "source_file", "verdict") == [
        (f"{tmp_path}/good 100%+ü.json", "ok"),
        (f"{tmp_path}/latin.json", "invalid_json"),
        (f"{tmp_path}/zero_bytes.json", "empty_file"),
    ]


def test_reads_special_file_names_alongside_landed_uploads(spark, tmp_path):
    names = ["", ".y", "_x", "a:b", "line\nbreak", "ok"]
    for name in names:
        (tmp_path / f"{name}.json").write_text(VALID_PAYLOAD)
    (tmp_path / "manifest").mkdir()
    upload = 1, "uploaded", "/raw/uploaded.json", instant("2025-01-01"), VALID_PAYLOAD
    land_uploads(create_input_df(spark, "raw_files", [upload]), str(tmp_path))

    files_df = read_raw_folders(spark, [str(tmp_path)])
    assert collect_sorted_rows(files_df, "series_name", "payload") == [
        (n, VALID_PAYLOAD) for n in [*names, "uploaded"]
    ]


def test_payloads_are_not_shuffled(spark, awkward_dir, tmp_path):
    (tmp_path / "rate.json").write_text(VALID_PAYLOAD)
    plan = get_physical_plan(validate_uploads(read_raw_folders(spark, [str(tmp_path)])))
    assert "content" in plan and "content" not in plan.partition("Exchange")[2]
    latest_df = get_latest_uploads(read_dataset(spark, awkward_dir, "raw_files"))
    assert not re.search(r"\bExchange ", get_physical_plan(latest_df))


def test_unreadable_uploads_are_reported_in_output_folder(
    spark, awkward_dir, tmp_path, caplog
):
    assert main(["query", "raw_file_scan", awkward_dir, "--folder", str(tmp_path)]) == 0
    unreadable_count = spark.read.parquet(str(tmp_path / "unreadable")).count()
    assert f"{unreadable_count} uploads could not be read" in caplog.text


def test_series_filter_limits_read_and_reports_missing_files(spark, tmp_path):
    for name in ("wanted", "unwanted"):
        (tmp_path / f"{name}.json").write_text(VALID_PAYLOAD)
    files_df = read_raw_folders(spark, [str(tmp_path)], series=["wanted", "absent"])
    assert collect_sorted_rows(files_df, "series_name", "payload") == [
        ("absent", None),
        ("wanted", VALID_PAYLOAD),
    ]


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw_folders(spark, [str(tmp_path / "nowhere")])


def test_landed_uploads_round_trip(spark, awkward_dir, tmp_path):
    uploads_df = read_dataset(spark, awkward_dir, "raw_files")
    folder = str(tmp_path / "landing zone")
    land_uploads(uploads_df, folder, keep_versions=True)
    assert collect_sorted_rows(
        read_raw_folders(spark, [folder])
    ) == collect_sorted_rows(uploads_df)


def test_landing_overwrites_existing_path(spark, tmp_path):
    def land_payloads(upload_id, **payloads):
        rows = [
            (upload_id, s, f"/raw/{s}.json", instant("2025-01-01"), p)
            for s, p in payloads.items()
        ]
        land_uploads(create_input_df(spark, "raw_files", rows), str(tmp_path))

    land_payloads(1, kept="1", lost="1", revised="1")
    land_payloads(2, lost=None, revised="2")
    actual = collect_sorted_rows(
        read_raw_folders(spark, [str(tmp_path)]), "series_name", "upload_id", "payload"
    )
    assert actual == [("kept", 1, "1"), ("lost", 2, None), ("revised", 2, "2")]


def test_silver_export_round_trips(spark, awkward_dir, tmp_path):
    unsafe_names = ["../up", "a/b", "nul\0", "é" * 126]
    names = [
        "",
        "_x",
        ".y",
        "a:b",
        "line\nbreak",
        "é" * 125,
        "[*] 100% +😀",
        *unsafe_names,
    ]
    special_names_df = create_input_df(
        spark, "silver_rates", make_silver_rows(dict.fromkeys(names, [1]))
    )
    silver_df = read_dataset(spark, awkward_dir, "silver_rates").union(special_names_df)

    payloads = dict(
        collect_sorted_rows(
            export_silver(silver_df, str(tmp_path)), "export_file", "payload"
        )
    )

    assert {path: (tmp_path / path).read_text() for path in payloads} == payloads
    assert [
        name for name in names if f"backfill_2020_2020/{name}.json" not in payloads
    ] == unsafe_names
    assert not list(tmp_path.rglob("*.tmp"))
    files_df = read_raw_folders(spark, [f"{tmp_path}/backfill_*"])
    columns = ("series_name", "reference_date", "value_pct")
    loaded_df = with_typed_columns(explode_valid_uploads(validate_uploads(files_df)))
    assert collect_sorted_rows(loaded_df, *columns) == collect_sorted_rows(
        silver_df, *columns
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    df = spark.sql("SELECT '../outside.json' AS name, '[]' AS text")
    with pytest.raises(PythonException, match="Not a plain relative path"):
        write_files(df, str(tmp_path / "inside"), "name", "text")
    assert not (tmp_path / "outside.json").exists()


def test_materialize_writes_to_shared_session_folder(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    shared_dir = spark.conf.get(
        scratch.CHECKPOINT_DIR_KEY, None
    ) or scratch.get_scratch_root(spark)
    assert files and all(shared_dir.removeprefix("file:") in file for file in files)


def test_scratch_root_defaults_to_warehouse_dir(spark):
    if spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None):
        pytest.skip("the session names a checkpoint folder")
    assert scratch.get_scratch_root(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )


def test_temporary_folder_is_deleted_on_exit(spark):
    with scratch.temporary_folder(spark, "test") as folder:
        for text in ("first", "second"):
            (folder / "note").replace_text(text)
        assert (folder.names(), (folder / "note").read_text()) == (["note"], "second")
    assert not folder.exists()
