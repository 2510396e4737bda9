"""Dry runs of the load jobs over a folder of datasets.

Each query takes ``(spark, data_dir)``, runs the real job against empty tables in the shared scratch
space, and returns the stored result. Use them to preview a load, rerun or backfill without
modifying existing tables. With ``strict``, the first step that rejects any data raises a
``DataQualityError``.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.dates import utc_midnight
from ratehouse.functions.parsing import parse_date
from ratehouse.operators import merge
from ratehouse.operators.skew import prefilter_by_hash
from ratehouse.plans import gold, reconciliation, upkeep
from ratehouse.plans.bronze import load_bronze, merge_record_batch
from ratehouse.plans.config import EXPECTED_MONTHS, Config, trial
from ratehouse.plans.loads import LayerLoad
from ratehouse.plans.records import (
    deduplicate_bronze_records,
    get_latest_records,
    get_valid_records,
)
from ratehouse.plans.silver import (
    load_silver,
    split_by_validity,
    stage_silver,
    upsert_latest,
)
from ratehouse.plans.stored_audit import report_layers
from ratehouse.plans.tables import GOLD, OBSERVATION_KEY, RECORD_KEY, SILVER
from ratehouse.plans.uploads import IS_MAIN_FILE, get_first_uploads, get_latest_uploads
from ratehouse.plans.workflow import WorkflowRun, try_run_workflow, run_workflow
from ratehouse.scratch import checkpoint, materialize, create_scratch_folder
from ratehouse.sources.datasets import read_dataset, read_datasets
from ratehouse.sources.raw_folders import land_uploads, read_raw_folders


def real_interest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's monthly real interest rate and its 12-month accumulated rate.

    Returns one row per pair and month with a real rate. This is the gold transformation without
    the quality checks or the write.
    """
    silver_df, pairs = read_datasets(spark, data_dir, "silver_rates", "series_pairs")
    return gold.compute_monthly_real_interest(silver_df, pairs)


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw strings into dates and decimals.

    Returns one row per valid raw record, including duplicates and revisions.
    """
    return get_valid_records(read_dataset(spark, data_dir, "raw_observations"))


def bronze_load(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Load the full upload history into bronze, with the source file as lineage.

    Returns one row per series, raw date string and path, from the first valid upload that contains
    it. Invalid uploads are rejected entirely.
    """
    uploads_df = read_dataset(spark, data_dir, "raw_files")
    with trial(spark, strict=strict) as config:
        land_uploads(uploads_df, config.raw_folders[0], keep_versions=True)
        bronze_df = load_bronze(spark, config).table.read()
    return bronze_df.select("series_name", "data", "valor", "source_file")


def bronze_insert_only_merge(
    spark: SparkSession, data_dir: str, split: date = date(2024, 1, 1)
) -> DataFrame:
    """Merge a batch of records into an already populated bronze table.

    Records ingested before ``split`` form batch 1 and the rest form batch 2, which inserts only
    new keys. Returns one row per key, with the batch that inserted it.
    """
    records_df = read_dataset(spark, data_dir, "raw_observations")
    is_first_batch = F.col("ingested_at") < utc_midnight(split)
    with trial(spark) as config:
        warehouse = config.warehouse(spark)
        merge_record_batch(warehouse, records_df.filter(is_first_batch), batch=1)
        bronze_df = merge_record_batch(
            warehouse, records_df.filter(~is_first_batch), batch=2
        ).read()
    return bronze_df.select(*RECORD_KEY, "valor", "ingested_at", "batch")


def silver_load(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse the raw records and upsert the series that pass validation into silver.

    Returns the full table; ``loaded`` flags the rows written. A series with an invalid record or
    the same date in two files is rejected and keeps its existing rows.
    """
    records_df, existing_df = read_datasets(
        spark, data_dir, "raw_observations", "silver_rates"
    )
    with trial(spark, strict=strict) as config:
        _store_silver(spark, config, existing_df)
        # Only a series with incomplete records can appear in the raw log but have no bronze rows.
        incomplete_series_df = records_df.filter(
            "data IS NULL OR valor IS NULL"
        ).select("series_name")
        return _with_loaded_flag(
            load_silver(
                spark,
                config,
                deduplicate_bronze_records(records_df),
                expected=incomplete_series_df,
            )
        )


def silver_incremental_load(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Load silver incrementally instead of rewriting the full history.

    Only records ingested into bronze at or after ``since`` are upserted. A series is rejected if
    one of those records fails to parse or duplicates a date. Returns the full table; ``loaded``
    flags the rows written.
    """
    records_df, existing_df = read_datasets(
        spark, data_dir, "raw_observations", "silver_rates"
    )
    with trial(spark, since=since) as config:
        _store_silver(spark, config, existing_df)
        return _with_loaded_flag(
            load_silver(
                spark, config, materialize(deduplicate_bronze_records(records_df))
            )
        )


def silver_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver from overlapping extracts that may contain revisions.

    Upserts the latest valid record for each series and date, and quarantines invalid records.
    Returns the full table.
    """
    records_df, existing_df = read_datasets(
        spark, data_dir, "raw_observations", "silver_rates"
    )
    with trial(spark) as config:
        _store_silver(spark, config, existing_df)
        return upsert_latest(config.warehouse(spark), records_df).read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail to parse so that the rest of their series can be loaded.

    Returns the quarantine table: each invalid record unchanged, with the error reasons for its
    date and value.
    """
    records_df = read_dataset(spark, data_dir, "raw_observations")
    with trial(spark) as config:
        _, quarantine_table = split_by_validity(config.warehouse(spark), records_df)
        return quarantine_table.read()


def gold_load(
    spark: SparkSession,
    data_dir: str,
    expected_months: int | None = EXPECTED_MONTHS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Compute, validate and store the monthly real rates from silver.

    Returns one row per pair and month, for pairs that have exactly the expected number of months
    and a real rate in each.
    """
    silver_df, pairs = read_datasets(spark, data_dir, "silver_rates", "series_pairs")
    with trial(spark, expected_months=expected_months, strict=strict) as config:
        return (
            gold.load_gold(spark, config, pairs, silver_df)
            .table.read()
            .select(*gold.GOLD_COLUMNS)
        )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Refresh gold for late-arriving or revised observations without a full rebuild.

    Returns the rows inserted or updated by records ingested on or after ``since``: the months of
    those records, and the later months whose accumulation window includes them.
    """
    records_df, silver_df, pairs = read_datasets(
        spark, data_dir, "raw_observations", "silver_rates", "series_pairs"
    )
    late_df = checkpoint(
        get_latest_records(
            records_df.filter(F.col("ingested_at") >= utc_midnight(since))
        )
    )
    revised_df = merge.upsert(
        silver_df.select(*OBSERVATION_KEY, "value_pct"), late_df, OBSERVATION_KEY
    )
    with trial(spark) as config:
        gold_table = config.warehouse(spark).table(GOLD)
        gold.rebuild_gold(gold_table, silver_df, pairs)
        return gold.refresh_gold(gold_table, revised_df, late_df, pairs, withdraw=False)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and repair the months in which stored gold is inconsistent with silver.

    Gold is loaded from the main files and reconciled against the ``silver_rates`` dataset. Returns
    one row per pair and month found in either, with its ``status`` before the repair.
    """
    silver_df, pairs = read_datasets(spark, data_dir, "silver_rates", "series_pairs")
    with trial(spark) as config:
        gold_table = _run_main_files(spark, data_dir, config).loads["gold"].table
        comparison_df = reconciliation.repair_gold(
            gold_table, silver_df, pairs, config.expected_months
        )
    return comparison_df.drop("due")


def workflow_full_run(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the bronze, silver, gold and audit tasks on the current main files.

    Returns gold: one row per published pair and month.
    """
    with trial(spark, strict=strict) as config:
        return (
            _run_main_files(spark, data_dir, config)
            .read("gold")
            .select(*gold.GOLD_COLUMNS)
        )


def workflow_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejections from a workflow run over the main files.

    Returns one row per rejected file, series or pair, with the layer and the rule it failed.
    """
    with trial(spark) as config:
        loads = _run_main_files(spark, data_dir, config).loads.values()
    rejection_dfs = (load.refusals.select("layer", "dataset", "rule") for load in loads)
    return reduce(DataFrame.unionByName, rejection_dfs)


def workflow_rerun_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow twice to show that it is idempotent.

    Returns one row per run and layer, with the stored row and duplicate key counts, and the number
    of source rows inserted or matched.
    """
    pairs = read_dataset(spark, data_dir, "series_pairs")
    with trial(spark) as config:
        runs = [
            _run_main_files(spark, data_dir, config),
            run_workflow(spark, config, pairs),
        ]
    audit_metrics = ("row_count", "duplicate_key_count")
    metric_dfs = (
        load.change.counts().select(
            F.lit(run_number).alias("run_number"),
            F.lit(layer).alias("table_name"),
            *(
                F.lit(run.audit.totals[layer][metric]).cast("long").alias(metric)
                for metric in audit_metrics
            ),
            "inserted_rows",
            "matched_rows",
        )
        for run_number, run in enumerate(runs, start=1)
        for layer, load in run.loads.items()
    )
    return reduce(DataFrame.unionByName, metric_dfs)


def workflow_stored_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a completed run using only its tables, and audit a nonexistent schema for comparison.

    Returns one row per ``target`` (``loaded`` or ``absent``), layer and expected series or pair,
    with its row count, duplicate key count and ``status``.
    """
    uploads_df, pairs = read_datasets(spark, data_dir, "raw_files", "series_pairs")
    with trial(spark) as config:
        _run_main_files(spark, data_dir, config)
        targets = {
            "loaded": config,
            "absent": Config(config.catalog, f"{config.schema}_absent"),
        }
        audits = {
            name: report_layers(
                spark, target, pairs=pairs, series=uploads_df.filter(IS_MAIN_FILE)
            )
            for name, target in targets.items()
        }
    report_dfs = (
        audit.datasets.select(F.lit(name).alias("target"), "*")
        for name, audit in audits.items()
    )
    return reduce(DataFrame.union, report_dfs)


def workflow_run_log(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[date] = (date(2023, 1, 1), date(2025, 1, 1)),
) -> DataFrame:
    """Report task outcomes as files arrive, showing that an empty load stops downstream tasks.

    The workflow runs over the main files as of each date in ``earlier_runs``, then over the current
    ones. Returns one row per run and task, with its status and its source and stored row counts.
    """
    uploads_df, pairs = read_datasets(spark, data_dir, "raw_files", "series_pairs")
    uploads_df = uploads_df.filter(IS_MAIN_FILE)
    snapshot_dfs = [
        uploads_df.filter(F.col("uploaded_at") < utc_midnight(day))
        for day in earlier_runs
    ]
    log_dfs = []
    with trial(spark, allow_empty=False) as config:
        for run_number, snapshot_df in enumerate([*snapshot_dfs, uploads_df], start=1):
            land_uploads(get_latest_uploads(snapshot_df), config.raw_folders[0])
            tasks_df = try_run_workflow(spark, config, pairs).tasks
            log_dfs.append(tasks_df.select(F.lit(run_number).alias("run_number"), "*"))
    return reduce(DataFrame.union, log_dfs)


def workflow_restart(
    spark: SparkSession, data_dir: str, first_run: date = date(2025, 1, 1)
) -> DataFrame:
    """Show that an interrupted run leaves tables consistent for readers and can be restarted.

    Run 1 loads the main files as of ``first_run``. Run 2 loads the current ones, stops with silver
    staged but not published, and is restarted. Returns one row per series, with its silver row
    counts at the interruption and after the restart.
    """
    uploads_df = read_dataset(spark, data_dir, "raw_files").filter(IS_MAIN_FILE)
    with trial(spark) as config:
        initial_uploads_df = uploads_df.filter(
            F.col("uploaded_at") < utc_midnight(first_run)
        )
        land_uploads(get_latest_uploads(initial_uploads_df), config.raw_folders[0])
        load_bronze(spark, config)
        load_silver(spark, config)

        land_uploads(get_latest_uploads(uploads_df), config.raw_folders[0])
        load_bronze(spark, config)
        unpublished_load = stage_silver(spark, config)
        counts_at_stop_df = (
            spark.table(unpublished_load.table.name).groupBy("series_name").count()
        )
        counts_at_stop_df = checkpoint(
            counts_at_stop_df.withColumnRenamed("count", "silver_rows_at_stop")
        )

        restarted_run = run_workflow(spark, config)

    bronze_audit_df = restarted_run.audit.datasets.filter("layer = 'bronze'")
    bronze_counts_df = bronze_audit_df.selectExpr(
        "dataset AS series_name", "row_count AS bronze_rows"
    )
    silver_totals_df = (
        restarted_run.read("silver")
        .groupBy("series_name")
        .agg(
            F.expr("count(*) AS silver_rows"),
            F.expr("sum(value_pct) AS silver_value_sum"),
        )
    )
    return (
        bronze_counts_df.join(counts_at_stop_df, "series_name", "left")
        .join(silver_totals_df, "series_name", "left")
        .fillna(0, ["silver_rows_at_stop", "silver_rows"])
    )


def backfill_from_folders(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Backfill history by running the workflow over the backfill folders after the main files.

    Returns silver. A series whose backfill has a duplicate date or an invalid record keeps its
    existing rows, flagged with ``backfill_refused``.
    """
    uploads_df = read_dataset(spark, data_dir, "raw_files")
    with trial(spark, strict=strict) as config:
        land_uploads(
            get_latest_uploads(uploads_df.filter(IS_MAIN_FILE)), config.raw_folders[0]
        )
        run_workflow(spark, config)

        backfill_config = replace(
            config, raw_folders=[f"{config.raw_folders[0]}/backfill/"]
        )
        land_uploads(
            get_latest_uploads(uploads_df.filter(f"NOT ({IS_MAIN_FILE})")),
            backfill_config.raw_folders[0],
        )
        run = run_workflow(spark, backfill_config)

    rejections_df = run.loads["silver"].refusals.select("series_name", "rule")
    return (
        run.read("silver")
        .join(rejections_df, "series_name", "left")
        .selectExpr(
            *OBSERVATION_KEY,
            "value_pct",
            "source_file",
            "rule IS NOT NULL AS backfill_refused",
        )
    )


def backfill_in_place(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Show that overwriting a file in place loads new dates but ignores revisions.

    Returns silver after loading each main file's first and then its latest upload, with the run
    that inserted each row and any revised value that was ignored.
    """
    uploads_df = read_dataset(spark, data_dir, "raw_files").filter(IS_MAIN_FILE)
    with trial(spark, strict=strict) as config:
        land_uploads(get_first_uploads(uploads_df), config.raw_folders[0])
        first_run = run_workflow(spark, config)
        land_uploads(get_latest_uploads(uploads_df), config.raw_folders[0])
        second_run = run_workflow(spark, config)

    in_first_run = F.col("ingested_at") == F.lit(first_run.loads["bronze"].stamp)
    current_files_df = read_raw_folders(spark, config.raw_folders)
    # A file that was never overwritten is identical in both runs, so it has no new or revised rows.
    replaced_series_df = (
        uploads_df.groupBy("series_name")
        .count()
        .filter("count > 1")
        .select("series_name")
    )
    bronze_df = prefilter_by_hash(second_run.read("bronze"), replaced_series_df)
    replacements_df = prefilter_by_hash(current_files_df, replaced_series_df)
    lineage_df = upkeep.with_ignored_revisions(bronze_df, replacements_df).select(
        "series_name",
        parse_date("data").alias("reference_date"),
        F.when(in_first_run, 1).otherwise(2).alias("added_in_run"),
        "ignored_valor",
    )
    changes_df = lineage_df.filter("added_in_run = 2 OR ignored_valor IS NOT NULL")
    silver_df = second_run.read("silver").select(*OBSERVATION_KEY, "value_pct")
    return silver_df.join(
        changes_df.hint("merge"), list(OBSERVATION_KEY), "left"
    ).fillna(1, ["added_in_run"])


def backfill_latest_wins(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Reprocess overlapping folders together, taking each date from the latest valid file.

    Returns gold: one row per published pair and month.
    """
    uploads_df, pairs = read_datasets(spark, data_dir, "raw_files", "series_pairs")
    with trial(spark, latest_wins=True, strict=strict) as config:
        land_uploads(get_latest_uploads(uploads_df), config.raw_folders[0])
        return (
            run_workflow(spark, config, pairs).read("gold").select(*gold.GOLD_COLUMNS)
        )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the record log by archiving fully superseded files.

    Returns one row per file, with the current values it supplies and whether it was kept, kept for
    review or archived.
    """
    records_df = read_dataset(spark, data_dir, "raw_observations")
    with trial(spark) as config:
        return upkeep.compact_records(config.warehouse(spark), records_df)


def export_series_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export silver in the source file format, to seed another installation.

    Writes one file per series and year, under ``folder`` or in the scratch space, and returns one
    row per file. Loading the files reproduces the same silver data.
    """
    silver_df = read_dataset(spark, data_dir, "silver_rates")
    return upkeep.export_silver(
        silver_df, folder or create_scratch_folder(spark, "export")
    )


def _with_loaded_flag(load: LayerLoad) -> DataFrame:
    is_loaded = F.col("updated_at") == F.lit(load.stamp)
    return load.table.read().withColumn("loaded", is_loaded).drop("updated_at")


def _store_silver(spark: SparkSession, config: Config, rows: DataFrame) -> None:
    config.warehouse(spark).table(SILVER).stage_replace(rows).publish()


def _run_main_files(spark: SparkSession, data_dir: str, config: Config) -> WorkflowRun:
    uploads_df, pairs = read_datasets(spark, data_dir, "raw_files", "series_pairs")
    land_uploads(
        get_latest_uploads(uploads_df.filter(IS_MAIN_FILE)), config.raw_folders[0]
    )
    return run_workflow(spark, config, pairs)
