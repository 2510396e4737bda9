"""Reports over a directory of datasets. Each query takes ``(spark, data_dir)``.

No query modifies a table. With ``strict`` enabled, a query builds the full report and, if any check
failed, raises a ``DataQualityError`` with the report attached.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratehouse.functions.calendar import BusinessCalendar
from ratehouse.operators.audit import audit_tables
from ratehouse.operators.quality import MAX_FAILURES_IN_MESSAGE, QualityRules
from ratehouse.plans.config import EXPECTED_MONTHS
from ratehouse.reports import completeness, files, gates, keys, lineage, values
from ratehouse.scratch import create_scratch_folder
from ratehouse.sources.datasets import read_dataset, read_datasets
from ratehouse.sources.raw_folders import land_uploads, read_raw_folders

log = logging.getLogger(__name__)

BUSINESS_KEYS = {
    "raw_files": ("series_name", "source_file"),
    "raw_observations": ("series_name", "data", "source_file"),
    "silver_rates": ("series_name", "reference_date"),
    "series_catalog": ("series_name",),
    "series_pairs": ("interest_series", "inflation_series"),
}
REQUIRED_COLUMNS = {
    "raw_files": ("payload",),
    "raw_observations": ("valor",),
    "silver_rates": ("value_pct",),
    "series_catalog": ("kind",),
    "series_pairs": ("pair_id",),
}
YEAR_ENDS = tuple(date(year, 1, 1) for year in range(2021, 2026))


def validate_raw_files(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate the structure of raw files before a load.

    Returns one row per upload with ``ok`` or its first structural error, and the position of the
    invalid element, if any. Dates and numeric values are not validated.
    """
    return files.validate_files(
        read_dataset(spark, data_dir, "raw_files"), strict=strict
    )


def raw_file_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Scan raw files without validation to preview the input to a load.

    Returns one row per JSON object in each upload, with its position and raw field values. Uploads
    that are not JSON arrays are listed in ``folder``; their count and first few IDs are logged.
    """
    raw_folder = create_scratch_folder(spark, "scan")
    land_uploads(
        read_dataset(spark, data_dir, "raw_files"), raw_folder, keep_versions=True
    )
    records_df, unreadable_df = files.scan_files(read_raw_folders(spark, [raw_folder]))
    unreadable_path = f"{folder or raw_folder}/unreadable"
    unreadable_df.write.parquet(unreadable_path)
    if count := unreadable_df.count():
        first_ids = [
            row.upload_id
            for row in unreadable_df.orderBy("upload_id").take(MAX_FAILURES_IN_MESSAGE)
        ]
        log.warning(
            "%d uploads could not be read, first %s; see %s",
            count,
            first_ids,
            unreadable_path,
        )
    return records_df


def expected_files_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify series with no usable main file before a run.

    Returns one row per cataloged or uploaded series, with its status, the latest valid upload to
    fall back on, and the number of dependent pairs.
    """
    tables = read_datasets(
        spark, data_dir, "raw_files", "series_catalog", "series_pairs"
    )
    return files.check_expected_files(*tables)


def redundant_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads that a load can skip.

    Returns one row per valid upload whose records match an earlier upload of the same series,
    ignoring record order and formatting.
    """
    return files.find_duplicate_uploads(read_dataset(spark, data_dir, "raw_files"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source schema drift that reading with a fixed schema would hide.

    Returns one row per series, top-level field and JSON type, with how often and when it was seen.
    """
    return files.profile_fields(read_dataset(spark, data_dir, "raw_files"))


def bronze_gate_report(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count the nulls and duplicate dates that would fail the bronze quality checks.

    Returns one row per delivery (series, file and ingestion time), with its check result.
    """
    return gates.check_bronze_quality(
        read_dataset(spark, data_dir, "raw_observations"), strict=strict
    )


def silver_gate_report(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report which series would fail the silver quality checks, and why.

    Returns one row per ingested or cataloged series, with its invalid dates, invalid values and
    duplicate dates.
    """
    tables = read_datasets(spark, data_dir, "raw_observations", "series_catalog")
    return gates.check_silver_quality(*tables, strict=strict)


def gold_gate_report(
    spark: SparkSession,
    data_dir: str,
    expected_months: int = EXPECTED_MONTHS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Report which pairs would fail the gold quality checks, and why.

    Returns one row per pair, with its month count, month range, and duplicate or undefined months.
    Rates are not computed, so an overflow is only detected by the load itself.
    """
    tables = read_datasets(spark, data_dir, "silver_rates", "series_pairs")
    return gates.check_gold_quality(*tables, expected_months, strict=strict)


def dataset_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table-level non-empty, not-null and unique-key checks.

    Returns one row per input dataset, with its counts and check result.
    """
    rules = {
        name: QualityRules(required=(*key, *REQUIRED_COLUMNS[name]), key=key)
        for name, key in BUSINESS_KEYS.items()
    }
    return gates.check_table_quality(
        {name: read_dataset(spark, data_dir, name) for name in rules}, rules
    )


def idempotency_report(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Verify for each series that rerunning loads has not introduced duplicates.

    Returns one row per series and layer (bronze or silver), with its counts of rows and duplicate
    business keys.
    """
    tables = read_datasets(spark, data_dir, "raw_observations", "silver_rates")
    return keys.audit_by_series(*tables, strict=strict)


def duplicate_key_audit(
    spark: SparkSession,
    data_dir: str,
    table_keys: Mapping[str, Sequence[str]] = BUSINESS_KEYS,
) -> DataFrame:
    """Check a set of datasets for duplicate business keys in a single job.

    Returns one row per dataset in ``table_keys``, with the number of duplicated keys.
    """
    tables = {name: read_dataset(spark, data_dir, name) for name in table_keys}
    return audit_tables(tables, table_keys).select("table_name", "duplicate_key_count")


def duplicate_key_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish harmless redeliveries from duplicates with conflicting values.

    Returns one row per duplicated bronze key, with its deliveries, values and cause.
    """
    return keys.find_duplicate_keys(read_dataset(spark, data_dir, "raw_observations"))


def approx_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor duplication and growth without the shuffle that an exact audit requires.

    Returns one row per ingestion month, with its row count and an approximate distinct key count
    accurate to within a few percent.
    """
    return keys.estimate_distinct_keys(
        read_dataset(spark, data_dir, "raw_observations")
    )


def backfill_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping files that would cause a backfill to be rejected.

    Returns one row per file, with its date range, the overlapping files of the same series, and
    their shared or conflicting dates.
    """
    return lineage.find_file_overlaps(read_dataset(spark, data_dir, "raw_observations"))


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace which published months would be affected by an incorrect source file.

    Returns one row per pair, side and file, with the months that depend on the file directly or
    through cumulative rates.
    """
    return lineage.trace_gold_lineage(
        *read_datasets(spark, data_dir, "silver_rates", "series_pairs")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all raw rows against the stored silver table.

    Returns one row per series. Raw rows are classified as invalid, superseded or current, and
    current rows as matched, mismatched or missing in silver.
    """
    return lineage.reconcile_raw_to_silver(
        *read_datasets(spark, data_dir, "raw_observations", "silver_rates")
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion lag of each source.

    Returns one row per series, with the lag in days from observation date to first arrival, and the
    dates that arrived out of order.
    """
    return completeness.compute_arrival_lags(
        read_dataset(spark, data_dir, "raw_observations")
    )


def business_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges that need to be re-extracted.

    Returns one row per range of consecutive business days missing from a daily series after its
    first date. A cataloged series with no data is missing every business day.
    """
    silver_df, catalog_df, business_days_df = read_datasets(
        spark, data_dir, "silver_rates", "series_catalog", "business_days"
    )
    return completeness.find_date_gaps(
        silver_df, catalog_df, BusinessCalendar(business_days_df)
    )


def pair_month_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pair's completeness issues by month.

    Returns one row per pair and month that is missing, duplicated, missing business days or outside
    the reporting period.
    """
    silver_df, pairs_df, business_days_df = read_datasets(
        spark, data_dir, "silver_rates", "series_pairs", "business_days"
    )
    return completeness.find_month_issues(
        silver_df, pairs_df, BusinessCalendar(business_days_df)
    )


def outlier_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit errors and placeholder values that pass type checks but would distort a month.

    Returns one row per value more than ten median absolute deviations from its series median.
    Short or mostly constant series produce no rows.
    """
    return values.find_outliers(read_dataset(spark, data_dir, "silver_rates"))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of all ingested rates to suggest validation bounds for new data.

    Returns one row per series kind, month and percentile (1, 25, 50, 75, 99), computed with a
    quantile sketch.
    """
    tables = read_datasets(spark, data_dir, "raw_observations", "series_catalog")
    return values.estimate_rate_percentiles(*tables)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of observations to verify against the source.

    Returns up to three rows per series and year, with weights that sum to the silver row count.
    """
    return values.draw_weighted_sample(read_dataset(spark, data_dir, "silver_rates"))
