"""Layer maintenance: detect ignored revisions, compact tables, and export silver."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.parsing import DATE_FORMAT
from ratehouse.operators.day_blocks import aggregate_by_key
from ratehouse.operators.skew import salted_join
from ratehouse.plans.records import IS_VALID, with_typed_columns
from ratehouse.plans.tables import (
    ARCHIVED_RECORDS,
    COMPACTED_RECORDS,
    OBSERVATION_KEY,
    RECORD_KEY,
)
from ratehouse.plans.uploads import FILE_KEY, validate_uploads, explode_valid_uploads
from ratehouse.scratch import checkpoint, materialize
from ratehouse.sources.named_files import write_files
from ratehouse.sources.raw_folders import write_files_with_manifest
from ratehouse.sources.warehouse import (
    DATA,
    POINTER,
    Snapshot,
    StoredTable,
    Warehouse,
    partition_of,
)

RENAMED_BACKFILL_FOLDER = "backfill_renamed"
# File names are limited to 255 bytes, including five for the extension.
_IS_VALID_FILE_NAME = (
    r"(series_name NOT RLIKE r'[/\x00]' AND octet_length(series_name) <= 250)"
)


def with_ignored_revisions(bronze: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add ``ignored_valor``: the source file's current value, where it differs from bronze.

    ``uploads`` must contain the current version of each file.
    """
    source_values = explode_valid_uploads(validate_uploads(uploads)).selectExpr(
        *RECORD_KEY, "valor AS offered"
    )
    return bronze.join(
        source_values.hint("merge"), list(RECORD_KEY), "left"
    ).selectExpr("* EXCEPT (offered)", "nullif(offered, valor) AS ignored_valor")


def plan_compaction(records: DataFrame) -> DataFrame:
    """Return the compaction ``action`` for each file.

    The action is ``keep`` if the file provides a current value, otherwise ``review`` if it has
    invalid rows, otherwise ``archive``.
    """
    typed_records = with_typed_columns(records)
    file_stats = typed_records.groupBy(*FILE_KEY).agg(
        F.expr("count(*) AS row_count"),
        F.expr("max(ingested_at) AS last_ingested_at"),
        F.expr(f"bool_and({IS_VALID}) AS all_valid"),
    )
    latest_source_file = F.expr(
        "max(struct(ingested_at, source_file)).source_file AS source_file"
    )
    current_date_counts = (
        aggregate_by_key(
            typed_records.filter(IS_VALID), OBSERVATION_KEY, latest_source_file
        )
        .groupBy(*FILE_KEY)
        .agg(F.expr("count(*) AS dates"))
    )
    return file_stats.join(current_date_counts, list(FILE_KEY), "left").selectExpr(
        *FILE_KEY,
        "row_count",
        "coalesce(dates, 0) AS current_dates",
        "last_ingested_at",
        "CASE WHEN dates > 0 THEN 'keep' WHEN all_valid THEN 'archive' ELSE 'review' END AS action",
    )


def compact_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Write each file's rows to the compacted table or the archive, and return the plan."""
    plan = materialize(plan_compaction(records))
    obsolete_files = plan.filter("action = 'archive'").select(*FILE_KEY)
    # Publish the archive first so that no row is ever missing from both tables.
    for spec, join_type in (
        (ARCHIVED_RECORDS, "left_semi"),
        (COMPACTED_RECORDS, "left_anti"),
    ):
        rows = salted_join(records, obsolete_files, FILE_KEY, join_type)
        warehouse.table(spec).stage_replace(rows).publish()
    return plan


def compact_small_folders(table: StoredTable, least_folders: int = 2) -> list[int]:
    """Compact each partition with at least ``least_folders`` folders into one; return their IDs."""
    folder_counts = Counter(map(partition_of, table.snapshot().folders))
    fragmented = sorted(
        partition
        for partition, count in folder_counts.items()
        if count >= least_folders
    )
    if fragmented:
        table.stage_replace(table.read(fragmented), fragmented).publish()
    return fragmented


def find_unused_folders(warehouse: Warehouse) -> Iterator[str]:
    """Yield folders left by superseded or abandoned writes in any table, for retention cleanup."""
    for table_name in warehouse.root.names():
        active_folders = set(
            Snapshot.at(warehouse.root / f"{table_name}/{POINTER}").folders
        )
        data_dir = warehouse.root / f"{table_name}/{DATA}"
        for write_id in data_dir.names():
            folders = (
                f"{write_id}/{p}"
                for p in (data_dir / write_id).names()
                if p.startswith("part=")
            )
            yield from (
                f"{data_dir}/{folder}"
                for folder in folders
                if folder not in active_folders
            )


def build_yearly_payloads(silver: DataFrame) -> DataFrame:
    """Build a source-format JSON payload and its backfill path for each series and year."""
    record_expr = f"""named_struct(
        'data', date_format(r.reference_date, '{DATE_FORMAT}'),
        'valor', format_number(r.value_pct, '0.00000000'))"""
    named_path = "concat('backfill_', reference_year, '_', reference_year, '/', series_name, '.json')"
    hashed_path = f"concat('{RENAMED_BACKFILL_FOLDER}/', reference_year, '_', sha2(series_name, 256), '.json')"
    return (
        silver.groupBy("series_name", F.expr("year(reference_date) AS reference_year"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(reference_date, value_pct))) AS rows"
            )
        )
        .selectExpr(
            "series_name",
            "reference_year",
            f"if({_IS_VALID_FILE_NAME}, {named_path}, {hashed_path}) AS export_file",
            "size(rows) AS record_count",
            f"to_json(transform(rows, r -> {record_expr})) AS payload",
        )
    )


def export_silver(silver: DataFrame, folder: str) -> DataFrame:
    """Write the :func:`build_yearly_payloads` files for reloading from ``<folder>/backfill_*``.

    A series whose name is not a valid file name is written to ``backfill_renamed`` under a hashed
    name. The manifest in that folder records its original name and year.
    """
    files = checkpoint(build_yearly_payloads(silver))
    write_files(files.filter(_IS_VALID_FILE_NAME), folder, "export_file", "payload")
    renamed_files = files.filter(f"NOT {_IS_VALID_FILE_NAME}").selectExpr(
        "substring_index(export_file, '/', -1) AS file_name",
        "series_name",
        "reference_year",
        "export_file AS source_file",
        "current_timestamp() AS uploaded_at",
        "payload",
    )
    if not renamed_files.isEmpty():
        write_files_with_manifest(renamed_files, f"{folder}/{RENAMED_BACKFILL_FOLDER}")
    return files
