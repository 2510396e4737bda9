"""Bronze layer: append-only records from raw files, stored as delivered with their lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators.day_blocks import repartition_by_tile
from ratehouse.operators.merge import first_per_key
from ratehouse.operators.skew import salted_join
from ratehouse.plans.config import Config
from ratehouse.plans.loads import LayerLoad, get_load_timestamp, record_rejections
from ratehouse.plans.records import deduplicate_bronze_records
from ratehouse.plans.tables import BATCHED_BRONZE, BRONZE, RECORD_KEY
from ratehouse.plans.uploads import (
    FILE_KEY,
    UPLOAD_ORDER,
    validate_uploads,
    get_rejected_uploads,
    explode_valid_uploads,
)
from ratehouse.scratch import materialize
from ratehouse.sources.raw_folders import read_raw_folders
from ratehouse.sources.warehouse import StoredTable, Warehouse


def load_bronze(
    spark: SparkSession, config: Config, uploads: DataFrame | None = None
) -> LayerLoad:
    """Insert the new records of every valid file in the raw folders, or in ``uploads``.

    An invalid file is rejected entirely. Revised values under an already loaded path are ignored.
    """
    warehouse = config.warehouse(spark)
    if uploads is None:
        uploads = read_raw_folders(spark, config.raw_folders, config.series)
    validated_df = materialize(validate_uploads(uploads))
    rejections = record_rejections(
        warehouse, BRONZE.name, get_rejected_uploads(validated_df), config.strict
    )
    load_timestamp = get_load_timestamp()
    staged_change = warehouse.table(BRONZE).stage_insert(
        build_bronze_rows(validated_df, load_timestamp)
    )
    return (
        LayerLoad(staged_change, rejections, load_timestamp)
        .expecting_rows(warehouse, config.strict)
        .publish()
    )


def build_bronze_rows(validated_df: DataFrame, load_timestamp: datetime) -> DataFrame:
    """Return one row per bronze key from its first valid upload, with ``ingested_at`` added."""
    # Keys are unique within a valid file, so only paths uploaded more than once need the shuffle.
    upload_counts = validated_df.filter("rule IS NULL").groupBy(*FILE_KEY).count()
    duplicate_files = materialize(upload_counts.filter("count > 1").select(*FILE_KEY))
    records_df = explode_valid_uploads(validated_df)
    if not duplicate_files.isEmpty():
        single_upload_df, multi_upload_df = (
            explode_valid_uploads(
                salted_join(validated_df, duplicate_files, FILE_KEY, how)
            )
            for how in ("left_anti", "left_semi")
        )
        records_df = single_upload_df.unionByName(
            first_per_key(multi_upload_df, RECORD_KEY, UPLOAD_ORDER)
        )
    return records_df.withColumn("ingested_at", F.lit(load_timestamp))


def merge_record_batch(
    warehouse: Warehouse, records: DataFrame, batch: int
) -> StoredTable:
    """Deduplicate already-read records and insert those with new keys, tagged with ``batch``."""
    table = warehouse.table(BATCHED_BRONZE)
    deduplicated_df = deduplicate_bronze_records(
        repartition_by_tile(records, RECORD_KEY)
    )
    table.stage_insert(deduplicated_df.withColumn("batch", F.lit(batch))).publish()
    return table
