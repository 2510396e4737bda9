"""Streaming jobs for the bronze, silver and gold layers."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratehouse.operators.day_blocks import aggregate_by_key
from ratehouse.operators.merge import last_per_key
from ratehouse.plans.bronze import build_bronze_rows
from ratehouse.plans.gold import refresh_gold
from ratehouse.plans.loads import get_load_timestamp
from ratehouse.plans.records import (
    IS_VALID,
    get_invalid_records,
    get_valid_records,
    with_typed_columns,
)
from ratehouse.plans.tables import (
    BRONZE,
    SERIES_PARTITION,
    GOLD,
    OBSERVATION_KEY,
    QUARANTINE,
    SILVER,
)
from ratehouse.plans.uploads import FILE_KEY, validate_uploads
from ratehouse.scratch import checkpoint, materialize
from ratehouse.sources.warehouse import TableSpec, Warehouse
from ratehouse.streaming.runner import StreamJob
from ratehouse.streaming.state import MicroBatch, append_batch, merge_batch

FILE_MANIFEST = TableSpec(
    "file_manifest",
    "series_name string, source_file string, sound_uploads bigint, refused_uploads bigint, "
    "offered_records bigint, stored_records bigint, last_uploaded_at timestamp",
    FILE_KEY,
    SERIES_PARTITION,
)
REJECTED_UPLOADS = TableSpec(
    "refused_uploads",
    "upload_id bigint, series_name string, source_file string, uploaded_at timestamp, rule string",
)
LIVE_SILVER = replace(
    SILVER, name="silver_live", columns=f"{SILVER.columns}, record_count bigint"
)
LIVE_QUARANTINE = replace(QUARANTINE, name="quarantine_live")
GOLD_INPUT = replace(SILVER, name="gold_live_input")
LIVE_GOLD = replace(GOLD, name="gold_live")

_LATEST_RECORD_ORDER = ("updated_at", "source_file", "value_pct")


class BronzeFiles(StreamJob):
    """Ingests uploaded records into bronze and maintains a manifest with one row per path."""

    source = "raw_files"

    def __init__(self, warehouse: Warehouse) -> None:
        self.bronze = warehouse.table(BRONZE)
        self.manifest = warehouse.table(FILE_MANIFEST)
        self.refused = warehouse.table(REJECTED_UPLOADS)

    def apply(self, df: DataFrame, batch: MicroBatch) -> None:
        validated_df = checkpoint(validate_uploads(df))
        append_batch(self.refused, batch, validated_df.filter("rule IS NOT NULL"))

        # Publish bronze last so that a retried batch identifies the same records as new.
        change = self.bronze.stage_insert(
            build_bronze_rows(validated_df, get_load_timestamp())
        )
        inserted_df = self.bronze.read_folders(change.accepted)
        insert_counts = inserted_df.selectExpr(*FILE_KEY, "1L AS stored_records")
        upload_counts = validated_df.selectExpr(
            *FILE_KEY,
            "bigint(rule IS NULL) AS sound_uploads",
            "bigint(rule IS NOT NULL) AS refused_uploads",
            "if(rule IS NULL, size(records), 0L) AS offered_records",
            "0L AS stored_records",
            "uploaded_at AS last_uploaded_at",
        )
        manifest_df = upload_counts.unionByName(insert_counts, allowMissingColumns=True)
        merge_batch(self.manifest, batch, manifest_df, self._combine)
        change.publish()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        count_cols = (
            "sound_uploads",
            "refused_uploads",
            "offered_records",
            "stored_records",
        )
        return df.groupBy(*FILE_KEY).agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("last_uploaded_at").alias("last_uploaded_at"),
        )


class SilverUpsert(StreamJob):
    """Upserts the latest valid record for each series and date, regardless of arrival order."""

    source = "raw_observations"

    def __init__(self, warehouse: Warehouse) -> None:
        self.silver = warehouse.table(LIVE_SILVER)
        self.quarantine = warehouse.table(LIVE_QUARANTINE)

    def apply(self, df: DataFrame, batch: MicroBatch) -> None:
        # Parse the batch once for both tables. Only the quarantine needs the raw strings.
        raw_cols = {
            name: F.expr(f"if({IS_VALID}, NULL, {name})") for name in ("data", "valor")
        }
        typed_df = with_typed_columns(df).withColumns(raw_cols)
        observation = Observation()
        typed_df = materialize(
            self.silver.tallied(typed_df, observation, where=IS_VALID)
        )
        append_batch(self.quarantine, batch, get_invalid_records(typed_df))
        valid_df = get_valid_records(typed_df).selectExpr(
            "* EXCEPT (ingested_at)", "ingested_at AS updated_at", "1L AS record_count"
        )
        merge_batch(self.silver, batch, valid_df, self._combine, tally=observation)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*_LATEST_RECORD_ORDER)).alias("newest")
        record_count = F.sum("record_count").alias("record_count")
        aggregated_df = aggregate_by_key(df, OBSERVATION_KEY, latest, record_count)
        return aggregated_df.selectExpr("* EXCEPT (newest)", "newest.*")


class GoldRefresh(StreamJob):
    """Incrementally refreshes monthly real rates as typed observations arrive or are revised.

    Only changed months and the windows that follow them are written. A month is deleted if it no
    longer has a real rate, for example when it receives a second inflation value.
    """

    source = "silver_rates"
    lookups = ("series_pairs",)

    def __init__(self, warehouse: Warehouse, pairs: DataFrame) -> None:
        self.pairs = pairs
        self.silver = warehouse.table(GOLD_INPUT)
        self.gold = warehouse.table(LIVE_GOLD)

    def apply(self, df: DataFrame, batch: MicroBatch) -> None:
        result = merge_batch(self.silver, batch, df, self._combine)
        refresh_gold(
            self.gold, self.silver.read(result.partitions), result.rows, self.pairs
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return last_per_key(df, OBSERVATION_KEY, _LATEST_RECORD_ORDER)
