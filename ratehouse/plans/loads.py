"""Load result type and rejection logging shared by all layers."""

import logging
import uuid
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratehouse.operators import quality
from ratehouse.sources.warehouse import StagedChange, StoredTable, Warehouse

log = logging.getLogger(__name__)

REJECTIONS_TABLE = "load_refusals"
_REJECTION_SCHEMA = (
    "layer string, dataset string, rule string, columns string, findings string, "
    "refused_at timestamp"
)


@dataclass(frozen=True)
class LayerLoad:
    """Result of loading one layer: its staged change, rejected datasets and load timestamp.

    ``emptiness`` is the error to raise if the source had no rows.
    """

    change: StagedChange
    refusals: DataFrame
    stamp: datetime
    emptiness: quality.DataQualityError | None = None

    @property
    def table(self) -> StoredTable:
        return self.change.table

    def expecting_rows(self, warehouse: Warehouse, strict: bool) -> Self:
        """Record a rejection if the source had no rows, and also raise if ``strict``."""
        if self.change.offered:
            return self
        layer = self.table.spec.name
        failure = {"dataset": f"source of {layer}", "rule": "empty", "columns": None}
        fields = (
            F.lit(value).cast("string").alias(name) for name, value in failure.items()
        )
        failures_df = warehouse.spark.range(0, 1, 1, 1).select(
            *fields, F.lit(0).alias("row_count")
        )
        report_df = record_rejections(warehouse, layer, failures_df, strict)
        return replace(
            self, emptiness=quality.DataQualityError([Row(**failure)], 1, report_df)
        )

    def publish(self) -> Self:
        """Make the load visible to readers."""
        self.change.publish()
        if log.isEnabledFor(logging.INFO):
            counts = self.change.counts().first()
            log.info("%s: %d rows inserted, %d matched", self.table.name, *counts)
        return self


def get_load_timestamp() -> datetime:
    """Return the timestamp for a load's rows. It is captured once, so task retries reuse it."""
    return datetime.now(UTC)


def record_rejections(
    warehouse: Warehouse, layer: str, failures_df: DataFrame, strict: bool
) -> DataFrame:
    """Append failed checks to the ``load_refusals`` table; if ``strict``, raise on any failure.

    The table exposes each ``dataset``, its ``rule`` and the rule's ``columns``, with the remaining
    columns of ``failures_df`` as JSON in ``findings``. The returned rows are read back from storage
    so that the checks are not recomputed.
    """
    spark = warehouse.spark
    table_dir = warehouse.root / REJECTIONS_TABLE
    batch_dir = table_dir / uuid.uuid4().hex
    table_name = warehouse.qualified(REJECTIONS_TABLE)

    findings = F.to_json(
        F.struct(*failures_df.drop("dataset", "rule", "columns", "verdict").columns)
    )
    entries_df = failures_df.withColumns(
        {
            "layer": F.lit(layer),
            "findings": findings,
            "refused_at": F.lit(get_load_timestamp()),
        }
    )
    entries_df.write.parquet(str(batch_dir))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({_REJECTION_SCHEMA}) USING parquet "
        "OPTIONS (recursiveFileLookup true) LOCATION {folder}",
        folder=str(table_dir),
    )
    spark.catalog.refreshTable(table_name)

    rejections_df = spark.read.schema(entries_df.schema).parquet(batch_dir.as_pattern())
    if strict:
        quality.enforce(rejections_df)
    elif log.isEnabledFor(logging.WARNING) and (
        rejected_count := rejections_df.count()
    ):
        log.warning("%s refused %d datasets; see %s", layer, rejected_count, table_name)
    return rejections_df


def read_past_rejections(warehouse: Warehouse, layer: str) -> DataFrame | None:
    """Return the rejections from a layer's previous loads, or None if no load has run."""
    table_dir = warehouse.root / REJECTIONS_TABLE
    if not table_dir.exists():
        return None
    reader = warehouse.spark.read.schema(_REJECTION_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(table_dir.as_pattern()).filter(F.col("layer") == layer)
