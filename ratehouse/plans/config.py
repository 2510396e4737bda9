"""Configuration shared by every step of the workflow."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

from ratehouse.scratch import create_scratch_folder
from ratehouse.sources.warehouse import Warehouse, validate_identifier

# The reporting period, and the number of months that a pair must have to be published.
FIRST_MONTH = date(2020, 1, 1)
LAST_MONTH = date(2024, 12, 1)
EXPECTED_MONTHS = 60


@dataclass(frozen=True)
class Config:
    """Input and output locations for the workflow, and how it handles invalid data.

    Attributes:
        catalog, schema: Where the tables are registered. The catalog must exist.
        raw_folders: Folders of JSON series files, or glob patterns for them.
        series: If given, load only these series, and reject any of them that has no data.
        location: Folder for the table files; defaults to the schema location.
        expected_months: Required number of gold rows per pair; None accepts any number.
        latest_wins: When files overlap, use the latest instead of rejecting the series.
        since: Load silver incrementally, using only bronze rows ingested from this time on.
        strict: Fail before publishing if anything is rejected or there is nothing to load.
        allow_empty: Continue the run when a layer has nothing to load.
    """

    catalog: str
    schema: str
    raw_folders: Sequence[str] = ()
    series: Sequence[str] = ()
    location: str | None = None
    expected_months: int | None = EXPECTED_MONTHS
    latest_wins: bool = False
    since: datetime | None = None
    strict: bool = False
    allow_empty: bool = False

    def __post_init__(self) -> None:
        validate_identifier(self.catalog, "catalog")
        validate_identifier(self.schema, "schema")
        for name in ("raw_folders", "series"):
            value = getattr(self, name)
            object.__setattr__(
                self, name, (value,) if isinstance(value, str) else tuple(value)
            )

    def warehouse(self, spark: SparkSession, *, create: bool = True) -> Warehouse:
        return Warehouse(spark, self.catalog, self.schema, self.location, create=create)


@contextmanager
def trial(spark: SparkSession, **settings: object) -> Iterator[Config]:
    """Yield a dry-run config with a temporary schema and empty raw folder in shared scratch space.

    The schema is dropped on exit. DataFrames read from its tables stay valid for the session.
    ``allow_empty`` defaults to True, since a dry run's empty result already shows that a layer had
    nothing to load.
    """
    folder = create_scratch_folder(spark, "trial")
    config = Config(
        spark.catalog.currentCatalog(),
        f"trial_{uuid.uuid4().hex}",
        raw_folders=[f"{folder}/raw"],
        location=f"{folder}/tables",
        **{"allow_empty": True, **settings},
    )
    schema = f"`{config.catalog}`.`{config.schema}`"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION {{folder}}", folder=f"{folder}/schema")
    try:
        yield config
    finally:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")
