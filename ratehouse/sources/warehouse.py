"""Keyed Parquet tables updated with the write-audit-publish pattern.

Plain Parquet has no ``MERGE``, and overwriting a table in place exposes partially written data. Each
change therefore writes the affected partitions to new folders, validates key uniqueness on those
files, and only then switches the table's pointer file and catalog view to them. Until then, readers
see the complete previous snapshot, and a job that fails earlier leaves the table unchanged.

There is no version history or locking: each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratehouse.operators import merge
from ratehouse.operators.audit import require_unique_keys
from ratehouse.operators.day_blocks import (
    DAYS,
    TILE,
    marked_rows,
    prefilter_by_block,
    find_unmatched_blocks,
)
from ratehouse.scratch import materialize
from ratehouse.sources.filesystem import Location

# Allowed catalog, schema and table names. These names are interpolated into SQL.
IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
POINTER, DATA = "current.json", "data"
MOST_TALLIED_PARTITIONS = 10_000


def validate_identifier(name: str, kind: str) -> str:
    """Return ``name`` if it is a valid identifier, otherwise raise ``ValueError``."""
    if not IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"The {kind} name {name!r} does not match {IDENTIFIER_PATTERN.pattern}"
        )
    return name


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and business key.

    ``partition`` is a low-cardinality integer SQL expression. In a keyed table it may reference
    only key columns, so that a key can never occur in two partitions.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    partition: str = "0"


@dataclass(frozen=True)
class Snapshot:
    """A published table state: its data folders and the last committed batch ID per stream."""

    folders: Sequence[str] = ()
    last_batches: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def at(cls, pointer: Location) -> Snapshot:
        """Load a snapshot from a pointer file, or return an empty one if the file is missing."""
        return cls(**json.loads(pointer.read_text())) if pointer.exists() else cls()

    def folders_in(self, partitions: Collection[int] | None) -> list[str]:
        """Return the folders of the given partitions, or all folders if ``None``."""
        return [
            f
            for f in self.folders
            if partitions is None or partition_of(f) in partitions
        ]


@dataclass(frozen=True)
class StagedChange:
    """A change that has been written and audited, but not yet published.

    Attributes:
        offered: Folders containing all source rows.
        accepted: Folders containing the source rows to add to the table.
        replaced: Folders of ``base`` to remove from the table.
        carried: Folders containing the rows retained from the replaced folders.
    """

    table: StoredTable
    base: Snapshot
    offered: Sequence[str]
    accepted: Sequence[str]
    replaced: Sequence[str]
    carried: Sequence[str] = ()

    def result(self, last_batches: Mapping[str, int] | None = None) -> Snapshot:
        """Return the snapshot that results from applying this change."""
        retained = [
            folder for folder in self.base.folders if folder not in self.replaced
        ]
        return Snapshot(
            [*retained, *self.carried, *self.accepted],
            {**self.base.last_batches, **(last_batches or {})},
        )

    def publish(self, last_batches: Mapping[str, int] | None = None) -> None:
        """Commit the change and make it visible to readers."""
        self.table.switch_to(self.result(last_batches))

    def counts(self) -> DataFrame:
        """Compute ``inserted_rows`` and ``matched_rows`` from the files of an insert or upsert."""

        def read_weights(
            folders: Sequence[str], growth: int, offered: int
        ) -> DataFrame:
            df = self.table.read_folders(folders)
            return df.selectExpr(f"{growth} AS growth", f"{offered} AS offered")

        weight_dfs = [
            read_weights([*self.accepted, *self.carried], growth=1, offered=0),
            read_weights(self.replaced, growth=-1, offered=0),
            read_weights(self.offered, growth=0, offered=1),
        ]
        return reduce(DataFrame.union, weight_dfs).selectExpr(
            "coalesce(sum(growth), 0) AS inserted_rows",
            "coalesce(sum(offered - growth), 0) AS matched_rows",
        )


class Warehouse:
    """A catalog schema with data stored under ``location``, by default the schema's own folder.

    The schema is created if it does not exist, unless ``create`` is false.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        schema: str,
        location: str | None = None,
        *,
        create: bool = True,
    ) -> None:
        validate_identifier(catalog, "catalog")
        validate_identifier(schema, "schema")
        self.spark = spark
        self.name = f"`{catalog}`.`{schema}`"
        if create:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name}")
        if not location and spark.catalog.databaseExists(self.name):
            location = spark.catalog.getDatabase(self.name).locationUri
        # Without a metastore, schemas do not persist across sessions, but their folders do.
        default_location = (
            f"{spark.conf.get('spark.sql.warehouse.dir')}/{schema.lower()}.db"
        )
        self.root = Location(spark, location or default_location)

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{self.name}.`{validate_identifier(table, 'table')}`"

    def table(self, spec: TableSpec) -> StoredTable:
        """Open a table, creating an empty one if it does not exist."""
        table = StoredTable(self, spec)
        if not self.spark.catalog.tableExists(table.name):
            table.refresh_view()
        return table


class StoredTable:
    """A table in a :class:`Warehouse`, queryable in SQL by its fully qualified ``name``."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.spec = spec
        self.name = warehouse.qualified(spec.name)
        self._spark = warehouse.spark
        self._schema = StructType.fromDDL(spec.columns)
        self.columns = self._schema.names
        self._data = warehouse.root / f"{spec.name}/{DATA}"
        self._pointer = warehouse.root / f"{spec.name}/{POINTER}"
        self._partition = F.expr(f"coalesce(int({spec.partition}), 0) AS part")

    def exists(self) -> bool:
        """Return whether a snapshot has ever been published, even an empty one."""
        return self._pointer.exists()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot. Later changes to the table do not affect the result."""
        return self.read_folders(self.snapshot().folders_in(partitions))

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders, whether or not they are published."""
        data_path = self._data.as_pattern()
        if paths := [f"{data_path}/{folder}" for folder in folders]:
            return self._spark.read.schema(self._schema).parquet(*paths)
        return self._spark.sql(self._empty_query())

    def tallied(
        self, rows: DataFrame, tally: Observation, where: str = "true"
    ) -> DataFrame:
        """Return ``rows`` with ``tally`` attached to collect per-partition row counts on write.

        Only rows matching ``where`` are counted. :meth:`partitions_of` uses these metrics.
        """
        limit = MOST_TALLIED_PARTITIONS
        # The sketch is exact if all partitions fit within the limit; collect_set verifies this.
        row_counts = F.expr(f"approx_top_k(part, {limit}, {limit}) AS sizes")
        partitions = F.collect_set("part").alias("partitions")
        partition_col = F.when(F.expr(where), self._partition).alias("part")
        return (
            rows.select("*", partition_col)
            .observe(tally, row_counts, partitions)
            .drop("part")
        )

    def partitions_of(
        self, rows: DataFrame, tally: Observation | None = None
    ) -> dict[int, int]:
        """Count ``rows`` per table partition.

        Uses the metrics from :meth:`tallied`, if available and complete, to avoid another scan.
        """
        if tally and (metrics := tally.get)["partitions"]:
            row_counts = {
                part: count for part, count in metrics["sizes"] if part is not None
            }
            if row_counts.keys() == set(metrics["partitions"]):
                return row_counts
        return dict(rows.select(self._partition).groupBy("part").count().collect())

    def rows_in_largest(self, folders: Sequence[str]) -> int:
        """Count the rows in the largest folder by byte size, without scanning the others."""
        largest = max(
            folders, key=lambda folder: (self._data / folder).size(), default=None
        )
        return self.read_folders([largest]).count() if largest else 0

    def stage_insert(self, source: DataFrame) -> StagedChange:
        """Stage an insert of rows with new keys, or of all rows if the table has no key."""
        base = self.snapshot()
        if base.folders and self.spec.key:
            # These files are only compared and counted, so skip the partitioning shuffle.
            staged = self._write(
                source, observation := Observation(), by_partition=False
            )
            row_counts = self.partitions_of(
                source := self.read_folders(staged), observation
            )
            target = self.read_folders(base.folders_in(row_counts))
            if (num_rows := sum(row_counts.values())) > merge.MOST_BROADCAST_ROWS:
                inserted = self._write_unmatched(source, target, row_counts)
            else:
                inserted = self._write(
                    merge.unseen(target, source, self.spec.key, num_rows)
                )
        else:
            inserted = staged = self._write(source)
        return self._audited(StagedChange(self, base, staged, inserted, replaced=[]))

    def stage_upsert(
        self, source: DataFrame, removed: DataFrame | None = None
    ) -> StagedChange:
        """Stage an upsert by key, also deleting existing rows whose keys are in ``removed``."""
        base, key = self.snapshot(), self.spec.key
        observation = Observation() if base.folders and removed is None else None
        staged = self._write(source, observation)
        replaced = retained = []
        if base.folders:
            keys = self.read_folders(staged).select(*key)
            if removed is not None:
                keys = keys.union(removed.select(*key))
            # Spark prunes an empty shuffle from the plan, which also drops the observation.
            row_counts = self.partitions_of(keys, observation if staged else None)
            replaced = base.folders_in(row_counts)
            target = self.read_folders(replaced)
            num_rows = sum(row_counts.values())
            if (
                num_rows > merge.MOST_BROADCAST_ROWS
                and keys.dtypes == target.select(*key).dtypes
            ):
                retained = self._write_unmatched(target, keys)
            else:
                retained = self._write(merge.untouched(target, keys, key, num_rows))
        return self._audited(
            StagedChange(self, base, staged, staged, replaced, retained)
        )

    def stage_replace(
        self, source: DataFrame, partitions: Collection[int] | None = None
    ) -> StagedChange:
        """Stage an overwrite of the whole table, or of the given partitions, with ``source``."""
        base = self.snapshot()
        staged = self._write(source)
        replaced = base.folders_in(partitions)
        return self._audited(StagedChange(self, base, staged, staged, replaced))

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        return Snapshot.at(self._pointer)

    def switch_to(self, snapshot: Snapshot) -> None:
        """Commit the snapshot to the pointer file and refresh the catalog view."""
        self._pointer.replace_text(json.dumps(asdict(snapshot)))
        self.refresh_view()

    def refresh_view(self) -> None:
        """Point the catalog view at the published folders."""
        partitions_by_write = defaultdict(list)
        for folder in self.snapshot().folders:
            partitions_by_write[folder.partition("/")[0]].append(
                str(partition_of(folder))
            )
        data_path = self._data.as_pattern().replace("`", "``")
        selects = (
            f"SELECT * EXCEPT (part) FROM parquet.`{data_path}/{write_id}` WHERE part IN ({','.join(parts)})"
            for write_id, parts in partitions_by_write.items()
        )
        query = " UNION ALL ".join(selects) or self._empty_query()
        # CREATE OR REPLACE would drop the view first, so readers could find it missing.
        command = "ALTER" if self._spark.catalog.tableExists(self.name) else "CREATE"
        self._spark.sql(f"{command} VIEW {self.name} AS {query}")

    def _write(
        self,
        rows: DataFrame,
        tally: Observation | None = None,
        *,
        by_partition: bool = True,
    ) -> list[str]:
        """Write rows to new, unpublished folders and return those folders, one per partition."""
        write_id = uuid.uuid4().hex
        is_partitioned_by_month = TILE in rows.columns
        partition_col = self._partition if by_partition else F.lit(0).alias("part")
        rows = rows.select(*self.columns).to(self._schema)
        rows = (self.tallied(rows, tally) if tally else rows).select("*", partition_col)
        if by_partition and self.spec.partition != TableSpec.partition:
            # Rebalance to prevent every task from writing a file to every partition.
            rows = rows if is_partitioned_by_month else rows.hint("rebalance", "part")
            rows = rows.sortWithinPartitions("part", *self.spec.key)
        rows.write.partitionBy("part").parquet(
            f"{self._data}/{write_id}", compression="zstd"
        )
        return [
            f"{write_id}/{partition}" for partition in (self._data / write_id).names()
        ]

    def _write_unmatched(
        self,
        rows: DataFrame,
        other: DataFrame,
        row_counts: Mapping[int, int] | None = None,
    ) -> list[str]:
        """Anti-join ``rows`` with ``other`` on the table key and write the result.

        ``row_counts`` is the result of :meth:`partitions_of` for ``rows``. Keys are compared first,
        so rows are shuffled once, and only in partitions with unmatched keys. If most rows in those
        partitions match, fully matched blocks are also filtered out before the shuffle.
        """
        join_key = ["part", *self.spec.key]
        rows, other = (df.select("*", self._partition) for df in (rows, other))
        unmatched = materialize(find_unmatched_blocks(rows, other, join_key))
        if not (
            unmatched_counts := dict(
                unmatched.groupBy("part").agg(F.sum(F.bit_count(DAYS))).collect()
            )
        ):
            return []
        rows = rows.filter(F.col("part").isin(*unmatched_counts))
        row_counts = row_counts or self.partitions_of(rows)
        if 2 * sum(unmatched_counts.values()) < sum(
            row_counts[part] for part in unmatched_counts
        ):
            rows = prefilter_by_block(rows, unmatched, join_key)
        return self._write(
            marked_rows(rows, unmatched, join_key, "part", max(row_counts.values()))
        )

    def _audited(self, change: StagedChange) -> StagedChange:
        """Validate key uniqueness in every partition that receives rows, and return the change."""
        if self.spec.key and change.accepted:
            affected_df = self.read_folders(
                change.result().folders_in(_get_partition_ids(change.accepted))
            )
            require_unique_keys({self.name: affected_df}, {self.name: self.spec.key})
        return change

    def _empty_query(self) -> str:
        nulls = (
            f"cast(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self._schema
        )
        return f"SELECT {', '.join(nulls)} WHERE false"


def partition_of(folder: str) -> int:
    """Parse the partition ID from a data folder path."""
    return int(folder.rpartition("=")[2])


def _get_partition_ids(folders: Iterable[str]) -> set[int]:
    return set(map(partition_of, folders))
