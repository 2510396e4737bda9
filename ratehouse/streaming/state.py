"""Exactly-once writes of micro-batches to warehouse tables.

Spark retries the last batch after a failure. Each table snapshot is published together with its
batch ID, so a batch that was already committed is detected and skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from ratehouse.operators import merge
from ratehouse.operators.day_blocks import repartition_by_tile
from ratehouse.scratch import materialize
from ratehouse.sources.warehouse import StagedChange, StoredTable


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch by its stream and batch ID."""

    stream: str
    number: int


@dataclass(frozen=True)
class BatchMergeResult:
    """A batch's rows with the target table's columns, and their row count per partition."""

    rows: DataFrame
    partitions: dict[int, int]

    @property
    def size(self) -> int:
        return sum(self.partitions.values())


def append_batch(table: StoredTable, batch: MicroBatch, df: DataFrame) -> None:
    """Append a micro-batch to a table that has no key."""
    _publish_idempotently(table, batch, lambda: table.stage_insert(df))


def merge_batch(
    table: StoredTable,
    batch: MicroBatch,
    df: DataFrame,
    combine_fn: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = (),
    tally: Observation | None = None,
) -> BatchMergeResult:
    """Merge a micro-batch into a table, reading and writing only the affected partitions.

    ``combine_fn`` aggregates rows grouped on ``by``, which defaults to the table's key. A batch with
    the table's columns is aggregated together with the existing rows; any other batch is
    pre-aggregated on its own first.

    The batch is materialized once, unless the caller has done so and passes that write's ``tally``.
    """
    should_preaggregate = set(df.columns) != set(table.columns)
    if should_preaggregate or tally is None:
        tally = Observation()
        df = materialize(
            table.tallied(combine_fn(df) if should_preaggregate else df, tally)
        )
    result = BatchMergeResult(df, table.partitions_of(df, tally))
    target_folders = table.snapshot().folders_in(result.partitions)
    key = by or table.spec.key

    def aggregate(df: DataFrame) -> DataFrame:
        if result.size <= merge.MOST_BROADCAST_ROWS:
            return combine_fn(df)
        # Each month is in one folder. Existing keys are unique, so only the batch can skew a block.
        max_new_rows = max(result.partitions.values())
        return combine_fn(
            repartition_by_tile(
                df,
                key,
                most=(
                    max_new_rows,
                    max_new_rows + table.rows_in_largest(target_folders),
                ),
            )
        )

    if target_folders:
        df = merge.merge_aggregate(
            table.read_folders(target_folders), df, key, aggregate, result.size
        )
    elif not should_preaggregate:
        df = aggregate(df)
    _publish_idempotently(
        table, batch, lambda: table.stage_replace(df, result.partitions)
    )
    return result


def _publish_idempotently(
    table: StoredTable, batch: MicroBatch, stage_fn: Callable[[], StagedChange]
) -> None:
    last_batch_id = table.snapshot().last_batches.get(batch.stream, -1)
    if batch.number > last_batch_id:
        stage_fn().publish({batch.stream: batch.number})
    elif batch.number == last_batch_id:
        # The previous attempt may have failed between committing and refreshing the view.
        table.refresh_view()
    else:
        raise ValueError(
            f"{table.name} holds batch {last_batch_id} of {batch.stream}; was it reset?"
        )
