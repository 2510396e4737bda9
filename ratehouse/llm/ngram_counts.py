"""N-gram count tables: aggregation in Spark and lookups on executors.

Counts are pre-aggregated within each task and shuffled as blocks, one per shard that the task has
rows for. Tables are sharded by the hash of the whole n-gram, so frequent words or contexts do not
cause skew. A task processes the shards of a file sequentially.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm import arrays
from ratehouse.llm.hash_arrays import ShardFile, downcast_unsigned, writing_shards

BLOCK_SCHEMA = "table string, shard long, rows binary"
# Takes a table name and one shard's aggregated n-grams and counts, and yields derived blocks.
DeriveFn = Callable[[str, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]
# Every lookup batch reads every file, so once a wave reaches this many files, the files grow in
# size instead of in number, up to about 1 GB each.
FILES_PER_WAVE, MOST_SHARDS_PER_FILE = 64, 256
# Aggregate a shard's blocks whenever this many n-grams are buffered. Most shards need one pass.
MOST_WAITING = 1 << 20


def round_up_shard_count(min_shards: int) -> int:
    """Round up a wave's shard count so that all its files hold the same number of shards."""
    return ceil(
        min_shards / _compute_shards_per_file(min_shards)
    ) * _compute_shards_per_file(min_shards)


def _compute_shards_per_file(shards_per_wave: int) -> int:
    return min(ceil(shards_per_wave / FILES_PER_WAVE), MOST_SHARDS_PER_FILE)


@dataclass(frozen=True)
class CountTable:
    """A sharded table that maps each n-gram of ``length`` integers to ``width`` counts.

    N-grams and counts are matrices with one column per n-gram. Shards are partitioned into
    ``waves`` by row ``wave_row`` of the n-gram, so that each wave can be counted independently.
    """

    uri: str
    model_id: str
    name: str
    length: int
    width: int
    shards_per_wave: int
    waves: int = 1
    wave_row: int = 0
    _mapped: dict[int, ShardFile] = field(
        default_factory=dict, compare=False, repr=False
    )

    def blocks(self, grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Sum partial counts by n-gram and serialize them into one block per shard."""
        keys, grams, counts = _summed(grams, counts)
        blocks_by_shard = {
            shard: _serialize_block(grams.take(rows, axis=1), counts.take(rows, axis=1))
            for shard, rows in _iter_group_indices(self._shards(keys, grams))
        }
        return pa.record_batch(
            {
                "table": pa.repeat(self.name, len(blocks_by_shard)),
                "shard": pa.array(blocks_by_shard.keys(), pa.int64()),
                "rows": pa.array(blocks_by_shard.values(), pa.binary()),
            }
        )

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """Return the counts of each n-gram, or zeros for unseen n-grams."""
        count_chunks = [np.zeros((1, self.width), np.int64)]
        offset = 1
        indices = np.zeros(grams.shape[1], np.int64)
        for file_id, rows, shards, positions in self._find(grams):
            count_chunks.append(self._mapped[file_id].counts(shards, positions))
            indices[rows] = np.arange(offset, offset := offset + len(rows))
        return np.concatenate(count_chunks).take(indices, axis=0).T

    def serial_numbers(self, grams: np.ndarray) -> np.ndarray:
        """Return a small unique id for each n-gram, or -1 for unseen n-grams."""
        ids = np.full(grams.shape[1], -1)
        for file_id, rows, shards, positions in self._find(grams):
            base_ids = (
                positions * self.shards_per_wave * self.waves
                + file_id * self.shards_per_file
            )
            ids[rows] = base_ids + shards
        return ids

    @property
    def folder(self) -> str:
        """The shard folder name, which includes the model id to keep it unique across models."""
        return f"{self.name}-{self.model_id}"

    @property
    def shards_per_file(self) -> int:
        return _compute_shards_per_file(self.shards_per_wave)

    def file_uri(self, number: int) -> str:
        return f"{self.uri}/{self.folder}/{number:06}.bin"

    def _find(
        self, grams: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each file id with the indices, shards and in-shard positions of n-grams found."""
        keys = arrays.hash_columns(grams)
        shards = self._shards(keys, grams)
        shards_per_file = np.uint16(self.shards_per_file)
        file_ids = shards // shards_per_file
        shards = shards - file_ids * shards_per_file
        for file_id, rows in _iter_group_indices(file_ids):
            if file_id not in self._mapped:
                self._mapped[file_id] = ShardFile(self.file_uri(file_id), self.width)
            local_shards = shards.take(rows)
            hits, positions = self._mapped[file_id].find(local_shards, keys.take(rows))
            yield file_id, rows.take(hits), local_shards.take(hits), positions

    def _shards(self, keys: np.ndarray, grams: np.ndarray) -> np.ndarray:
        shards = np.empty(
            len(keys), np.min_scalar_type(self.shards_per_wave * self.waves - 1)
        )
        for start in range(0, len(keys), arrays.CACHED_VALUES):
            rows = slice(start, start + arrays.CACHED_VALUES)
            shard_in_wave = (
                keys[rows] * np.uint64(0x9E3779B97F4A7C15) >> 32
            ) * self.shards_per_wave >> 32
            # Avoid modulo: in NumPy, division by a constant is several times faster.
            word = grams[self.wave_row, rows]
            wave = word - word // self.waves * self.waves
            shards[rows] = wave * np.uint64(self.shards_per_wave) + shard_in_wave
        return shards


class _ShardRun(NamedTuple):
    table: str
    shard: int
    blocks: pa.RecordBatch


def aggregate_and_write_shards(
    blocks_df: DataFrame,
    tables: Sequence[CountTable],
    derive_fn: DeriveFn,
    wave: int = 0,
) -> DataFrame:
    """Aggregate the blocks of ``tables`` and write all their shards for one wave.

    Files are written lazily, when the result is evaluated. Returns the blocks that ``derive_fn``
    produces from the aggregated counts, plus the blocks of other tables unchanged. A retried task
    rewrites the same files.
    """
    tables_by_name = {table.name: table for table in tables}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name, runs in groupby(_iter_shard_runs(batches), attrgetter("table")):
            if name in tables_by_name:
                yield from _write_shard_files(tables_by_name[name], runs, derive_fn)
            else:
                yield from (run.blocks for run in runs)

    partition_key = F.col("shard")
    for table in tables:
        first_shard = wave * table.shards_per_wave
        all_shards_df = blocks_df.sparkSession.range(
            first_shard, first_shard + table.shards_per_wave, 1, 1
        )
        blocks_df = blocks_df.union(
            all_shards_df.select(F.lit(table.name), "id", F.lit(None))
        )
        file_id = F.expr(f"shard DIV {table.shards_per_file}")
        partition_key = F.when(F.col("table") == table.name, file_id).otherwise(
            partition_key
        )
    sorted_df = blocks_df.repartition("table", partition_key).sortWithinPartitions(
        "table", "shard"
    )
    return sorted_df.mapInArrow(process_partition, BLOCK_SCHEMA)


def _iter_shard_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShardRun]:
    """Split sorted batches of blocks into runs that each belong to a single shard."""
    for batch in batches:
        names = np.asarray(batch["table"])
        shards = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*arrays.find_run_starts(names, shards).tolist(), len(batch)]
        ):
            yield _ShardRun(names[start], int(shards[start]), batch[start:stop])


def _write_shard_files(
    table: CountTable, runs: Iterator[_ShardRun], derive_fn: DeriveFn
) -> Iterator[pa.RecordBatch]:
    for file_id, file_runs in groupby(
        runs, lambda run: run.shard // table.shards_per_file
    ):
        with writing_shards(
            table.file_uri(file_id), whole_keys=table.length == 1
        ) as add_shard:
            for _, shard_runs in groupby(file_runs, attrgetter("shard")):
                keys, grams, counts = _sum_shard_counts(table, shard_runs)
                add_shard(keys, counts.T)
                yield from derive_fn(table.name, grams, counts)


def _sum_shard_counts(
    table: CountTable, runs: Iterator[_ShardRun]
) -> tuple[np.ndarray, ...]:
    parts = [
        (np.empty((table.length, 0), np.uint8), np.empty((table.width, 0), np.uint8))
    ]
    num_buffered = 0
    for run in runs:
        for block in run.blocks["rows"].drop_null().to_pylist():
            if num_buffered >= MOST_WAITING:
                parts = [_summed(*map(np.hstack, zip(*parts)))[1:]]
                num_buffered = 0
            parts.append(_deserialize_block(table, block))
            num_buffered += parts[-1][0].shape[1]
    return _summed(*map(np.hstack, zip(*parts)))


def _iter_group_indices(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over each distinct group id and the indices where it occurs."""
    order = np.argsort(group_ids, kind="stable")
    starts = arrays.find_run_starts(group_ids.take(order))
    return zip(group_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def _summed(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by n-gram and return the hashes, the distinct n-grams and their summed counts."""
    first_indices, group_ids = arrays.numbered(keys := arrays.hash_columns(grams))
    sums = np.zeros((len(counts), len(first_indices)), np.int64)
    for total, row in zip(sums, counts):
        np.add.at(total, group_ids, row.astype(np.int64))
    return (
        keys.take(first_indices),
        grams.take(first_indices, axis=1),
        downcast_unsigned(sums),
    )


def _serialize_block(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize a block as a two-byte header of item sizes, followed by both matrices."""
    return bytes([grams.itemsize, counts.itemsize]) + grams.tobytes() + counts.tobytes()


def _deserialize_block(table: CountTable, rows: bytes) -> tuple[np.ndarray, np.ndarray]:
    gram_bytes, count_bytes = rows[:2]
    num_grams = (len(rows) - 2) // (
        table.length * gram_bytes + table.width * count_bytes
    )
    grams = np.ndarray((table.length, num_grams), f"u{gram_bytes}", rows, 2)
    return grams, np.ndarray(
        (table.width, num_grams), f"u{count_bytes}", rows, 2 + grams.nbytes
    )
