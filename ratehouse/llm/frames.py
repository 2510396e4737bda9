"""Shared Spark utilities for the operators: row keys, text UDFs and materialized results."""

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm.arrays import SLICE_BYTES, iter_text_slices
from ratehouse.scratch import create_scratch_folder, temporary_folder
from ratehouse.sources.filesystem import Location

KEY_TYPE = "struct<doc_id: long, version: int>"
BLOOM_FILTER_BITS = 1 << 25
Materializer = Callable[[DataFrame], DataFrame]

# Just under four slices, since a batch also includes the row that crosses the size limit.
BATCH_BYTES = 15 * SLICE_BYTES // 4
_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, so keep row groups small and check their size early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def build_row_key(docs: DataFrame) -> Column:
    """Build a document's join key from its nullable id and a hash of its text."""
    version = F.hash(to_utf8_bytes(docs["text"]))
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), version.alias("version")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's join ``key`` and its ``text`` as bytes."""
    return docs.select(
        build_row_key(docs).alias("key"), to_utf8_bytes(docs["text"]).alias("text")
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the join ``key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        build_row_key(docs).alias("key"), F.struct(docs["*"]).alias("row")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on ``key``, without shuffling them.

    This reduces the input to a later join. The filter is a bitmap of ``BLOOM_FILTER_BITS`` bits
    regardless of the size of ``keys_df``, so it is safe to broadcast, but its false positive rate
    grows with the number of keys.
    """
    bit_index = f"pmod(xxhash64(key), {BLOOM_FILTER_BITS})"
    word_index = F.expr(f"{bit_index} DIV 64")
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == F.col("word")) & (bit_mask.bitwiseAND(F.col("bits")) != 0)
    return tuple(
        rows.join(F.broadcast(bitmap_df), is_set, how)
        for how in ("left_semi", "left_anti")
    )


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, plus any false positives."""
    return split_by_bloom_filter(rows, keys_df)[0]


def left_join_sparse(rows: DataFrame, sparse_df: DataFrame) -> DataFrame:
    """Left join on ``key``, using a Bloom filter to avoid shuffling most unmatched rows."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, sparse_df)
    return candidates_df.join(sparse_df, "key", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already sets a limit.

    By default a batch of texts can reach 64 MB, and several copies are held outside the JVM heap.
    """
    if spark.conf.get(_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONF, BATCH_BYTES)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to about ``slice_bytes`` of whole texts at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, result_type)(to_utf8_bytes(text))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class, so that workers need not import this package.

    Python workers reuse a broadcast value across tasks, so the object's caches are reused too.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Shuffle files are cleaned up immediately."""
    spark = rows.sparkSession
    limit_arrow_batch_size(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.select("*").write.mode(mode).options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(Location(spark, path).as_pattern())


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder until the application ends."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, 'result')}/rows"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`keep` whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark, "steps") as folder:
        yield lambda rows: write_table(rows, f"{folder}/{uuid.uuid4().hex}")
