"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it detects skew by input size rather than fan-out. Salting has neither limitation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.scratch import checkpoint

SALT_COLUMN = "_salt"
ROWS_PER_SALT = 20_000
# Splits of a hot key are hash-partitioned, so an even distribution needs several per task.
SPLITS_PER_TASK = 8
# Expected number of rows sampled per salt when detecting hot keys.
SAMPLES_PER_SALT = 50
FILTER_BITS = 1 << 24


def get_task_count(spark: SparkSession) -> int:
    """Return the session's target number of tasks for a large stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table is the size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], *, with_nulls: bool = True
) -> DataFrame | None:
    """Return the keys too large for one task with their salt counts (``_salts``), or None.

    A key is hot if it has more rows than one split would if all large keys were split evenly. There
    are therefore fewer hot keys than splits, which bounds the broadcast size. Key sizes are
    estimates and affect only how work is distributed.
    """
    fraction = min(1.0, SAMPLES_PER_SALT / ROWS_PER_SALT)
    num_splits = SPLITS_PER_TASK * get_task_count(rows.sparkSession)
    sample_df = rows.select(*key).sample(fraction, seed=0)
    sample_df = sample_df if with_nulls else sample_df.dropna()
    key_counts = sample_df.groupBy(*key).agg(F.count("*").alias("_rows"))
    num_salts = F.least(
        F.ceil(F.col("_rows") / (fraction * ROWS_PER_SALT)), F.lit(num_splits)
    )
    large_keys = key_counts.filter(num_salts > 1)
    total_rows, max_rows = large_keys.agg(F.sum("_rows"), F.max("_rows")).first()
    if not total_rows or max_rows * num_splits <= total_rows:
        return None
    hot_keys = large_keys.filter(F.col("_rows") * num_splits > total_rows)
    return F.broadcast(checkpoint(hot_keys.select(*key, num_salts.alias("_salts"))))


def salt_hot_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    counted: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``skewed_df`` and replicate matching ``lookup_df`` rows for every salt.

    Returns both sides and the new join key. Rows with a null key never match, so they can go to any
    partition. ``counted`` is a table with the same hot keys that is cheaper to sample.
    """
    key = list(key)
    hot_keys = find_hot_keys(skewed_df if counted is None else counted, key)
    if hot_keys is None:
        return skewed_df, lookup_df, key
    # The partition id spreads exact duplicates and, unlike a random number, is stable on retry.
    row_hash = F.xxhash64(*skewed_df.columns, F.spark_partition_id())
    has_null_key = F.expr(" OR ".join(f"`{name}` IS NULL" for name in key))
    num_salts = F.expr("coalesce(_salts, 1)")
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        skewed_df.join(hot_keys, key, "left")
        .withColumn(SALT_COLUMN, salt)
        .drop("_salts"),
        lookup_df.join(hot_keys, key, "left")
        .withColumn(SALT_COLUMN, exploded_salts)
        .drop("_salts"),
        [*key, SALT_COLUMN],
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join on a key that may be skewed in ``skewed_df`` but is not in ``lookup_df``.

    Uses a plain join if either side can be broadcast. ``skewed_df`` can be broadcast only in an
    inner join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}.")
    if not (
        is_broadcastable(lookup_df)
        or how == "inner"
        and is_broadcastable(skewed_df if counted is None else counted)
    ):
        skewed_df, lookup_df, key = salt_hot_keys(skewed_df, lookup_df, key, counted)
    return skewed_df.join(lookup_df, list(key), how).drop(SALT_COLUMN)


def prefilter_by_broadcast(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows without a match in ``keys_df``, but only if it is small enough to broadcast.

    This is a shuffle-free optimization for rows that a later join would drop anyway.
    """
    if not is_broadcastable(keys_df):
        return rows
    return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def prefilter_by_hash(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys_df``, plus possible false positives.

    ``rows`` is not shuffled. Uses a single-hash Bloom filter of ``FILTER_BITS`` bits, whose false
    positive rate grows as it fills.
    """
    bit_index = F.pmod(F.xxhash64(*keys_df.columns), FILTER_BITS).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.expr("1L"), bit_index % 64)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")
