"""Row count and duplicate key audits, used to verify that loads are idempotent."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ratehouse.operators import merge, quality
from ratehouse.operators.day_blocks import DAYS, aggregate_by_key, with_day_blocks
from ratehouse.scratch import checkpoint, materialize

HASHED_KEY_RULES = quality.QualityRules(key=("high", "low"))


def audit_tables(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    *,
    strict: bool = False
) -> DataFrame:
    """Audit each table named in ``keys`` against its business key, all in one job."""
    audits = [audit_table(tables[name], key, F.lit(name)) for name, key in keys.items()]
    return combine_audits(audits, strict=strict)


def audit_table(
    df: DataFrame,
    key: Sequence[str],
    table_name: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``table_name``, ``row_count``, ``duplicate_key_count`` and ``passed`` for a table.

    The duplicate count is the number of duplicated keys, not of extra rows. With ``group_cols``,
    each group is audited as a separate table.
    """
    if not key:
        raise ValueError("An audit needs at least one key column.")
    return _to_audit_report(
        quality.check_quality(df, quality.QualityRules(key=key), group_cols), table_name
    )


def _to_audit_report(report: DataFrame, table_name: Column) -> DataFrame:
    return report.select(
        table_name.alias("table_name"),
        "row_count",
        "duplicate_key_count",
        F.expr("duplicate_key_count = 0 AS passed"),
    )


def combine_audits(audits: Sequence[DataFrame], *, strict: bool = False) -> DataFrame:
    """Union audits into one report.

    With ``strict``, compute the full report, then raise if any table has duplicate keys.
    """
    report = reduce(DataFrame.unionByName, audits)
    if strict:
        report = checkpoint(report)
        failures_df = report.filter("NOT passed").selectExpr(
            "table_name AS dataset",
            "'duplicate_keys' AS rule",
            "string(NULL) AS columns",
        )
        quality.enforce(failures_df, report)
    return report


def require_unique_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> dict[str, Row]:
    """Return each table's audit row, or raise if any table has duplicate keys.

    Optimized for tables that are expected to pass. :func:`count_hashed_keys` never misses a
    duplicate, so the exact, strict :func:`audit_tables` runs only if the hashed check finds one.
    """
    audits = [
        _to_audit_report(
            quality.summarize_key_counts(
                count_hashed_keys(tables[name], key), HASHED_KEY_RULES
            ),
            F.lit(name),
        )
        for name, key in keys.items()
    ]
    report = combine_audits(audits).collect()
    if not all(row.passed for row in report):
        report = audit_tables(tables, keys, strict=True).collect()
    return {row.table_name: row for row in report}


def count_hashed_keys(
    df: DataFrame, key: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``row_count``) and distinct keys (``_keys``) per 96-bit hash of the day block.

    Hash collisions can cause false positives for duplicate keys, but never false negatives.
    """
    df, block_cols = with_day_blocks(df, key)
    return df.groupBy(
        *group_cols,
        F.xxhash64(*block_cols).alias("high"),
        F.hash(*block_cols).alias("low")
    ).agg(F.count("*").alias("row_count"), F.bit_count(F.bit_or(DAYS)).alias("_keys"))


def filter_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs more than once, using a first pass over only the keys."""
    key_counts = aggregate_by_key(df, key, F.count("*").alias("_rows"))
    duplicate_keys = materialize(key_counts.filter("_rows > 1").select(*key))
    return merge.get_matched_rows(df, duplicate_keys, key, duplicate_keys.count())
