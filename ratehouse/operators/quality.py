"""Data quality rules, checked for any number of datasets at once.

A dataset is either a whole table or a group of rows, such as one upload, series or pair. Checks
produce a report; :func:`enforce` raises an error for its failures.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ratehouse.operators.day_blocks import (
    DAYS,
    find_date_column,
    aggregate_by_key,
    with_day_blocks,
)
from ratehouse.operators.skew import is_broadcastable, prefilter_by_hash
from ratehouse.scratch import materialize

MAX_FAILURES_IN_MESSAGE = 20


class DataQualityError(Exception):
    """A quality check failed. The message lists the first failures; ``report`` has all of them."""

    def __init__(self, failures: Sequence[Row], total: int, report: DataFrame) -> None:
        lines = [
            f"{dataset}: {rule}" + (f" ({columns})" if columns else "")
            for dataset, rule, columns in failures
        ]
        if total > len(lines):
            lines.append(f"and {total - len(lines)} more")
        super().__init__("; ".join(lines))
        self.total = total
        self.report = report


@dataclass(frozen=True)
class QualityRules:
    """Constraints that a dataset must satisfy. Without a ``key``, duplicates are allowed."""

    required: Sequence[str] = ()
    key: Sequence[str] = ()
    expected_rows: int | None = None
    allow_empty: bool = False


def check_quality(
    df: DataFrame,
    rules: QualityRules,
    group_cols: Sequence[str] = (),
    *,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Return one report row per ``group_cols`` group, as described in :func:`summarize_key_counts`.

    Large inputs with a date in their key are first counted by month. Those counts are exact for
    datasets without duplicate keys, so only the remaining datasets are recounted per key.
    """
    if (
        not group_cols
        or find_date_column(df, rules.key) is None
        or is_broadcastable(df)
    ):
        return summarize_key_counts(
            count_keys(df, rules, group_cols), rules, group_cols, expected=expected
        )
    report = materialize(
        summarize_key_counts(
            _count_keys_by_block(df, rules, group_cols),
            rules,
            group_cols,
            expected=expected,
        )
    )
    has_duplicates = F.col("duplicate_key_count") > 0
    if (
        groups_to_recount := report.filter(has_duplicates).select(*group_cols)
    ).isEmpty():
        return report
    exact_report = summarize_key_counts(
        count_keys(prefilter_by_hash(df, groups_to_recount), rules, group_cols),
        rules,
        group_cols,
    )
    return report.filter(~has_duplicates).unionByName(
        exact_report.filter(has_duplicates)
    )


def count_keys(
    df: DataFrame, rules: QualityRules, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``null_<column>`` per dataset and key. Null keys compare equal."""
    key_cols = list(dict.fromkeys((*group_cols, *rules.key)))
    # Avoid a name collision if a key column is itself called row_count.
    if "row_count" in key_cols:
        df, key_cols[key_cols.index("row_count")] = (
            df.withColumn("_key", df["row_count"]),
            "_key",
        )
    # Shuffle null indicators instead of the values, since they compress far better.
    value_cols = (
        name for name in rules.required if name.lower() not in map(str.lower, key_cols)
    )
    df = df.withColumns(
        {name: F.expr(f"nvl2(`{name}`, true, NULL)") for name in value_cols}
    )
    return aggregate_by_key(df, key_cols, *_counts(rules))


def summarize_key_counts(
    key_counts: DataFrame,
    rules: QualityRules,
    group_cols: Sequence[str] = (),
    *,
    expected: DataFrame | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Roll per-key counts up to ``row_count``, ``null_<column>`` and ``duplicate_key_count``.

    ``verdict`` is the first match among ``empty``, ``wrong_row_count``, ``null_values``,
    ``duplicate_keys`` and ``ok``. Datasets listed in ``expected`` are reported even without rows.
    ``extra`` aggregates are computed in the same pass. An optional ``_keys`` column gives the
    number of distinct keys that each input row represents.
    """
    if expected is not None:
        key_counts = key_counts.unionByName(expected, allowMissingColumns=True)
    null_count_cols = [f"`null_{name}`" for name in rules.required]
    distinct_keys_expr = "_keys" if "_keys" in key_counts.columns else 1
    report = key_counts.groupBy(*group_cols).agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("row_count", *null_count_cols)
        ),
        F.expr(
            f"count_if({bool(rules.key)} AND row_count > {distinct_keys_expr}) AS duplicate_key_count"
        ),
        *extra,
    )
    expected_rows = (
        "row_count" if rules.expected_rows is None else int(rules.expected_rows)
    )
    verdict_expr = f"""
        CASE WHEN row_count = 0 AND NOT {rules.allow_empty} THEN 'empty'
             WHEN row_count != {expected_rows} THEN 'wrong_row_count'
             WHEN {" + ".join(null_count_cols) or 0} > 0 THEN 'null_values'
             WHEN duplicate_key_count > 0 THEN 'duplicate_keys'
             ELSE 'ok' END"""
    return report.withColumn("verdict", F.expr(verdict_expr))


def get_failures(report: DataFrame, rules: QualityRules, dataset: Column) -> DataFrame:
    """Return the failing report rows, with ``dataset``, ``rule`` and its ``columns`` added."""
    rule_columns = F.when(
        F.expr("verdict = 'null_values'"), ", ".join(rules.required)
    ).when(F.expr("verdict = 'duplicate_keys'"), ", ".join(rules.key))
    failure_cols = {
        "dataset": dataset,
        "rule": F.col("verdict"),
        "columns": rule_columns,
    }
    return report.filter("verdict != 'ok'").withColumns(failure_cols)


def enforce(failures_df: DataFrame, report: DataFrame | None = None) -> None:
    """Raise :class:`DataQualityError` if ``failures_df``, from :func:`get_failures`, has rows."""
    summary_df = failures_df.select("dataset", "rule", "columns")
    first_failures = (
        summary_df.orderBy("dataset", "rule").limit(MAX_FAILURES_IN_MESSAGE).collect()
    )
    if first_failures:
        total = (
            len(first_failures)
            if len(first_failures) < MAX_FAILURES_IN_MESSAGE
            else summary_df.count()
        )
        raise DataQualityError(
            first_failures, total, failures_df if report is None else report
        )


def require_quality(df: DataFrame, rules: QualityRules, dataset: str) -> int:
    """Validate a whole table as one dataset and return its row count, or raise on failure."""
    report = check_quality(df, rules)
    result = report.first()
    if result.verdict != "ok":
        report = df.sparkSession.createDataFrame([result], report.schema)
        enforce(get_failures(report, rules, F.lit(dataset)))
    return result.row_count


def _counts(rules: QualityRules) -> list[Column]:
    null_counts = (
        F.expr(f"count_if(`{name}` IS NULL) AS `null_{name}`")
        for name in rules.required
    )
    return [F.expr("count(*) AS row_count"), *null_counts]


def _count_keys_by_block(
    df: DataFrame, rules: QualityRules, group_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`count_keys`, but per day block, with the distinct key count in ``_keys``."""
    df, block_cols = with_day_blocks(df, rules.key)
    other_key_cols = (
        F.col(name).alias(f"_key{i}")
        for i, name in enumerate(block_cols)
        if name not in group_cols
    )
    return df.groupBy(*group_cols, *other_key_cols).agg(
        *_counts(rules), F.bit_count(F.bit_or(DAYS)).alias("_keys")
    )
