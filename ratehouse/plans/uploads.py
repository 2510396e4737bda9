"""Deduplicate and validate uploaded series files, and extract their records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions import payloads
from ratehouse.operators.columns import with_columns_once
from ratehouse.scratch import materialize

FILE_KEY = ("series_name", "source_file")
UPLOAD_ORDER = ("uploaded_at", "upload_id")
IS_MAIN_FILE = "source_file = concat('/raw/', series_name, '.json')"


def get_first_uploads(uploads: DataFrame) -> DataFrame:
    """Return the earliest upload for each path."""
    return _deduplicate_by_path(uploads, F.min)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each path."""
    return _deduplicate_by_path(uploads, F.max)


def with_parsed_records(uploads: DataFrame) -> DataFrame:
    """Add ``records``, the parsed payload; null unless it is a single, strictly valid JSON array."""
    return with_columns_once(uploads, records=payloads.parse_records(F.col("payload")))


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``records`` and the first failed ``rule`` (null if valid).

    A valid upload is a strict, non-empty JSON array of objects that all have ``data`` and
    ``valor``, with no duplicate ``data``. Each file is one row, so validation needs no shuffle.
    """
    failed_rule = F.expr("""
        CASE WHEN payload IS NULL THEN 'missing_file'
             WHEN records IS NULL THEN 'not_a_json_list'
             WHEN size(records) = 0 THEN 'empty'
             WHEN exists(records, r -> r.data IS NULL OR r.valor IS NULL) THEN 'null_values'
             WHEN size(array_distinct(records.data)) < size(records) THEN 'duplicate_keys'
        END""")
    return with_columns_once(with_parsed_records(uploads), rule=failed_rule).drop(
        "payload"
    )


def get_rejected_uploads(validated: DataFrame) -> DataFrame:
    """Return uploads that failed validation, with a ``dataset`` label and the rule's ``columns``."""
    return validated.filter("rule IS NOT NULL").selectExpr(
        *FILE_KEY,
        *UPLOAD_ORDER,
        "concat_ws(' ', series_name, source_file, concat('upload ', upload_id)) AS dataset",
        "rule",
        "CASE rule WHEN 'null_values' THEN 'data, valor' WHEN 'duplicate_keys' THEN 'data' END"
        " AS columns",
    )


def explode_valid_uploads(validated: DataFrame) -> DataFrame:
    """Explode valid uploads into one row per record, keeping the file and upload metadata."""
    return validated.filter("rule IS NULL").select(
        *FILE_KEY, *UPLOAD_ORDER, F.inline("records")
    )


def _deduplicate_by_path(
    uploads: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Keep one upload per path, selected by timestamp and ID only.

    Payloads are not shuffled if the discarded IDs can be broadcast.
    """
    selected = uploads.groupBy(*FILE_KEY).agg(
        agg_func(F.struct(*UPLOAD_ORDER)).alias("upload")
    )
    discarded_ids = uploads.select("upload_id").join(
        selected.select("upload.*"), "upload_id", "left_anti"
    )
    return uploads.join(materialize(discarded_ids), "upload_id", "left_anti")
