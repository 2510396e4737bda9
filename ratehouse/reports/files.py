"""Pre-load reports on uploaded files. Payloads are parsed in the scan stage, before any shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions import payloads
from ratehouse.operators import quality
from ratehouse.operators.columns import with_columns_once
from ratehouse.operators.skew import salted_join
from ratehouse.plans.uploads import (
    FILE_KEY,
    IS_MAIN_FILE,
    UPLOAD_ORDER,
    validate_uploads,
    with_parsed_records,
)
from ratehouse.scratch import checkpoint


def validate_files(uploads: DataFrame, *, strict: bool = False) -> DataFrame:
    """Validate the structure of each upload and report its first error, or ``ok``.

    Errors are ``missing_file``, ``empty_file``, ``invalid_json``, ``not_a_list``,
    ``empty_list``, and for the element at ``bad_index``, ``item_not_object`` or ``missing_field``.
    With ``strict``, raise if any upload is invalid or there are no uploads.
    """
    validated = with_columns_once(uploads, shape=payloads.shape(F.col("payload")))
    report = validated.select("upload_id", "source_file", "shape.*")
    if strict:
        report = checkpoint(report)
        quality.require_quality(report, quality.QualityRules(), "raw files")
        failures = report.filter("verdict != 'ok'").selectExpr(
            "source_file AS dataset", "verdict AS rule", "missing_fields AS columns"
        )
        quality.enforce(failures, report)
    return report


def scan_files(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all records, unvalidated and with their array index, and the unparseable uploads."""
    parsed = checkpoint(
        with_parsed_records(uploads).select("upload_id", *FILE_KEY, "records")
    )
    records = (
        parsed.selectExpr("*", "posexplode(records) AS (item_index, record)")
        .filter("record IS NOT NULL")
        .select("upload_id", "item_index", *FILE_KEY, "record.*")
    )
    return records, parsed.filter("records IS NULL").drop("records")


def check_expected_files(
    uploads: DataFrame, catalog: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Report each series' main file status, fallback upload, and number of dependent pairs.

    ``status`` is ``unlisted``, ``missing``, ``unsound`` (failed validation) or ``ok``.
    """
    files = validate_uploads(uploads).selectExpr(
        "series_name",
        f"struct({', '.join(UPLOAD_ORDER)}, rule IS NULL AS sound) AS upload",
        f"{IS_MAIN_FILE} AS is_main",
    )
    catalog_series = catalog.selectExpr("series_name", "true AS listed")
    pair_series = pairs.selectExpr(
        "explode(array_distinct(array(interest_series, inflation_series))) AS series_name",
        "pair_id",
    )
    return (
        files.unionByName(catalog_series, allowMissingColumns=True)
        .unionByName(pair_series, allowMissingColumns=True)
        .groupBy("series_name")
        .agg(
            F.expr("max(upload) FILTER (WHERE is_main) AS main"),
            F.expr("max(upload) FILTER (WHERE upload.sound) AS last_sound"),
            F.expr("count(listed) > 0 AS listed"),
            F.expr("count(pair_id) AS pair_count"),
        )
        .filter("listed OR main IS NOT NULL")
        .selectExpr(
            "series_name",
            """CASE WHEN NOT listed THEN 'unlisted' WHEN main IS NULL THEN 'missing'
                    WHEN NOT main.sound THEN 'unsound' ELSE 'ok' END AS status""",
            "main.upload_id AS upload_id",
            "if(listed AND status != 'ok', last_sound.upload_id, NULL) AS fallback_upload_id",
            "pair_count",
        )
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Find valid uploads with the same records as an earlier upload of the same series.

    Uploads are compared by a SHA-256 of their sorted records, so no payload is shuffled.
    """
    content_key = ["series_name", "fingerprint"]
    valid_uploads = checkpoint(
        validate_uploads(uploads)
        .filter("rule IS NULL")
        .selectExpr(
            *FILE_KEY,
            *UPLOAD_ORDER,
            "size(records) AS record_count",
            "sha2(to_json(sort_array(records)), 256) AS fingerprint",
        )
    )
    originals = valid_uploads.groupBy(*content_key).agg(
        F.min(F.struct(*UPLOAD_ORDER, "source_file")).alias("original")
    )
    return (
        salted_join(valid_uploads, originals, content_key)
        .filter("upload_id != original.upload_id")
        .selectExpr(
            "upload_id",
            "series_name",
            "original.upload_id AS original_upload_id",
            "record_count",
            "source_file = original.source_file AS same_path",
        )
    )


def profile_fields(uploads: DataFrame) -> DataFrame:
    """Profile each series' top-level fields and JSON types, with first and last seen times."""
    upload_columns = ("series_name", *UPLOAD_ORDER)
    # A file's records share only a few schemas, so group by schema before exploding the fields.
    schema_counts = (
        uploads.select(
            *upload_columns, F.inline(payloads.infer_element_schemas(F.col("payload")))
        )
        .groupBy(*upload_columns, "names", "types")
        .agg(F.expr("count(*) AS records"))
    )
    is_overridden = "array_contains(slice(names, at + 2, size(names)), field_name)"
    return (
        schema_counts.selectExpr("*", "posexplode(names) AS (at, field_name)")
        .filter(f"NOT {is_overridden}")
        .withColumn("json_type", F.expr("types[at]"))
        .groupBy("series_name", "field_name", "json_type")
        .agg(
            F.expr("sum(records) AS record_count"),
            F.expr("count(DISTINCT upload_id) AS upload_count"),
            F.expr("min(uploaded_at) AS first_seen"),
            F.expr("max(uploaded_at) AS last_seen"),
        )
        .withColumn(
            "expected",
            F.col("field_name").isin(*payloads.RECORD_FIELDS)
            & F.expr("json_type = 'string'"),
        )
    )
