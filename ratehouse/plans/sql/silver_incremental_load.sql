WITH concerned AS (
    SELECT *, ingested_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS is_new
    FROM ${typed_bronze_rows}
    QUALIFY bool_or(is_new) OVER (PARTITION BY series_name, data)
), accepted AS (
    SELECT series_name, reference_date, value_pct, source_file
    FROM concerned
    WINDOW series AS (PARTITION BY series_name)
    QUALIFY bool_and(is_valid) OVER series
        AND count(*) OVER series = count(DISTINCT reference_date) OVER series
)
SELECT *, true AS loaded FROM accepted
UNION ALL
SELECT series_name, reference_date, value_pct, source_file, false
FROM silver_rates ANTI JOIN accepted USING (series_name, reference_date)
