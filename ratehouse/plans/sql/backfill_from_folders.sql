SELECT series_name, reference_date, value_pct, source_file,
       NOT bool_and(is_valid) OVER series
           OR count(DISTINCT reference_date) OVER series < count(*) OVER series AS backfill_refused
FROM ${typed_upload_records}
WHERE is_last
WINDOW series AS (PARTITION BY series_name)
QUALIFY NOT backfill_refused
     OR is_main AND bool_and(is_valid) OVER (PARTITION BY series_name, is_main)
